"""The chosen model and its errors equal separate day-by-day runs at every cutoff."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from sparecast import jobs
from sparecast.operators.model_choice import MODELS, best_model_forecast, trial_cutoffs
from test_models import croston, ses

D = dt.date
CUTOFF = D(2023, 12, 31)


def daily_series(path: str) -> dict[str, pd.Series]:
    """Gap-free consumption of each part from 2020 to a hundred days after the ledger's end, from the raw ledger."""
    ledger = pd.read_parquet(path)
    moved = ledger.groupby(["part_id", "process_date", "movement_id"], dropna=False).usage.mean().reset_index()
    daily = moved.groupby(["part_id", "process_date"]).usage.sum().reset_index()
    days = pd.date_range("2019-01-01", "2024-04-10")
    out = {}
    for part, rows in daily.groupby("part_id"):
        out[part] = pd.Series(rows.usage.to_numpy(), pd.to_datetime(rows.process_date)).reindex(days, fill_value=0.0)
        out[part].attrs["days"] = set(rows.process_date)
    return out


def run_model(name: str, history: np.ndarray) -> list[int]:
    """30-, 60- and 90-day totals of one model on one history."""
    steps = {
        "seasonal_naive": lambda: history[-90:],
        "moving_average": lambda: np.repeat(history[-28:].mean(), 90),
        "exp_smoothing": lambda: np.repeat(ses(history, 0.2), 90),
        "croston": lambda: np.repeat(croston(history, 0.1), 90),
    }[name]()
    return [int(np.round(np.round(steps[:h].sum(), 6))) for h in (30, 60, 90)]


def expected(series: pd.Series, cutoff: D) -> tuple | None:
    def history(at):
        return series[pd.Timestamp(at) - pd.Timedelta(days=640) : pd.Timestamp(at)].to_numpy()

    if not any(cutoff - dt.timedelta(days=640) <= day <= cutoff for day in series.attrs["days"]):
        return None
    errors = []
    for model in MODELS:
        error = 0.0
        for at in trial_cutoffs(cutoff):
            actual = series[pd.Timestamp(at) + pd.Timedelta(days=1) : pd.Timestamp(at) + pd.Timedelta(days=90)].sum()
            error += abs(run_model(model, history(at))[2] - actual)
        errors.append(error)
    best = next(n for n, error in enumerate(errors) if error <= min(errors) + 1e-6)
    return (MODELS[best], errors[best], *run_model(MODELS[best], history(cutoff)))


def test_trial_periods_follow_each_other():
    assert trial_cutoffs(CUTOFF) == [D(2023, 4, 5), D(2023, 7, 4), D(2023, 10, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_part_gets_its_best_model(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = {r.part_id: tuple(r)[1:] for r in jobs.best_model_forecast(spark, base).collect()}
    want = {part: e for part, series in daily_series(f"{base}/movements.parquet").items() if (e := expected(series, CUTOFF))}
    assert got.keys() == want.keys()
    for part, (model, error, *totals) in want.items():
        assert got[part][0] == model and got[part][2:] == tuple(totals), part
        assert got[part][1] == pytest.approx(error, rel=1e-9, abs=1e-6), part
    assert len({model for model, *_ in want.values()}) >= 3


def test_equal_errors_go_to_the_first_model(spark):
    """Made-up parts: one moved only before all trials' windows, one only on the last day."""
    rows = [("old", D(2022, 4, 1), 0.0), ("new", CUTOFF, 9.0), ("gone", D(2021, 1, 1), 5.0)]
    daily = spark.createDataFrame(rows, "part_id string, process_date date, consumption double")
    got = {r.part_id: tuple(r)[1:] for r in best_model_forecast(daily, CUTOFF).collect()}
    assert got["old"] == ("seasonal_naive", 0.0, 0, 0, 0)
    assert got["new"] == ("seasonal_naive", 9.0, 0, 0, 9)
    assert "gone" not in got

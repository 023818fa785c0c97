"""Estimates of days that are not fully booked."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from sparecast import jobs
from sparecast.operators.late_booking import late_booking_estimate, month_ends

D = dt.date


def day_totals(ledger: pd.DataFrame) -> pd.Series:
    moved = ledger.groupby(["part_id", "process_date", "movement_id"], dropna=False).usage.mean()
    return moved.groupby("process_date").sum()


def test_month_ends():
    assert month_ends(D(2023, 12, 31), D(2024, 3, 1)) == [D(2023, 12, 31), D(2024, 1, 31), D(2024, 2, 29)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_come_closer_than_what_is_known(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = jobs.late_booking_estimate(spark, base).toPandas()
    assert len(got) == 720 and got.estimate.notna().all() and got.cutoff.nunique() == 24
    ledger = pd.read_parquet(f"{base}/movements.parquet")
    booked = ledger.posted_at.dt.tz_localize(None) if ledger.posted_at.dt.tz is None else ledger.posted_at.dt.tz_convert("UTC").dt.tz_localize(None)
    final, errors = day_totals(ledger), {"known": [], "estimate": []}
    for cutoff, rows in got.groupby("cutoff"):
        rows = rows.set_index("process_date").sort_index()
        assert list(rows.index) == [cutoff - dt.timedelta(days=n) for n in range(29, -1, -1)]
        known = day_totals(ledger[booked < pd.Timestamp(cutoff) + pd.Timedelta(days=1)]).reindex(rows.index).fillna(0)
        assert rows.known.to_numpy() == pytest.approx(known.to_numpy(), abs=1e-6)
        for column, found in errors.items():
            found.append(abs(rows[column].sum() - final.reindex(rows.index).fillna(0).sum()))
    assert pd.Series(errors["estimate"]).median() < 0.7 * pd.Series(errors["known"]).median()


def test_usual_delays_are_made_up_for(spark):
    """Made-up lines: every day uses 4, half of it booked on the day and half two days later."""
    cutoff = D(2023, 6, 30)
    rows = []
    for n in range(300):
        day = cutoff - dt.timedelta(days=n)
        for line, delay in enumerate((0, 2)):
            rows.append(("p", day, f"m{line}", 2.0, dt.datetime.combine(day, dt.time(9), dt.timezone.utc) + dt.timedelta(days=delay)))
    rows += [("p", cutoff, "m0", 2.0, rows[0][-1]), ("p", D(2023, 6, 1), "m0", 1e6, dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc))]
    ledger = spark.createDataFrame(rows, "part_id string, process_date date, movement_id string, usage double, posted_at timestamp")
    got = late_booking_estimate(ledger, [cutoff, D(2020, 1, 31)]).toPandas().sort_values("process_date", ascending=False)
    now = got[got.cutoff == cutoff]
    assert now.known.tolist() == [2.0, 2.0] + [4.0] * 28
    assert now.estimate.tolist() == [4.0] * 30
    assert (got[got.cutoff != cutoff][["known", "estimate"]] == 0).all(axis=None)

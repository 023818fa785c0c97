"""Stock outcomes equal a walk through the days."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from sparecast import jobs
from sparecast.operators.stock import stock_outcome

CUTOFF = dt.date(2023, 3, 16)


def walk(stock: float, used: dict[dt.date, float]) -> tuple:
    total, up, short = 0.0, None, 0.0
    for day in (CUTOFF + dt.timedelta(days=n) for n in range(1, 91)):
        total += used.get(day, 0.0)
        if up is None and total > stock + 1e-6:
            up = day
        short = max(short, total - stock)
    return up, short, max(stock - total, 0.0)


def test_returns_fill_the_stock_up_again(spark):
    """Made-up consumption: stock runs out, is filled up by a return and runs out again."""
    days = [("p", 1, 4.0), ("p", 5, 3.0), ("p", 9, -6.0), ("p", 90, 8.0), ("p", 91, 99.0), ("p", 0, 99.0), ("back", 3, -2.0)]
    rows = [(part, CUTOFF + dt.timedelta(days=n), used) for part, n, used in days]
    holdout = spark.createDataFrame(rows, "part_id string, process_date date, consumption double")
    stocked = [("m", "p", 7.0), ("n", "p", 6.5), ("n", "idle", 3.0), ("m", "back", -4.0), ("m", "p ", 1.0)]
    forecasts = spark.createDataFrame(stocked, "model string, part_id string, forecast double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in stock_outcome(forecasts, holdout, CUTOFF).collect()}
    day = {n: CUTOFF + dt.timedelta(days=n) for n in (5, 90)}
    assert got == {
        ("m", "p"): (7.0, day[90], 2.0, 0.0),
        ("n", "p"): (6.5, day[5], 2.5, 0.0),
        ("n", "idle"): (3.0, None, 0.0, 3.0),
        ("m", "back"): (0.0, None, 0.0, 2.0),
        ("m", "p "): (1.0, None, 0.0, 1.0),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_equal_a_walk_through_the_days(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    ledger = pd.read_parquet(f"{base}/movements.parquet")
    moved = ledger.groupby(["part_id", "process_date", "movement_id"], dropna=False).usage.mean()
    daily = moved.groupby(["part_id", "process_date"]).sum()
    used = {part: dict(rows.droplevel(0)) for part, rows in daily.groupby("part_id")}
    rows = jobs.forecast_stock_outcome(spark, base).collect()
    handed_in = {(r.model, r.part_id) for r in jobs.Tables(spark, base).submissions.collect()}
    assert len({(r.model, r.part_id) for r in rows}) == len(rows) > 10
    for r in rows:
        assert r.model == "baseline" or (r.model, r.part_id) in handed_in
        up, short, left = walk(r.stock, used.get(r.part_id, {}))
        assert r.used_up_on == up and r.stock >= 0
        assert (r.shortage, r.left_over) == pytest.approx((short, left), abs=1e-6)
    assert any(r.used_up_on for r in rows) and any(r.left_over for r in rows)

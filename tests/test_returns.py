"""Demand net of returns equals taking them back day by day."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from sparecast import jobs


def taken_back(used: list[float]) -> list[tuple[float, float]]:
    demand, unmatched = [max(c, 0.0) for c in used], [0.0] * len(used)
    for n, c in enumerate(used):
        back = max(-c, 0.0)
        for earlier in range(n - 1, -1, -1):
            taken = min(back, demand[earlier])
            demand[earlier] -= taken
            back -= taken
        unmatched[n] = back
    return list(zip(demand, unmatched))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_are_those_of_consumption(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    ledger = pd.read_parquet(f"{base}/movements.parquet")
    daily = ledger.groupby(["part_id", "process_date", "movement_id"], dropna=False).usage.mean().groupby(["part_id", "process_date"]).sum()
    found = jobs.demand_without_returns(spark, base).toPandas().set_index(["part_id", "process_date"]).sort_index()
    assert len(found) == len(daily) and (found >= 0).all(axis=None)
    for part, used in daily.groupby("part_id"):
        want = taken_back(used.tolist())
        assert found.loc[part].to_numpy().ravel() == pytest.approx([v for pair in want for v in pair], abs=1e-5)

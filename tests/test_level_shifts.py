"""The cheapest cutting of weekly series, against all cuttings of short ones and planted shifts."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from sparecast import jobs
from sparecast.operators.level_shifts import cheapest_cuttings, level_shifts

MONDAY = dt.date(2019, 12, 30)


def cost_of(x: np.ndarray, firsts: list[int], penalty: float = 3.0) -> float:
    runs = np.split(x, firsts[1:])
    return sum(((run - run.mean()) ** 2).sum() for run in runs) + len(runs) * penalty * np.log(len(x)) * (np.diff(x) ** 2).mean() / 2


def all_cuttings(n: int, least: int, first: int = 0):
    yield [first]
    for cut in range(first + least, n - least + 1):
        for rest in all_cuttings(n, least, cut):
            yield [first, *rest]


def test_cutting_is_the_cheapest_of_all():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(60, 14)).round(1) + np.where(np.arange(14) >= rng.integers(3, 12, (60, 1)), rng.normal(0, 4, (60, 1)), 0)
    x[0], x[1, 1:] = 2.5, 0
    cost, runs = cheapest_cuttings(x, least=3, penalty=0.7)
    assert {len(firsts) for firsts in runs} >= {1, 2, 3} and runs[0] == [0] and cost[0] == 0
    for row, total, firsts in zip(x, cost, runs):
        assert total == pytest.approx(cost_of(row, firsts, 0.7), rel=1e-9, abs=1e-12)
        assert total == pytest.approx(min(cost_of(row, c, 0.7) for c in all_cuttings(14, 3)), rel=1e-9, abs=1e-12)


def test_planted_shifts_are_found(spark):
    """Made-up parts: two shifts, none, and one row outside the weeks."""
    rng = np.random.default_rng(7)
    level = np.repeat([5.0, 60.0, 0.0], [40, 100, 69])
    rows = [("shifts", MONDAY + dt.timedelta(days=7 * n + int(rng.integers(7))), float(v * rng.uniform(0.8, 1.2))) for n, v in enumerate(level) if v]
    rows += [("even", MONDAY + dt.timedelta(days=7 * n), 3.0) for n in range(209)] + [("out", dt.date(2025, 1, 1), 3.0)]
    daily = spark.createDataFrame(rows, "part_id string, process_date date, consumption double")
    got = {r.part_id: r for r in level_shifts(daily, MONDAY, dt.date(2023, 12, 31)).collect()}
    assert got["shifts"].shifts == [MONDAY + dt.timedelta(days=7 * n) for n in (40, 140)]
    assert got["shifts"].levels == pytest.approx([5, 60, 0], rel=0.1)
    assert (got["even"].cost, got["even"].shifts, got["even"].levels) == (0.0, [], [3.0])
    assert (got["out"].cost, got["out"].shifts, got["out"].levels) == (0.0, [], [0.0])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_costs_are_those_of_the_runs(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    ledger = pd.read_parquet(f"{base}/movements.parquet")
    daily = ledger.groupby(["part_id", "process_date", "movement_id"], dropna=False).usage.mean().groupby(["part_id", "process_date"]).sum().reset_index()
    daily["week"] = (pd.to_datetime(daily.process_date) - pd.Timestamp(MONDAY)).dt.days // 7
    weeks = daily.pivot_table(index="part_id", columns="week", values="usage", aggfunc="sum").reindex(columns=range(209)).fillna(0)
    rows = jobs.demand_level_shifts(spark, base).collect()
    assert {r.part_id for r in rows} == set(weeks.index) and len(rows) == len(weeks)
    for r in rows:
        week = weeks.loc[r.part_id].to_numpy()
        firsts = [0, *((day - MONDAY).days // 7 for day in r.shifts)]
        x = np.sign(week) * np.log1p(abs(week))
        assert r.cost == pytest.approx(cost_of(x, firsts), rel=1e-9) and all(np.diff([*firsts, 209]) >= 8)
        assert r.levels == pytest.approx([run.mean() for run in np.split(week, firsts[1:])], rel=1e-9, abs=1e-9)
    assert sum(bool(r.shifts) for r in rows) > 5

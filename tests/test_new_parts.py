"""Forecasts of new parts from their true nearest older parts."""

from __future__ import annotations

import datetime as dt
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from sparecast import jobs
from sparecast.operators.new_parts import _nearest, nearest_profiles

CUTOFF = dt.date(2023, 3, 16)


def test_nearest_are_those_of_all_pairs(spark):
    """Several blocks of new parts, more partitions than older parts in some, and many equal profiles."""
    rng = np.random.default_rng(8)
    profiles = rng.poisson(0.4, (330, 8)).astype(float) * rng.gamma(1, 5, (330, 1)).round()
    rows = [(f"p{n}", p.tolist()) for n, p in enumerate(profiles)]
    new, older = (spark.createDataFrame(some, "part_id string, profile array<double>").repartition(6) for some in (rows[:30], rows[30:]))
    got = nearest_profiles(new, older, most=5, block=7).toPandas()
    assert got.groupby("part_id").neighbour.nunique().eq(5).all() and got.part_id.nunique() == 30
    square = ((profiles[:30, None] - profiles[None, 30:]) ** 2).sum(2)
    for part, rows in got.groupby("part_id"):
        assert rows.sort_values("place").distance.to_numpy() == pytest.approx(np.sort(square[int(part[1:])])[:5])
        assert rows.distance.tolist() == pytest.approx([square[int(part[1:]), int(o[1:]) - 30] for o in rows.neighbour])
    assert {tuple(r) for r in nearest_profiles(new, older.limit(3)).groupBy("part_id").count().collect()} == {(f"p{n}", 3) for n in range(30)}
    assert nearest_profiles(new, older.where("false")).count() == 0


def test_search_keeps_only_the_nearest_in_memory():
    rng = np.random.default_rng(3)
    new, older = rng.random((4_000, 8)), rng.random((10_000, 8))
    tracemalloc.start()
    places, _ = _nearest(new, older, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert places.shape == (4_000, 10)
    assert peak < 150e6  # the places of all older parts would take 320 MB


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_are_what_neighbours_used_at_that_age(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    ledger = pd.read_parquet(f"{base}/movements.parquet")
    ledger = ledger[ledger.process_date <= CUTOFF]
    daily = ledger.groupby(["part_id", "process_date", "movement_id"], dropna=False).usage.mean().groupby(["part_id", "process_date"]).sum()
    life, first = {}, {}
    for part, rows in daily.groupby("part_id"):
        first[part] = rows.index[0][1]
        life[part] = {(day - first[part]).days + 1: used for (_, day), used in rows.items()}

    def used(part: str, start: int, end: int) -> float:
        return sum(u for day, u in life[part].items() if start < day <= end)

    profile = {part: np.array([used(part, 7 * w, 7 * w + 7) for w in range(8)]) for part in life}
    older = [p for p, day in first.items() if dt.date(2020, 4, 1) <= day <= dt.date(2022, 6, 16)]
    rows = jobs.new_part_forecast(spark, base).collect()
    assert {r.part_id for r in rows} == {p for p, day in first.items() if dt.date(2022, 9, 16) <= day <= dt.date(2023, 1, 20)}
    for r in rows:
        assert len(set(r.neighbours)) == len(r.neighbours) == min(10, len(older))
        distance = {p: np.linalg.norm(profile[p] - profile[r.part_id]) for p in older}
        assert sorted(distance[p] for p in r.neighbours) == pytest.approx(sorted(distance.values())[:10])
        age = (CUTOFF - first[r.part_id]).days + 1
        for h in (30, 60, 90):
            want = np.mean([used(p, age, age + h) for p in r.neighbours])
            assert r[f"forecast_{h}d"] == pytest.approx(want, abs=1e-9)

"""Reconciled forecasts add up and are the nearest that do."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sparecast import jobs
from sparecast.operators.reconcile import consistent_forecasts

COLUMNS = ["forecast_30d", "forecast_60d", "forecast_90d"]


def least_change(parts: list[tuple], types: dict, whole: float) -> np.ndarray:
    """The same problem solved as a system of equations; ``parts`` holds (type, forecast)."""
    names = list(types)
    base = np.maximum([f for _, f in parts] + [types[t] for t in names] + [whole], 0).astype(float)
    rows = []
    for n, name in enumerate(names):
        rows.append([float(t == name) for t, _ in parts] + [-float(m == n) for m in range(len(names))] + [0.0])
    rows.append([0.0] * len(parts) + [1.0] * len(names) + [-1.0])
    held = np.array(rows)
    weighted = held * base
    return base - weighted.T @ np.linalg.lstsq(weighted @ held.T, held @ base, rcond=None)[0]


def test_result_solves_the_equations(spark):
    """Made-up forecasts with zero and negative ones, at every level."""
    parts = [("a", 10, 3.0, 5.0, -4.0), ("b", 10, 1.0, 0.0, 2.0), ("c", 20, 7.0, 9.0, 0.0), ("d", 30, 0.0, 2.0, 8.0), ("e", 30, 0.0, 3.0, 1.0)]
    types = {10: (9.0, 2.0, 3.0), 20: (4.0, -1.0, 5.0), 30: (2.0, 6.0, 7.0)}
    schema = ", ".join(f"{c} double" for c in COLUMNS)
    frames = [
        spark.createDataFrame(parts, f"part_id string, part_type int, {schema}"),
        spark.createDataFrame([(t, *f) for t, f in types.items()] + [(None, 20.0, 6.0, 0.0)], f"part_type int, {schema}"),
    ]
    rows = consistent_forecasts(*frames).collect()
    assert len(rows) == len(parts) + len(types) + 1
    got = {(r.level, r.part_type, r.part_id): r for r in rows}
    for n, (column, whole) in enumerate(zip(COLUMNS, (20.0, 6.0, 0.0))):
        want = least_change([(p[1], p[2 + n]) for p in parts], {t: f[n] for t, f in types.items()}, whole)
        keys = [("part", p[1], p[0]) for p in parts] + [("type", t, None) for t in types] + [("all", None, None)]
        assert [got[key][column] for key in keys] == pytest.approx(want.tolist(), abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_add_up(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    found = jobs.consistent_forecasts(spark, base).toPandas()
    parts, types, whole = (found[found.level == level] for level in ("part", "type", "all"))
    assert len(whole) == 1 and len(types) >= 3 and parts.part_id.is_unique and (found[COLUMNS] >= 0).all(axis=None)
    assert np.allclose(types[COLUMNS].sum(), whole[COLUMNS])
    assert np.allclose(parts.groupby("part_type")[COLUMNS].sum(), types.set_index("part_type")[COLUMNS].sort_index())
    stored = jobs.latest_baseline_forecasts(spark, base).toPandas().dropna().set_index("part_id")
    assert set(parts.part_id) <= set(stored.index)
    # All parts of a type change by one factor.
    factor = parts.forecast_30d.to_numpy() / stored.baseline_30d.reindex(parts.part_id).where(lambda b: b > 0).to_numpy()
    for _, some in parts.assign(factor=factor).dropna().groupby("part_type"):
        assert np.allclose(some.factor, some.factor.iloc[0])

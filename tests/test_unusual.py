"""Unusual movements by the exact median of each part."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from sparecast import jobs
from sparecast.operators.unusual import median_per_key


def expected(path: str) -> pd.DataFrame:
    ledger = pd.read_parquet(path)
    moved = ledger.groupby(["part_id", "process_date", "movement_id"], dropna=False).usage.mean().reset_index()
    moved = moved[moved.usage.notna() & (moved.usage != 0)]
    typical = moved.usage.abs().groupby(moved.part_id).transform("median")
    moved = moved.assign(typical_usage=typical, ratio=moved.usage.abs() / typical)
    return moved[moved.ratio >= 100 - 1e-9]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_report_equals_medians_of_all_movements(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    want = expected(f"{base}/movements.parquet")
    got = jobs.unusual_usage_report(spark, base).toPandas()
    keys = ["part_id", "process_date", "movement_id"]
    want, got = (d.fillna({"movement_id": ""}).sort_values(keys).reset_index(drop=True) for d in (want, got))
    assert len(want) and list(got.columns) == [*keys, "usage", "typical_usage", "ratio"]
    assert got[keys].astype(str).equals(want[keys].astype(str))
    for column in ("usage", "typical_usage", "ratio"):
        assert np.allclose(got[column], want[column], rtol=1e-12)


def test_median_is_exact_with_a_coarse_sketch(spark, scratch):
    """One key has almost all rows, and the sketch may be wrong by one rank in twenty."""
    rng = np.random.default_rng(2)
    values = {"hot": rng.normal(size=20_001), "ties": rng.integers(0, 3, 5000) + 0.5, "one": [4.0], "two": [1.0, 4.0], "even": rng.gamma(1, 9, 400), "odd": [1.0, 5.0, 7.0]}
    rows = [(k, float(v)) for k, some in values.items() for v in some]
    spark.createDataFrame(rows, "k string, v double").repartition(16).write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    for accuracy in (20, 10_000):
        got = {r.k: (r.n, r["median"]) for r in median_per_key(stored, "k", "v", accuracy).collect()}
        assert got == {k: (len(some), float(np.median(some))) for k, some in values.items()}

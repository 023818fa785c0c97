"""Forecasting models against straightforward re-computations in numpy.

The Spark versions are weighted sums, windows or grouped pandas code; the
re-computations here walk each series day by day as the definitions read.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from sparecast import jobs
from sparecast.operators import forecast as fc

D = dt.date
LO, HI = D(2021, 6, 14), D(2021, 8, 12)
N_DAYS = (HI - LO).days + 1


def series_frame(spark, series: dict[str, list[tuple[int, float]]]):
    """Sparse daily rows from {part: [(day offset, value), ...]}."""
    rows = [(p, LO + dt.timedelta(days=o), float(v)) for p, pts in series.items() for o, v in pts]
    return spark.createDataFrame(rows, "part_id string, process_date date, consumption double")


def dense(points: list[tuple[int, float]]) -> np.ndarray:
    y = np.zeros(N_DAYS)
    for o, v in points:
        y[o] = v
    return y


# Made-up series: intermittent, smooth, a negative return, one demand day,
# and a part whose only rows are zero.
SERIES = {
    "P1": [(0, 3.0), (5, 2.0), (6, 7.0), (30, 1.0), (59, 4.0)],
    "P2": [(i, 5.0 + (i % 3)) for i in range(N_DAYS)],
    "P3": [(2, -1.0), (10, 6.0), (11, 0.5)],
    "P4": [(20, 9.0)],
    "P5": [(4, 0.0)],
}


def levels(df, col="level"):
    return {r.part_id: r[col] for r in df.collect()}


def ses(y, a):
    level = y[0]
    for v in y[1:]:
        level = a * v + (1 - a) * level
    return level


def croston(y, a):
    z = p = None
    last = None
    for t, v in enumerate(y, start=1):
        if v > 0:
            if z is None:
                z, p = v, float(t)
            else:
                z += a * (v - z)
                p += a * ((t - last) - p)
            last = t
    return 0.0 if z is None else z / p


def test_exponential_smoothing_matches_recursion(spark):
    got = levels(fc.exponential_smoothing_level(series_frame(spark, SERIES), LO, HI, 0.2))
    for part, pts in SERIES.items():
        assert got[part] == pytest.approx(ses(dense(pts), 0.2), rel=1e-12, abs=1e-12)


def test_croston_matches_recursion(spark):
    got = levels(fc.croston_level(series_frame(spark, SERIES), LO, HI, 0.1))
    for part, pts in SERIES.items():
        assert got[part] == pytest.approx(croston(dense(pts), 0.1), rel=1e-12, abs=1e-12)


def test_moving_average_counts_idle_days(spark):
    got = levels(fc.moving_average_level(series_frame(spark, SERIES), LO, HI, 28))
    for part, pts in SERIES.items():
        assert got[part] == pytest.approx(dense(pts)[-28:].mean())


def test_smoothing_search_matches_brute_force(spark):
    got = {r.part_id: r for r in fc.smoothing_parameter_search(series_frame(spark, SERIES), LO, HI).collect()}
    for part, pts in SERIES.items():
        y = dense(pts)
        best = None
        for a in fc.SEARCH_ALPHAS:
            level, sse = y[0], 0.0
            for v in y[1:]:
                sse += (v - level) ** 2
                level = a * v + (1 - a) * level
            if best is None or sse < best[1] * (1 - 1e-9):
                best = (a, sse, level)
        assert got[part].alpha == pytest.approx(best[0])
        assert got[part].sse == pytest.approx(best[1], rel=1e-9, abs=1e-12)
        assert got[part].forecast == pytest.approx(best[2], rel=1e-9, abs=1e-12)


def test_demand_classes(spark):
    got = {r.part_id: r for r in fc.demand_classification(series_frame(spark, SERIES), LO, HI).collect()}
    assert got["P5"].category == "no_demand" and got["P5"].adi is None
    assert got["P2"].category == "smooth"
    p1 = dense(SERIES["P1"])
    pos = p1[p1 > 0]
    assert got["P1"].adi == pytest.approx(N_DAYS / len(pos))
    assert got["P1"].cv2 == pytest.approx(pos.var() / pos.mean() ** 2)


def test_seasonal_naive_repeats_last_season(spark):
    df = series_frame(spark, SERIES)
    out = fc.forecast_per_part(df, fc.seasonal_naive(30), 30, date_min=LO, date_end=HI).toPandas()
    for part, pts in SERIES.items():
        got = out[out.part_id == part].sort_values("step").forecast.to_numpy()
        assert np.array_equal(got, dense(pts)[-30:])


def test_approx_daily_quantiles_within_rank_tolerance(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {r.part_id: r for r in jobs.approx_daily_quantiles(spark, base).collect()}
    dense_rows = jobs.fill_daily_gaps(spark, base).toPandas()
    for part, g in dense_rows.groupby("part_id"):
        values = np.sort(g.consumption.to_numpy())
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            value = getattr(got[part], col)
            target = math.ceil(q * n)
            ranks = np.flatnonzero(values == value) + 1
            assert len(ranks), (part, col, value)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n


def test_approx_part_activity_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = jobs.approx_part_activity(spark, base).toPandas().set_index("part_id")
    ledger = pd.read_parquet(os.path.join(base, "movements.parquet"))
    exact = ledger.groupby("part_id").agg(
        n_rows=("part_id", "size"), movements=("movement_id", "nunique"), days=("process_date", "nunique")
    )
    assert (got.loc[exact.index, "n_rows"] == exact.n_rows).all()
    for est, true in (("approx_movements", "movements"), ("approx_active_days", "days")):
        e, t = got.loc[exact.index, est].astype(float), exact[true].astype(float)
        small = t <= 100
        assert (e[small] == t[small]).all()
        rel = (e - t).abs() / t.clip(lower=1)
        assert (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.99


def test_an_empty_movement_id_is_an_id(spark):
    from sparecast.operators.approx import part_activity

    rows = [("p", "", D(2023, 1, 1)), ("p", "m1", D(2023, 1, 1)), ("p", None, D(2023, 1, 2)), ("p", "", D(2023, 1, 3))]
    row = part_activity(spark.createDataFrame(rows, "part_id string, movement_id string, process_date date")).first()
    assert (row.n_rows, row.approx_movements, row.approx_active_days) == (4, 2, 3)

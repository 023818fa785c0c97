"""One forecasting model learned across all parts.

Training examples are (part, origin) pairs for a list of past origins, the
latest one full horizon before the prediction cutoff.  Features summarise
the part's daily consumption before the origin (recent sums over several
windows, demand days, recency); labels are the 30/60/90-day totals after it,
computed like the horizon actuals.  One linear regression per horizon is
fitted with Spark ML (L-BFGS, gradients summed across the cluster) under a
Huber loss, so the rare mis-booked spikes among the labels do not drag every
forecast up; forecasts are floored at 0.

Only ledger lines dated on or before the cutoff and booked before the end
of the cutoff day are read, for features and labels alike, so nothing that
was unknown at the cutoff leaks into the forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.config import HORIZONS
from sparecast.functions.expressions import date_lit
from sparecast.operators.series import daily_consumption, known_by
from sparecast.session import work_dir

FEATURE_WINDOWS: tuple[int, ...] = (7, 28, 91, 182, 364)
"""Trailing windows, in days, whose consumption totals are features."""


def training_origins(cutoff: dt.date, n_origins: int = 12, spacing: int = 30, horizon: int = 90) -> list[dt.date]:
    """Past origins whose whole label horizon ends on or before ``cutoff``."""
    last = cutoff - dt.timedelta(days=horizon)
    return [last - dt.timedelta(days=spacing * k) for k in range(n_origins)]


def _features(daily: DataFrame, origins: Sequence[dt.date], horizons: Sequence[int]) -> DataFrame:
    """Feature and label sums per (part, origin).

    Each daily row is copied only to the origins whose windows it falls in,
    by an in-row ``explode`` over the fixed origin list, then summed per
    (part, origin) with partial aggregation.
    """
    lookback, ahead = max(FEATURE_WINDOWS), max(horizons)
    origin_array = F.array(*[date_lit(o) for o in sorted(origins)])
    d = F.col("process_date")
    near = F.filter(
        origin_array, lambda o: (d > F.date_sub(o, lookback)) & (d <= F.date_add(o, ahead))
    )
    rows = daily.select("part_id", "process_date", "consumption", F.explode(near).alias("origin"))
    age = F.datediff(F.col("origin"), d)
    before = age >= 0

    def window_sum(days: int) -> Column:
        return F.coalesce(F.sum(F.when(before & (age < days), F.col("consumption"))), F.lit(0.0))

    # Window totals enter on a log scale, so a single mis-booked spike moves a
    # forecast by a bounded amount instead of in proportion to its size.
    aggs = [F.log1p(F.greatest(window_sum(w), F.lit(0.0))).alias(f"sum_{w}") for w in FEATURE_WINDOWS]
    aggs += [
        F.count(F.when(before & (age < 91) & (F.col("consumption") > 0), F.lit(1))).cast("double").alias("days_91"),
        F.coalesce(F.min(F.when(before & (F.col("consumption") > 0), age)), F.lit(lookback)).cast("double").alias("recency"),
    ]
    aggs += [
        F.coalesce(F.sum(F.when((age < 0) & (-age <= h), F.col("consumption"))), F.lit(0.0)).alias(f"label_{h}d")
        for h in horizons
    ]
    return rows.groupBy("part_id", "origin").agg(*aggs)


FEATURE_COLUMNS = [f"sum_{w}" for w in FEATURE_WINDOWS] + ["days_91", "recency"]


def learned_global_forecast(
    ledger: DataFrame,
    cutoff: dt.date,
    horizons: Sequence[int] = HORIZONS,
    origins: Sequence[dt.date] | None = None,
) -> DataFrame:
    """``part_id, forecast_30d, forecast_60d, forecast_90d`` for every part seen by the cutoff."""
    origins = list(origins or training_origins(cutoff, horizon=max(horizons)))
    if max(origins) > cutoff - dt.timedelta(days=max(horizons)):
        raise ValueError("a training origin's labels would reach past the cutoff")
    dated = ledger.where(F.col("process_date") <= date_lit(cutoff))
    known = known_by(dated, cutoff)
    daily = daily_consumption(known.select("part_id", "process_date", "movement_id", "usage"))
    # Training reads the features many times; the ledger is read for them once.
    path = f"{work_dir(ledger.sparkSession, 'learned_features')}/features"
    _features(daily, [*origins, cutoff], horizons).write.parquet(path)
    table = ledger.sparkSession.read.parquet(path)
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")

    train = assembler.transform(table.where(F.col("origin") != date_lit(cutoff)))
    # Every part dated by the cutoff gets a forecast; one whose lines were all
    # booked later, or long ago, has no history in the windows: its totals are
    # zero and its last demand lies at least the longest window back.
    idle = {"recency": float(max(FEATURE_WINDOWS))}
    parts = dated.select("part_id").distinct()
    at_cutoff = parts.join(table.where(F.col("origin") == date_lit(cutoff)), "part_id", "left").select(
        "part_id", *[F.coalesce(F.col(c), F.lit(idle.get(c, 0.0))).alias(c) for c in FEATURE_COLUMNS]
    )
    scored = assembler.transform(at_cutoff)
    for h in horizons:
        model = LinearRegression(
            featuresCol="features",
            labelCol=f"label_{h}d",
            predictionCol=f"raw_{h}d",
            loss="huber",
            solver="l-bfgs",
            maxIter=200,
        ).fit(train)
        scored = model.transform(scored)
    return scored.select(
        "part_id", *[F.greatest(F.col(f"raw_{h}d"), F.lit(0.0)).alias(f"forecast_{h}d") for h in horizons]
    )

"""Make forecasts of parts, of part types and of the whole agree."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.config import HORIZONS
from sparecast.operators.forecast import smoothing_parameter_search


def consistent_forecasts(parts: DataFrame, groups: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Forecasts that add up, as near as possible to the given ones.

    ``parts`` has ``part_id``, ``part_type`` and ``forecast_30d, ...``; ``groups`` has the
    forecasts of each type and, with a null ``part_type``, of all parts together.  Returns
    all of them as ``level`` ('part', 'type' or 'all'), ``part_type``, ``part_id`` and the
    changed forecasts.  Of all forecasts that add up, these have the smallest sum of squared
    changes, each divided by the forecast that it changes.

    With these weights the parts of a type all change by the same factor.  So a type with
    forecast t, whose parts add up to p, acts like one number with the weight
    v = p * t / (p + t), and the solution for all levels follows from the sum of these
    weights: types are one aggregation, and parts get their factor by a join.
    """
    columns = [f"forecast_{h}d" for h in horizons]

    def floored(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*keys, *[F.greatest(c, F.lit(0.0)).alias(c) for c in columns])

    parts, groups = floored(parts, "part_id", "part_type"), floored(groups, "part_type")
    summed = parts.groupBy("part_type").agg(*[F.sum(c).alias(f"parts_{c}") for c in columns])
    is_type = F.col("part_type").isNotNull()

    def weight(c: str) -> Column:
        p, t = F.col(f"parts_{c}"), F.col(c)
        return F.when(is_type & (p > 0) & (t > 0), p / (p + t) * t).otherwise(0.0)

    every = Window.partitionBy(F.lit(0))  # one row for each type, and that of all parts

    def agreed(c: str) -> Column:
        whole = F.max(F.when(~is_type, F.col(c))).over(every)
        return F.when(whole > 0, 3 * weight(c) * (whole / (whole + F.sum(weight(c)).over(every)))).otherwise(0.0)

    sums = [F.col(f"parts_{c}") for c in columns]
    types = groups.join(summed, "part_type", "left").select("part_type", *sums, *[agreed(c).alias(c) for c in columns])
    types = types.where(is_type & sums[0].isNotNull())
    factor = [F.when(F.col(f"parts_{c}") > 0, F.col(c) / F.col(f"parts_{c}")).otherwise(0.0).alias(f"factor_{c}") for c in columns]
    changed = parts.join(types.select("part_type", *factor), "part_type")
    none = F.lit(None)
    return (
        changed.select(F.lit("part").alias("level"), "part_type", "part_id", *[(F.col(c) * F.col(f"factor_{c}")).alias(c) for c in columns])
        .unionByName(types.select(F.lit("type").alias("level"), "part_type", none.cast("string").alias("part_id"), *columns))
        .unionByName(
            types.agg(*[F.sum(c).alias(c) for c in columns]).select(
                F.lit("all").alias("level"), none.cast("int").alias("part_type"), none.cast("string").alias("part_id"), *columns
            )
        )
    )


def group_forecasts(
    daily: DataFrame, parts: DataFrame, date_min: dt.date, date_end: dt.date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Forecasts of the summed consumption of each ``part_type``, and with a null type of all ``parts``.

    Exponential smoothing with the weight that fits each sum best; a type that did not move gets 0.
    """
    levels = F.explode(F.array("part_type", F.lit(None).cast("int"))).alias("part_type")
    moved = daily.join(parts.select("part_id", "part_type"), "part_id").select(levels, "process_date", "consumption")
    summed = moved.groupBy("part_type", "process_date").agg(F.sum("consumption").alias("consumption"))
    series = summed.select(F.coalesce(F.col("part_type").cast("string"), F.lit("all")).alias("part_id"), "process_date", "consumption")
    smoothed = smoothing_parameter_search(series, date_min, date_end).select(F.col("part_id").alias("name"), "forecast")
    every = parts.select("part_type").distinct().select(levels).distinct()
    level = every.join(smoothed, F.coalesce(F.col("part_type").cast("string"), F.lit("all")) == F.col("name"), "left")
    return level.select("part_type", *[(h * F.coalesce("forecast", F.lit(0.0))).alias(f"forecast_{h}d") for h in horizons])

"""Forecasts for parts that are too new to have a history of their own.

A new part's first weeks are compared with the first weeks of older parts, and its forecast is
the mean of what the nearest of these consumed when they were as old.  The search is exact:
blocks of new parts are sent to all tasks, each task compares them with its older parts, eight
numbers each, and returns only the nearest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.config import HORIZONS
from sparecast.functions.expressions import date_lit

WEEKS = 8
NEIGHBOURS = 10
BLOCK = 20_000
"""New parts that are compared at once; they are all the driver holds."""
_AT_ONCE = 2_000_000


def days_of_life(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """Daily rows up to ``cutoff`` with ``first`` (the part's first day) and ``day`` (1 on that day)."""
    known = daily.where(F.col("process_date") <= date_lit(cutoff))
    first = F.min("process_date").over(Window.partitionBy("part_id"))
    return known.select("part_id", first.alias("first"), "process_date", "consumption").select(
        "part_id", "first", (F.datediff("process_date", "first") + 1).alias("day"), "consumption"
    )


def first_weeks(life: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """``part_id, first`` and the array ``profile`` of what the part consumed in each of its first weeks."""
    week = F.floor((F.col("day") - 1) / 7)
    totals = [F.coalesce(F.sum(F.when(week == n, F.col("consumption"))), F.lit(0.0)) for n in range(weeks)]
    return life.where(F.col("day") <= 7 * weeks).groupBy("part_id", "first").agg(F.array(*totals).alias("profile"))


def _nearest(profiles: np.ndarray, others: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and squared distances of the ``most`` nearest of ``others`` to each row of ``profiles``."""
    places, distances = [], []
    for some in np.array_split(profiles, -(-len(profiles) * len(others) // _AT_ONCE)):
        square = sum((some[:, [k]] - others[:, k]) ** 2 for k in range(profiles.shape[1]))
        # A copy, as a view would keep the places of all others in memory.
        best = np.argpartition(square, min(most, len(others)) - 1, axis=1)[:, :most].copy()
        places.append(best)
        distances.append(np.take_along_axis(square, best, 1))
    return np.concatenate(places), np.concatenate(distances)


def nearest_profiles(new: DataFrame, older: DataFrame, most: int = NEIGHBOURS, block: int = BLOCK) -> DataFrame:
    """``part_id``, ``neighbour`` and ``distance`` (squared) of the ``most`` older parts with the nearest ``profile``."""
    spark = new.sparkSession
    found = spark.createDataFrame([], "part_id string, neighbour string, distance double")

    def compared(some: Sequence) -> DataFrame:
        shared = spark.sparkContext.broadcast((pa.array([r["part_id"] for r in some]), np.array([r["profile"] for r in some], float)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, profiles = shared.value
            for batch in batches:
                if batch.num_rows:
                    others = batch.column("profile").flatten().to_numpy().reshape(batch.num_rows, -1)
                    place, distance = _nearest(profiles, others, most)
                    own = ids.take(pa.array(np.repeat(np.arange(len(ids)), place.shape[1])))
                    columns = [own, batch.column("part_id").take(pa.array(place.ravel())), pa.array(distance.ravel())]
                    yield pa.RecordBatch.from_arrays(columns, names=["part_id", "neighbour", "distance"])

        return older.select("part_id", "profile").mapInArrow(run, found.schema)

    some = []
    for row in new.select("part_id", "profile").toLocalIterator():
        some.append(row)
        if len(some) == block:
            found, some = found.unionByName(compared(some)), []
    if some:
        found = found.unionByName(compared(some))
    order = Window.partitionBy("part_id").orderBy("distance", "neighbour")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def new_part_forecast(
    life: DataFrame,
    cutoff: dt.date,
    new: tuple[dt.date, dt.date],
    older: tuple[dt.date, dt.date],
    *,
    weeks: int = WEEKS,
    most: int = NEIGHBOURS,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """``part_id, neighbours, forecast_30d, ...`` for each part whose first day lies in the range ``new``.

    ``life`` is the stored result of :func:`days_of_life`.  New parts are at least ``7 * weeks``
    days old at ``cutoff``.  Older parts, which started in the range ``older``, have to be older
    than the oldest new part by the longest horizon.
    """
    profiles = first_weeks(life, weeks)
    new, older = (profiles.where(F.col("first").between(*map(date_lit, days))) for days in (new, older))
    near = nearest_profiles(new, older, most).select("part_id", "neighbour", "place")
    aged = near.join(new.select("part_id", (F.datediff(date_lit(cutoff), "first") + 1).alias("age")), "part_id")
    lived = life.select(F.col("part_id").alias("neighbour"), "day", "consumption")
    later = aged.join(lived, "neighbour").where((F.col("day") > F.col("age")) & (F.col("day") <= F.col("age") + max(horizons)))
    totals = later.groupBy("part_id").agg(
        *[F.sum(F.when(F.col("day") <= F.col("age") + h, F.col("consumption"))).alias(f"total_{h}") for h in horizons]
    )
    listed = near.groupBy("part_id").agg(F.array_sort(F.collect_list(F.struct("place", "neighbour")))["neighbour"].alias("neighbours"))
    rows = new.select("part_id").join(listed, "part_id", "left").join(totals, "part_id", "left")
    mean = [F.when(F.size("neighbours") > 0, F.coalesce(f"total_{h}", F.lit(0.0)) / F.size("neighbours")).alias(f"forecast_{h}d") for h in horizons]
    return rows.select("part_id", F.coalesce("neighbours", F.array().cast("array<string>")).alias("neighbours"), *mean)

"""Movements far larger than what is usual for their part.

A part's typical size is the exact median over all of its movements.  One part may hold a
large share of the ledger, so its movements are never sorted in one task: quantile sketches,
merged over all tasks, first give two sizes between which the median must lie, and only the
movements between them are counted by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.operators.skew import join_groups

ACCURACY = 10_000
"""The sketch's ranks are wrong by at most one in so many."""

TOLERANCE = 1e-9


def movement_sizes(ledger: DataFrame) -> DataFrame:
    """Average usage of each movement per part and day, without those of no or zero usage.

    Rows without a movement id are one movement per part and day.
    """
    moved = ledger.groupBy("part_id", "process_date", "movement_id").agg(F.avg("usage").alias("usage"))
    return moved.where(F.col("usage") != 0)


def median_per_key(rows: DataFrame, key: str, value: str, accuracy: int = ACCURACY) -> DataFrame:
    """``key``, ``n`` (rows) and the exact ``median`` of ``value``, the mean of the two middle values of an even number.

    ``rows`` is a stored table without null values.  Per key, only about five in
    ``accuracy`` of its rows, and rows of equal value as one, come together in a task.
    """
    margin = 2 / accuracy
    ends = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    sketched = rows.groupBy(key).agg(F.count("*").alias("n"), ends.alias("ends"))
    placed = join_groups(rows.select(key, value), sketched, [key], "n")
    low, high = F.col("ends")[0], F.col("ends")[1]
    # All values below the two ends count as one that stands before them.
    near = placed.where(F.col(value) <= high).groupBy(key, "n", F.when(F.col(value) >= low, F.col(value)).alias("value"))
    ranked = near.count().withColumn("upto", F.sum("count").over(Window.partitionBy(key).orderBy(F.asc_nulls_first("value"))))

    def at(rank) -> F.Column:
        return F.min(F.when(F.col("upto") >= rank, F.col("value")))

    middle = (at(F.floor((F.col("n") + 1) / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2
    return ranked.groupBy(key, "n").agg(middle.alias("median"))


def unusual_usage(sizes: DataFrame, least_ratio: float = 100.0) -> DataFrame:
    """Movements at least ``least_ratio`` times their part's typical size.

    ``sizes`` is the stored result of :func:`movement_sizes`.  Returned goods are judged by
    size and keep their sign.
    """
    rows = sizes.withColumn("size", F.abs("usage"))
    typical = median_per_key(rows, "part_id", "size")
    found = join_groups(rows, typical, ["part_id"], "n").withColumn("ratio", F.col("size") / F.col("median"))
    return found.where(F.col("ratio") >= least_ratio - TOLERANCE).select(
        "part_id", "process_date", "movement_id", "usage", F.col("median").alias("typical_usage"), "ratio"
    )

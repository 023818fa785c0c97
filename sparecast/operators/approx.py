"""Approximate per-part summaries for sizing and triage at scale.

Distinct counts use mergeable theta sketches (``theta_sketch_agg``): each
task keeps a small sketch per part and sketches are unioned after the
shuffle, so a part with billions of rows costs one sketch, not a distinct
shuffle.  The sketch keeps whole 64-bit hashes until it is full, so counts
below its size come out exact.  Quantiles use Spark's ``percentile_approx`` over each
part's gap-free window, whose size is fixed by the window length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.operators.series import fill_daily_gaps

SKETCH_LG_K = 14
"""Sketch size: 2^14 hashes, about 0.8% standard error for larger counts."""


def part_activity(ledger: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact rows, approximate distinct movements and active days per part."""
    sketches = ledger.groupBy("part_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        # The sketch would leave out an empty id, but not its hash.
        F.theta_sketch_agg(F.when(F.col("movement_id").isNotNull(), F.xxhash64("movement_id")), lg_k).alias("movements_sketch"),
        F.theta_sketch_agg(F.unix_date(F.col("process_date")), lg_k).alias("days_sketch"),
    )
    return sketches.select(
        "part_id",
        "n_rows",
        F.theta_sketch_estimate("movements_sketch").alias("approx_movements"),
        F.theta_sketch_estimate("days_sketch").alias("approx_active_days"),
    )


def daily_quantiles(
    daily: DataFrame, date_min: dt.date, date_end: dt.date, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of each part's daily values (zeros included)."""
    dense = fill_daily_gaps(daily, date_min, date_end)
    q = F.percentile_approx("consumption", [0.5, 0.9], accuracy)
    return dense.groupBy("part_id").agg(q.alias("q")).select(
        "part_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )

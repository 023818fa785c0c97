"""How far a leaderboard depends on single parts: every score again with one part left out.

A score is made of sums, so a part is left out by taking its terms away from them.  Subtracting
floating-point numbers would leave only rounding errors when that part's values dwarf all
others.  The values are therefore divided by the largest one and summed as decimals, where
taking a term away is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.config import HORIZONS

_EXACT = "decimal(38,28)"


def scores_without_each_part(rows: DataFrame, models: Sequence[str], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """``part_id, model, r2, rank`` for every part of ``rows`` and every one of ``models``, that part left out.

    ``rows`` are scored rows (``model, part_id, y_30, f_30, ...``), at most one for each
    model and part; rows with a null value are not scored.  A model without a row for the
    part keeps its score.  One with fewer than two rows left has none.
    """
    scored = rows.dropna(subset=[f"{c}_{h}" for h in horizons for c in "yf"])
    largest = scored.groupBy("model").agg(
        *[F.greatest(F.max(F.abs(f"y_{h}")), F.max(F.abs(F.col(f"y_{h}") - F.col(f"f_{h}")))).alias(f"top_{h}") for h in horizons],
        *[F.min(f"y_{h}").alias(f"min_{h}") for h in horizons],
        *[F.max(f"y_{h}").alias(f"max_{h}") for h in horizons],
    )

    def terms(h: int) -> list[Column]:
        top = F.when(F.col(f"top_{h}") > 0, F.col(f"top_{h}")).otherwise(1.0)
        y, miss = F.col(f"y_{h}") / top, (F.col(f"y_{h}") - F.col(f"f_{h}")) / top
        exact = {"sum": y, "squares": y * y, "misses": miss * miss}
        ends = {"lowest": F.col(f"y_{h}") == F.col(f"min_{h}"), "highest": F.col(f"y_{h}") == F.col(f"max_{h}")}
        return [c.cast(_EXACT).alias(f"{name}_{h}") for name, c in exact.items()] + [c.cast("long").alias(f"{name}_{h}") for name, c in ends.items()]

    parts = scored.join(largest, "model").select("model", "part_id", F.lit(1).cast("long").alias("n"), *[t for h in horizons for t in terms(h)])
    names = [c for c in parts.columns if c not in ("model", "part_id")]
    totals = parts.groupBy("model").agg(*[F.sum(c).alias(f"all_{c}") for c in names])

    every = parts.select("part_id").distinct().select("part_id", F.explode(F.array(*[F.lit(m) for m in models]).cast("array<string>")).alias("model"))
    left = every.join(parts, ["part_id", "model"], "left").join(totals, "model", "left").select(
        "part_id", "model", *[(F.coalesce(f"all_{c}", F.lit(0)) - F.coalesce(c, F.lit(0))).alias(c) for c in names]
    )

    def r2(h: int) -> Column:
        n, total = F.col("n"), F.col(f"sum_{h}").cast("double")
        spread = F.col(f"squares_{h}").cast("double") - total * total / n
        misses = F.col(f"misses_{h}")
        constant = (F.col(f"lowest_{h}") == n) | (F.col(f"highest_{h}") == n)
        return F.when(constant, F.when(misses == 0, 1.0).otherwise(0.0)).otherwise(1 - misses.cast("double") / spread)

    mean = sum((r2(h) for h in horizons), F.lit(0.0)) / len(horizons)
    scores = left.select("part_id", "model", F.when(F.col("n") >= 2, mean).alias("r2"))
    order = Window.partitionBy("part_id").orderBy(F.desc_nulls_last("r2"))
    return scores.withColumn("rank", F.when(F.col("r2").isNotNull(), F.rank().over(order)).cast("int"))

"""How sure the order of a leaderboard is, by scoring it on parts drawn at random.

A draw picks as many parts as there are, with repeats.  Parts are dealt to tasks by their id.
How many of a draw's picks fall to each task follows from the seed alone, so every task draws
among its own parts and the picks of all tasks together are those of one draw from all parts.
A part picked k times counts k times in the sums that make up each model's score; the tasks
return only these sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.config import HORIZONS

DRAWS = 4000
PARTS_PER_TASK = 10_000
_DRAWS_AT_ONCE = 200


def drawn_scores(
    rows: DataFrame, horizons: Sequence[int] = HORIZONS, draws: int = DRAWS, seed: int = 0, parts_per_task: int = PARTS_PER_TASK
) -> DataFrame:
    """``draw, model, r2`` of scored rows (``model, part_id, y_30, f_30, ...``), for draws in which the model has a score."""
    values = [f"{c}_{h}" for h in horizons for c in "yf"]
    rows = rows.dropna(subset=values)
    parts = rows.select("part_id").distinct().count()
    tasks = -(-parts // parts_per_task) or 1
    dealt = rows.withColumn("task", F.pmod(F.xxhash64("part_id"), F.lit(tasks)).cast("int"))
    sizes = np.zeros(tasks, np.int64)
    for task, n in dealt.groupBy("task").agg(F.count_distinct("part_id")).collect():
        sizes[task] = n
    sums = [f"{name}_{h}" for h in horizons for name in ("sum", "squares", "misses")]

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        task = int(group["task"].iloc[0])
        picks = np.random.default_rng(seed).multinomial(parts, sizes / parts, size=draws)[:, task]
        own = np.random.default_rng([seed, task])
        part = np.unique(group["part_id"], return_inverse=True)[1]
        terms = {}
        for model, index in group.groupby("model").indices.items():
            some = group.iloc[index]
            columns = [np.ones(len(some))]
            for h in horizons:
                y, f = some[f"y_{h}"].to_numpy(), some[f"f_{h}"].to_numpy()
                columns += [y, y * y, (y - f) ** 2]
            terms[model] = part[index], np.stack(columns, 1)
        out = []
        for first in range(0, draws, _DRAWS_AT_ONCE):
            some = picks[first : first + _DRAWS_AT_ONCE]
            times = np.stack([np.bincount(own.integers(sizes[task], size=n), minlength=sizes[task]) for n in some]).astype(float)
            for model, (at, of_model) in terms.items():
                found = pd.DataFrame(times[:, at] @ of_model, columns=["n", *sums])
                out.append(found.assign(draw=np.arange(first, first + len(some)), model=model))
        return pd.concat(out)

    schema = ", ".join(f"{c} double" for c in ["n", *sums]) + ", draw int, model string"
    drawn = dealt.select("task", "part_id", "model", *values).groupBy("task").applyInPandas(draw, schema)
    total = drawn.groupBy("draw", "model").agg(*[F.sum(c).alias(c) for c in ["n", *sums]]).where("n >= 2")

    def r2(h: int) -> Column:
        spread = F.col(f"squares_{h}") - F.col(f"sum_{h}") * F.col(f"sum_{h}") / F.col("n")
        constant = spread <= 1e-13 * F.col(f"squares_{h}")  # nothing but rounding errors
        return F.when(constant, F.when(F.col(f"misses_{h}") == 0, 1.0).otherwise(0.0)).otherwise(1 - F.col(f"misses_{h}") / spread)

    return total.select("draw", "model", (sum((r2(h) for h in horizons), F.lit(0.0)) / len(horizons)).alias("r2"))


def certainty_of_models(rows: DataFrame, models: Sequence[str], horizons: Sequence[int] = HORIZONS, draws: int = DRAWS, **options) -> DataFrame:
    """``model, first_share, beats_baseline_share, r2_low, r2_high`` for each of ``models``.

    A model is first in a draw if no other has a higher score.  The baseline is beaten unless
    its score is strictly higher.  Nine in ten of a model's scores lie from ``r2_low`` to
    ``r2_high``.
    """
    every = rows.sparkSession.range(draws).select(
        F.col("id").cast("int").alias("draw"), F.explode(F.array(*[F.lit(m) for m in models])).alias("model")
    )
    scores = every.join(drawn_scores(rows, horizons, draws, **options), ["draw", "model"], "left")
    draw = Window.partitionBy("draw")
    compared = scores.select(
        "model",
        "r2",
        F.coalesce(F.col("r2") >= F.max("r2").over(draw), F.lit(False)).alias("first"),
        F.coalesce(F.max(F.when(F.col("model") == "baseline", F.col("r2"))).over(draw) > F.col("r2"), F.lit(False)).alias("beaten"),
    )
    ends = F.percentile("r2", F.array(F.lit(0.05), F.lit(0.95)))
    share = compared.groupBy("model").agg(
        F.avg(F.col("first").cast("double")).alias("first_share"), F.avg((~F.col("beaten")).cast("double")).alias("beats"), ends.alias("ends")
    )
    beats = F.when(F.col("model") != "baseline", F.col("beats"))
    return share.select("model", "first_share", beats.alias("beats_baseline_share"), F.col("ends")[0].alias("r2_low"), F.col("ends")[1].alias("r2_high"))

"""Comparison, R² scoring and verdicts.

R² per horizon is ``1 - SS_res / SS_tot`` over the scored rows.  SS_tot is
``n * var_pop(y)``, which Spark accumulates with a numerically stable merge,
so one partial-then-final aggregation scores any number of parts.  Constant
actuals give 1 for a perfect forecast and 0 otherwise; fewer than two rows
give NULL.  (``regr_r2`` is the squared correlation and ignores bias, so it is
not used.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.config import HORIZONS

SCORE_COLUMNS = ["model", "n_parts", "r2_30d", "r2_60d", "r2_90d", "r2"]


def compare_forecasts(
    actuals: DataFrame, baseline: DataFrame, candidate: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Actuals, stored baseline and candidate side by side (inner joins).

    A part with k stored baseline rows appears k times.
    """
    cols = (
        ["part_id"]
        + [f"actual_{h}d" for h in horizons]
        + [f"baseline_{h}d" for h in horizons]
        + [f"candidate_{h}d" for h in horizons]
    )
    return actuals.join(baseline, "part_id").join(candidate, "part_id").select(*cols)


def scored_rows(
    actuals: DataFrame,
    forecasts: DataFrame,
    model: str | Column,
    prefix: str,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Inner join of actuals and one model's totals: ``model, y_h.., f_h..``."""
    model_col = F.lit(model) if isinstance(model, str) else model
    joined = actuals.join(forecasts, "part_id")
    return joined.select(
        model_col.alias("model"),
        "part_id",
        *[F.col(f"actual_{h}d").cast("double").alias(f"y_{h}") for h in horizons],
        *[F.col(f"{prefix}_{h}d").cast("double").alias(f"f_{h}") for h in horizons],
    )


def _required(c: Column, what: str, columns: Sequence[str]) -> Column:
    """``c``, or a job failure naming the model and part when it is NULL."""
    where = [F.lit("cannot score model "), F.col("model")] if "model" in columns else [F.lit("cannot score")]
    if "part_id" in columns:
        where += [F.lit(", part "), F.col("part_id")]
    message = F.concat(*where, F.lit(f": {what} is null"))
    return F.when(c.isNull(), F.raise_error(message)).otherwise(c)


def r2_by_model(
    rows: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    *,
    nulls: str = "fail",
    keys: Sequence[str] = ("model",),
    with_bias: bool = False,
) -> DataFrame:
    """R² per horizon and their mean for each model (or each group of ``keys``).

    ``nulls="fail"`` stops the job when a scored value is null;
    ``nulls="drop"`` leaves such rows out (and out of ``n_parts``).
    """
    if nulls not in ("fail", "drop"):
        raise ValueError(f"nulls must be 'fail' or 'drop', not {nulls!r}")
    # Rows are left out with conditional aggregates rather than a filter: a
    # filter on forecast columns would be pushed below the joins and
    # re-evaluate the forecast expressions on every input row.
    keep = F.lit(True)
    if nulls == "drop":
        for h in horizons:
            keep = keep & F.col(f"y_{h}").isNotNull() & F.col(f"f_{h}").isNotNull()

    def value(name: str) -> Column:
        what = f"{'actual' if name.startswith('y_') else 'forecast'} {name[2:]}-day total"
        return F.col(name) if nulls == "drop" else _required(F.col(name), what, rows.columns)

    def kept(c: Column) -> Column:
        return F.when(keep, c) if nulls == "drop" else c

    aggs = [F.count(kept(F.lit(1))).alias("n_parts")]
    for h in horizons:
        y, f = value(f"y_{h}"), value(f"f_{h}")
        aggs += [
            F.sum(kept((y - f) * (y - f))).alias(f"ss_res_{h}"),
            F.var_pop(kept(y)).alias(f"var_{h}"),
            F.min(kept(y)).alias(f"min_{h}"),
            F.max(kept(y)).alias(f"max_{h}"),
        ]
        if with_bias:
            aggs.append(F.coalesce(F.sum(kept(f - y)), F.lit(0.0)).alias(f"bias_{h}d"))
    stats = rows.groupBy(*keys).agg(*aggs)

    def r2(h: int) -> Column:
        ss_res, n = F.col(f"ss_res_{h}"), F.col("n_parts")
        return (
            F.when(n < 2, F.lit(None).cast("double"))
            .when(F.col(f"min_{h}") == F.col(f"max_{h}"), F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - ss_res / (n * F.col(f"var_{h}")))
        ).alias(f"r2_{h}d")

    bias = [f"bias_{h}d" for h in horizons] if with_bias else []
    scored = stats.select(*keys, "n_parts", *[r2(h) for h in horizons], *bias)
    mean = sum((F.col(f"r2_{h}d") for h in horizons), F.lit(0.0)) / F.lit(float(len(horizons)))
    return scored.withColumn("r2", mean)


def model_names(spark, names: Sequence[str]) -> DataFrame:
    """A one-column frame of model names, built in the JVM."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("model"))


def score_models(
    rows: DataFrame,
    models: Sequence[str] | DataFrame,
    horizons: Sequence[int] = HORIZONS,
    *,
    nulls: str = "fail",
) -> DataFrame:
    """Scores for the given models (names, or a frame with a ``model`` column).

    A model without scored rows still gets a row, with n_parts 0 and NULL R².
    """
    scores = r2_by_model(rows, horizons, nulls=nulls)
    if isinstance(models, DataFrame):
        names = models.select("model").distinct()
    else:
        names = model_names(rows.sparkSession, models)
    return names.join(scores, "model", "left").select(
        "model",
        F.coalesce(F.col("n_parts"), F.lit(0).cast("long")).alias("n_parts"),
        *[f"r2_{h}d" for h in horizons],
        "r2",
    )


def score_r2(
    actuals: DataFrame, baseline: DataFrame, candidate: DataFrame, horizons: Sequence[int] = HORIZONS, *, nulls: str = "fail"
) -> DataFrame:
    """Two score rows, ``baseline`` and ``candidate``, each over the parts that it has a forecast for."""
    def forecasts(df: DataFrame, model: str) -> DataFrame:
        return df.select(
            "part_id", F.lit(model).alias("model"), *[F.col(f"{model}_{h}d").cast("double").alias(f"forecast_{h}d") for h in horizons]
        )

    # One join for both, so the actuals are worked out once.
    both = forecasts(baseline, "baseline").unionByName(forecasts(candidate, "candidate"))
    rows = scored_rows(actuals, both, F.col("model"), "forecast", horizons)
    return score_models(rows, ["baseline", "candidate"], horizons, nulls=nulls)


def score_common_parts(compared: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Score both models on exactly the rows of the comparison table."""
    def rows_for(model: str) -> DataFrame:
        return compared.select(
            F.lit(model).alias("model"),
            *[F.col(f"actual_{h}d").cast("double").alias(f"y_{h}") for h in horizons],
            *[F.col(f"{model}_{h}d").cast("double").alias(f"f_{h}") for h in horizons],
        )

    rows = rows_for("baseline").unionByName(rows_for("candidate"))
    return score_models(rows, ["baseline", "candidate"], horizons)


def pick_winner(scores: DataFrame) -> DataFrame:
    """``baseline_r2, candidate_r2, winner``: the baseline needs a strictly higher R²."""
    pivot = scores.agg(
        F.max(F.when(F.col("model") == "baseline", F.col("r2"))).alias("baseline_r2"),
        F.max(F.when(F.col("model") == "candidate", F.col("r2"))).alias("candidate_r2"),
    )
    return pivot.withColumn(
        "winner",
        F.when(F.col("baseline_r2") > F.col("candidate_r2"), F.lit("baseline")).otherwise(F.lit("candidate")),
    )


def with_winner(scores: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """Attach the verdict to every score row of a (small) score table."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    b = F.max(F.when(F.col("model") == "baseline", F.col("r2"))).over(w)
    c = F.max(F.when(F.col("model") == "candidate", F.col("r2"))).over(w)
    return scores.withColumn("winner", F.when(b > c, F.lit("baseline")).otherwise(F.lit("candidate")))


def rank_models(scores: DataFrame) -> DataFrame:
    """rank = 1 + number of models with strictly higher R²; NULL for a NULL R²."""
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("r2").desc_nulls_last())
    return scores.withColumn(
        "rank", F.when(F.col("r2").isNotNull(), F.rank().over(w)).cast("int")
    )


def forecast_errors(compared: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Signed errors (forecast - actual) per compared row; positive is over-forecast."""
    return compared.select(
        "part_id",
        *[(F.col(f"baseline_{h}d") - F.col(f"actual_{h}d")).alias(f"err_baseline_{h}d") for h in horizons],
        *[
            (F.col(f"candidate_{h}d").cast("double") - F.col(f"actual_{h}d")).alias(f"err_candidate_{h}d")
            for h in horizons
        ],
    )


def part_level_winner(compared: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per row and horizon, which forecast came strictly closer to the actual."""
    def winner(h: int) -> Column:
        b = F.abs(F.col(f"baseline_{h}d") - F.col(f"actual_{h}d"))
        c = F.abs(F.col(f"candidate_{h}d").cast("double") - F.col(f"actual_{h}d"))
        return F.when(b < c, F.lit("baseline")).otherwise(F.lit("candidate")).alias(f"winner_{h}d")

    return compared.select("part_id", *[winner(h) for h in horizons])


def forecast_bias(compared: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Total signed error per model and horizon over the compared rows."""
    def bias(model: str, h: int) -> Column:
        diff = F.col(f"{model}_{h}d").cast("double") - F.col(f"actual_{h}d")
        return F.coalesce(F.sum(diff), F.lit(0.0)).alias(f"{model}_{h}")

    totals = compared.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[bias(m, h) for m in ("baseline", "candidate") for h in horizons],
    )
    per_model = F.array(
        *[
            F.struct(
                F.lit(m).alias("model"),
                *[F.col(f"{m}_{h}").alias(f"bias_{h}d") for h in horizons],
            )
            for m in ("baseline", "candidate")
        ]
    )
    return totals.select("n_rows", F.explode(per_model).alias("m")).select(
        "m.model", "n_rows", *[f"m.bias_{h}d" for h in horizons]
    )


def accuracy_by_group(compared: DataFrame, groups: DataFrame, group_col: str, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """R² and total signed error of both models per group of parts.

    ``groups`` maps ``part_id`` to ``group_col`` (for example a demand
    class).  Rows with a NULL value are left out of that model's figures.
    """
    tagged = compared.join(groups.select("part_id", group_col), "part_id")

    def rows_for(model: str) -> DataFrame:
        return tagged.select(
            F.col(group_col),
            F.lit(model).alias("model"),
            *[F.col(f"actual_{h}d").cast("double").alias(f"y_{h}") for h in horizons],
            *[F.col(f"{model}_{h}d").cast("double").alias(f"f_{h}") for h in horizons],
        )

    rows = rows_for("baseline").unionByName(rows_for("candidate"))
    scores = r2_by_model(rows, horizons, nulls="drop", keys=(group_col, "model"), with_bias=True)
    return scores.select(
        group_col, "model", "n_parts", *[f"r2_{h}d" for h in horizons], "r2", *[f"bias_{h}d" for h in horizons]
    )

"""Horizon totals: cumulative consumption or forecast within 30/60/90 days.

Horizons are counted in days after the cutoff, not calendar months: the
30-day total covers cutoff+1 .. cutoff+30.  Every total is a conditional sum
inside one aggregation, so one pass gives all horizons.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.config import FORECAST_STEPS, HORIZONS
from sparecast.functions.expressions import date_lit, round_half_even


def horizon_actuals(
    holdout: DataFrame,
    date_end: dt.date,
    horizons: Sequence[int] = HORIZONS,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Actual consumption per part within each horizon after ``date_end``.

    ``holdout`` is a daily series after the cutoff.  Parts without holdout
    rows are absent unless ``parts`` is given, in which case every listed part
    gets a row and missing totals are 0.
    """
    totals = holdout.groupBy("part_id").agg(
        *[
            F.coalesce(
                F.sum(
                    F.when(
                        F.col("process_date") <= date_lit(date_end + dt.timedelta(days=h)),
                        F.col("consumption"),
                    )
                ),
                F.lit(0.0),
            ).alias(f"actual_{h}d")
            for h in horizons
        ]
    )
    if parts is None:
        return totals
    return parts.select("part_id").join(totals, "part_id", "left").select(
        "part_id", *[F.coalesce(F.col(f"actual_{h}d"), F.lit(0.0)).alias(f"actual_{h}d") for h in horizons]
    )


def step_horizon_totals(
    forecast: DataFrame,
    prefix: str,
    horizons: Sequence[int] = HORIZONS,
    *,
    rounded: bool = True,
) -> DataFrame:
    """Totals of long-form daily forecasts ``part_id, step, forecast``."""
    def total(h: int) -> Column:
        s = F.sum(F.when(F.col("step") <= F.lit(h), F.col("forecast")))
        s = F.coalesce(s, F.lit(0.0))
        return (round_half_even(F.round(s, 6)) if rounded else s).alias(f"{prefix}_{h}d")

    return forecast.groupBy("part_id").agg(*[total(h) for h in horizons])


def array_prefix_sum(arr: Column, n: int) -> Column:
    """Sum of elements 1..n of an array, added in order."""
    return F.aggregate(F.slice(arr, 1, n), F.lit(0.0), lambda acc, x: acc + x)


def array_horizon_totals(
    arr: Column, prefix: str, horizons: Sequence[int] = HORIZONS, *, rounded: bool = True
) -> list[Column]:
    """In-row horizon totals of an array of daily forecasts (no shuffle)."""
    out = []
    for h in horizons:
        s = array_prefix_sum(arr, h)
        out.append((round_half_even(s) if rounded else s).alias(f"{prefix}_{h}d"))
    return out


def complete_daily_list(arr: Column, steps: int = FORECAST_STEPS) -> Column:
    """True when a daily list is present, has ``steps`` elements and no NULL."""
    return arr.isNotNull() & (F.size(arr) == F.lit(steps)) & F.forall(arr, lambda x: x.isNotNull())


def submission_problem(arr: Column, steps: int = FORECAST_STEPS) -> Column:
    """First reason a daily list cannot be scored, or NULL when it can."""
    return (
        F.when(arr.isNull(), F.lit("null_list"))
        .when(F.size(arr) != F.lit(steps), F.lit("wrong_length"))
        .when(F.exists(arr, lambda x: x.isNull()), F.lit("null_element"))
    )


def horizon_forecasts(submissions: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """30/60/90-day totals of every usable submission, rounded half to even."""
    return submissions.where(complete_daily_list(F.col("daily"))).select(
        "submission_id",
        "model",
        "part_id",
        "cutoff",
        *array_horizon_totals(F.col("daily"), "forecast", horizons),
    )


def split_submissions(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined) submissions; together they hold every row once."""
    tagged = submissions.withColumn("reason", submission_problem(F.col("daily")))
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "submission_id",
        "model",
        "part_id",
        "reason",
        F.when(F.col("daily").isNotNull(), F.size("daily")).cast("int").alias("n_values"),
    )
    return usable, quarantined


def quarantine_submissions(submissions: DataFrame, folder: str, mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Write usable and unusable submissions to separate tables under ``folder``.

    ``folder/usable`` keeps the scorable submissions as they came;
    ``folder/quarantine`` lists the others with their reason.  The rows are
    split by one expression, so every submission lands in exactly one table.
    Returns both tables read back.
    """
    usable, quarantined = split_submissions(submissions)
    usable.write.mode(mode).parquet(f"{folder}/usable")
    quarantined.write.mode(mode).parquet(f"{folder}/quarantine")
    spark = submissions.sparkSession
    return (
        spark.read.schema(usable.schema).parquet(f"{folder}/usable"),
        spark.read.schema(quarantined.schema).parquet(f"{folder}/quarantine"),
    )

"""Data-quality audits of the backtest inputs.

Each audit is one grouped aggregation (partial, then final) over its table,
so it scales with the table and needs no driver-side work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.config import HORIZONS
from sparecast.functions.expressions import date_lit, utc_date, utc_midnight

LEDGER_COLUMNS = ["part_id", "part_type", "process_date", "movement_id", "usage", "posted_at"]
STORED_COLUMNS = ["part_id", "baseline_30d", "baseline_60d", "baseline_90d", "issued_at"]


def movement_duplicate_audit(ledger: DataFrame) -> DataFrame:
    """Movements that sit on several rows of one part and day.

    NULL movement ids form one group per part and day; ``avg_usage`` is the
    value the daily roll-ups use for the group.
    """
    return (
        ledger.groupBy("part_id", "process_date", "movement_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("usage").alias("n_usage_values"),
            F.min("usage").alias("min_usage"),
            F.max("usage").alias("max_usage"),
            F.avg("usage").alias("avg_usage"),
        )
        .where(F.col("n_rows") > 1)
    )


def stored_forecast_duplicates(stored: DataFrame) -> DataFrame:
    """Parts with more than one stored forecast row."""
    per_row = stored.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("part_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.min("issued_at").alias("first_issued_at"),
            F.max("issued_at").alias("last_issued_at"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "part_id",
            F.col("n_rows").cast("long").alias("n_rows"),
            "n_distinct_rows",
            "first_issued_at",
            "last_issued_at",
        )
    )


def stored_forecast_monotonicity(stored: DataFrame) -> DataFrame:
    """Stored rows with a missing value or totals that are not cumulative."""
    b30, b60, b90 = F.col("baseline_30d"), F.col("baseline_60d"), F.col("baseline_90d")
    problem = (
        F.when(b30.isNull() | b60.isNull() | b90.isNull(), F.lit("null_value"))
        .when((b30 > b60) | (b60 > b90), F.lit("not_cumulative"))
    )
    return (
        stored.select("part_id", "issued_at", "baseline_30d", "baseline_60d", "baseline_90d", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def latest_stored_forecasts(stored: DataFrame) -> DataFrame:
    """The most recently issued stored row per part.

    Ties on ``issued_at`` go to the larger 90-, then 60-, then 30-day value,
    NULLs last.  ``max_by`` over a struct keeps one row per part without
    sorting the group.
    """
    def nulls_last(c: str) -> Column:
        return F.struct(F.col(c).isNotNull().alias("present"), F.col(c).alias("value"))

    order_key = F.struct(
        F.col("issued_at"), nulls_last("baseline_90d"), nulls_last("baseline_60d"), nulls_last("baseline_30d")
    )
    row = F.struct(*[F.col(c) for c in STORED_COLUMNS[1:]])
    return (
        stored.groupBy("part_id")
        .agg(F.max_by(row, order_key).alias("r"))
        .select("part_id", "r.baseline_30d", "r.baseline_60d", "r.baseline_90d", "r.issued_at")
    )


def part_type_conflicts(ledger: DataFrame) -> DataFrame:
    """Parts whose rows carry two or more distinct part types.

    Counts per (part, type) first, so a hot part is combined map-side; the
    second level has one row per part and type.
    """
    per_type = ledger.groupBy("part_id", "part_type").agg(F.count(F.lit(1)).alias("n"))
    typed = F.col("part_type").isNotNull()
    main_key = F.when(typed, F.struct(F.col("n"), (-F.col("part_type")).alias("neg_type")))
    return (
        per_type.groupBy("part_id")
        .agg(
            F.count(F.when(typed, F.lit(1))).alias("n_types"),
            F.max_by(F.col("part_type"), main_key).alias("main_type"),
            F.max(main_key).alias("main_key"),
            F.sum(F.when(typed, F.col("n"))).alias("n_typed_rows"),
            F.coalesce(F.sum(F.when(~typed, F.col("n"))), F.lit(0)).alias("n_null_type_rows"),
        )
        .where(F.col("n_types") >= 2)
        .select(
            "part_id",
            "n_types",
            F.col("main_type").cast("int").alias("main_type"),
            (F.col("n_typed_rows") - F.col("main_key.n")).cast("long").alias("n_other_rows"),
            F.col("n_null_type_rows").cast("long").alias("n_null_type_rows"),
        )
    )


def main_part_types(ledger: DataFrame) -> DataFrame:
    """``part_id, part_type``: the type on most of a part's rows, the smallest of equally frequent ones."""
    per_type = ledger.where(F.col("part_type").isNotNull()).groupBy("part_id", "part_type").count()
    return per_type.groupBy("part_id").agg(F.max_by("part_type", F.struct("count", -F.col("part_type"))).alias("part_type"))


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Size, missing values, returns, exact repeats and date range per part type.

    Exact repeats come from a count per distinct full row; the profile is then
    summed from those counts, so the ledger is shuffled once.
    """
    per_row = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")
    return per_row.groupBy("part_type").agg(
        F.sum(c).cast("long").alias("n_rows"),
        F.count_distinct("part_id").alias("n_parts"),
        F.coalesce(F.sum(F.when(F.col("movement_id").isNull(), c)), F.lit(0)).cast("long").alias("n_null_movement_id"),
        F.coalesce(F.sum(F.when(F.col("usage").isNull(), c)), F.lit(0)).cast("long").alias("n_null_usage"),
        F.coalesce(F.sum(F.when(F.col("usage") < 0, c)), F.lit(0)).cast("long").alias("n_negative_usage"),
        (F.sum(c) - F.count(F.lit(1))).cast("long").alias("n_repeat_rows"),
        F.min("process_date").alias("min_date"),
        F.max("process_date").alias("max_date"),
    )


def late_posting_report(ledger: DataFrame, cutoff: dt.date) -> DataFrame:
    """Booking delay per month of business day, and lines booked after the cutoff."""
    delay = F.datediff(utc_date("posted_at"), F.col("process_date"))
    late_after_cutoff = (F.col("process_date") <= date_lit(cutoff)) & (
        F.col("posted_at") >= utc_midnight(cutoff + dt.timedelta(days=1))
    )
    return (
        ledger.select(
            F.trunc("process_date", "month").alias("month"),
            delay.alias("delay"),
            late_after_cutoff.alias("late_after_cutoff"),
        )
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") >= 1, F.lit(1))).alias("n_late"),
            F.max("delay").cast("int").alias("max_delay_days"),
            F.count(F.when(F.col("late_after_cutoff"), F.lit(1))).alias("n_late_after_cutoff"),
        )
    )


def config_problem(horizons: Sequence[int] = HORIZONS) -> Column:
    """Why a row of backtest settings is unusable, or NULL when it is valid."""
    holdout_days = F.datediff("date_pred", "date_end")
    reversed_history = F.when(F.col("date_min") > F.col("date_end"), F.lit("history_reversed"))
    return reversed_history.when(holdout_days < F.lit(max(horizons)), F.lit("holdout_short"))


def config_validation(configs: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """History length, holdout length and validity of every backtest config."""
    history_days = F.datediff("date_end", "date_min") + F.lit(1)
    holdout_days = F.datediff("date_pred", "date_end")
    reason = config_problem(horizons)
    return configs.select(
        "config_id",
        history_days.cast("int").alias("history_days"),
        holdout_days.cast("int").alias("holdout_days"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def scoring_coverage(
    cohort: DataFrame, history: DataFrame, holdout: DataFrame, baseline_rows: DataFrame
) -> DataFrame:
    """Which cohort parts each score covers, and why others are skipped."""
    has_history = history.select("part_id").distinct().withColumn("has_history", F.lit(True))
    has_holdout = holdout.select("part_id").distinct().withColumn("has_holdout", F.lit(True))
    n_baseline = baseline_rows.groupBy("part_id").agg(F.count(F.lit(1)).alias("n_baseline_rows"))
    out = (
        cohort.select("part_id")
        .join(has_history, "part_id", "left")
        .join(has_holdout, "part_id", "left")
        .join(n_baseline, "part_id", "left")
        .select(
            "part_id",
            F.coalesce(F.col("has_history"), F.lit(False)).alias("has_history"),
            F.coalesce(F.col("has_holdout"), F.lit(False)).alias("has_holdout"),
            F.coalesce(F.col("n_baseline_rows"), F.lit(0)).cast("long").alias("n_baseline_rows"),
        )
    )
    return out.select(
        "*",
        (F.col("has_holdout") & (F.col("n_baseline_rows") > 0)).alias("scored_baseline"),
        (F.col("has_holdout") & F.col("has_history")).alias("scored_candidate"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key, the greatest by ``order``.

    ``max_by`` aggregates partially before the shuffle, so a key with many
    rows never has to be gathered or sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])
    )


def stored_forecast_timing(stored: DataFrame, cutoff: dt.date) -> DataFrame:
    """When each stored forecast was issued, relative to the backtest cutoff.

    ``days_from_cutoff`` is the UTC calendar date of ``issued_at`` minus the
    cutoff.  A row issued on or after the first holdout day could have seen
    holdout demand, which would flatter the baseline's score.
    """
    first_holdout = utc_midnight(cutoff + dt.timedelta(days=1))
    return stored.select(
        "part_id",
        "issued_at",
        F.datediff(utc_date("issued_at"), date_lit(cutoff)).cast("int").alias("days_from_cutoff"),
        (F.col("issued_at") >= first_holdout).alias("issued_after_cutoff"),
    )

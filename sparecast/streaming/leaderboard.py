"""A model leaderboard kept current while forecast submissions stream in.

Per (model, part, cutoff) the state holds the latest usable submission's
horizon totals; a later submission replaces an earlier one, ties on
``submitted_at`` go to the larger submission id, and unusable lists never
replace anything.  Scoring against actuals runs on the current state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparecast.config import HORIZONS
from sparecast.operators.horizons import array_horizon_totals, complete_daily_list
from sparecast.plans.leaderboard import catalogue_actuals, leaderboard_from_totals
from sparecast.sources.tables import SUBMISSION_SCHEMA
from sparecast.streaming.changelog import append_batch, read_latest, start_update_stream

SUBMISSION_KEY = ["model", "part_id", "cutoff"]


def submission_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SUBMISSION_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(landing)
    )


def latest_submissions(submissions: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Running latest usable totals per (model, part, cutoff).

    Every key seen is kept, even when none of its lists is usable, so the
    model still appears on the board.
    """
    usable = complete_daily_list(F.col("daily"))
    totals = F.struct(*array_horizon_totals(F.col("daily"), "forecast", horizons))
    version = F.when(usable, F.struct(F.col("submitted_at"), F.col("submission_id")))
    return submissions.groupBy(*SUBMISSION_KEY).agg(
        F.max_by(F.when(usable, totals), version).alias("totals"),
        F.max(version).alias("version"),
    )


def start_leaderboard_state(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    state_log: str,
    *,
    horizons: Sequence[int] = HORIZONS,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    state = latest_submissions(submission_stream(spark, landing, files_per_batch), horizons)
    return start_update_stream(state, checkpoint, append_batch(state_log), available_now=available_now)


def current_leaderboard(
    spark: SparkSession,
    state_log: str,
    ledger: DataFrame,
    stored: DataFrame,
    date_end: dt.date,
    date_pred: dt.date,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Rank the models in the current submission state and the stored baseline."""
    current = read_latest(spark, state_log, SUBMISSION_KEY)
    totals = current.where(
        (F.col("cutoff") == F.lit(date_end).cast("date")) & F.col("totals").isNotNull()
    ).select("model", "part_id", *[F.col(f"totals.forecast_{h}d").alias(f"forecast_{h}d") for h in horizons])
    actuals = catalogue_actuals(ledger, date_end, date_pred, horizons)
    return leaderboard_from_totals(actuals, totals, stored, current.select("model"), horizons)

"""Leaderboard of handed-in forecasts against the whole catalogue.

Actuals cover every part that moved in the holdout (no cohort).  Each model's
latest usable submission per part is scored with R², next to the latest
stored baseline, and the models are ranked.  All scoring happens in one
grouped aggregation keyed by model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.config import HORIZONS
from sparecast.operators.certainty import certainty_of_models
from sparecast.operators.horizons import array_horizon_totals, complete_daily_list, horizon_actuals
from sparecast.operators.quality import latest_per_key, latest_stored_forecasts
from sparecast.operators.scoring import model_names as sc_model_names
from sparecast.operators.scoring import rank_models, score_models, scored_rows
from sparecast.operators.sensitivity import scores_without_each_part
from sparecast.operators.series import daily_holdout

LEADERBOARD_COLUMNS = ["model", "n_parts", "r2_30d", "r2_60d", "r2_90d", "r2", "rank"]


def catalogue_actuals(
    ledger: DataFrame, date_end: dt.date, date_pred: dt.date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Horizon actuals of every part with a ledger row in the holdout."""
    return horizon_actuals(daily_holdout(ledger, None, date_end, date_pred), date_end, horizons)


def latest_submission_totals(
    submissions: DataFrame, cutoff: dt.date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Per (model, part), the totals of the latest usable submission for ``cutoff``.

    Ties on ``submitted_at`` go to the larger submission id.
    """
    usable = submissions.where((F.col("cutoff") == F.lit(cutoff).cast("date")) & complete_daily_list(F.col("daily")))
    totals = usable.select(
        "model", "part_id", "submitted_at", "submission_id", *array_horizon_totals(F.col("daily"), "forecast", horizons)
    )
    return latest_per_key(totals, ["model", "part_id"], ["submitted_at", "submission_id"]).select(
        "model", "part_id", *[f"forecast_{h}d" for h in horizons]
    )


def leaderboard_rows(
    actuals: DataFrame, model_totals: DataFrame, stored: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Actual and forecast totals of each part that a model, or the latest stored baseline, has a forecast for."""
    totals = [F.col(f"forecast_{h}d").cast("double").alias(f"forecast_{h}d") for h in horizons]
    baseline = latest_stored_forecasts(stored).select(
        F.lit("baseline").alias("model"), "part_id", *[F.col(f"baseline_{h}d").alias(f"forecast_{h}d") for h in horizons]
    )
    forecasts = model_totals.select("model", "part_id", *totals).unionByName(baseline)
    return scored_rows(actuals, forecasts, F.col("model"), "forecast", horizons)


def leaderboard_from_totals(
    actuals: DataFrame,
    model_totals: DataFrame,
    stored: DataFrame,
    model_names: DataFrame,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Score every model's totals and the latest stored baseline, then rank."""
    return rank_scored_rows(leaderboard_rows(actuals, model_totals, stored, horizons), model_names, horizons)


def rank_scored_rows(rows: DataFrame, model_names: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    names = model_names.select("model").unionByName(sc_model_names(model_names.sparkSession, ["baseline"]))
    return rank_models(score_models(rows, names, horizons, nulls="drop")).select(*LEADERBOARD_COLUMNS)


def submission_leaderboard(
    ledger: DataFrame,
    stored: DataFrame,
    submissions: DataFrame,
    date_end: dt.date,
    date_pred: dt.date,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    actuals = catalogue_actuals(ledger, date_end, date_pred, horizons)
    totals = latest_submission_totals(submissions, date_end, horizons)
    return leaderboard_from_totals(actuals, totals, stored, submissions.select("model"), horizons)


def forecasts_to_stock(stored: DataFrame, submissions: DataFrame, cutoff: dt.date, horizon: int = 90) -> DataFrame:
    """``model, part_id, forecast``: each model's latest total for ``horizon`` days, and the stored baseline's."""
    column = f"forecast_{horizon}d"
    handed_in = latest_submission_totals(submissions, cutoff, [horizon]).select("model", "part_id", F.col(column).cast("double").alias("forecast"))
    baseline = latest_stored_forecasts(stored).select(F.lit("baseline").alias("model"), "part_id", F.col(f"baseline_{horizon}d").alias("forecast"))
    return handed_in.unionByName(baseline.where(F.col("forecast").isNotNull()))


def written_leaderboard(
    ledger: DataFrame, stored: DataFrame, submissions: DataFrame, date_end: dt.date, date_pred: dt.date, folder: str
) -> tuple[DataFrame, DataFrame]:
    """The rows that the leaderboard scores, written under ``folder`` for repeated use, and the leaderboard."""
    rows = leaderboard_rows(catalogue_actuals(ledger, date_end, date_pred), latest_submission_totals(submissions, date_end), stored)
    rows.write.parquet(f"{folder}/scored_rows")
    rows = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/scored_rows")
    return rows, rank_scored_rows(rows, submissions.select("model"))


def leaderboard_sensitivity(rows: DataFrame, board: DataFrame) -> DataFrame:
    """Every model's score and rank with each part left out in turn, beside its rank with all parts."""
    ranks = board.select("model", F.col("rank").alias("full_rank"))
    models = [r["model"] for r in ranks.select("model").collect()]  # one for each contestant
    return scores_without_each_part(rows, models).join(ranks, "model").select("part_id", "model", "r2", "rank", "full_rank")


def leaderboard_certainty(rows: DataFrame, board: DataFrame, **options) -> DataFrame:
    """How often each model would come first or beat the baseline if chance had picked other parts."""
    models = [r["model"] for r in board.select("model").collect()]
    return board.select("model", "r2").join(certainty_of_models(rows, models, **options), "model")

"""End-to-end backtests built from the operators.

A backtest is one lazy plan: cohort, daily series, candidate forecast,
actuals, stored baseline, comparison, scores and verdict.  The history and
the holdout scans each read only their own date range (the bounds reach the
Parquet reader), and the cohort's count aggregation is computed once and
reused by every branch that needs it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.config import FORECAST_STEPS, HORIZONS, BacktestConfig
from sparecast.functions.expressions import date_lit, round_half_even, seeded_int
from sparecast.operators import forecast as fc
from sparecast.operators.cohort import cohort_is_bounded, cohorts_by_config, qualifies, select_parts_for
from sparecast.operators.horizons import horizon_actuals, step_horizon_totals
from sparecast.operators.quality import config_problem
from sparecast.operators.scoring import (
    compare_forecasts,
    r2_by_model,
    rank_models,
    score_models,
    score_r2,
    scored_rows,
    with_winner,
)
from sparecast.operators.series import daily_consumption, daily_history, daily_holdout, restrict_to_parts


def baseline_forecasts(stored: DataFrame, parts: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Stored forecasts of the given parts, as stored (repeats and NULLs kept)."""
    return restrict_to_parts(stored, parts).select("part_id", *[f"baseline_{h}d" for h in horizons])


def candidate_horizons(
    parts: DataFrame,
    seed: int | Column,
    horizons: Sequence[int] = HORIZONS,
    keys: Sequence[str] = ("part_id",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Totals of the seeded random candidate per part, rounded half to even.

    The steps are exploded and hashed in generated code, and summed by a
    partial aggregation that leaves one row per part before its shuffle.
    The draws are whole numbers, so the sums are exact in any order.
    ``carry`` names columns (such as a per-row seed) the draws need.
    """
    steps = max(max(horizons), FORECAST_STEPS)
    rows = parts.select(*keys, *carry, fc.steps_column(steps))
    draw = seeded_int(seed, F.col("part_id"), F.col("step"), fc.RANDOM_HIGH + 1).cast("double")
    return rows.groupBy(*keys).agg(
        *[round_half_even(F.sum(F.when(F.col("step") <= F.lit(h), draw))).alias(f"candidate_{h}d") for h in horizons]
    )


@dataclass(frozen=True)
class Backtest:
    """The frames of one backtest; all lazy until an action runs."""

    config: BacktestConfig
    cohort: DataFrame
    history: DataFrame
    holdout: DataFrame
    candidate: DataFrame
    actuals: DataFrame
    baseline: DataFrame
    compared: DataFrame
    scores: DataFrame

    def verdict_scores(self) -> DataFrame:
        return with_winner(self.scores)


def run_backtest(
    ledger: DataFrame,
    stored: DataFrame,
    cfg: BacktestConfig,
    *,
    model: fc.Model | None = None,
    nulls: str = "fail",
) -> Backtest:
    """Plan a backtest; the config is checked before any ledger work.

    ``model`` is a per-part forecasting model; by default the seeded random
    candidate is used.  ``nulls`` is the scoring policy for NULL values.
    """
    cfg.validate()
    cohort = select_parts_for(ledger, cfg)
    bounded = cohort_is_bounded(cfg)
    history = daily_history(ledger, cohort, cfg.date_min, cfg.date_end, parts_bounded=bounded)
    holdout = daily_holdout(ledger, cohort, cfg.date_end, cfg.date_pred, parts_bounded=bounded)
    with_history = history.select("part_id").distinct()
    if model is None:
        candidate = candidate_horizons(with_history, cfg.seed, cfg.horizons)
    else:
        daily = fc.forecast_per_part(
            history, model, FORECAST_STEPS, date_min=cfg.date_min, date_end=cfg.date_end
        )
        candidate = step_horizon_totals(daily, "candidate", cfg.horizons)
    actuals = horizon_actuals(holdout, cfg.date_end, cfg.horizons)
    baseline = baseline_forecasts(stored, cohort, cfg.horizons)
    return Backtest(
        config=cfg,
        cohort=cohort,
        history=history,
        holdout=holdout,
        candidate=candidate,
        actuals=actuals,
        baseline=baseline,
        compared=compare_forecasts(actuals, baseline, candidate, cfg.horizons),
        scores=score_r2(actuals, baseline, candidate, cfg.horizons, nulls=nulls),
    )


@dataclass(frozen=True)
class SharedInputs:
    """Ledger summaries written once and read by many backtests.

    ``type_counts`` holds qualifying rows per (part, part type); any cohort
    rule is a sum over it.  ``daily`` is the daily roll-up of every part over
    the union of the backtests' windows.  Both are far smaller than the ledger.
    """

    type_counts: DataFrame
    daily: DataFrame


def write_shared_inputs(ledger: DataFrame, date_min: dt.date, date_pred: dt.date, folder: str) -> SharedInputs:
    """Compute and write the summaries for backtests within ``[date_min, date_pred]``, under ``folder``.

    The daily table is range-partitioned and sorted by business day, so each
    file and row group covers a short date range and a backtest's window
    skips the rest by their min/max statistics.  Writing cuts the lineage:
    later failures re-read these files instead of recomputing the ledger.
    """
    spark = ledger.sparkSession
    counts = (
        ledger.where(qualifies(None) & F.col("part_id").isNotNull())
        .groupBy("part_id", "part_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = ledger.where(F.col("process_date").between(date_lit(date_min), date_lit(date_pred)))
    daily = daily_consumption(rows.select("part_id", "process_date", "movement_id", "usage"))
    counts.write.parquet(f"{folder}/type_counts")
    daily.repartitionByRange("process_date", "part_id").sortWithinPartitions("process_date").write.parquet(
        f"{folder}/daily"
    )
    return SharedInputs(
        type_counts=spark.read.parquet(f"{folder}/type_counts"),
        daily=spark.read.parquet(f"{folder}/daily"),
    )


def rolling_origin_backtest(
    ledger: DataFrame, stored: DataFrame, configs: DataFrame, scratch: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Scores and verdict of every valid config, one row per (config, model).

    Invalid configs are skipped.  Rows with a NULL actual or forecast are
    left out of that model's score.  The ledger is scanned twice in all
    (counts and daily roll-up, written under ``scratch``).  Every step runs
    once for all configs, keyed by ``config_id``, so the plan is the same for
    any number of them.
    """
    valid = configs.where(config_problem(horizons).isNull())
    window = valid.agg(F.min("date_min").alias("lo"), F.max("date_pred").alias("hi")).first()
    if window["lo"] is None:
        raise ValueError("no valid backtest configuration")
    shared = write_shared_inputs(ledger, window["lo"], window["hi"], scratch)
    cohorts = cohorts_by_config(shared.type_counts, valid).select(
        "config_id", "part_id", "date_min", "date_end", "date_pred", "seed"
    )
    rows = shared.daily.join(cohorts, "part_id")
    d = F.col("process_date")
    history = rows.where(d.between(F.col("date_min"), F.col("date_end")))
    holdout = rows.where((d > F.col("date_end")) & (d <= F.col("date_pred")))

    keys = ["config_id", "part_id"]
    candidate = candidate_horizons(
        history.select(*keys, "seed").distinct(), F.col("seed"), horizons, keys=keys, carry=["seed"]
    )
    actuals = holdout.groupBy(*keys, "date_end").agg(
        *[
            F.coalesce(F.sum(F.when(d <= F.date_add(F.col("date_end"), h), F.col("consumption"))), F.lit(0.0)).alias(
                f"actual_{h}d"
            )
            for h in horizons
        ]
    )
    baseline = cohorts.select(*keys).join(stored.select("part_id", *[f"baseline_{h}d" for h in horizons]), "part_id")

    def scored(forecasts: DataFrame, model: str) -> DataFrame:
        return actuals.join(forecasts, keys).select(
            "config_id",
            F.lit(model).alias("model"),
            *[F.col(f"actual_{h}d").cast("double").alias(f"y_{h}") for h in horizons],
            *[F.col(f"{model}_{h}d").cast("double").alias(f"f_{h}") for h in horizons],
        )

    score_rows = scored(baseline, "baseline").unionByName(scored(candidate, "candidate"))
    scores = r2_by_model(score_rows, horizons, nulls="drop", keys=("config_id", "model"))
    names = valid.select("config_id", F.explode(F.array(F.lit("baseline"), F.lit("candidate"))).alias("model"))
    board = names.join(scores, ["config_id", "model"], "left").select(
        "config_id",
        "model",
        F.coalesce(F.col("n_parts"), F.lit(0).cast("long")).alias("n_parts"),
        *[f"r2_{h}d" for h in horizons],
        "r2",
    )
    return with_winner(board, ["config_id"]).select(
        "config_id", "model", "n_parts", "r2_30d", "r2_60d", "r2_90d", "r2", "winner"
    )


# --- several models on one cohort ---------------------------------------------


def flat_totals(levels: DataFrame, prefix: str, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Totals of a flat daily forecast, summed day by day and rounded half to even."""
    return levels.select(
        "part_id",
        *[
            round_half_even(F.aggregate(F.array_repeat(F.col("level"), h), F.lit(0.0), lambda a, x: a + x)).alias(
                f"{prefix}_{h}d"
            )
            for h in horizons
        ],
    )


def seasonal_naive_totals(
    history: DataFrame, date_end: dt.date, prefix: str, season: int = 90, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Totals of the seasonal-naive forecast without materialising it.

    Step k repeats day ``date_end - season + k``, so the h-day total is the
    history sum over ``(date_end - season, date_end - season + h]``.
    """
    start = date_end - dt.timedelta(days=season)
    if max(horizons) > season:
        raise ValueError("seasonal totals need horizons no longer than the season")

    def total(h: int):
        inside = (F.col("process_date") > date_lit(start)) & (
            F.col("process_date") <= date_lit(start + dt.timedelta(days=h))
        )
        return round_half_even(F.coalesce(F.sum(F.when(inside, F.col("consumption"))), F.lit(0.0))).alias(
            f"{prefix}_{h}d"
        )

    return history.groupBy("part_id").agg(*[total(h) for h in horizons])


def model_tournament(
    ledger: DataFrame,
    stored: DataFrame,
    cfg: BacktestConfig,
    extra: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Built-in models and the stored baseline, scored and ranked on one cohort.

    ``extra`` adds contestants given as horizon totals
    (``part_id, forecast_30d, ...``); they are rounded half to even like the
    built-in models' totals.
    """
    bt = run_backtest(ledger, stored, cfg, nulls="drop")
    h, lo, hi = bt.history, cfg.date_min, cfg.date_end
    totals = {
        "random": bt.candidate.select(
            "part_id", *[F.col(f"candidate_{x}d").alias(f"forecast_{x}d") for x in cfg.horizons]
        ),
        "seasonal_naive": seasonal_naive_totals(h, hi, "forecast", horizons=cfg.horizons),
        "moving_average": flat_totals(fc.moving_average_level(h, lo, hi), "forecast", cfg.horizons),
        "exp_smoothing": flat_totals(fc.exponential_smoothing_level(h, lo, hi), "forecast", cfg.horizons),
        "croston": flat_totals(fc.croston_level(h, lo, hi), "forecast", cfg.horizons),
        "baseline": bt.baseline.select(
            "part_id", *[F.col(f"baseline_{x}d").alias(f"forecast_{x}d") for x in cfg.horizons]
        ),
    }
    for name, frame in (extra or {}).items():
        totals[name] = frame.select(
            "part_id", *[round_half_even(F.col(f"forecast_{x}d")).alias(f"forecast_{x}d") for x in cfg.horizons]
        )
    rows = None
    for name, frame in totals.items():
        r = scored_rows(bt.actuals, frame, name, "forecast", cfg.horizons)
        rows = r if rows is None else rows.unionByName(r)
    scores = score_models(rows, list(totals), cfg.horizons, nulls="drop")
    return rank_models(scores)

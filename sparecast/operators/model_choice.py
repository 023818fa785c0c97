"""Choose for each part the forecasting model that predicted it best in the past.

Every model is tried at several past cutoffs and run once more at the present one.  All of
these runs are one plan: each daily row is copied to the cutoffs whose history or trial
period holds it, and from there on everything is keyed by part and cutoff.  Such a group has
at most one row for each day of its window, however many ledger rows the part has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.config import HORIZONS
from sparecast.functions.expressions import date_lit, round_half_even

MODELS = ("seasonal_naive", "moving_average", "exp_smoothing", "croston")
"""The models, in the order in which ties go to them."""

HISTORY_DAYS = 641
TRIAL_DAYS = 90
SEASON = 90
TIE = 1e-6
"""Errors that differ by no more are equal."""


def trial_cutoffs(cutoff: dt.date, trials: int = 3, days: int = TRIAL_DAYS) -> list[dt.date]:
    """The latest past cutoffs whose trial periods end by ``cutoff`` and don't overlap, oldest first."""
    return [cutoff - dt.timedelta(days=days * k) for k in range(trials, 0, -1)]


def rows_by_cutoff(daily: DataFrame, cutoffs: Sequence[dt.date], history_days: int, ahead: int) -> DataFrame:
    """Daily rows copied to the cutoffs that need them: ``part_id, cutoff, age, consumption``.

    ``age`` is the number of days from the row's day to the cutoff; it is negative after it.
    """
    age = F.datediff("cutoff", "process_date")
    every = F.array(*[date_lit(c) for c in cutoffs])
    return (
        daily.where(F.col("process_date").between(date_lit(min(cutoffs) - dt.timedelta(days=history_days - 1)), date_lit(max(cutoffs) + dt.timedelta(days=ahead))))
        .select("part_id", "process_date", "consumption", F.explode(every).alias("cutoff"))
        .select("part_id", "cutoff", age.alias("age"), "consumption")
        .where(F.col("age").between(-ahead, history_days - 1))
    )


def model_totals(
    rows: DataFrame,
    history_days: int = HISTORY_DAYS,
    horizons: Sequence[int] = HORIZONS,
    *,
    average_days: int = 28,
    smoothing: float = 0.2,
    croston: float = 0.1,
) -> DataFrame:
    """What each of :data:`MODELS` forecasts for each part and cutoff of :func:`rows_by_cutoff`.

    Returns ``part_id``, ``cutoff``, ``n_history`` (rows in the history), ``actual`` (the
    consumption after the cutoff) and for each model an array of totals, one for each horizon.
    """
    in_history = F.col("age") >= 0
    demand = in_history & (F.col("consumption") > 0)
    day = F.lit(history_days) - F.col("age")
    key = Window.partitionBy("part_id", "cutoff")
    before = key.orderBy(F.desc("age"))
    numbered = rows.select(
        "*",
        demand.alias("demand"),
        day.alias("day"),
        F.count(F.when(demand, 1)).over(before).alias("number"),
        F.count(F.when(demand, 1)).over(key).alias("numbers"),
        (day - F.coalesce(F.last(F.when(demand, day), ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("interval"),
    )

    def total(condition: Column, value: Column | str = "consumption") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value)), F.lit(0.0))

    def smoothed(alpha: float, first: Column, later: Column) -> Column:
        """Weight of a value in simple exponential smoothing, with ``later`` values behind it."""
        weight = F.pow(F.lit(1 - alpha), later)
        return F.when(first, weight).otherwise(alpha * weight)

    size = smoothed(croston, F.col("number") == 1, F.col("numbers") - F.col("number"))
    level = smoothed(smoothing, F.col("day") == 1, F.col("age"))
    season = [total(F.col("age").between(SEASON - h, SEASON - 1)) for h in horizons]
    sums = numbered.groupBy("part_id", "cutoff").agg(
        F.count(F.when(in_history, 1)).alias("n_history"),
        total(~in_history).alias("actual"),
        F.array(*season).alias("seasonal_naive"),
        (total(in_history & (F.col("age") < average_days)) / average_days).alias("moving_average"),
        total(in_history, F.col("consumption") * level).alias("exp_smoothing"),
        F.coalesce(F.sum(F.when(F.col("demand"), F.col("consumption") * size)) / F.sum(F.when(F.col("demand"), F.col("interval") * size)), F.lit(0.0)).alias("croston"),
    )
    flat = [F.array(*[F.col(m) * h for h in horizons]).alias(m) for m in MODELS[1:]]
    return sums.select("part_id", "cutoff", "n_history", "actual", "seasonal_naive", *flat)


def best_model_forecast(
    daily: DataFrame,
    cutoff: dt.date,
    trials: Sequence[dt.date] | None = None,
    history_days: int = HISTORY_DAYS,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Forecast of each part by its best model: ``part_id, model, error, forecast_30d, ...``.

    ``daily`` is the consumption of all parts over all dates; parts without a row in the
    history window of ``cutoff`` get no forecast.  A model's error at a trial cutoff is the
    distance between its total for the longest horizon and what was consumed; the model with
    the smallest sum of errors is chosen.  A part that did not move at some trial, before or
    after its cutoff, has an error of 0 there for every model.
    """
    trials = list(trials or trial_cutoffs(cutoff, days=max(horizons)))
    rows = rows_by_cutoff(daily, [*trials, cutoff], history_days, max(horizons))
    totals = model_totals(rows, history_days, horizons)
    now = F.col("cutoff") == date_lit(cutoff)
    last = list(horizons).index(max(horizons))

    def whole(total: Column) -> Column:
        return round_half_even(F.round(total, 6))

    def tried(n: int, model: str) -> Column:
        error = F.sum(F.when(~now, F.abs(whole(F.col(model)[last]) - F.col("actual"))))
        return F.struct(F.coalesce(error, F.lit(0.0)).alias("error"), F.lit(n).alias("order"), F.lit(model).alias("model"), F.max(F.when(now, F.col(model))).alias("totals"))

    per_part = totals.groupBy("part_id").agg(
        F.max(F.when(now, F.col("n_history"))).alias("n_history"), F.array(*[tried(n, m) for n, m in enumerate(MODELS)]).alias("models")
    )
    smallest = F.array_min(F.transform("models", lambda m: m["error"]))
    best = F.filter("models", lambda m: m["error"] <= smallest + TIE)[0]
    return per_part.where("n_history > 0").withColumn("best", best).select(
        "part_id", "best.model", "best.error", *[whole(F.col("best.totals")[n]).alias(f"forecast_{h}d") for n, h in enumerate(horizons)]
    )

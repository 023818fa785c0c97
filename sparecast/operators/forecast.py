"""Forecasting models over per-part daily history.

Models that reduce a series to a weighted sum (moving average, exponential
smoothing, Croston's method, demand statistics) are written as built-in
aggregations over the sparse daily series: idle days contribute nothing to a
weighted sum, so no gap-free grid has to be built or shuffled.  Models that
need the whole sequence (a user's model, a parameter search) run per part in
``applyInPandas``; a group is one part's history window, whose size is fixed
by the window length, not by the amount of data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.config import FORECAST_STEPS
from sparecast.functions.expressions import date_lit, seeded_int

FORECAST_SCHEMA = "part_id string, step int, forecast double"

Model = Callable[[pd.Series, int], Sequence[float]]
"""A model gets one part's gap-free daily series (ascending date index) and the
number of steps, and returns that many daily values, the first for the day
after the last history day."""

RANDOM_HIGH = 5
"""The default candidate draws whole numbers 0..RANDOM_HIGH per day."""


def steps_column(steps: int = FORECAST_STEPS) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")


def flat_forecast(values: DataFrame, value_col: str, steps: int = FORECAST_STEPS) -> DataFrame:
    """Repeat one value per part for every step: ``part_id, step, forecast``."""
    return values.select(
        "part_id", steps_column(steps), F.col(value_col).cast("double").alias("forecast")
    )


# --- default candidate: seeded pseudo-random whole numbers ------------------


def random_forecast(
    parts: DataFrame, seed: int, steps: int = FORECAST_STEPS, high: int = RANDOM_HIGH
) -> DataFrame:
    """Seeded random daily forecast per part; history plays no part."""
    return parts.select("part_id", steps_column(steps)).select(
        "part_id",
        F.col("step").cast("int").alias("step"),
        seeded_int(seed, F.col("part_id"), F.col("step"), high + 1).cast("double").alias("forecast"),
    )


# --- per-part Python models --------------------------------------------------


def forecast_per_part(
    daily: DataFrame,
    model: Model,
    steps: int = FORECAST_STEPS,
    *,
    date_min: dt.date | None = None,
    date_end: dt.date | None = None,
) -> DataFrame:
    """Run ``model`` on every part's series in parallel.

    ``daily`` may be sparse: within each part's group the series is padded
    with zeros to a gap-free daily index (over ``[date_min, date_end]`` when
    given).  A model answer that is not exactly ``steps`` finite numbers fails the
    job and names the part; it is never padded, cut or filled.  The model is shipped to
    the workers with the task, so it must be picklable and may use only
    modules the workers can import (numpy and pandas always are).
    """

    # Everything the task needs is defined here, so the function is shipped
    # to the Python workers by value and they never import this package.
    full_range = (
        pd.date_range(pd.Timestamp(date_min), pd.Timestamp(date_end), freq="D")
        if date_min is not None and date_end is not None
        else None
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        part = pdf["part_id"].iloc[0]
        pdf = pdf.sort_values("process_date")
        series = pd.Series(
            pdf["consumption"].to_numpy(dtype=float),
            index=pd.DatetimeIndex(pd.to_datetime(pdf["process_date"])),
            name=part,
        )
        series = series.reindex(full_range, fill_value=0.0) if full_range is not None else series.asfreq("D", fill_value=0.0)
        values = np.asarray(model(series, steps), dtype=float).ravel()
        if values.shape[0] != steps:
            raise ValueError(
                f"forecast model returned {values.shape[0]} values for part {part!r}; expected {steps}"
            )
        if not np.isfinite(values).all():
            step = int(np.flatnonzero(~np.isfinite(values))[0]) + 1
            raise ValueError(f"forecast model returned no number for part {part!r}, day {step}")
        return pd.DataFrame(
            {"part_id": part, "step": np.arange(1, steps + 1, dtype=np.int32), "forecast": values}
        )

    return (
        daily.select("part_id", "process_date", "consumption")
        .groupBy("part_id")
        .applyInPandas(run, FORECAST_SCHEMA)
    )


def seasonal_naive(season: int = 90) -> Model:
    """Repeat the last ``season`` days in order."""

    def model(history: pd.Series, steps: int) -> np.ndarray:
        last = history.to_numpy(dtype=float)[-season:]
        if last.shape[0] < season:
            raise ValueError(f"history of {last.shape[0]} days is shorter than the season {season}")
        return np.resize(last, steps)

    return model


def weekday_profile(weeks: int | None = 8) -> Model:
    """Mean of each weekday over the last ``weeks`` weeks (None: all history), repeated by weekday."""

    def model(history: pd.Series, steps: int) -> np.ndarray:
        recent = history if weeks is None else history.iloc[-7 * weeks :]
        profile = recent.groupby(recent.index.dayofweek).mean()
        start = history.index[-1] + pd.Timedelta(days=1)
        days = pd.date_range(start, periods=steps, freq="D").dayofweek
        return profile.reindex(days).fillna(0.0).to_numpy(dtype=float)

    return model


# --- built-in weighted-sum models --------------------------------------------


def _window_rows(daily: DataFrame, date_min: dt.date, date_end: dt.date) -> DataFrame:
    return daily.where(F.col("process_date").between(date_lit(date_min), date_lit(date_end)))


def _position(date_min: dt.date) -> Column:
    """1-based day number within the history window."""
    return F.datediff(F.col("process_date"), date_lit(date_min)) + F.lit(1)


def moving_average_level(daily: DataFrame, date_min: dt.date, date_end: dt.date, window: int = 28) -> DataFrame:
    """Mean daily consumption of the last ``window`` days (idle days count as 0)."""
    first = date_end - dt.timedelta(days=window - 1)
    recent = F.when(F.col("process_date") >= date_lit(first), F.col("consumption"))
    return _window_rows(daily, date_min, date_end).groupBy("part_id").agg(
        (F.coalesce(F.sum(recent), F.lit(0.0)) / F.lit(float(window))).alias("level")
    )


def exponential_smoothing_level(
    daily: DataFrame, date_min: dt.date, date_end: dt.date, alpha: float = 0.2
) -> DataFrame:
    """Final level of simple exponential smoothing over the gap-free window.

    With level_1 = y_1 and level_t = a*y_t + (1-a)*level_(t-1), the final
    level is sum_t w_t*y_t with w_1 = (1-a)^(T-1) and w_t = a*(1-a)^(T-t), so
    it is one weighted sum and idle days drop out.
    """
    n_days = (date_end - date_min).days + 1
    t = _position(date_min)
    decay = F.pow(F.lit(1.0 - alpha), F.lit(n_days) - t)
    weight = F.when(t == F.lit(1), decay).otherwise(F.lit(alpha) * decay)
    return _window_rows(daily, date_min, date_end).groupBy("part_id").agg(
        F.coalesce(F.sum(F.col("consumption") * weight), F.lit(0.0)).alias("level")
    )


def croston_level(daily: DataFrame, date_min: dt.date, date_end: dt.date, alpha: float = 0.1) -> DataFrame:
    """Croston's forecast: smoothed demand size over smoothed demand interval.

    Over the k demand days (consumption > 0) at positions t_1 < ... < t_k,
    with intervals q_j = t_j - t_(j-1) and q_1 = t_1, both smoothed values are
    weighted sums: x_k = (1-a)^(k-1)*x_1 + sum_(j>=2) a*(1-a)^(k-j)*x_j.  A
    window over each part's demand days (at most one row per history day)
    numbers them; the sums are one aggregation.  Parts without demand get 0.
    """
    rows = _window_rows(daily, date_min, date_end)
    demand = rows.where(F.col("consumption") > 0).select(
        "part_id", "consumption", _position(date_min).alias("t")
    )
    ordered = Window.partitionBy("part_id").orderBy("t")
    whole = Window.partitionBy("part_id")
    numbered = demand.select(
        "part_id",
        "consumption",
        "t",
        F.row_number().over(ordered).alias("j"),
        F.count(F.lit(1)).over(whole).alias("k"),
        (F.col("t") - F.coalesce(F.lag("t").over(ordered), F.lit(0))).alias("q"),
    )
    decay = F.pow(F.lit(1.0 - alpha), F.col("k") - F.col("j"))
    weight = F.when(F.col("j") == F.lit(1), decay).otherwise(F.lit(alpha) * decay)
    sizes = numbered.groupBy("part_id").agg(
        (F.sum(F.col("consumption") * weight) / F.sum(F.col("q") * weight)).alias("level")
    )
    parts = rows.select("part_id").distinct()
    return parts.join(sizes, "part_id", "left").select(
        "part_id", F.coalesce(F.col("level"), F.lit(0.0)).alias("level")
    )


def demand_classification(
    daily: DataFrame,
    date_min: dt.date,
    date_end: dt.date,
    adi_cut: float = 1.32,
    cv2_cut: float = 0.49,
) -> DataFrame:
    """Smooth / erratic / intermittent / lumpy from interval and size variability.

    adi is the window length over the number of demand days, cv2 the squared
    coefficient of variation (population) of the positive daily values.
    """
    n_days = (date_end - date_min).days + 1
    positive = F.when(F.col("consumption") > 0, F.col("consumption"))
    stats = _window_rows(daily, date_min, date_end).groupBy("part_id").agg(
        F.count(positive).alias("n_demand_days"),
        F.avg(positive).alias("mean_size"),
        F.var_pop(positive).alias("var_size"),
    )
    adi = F.when(F.col("n_demand_days") > 0, F.lit(float(n_days)) / F.col("n_demand_days"))
    cv2 = F.when(F.col("n_demand_days") > 0, F.col("var_size") / (F.col("mean_size") * F.col("mean_size")))
    out = stats.select("part_id", "n_demand_days", adi.alias("adi"), cv2.alias("cv2"))
    category = (
        F.when(F.col("n_demand_days") == 0, F.lit("no_demand"))
        .when((F.col("adi") < adi_cut) & (F.col("cv2") < cv2_cut), F.lit("smooth"))
        .when(F.col("adi") < adi_cut, F.lit("erratic"))
        .when(F.col("cv2") < cv2_cut, F.lit("intermittent"))
        .otherwise(F.lit("lumpy"))
    )
    return out.withColumn("category", category)


# --- per-part parameter search ------------------------------------------------

SEARCH_ALPHAS: tuple[float, ...] = tuple(round(0.05 * i, 2) for i in range(1, 20))
"""Smoothing weights tried by the search: 0.05, 0.10, ..., 0.95."""


def smoothing_parameter_search(
    daily: DataFrame,
    date_min: dt.date,
    date_end: dt.date,
    alphas: Sequence[float] = SEARCH_ALPHAS,
    rel_tol: float = 1e-9,
) -> DataFrame:
    """Per part, the smoothing weight with the smallest one-step-ahead error.

    sse(a) = sum_(t>=2) (y_t - level_(t-1))^2 over the gap-free window; ties
    within ``rel_tol`` of the minimum go to the smallest weight.  All weights
    are advanced together as one vector per day.
    """
    grid = np.asarray(sorted(alphas), dtype=float)
    n_days = (date_end - date_min).days + 1
    origin = np.datetime64(date_min, "D")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = np.zeros(n_days)
        pos = (pdf["process_date"].to_numpy(dtype="datetime64[D]") - origin).astype(np.int64)
        y[pos] = pdf["consumption"].to_numpy(dtype=float)
        level = np.full(grid.shape, y[0])
        sse = np.zeros(grid.shape)
        for value in y[1:]:
            err = value - level
            sse += err * err
            level = level + grid * err
        best = sse.min()
        pick = int(np.flatnonzero(sse <= best + abs(best) * rel_tol)[0])
        return pd.DataFrame(
            {
                "part_id": [pdf["part_id"].iloc[0]],
                "alpha": [float(grid[pick])],
                "sse": [float(sse[pick])],
                "forecast": [float(level[pick])],
            }
        )

    rows = _window_rows(daily, date_min, date_end).select("part_id", "process_date", "consumption")
    return rows.groupBy("part_id").applyInPandas(
        run, "part_id string, alpha double, sse double, forecast double"
    )

"""What would have happened, had each part been stocked by its forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.expressions import date_lit

TOLERANCE = 1e-6


def stock_outcome(forecasts: DataFrame, holdout: DataFrame, date_end: dt.date, days: int = 90) -> DataFrame:
    """When stock ran out, the most that was short and what was left, for each row of ``forecasts``.

    ``forecasts`` has ``model``, ``part_id`` and ``forecast``, which is what is put into
    stock on the day after ``date_end`` (nothing if negative).  ``holdout`` is the daily
    consumption of all parts, days without any left out; returns fill the stock up again.

    Each part's running total becomes one row with at most ``days`` entries, so a part is
    read once for all of its forecasts and its days are not multiplied by the models.
    """
    last = date_end + dt.timedelta(days=days)
    period = holdout.where((F.col("process_date") > date_lit(date_end)) & (F.col("process_date") <= date_lit(last)))
    used = F.sum("consumption").over(Window.partitionBy("part_id").orderBy("process_date"))
    running = period.select("part_id", F.struct("process_date", used.alias("used")).alias("day"))
    per_part = running.groupBy("part_id").agg(F.array_sort(F.collect_list("day")).alias("days"))
    stocked = forecasts.select("model", "part_id", F.greatest("forecast", F.lit(0.0)).alias("stock")).join(per_part, "part_id", "left")
    short = F.filter("days", lambda d: d["used"] > F.col("stock") + TOLERANCE)
    most, end = F.array_max("days.used"), F.coalesce(F.element_at("days", -1)["used"], F.lit(0.0))
    return stocked.select(
        "model",
        "part_id",
        "stock",
        F.get(short, F.lit(0))["process_date"].alias("used_up_on"),
        F.greatest(most - F.col("stock"), F.lit(0.0)).alias("shortage"),
        F.greatest(F.col("stock") - end, F.lit(0.0)).alias("left_over"),
    )

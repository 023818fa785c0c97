"""Daily consumption series.

The ledger can hold one movement on several rows of a part and day.  Those
rows are averaged first (NULL movement ids form one group per part and day,
NULL usage is skipped), and the movement averages are summed per part and day;
a day whose usage is all NULL gives 0.  Both levels aggregate partially before
their shuffle, so repeated rows and hot parts are combined map-side, and the
second shuffle is keyed by (part, day), which spreads even the busiest part
over all of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.expressions import date_lit, utc_midnight


def daily_consumption(ledger: DataFrame) -> DataFrame:
    """Roll ledger rows up to ``part_id, process_date, consumption``."""
    per_movement = ledger.groupBy("part_id", "process_date", "movement_id").agg(
        F.avg("usage").alias("movement_usage")
    )
    return per_movement.groupBy("part_id", "process_date").agg(
        F.coalesce(F.sum("movement_usage"), F.lit(0.0)).alias("consumption")
    )


def restrict_to_parts(df: DataFrame, parts: DataFrame | None) -> DataFrame:
    """Keep rows whose part is in ``parts`` (a semi join; ids compared exactly)."""
    if parts is None:
        return df
    return df.join(parts.select("part_id"), "part_id", "left_semi")


def known_by(ledger: DataFrame, day: dt.date | None) -> DataFrame:
    """Ledger lines already booked by the end of ``day`` (UTC)."""
    if day is None:
        return ledger
    if "posted_at" not in ledger.columns or ledger.schema["posted_at"].metadata.get("absent"):
        raise ValueError("the ledger has no posted_at, so what was booked by a day is not known")
    return ledger.where(F.col("posted_at") < utc_midnight(day + dt.timedelta(days=1)))


def rolled_up_for(rows: DataFrame, parts: DataFrame | None, *, parts_bounded: bool = True) -> DataFrame:
    """Daily roll-up of ``rows`` restricted to ``parts``.

    A bounded (capped, broadcast) part list filters the ledger rows before
    the roll-up, inside the scan's stage.  An unbounded one would need a
    shuffle join of raw ledger rows on ``part_id``, which puts a hot part's
    rows into one task; instead the roll-up runs first and the much smaller
    daily table, at most one row per part and day, is restricted.  Both give
    the same rows, since part_id is a grouping key of the roll-up.
    """
    rows = rows.select("part_id", "process_date", "movement_id", "usage")
    if parts is None:
        return daily_consumption(rows)
    if parts_bounded:
        return daily_consumption(restrict_to_parts(rows, parts))
    return restrict_to_parts(daily_consumption(rows), parts)


def daily_history(
    ledger: DataFrame,
    parts: DataFrame | None,
    date_min: dt.date,
    date_end: dt.date,
    *,
    as_of: dt.date | None = None,
    parts_bounded: bool = True,
) -> DataFrame:
    """Daily consumption in ``[date_min, date_end]`` for the given parts.

    Every row of a chosen part counts, whatever its part type.  With
    ``as_of``, only lines booked by the end of that day are used.
    """
    rows = ledger.where(F.col("process_date").between(date_lit(date_min), date_lit(date_end)))
    return rolled_up_for(known_by(rows, as_of), parts, parts_bounded=parts_bounded)


def daily_holdout(
    ledger: DataFrame,
    parts: DataFrame | None,
    date_end: dt.date,
    date_pred: dt.date,
    *,
    parts_bounded: bool = True,
) -> DataFrame:
    """Daily consumption in ``(date_end, date_pred]``; the cutoff day is history."""
    rows = ledger.where(
        (F.col("process_date") > date_lit(date_end)) & (F.col("process_date") <= date_lit(date_pred))
    )
    return rolled_up_for(rows, parts, parts_bounded=parts_bounded)


def fill_daily_gaps(
    daily: DataFrame,
    date_min: dt.date,
    date_end: dt.date,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Gap-free daily series: every part on every day of ``[date_min, date_end]``, 0 where idle.

    By default the parts are those present in ``daily``; pass ``parts`` to pad
    a fixed set (such as a whole cohort) instead.

    Each row of ``daily`` also gives the idle days before it, and a part's last
    row those after it.  So only the rows that exist are shuffled; the other
    days are made where they are returned.
    """
    if date_min > date_end:
        raise ValueError(f"date range runs backwards: {date_min} > {date_end}")
    if parts is not None:
        daily = parts.select("part_id").join(daily, "part_id", "left")
    first, last = date_lit(date_min), date_lit(date_end)
    # Outside the range, or for an idle part, a row only says that the part exists.
    day = F.when(F.col("process_date").between(first, last), F.col("process_date"))
    rows = daily.select("part_id", day.alias("day"), "consumption")
    by_day = Window.partitionBy("part_id").orderBy("day")
    rows = rows.select(
        "*", F.lag("day").over(by_day).alias("previous"), F.lead(F.lit(True)).over(by_day).isNull().alias("is_last")
    )
    start = F.least(F.coalesce(F.date_add("previous", 1), first), "day")
    start = F.when(F.col("day").isNull(), first).otherwise(start)
    end = F.when(F.col("is_last"), last).otherwise(F.col("day"))
    return rows.select("*", F.explode(F.sequence(start, end)).alias("process_date")).select(
        "part_id",
        "process_date",
        F.coalesce(F.when(F.col("process_date") == F.col("day"), F.col("consumption")), F.lit(0.0)).alias("consumption"),
    )

"""Estimate what recent days lack because their lines are not all booked yet.

How soon lines are booked is learned from days old enough to be complete.  A day then gets
the share that usually comes later, taken from what is usual for its neighbours: a day's own
total may hang on a single large movement, which is not about to come again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.expressions import date_lit, utc_date

RECENT_DAYS = 30
COMPLETE_AFTER = 120
"""Days after which hardly any line is still to come."""
LEARNED_DAYS = 365


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of all months from ``first`` to ``last``."""
    out, day = [], first.replace(day=1)
    while day <= last:
        day = (day + dt.timedelta(days=31)).replace(day=1)
        out.append(day - dt.timedelta(days=1))
    return [d for d in out if first <= d <= last]


def known_totals(ledger: DataFrame, cutoffs: Sequence[dt.date], days: int = RECENT_DAYS) -> DataFrame:
    """Consumption of all parts on each of the last ``days`` days, from lines booked by the end of each cutoff.

    Returns ``cutoff, process_date, known``, days without lines left out.  A line goes to the
    few cutoffs that it is recent for, so the ledger is not multiplied.
    """
    every = F.array(*[date_lit(c) for c in cutoffs])
    booked = utc_date("posted_at")
    near = F.filter(every, lambda c: (F.col("process_date") > F.date_sub(c, days)) & (F.col("process_date") <= c) & (booked <= c))
    lines = ledger.select(F.explode(near).alias("cutoff"), "part_id", "process_date", "movement_id", "usage")
    moved = lines.groupBy("cutoff", "part_id", "process_date", "movement_id").agg(F.avg("usage").alias("usage"))
    return moved.groupBy("cutoff", "process_date").agg(F.coalesce(F.sum("usage"), F.lit(0.0)).alias("known"))


def booked_shares(ledger: DataFrame, cutoffs: Sequence[dt.date], days: int = RECENT_DAYS) -> DataFrame:
    """``cutoff`` and the array ``shares``: which part of a day's lines is booked after 0, 1, ... days.

    Each cutoff learns from the days that were complete by then, and from lines booked by then.
    """
    delay = F.greatest(F.datediff(utc_date("posted_at"), "process_date"), F.lit(0))
    # One row for each day and delay, however large the ledger.
    counts = ledger.where(F.col("usage").isNotNull()).groupBy("process_date", delay.alias("delay")).count()
    age = F.datediff("cutoff", "process_date")
    learned = counts.select("*", F.explode(F.array(*[date_lit(c) for c in cutoffs])).alias("cutoff")).where(
        age.between(COMPLETE_AFTER, COMPLETE_AFTER + LEARNED_DAYS - 1) & (F.col("delay") <= age)
    )
    upto = [F.coalesce(F.sum(F.when(F.col("delay") <= n, F.col("count"))), F.lit(0)) / F.sum("count") for n in range(days)]
    return learned.groupBy("cutoff").agg(F.array(*upto).alias("shares"))


def late_booking_estimate(ledger: DataFrame, cutoffs: Sequence[dt.date], days: int = RECENT_DAYS) -> DataFrame:
    """``cutoff, process_date, known, estimate`` for each of the last ``days`` days of each cutoff.

    Without complete days to learn from, nothing is added to what is known.
    """
    ends = ledger.sparkSession.range(1).select(F.explode(F.array(*[date_lit(c) for c in cutoffs])).alias("cutoff"))
    grid = ends.select("cutoff", F.explode(F.sequence(F.date_sub("cutoff", days - 1), "cutoff")).alias("process_date"))
    rows = grid.join(known_totals(ledger, cutoffs, days), ["cutoff", "process_date"], "left").join(booked_shares(ledger, cutoffs, days), "cutoff", "left")
    known = F.coalesce("known", F.lit(0.0))
    usual = F.median(known).over(Window.partitionBy("cutoff"))
    share = F.get("shares", F.datediff("cutoff", "process_date"))
    missing = usual * (1 - F.coalesce(share, F.lit(1.0)))
    return rows.select("cutoff", "process_date", known.alias("known"), (known + missing).alias("estimate"))

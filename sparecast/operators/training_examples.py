"""What was known of each part at past cutoffs, beside what it consumed afterwards.

A cutoff may only see lines booked by its end, and late lines change days long past.  Rolling
the ledger up once for each cutoff would read it dozens of times.  Instead, every line is dated
by the first month's end that knows it.  A part's day then has a value for each span of month
ends between two changes, mostly one, and each cutoff takes the values that hold for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.config import HORIZONS
from sparecast.functions.expressions import date_lit, utc_date

PAST_DAYS = (30, 90, 365)
LEAST_DEMAND = 1e-6
ROWS_PER_TASK = 250_000


def known_since() -> Column:
    """The first month's end that knows a ledger line."""
    return F.last_day(F.greatest("process_date", utc_date("posted_at")))


def dated_consumption(ledger: DataFrame) -> DataFrame:
    """Daily consumption as it was known over time: ``part_id, process_date, since, until, consumption``.

    A value holds from the month's end ``since`` up to but without ``until``; the last one has no end.
    The number of tasks follows that of the lines, so a larger ledger needs no more memory in each.
    Rows of the result lie together by part.
    """
    tasks = max(1, -(-ledger.count() // ROWS_PER_TASK))
    together = ledger.repartition(tasks, "part_id", "process_date", "movement_id")
    lines = together.groupBy("part_id", "process_date", "movement_id", known_since().alias("since")).agg(
        F.coalesce(F.sum("usage"), F.lit(0.0)).alias("usage"), F.count("usage").alias("lines")
    )
    # A later line of a movement changes its average; only the change is passed on.
    movement = Window.partitionBy("part_id", "process_date", "movement_id").orderBy("since")
    average = F.coalesce(F.try_divide(F.sum("usage").over(movement), F.sum("lines").over(movement)), F.lit(0.0))
    known = lines.withColumn("average", average)
    change = F.col("average") - F.coalesce(F.lag("average").over(movement), F.lit(0.0))
    changes = known.select("part_id", "process_date", "since", change.alias("change")).groupBy("part_id", "process_date", "since").agg(F.sum("change").alias("change"))
    changes = changes.repartition(tasks, "part_id")
    day = Window.partitionBy("part_id", "process_date").orderBy("since")
    return changes.select("part_id", "process_date", "since", F.lead("since").over(day).alias("until"), F.sum("change").over(day).alias("consumption"))


def training_examples(ledger: DataFrame, cutoffs: Sequence[dt.date], horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row for each part and each of ``cutoffs`` (ends of successive months) that knows a line of it.

    Returns ``cutoff, part_id``; ``past_30d, past_90d, past_365d`` up to the cutoff;
    ``demand_days`` in the last 365 days; ``days_since_demand``; and ``actual_30d, ...``, the
    consumption after the cutoff from all lines, whenever booked.
    """
    days = dated_consumption(ledger)
    every = F.array(*[date_lit(c) for c in cutoffs])
    date, first_seen = F.col("process_date"), F.greatest("since", date_lit(min(cutoffs)))
    lasting = F.col("until").isNull()

    def concerned(c: Column) -> Column:
        """Cutoffs of the year after the day and of the horizons before it, the first that knows it, and all of a value that ended."""
        holds = (c >= F.col("since")) & (lasting | (c < F.col("until")))
        known = holds & (~lasting | (c == first_seen) | (c < F.date_add(date, max(PAST_DAYS))))
        return known | (lasting & (c < date) & (c >= F.date_sub(date, max(horizons))))

    rows = days.select("part_id", "process_date", "consumption", lasting.alias("lasting"), first_seen.alias("first_seen"), F.explode(F.filter(every, concerned)).alias("cutoff"))
    age = F.datediff("cutoff", "process_date")
    demand = (age >= 0) & (F.col("consumption") > LEAST_DEMAND)

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("consumption"))), F.lit(0.0))

    figures = rows.groupBy("part_id", "cutoff").agg(
        *[total(age.between(0, n - 1)).alias(f"past_{n}d") for n in PAST_DAYS],
        F.count(F.when(demand & (age < max(PAST_DAYS)), 1)).cast("int").alias("demand_days"),
        F.max(F.when(demand, date)).alias("latest"),
        F.max(F.when(demand & F.col("lasting") & (F.col("cutoff") == F.col("first_seen")), date)).alias("from_now_on"),
        *[total(age.between(-h, -1)).alias(f"actual_{h}d") for h in horizons],
    )
    started = ledger.groupBy("part_id").agg(F.min(known_since()).alias("start"))
    grid = started.select("part_id", F.explode(F.filter(every, lambda c: c >= F.col("start"))).alias("cutoff"))
    before = Window.partitionBy("part_id").orderBy("cutoff")
    latest = F.greatest("latest", F.max("from_now_on").over(before))
    sums = [F.coalesce(c, F.lit(0.0)).alias(c) for c in (f"past_{n}d" for n in PAST_DAYS)]
    actual = [F.coalesce(c, F.lit(0.0)).alias(c) for c in (f"actual_{h}d" for h in horizons)]
    return grid.join(figures, ["part_id", "cutoff"], "left").select(
        "cutoff", "part_id", *sums, F.coalesce("demand_days", F.lit(0)).alias("demand_days"), F.datediff("cutoff", latest).alias("days_since_demand"), *actual
    )

"""Ranges that hold a part's next consumption eight times in ten, learned from past cutoffs.

A part's level is the median of its last three 90-day totals, so one mis-booked spike does not
move it.  At each past cutoff, what the parts consumed afterwards is divided by their level.
Parts of similar level share the 10th and 90th percentile of these ratios, taken from quantile
sketches, and a part's range is its present level times the two.

The days before the cutoff are first totalled in spans of 30 days.  Past cutoffs lie on the
same grid, so every level and every outcome is a sum of a few of a part's totals, and the
ledger is read once whatever the number of past cutoffs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.expressions import date_lit
from sparecast.operators.series import daily_consumption, known_by

SPAN_DAYS = 30
AHEAD = 3
"""Spans that a range looks ahead, and spans in each of the totals that give the level."""
PERIODS = 3
TRIALS = 12
"""Past cutoffs, one span apart; the latest is followed by ``AHEAD`` spans up to the present one."""
SEEN_DAYS = 641
SHARES = (0.1, 0.9)
BINS_PER_DOUBLING = 2
LEAST_EXAMPLES = 30
UNTAUGHT = (0.0, 2.0)
"""Ratios for a ledger too short to learn from."""


def span_totals(ledger: DataFrame, cutoff: dt.date, spans: int) -> DataFrame:
    """``part_id``, its totals in ``spans`` (latest first, null without rows) and whether it was ``seen`` lately.

    Only ledger rows dated and booked by the end of ``cutoff`` are read.
    """
    dated = ledger.where(F.col("process_date").between(date_lit(cutoff - dt.timedelta(days=SPAN_DAYS * spans - 1)), date_lit(cutoff)))
    daily = daily_consumption(known_by(dated, cutoff).select("part_id", "process_date", "movement_id", "usage"))
    age = F.datediff(date_lit(cutoff), "process_date")
    span = F.floor(age / SPAN_DAYS)
    return daily.groupBy("part_id").agg(
        F.array(*[F.sum(F.when(span == n, F.col("consumption"))) for n in range(spans)]).alias("spans"),
        (F.min(age) < SEEN_DAYS).alias("seen"),
    )


def _total(first: Column | int) -> Column:
    """Consumption of ``AHEAD`` spans, from the span ``first``."""
    return F.aggregate(F.slice("spans", first + F.lit(1), AHEAD), F.lit(0.0), lambda total, c: total + F.coalesce(c, F.lit(0.0)))


def _level(at: Column | int) -> Column:
    totals = F.array_sort(F.array(*[_total(at + F.lit(AHEAD * n)) for n in range(PERIODS)]))
    return F.greatest(totals[PERIODS // 2], F.lit(0.0)) + 1


def _bin(level: Column) -> Column:
    return F.round(F.log2(level) * BINS_PER_DOUBLING).cast("int")


def learned_ratios(spans: DataFrame) -> tuple[DataFrame, tuple[float, float]]:
    """``bin``, ``low`` and ``high`` ratio for levels with enough examples, and the ratios over all examples."""
    at = F.explode(F.sequence(F.lit(AHEAD), F.lit(AHEAD + TRIALS - 1))).alias("at")
    history = F.slice("spans", F.col("at") + 1, SEEN_DAYS // SPAN_DAYS)
    past = spans.select("spans", at).where(F.exists(history, lambda c: c.isNotNull()))
    examples = past.select(_level(F.col("at")).alias("level"), _total(F.col("at") - AHEAD).alias("after")).select(
        _bin(F.col("level")).alias("bin"), (F.col("after") / F.col("level")).alias("ratio")
    )
    ends = F.percentile_approx("ratio", list(SHARES), 10_000).alias("ends")
    # An example also counts for the next lower and the next higher level.
    near = examples.select(F.explode(F.sequence(F.col("bin") - 1, F.col("bin") + 1)).alias("bin"), "ratio")
    by_bin = near.groupBy("bin").agg(F.count("*").alias("n"), ends).where(F.col("n") >= LEAST_EXAMPLES)
    overall = examples.agg(ends).first()["ends"]
    return by_bin.select("bin", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high")), tuple(overall or UNTAUGHT)


def demand_range_forecast(spans: DataFrame) -> DataFrame:
    """``part_id, low_90d, high_90d`` for each part seen lately, from the stored result of :func:`span_totals`."""
    ratios, (low, high) = learned_ratios(spans)
    now = spans.where("seen").select("part_id", _level(0).alias("level")).withColumn("bin", _bin(F.col("level")))
    return now.join(ratios, "bin", "left").select(
        "part_id",
        (F.col("level") * F.coalesce("low", F.lit(low))).alias("low_90d"),
        (F.col("level") * F.coalesce("high", F.lit(high))).alias("high_90d"),
    )


def spans_needed() -> int:
    return AHEAD + TRIALS - 1 + max(AHEAD * PERIODS, SEEN_DAYS // SPAN_DAYS + 1)

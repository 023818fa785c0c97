"""Demand ranges hold what parts consumed later, and cost less than one range for all."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparecast import jobs
from sparecast.operators import demand_range as dr
from sparecast.operators.series import daily_history, daily_holdout

CUTOFF = dt.date(2023, 3, 16)


def mean_cost(low, high, actual) -> float:
    return float(np.mean(high - low + 10 * np.maximum(np.maximum(low - actual, actual - high), 0)))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_ranges_are_calibrated_and_cheaper_than_one_for_all(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    ledger = jobs.Tables(spark, base).ledger
    later = daily_holdout(ledger, None, CUTOFF, CUTOFF + dt.timedelta(days=90)).groupBy("part_id").agg(F.sum("consumption").alias("actual"))
    before = daily_history(ledger, None, CUTOFF - dt.timedelta(days=89), CUTOFF, as_of=CUTOFF).groupBy("part_id").agg(F.sum("consumption").alias("before"))
    ranges = jobs.demand_range_forecast(spark, base)
    rows = ranges.join(later, "part_id", "left").join(before, "part_id", "left").fillna(0.0, ["actual", "before"]).toPandas()
    seen = daily_history(ledger, None, dt.date(2021, 6, 14), CUTOFF, as_of=CUTOFF).select("part_id").distinct().count()
    assert len(rows) == rows.part_id.nunique() == seen >= 300
    assert (rows.low_90d <= rows.high_90d).all()
    inside = ((rows.actual >= rows.low_90d) & (rows.actual <= rows.high_90d)).mean()
    assert 0.75 <= inside <= 0.92
    low, high = np.quantile(rows.before, [0.1, 0.9])
    assert mean_cost(rows.low_90d, rows.high_90d, rows.actual) < 0.8 * mean_cost(low, high, rows.actual)


def made_up_ledger(spark, rows):
    return spark.createDataFrame(rows, "part_id string, process_date date, movement_id string, usage double, posted_at timestamp")


def test_nothing_later_than_the_cutoff_counts(spark):
    """Made-up rows after the cutoff, and rows booked after it, change no total."""
    day, booked = CUTOFF - dt.timedelta(days=29), dt.datetime(2023, 3, 16, 23, tzinfo=dt.timezone.utc)
    late = booked + dt.timedelta(hours=1)
    known = [("a", CUTOFF, "m", 2.0, booked), ("a", day, "m", 3.0, booked), ("a", day - dt.timedelta(days=1), "m", 7.0, booked), ("b", dt.date(2021, 6, 13), "m", 1.0, booked)]
    unknown = [("a", CUTOFF + dt.timedelta(days=1), "n", 50.0, booked), ("a", day, "n", 50.0, late), ("c", day, "n", 50.0, late)]
    rows = {r.part_id: r for r in dr.span_totals(made_up_ledger(spark, known + unknown), CUTOFF, 36).collect()}
    assert rows["a"].spans[:3] == [5.0, 7.0, None] and rows["a"].seen and not rows["b"].seen and "c" not in rows


def test_a_ledger_too_short_to_learn_from_still_gives_ranges(spark):
    ledger = made_up_ledger(spark, [("a", CUTOFF, "m", 2.0, dt.datetime(2023, 3, 16, tzinfo=dt.timezone.utc))])
    assert [tuple(r) for r in dr.demand_range_forecast(dr.span_totals(ledger, CUTOFF, dr.spans_needed())).collect()] == [("a", 0.0, 2.0)]

"""Properties of the roll-ups on generated ledgers."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frames import assert_same_rows
from sparecast.operators import series as se
from sparecast.operators.horizons import horizon_actuals
from sparecast.operators.scoring import r2_by_model
from sparecast.sources.tables import LEDGER_SCHEMA

LO, HI, PRED = dt.date(2022, 1, 1), dt.date(2022, 2, 28), dt.date(2022, 5, 29)
TS = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)

rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "007", "K-1"]),
        st.sampled_from([10, 20, None]),
        st.integers(0, (PRED - LO).days + 5).map(lambda d: LO + dt.timedelta(days=d)),
        st.sampled_from(["m1", "m2", "m3", None]),
        st.one_of(st.none(), st.integers(-5, 50).map(float)),
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, data):
    return spark.createDataFrame([(*r, TS) for r in data], LEDGER_SCHEMA)


@SETTINGS
@given(rows)
def test_repeating_the_ledger_changes_nothing(spark, data):
    ledger = frame(spark, data)
    once = se.daily_history(ledger, None, LO, HI)
    twice = se.daily_history(ledger.unionByName(ledger), None, LO, HI)
    assert_same_rows(twice.toPandas(), once.toPandas())


@SETTINGS
@given(rows)
def test_gap_fill_keeps_totals_and_shape(spark, data):
    history = se.daily_history(frame(spark, data), None, LO, HI)
    dense = se.fill_daily_gaps(history, LO, HI)
    n_parts = history.select("part_id").distinct().count()
    assert dense.count() == n_parts * ((HI - LO).days + 1)
    a = history.agg(F.sum("consumption")).first()[0] or 0.0
    b = dense.agg(F.sum("consumption")).first()[0] or 0.0
    assert abs(a - b) < 1e-9


@SETTINGS
@given(rows)
def test_history_and_holdout_never_overlap(spark, data):
    ledger = frame(spark, data)
    h = se.daily_history(ledger, None, LO, HI).select("process_date")
    o = se.daily_holdout(ledger, None, HI, PRED).select("process_date")
    assert h.intersect(o).count() == 0


@SETTINGS
@given(rows)
def test_results_do_not_depend_on_partitioning(spark, data):
    ledger = frame(spark, data)
    a = horizon_actuals(se.daily_holdout(ledger, None, LO, PRED), LO).toPandas()
    b = horizon_actuals(se.daily_holdout(ledger.repartition(7), None, LO, PRED), LO).toPandas()
    assert_same_rows(a, b)


@SETTINGS
@given(st.lists(st.floats(-100, 100, allow_nan=False), min_size=2, max_size=20))
def test_perfect_forecast_scores_one(spark, ys):
    df = spark.createDataFrame([("m", y, y) for y in ys], "model string, y_30 double, f_30 double")
    assert r2_by_model(df, horizons=(30,)).first().r2_30d == 1.0

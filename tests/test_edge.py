"""Hand-checked results on the edge ledger."""

from __future__ import annotations

import dataclasses
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from edge import EDGE_CONFIG, edge_ledger, edge_stored
from sparecast.config import InvalidConfig
from sparecast.operators import cohort as co
from sparecast.operators import forecast as fc
from sparecast.operators import horizons as hz
from sparecast.operators import series as se
from sparecast.operators.scoring import pick_winner
from sparecast.plans.backtest import run_backtest

D = dt.date
CFG = EDGE_CONFIG


def quarter_model(history, steps):
    return np.full(steps, 0.25)


def as_dict(df, key="part_id"):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in df.collect()}


def test_cohort_counts_raw_rows_over_all_time(spark):
    got = as_dict(co.select_parts_for(edge_ledger(spark), CFG))
    assert got == {"A": (10,), "B": (2,), "C": (2,), "D": (2,)}


def test_pin_orders_but_never_admits(spark):
    one = co.select_parts_for(edge_ledger(spark), dataclasses.replace(CFG, num_records=1))
    assert [r.part_id for r in one.collect()] == ["B"]


def test_history_averages_movements_then_sums(spark):
    cohort = co.select_parts_for(edge_ledger(spark), CFG)
    got = {(r.part_id, r.process_date): r.consumption for r in se.daily_history(edge_ledger(spark), cohort, CFG.date_min, CFG.date_end).collect()}
    assert got == {
        ("A", D(2021, 6, 14)): 8.0,
        ("A", D(2023, 3, 16)): 2.0,
        ("B", D(2022, 1, 10)): 3.0,
        ("B", D(2022, 1, 11)): 0.0,
        ("B", D(2022, 1, 12)): 7.0,
        ("B", D(2022, 1, 13)): -1.0,
        ("C", D(2022, 2, 1)): 1.0,
    }


def test_holdout_and_horizon_actuals(spark):
    ledger = edge_ledger(spark)
    cohort = co.select_parts_for(ledger, CFG)
    holdout = se.daily_holdout(ledger, cohort, CFG.date_end, CFG.date_pred)
    assert sorted((r.part_id, r.consumption) for r in holdout.collect()) == [
        ("A", 1.0), ("A", 2.0), ("A", 4.0), ("A", 8.0), ("B", 5.0), ("D", 3.0), ("D", 6.0)
    ]
    actuals = as_dict(hz.horizon_actuals(holdout, CFG.date_end))
    assert actuals == {"A": (3.0, 7.0, 15.0), "B": (0.0, 5.0, 5.0), "D": (6.0, 6.0, 9.0)}
    with_zeros = as_dict(hz.horizon_actuals(holdout, CFG.date_end, parts=cohort))
    assert with_zeros["C"] == (0.0, 0.0, 0.0) and len(with_zeros) == 4


def test_gap_fill_covers_parts_with_history(spark):
    ledger = edge_ledger(spark)
    cohort = co.select_parts_for(ledger, CFG)
    history = se.daily_history(ledger, cohort, CFG.date_min, CFG.date_end)
    dense = se.fill_daily_gaps(history, CFG.date_min, CFG.date_end)
    row = dense.agg(F.count("*").alias("n"), F.sum("consumption").alias("s"), F.countDistinct("part_id").alias("p")).first()
    assert (row.n, row.s, row.p) == (1923, 20.0, 3)
    padded = se.fill_daily_gaps(history, CFG.date_min, CFG.date_end, parts=cohort)
    assert padded.count() == 4 * 641
    assert padded.where(F.col("consumption").isNull()).count() == 0


def test_backtest_scores_and_verdict(spark):
    bt = run_backtest(edge_ledger(spark), edge_stored(spark), CFG, model=quarter_model)
    cand = as_dict(bt.candidate)
    assert cand == {"A": (8, 15, 22), "B": (8, 15, 22), "C": (8, 15, 22)}
    assert sorted(r.part_id for r in bt.compared.collect()) == ["A", "B"]
    scores = {r.model: r for r in bt.scores.collect()}
    b, c = scores["baseline"], scores["candidate"]
    assert b.n_parts == 3 and c.n_parts == 2
    assert (round(b.r2_30d, 6), round(b.r2_60d, 6), round(b.r2_90d, 6)) == (0.833333, 0.0, 0.802632)
    assert round(b.r2, 6) == 0.545322
    assert (round(c.r2_30d, 6), round(c.r2_60d, 6), round(c.r2_90d, 6)) == (-18.777778, -81.0, -5.76)
    assert round(c.r2, 6) == -35.179259
    assert pick_winner(bt.scores).first().winner == "baseline"


def test_repeated_stored_rows_count_twice(spark):
    stored = edge_stored(spark, extra=[("A", 4.0, 8.0, 12.0)])
    bt = run_backtest(edge_ledger(spark), stored, CFG, model=quarter_model)
    assert {r.model: r.n_parts for r in bt.scores.collect()}["baseline"] == 4


def test_seeded_random_candidate(spark):
    parts = spark.createDataFrame([("A",)], "part_id string")
    got = [r.forecast for r in fc.random_forecast(parts, 42).orderBy("step").collect()]
    assert got[:8] == [1.0, 0.0, 5.0, 3.0, 2.0, 2.0, 0.0, 0.0]
    assert len(got) == 90 and set(got) <= {0.0, 1.0, 2.0, 3.0, 4.0, 5.0}


def test_short_model_output_fails_naming_the_part(spark):
    def short(history, steps):
        return np.zeros(steps - 1)

    ledger = edge_ledger(spark)
    history = se.daily_history(ledger, None, CFG.date_min, CFG.date_end)
    with pytest.raises(Exception, match="returned 89 values for part"):
        fc.forecast_per_part(history, short, date_min=CFG.date_min, date_end=CFG.date_end).collect()


@pytest.mark.parametrize("value", [None, float("nan"), float("inf"), float("-inf")])
def test_model_output_that_is_no_number_fails_naming_the_part(spark, value):
    def broken(history, steps):
        return [2.0] * 10 + [value if history.name == "B" else 1.0] * (steps - 10)

    history = se.daily_history(edge_ledger(spark), None, CFG.date_min, CFG.date_end)
    with pytest.raises(Exception, match="no number for part 'B', day 11"):
        fc.forecast_per_part(history, broken, date_min=CFG.date_min, date_end=CFG.date_end).collect()


def test_empty_cohort_gives_empty_frames_and_null_scores(spark):
    cfg = dataclasses.replace(CFG, min_movements=99)
    bt = run_backtest(edge_ledger(spark), edge_stored(spark), cfg, model=quarter_model)
    assert bt.cohort.count() == 0 and bt.history.count() == 0 and bt.compared.count() == 0
    rows = bt.scores.collect()
    assert {r.model for r in rows} == {"baseline", "candidate"}
    assert all(r.n_parts == 0 and r.r2 is None for r in rows)
    assert pick_winner(bt.scores).first().winner == "candidate"


def test_invalid_timelines_are_rejected(spark):
    with pytest.raises(InvalidConfig, match="holdout_short"):
        run_backtest(edge_ledger(spark), edge_stored(spark), dataclasses.replace(CFG, date_pred=D(2023, 5, 15)))
    with pytest.raises(InvalidConfig, match="history_reversed"):
        run_backtest(edge_ledger(spark), edge_stored(spark), dataclasses.replace(CFG, date_min=D(2023, 6, 1)))


def test_null_scored_value_fails(spark):
    stored = spark.createDataFrame(
        [("A", 4.0, None, 12.0, None)], "part_id string, baseline_30d double, baseline_60d double, baseline_90d double, issued_at timestamp"
    )
    bt = run_backtest(edge_ledger(spark), stored, CFG, model=quarter_model)
    with pytest.raises(Exception, match="cannot score"):
        bt.scores.collect()

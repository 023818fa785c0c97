"""Physical plans: filters reach the scan, Python runs only where intended."""

from __future__ import annotations

import os
import re

from sparecast import jobs


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_history_pushes_dates_and_prunes_columns(spark, data_dir):
    plan = plan_text(jobs.daily_history(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(process_date), GreaterThanOrEqual(process_date,2021-06-14), LessThanOrEqual(process_date,2023-03-16)" in plan
    assert "EqualTo(part_type,10)" in plan
    assert "ReadSchema: struct<part_id:string,process_date:date,movement_id:string,usage:double>" in plan


def test_capped_cohort_is_broadcast_to_the_scan(spark, data_dir):
    plan = plan_text(jobs.daily_history(spark, os.path.join(data_dir, "sf0.01")))
    assert re.search(r"BroadcastHashJoin \[?LeftSemi|BroadcastHashJoin LeftSemi", plan)


def test_gap_filling_shuffles_no_generated_days(spark, data_dir):
    """The days are made after the last exchange, also for a cohort without a cap."""
    import dataclasses

    from sparecast.operators import cohort as co
    from sparecast.operators import series as se

    t = jobs.Tables(spark, os.path.join(data_dir, "sf0.01"))
    cfg = dataclasses.replace(t.config(), num_records=None)
    cohort = co.select_parts_for(t.ledger, cfg)
    history = se.daily_history(t.ledger, cohort, cfg.date_min, cfg.date_end, parts_bounded=False)
    dense = se.fill_daily_gaps(history, cfg.date_min, cfg.date_end, parts=cohort)
    plan = dense._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")  # the tree is printed from its root
    assert plan.count("Generate explode") == 1


def test_builtin_jobs_have_no_python_nodes(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    for name in ("backtest", "exponential_smoothing_forecast", "croston_forecast", "candidate_horizons",
                 "submission_leaderboard", "cohort_audit", "fill_daily_gaps"):
        plan = plan_text(getattr(jobs, name)(spark, base))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_per_part_model_is_one_grouped_pandas_step(spark, data_dir):
    plan = plan_text(jobs.forecast_per_part(spark, os.path.join(data_dir, "sf0.01")))
    assert len(re.findall(r"^\(\d+\) FlatMapGroupsInPandas", plan, flags=re.M)) == 1
    assert "BatchEvalPython" not in plan


def test_uncapped_cohort_restricts_after_the_roll_up(spark, data_dir):
    from sparecast.operators import cohort as co
    from sparecast.operators import series as se
    import dataclasses

    t = jobs.Tables(spark, os.path.join(data_dir, "sf0.01"))
    cfg = dataclasses.replace(t.config(), num_records=None)
    cohort = co.select_parts_for(t.ledger, cfg)
    df = se.daily_history(t.ledger, cohort, cfg.date_min, cfg.date_end, parts_bounded=False)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # The semi join sits above the roll-up's aggregates, not on the raw ledger rows.
    join_at = optimized.index("LeftSemi")
    assert optimized.index("Aggregate") < join_at

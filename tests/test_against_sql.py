"""Every job with a SQL definition returns exactly the rows of that SQL."""

from __future__ import annotations

import os

import pytest

from frames import assert_same_rows, duck
from sparecast import jobs
from sparecast.sql_definitions import QUERY_SQL

CORE = ["select_parts", "daily_history", "fill_daily_gaps", "horizon_actuals", "score_r2", "backtest"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_job_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    try:
        expected = duck(base, QUERY_SQL[name])
    except Exception as exc:
        expected = exc
    try:
        actual = getattr(jobs, name)(spark, base).toPandas()
    except Exception as exc:
        # Both engines must refuse the same input: a NULL value to be scored.
        assert isinstance(expected, Exception), exc
        assert "cannot score" in str(exc) and "cannot score" in str(expected)
        return
    assert not isinstance(expected, Exception), expected
    assert_same_rows(actual, expected)

@pytest.mark.parametrize("name", CORE)
def test_core_jobs_match_sql_at_larger_scale(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, base).toPandas(), duck(base, QUERY_SQL[name]))


@pytest.mark.parametrize("config_id", [1, 2, 3, 4, 5, 6, 7, 8, 9, 10])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_of_every_config_matches_sql(spark, data_dir, folder, config_id):
    from sparecast.operators.cohort import select_parts_for
    from sparecast.sql_definitions import COHORT_STEPS

    base = os.path.join(data_dir, folder)
    t = jobs.Tables(spark, base)
    got = select_parts_for(t.ledger, t.config(config_id)).toPandas()
    sql = f"WITH cfg AS (SELECT * FROM backtest_configs WHERE config_id = {config_id}), {COHORT_STEPS} SELECT part_id, n_movements FROM cohort"
    assert_same_rows(got, duck(base, sql))


@pytest.mark.parametrize("cap", [0, 1, 3, 40, 150, 10_000, 1_000_000])
def test_caps_keep_the_first_parts(spark, data_dir, cap):
    """Caps below, at and above the number of eligible parts, against a plain sort."""
    from pyspark.sql import functions as F

    from sparecast.functions.expressions import seeded_key
    from sparecast.operators.cohort import cohort_from_counts, pin_flag, qualifying_counts

    t = jobs.Tables(spark, os.path.join(data_dir, "sf0.01"))
    counts = qualifying_counts(t.ledger, None)
    pins = ["4711", "1020", "0103585", "no-such-part"]
    eligible = counts.where("n_movements >= 5").orderBy(F.desc(pin_flag(pins)), seeded_key(7, "part_id")).toPandas()
    for n in {cap, len(eligible)} if cap == 150 else {cap}:
        got = cohort_from_counts(counts, min_movements=5, num_records=n, pinned=pins, seed=7).toPandas()
        assert_same_rows(got, eligible.head(n))

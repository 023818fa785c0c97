"""Sources with original names, lossy values and missing booking times."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparecast import jobs
from sparecast.operators.approx import part_activity
from sparecast.operators.learned import learned_global_forecast
from sparecast.operators.series import known_by
from sparecast.sources.ingest import SchemaMismatch, ingest_ledger
from sparecast.sources.tables import read_ledger

DAY = dt.date(2023, 1, 2)


@pytest.mark.parametrize("case", [str.lower, str.upper])
def test_original_names_in_any_case(spark, scratch, case):
    names = ["part_i_d", "part_type", "process_date", "mvmt_object_i_d", "mvmt_usage"]
    source = spark.createDataFrame([("a", 10, DAY, "m", 2.0)], "a string, b int, c date, d string, e double").toDF(*map(case, names))
    written = ingest_ledger(source, f"{scratch}/ledger")
    assert [tuple(r)[:5] for r in written.collect()] == [("a", 10, DAY, "m", 2.0)]
    source.write.parquet(f"{scratch}/source")
    ledger = read_ledger(spark, f"{scratch}/source")
    assert ledger.first().part_id == "a"
    with pytest.raises(ValueError, match="posted_at"):
        known_by(ledger, DAY)


@pytest.mark.parametrize("column, value", [("part_type", "10.7D"), ("process_date", "timestamp'2023-01-01 13:00:00'")])
def test_values_that_a_cast_would_change_are_refused(spark, scratch, column, value):
    source = spark.createDataFrame([("a", 10, DAY, "m", 2.0)], "part_id string, part_type int, process_date date, movement_id string, usage double")
    with pytest.raises(SchemaMismatch, match=column):
        ingest_ledger(source.withColumn(column, F.expr(value)), f"{scratch}/ledger")


def test_missing_booking_times_fail(spark):
    ledger = spark.createDataFrame([("a", DAY, "m", 2.0)], "part_id string, process_date date, movement_id string, usage double")
    with pytest.raises(ValueError, match="posted_at"):
        learned_global_forecast(ledger, dt.date(2023, 3, 1))


def test_low_distinct_counts_are_exact(spark):
    ledger = spark.range(20_000 * 100).select(
        (F.col("id") % 20_000).cast("string").alias("part_id"), F.col("id").cast("string").alias("movement_id"), F.lit(DAY).alias("process_date")
    )
    assert part_activity(ledger).where("approx_movements <> 100 or approx_active_days <> 1").count() == 0


def test_custom_model_is_scored(spark, data_dir):
    """A model that forecasts nothing explains nothing; the baseline's scores do not depend on the model."""
    folder = f"{data_dir}/sf0.001"
    own = {r.model: r for r in jobs.custom_model_backtest(spark, folder).collect()}
    none = {r.model: r for r in jobs.custom_model_backtest(spark, folder, lambda history, steps: [0.0] * steps).collect()}
    assert set(own) == {"baseline", "candidate"} and own["candidate"].r2 != none["candidate"].r2 <= 0
    assert own["baseline"][:6] == none["baseline"][:6]

"""Ingest checks, CSV export and the JDBC round trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from sparecast.sources import export, ingest
from sparecast.sources.tables import LEDGER_SCHEMA

TS = dt.datetime(2023, 3, 16, 18, 30, 0, 123456, tzinfo=dt.timezone.utc)

# Made-up ledger rows with odd values: leading zeros, spaces, NULLs, NaN, repeats.
ODD_ROWS = [
    ("0103585", 10, dt.date(2023, 1, 2), "m1", 1.5, TS),
    ("0103585", 10, dt.date(2023, 1, 2), "m1", 1.5, TS),
    ("K-123456-XL ", None, dt.date(2023, 1, 3), None, None, TS),
    ("007", 20, dt.date(2023, 1, 4), "m2", float("nan"), TS),
    ("4711", 10, dt.date(2023, 1, 5), "m3", -2.0, None),
]


def odd_ledger(spark):
    return spark.createDataFrame(ODD_ROWS, LEDGER_SCHEMA)


def test_ingest_maps_original_names_and_nan(spark, scratch):
    src = odd_ledger(spark).select(
        F.col("part_id").alias("PART_I_D"),
        F.col("part_type").cast("string").alias("PART_TYPE"),
        F.col("process_date").alias("PROCESS_DATE"),
        F.col("movement_id").alias("MVMT_OBJECT_I_D"),
        F.col("usage").alias("MVMT_USAGE"),
        "posted_at",
    )
    out = ingest.ingest_ledger(src, f"{scratch}/ledger").orderBy("part_id", "process_date").collect()
    assert len(out) == 5
    assert [r.part_id for r in out].count("0103585") == 2
    assert any(r.part_id == "K-123456-XL " for r in out)
    assert [r.usage for r in out if r.part_id == "007"] == [None]


def test_ingest_fails_before_writing(spark, scratch):
    missing = odd_ledger(spark).drop("movement_id")
    with pytest.raises(ingest.SchemaMismatch, match="movement_id"):
        ingest.ingest_ledger(missing, f"{scratch}/a")
    bad = odd_ledger(spark).withColumn("part_type", F.lit("ten"))
    with pytest.raises(ingest.SchemaMismatch, match="part_type"):
        ingest.ingest_ledger(bad, f"{scratch}/b")
    assert not os.path.exists(f"{scratch}/a") and not os.path.exists(f"{scratch}/b")


def test_ingest_replaces_on_rerun(spark, scratch):
    target = f"{scratch}/ledger"
    ingest.ingest_ledger(odd_ledger(spark), target, mode="overwrite")
    again = ingest.ingest_ledger(odd_ledger(spark).limit(2), target, mode="overwrite")
    assert again.count() == 2


def test_series_csv_round_trip(spark, scratch):
    dense = spark.createDataFrame(
        [
            ("007", dt.date(2023, 1, 1), 0.1),
            ("K-1-XL", dt.date(2023, 1, 2), -3.0),
            ("007", dt.date(2023, 1, 2), 1e-7),
            (" K-2 ", dt.date(2023, 1, 3), 2.5),
        ],
        "part_id string, process_date date, consumption double",
    )
    path = f"{scratch}/csv"
    export.export_series(dense, path, single_file=True)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "PROCESS_DATE;PART_I_D;PART_CONSUMPTION"
    assert "2023-01-01;007;0.1" in text
    back = export.read_series_csv(spark, path)
    assert_same_rows(back.toPandas(), dense.select("process_date", "part_id", "consumption").toPandas(), rtol=0, atol=0)


def test_quarantine_keeps_every_submission_once(spark, data_dir, scratch):
    from sparecast.operators.horizons import quarantine_submissions
    from sparecast.sources.tables import read_submissions

    subs = read_submissions(spark, os.path.join(data_dir, "odd", "submissions.parquet"))
    usable, quarantined = quarantine_submissions(subs, scratch)
    ids_ok = {r.submission_id for r in usable.select("submission_id").collect()}
    ids_bad = {r.submission_id for r in quarantined.select("submission_id").collect()}
    assert not ids_ok & ids_bad
    assert len(ids_ok) + len(ids_bad) == subs.count() == usable.count() + quarantined.count()
    assert set(r.reason for r in quarantined.collect()) <= {"null_list", "wrong_length", "null_element"}


def test_readers_accept_original_names(spark, scratch):
    from sparecast.sources.tables import read_ledger, read_stored_forecasts

    original = odd_ledger(spark).select(
        F.col("part_id").alias("PART_I_D"),
        F.col("part_type").alias("PART_TYPE"),
        F.col("process_date").alias("PROCESS_DATE"),
        F.col("movement_id").alias("MVMT_OBJECT_I_D"),
        F.col("usage").alias("MVMT_USAGE"),
    )
    original.write.parquet(f"{scratch}/ledger")
    got = read_ledger(spark, f"{scratch}/ledger")
    assert got.columns == [f.name for f in LEDGER_SCHEMA.fields]
    assert got.where(F.col("part_id") == "0103585").count() == 2
    stored = spark.createDataFrame([("A ", 1.0, 2.0, None)], "GROUP_BY_VALUE string, PREDICTION_1_VALUE double, PREDICTION_2_VALUE double, PREDICTION_3_VALUE double")
    stored.write.parquet(f"{scratch}/stored")
    row = read_stored_forecasts(spark, f"{scratch}/stored").first()
    assert (row.part_id, row.baseline_30d, row.baseline_90d) == ("A ", 1.0, None)


def test_jobs_replace_what_the_last_run_wrote(spark, data_dir):
    """The second run reads other tables; nothing of the first is left in what readers get."""
    from sparecast import jobs
    from sparecast.session import kept_dir
    from sparecast.sources.versions import newest_version

    for job, table in ((jobs.ledger_ingest, "movements"), (jobs.stored_forecast_ingest, "stored_forecasts")):
        for folder in ("odd", "sf0.001"):
            base = os.path.join(data_dir, folder)
            source = spark.read.parquet(f"{base}/{table}.parquet")
            assert job(spark, base).count() == source.count()
            kept = spark.read.parquet(newest_version(spark, kept_dir(spark, table)))
            assert kept.exceptAll(source.select(kept.columns)).count() == 0 and kept.count() == source.count()
    for folder in ("odd", "sf0.001"):
        parts = {r.part_id for r in jobs.dense_series_export(spark, os.path.join(data_dir, folder)).select("part_id").distinct().collect()}
        kept = export.read_series_csv(spark, newest_version(spark, kept_dir(spark, "series_csv")))
        assert {r.part_id for r in kept.select("part_id").distinct().collect()} == parts


def test_a_failed_run_leaves_the_last_version(spark, scratch):
    from sparecast.sources import versions

    table = f"{scratch}/table"
    with pytest.raises(FileNotFoundError):
        versions.newest_version(spark, table)
    for n in (1, 2, 3):
        version = versions.new_version(table)
        spark.range(n).write.parquet(version)
        if n < 3:  # the last run ends before it is published
            versions.publish(spark, table, version)
    assert spark.read.parquet(versions.newest_version(spark, table)).count() == 2

"""Typed readers for the four backtest tables.

Every reader projects and casts to a declared schema, so later steps never
depend on what a file happened to infer.  Not-a-number usage is mapped to
NULL on entry: ``coalesce`` and ``sum`` treat NULL as missing, but NaN would
poison every total it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.StringType()),
        T.StructField("part_type", T.IntegerType()),
        T.StructField("process_date", T.DateType()),
        T.StructField("movement_id", T.StringType()),
        T.StructField("usage", T.DoubleType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)

STORED_FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.StringType()),
        T.StructField("baseline_30d", T.DoubleType()),
        T.StructField("baseline_60d", T.DoubleType()),
        T.StructField("baseline_90d", T.DoubleType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("part_id", T.StringType()),
        T.StructField("cutoff", T.DateType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("daily", T.ArrayType(T.DoubleType())),
    ]
)

CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("date_min", T.DateType()),
        T.StructField("date_end", T.DateType()),
        T.StructField("date_pred", T.DateType()),
        T.StructField("num_records", T.IntegerType()),
        T.StructField("min_movements", T.IntegerType()),
        T.StructField("part_type", T.IntegerType()),
        T.StructField("pinned", T.ArrayType(T.StringType())),
        T.StructField("seed", T.LongType()),
    ]
)

# Column names used by the original ledger and stored-forecast tables, mapped
# to this library's names.
LEDGER_ORIGINAL_NAMES = {
    "PART_I_D": "part_id",
    "PART_TYPE": "part_type",
    "PROCESS_DATE": "process_date",
    "MVMT_OBJECT_I_D": "movement_id",
    "MVMT_USAGE": "usage",
}
STORED_FORECAST_ORIGINAL_NAMES = {
    "GROUP_BY_VALUE": "part_id",
    "PREDICTION_1_VALUE": "baseline_30d",
    "PREDICTION_2_VALUE": "baseline_60d",
    "PREDICTION_3_VALUE": "baseline_90d",
}


ABSENT = {"absent": True}
"""Metadata of a column that the source does not have."""


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast(T.DoubleType())).otherwise(c)


def project(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the schema's columns, cast to its types."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def with_library_names(df: DataFrame, original_names: dict[str, str]) -> DataFrame:
    """Rename original column names, in upper or lower case, to this library's names where present."""
    present = {c.upper(): c for c in df.columns}
    for old, new in original_names.items():
        if old in present and new not in df.columns:
            df = df.withColumnRenamed(present[old], new)
    return df


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The movement ledger, typed; original column names are accepted.

    A ledger without ``posted_at`` reads it as NULL, marked as absent so that what
    needs booking times fails instead of finding nothing.
    """
    df = with_library_names(spark.read.parquet(path), LEDGER_ORIGINAL_NAMES)
    if "posted_at" in df.columns:
        return project(df, LEDGER_SCHEMA)
    posted_at = F.lit(None).cast(T.TimestampType())
    df = project(df.withColumn("posted_at", posted_at), LEDGER_SCHEMA)
    return df.withColumn("posted_at", posted_at.alias("posted_at", metadata=ABSENT))


def read_stored_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """The stored forecasts, typed; original column names are accepted."""
    df = with_library_names(spark.read.parquet(path), STORED_FORECAST_ORIGINAL_NAMES)
    if "issued_at" not in df.columns:
        df = df.withColumn("issued_at", F.lit(None).cast(T.TimestampType()))
    return project(df, STORED_FORECAST_SCHEMA)


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    daily = F.transform(F.col("daily").cast(T.ArrayType(T.DoubleType())), nan_to_null)
    return df.select(
        F.col("submission_id").cast("long").alias("submission_id"),
        F.col("model").cast("string").alias("model"),
        F.col("part_id").cast("string").alias("part_id"),
        F.col("cutoff").cast("date").alias("cutoff"),
        F.col("submitted_at").cast("timestamp").alias("submitted_at"),
        daily.alias("daily"),
    )


def read_configs(spark: SparkSession, path: str) -> DataFrame:
    return project(spark.read.parquet(path), CONFIG_SCHEMA)

"""Tables that the text operators read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks and nothing upstream is computed twice.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

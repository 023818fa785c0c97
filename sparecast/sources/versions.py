"""Tables that each run replaces as a whole, without deleting anything.

Every run writes its own folder below the table's.  Once that is complete, one row in the
table's log names it as the newest version, and readers take the newest version of the log.
So readers see either the old or the new table, a failed run changes nothing, and earlier
versions can be removed whenever nobody reads them any more.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "number long, folder string"


def _log(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG).parquet(f"{table}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def new_version(table: str) -> str:
    """A fresh folder for the next version of ``table``."""
    return f"{table}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, table: str, version: str) -> None:
    """Make the completely written folder ``version`` the newest version of ``table``."""
    last = _log(spark, table).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, version)], _LOG).coalesce(1).write.mode("append").parquet(f"{table}/log")


def newest_version(spark: SparkSession, table: str) -> str:
    """Folder of the newest version of ``table``."""
    newest = _log(spark, table).agg(F.max_by("folder", F.struct("number", "folder"))).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no version of {table} has been written")
    return newest

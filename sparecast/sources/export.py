"""CSV export of gap-free daily series for outside forecasting tools.

The format is fixed: UTF-8, ``;`` as separator, one header line
``PROCESS_DATE;PART_I_D;PART_CONSUMPTION`` per file, dates as yyyy-MM-dd.
Part ids are written verbatim and read back as text, so leading zeros and
letters survive.  Spark writes one file per task; readers take the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_HEADER = ("PROCESS_DATE", "PART_I_D", "PART_CONSUMPTION")
CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    # Spark trims values when writing CSV unless told not to; ids keep their spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SERIES_CSV_SCHEMA = T.StructType(
    [
        T.StructField("process_date", T.DateType()),
        T.StructField("part_id", T.StringType()),
        T.StructField("consumption", T.DoubleType()),
    ]
)


def export_series(dense: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``part_id, process_date, consumption`` rows as CSV under ``path``.

    ``single_file`` gathers the rows into one sorted file; use it only for
    small cohorts, because it sends every row through one task.
    """
    out = dense.select(
        F.col("process_date").alias(CSV_HEADER[0]),
        F.col("part_id").alias(CSV_HEADER[1]),
        F.col("consumption").alias(CSV_HEADER[2]),
    )
    if single_file:
        out = out.orderBy(CSV_HEADER[0], CSV_HEADER[1]).coalesce(1)
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported series with its declared schema (no type inference)."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(
            T.StructType(
                [T.StructField(name, f.dataType) for name, f in zip(CSV_HEADER, SERIES_CSV_SCHEMA.fields)]
            )
        )
        .csv(path)
        .toDF(*SERIES_CSV_SCHEMA.fieldNames())
    )

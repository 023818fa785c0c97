"""Loading source tables into checked, typed tables.

A source may use this library's column names or the original ones (for the
ledger ``PART_I_D``, ``PART_TYPE``, ``PROCESS_DATE``, ``MVMT_OBJECT_I_D``,
``MVMT_USAGE``; for stored forecasts ``GROUP_BY_VALUE`` and
``PREDICTION_1_VALUE`` .. ``PREDICTION_3_VALUE``).  Before anything is
written, one distributed pass checks that every required column is present
and that every non-null value casts to its declared type; a failed check
raises and writes nothing.  Not-a-number usage becomes NULL.  Rows are never
dropped, de-duplicated or trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparecast.sources.tables import (
    LEDGER_ORIGINAL_NAMES,
    LEDGER_SCHEMA,
    STORED_FORECAST_ORIGINAL_NAMES,
    STORED_FORECAST_SCHEMA,
    nan_to_null,
    with_library_names,
)


class SchemaMismatch(ValueError):
    """A source lacks a required column or holds values of the wrong type."""


def conform(
    source: DataFrame,
    schema: T.StructType,
    original_names: Mapping[str, str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Rename, check and cast ``source`` to ``schema``; raise on any mismatch."""
    renamed = with_library_names(source, original_names)
    columns = set(renamed.columns)
    missing = [f.name for f in schema.fields if f.name not in columns and f.name not in optional]
    if missing:
        raise SchemaMismatch(f"source lacks required columns: {', '.join(missing)}")

    casts, checks = [], []
    for f in schema.fields:
        if f.name not in columns:
            casts.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f.name)
        cast = raw.try_cast(f.dataType)
        lost = raw.isNotNull() & cast.isNull()
        given = renamed.schema[f.name].dataType
        if not isinstance(given, T.StringType):  # a number or time must come back unchanged
            lost |= ~cast.try_cast(given).eqNullSafe(raw)
        checks.append(F.count(F.when(lost, F.lit(1))).alias(f.name))
        if isinstance(f.dataType, T.DoubleType):
            cast = nan_to_null(cast)
        casts.append(cast.alias(f.name))

    bad = renamed.agg(*checks).first().asDict() if checks else {}
    failing = {k: v for k, v in bad.items() if v}
    if failing:
        detail = ", ".join(f"{k} ({v} values)" for k, v in failing.items())
        raise SchemaMismatch(f"values that do not cast to the declared type: {detail}")
    return renamed.select(*casts)


def write_table(
    df: DataFrame, target: str, mode: str = "errorifexists", cluster_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    ``mode="overwrite"`` replaces an earlier table at ``target``; the default
    refuses to touch an existing one.  ``cluster_by`` range-partitions and
    sorts the rows by those columns first, so each file and row group covers
    a narrow range and later filters on them skip the rest.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode(mode).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def ingest_ledger(
    source: DataFrame, target: str, mode: str = "errorifexists", cluster: bool = True
) -> DataFrame:
    """Check, type and write a stock-movement ledger.

    By default the ledger is clustered by business day (then part and movement,
    which split a very busy day over several files), because every backtest reads
    it through date windows.
    """
    conformed = conform(source, LEDGER_SCHEMA, LEDGER_ORIGINAL_NAMES, optional=("posted_at",))
    return write_table(conformed, target, mode, cluster_by=("process_date", "part_id", "movement_id") if cluster else ())


def ingest_stored_forecasts(source: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Check, type and write the stored incumbent forecasts."""
    return write_table(
        conform(source, STORED_FORECAST_SCHEMA, STORED_FORECAST_ORIGINAL_NAMES, optional=("issued_at",)),
        target,
        mode,
    )


def read_source(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    return spark.read.format(fmt).options(**options).load(path)

"""Keyed changelog tables written by streaming queries.

A stateful streaming aggregation in ``update`` mode emits, per micro-batch,
the keys whose value changed together with their *full* current value.  The
sink appends those rows, tagged with the batch id, to a Parquet folder
partitioned by batch.  The current table is the latest row per key.

Because the rows carry full values rather than increments, a micro-batch
that is replayed after a failure (Spark re-runs the last uncommitted batch
with the same input and state) writes the same rows again, and the latest-
per-key view is unchanged: nothing is lost or counted twice, and nothing
has to be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparecast.operators.quality import latest_per_key

BATCH_COLUMN = "batch"
FILES_PER_FOLDER = 8

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}
"""Settings of streams whose state may outgrow memory; a batch saves only what it changed."""


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_batch(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink that appends the batch's rows under ``path``.

    With ``partition_by``, each folder gets at most ``FILES_PER_FOLDER`` files, however many tasks there are.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        if partition_by:
            df = df.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_FOLDER)))
        (
            df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("append")
            .partitionBy(BATCH_COLUMN, *partition_by)
            .parquet(path)
        )

    return write


def start_update_stream(
    aggregated: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    *,
    available_now: bool = True,
    name: str | None = None,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start a stateful aggregation in update mode with a checkpointed state.

    ``state_on_disk`` suits states with nearly as many keys as rows; smaller ones are faster
    in memory.  A checkpoint keeps the kind of state store that it began with.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _settings(aggregated.sparkSession, STATE_ON_DISK if state_on_disk else {}):
        return writer.start()


def read_latest(
    spark: SparkSession, path: str, keys: Sequence[str], snapshot: str | None = None
) -> DataFrame:
    """Current table of a changelog: the row of each key from its latest batch.

    With ``snapshot`` (written by :func:`compact`), only the batches after the
    snapshot are read from the log; partition pruning on the batch column
    skips the rest.
    """
    log = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        covered = base.agg(F.max(BATCH_COLUMN)).first()[0]
        if covered is not None:
            log = base.unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(covered)), allowMissingColumns=True)
    current = latest_per_key(log, keys, [BATCH_COLUMN])
    return current.drop(BATCH_COLUMN)


def compact(spark: SparkSession, path: str, keys: Sequence[str], target: str, snapshot: str | None = None) -> int:
    """Write the current table of a changelog, with batch ids, to ``target``.

    ``target`` must be a new folder; nothing is removed.  Later reads pass it
    as ``snapshot``.  Returns the last batch id the snapshot covers.
    """
    log = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        covered = base.agg(F.max(BATCH_COLUMN)).first()[0]
        log = base.unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(covered)), allowMissingColumns=True)
    last = log.agg(F.max(BATCH_COLUMN)).first()[0]
    latest_per_key(log.where(F.col(BATCH_COLUMN) <= F.lit(last)), keys, [BATCH_COLUMN]).write.parquet(target)
    return int(last)

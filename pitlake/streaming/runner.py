"""Helpers for reading exports as streams and writing to tables with exactly-once semantics.

No job uses a watermark, because corrections can arrive arbitrarily late and must still be applied.
State is therefore persisted to disk rather than held only in executor memory: in RocksDB for the
small pit stop feed, and in Parquet tables for laps and results.

Each job stores its tables and checkpoint in one directory. When restarted on that directory, it
processes newly arrived files and then stops, so it is safe to rerun as often as needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitlake.files import HadoopFileSystem
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.frames import get_shuffle_partitions
from pitlake.scratch import scratch_scope
from pitlake.session import default_settings
from pitlake.sources.exports import SCHEMAS, Exports
from pitlake.tables.versioned import VersionedTable

MICRO_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. Spark may replay the last micro-batch after a restart."""

    rows: DataFrame
    label: str

    def write_once(
        self, table: VersionedTable, commit_fn: Callable[[str], object]
    ) -> None:
        """Write idempotently: call ``commit_fn`` with the batch label unless already committed."""
        if not table.commits_of(self.label):
            commit_fn(self.label)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files under a path, sizing micro-batches to the cluster's parallelism."""
    max_bytes = MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def read_stream(exports: Exports, table: str) -> DataFrame:
    """Read an exported table as a stream, using its declared schema."""
    path = exports.path(table)
    if HadoopFileSystem(exports.spark, path).is_file(path):
        # Spark's file stream source only accepts a single file as a glob pattern.
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return read_parquet_stream(exports.spark, path, SCHEMAS[table])


def for_each_micro_batch(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[MicroBatch], None],
    stateful: bool = False,
) -> None:
    """Call ``process_batch`` on each micro-batch of new data since the last run on ``folder``.

    A ``stateful`` stream runs in update mode. Its rows are materialized first, because Spark only
    commits state once a micro-batch is fully consumed, even if the table already contains it.
    """
    spark = df.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            if stateful:
                batch_df = spark.read.schema(batch_df.schema).parquet(
                    checkpoint(batch_df).folder
                )
            process_batch(MicroBatch(batch_df, f"portion-{batch_id}"))

    writer = (
        df.writeStream.outputMode("update" if stateful else "append")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
    )
    with default_settings(spark, _state_store_settings(spark) if stateful else {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB state store settings. The first run's cluster size fixes the partition count."""
    prefix = "spark.sql.streaming.stateStore"
    return {
        f"{prefix}.providerClass": _ROCKSDB_PROVIDER,
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }

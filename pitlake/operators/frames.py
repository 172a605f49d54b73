"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# An autoscaling cluster may start with fewer cores than this.
MIN_TASKS = 8
# About a million lap rows in Parquet, which take 25 times as much space in a hash table.
INPUT_BYTES_PER_TASK = 6 * 1024 * 1024
_MAX_TASKS = 1 << 24


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.range(0).select().to(schema).limit(0)


def from_records(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local DataFrame from a small number of Python tuples, such as run log entries."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def union(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same columns."""
    return reduce(DataFrame.unionByName, frames)


def union_all(
    spark: SparkSession, frames: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union zero or more DataFrames, conforming each to ``schema``."""
    struct_type = StructType.fromDDL(schema)
    return union([empty(spark, struct_type), *(df.to(struct_type) for df in frames)])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that must not be coalesced.

    Uses the configured value if set, otherwise one partition per core and at least ``MIN_TASKS``.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or max(MIN_TASKS, spark.sparkContext.defaultParallelism))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input sources from Spark's plan statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Shuffle once into bounded-size partitions for all later aggregations that include ``key``.

    When most keys are unique, partial aggregation barely reduces the data and holds a whole input
    split in memory. This scales the number of partitions with the input size instead.
    """
    required_partitions = estimate_input_bytes(df) // INPUT_BYTES_PER_TASK
    # Spark reports the maximum possible size for a source of unknown size.
    is_size_known = required_partitions < _MAX_TASKS
    return df.repartition(
        max(
            get_shuffle_partitions(df.sparkSession),
            required_partitions if is_size_known else 0,
        ),
        *key,
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores, unless it already has at least that many partitions."""
    min_partitions = max(2, df.sparkSession.sparkContext.defaultParallelism)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )

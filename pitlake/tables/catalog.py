"""Manage databases and plain Parquet tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import islice
from math import ceil
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    pmod,
    replace,
    spark_partition_id,
    split,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pitlake.files import HadoopFileSystem, is_in_run_folder
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.frames import MIN_TASKS, get_shuffle_partitions, union
from pitlake.session import CONCURRENT_JOBS, default_settings, run_concurrently
from pitlake.tables import local_partitions
from pitlake.tables.local_partitions import NULL_PARTITION

PARTITIONS_PER_STATEMENT = 5_000
PARTITIONS_PER_SCAN = 50_000
MAX_CONCURRENT_SCANS = 4

# Disable vectored I/O: for reads of a few kilobytes, the thread handoff costs more than the read.
_SMALL_FILE_SETTINGS = {"parquet.hadoop.vectored.io.enabled": "false"}


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database whose managed tables lie under ``location``, unless it exists."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} {_location_clause(spark, location)}"
    )


def save_managed(rows: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a managed table. Partition columns come last in the schema."""
    if not partition_by:
        rows.write.saveAsTable(name, format="parquet", mode="overwrite")
        return
    spark = rows.sparkSession
    repartitioned_df = _repartition_for_write(rows, partition_by)
    write_options = {
        "format": "parquet",
        "mode": "overwrite",
        "partitionBy": list(partition_by),
    }
    database_location = _database_location(spark, name)
    if not local_partitions.supports_local_write(rows, partition_by, database_location):
        with _bulk_listing_settings(spark):
            repartitioned_df.write.saveAsTable(name, **write_options)
        return
    with local_partitions.staged(
        repartitioned_df, partition_by, database_location
    ) as manifest_df:
        rows.limit(0).write.saveAsTable(name, **write_options)
        _add_partitions(name, manifest_df)


def read_partitioned(
    spark: SparkSession, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read a snapshot of a heavily partitioned table and checkpoint it to a few temporary files.

    A lazy DataFrame would reopen every file on each action, a few dozen per task, and list the
    directories again once they exceed Spark's file listing cache. Spark holds a scan's entire file
    listing on the driver, so the partitions are split across enough scans to bound its size.

    Tasks in the same scan block each other while copying its Hadoop configuration for every file
    they open. Several scans therefore run concurrently, each on a subset of the cores.
    """
    partitions_df = list_partitions(spark, name)
    num_scans = MAX_CONCURRENT_SCANS * (
        partitions_df.count() // (MAX_CONCURRENT_SCANS * PARTITIONS_PER_SCAN) + 1
    )
    tasks_per_scan = ceil(
        max(MIN_TASKS, spark.sparkContext.defaultParallelism) / MAX_CONCURRENT_SCANS
    )
    scan_bucket = pmod(xxhash64(*partitions_df.columns), lit(num_scans))

    def read_bucket(bucket_id: int) -> DataFrame:
        bucket_df = spark.table(name).filter(scan_bucket == bucket_id).select(*columns)
        return checkpoint(bucket_df.coalesce(tasks_per_scan)).frame

    with _bulk_listing_settings(spark), default_settings(spark, _SMALL_FILE_SETTINGS):
        return union(
            run_concurrently(
                spark, read_bucket, range(num_scans), at_once=MAX_CONCURRENT_SCANS
            )
        )


def register_external_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Register a Parquet directory as an external table, replacing any view or external table.

    If the table is unpartitioned and only its location changes, it is updated in one statement.
    Any other replacement is built under a temporary name and then renamed, so readers never see
    it without its partitions.
    """
    location_clause = _location_clause(spark, folder)
    existing_type = table_type(spark, name)
    if (
        existing_type == "EXTERNAL"
        and not partition_by
        and _matches_unpartitioned_table(spark, name, schema, properties)
    ):
        spark.sql(f"ALTER TABLE {name} SET {location_clause}")
        return
    staging_name = name if existing_type is None else f"{name}_{uuid4().hex}"
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    _require_not_managed(name, existing_type)
    spark.sql(
        f"CREATE TABLE {staging_name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"{location_clause} {_properties_clause(properties)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(staging_name)
    if staging_name != name:
        _drop_view_or_external_table(spark, name)
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def register_view(
    spark: SparkSession,
    name: str,
    query: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a persistent view, replacing any view or external table with the same name."""
    if table_type(spark, name) != "VIEW":
        _drop_view_or_external_table(spark, name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} {_properties_clause(properties)} AS {query}"
    )


def append(rows: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name."""
    rows.select(*rows.sparkSession.table(name).columns).write.insertInto(name)


def overwrite_partitions(
    rows: DataFrame, name: str, partition_by: Sequence[str]
) -> None:
    """Overwrite the partitions present in ``rows`` and leave all others unchanged.

    A missing table is created with the partition columns last. Columns are matched by name. Dynamic
    partition overwrite is set per statement, so other jobs in the session are unaffected.

    If this run created the table in its own directory, the partitions are instead dropped and added
    in bulk after all new files are written. This is much faster, but they are briefly unavailable.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        save_managed(rows, name, partition_by)
        return
    repartitioned_df = _repartition_for_write(rows, partition_by)
    if _can_swap_in_bulk(rows, name, partition_by):
        aligned_df = repartitioned_df.select(*spark.table(name).columns)
        with local_partitions.staged(
            aligned_df, partition_by, table_location(spark, name)
        ) as manifest_df:
            _alter_partitions(f"ALTER TABLE {name} DROP IF EXISTS", manifest_df, ", ")
            _add_partitions(name, manifest_df)
        return
    spark.sql(
        f"INSERT OVERWRITE {name} WITH ('partitionOverwriteMode' = 'dynamic') BY NAME "
        "SELECT * FROM {rows}",
        rows=repartitioned_df,
    )


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per partition registered in the catalog, with typed partition columns."""
    partition_columns = [
        column for column in spark.catalog.listColumns(name) if column.isPartition
    ]
    select_exprs = []
    for depth, column in enumerate(partition_columns):
        escaped = substring_index(split("partition", "/")[depth], "=", -1)
        decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
        value = when(decoded != NULL_PARTITION, decoded).cast(column.dataType)
        select_exprs.append(value.alias(column.name))
    return spark.sql(f"SHOW PARTITIONS {name}").select(*select_exprs)


def table_type(spark: SparkSession, name: str) -> str | None:
    """Return MANAGED, EXTERNAL or VIEW, or None if the table does not exist."""
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def table_location(spark: SparkSession, name: str) -> str:
    """Return the storage location of a managed or external table."""
    return _describe_table(spark, name)["Location"]


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of a table or view."""
    return dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES {name}").collect()))


def _repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Spread partitions evenly over write tasks: one file if small, many files if skewed.

    A rebalance only considers bytes and would assign thousands of tiny partitions to one task.
    """
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn("_salt", spark_partition_id())
    return salted_df.repartitionByRange(num_tasks, *partition_by, "_salt").drop("_salt")


def _can_swap_in_bulk(rows: DataFrame, name: str, partition_by: Sequence[str]) -> bool:
    """Check that this run owns the table's files and can write ``rows`` locally without casts."""
    spark = rows.sparkSession
    details = _describe_table(spark, name)
    columns = spark.catalog.listColumns(name)
    return (
        (details.get("Type"), details.get("Provider")) == ("MANAGED", "parquet")
        and is_in_run_folder(details["Location"])
        and sorted(rows.dtypes)
        == sorted((column.name, column.dataType) for column in columns)
        and list(partition_by)
        == [column.name for column in columns if column.isPartition]
        and not any(column.isBucket for column in columns)
        and local_partitions.supports_local_write(
            rows, partition_by, details["Location"]
        )
    )


def _add_partitions(name: str, manifest_df: DataFrame) -> None:
    """Move staged files into a table and register their partitions in the catalog."""
    local_partitions.move_staged_files(
        manifest_df, table_location(manifest_df.sparkSession, name)
    )
    _alter_partitions(f"ALTER TABLE {name} ADD IF NOT EXISTS", manifest_df, " ")


def _alter_partitions(statement: str, manifest_df: DataFrame, separator: str) -> None:
    """Run an ALTER TABLE statement for all staged partitions, in batches of bounded size."""
    spark = manifest_df.sparkSession
    clauses = (
        f"PARTITION (`{path.replace('=', '`=').replace('/', ',`').replace(NULL_PARTITION, 'null')})"
        for (path,) in manifest_df.select("partition").distinct().toLocalIterator()
    )
    batches = iter(
        lambda: separator.join(islice(clauses, PARTITIONS_PER_STATEMENT)), ""
    )
    while statements := [
        f"{statement} {batch}" for batch in islice(batches, CONCURRENT_JOBS)
    ]:
        run_concurrently(spark, spark.sql, statements)


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    describe_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {row.col_name: row.data_type for row in describe_rows}


def _database_location(spark: SparkSession, table: str) -> str:
    """The folder under which a managed table of this name is made."""
    database = table.rpartition(".")[0] or spark.catalog.currentDatabase()
    details = dict(map(tuple, spark.sql(f"DESCRIBE DATABASE {database}").collect()))
    # Unlike table locations, database locations are returned URL-encoded.
    return unquote(details["Location"])


def _bulk_listing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to two tasks per core; the default is one task per directory."""
    parallelism = str(2 * spark.sparkContext.defaultParallelism)
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(spark, {config_key: parallelism})


def _matches_unpartitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    properties: Mapping[str, str] | None,
) -> bool:
    """Check whether a table is unpartitioned and has exactly the given schema and properties."""
    actual_columns = [row[:2] for row in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    expected_columns = [(field.name, field.dataType.simpleString()) for field in schema]
    return actual_columns == expected_columns and table_properties(spark, name) == dict(
        properties or {}
    )


def _require_not_managed(name: str, kind: str | None) -> None:
    """Dropping a managed table would delete its files."""
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table and is not replaced")


def _drop_view_or_external_table(spark: SparkSession, name: str) -> None:
    """Drop a view or external table."""
    existing_type = table_type(spark, name)
    _require_not_managed(name, existing_type)
    if existing_type is not None:
        spark.sql(f"DROP {'VIEW' if existing_type == 'VIEW' else 'TABLE'} {name}")


def _location_clause(spark: SparkSession, folder: str) -> str:
    return f"LOCATION {HadoopFileSystem(spark, folder).absolute(folder)!r}"


def _properties_clause(properties: Mapping[str, str] | None) -> str:
    entries = ", ".join(
        f"{key!r} = {value!r}" for key, value in (properties or {}).items()
    )
    return f"TBLPROPERTIES ({entries})" if entries else ""

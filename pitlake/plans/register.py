"""Maintain the driver register, a versioned table built from daily merges of driver records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, upper
from pyspark.sql.types import StructType

from pitlake.lake import Lake
from pitlake.operators.dedup import keep_first
from pitlake.operators.snapshots import collect_batch_dates
from pitlake.scratch import scratch_folder
from pitlake.sources.exports import Exports
from pitlake.tables import catalog
from pitlake.tables.commits import Commit, Layout
from pitlake.tables.merge import MergeSpec
from pitlake.tables.versioned import VersionedTable

REGISTER_SCHEMA = """
    driver_id bigint, dob date, forename string, surname string,
    created_date date, updated_date date
"""

_SOURCE_ASSIGNMENTS = {
    column: f"source.{column}" for column in ("driver_id", "dob", "forename", "surname")
}
_DAILY_MERGE = MergeSpec(
    ["driver_id"],
    update=_SOURCE_ASSIGNMENTS | {"updated_date": "source.file_date"},
    insert=_SOURCE_ASSIGNMENTS | {"created_date": "source.file_date"},
    unique_source=True,
)
_BORN_BEFORE_1990 = "dob < DATE '1990-01-01'"


def merge_daily_updates(
    register: VersionedTable,
    updates: DataFrame,
    file_date: date,
    id_ranges: Sequence[tuple[int, int]] = (),
) -> Commit:
    """Merge each driver's latest record for ``file_date``, uppercasing names except on initial load.

    If ``id_ranges`` is given, only drivers whose id is in one of the inclusive ranges are merged.
    """
    is_initial_load = register.create(REGISTER_SCHEMA).version == 0
    records = updates.filter(col("file_date") == file_date).select(
        "update_id", "driver_id", "dob", "name.forename", "name.surname", "file_date"
    )
    if id_ranges:
        records = records.filter(
            reduce(or_, starmap(col("driver_id").between, id_ranges))
        )
    latest_df = keep_first(records, ["driver_id"], desc("update_id"))
    if not is_initial_load:
        latest_df = latest_df.withColumns(
            {column: upper(column) for column in ("forename", "surname")}
        )
    return register.merge(latest_df, _DAILY_MERGE, batch=str(file_date))


def build_register(updates: DataFrame, path: str) -> VersionedTable:
    """Create or update the register at ``path``, with one commit per unprocessed batch date."""
    register = VersionedTable(
        updates.sparkSession, path, Layout(cluster_by=("driver_id",))
    )
    register.create(REGISTER_SCHEMA)
    for file_date in collect_batch_dates(updates):
        if not register.commits_of(str(file_date)):
            merge_daily_updates(register, updates, file_date)
    return register


def restore_deleted_rows(
    table: VersionedTable, version: int, key_columns: Sequence[str]
) -> Commit:
    """Reinsert rows from an earlier version whose keys are now missing; existing rows are unchanged."""
    return table.merge(
        table.read(version), MergeSpec(key_columns, update=None, match_nulls=True)
    )


def _build_scratch_register(spark: SparkSession, sf_dir: str) -> VersionedTable:
    return build_register(
        Exports(spark, sf_dir).table("driver_updates"), scratch_folder(spark)
    )


def _delete_and_restore(register: VersionedTable) -> Commit:
    """Delete drivers born before 1990, restore them, and return the delete commit."""
    delete_commit = register.delete(_BORN_BEFORE_1990)
    restore_deleted_rows(register, delete_commit.version - 1, ["driver_id"])
    return delete_commit


def driver_daily_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the register after all daily merges, with each driver's created and updated dates.

    Matched rows are overwritten with the source values, including nulls. ``updated_date`` is set
    even if nothing changed, so it records when the driver was last seen in the source.
    """
    return _build_scratch_register(spark, sf_dir).read()


def driver_register_as_of_version(
    spark: SparkSession, sf_dir: str, version: int | None = None
) -> DataFrame:
    """Read the register as of ``version`` (time travel) to reproduce an earlier read.

    Version 0 is empty and each daily merge adds a version; a nonexistent version raises an error.
    Defaults to version 2, or the latest version if fewer than two days have been merged.
    """
    register = _build_scratch_register(spark, sf_dir)
    return register.read(
        min(2, register.commit().version) if version is None else version
    )


def driver_delete_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate recovery from an accidental delete; ``restored`` flags the recovered drivers.

    They are merged back from the version before the delete, with their original audit dates. Unlike
    a rollback, this preserves any valid commits made in between.
    """
    register = _build_scratch_register(spark, sf_dir)
    delete_commit = _delete_and_restore(register)
    retained_df = register.read(delete_commit.version).selectExpr(
        "driver_id", "false AS restored"
    )
    return (
        register.read()
        .join(retained_df, "driver_id", "left")
        .fillna({"restored": True})
    )


def driver_register_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the register's commit history, with timestamps and insert, update and delete counts.

    Use the history to find the version to restore from. Here it covers table creation, the daily
    merges, an accidental delete and the subsequent restore.
    """
    register = _build_scratch_register(spark, sf_dir)
    _delete_and_restore(register)
    return register.history().drop("batch")


def convert_parquet_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the register into a plain Parquet table, then convert it to a versioned table in place.

    The table keeps its name and data files, so existing readers are unaffected. Its own history
    starts at version 0.
    """
    lake = Lake.scratch(spark, in_catalog=True)
    table_name = f"{lake.name}_processed.driver_list"
    folder = f"{lake.root}/processed/driver_list"
    catalog.register_external_table(
        spark, table_name, folder, StructType.fromDDL(REGISTER_SCHEMA)
    )
    catalog.append(_build_scratch_register(spark, sf_dir).read(), table_name)
    VersionedTable.convert_table(spark, table_name)

    converted = VersionedTable.named(spark, table_name)
    return converted.read().withColumn("table_version", lit(converted.commit().version))

"""Table history operations: time travel, change data feed, rollback and retention."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pitlake.functions.times import utc_midnight
from pitlake.lake import BY_RACE, BY_RACE_AND_LAP
from pitlake.operators.dedup import drop_null_keys
from pitlake.operators.frames import union_all
from pitlake.operators.snapshots import collect_batch_dates
from pitlake.plans.ingest import QUALIFYING
from pitlake.scratch import scratch_folder
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import LAP_KEY, STOP_KEY
from pitlake.tables.maintenance import vacuum
from pitlake.tables.merge import MergeSpec
from pitlake.tables.versioned import VersionedTable, VersionUnavailableError

REPORT_TIMESTAMPS = (
    datetime(2021, 3, 1, tzinfo=timezone.utc),
    datetime(2021, 3, 28, tzinfo=timezone.utc),
    datetime(2021, 4, 10, 12, tzinfo=timezone.utc),
)

_STOPS_AS_OF_SCHEMA = """
    as_of timestamp, race_id bigint, driver_id bigint, stop string, lap int, milliseconds int,
    file_date date
"""
_RETENTION_SCHEMA = """
    version int, commit_time timestamp, readable boolean, row_count bigint, total_ms bigint
"""


def backfill(table: VersionedTable, batches: DataFrame, key: Sequence[str]) -> None:
    """Upsert each batch as a commit at midnight UTC on its file date; skip rows with a null key."""
    merge_spec = MergeSpec(key, unique_source=True, drop_copies=True)
    for file_date in collect_batch_dates(batches):
        batch_rows = drop_null_keys(batches, key).filter(col("file_date") == file_date)
        table.upsert(
            batch_rows, merge_spec, batch=str(file_date), at=utc_midnight(file_date)
        )


def pit_stops_as_of_time(
    spark: SparkSession, sf_dir: str, timestamps: Sequence[datetime] = REPORT_TIMESTAMPS
) -> DataFrame:
    """Return the pit stop table as of each timestamp, to reproduce historical reports.

    Each timestamp resolves to the latest commit at or before it. Timestamps before the first
    commit produce no rows.
    """
    table = VersionedTable(spark, scratch_folder(spark), BY_RACE)
    backfill(table, Exports(spark, sf_dir).table("raw_pit_stops"), STOP_KEY)
    snapshots = []
    for timestamp in timestamps:
        with suppress(VersionUnavailableError):
            snapshots.append(
                table.read_as_of(timestamp).withColumn("as_of", lit(timestamp))
            )
    return union_all(spark, snapshots, _STOPS_AS_OF_SCHEMA)


def vacuum_lap_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vacuum the lap table with seven-day retention as of the last load and summarize its versions.

    A version is retained if it was current at any point in the retention window. Every committed
    version is listed; expired versions have null metrics.
    """
    table = VersionedTable(spark, scratch_folder(spark), BY_RACE_AND_LAP)
    backfill(table, Exports(spark, sf_dir).table("raw_lap_times"), LAP_KEY)
    if table.head is None:
        return union_all(spark, [], _RETENTION_SCHEMA)

    oldest_version = vacuum(table, now=table.commit().commit_time).oldest_version
    version_totals = (
        table.read_versions()
        .groupBy("version")
        .agg(count("*").alias("laps"), F.sum("milliseconds").alias("laps_ms"))
    )
    return (
        table.history()
        .join(version_totals, "version", "left")
        .selectExpr(
            "version",
            "commit_time",
            f"version >= {oldest_version} AS readable",
            f"IF(version >= {oldest_version}, coalesce(laps, 0), NULL) AS row_count",
            f"IF(version >= {oldest_version}, coalesce(laps_ms, 0), NULL) AS total_ms",
        )
    )


def lap_changes_between_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lap inserts and position or time updates for each batch after the first.

    Consumers can track the lap table from this change feed alone. Laps redelivered unchanged
    produce no rows.
    """
    laps = Exports(spark, sf_dir).table("raw_lap_times")
    table = VersionedTable(spark, scratch_folder(spark), BY_RACE_AND_LAP)
    backfill(table, laps, LAP_KEY)
    table.create(laps.schema)
    changes = table.changes(since=0).selectExpr(
        *(f"after.{column}" for column in ("file_date", *LAP_KEY)),
        "IF(before IS NULL, 'insert', 'update') AS change",
        "before.position AS old_position",
        "after.position AS new_position",
        "before.milliseconds AS old_ms",
        "after.milliseconds AS new_ms",
    )
    is_unchanged = "old_position <=> new_position AND old_ms <=> new_ms"
    return changes.filter(f"change = 'insert' OR NOT ({is_unchanged})")


def rollback_last_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the last qualifying batch and return the restored table.

    ``reverted`` flags the rows that batch had updated. The rollback is a new commit that copies no
    data, and the bad version stays readable for investigation.
    """
    qualifying = Exports(spark, sf_dir).table("raw_qualifying")
    table = VersionedTable(spark, scratch_folder(spark), BY_RACE)
    table.create(qualifying.schema, at=datetime.min.replace(tzinfo=timezone.utc))
    backfill(table, qualifying, QUALIFYING.key)

    bad_commit = table.commit()
    if bad_commit.batch:
        table.roll_back(bad_commit.batch)
    written_rows = table.written_by(bad_commit.version, mark_updates="reverted")
    reverted_keys = written_rows.filter("reverted").select(*QUALIFYING.key, "reverted")
    return (
        table.read()
        .join(reverted_keys, list(QUALIFYING.key), "left")
        .fillna({"reverted": False})
    )

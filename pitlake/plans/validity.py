"""SCD Type 2 driver history, with validity periods that preserve values from earlier snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitlake.operators.snapshots import collect_batch_dates
from pitlake.scratch import scratch_folder
from pitlake.sources.exports import Exports
from pitlake.tables.commits import Commit, Layout
from pitlake.tables.merge import MergeSpec
from pitlake.tables.versioned import VersionedTable

HISTORY_SCHEMA = """
    driver_id bigint, valid_from date, valid_to date,
    forename string, surname string, number int, nationality string
"""
_TRACKED_ATTRIBUTES = "struct(forename, surname, number, nationality)"


def apply_snapshot(
    history: VersionedTable, drivers: DataFrame, snapshot_date: date
) -> Commit:
    """Close periods for changed or removed drivers and open periods for changed or new ones."""
    open_periods = history.read().filter("valid_to IS NULL")
    current = open_periods.selectExpr(
        "driver_id", "valid_from", f"{_TRACKED_ATTRIBUTES} AS old"
    )
    incoming = drivers.select("*", "name.*").selectExpr(
        "driver_id", f"{_TRACKED_ATTRIBUTES} AS new"
    )
    changed_periods = (
        current.join(incoming, "driver_id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "driver_id",
            f"""stack(2, valid_from, DATE '{snapshot_date}', old, DATE '{snapshot_date}', NULL, new)
                AS (valid_from, valid_to, details)""",
        )
        .filter("details IS NOT NULL")
        .select("driver_id", "valid_from", "valid_to", "details.*")
    )
    merge_spec = MergeSpec(["driver_id", "valid_from"], unique_source=True)
    return history.merge(changed_periods, merge_spec, batch=str(snapshot_date))


def driver_validity_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per period in which a driver's name, number and nationality were unchanged.

    ``valid_to`` is the date of the first snapshot that changes or omits the driver, and is null for
    open periods. A driver who reappears starts a new period, even with the same values.
    """
    snapshots = Exports(spark, sf_dir).table("raw_drivers")
    history = VersionedTable(
        spark, scratch_folder(spark), Layout(cluster_by=("driver_id",))
    )
    history.create(HISTORY_SCHEMA)
    for snapshot_date in collect_batch_dates(snapshots):
        apply_snapshot(
            history, snapshots.filter(col("file_date") == snapshot_date), snapshot_date
        )
    return history.read()

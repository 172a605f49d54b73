"""Correct stored tables with conditional updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitlake.scratch import scratch_folder
from pitlake.sources.exports import Exports
from pitlake.tables.versioned import VersionedTable


def rescore_and_prune(results: VersionedTable) -> None:
    """Rescore the top ten as 10..1, then 20..11, and delete lower finishes and zero-point rows.

    Each step is a separate commit. Rows with a null position match neither position predicate.
    """
    results.update("position <= 10", {"points": "11 - position"})
    results.update("position <= 10", {"points": "21 - position"})
    results.delete("position > 10")
    results.delete("points = 0")


def _build_edited_results_table(spark: SparkSession, sf_dir: str) -> VersionedTable:
    table = VersionedTable(spark, scratch_folder(spark))
    table.overwrite(Exports(spark, sf_dir).table("raw_results"))
    rescore_and_prune(table)
    return table


def results_update_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``rescore_and_prune`` to a stored copy of the raw results and return its rows.

    The table has no key, and duplicate rows are preserved.
    """
    columns = [
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "position",
        "points",
    ]
    return (
        _build_edited_results_table(spark, sf_dir).read().select(*columns, "file_date")
    )


def results_change_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report affected rows, table row count and total points for each ``rescore_and_prune`` step.

    Affected row counts come from the commit history and the other metrics from reading each
    version, so a manual correction can be audited after the fact.
    """
    table = _build_edited_results_table(spark, sf_dir)
    commits = table.history().selectExpr(
        "version", "operation", "inserted + updated + deleted AS affected_rows"
    )
    version_stats = (
        table.read_versions()
        .groupBy("version")
        .agg(count("*").alias("row_count"), F.sum("points").alias("points_sum"))
    )
    return commits.join(version_stats, "version", "left").fillna(0)


def convert_parquet_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert a Parquet folder of laps to a versioned table and delete non-positive lap times.

    Conversion rewrites no files, so it scales to any folder size. Returns each race's row count and
    total time at version 0 (the original data) and version 1 (after the delete).
    """
    folder = scratch_folder(spark)
    Exports(spark, sf_dir).table("raw_lap_times").write.parquet(
        folder, mode="errorifexists"
    )
    table = VersionedTable.convert_folder(spark, folder)
    table.delete("milliseconds <= 0")
    return (
        table.read_versions()
        .groupBy("version", "race_id")
        .agg(count("*").alias("row_count"), F.sum("milliseconds").alias("total_ms"))
    )

"""Lap time validation and reconciliation against the official results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from pitlake.functions.times import lap_time_ms, fastest_lap
from pitlake.operators.frames import union
from pitlake.scratch import scratch_folder
from pitlake.sources.exports import Exports, filter_positive_times
from pitlake.sources.feeds import ENTRY_KEY
from pitlake.tables.quarantine import QuarantineResult, write_with_quarantine


def validate_laps(raw_laps: DataFrame, folder: str) -> QuarantineResult:
    """Set each lap's ``verdict`` to its first failed rule or 'ok', and quarantine the failures."""
    verdict_sql = """CASE WHEN driver_id IS NULL OR lap IS NULL THEN 'null_key'
                      WHEN lap < 1 THEN 'bad_lap'
                      WHEN milliseconds IS NULL OR milliseconds <= 0 THEN 'no_time'
                      WHEN text_ms IS NULL THEN 'bad_text'
                      WHEN text_ms != milliseconds THEN 'mismatch' ELSE 'ok' END"""
    parsed = raw_laps.withColumn("text_ms", lap_time_ms("time"))
    validated = parsed.withColumn("verdict", expr(verdict_sql)).drop("text_ms")
    return write_with_quarantine(validated, col("verdict") == "ok", folder)


def find_lap_result_mismatches(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Return entries whose laps have no matching result, have gaps, or don't sum to the race time."""
    lap_totals = (
        filter_positive_times(laps)
        .filter("lap >= 1")
        .groupBy(*ENTRY_KEY)
        .agg(
            count("*").alias("laps"),
            expr("max(lap) - count(*) AS missing_laps"),
            F.sum("milliseconds").alias("laps_ms"),
        )
    )
    official_times = results.selectExpr(
        *ENTRY_KEY, "milliseconds AS result_ms", "true AS listed"
    )
    finding_sql = """CASE WHEN listed IS NULL THEN 'no_result'
                      WHEN missing_laps > 0 THEN 'missing_laps'
                      WHEN result_ms != laps_ms THEN 'time_mismatch' END"""
    compared = lap_totals.join(official_times, ENTRY_KEY, "left").withColumn(
        "finding", expr(finding_sql)
    )
    return compared.filter("finding IS NOT NULL").drop("listed")


def find_fastest_lap_mismatches(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Return entries whose official fastest lap time differs from their minimum recorded one."""
    lap_ms = col("milliseconds")
    laps_by_entry = filter_positive_times(laps).groupBy(*ENTRY_KEY)
    best_laps = laps_by_entry.agg(
        fastest_lap(lap_ms).alias("best_lap"), F.min(lap_ms).alias("best_lap_ms")
    )
    official_times = results.select(
        *ENTRY_KEY, lap_time_ms("fastest_lap_time").alias("official_ms")
    )
    finding_sql = (
        "IF(best_lap_ms < official_ms, 'quicker_lap_timed', 'official_lap_missing')"
    )
    mismatches = best_laps.join(official_times, ENTRY_KEY).filter(
        "best_lap_ms != official_ms"
    )
    return mismatches.withColumn("finding", expr(finding_sql))


def validate_lap_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split raw laps into clean and quarantine tables, and count both by batch and verdict.

    A lap fails validation if it has a null key, a lap number below 1, a null or non-positive time,
    or a time string that is not in m:ss.SSS format or does not match its milliseconds.
    """
    output_tables = validate_laps(
        Exports(spark, sf_dir).table("raw_lap_times"), scratch_folder(spark)
    )
    return (
        union(output_tables)
        .groupBy("file_date", "verdict")
        .agg(count("*").alias("row_count"), count_distinct("race_id").alias("races"))
    )


def laps_against_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return entries whose laps have no matching result, have gaps, or don't sum to the race time.

    The two feeds are delivered separately, so they can be reconciled against each other. Only the
    first applicable finding is reported for each entry.
    """
    exports = Exports(spark, sf_dir)
    return find_lap_result_mismatches(exports.laps(), exports.results())


def fastest_lap_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return entries whose official fastest lap does not match their recorded laps.

    A recorded lap faster than the official one suggests a timing fault. An official lap faster than
    all recorded ones suggests a missing or corrected lap. Resolve these before reporting records.
    """
    exports = Exports(spark, sf_dir)
    return find_fastest_lap_mismatches(exports.laps(), exports.results())

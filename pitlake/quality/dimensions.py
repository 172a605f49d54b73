"""Data quality checks for the dimensions and for the referential integrity of the facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, isnull, lit, when

from pitlake.functions.names import comparison_name, full_name
from pitlake.operators.frames import union
from pitlake.operators.similarity import find_near_duplicates
from pitlake.operators.snapshots import (
    collect_batch_dates,
    changed_columns,
    diff_snapshots,
)
from pitlake.session import run_concurrently
from pitlake.sources.exports import Exports, join_race_calendar

_DIMENSION_TABLES = ("raw_circuits", "raw_races", "raw_constructors", "raw_drivers")
_FACT_TABLES = ("raw_results", "raw_qualifying", "raw_pit_stops", "raw_lap_times")
_DIMENSION_BY_FOREIGN_KEY = {
    "race_id": "raw_races",
    "driver_id": "raw_drivers",
    "constructor_id": "raw_constructors",
}


def count_references_by_status(
    facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null, matched, late and orphan references per fact table, foreign key and batch.

    ``facts`` is keyed by table name and ``dimensions`` by foreign key column. Each fact table is
    scanned once and pre-aggregated by id, so a hot key cannot skew the join.
    """

    def unpivot_foreign_keys(table: str) -> DataFrame:
        foreign_keys = [
            column for column in dimensions if column in facts[table].columns
        ]
        key_counts = facts[table].groupBy("file_date", *foreign_keys).count()
        ids = key_counts.unpivot(
            ["file_date", "count"], foreign_keys, "column_name", "id"
        )
        return ids.withColumn("table_name", lit(table))

    group_columns = ["table_name", "column_name", "file_date"]
    references = (
        union(map(unpivot_foreign_keys, facts))
        .groupBy(*group_columns, "id")
        .agg(F.sum("count").alias("rows"))
    )
    snapshots = union(
        df.selectExpr(f"'{column}' AS column_name", f"{column} AS id", "file_date")
        for column, df in dimensions.items()
    )
    dimension_keys = snapshots.groupBy("column_name", "id").agg(
        collect_set("file_date").alias("known_on")
    )
    status_sql = """CASE WHEN id IS NULL THEN 'null'
                   WHEN array_contains(known_on, file_date) THEN 'matched'
                   WHEN array_max(known_on) > file_date THEN 'late' ELSE 'orphan' END"""
    count_exprs = [
        expr(f"sum(IF(fate = '{status}', rows, 0)) AS {status}_rows")
        for status in ("null", "matched", "late", "orphan")
    ]
    classified = references.join(
        dimension_keys, ["column_name", "id"], "left"
    ).withColumn("fate", expr(status_sql))
    return classified.groupBy(*group_columns).agg(*count_exprs)


def diff_dimension_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed by each snapshot, keyed on the first column."""
    key, *value_columns = snapshots.drop("file_date").columns
    change_type = when(isnull("before"), "added").when(isnull("after"), "removed")
    return diff_snapshots(snapshots, [key], collect_batch_dates(snapshots)).select(
        "file_date",
        col(key).alias("id"),
        change_type.otherwise("changed").alias("change"),
        changed_columns(value_columns).alias("changed_columns"),
    )


def find_name_collisions(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return full names shared by multiple drivers with results in the same season."""
    names = drivers.select(
        "driver_id", "nationality", full_name("name").alias("driver_name")
    )
    return (
        results.select("race_year", "driver_id")
        .distinct()
        .join(names.filter("driver_name IS NOT NULL"), "driver_id")
        .groupBy("race_year", "driver_name", "nationality")
        .count()
        .groupBy("race_year", "driver_name")
        .agg(F.sum("count").alias("drivers"), count("*").alias("nationalities"))
        .filter("drivers > 1")
        .withColumn("splits_standings", col("nationalities") > 1)
    )


def find_likely_duplicates(drivers: DataFrame) -> DataFrame:
    """Return driver pairs with the same birth date and names within an edit distance of two."""
    candidates = drivers.select("driver_id", "dob", comparison_name("name")).toDF(
        "id", "block", "text"
    )
    pairs = find_near_duplicates(candidates.dropna())
    return pairs.selectExpr(
        "id_a AS driver_a", "id_b AS driver_b", "block AS dob", "distance"
    )


def orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, matched, late and orphan references per fact table, foreign key and batch.

    Enrichment joins each fact to the dimension snapshots of its own batch and silently drops
    unmatched rows. A late-arriving key appears in a later snapshot, so its rows are recoverable.
    """
    exports = Exports(spark, sf_dir)
    return count_references_by_status(
        {table: exports.table(table) for table in _FACT_TABLES},
        {
            column: exports.table(table)
            for column, table in _DIMENSION_BY_FOREIGN_KEY.items()
        },
    )


def dimension_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows added, removed or changed by each weekly snapshot, with the changed columns.

    Incremental loading assumes that dimensions are append-only. Any change other than 'added'
    breaks that assumption and may leave stale presentation rows.
    """
    exports = Exports(spark, sf_dir)

    def diff_table(table: str) -> DataFrame:
        changes = diff_dimension_snapshots(exports.table(table))
        return changes.select(lit(table).alias("table_name"), "*")

    return union(run_concurrently(spark, diff_table, _DIMENSION_TABLES))


def standings_name_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return names shared by multiple drivers in a season.

    Driver standings are grouped by name and nationality. Drivers who share both have their points
    summed, and a name with multiple nationalities produces multiple rows.
    """
    exports = Exports(spark, sf_dir)
    # Raw results suffice: corrections are keyed by race and driver, so they don't change who raced.
    results = join_race_calendar(exports.table("raw_results"), exports.races())
    return find_name_collisions(results, exports.drivers())


def duplicate_driver_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of likely duplicate driver records, which split one person's points.

    Each pair has the same birth date and names within an edit distance of two, ignoring case and
    spaces. ``resolve_driver_identities`` resolves such cases.
    """
    return find_likely_duplicates(Exports(spark, sf_dir).drivers())

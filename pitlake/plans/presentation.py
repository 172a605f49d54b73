"""Build presentation tables of enriched results and results rescored on a common points scale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, expr, lit

from pitlake.functions.times import utc_midnight
from pitlake.lake import Lake
from pitlake.operators.frames import union_all
from pitlake.operators.snapshots import collect_batch_dates, changed_columns
from pitlake.plans.star import DIMENSIONS, StarSchema
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import ENTRY_KEY
from pitlake.tables.commits import Commit
from pitlake.tables.merge import SOURCE_NOT_OLDER, MergeSpec, any_column_changed
from pitlake.tables.versioned import VersionedTable

LAST_SCORING_PLACE = 10

RACE_RESULTS_SCHEMA = """
    race_id bigint, race_year int, race_name string, race_date timestamp, circuit_location string,
    driver_name string, driver_id bigint, driver_number int, driver_nationality string, team string,
    grid int, fastest_lap_time string, race_time string, points int, position int, file_date date,
    created_date timestamp
"""
CALCULATED_RESULTS_SCHEMA = """
    race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint,
    position int, points int, calculated_points int, created_date timestamp, updated_date timestamp
"""
_RECONCILIATION_SCHEMA = """
    file_date date, source_rows bigint, inserted bigint, updated bigint, table_rows bigint,
    counts_equal boolean
"""

ENRICHED_COLUMNS = (
    ("race_id", "race_year", "race_name", "race_date", "circuit_location")
    + ("driver_name", "driver_id", "driver_number", "driver_nationality", "team")
    + ("grid", "fastest_lap_time", "race_time", "points", "position", "file_date")
)
_DRIVER_TEAM_COLUMNS = {"driver_name", "driver_number", "driver_nationality", "team"}
_DERIVED_COLUMNS = {
    "race_name": "nullif(race_name, '')",
    "circuit_location": "nullif(circuit_location, '')",
    "race_time": "time",
}


class MergeReport(NamedTuple):
    """Row counts for a merge: source rows, inserts, updates and the resulting table total."""

    offered: int
    inserted: int
    updated: int
    stored: int


def enrich_results(
    star: StarSchema, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Join results to the race, circuit, driver and team dimensions, dropping unmatched results.

    Requires fewer shuffles when ``columns`` contains no driver or team attributes.
    """
    if _DRIVER_TEAM_COLUMNS.isdisjoint(columns):
        results = star.results_by_race()
    else:
        results = star.results_with(*DIMENSIONS)
    return results.selectExpr(
        *(f"{_DERIVED_COLUMNS.get(name, name)} AS {name}" for name in columns)
    )


def rescore_results(star: StarSchema) -> DataFrame:
    """Return top-ten finishes with ``calculated_points``, from 10 for a win to 1 for tenth place."""
    return (
        star.results_with("races", "drivers", "constructors")
        .filter(col("position") <= LAST_SCORING_PLACE)
        .selectExpr(
            "race_year",
            "constructor_id",
            "team AS team_name",
            "driver_id",
            "driver_name",
            "race_id",
            "position",
            "points",
            f"{LAST_SCORING_PLACE + 1} - position AS calculated_points",
            "file_date",
        )
    )


def update_race_results(
    lake: Lake, file_date: date, star: StarSchema | None = None
) -> Commit:
    """Upsert one batch's enriched results, by default from the lake's processed tables."""
    enriched_df = enrich_results(star or StarSchema.of_batch(lake, file_date))
    source_df = enriched_df.withColumn("created_date", current_timestamp())
    merge_spec = MergeSpec(ENTRY_KEY, update_if=SOURCE_NOT_OLDER, unique_source=True)
    return lake.table("race_results").upsert(
        source_df, merge_spec, batch=str(file_date)
    )


def refresh_race_results(table: VersionedTable, star: StarSchema) -> Commit:
    """Merge enriched results from ``star``, inserting missing rows and updating changed ones."""
    enriched_df = enrich_results(star)
    merge_spec = MergeSpec(
        ENTRY_KEY,
        update_if=any_column_changed(*enriched_df.columns),
        unique_source=True,
    )
    return table.merge(
        enriched_df.withColumn("created_date", current_timestamp()), merge_spec
    )


def update_calculated_results(
    lake: Lake, file_date: date, star: StarSchema | None = None
) -> MergeReport:
    """Merge one batch's rescored results, by default from the lake's processed tables.

    Position and points come from an entry's latest batch, and year and names from its earliest. The
    audit columns store those batch dates, so the merge is idempotent and independent of batch order.
    """
    table = lake.table("calculated_race_results")
    target_columns = table.create(CALCULATED_RESULTS_SCHEMA).schema.names
    source_df = rescore_results(star or StarSchema.of_batch(lake, file_date))
    batch_ts = f"TIMESTAMP '{utc_midnight(file_date).isoformat()}'"
    earliest_ts = f"least({batch_ts}, target.created_date)"
    latest_ts = f"greatest({batch_ts}, target.created_date, target.updated_date)"
    shared_columns = [
        column for column in target_columns if column in source_df.columns
    ]

    def build_update_expr(column: str) -> str:
        preferred_ts = (
            latest_ts
            if column in ("position", "points", "calculated_points")
            else earliest_ts
        )
        return f"IF({batch_ts} = {preferred_ts}, source.{column}, target.{column})"

    audit_assignments = {
        "created_date": earliest_ts,
        "updated_date": f"nullif({latest_ts}, {earliest_ts})",
    }
    merge_spec = MergeSpec(
        ENTRY_KEY,
        update={column: build_update_expr(column) for column in shared_columns}
        | audit_assignments,
        insert={column: f"source.{column}" for column in shared_columns}
        | {"created_date": batch_ts},
        unique_source=True,
    )
    commit = table.merge(source_df, merge_spec, batch=str(file_date))
    return MergeReport(
        commit.inserted + commit.updated,
        commit.inserted,
        commit.updated,
        commit.row_count,
    )


def get_exported_batches(exports: Exports) -> dict[date, StarSchema]:
    """Map each exported batch date to its results and dimension snapshots, oldest first."""
    star = StarSchema.of_exports(exports)
    return {
        file_date: star.on(file_date)
        for file_date in collect_batch_dates(exports.table("raw_results"))
    }


def build_race_results(lake: Lake, exports: Exports) -> VersionedTable:
    """Upsert every exported batch into the lake's race results table."""
    for file_date, star in get_exported_batches(exports).items():
        update_race_results(lake, file_date, star)
    table = lake.table("race_results")
    table.create(RACE_RESULTS_SCHEMA)
    return table


def race_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally build the race results presentation table, with one row per race and driver.

    Each batch joins only its own results to its own dimension snapshots, so its cost does not grow
    with history. Results whose race, circuit, driver or team is missing from that batch are dropped.
    """
    return build_race_results(Lake.scratch(spark), Exports(spark, sf_dir)).read()


def repair_race_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the stored race results from the latest dimensions and return the changes.

    Weekly loads never reprocess old results, so they miss late-arriving drivers and team renames.
    One commit repairs both. Rows whose driver or team is no longer in the dimensions are kept.
    """
    exports = Exports(spark, sf_dir)
    table = build_race_results(Lake.scratch(spark), exports)
    repair_commit = refresh_race_results(table, StarSchema.of_newest(exports))
    compared_columns = [
        column for column in repair_commit.schema.names if column != "created_date"
    ]
    return table.changes(since=repair_commit.version - 1).select(
        "after.race_id",
        "after.driver_id",
        expr("IF(before IS NULL, 'insert', 'update') AS repair"),
        changed_columns(compared_columns).alias("changed_columns"),
    )


def calculated_race_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the table of top-ten finishes, rescored from 10 to 1 so that seasons are comparable.

    ``created_date`` is the date of an entry's first batch and ``updated_date`` of the latest batch
    to resend it. An entry's row is retained even if a correction moves it out of the top ten.
    """
    lake = Lake.scratch(spark)
    table = lake.table("calculated_race_results")
    table.create(CALCULATED_RESULTS_SCHEMA)
    for file_date, star in get_exported_batches(Exports(spark, sf_dir)).items():
        update_calculated_results(lake, file_date, star)
    return table.read()


def reconcile_calculated_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each batch's rescored source row count with the target row count after its merge.

    The target count comes from the stored rows rather than commit metadata, so lost or duplicated
    rows show up as a mismatch between table growth and the number of inserts.
    """
    lake = Lake.scratch(spark)
    batch_counts = []
    for file_date, star in get_exported_batches(Exports(spark, sf_dir)).items():
        report = update_calculated_results(lake, file_date, star)
        target_df = lake.table("calculated_race_results").read()
        batch_counts.append(
            target_df.select(
                lit(file_date).alias("file_date"),
                lit(report.offered).alias("source_rows"),
                lit(report.inserted).alias("inserted"),
                lit(report.updated).alias("updated"),
                count("*").alias("table_rows"),
                (count("*") == report.offered).alias("counts_equal"),
            )
        )
    return union_all(spark, batch_counts, _RECONCILIATION_SCHEMA)

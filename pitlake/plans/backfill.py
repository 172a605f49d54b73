"""Backfill a missed batch after later batches have been loaded."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pitlake.lake import Lake
from pitlake.operators.dedup import null_safe_join_condition
from pitlake.plans.ingest import INGESTIONS, WEEKLY_EXPORT, clean_results
from pitlake.plans.presentation import update_calculated_results, update_race_results
from pitlake.plans.standings import (
    CONSTRUCTOR_STANDINGS,
    DRIVER_STANDINGS,
    build_standings,
)
from pitlake.plans.star import DIMENSIONS, StarSchema
from pitlake.plans.weekly import land_exports
from pitlake.scratch import scratch_scope
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import FEEDS
from pitlake.sources.raw_zone import reporting_damage

DEFAULT_MISSED_DATE = date(2021, 3, 28)


def backfill_batch(
    spark: SparkSession,
    lake_root: str,
    file_date: date,
    data_source: str = WEEKLY_EXPORT,
) -> list[str]:
    """Load a missed date's raw files into the lake and return the names of the updated tables.

    Backfilled rows only overwrite rows from earlier batches, so facts and results match an in-order
    load. Dimension tables keep their newer snapshots, while results are enriched from the missed
    date's snapshots. Empty feeds and tables that already contain the batch are skipped, so an
    interrupted backfill is safe to rerun.
    """
    lake = Lake(spark, lake_root)

    @cache
    def read_raw(feed: str) -> DataFrame:
        return lake.without_erased(lake.raw.read(FEEDS[feed], file_date))

    @cache
    def read_cleaned(feed: str) -> DataFrame:
        return INGESTIONS[feed].clean(read_raw(feed))

    @cache
    def has_rows(feed: str) -> bool:
        return file_date in lake.raw.dates(FEEDS[feed]) and not read_raw(feed).isEmpty()

    def needs_backfill(table: str) -> bool:
        return bool(lake.table(table).head) and not lake.table(table).commits_of(
            str(file_date)
        )

    updaters = {
        "race_results": update_race_results,
        "calculated_race_results": update_calculated_results,
    }
    updated_tables = []
    with scratch_scope(spark), reporting_damage():
        for table, ingestion in INGESTIONS.items():
            if ingestion.key and needs_backfill(table) and has_rows(table):
                ingestion.run(lake, file_date, data_source)
                updated_tables.append(table)
        if not has_rows("results"):
            return updated_tables
        star = StarSchema(read_cleaned, sent=read_raw("results"), clean=clean_results)
        for table in filter(needs_backfill, updaters):
            updaters[table](lake, file_date, star)
            updated_tables.append(table)
        for standings in (DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS):
            if needs_backfill(standings.table):
                standings.run(lake, file_date, lake.table("race_results").read())
                updated_tables.append(standings.table)
    return updated_tables


def backfill_missed_batch(
    spark: SparkSession, sf_dir: str, missed_date: date = DEFAULT_MISSED_DATE
) -> DataFrame:
    """Load all batches but one, backfill it, and return the team standings before and after.

    ``old_points`` and ``old_rank`` are null for teams that appear only in the missed batch.
    """
    exports = Exports(spark, sf_dir)
    lake = Lake.scratch(spark)
    land_exports(lake, exports, ["results", *DIMENSIONS], only=missed_date)
    build_standings(
        lake, exports, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS, skip=missed_date
    )
    standings_table = lake.table(CONSTRUCTOR_STANDINGS.table)
    old_standings = standings_table.read().alias("old")
    backfill_batch(spark, lake.root, missed_date)
    return (
        standings_table.read()
        .alias("new")
        .join(
            old_standings,
            null_safe_join_condition("new", "old", ["race_year", "team"]),
            "left",
        )
        .selectExpr("new.*", "old.total_points AS old_points", "old.rank AS old_rank")
    )

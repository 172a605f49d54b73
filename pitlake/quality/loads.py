"""Data quality checks for the weekly batch loads.

The checks take DataFrames. The entry points here derive them from the exports without writing
anything, as a dry run of the load; ``stored`` runs the checks on a lake's persisted tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    lag,
    lit,
    struct,
    when,
)

from pitlake.functions.times import utc_timestamp
from pitlake.operators.dedup import (
    null_key_condition,
    latest_per_key,
    simulate_upserts,
    drop_null_keys,
)
from pitlake.plans import ingest
from pitlake.plans.presentation import enrich_results
from pitlake.plans.star import StarSchema
from pitlake.sources.exports import REPORT_DATE, Exports
from pitlake.sources.feeds import ENTRY_KEY, LAP_KEY, STOP_KEY

# Rows fetched per requested lap. Laps with more versions than this may need additional passes.
_READINGS_PER_LAP = 100
# Columns identifying the entry, season and batch of each write.
_WRITE_COLUMNS = (*ENTRY_KEY, "race_year", "file_date")


def count_rows_by(table: DataFrame, *columns: str) -> DataFrame:
    """Return the ``row_count`` grouped by ``columns``, including groups with null values."""
    return table.groupBy(*columns).agg(count("*").alias("row_count"))


def count_rows_per_race(results: DataFrame) -> DataFrame:
    """Return the ``row_count`` per race, ordered by descending id with nulls last."""
    return count_rows_by(results, "race_id").orderBy(desc_nulls_last("race_id"))


def count_stops_per_entry(stops: DataFrame) -> DataFrame:
    """Return the ``stop_count`` per race and driver."""
    return count_rows_by(stops, *ENTRY_KEY).withColumnRenamed("row_count", "stop_count")


def count_rows_by_last_batch(
    race_results: DataFrame, after_year: int = 2019
) -> DataFrame:
    """Count rows by race and by the batch that last wrote them, for seasons after ``after_year``."""
    recent = race_results.filter(col("race_year") > after_year)
    return count_rows_by(recent, "file_date", "race_year", "race_id")


def get_first_laps(raw_laps: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest record for the lowest ``limit`` lap keys, shuffling only their rows."""
    keys = drop_null_keys(raw_laps, LAP_KEY).select(*LAP_KEY)
    selected_keys: list[tuple] = []
    is_selected = lit(False)
    while len(selected_keys) < limit:
        next_keys = (
            keys.filter(~is_selected).orderBy(*LAP_KEY).take(_READINGS_PER_LAP * limit)
        )
        if not next_keys:
            break
        selected_keys = sorted({*selected_keys, *map(tuple, next_keys)})[:limit]
        max_key = struct(
            *(lit(value).alias(name) for name, value in zip(LAP_KEY, selected_keys[-1]))
        )
        is_selected = (col("race_id") <= selected_keys[-1][0]) & (
            struct(*LAP_KEY) <= max_key
        )
    return (
        latest_per_key(raw_laps.filter(is_selected), LAP_KEY)
        .orderBy(*LAP_KEY)
        .limit(limit)
    )


def find_duplicate_entries(batches: DataFrame) -> DataFrame:
    """Return entries that are duplicated within a batch of raw results."""
    return (
        batches.groupBy("file_date", *ENTRY_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("result_id").alias("result_ids"),
            F.min("result_id").alias("kept_result_id"),
        )
        .filter("row_count > 1")
    )


def preview_merges(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Simulate merging each batch into all earlier ones on ``key``, without deduplicating."""
    key_exists = F.min("file_date").over(Window.partitionBy(*key)) < col("file_date")
    match_status = (
        when(expr(null_key_condition(key)), "null_key")
        .when(key_exists, "matched")
        .otherwise("new")
    )
    return (
        count_rows_by(batches, *key, "file_date")
        .withColumn("fate", match_status)
        .groupBy("file_date")
        .agg(
            expr("sum(row_count) AS source_rows"),
            expr("sum(IF(fate = 'null_key', row_count, 0)) AS null_key_rows"),
            expr("sum(IF(fate = 'matched', row_count, 0)) AS matched_rows"),
            expr("sum(IF(fate = 'new', row_count, 0)) AS new_rows"),
            expr("count_if(fate = 'matched' AND row_count > 1) AS ambiguous_keys"),
            expr("count_if(fate = 'new' AND row_count > 1) AS doubled_keys"),
        )
        .withColumn("would_fail", col("ambiguous_keys") > 0)
    )


def summarize_affected_seasons(written: DataFrame) -> DataFrame:
    """Return the number of rows written and the resulting season size, per batch and season.

    ``written`` holds the writes of all batches. Each counts +1 for its season and -1 for the season
    of the row it replaces, so sizes are running totals and no table state has to be rebuilt.
    """
    replaced_year = lag("race_year").over(
        Window.partitionBy(*ENTRY_KEY).orderBy("file_date")
    )
    deltas = written.withColumn("replaced_year", replaced_year).selectExpr(
        "file_date", "stack(2, race_year, 1, replaced_year, -1) AS (race_year, change)"
    )
    per_batch = deltas.groupBy("file_date", "race_year").agg(
        expr("count_if(change = 1) AS batch_rows"), F.sum("change").alias("growth")
    )
    running_total = F.sum("growth").over(
        Window.partitionBy("race_year").orderBy("file_date")
    )
    return (
        per_batch.withColumn("season_rows", running_total)
        .filter("batch_rows > 0")
        .drop("growth")
    )


def detect_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return entries that are missing from either set of results or differ in team or points."""
    return (
        stored.selectExpr(*ENTRY_KEY, "struct(team, points) AS stored")
        .join(
            rebuilt.selectExpr(*ENTRY_KEY, "struct(team, points) AS rebuilt"),
            ENTRY_KEY,
            "full",
        )
        .filter("NOT stored <=> rebuilt")
        .selectExpr(
            *ENTRY_KEY,
            """CASE WHEN stored IS NULL THEN 'missing' WHEN rebuilt IS NULL THEN 'extra'
                    ELSE 'stale' END AS drift""",
            "stored.team AS stored_team",
            "rebuilt.team AS rebuilt_team",
            "stored.points AS stored_points",
            "rebuilt.points AS rebuilt_points",
        )
    )


def results_per_race(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count processed results per race, highest id first, to detect missing or excess rows.

    Unknown races are included, and results with a null race id come last.
    """
    batches = ingest.clean_results(Exports(spark, sf_dir).table("raw_results"))
    return count_rows_per_race(simulate_upserts(batches, ingest.RESULTS.key))


def pit_stops_per_driver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count processed pit stops per race and driver, to detect duplicates introduced by a load.

    Stops with a null driver id form one group per race.
    """
    return count_stops_per_entry(
        simulate_upserts(Exports(spark, sf_dir).table("raw_pit_stops"), STOP_KEY)
    )


def duplicate_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return race and driver keys duplicated within a batch, with the result id the load keeps.

    Duplicates that share a result id are harmless; with multiple ids, the load drops a real row.
    """
    return find_duplicate_entries(Exports(spark, sf_dir).table("raw_results"))


def merge_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate merging each batch of raw results on race and driver, without writing.

    A merge fails if multiple source rows match one target row, and silently inserts duplicates if a
    new key is repeated. This shows which batches must be deduplicated first.
    """
    return preview_merges(Exports(spark, sf_dir).table("raw_results"), ENTRY_KEY)


def recent_qualifying(
    spark: SparkSession,
    sf_dir: str,
    today: date = REPORT_DATE,
    days: int = 30,
    race_id: int | None = None,
) -> DataFrame:
    """Return qualifying rows loaded or reloaded in the last ``days`` days, optionally for one race.

    A key's latest row is recent if and only if any of its rows is, so older batches are never read.
    """
    rows = Exports(spark, sf_dir).table("raw_qualifying")
    recent = rows.filter(col("file_date") >= today - timedelta(days))
    if race_id is not None:
        recent = recent.filter(col("race_id") == race_id)
    ingestion_date = utc_timestamp("file_date").alias("ingestion_date")
    return latest_per_key(recent, ingest.QUALIFYING.key).select(
        "qualify_id", *ENTRY_KEY, "position", ingestion_date, "file_date"
    )


def preview_lap_times(spark: SparkSession, sf_dir: str, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` laps in key order, with all corrections applied."""
    return get_first_laps(Exports(spark, sf_dir).table("raw_lap_times"), rows)


def race_results_batch_counts(
    spark: SparkSession,
    sf_dir: str,
    after_year: int = 2019,
    races: Sequence[int] | None = None,
) -> DataFrame:
    """Count recent seasons' presentation rows by race and by the batch that last wrote them.

    A race listed under multiple batches had rows added or corrected after its initial load.
    """
    written = enrich_results(
        StarSchema.of_exports(Exports(spark, sf_dir)), _WRITE_COLUMNS
    )
    if races is not None:
        written = written.filter(col("race_id").isin(list(races)))
    return count_rows_by_last_batch(latest_per_key(written, ENTRY_KEY), after_year)


def affected_seasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the seasons each batch affects, with counts of rows written and rows to reprocess.

    One late-arriving result makes the standings jobs reread its whole season; this shows the cost.
    """
    return summarize_affected_seasons(
        enrich_results(StarSchema.of_exports(Exports(spark, sf_dir)), _WRITE_COLUMNS)
    )


def race_results_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find and classify presentation rows that differ from a rebuild on the latest dimensions.

    A batch only rewrites its own results, so a renamed team or a late-arriving driver leaves older
    rows 'stale', 'missing' or 'extra'. ``repair_race_results`` fixes stale and missing rows.
    """
    exports = Exports(spark, sf_dir)
    stored = latest_per_key(enrich_results(StarSchema.of_exports(exports)), ENTRY_KEY)
    return detect_drift(stored, enrich_results(StarSchema.of_newest(exports)))

"""Load the clubs' text files, writing valid records to tables and quarantining the rest.

Malformed input never fails a job. A record is rejected only if it cannot be parsed or lacks its id;
other type mismatches become null. Quarantined records retain their raw text and source file.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    when,
)

from pitlake.operators.checkpoints import prepare_lookup
from pitlake.operators.dedup import keep_first
from pitlake.plans.standings import rank_competitors
from pitlake.scratch import scratch_folder
from pitlake.session import run_concurrently
from pitlake.sources.club_files import CLUB_FEEDS, ORIGIN, parse_records
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import ENTRY_KEY
from pitlake.tables.quarantine import QuarantineResult, write_with_quarantine

_RACE_ID_AND_YEAR_PATTERN = r'\A"?[0-9]+"?,"?[0-9]+"?,'


def store_records(records: DataFrame, folder: str) -> QuarantineResult:
    """Write parsed records, quarantining invalid ones with their origin, ``problem`` and raw ``text``."""
    is_valid = isnull("problem")
    output_df = records.withColumn("text", when(~is_valid, col("text")))
    accepted, quarantined = write_with_quarantine(output_df, is_valid, folder)
    return QuarantineResult(
        accepted.drop("text", "problem"), quarantined.select(*ORIGIN, "problem", "text")
    )


def load_club_feed(files: DataFrame, feed: str, folder: str) -> QuarantineResult:
    """Parse a feed's files using its declared schema and write the records to ``folder``."""
    return store_records(parse_records(files, CLUB_FEEDS[feed]), folder)


def club_standings(files: DataFrame, folder: str) -> DataFrame:
    """Write each club's races, results and ranked driver standings to ``folder``."""
    spark = files.sparkSession
    parsed = {"races": _parse_races(files), "results": _parse_results(files)}
    races, results = run_concurrently(
        spark,
        lambda name: store_records(parsed[name], f"{folder}/{name}").accepted,
        parsed,
    )
    latest_races = keep_first(
        races, ["provider", "race_id"], desc("file_date"), desc("year")
    )
    dedup_order = (
        desc("file_date"),
        "result_id",
        desc("points"),
        asc_nulls_last("position"),
    )
    latest_results = keep_first(results, ["provider", *ENTRY_KEY], *dedup_order)
    season_lookup = prepare_lookup(
        latest_races.selectExpr("provider", "race_id", "year AS race_year")
    )
    standings = rank_competitors(
        latest_results.join(season_lookup, ["provider", "race_id"]),
        ["driver_id"],
        ["provider", "race_year"],
    )
    path = f"{folder}/standings"
    standings.hint("rebalance", "race_year").write.partitionBy("race_year").parquet(
        path
    )
    return spark.read.schema(standings.schema).parquet(path).select(*standings.columns)


def _parse_races(files: DataFrame) -> DataFrame:
    """Parse races, rejecting rows missing an id or year. Headerless files keep their first row."""
    feed = CLUB_FEEDS["races"]
    records = parse_records(files, replace(feed, header=False))
    has_id_and_year = col("text").rlike(_RACE_ID_AND_YEAR_PATTERN) & isnotnull("year")
    reject_reason = coalesce("problem", when(~has_id_and_year, "no_season"))
    return records.filter(col("text") != ",".join(feed.fields)).withColumn(
        "problem", reject_reason
    )


def _parse_results(files: DataFrame) -> DataFrame:
    """Parse results, rejecting rows missing a race id or driver id."""
    feed = CLUB_FEEDS["results"].with_types(points="bigint", position="bigint")
    reject_reason = (
        "coalesce(problem, IF(race_id IS NULL OR driver_id IS NULL, 'no_entry', NULL))"
    )
    return parse_records(files, feed).withColumn("problem", expr(reject_reason))


def _load_accepted_records(spark: SparkSession, sf_dir: str, feed: str) -> DataFrame:
    files = Exports(spark, sf_dir).table("landed_files")
    return load_club_feed(files, feed, scratch_folder(spark)).accepted


def read_races_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read races from the clubs' calendar CSV files, which have a header and quoted fields.

    Each line must have exactly eight fields and an integer id. Invalid dates become null.
    """
    races = _load_accepted_records(spark, sf_dir, "races")
    return races.drop("provider", "file_date").withColumnRenamed("year", "race_year")


def read_lap_times_csv_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read lap times from the clubs' folders of headerless CSV files.

    Each line must have exactly six fields and an integer race id, which excludes stray headers.
    Duplicate lines are kept; ``landed_file_audit`` reports files that were delivered twice.
    """
    return _load_accepted_records(spark, sf_dir, "lap_times").drop("provider")


def read_results_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read results from the clubs' JSON Lines files.

    Integer columns accept only JSON integers, so a position of 'R' or 12.5 points becomes null.
    """
    return _load_accepted_records(spark, sf_dir, "results").drop(
        "provider", "file_date"
    )


def read_drivers_nested_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read drivers from the clubs' JSON Lines files and flatten the ``name`` struct.

    If ``name`` is not a JSON object, both of its fields are null.
    """
    return _load_accepted_records(spark, sf_dir, "drivers").select(
        "file_id",
        "driver_id",
        "driver_ref",
        "number",
        "code",
        "name.*",
        "dob",
        "nationality",
    )


def read_pit_stops_multiline_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read pit stops from the clubs' multi-line JSON files, each an object or an array of objects.

    A truncated file is rejected entirely because the amount of missing data is unknown.
    """
    return _load_accepted_records(spark, sf_dir, "pit_stops").drop(
        "provider", "file_date"
    )


def read_qualifying_json_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read qualifying rows from folders of multi-line JSON files, one folder per club and date.

    Each folder is one batch, and rows are deduplicated across its files. A corrupt file does not
    affect the others.
    """
    return (
        _load_accepted_records(spark, sf_dir, "qualifying").drop("file_id").distinct()
    )


def landed_files_to_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each club's ranked driver standings per season directly from its text files.

    Ids are scoped to a club. Results are deduplicated per entry by latest file date, then lowest
    id, most points and best position. Results with no matching race are dropped.
    """
    return club_standings(
        Exports(spark, sf_dir).table("landed_files"), scratch_folder(spark)
    )

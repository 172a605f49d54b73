"""Enriched results and live team standings from a stream of results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitlake.lake import BY_SEASON, BY_SEASON_AND_RACE
from pitlake.operators.dedup import latest_per_key
from pitlake.plans.standings import rank_competitors
from pitlake.plans.star import DIMENSIONS, StarSchema
from pitlake.scratch import scratch_folder
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import ENTRY_KEY
from pitlake.streaming.runner import MicroBatch, for_each_micro_batch, read_stream
from pitlake.tables.commits import Layout
from pitlake.tables.merge import MergeSpec
from pitlake.tables.versioned import VersionedTable

_RESULTS_SCHEMA = """
    race_id bigint, driver_id bigint, result_id bigint, file_date date, race_year int,
    constructor_id bigint, position int, points int
"""
_STANDINGS_SCHEMA = """
    race_year int, constructor_id bigint, total_points bigint, wins bigint, rank int
"""
_RESULT_VERSION_COLUMNS = ["file_date", "result_id"]
_LATEST_RESULT_MERGE = MergeSpec(
    ENTRY_KEY,
    update={
        column: f"source.{column}"
        for column in ("result_id", "file_date", "constructor_id", "position", "points")
    },
    update_if="""source.file_date > target.file_date
        OR (source.file_date = target.file_date AND source.result_id < target.result_id)""",
    unique_source=True,
)


def join_result_dimensions(results_df: DataFrame, star: StarSchema) -> DataFrame:
    """Deduplicate results per batch and left join them to that batch's dimension snapshots."""
    key_columns = ["result_id", "file_date", *ENTRY_KEY]
    deduped_df = results_df.select(
        *key_columns, "constructor_id", "position", "points"
    ).distinct()
    is_complete = " AND ".join(f"has_{name} IS NOT NULL" for name in DIMENSIONS)
    return star.describe(deduped_df, *DIMENSIONS, how="left").selectExpr(
        *key_columns,
        "race_year",
        "circuit_location",
        "driver_name",
        "team",
        "position",
        "points",
        f"{is_complete} AS complete",
    )


def enrich_results(results_df: DataFrame, star: StarSchema, folder: str) -> DataFrame:
    """Enrich streamed results and append those not already in ``<folder>/results``.

    Each micro-batch looks up only its own keys, so its cost does not grow with the table.
    """
    layout = Layout(partition_by=("file_date",), cluster_by=("result_id",))
    table = VersionedTable(results_df.sparkSession, f"{folder}/results", layout)
    table.create(join_result_dimensions(results_df, star).schema)

    def append_new_results(df: DataFrame, label: str) -> None:
        new_df = df.join(
            table.read_matching(df.select(*_RESULT_VERSION_COLUMNS)),
            _RESULT_VERSION_COLUMNS,
            "left_anti",
        )
        table.append(join_result_dimensions(new_df, star), label)

    def process_batch(batch: MicroBatch) -> None:
        batch.write_once(table, partial(append_new_results, batch.rows))

    for_each_micro_batch(results_df, folder, process_batch)
    return table.read()


def update_team_standings(
    results_df: DataFrame, races_df: DataFrame, folder: str
) -> DataFrame:
    """Incrementally update ``<folder>/standings`` from streamed results.

    The latest result per entry is upserted into a table, and the seasons a micro-batch changed are
    re-ranked from it. A correction therefore removes its points from the previous team. An entry
    keeps the season it was assigned from ``races_df`` when first inserted.
    """
    spark = results_df.sparkSession
    results_table = VersionedTable(spark, f"{folder}/results", BY_SEASON_AND_RACE)
    standings_table = VersionedTable(spark, f"{folder}/standings", BY_SEASON)
    results_table.create(_RESULTS_SCHEMA)
    standings_table.create(_STANDINGS_SCHEMA)
    calendar_df = races_df.select("race_id", "race_year")

    def refresh_standings(label: str) -> None:
        changed_seasons = results_table.commits_of(label)[-1].partitions
        predicate = col("race_year").isin([int(year) for year in changed_seasons])
        df = results_table.read().filter(predicate).filter("constructor_id IS NOT NULL")
        standings_table.replace_where(
            predicate, rank_competitors(df, ["constructor_id"]), label
        )

    def process_batch(batch: MicroBatch) -> None:
        latest_df = latest_per_key(batch.rows, ENTRY_KEY, lowest="result_id").join(
            calendar_df, "race_id"
        )
        batch.write_once(
            results_table, partial(results_table.merge, latest_df, _LATEST_RESULT_MERGE)
        )
        batch.write_once(standings_table, refresh_standings)

    columns = [
        name
        for name in results_table.commit().schema.names
        if name in results_df.columns
    ]
    for_each_micro_batch(results_df.select(*columns), folder, process_batch)
    return standings_table.read()


def stream_race_results(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the results stream and return the enriched results from all batches.

    Unlike the weekly job, this keeps results with an unknown race, circuit, driver or team and
    sets ``complete`` to false. Corrections are appended as separate rows.
    """
    exports = Exports(spark, sf_dir)
    results_df = read_stream(exports, "raw_results")
    return enrich_results(
        results_df, StarSchema.of_exports(exports), folder or scratch_folder(spark)
    )


def stream_constructor_standings(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the results stream and return the ranked team standings for every season.

    Teams are keyed by ID. A team is removed if corrections leave it with no results.
    """
    exports = Exports(spark, sf_dir)
    results_df = read_stream(exports, "raw_results")
    return update_team_standings(
        results_df, exports.races(), folder or scratch_folder(spark)
    )

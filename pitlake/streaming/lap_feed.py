"""Streaming lap table and timing board that handle late, duplicate and corrected laps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from pitlake.functions.times import fastest_lap
from pitlake.lake import BY_RACE, BY_RACE_AND_LAP
from pitlake.operators.dedup import null_key_condition, latest_per_key
from pitlake.scratch import scratch_folder
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import ENTRY_KEY, LAP_KEY
from pitlake.streaming.runner import MicroBatch, for_each_micro_batch, read_stream
from pitlake.tables.merge import MergeSpec
from pitlake.tables.versioned import VersionedTable

_LATEST_LAP_MERGE = MergeSpec(
    LAP_KEY, update_if="source.file_date > target.file_date", unique_source=True
)


def upsert_laps(laps_df: DataFrame, folder: str) -> DataFrame:
    """Upsert streamed laps into ``<folder>/laps``; null-key rows go to ``<folder>/quarantine``."""
    lap_table = _get_or_create_lap_table(laps_df, folder)
    quarantine_table = VersionedTable(laps_df.sparkSession, f"{folder}/quarantine")

    def process_batch(batch: MicroBatch) -> None:
        _merge_laps(batch, lap_table)
        null_key_df = batch.rows.filter(null_key_condition(LAP_KEY))
        batch.write_once(
            quarantine_table, partial(quarantine_table.append, null_key_df)
        )

    for_each_micro_batch(laps_df, folder, process_batch)
    return lap_table.read()


def build_timing_board(laps_df: DataFrame) -> DataFrame:
    """Aggregate laps into one timing board row per entry. Best lap ties go to the earlier lap."""
    lap_ms = when(col("milliseconds") > 0, col("milliseconds"))
    return laps_df.groupBy(*ENTRY_KEY).agg(
        count("*").alias("laps"),
        F.max("lap").alias("last_lap"),
        max_by("position", "lap").alias("last_position"),
        F.min(lap_ms).alias("best_ms"),
        fastest_lap(lap_ms).alias("best_lap"),
        F.sum(lap_ms).alias("total_ms"),
    )


def update_timing_board(laps_df: DataFrame, folder: str) -> DataFrame:
    """Incrementally update ``<folder>/board`` from streamed laps.

    A correction can invalidate a best lap, so every entry affected by a micro-batch is recomputed
    from its stored laps.
    """
    laps_df = laps_df.select(*LAP_KEY, "position", "milliseconds", "file_date")
    lap_table = _get_or_create_lap_table(laps_df, folder)
    board_table = VersionedTable(laps_df.sparkSession, f"{folder}/board", BY_RACE)
    board_table.create(build_timing_board(lap_table.read()).schema)

    def refresh_board(batch: MicroBatch, label: str) -> None:
        updates_df = build_timing_board(
            lap_table.read_matching(batch.rows.select(*ENTRY_KEY))
        )
        board_table.merge(updates_df, MergeSpec(ENTRY_KEY, unique_source=True), label)

    def process_batch(batch: MicroBatch) -> None:
        _merge_laps(batch, lap_table)
        batch.write_once(board_table, partial(refresh_board, batch))

    for_each_micro_batch(laps_df, folder, process_batch)
    return board_table.read()


def _get_or_create_lap_table(laps_df: DataFrame, folder: str) -> VersionedTable:
    table = VersionedTable(laps_df.sparkSession, f"{folder}/laps", BY_RACE_AND_LAP)
    table.create(laps_df.schema)
    return table


def _merge_laps(batch: MicroBatch, lap_table: VersionedTable) -> None:
    latest_df = latest_per_key(batch.rows, LAP_KEY)
    batch.write_once(lap_table, partial(lap_table.merge, latest_df, _LATEST_LAP_MERGE))


def stream_lap_times_upsert(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert all available laps from the stream and return the lap table.

    A stored lap is only updated by a later ``file_date``, so a late-arriving older batch cannot
    overwrite a correction and the result is independent of arrival order.
    """
    laps_df = read_stream(Exports(spark, sf_dir), "raw_lap_times")
    return upsert_laps(laps_df, folder or scratch_folder(spark))


def stream_timing_board(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the lap stream and return each entry's lap count, last position, best lap and total time.

    A correction replaces the earlier record, so a best lap time can increase.
    """
    laps_df = read_stream(Exports(spark, sf_dir), "raw_lap_times")
    return update_timing_board(laps_df, folder or scratch_folder(spark))

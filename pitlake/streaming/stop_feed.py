"""Streaming pit stop jobs: deduplication, windowed counts and the stop-to-lap join."""

from __future__ import annotations

from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    isnull,
    lit,
)

from pitlake.files import HadoopFileSystem
from pitlake.functions.times import SECONDS_PER_DAY, clock_seconds, utc_timestamp
from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.operators.dedup import drop_null_keys
from pitlake.scratch import scratch_folder
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import LAP_KEY, STOP_KEY
from pitlake.streaming.runner import (
    MicroBatch,
    read_parquet_stream,
    for_each_micro_batch,
    read_stream,
)
from pitlake.tables.commits import Layout
from pitlake.tables.merge import MergeSpec
from pitlake.tables.versioned import VersionedTable

_WINDOW_KEY = ("race_id", "window_start")
_STOP_RECORD_KEY = [*STOP_KEY, "file_date"]
_LAP_RECORD_KEY = [*LAP_KEY, "file_date"]
_MATCHES_SCHEMA = """
    race_id bigint, driver_id bigint, stop string, file_date date, lap int,
    stop_ms int, lap_ms int, position int
"""


def deduplicate_stops(stops_df: DataFrame, folder: str) -> DataFrame:
    """Append the first occurrence of each distinct stop record to ``<folder>/readings``.

    Streaming ``dropDuplicates`` shuffles all duplicates of a record to one task, whereas an
    aggregation combines them map-side. A record is new if it was first and last seen in the same
    micro-batch.
    """
    records_df = stops_df.drop("file_date")
    table = VersionedTable(stops_df.sparkSession, f"{folder}/readings")
    table.create(records_df.schema)
    flagged_df = (
        records_df.withColumn("portion_time", current_timestamp())
        .groupBy(*records_df.columns)
        .agg((F.min("portion_time") == F.max("portion_time")).alias("is_new"))
    )

    def append_batch(batch: MicroBatch) -> None:
        batch.write_once(table, partial(table.append, batch.rows))

    for_each_micro_batch(
        flagged_df.filter("is_new"), folder, append_batch, stateful=True
    )
    return table.read()


def build_stop_events(stops_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Derive each stop's event time (``happened``), dropping those with no valid time or race date.

    A stop more than twelve hours before the race start time rolls over to the next day.
    """
    starts_df = races_df.select("race_id", "date", clock_seconds("time").alias("start"))
    times_df = drop_null_keys(stops_df, STOP_KEY).select(
        *STOP_KEY, clock_seconds("time").alias("second")
    )
    rollover_seconds = (
        f"IF(start - second > {SECONDS_PER_DAY // 2}, {SECONDS_PER_DAY}, 0)"
    )
    event_time = utc_timestamp("date", expr(f"second + {rollover_seconds}"))
    events_df = times_df.join(starts_df, "race_id").select(
        *STOP_KEY, event_time.alias("happened")
    )
    return events_df.filter("happened IS NOT NULL")


def count_pit_lane_traffic(
    stops_df: DataFrame, races_df: DataFrame, folder: str
) -> DataFrame:
    """Upsert stop and driver counts per race and sliding window into ``<folder>/traffic``.

    Windows are ten minutes long and slide every five. A stateless query first adds event times and
    deduplicates each micro-batch, because adaptive execution can only split a skewed race in the
    join there. A second query drops the remaining duplicates, including those from micro-batches
    the first query replayed, and aggregates.

    Streaming does not support distinct counts, so each stop also emits a marker row that identifies
    only its driver. After deduplication, counting the two row types gives both metrics.
    """
    spark = stops_df.sparkSession
    events_df = build_stop_events(stops_df, races_df)
    events_path = f"{folder}/events/rows"
    HadoopFileSystem(spark, events_path).make_folder(events_path)

    def stage_events(batch: MicroBatch) -> None:
        batch.rows.distinct().write.parquet(events_path, mode="append")

    for_each_micro_batch(events_df, f"{folder}/events", stage_events)

    window = F.window("happened", "10 minutes", "5 minutes")
    counts_df = (
        read_parquet_stream(spark, events_path, events_df.schema)
        .withColumn("window_start", window["start"])
        .selectExpr(
            *_WINDOW_KEY,
            "driver_id",
            "stack(2, stop, happened, NULL, NULL) AS (stop, time)",
        )
        .dropDuplicates()
        .groupBy(*_WINDOW_KEY)
        .agg(count("stop").alias("stops"), count_if(isnull("stop")).alias("drivers"))
    )
    traffic_table = VersionedTable(
        spark, f"{folder}/traffic", Layout(cluster_by=_WINDOW_KEY)
    )
    traffic_table.create(counts_df.schema)

    def upsert_counts(batch: MicroBatch) -> None:
        merge_spec = MergeSpec(_WINDOW_KEY, unique_source=True)
        batch.write_once(
            traffic_table, partial(traffic_table.merge, batch.rows, merge_spec)
        )

    for_each_micro_batch(counts_df, folder, upsert_counts, stateful=True)
    return traffic_table.read()


def match_stops_to_laps(
    stops_df: DataFrame, laps_df: DataFrame, folder: str
) -> DataFrame:
    """Append each stop to ``<folder>/matches`` once its lap with the same ``file_date`` arrives.

    Either side can be arbitrarily late, so a stream-stream join would keep every lap in executor
    state. Both sides are buffered in a table instead, where each micro-batch looks up only the
    other side's rows that match its join keys.
    """
    spark = stops_df.sparkSession
    stops_df = drop_null_keys(stops_df, [*STOP_KEY, "lap"]).selectExpr(
        *_STOP_RECORD_KEY, "lap", "milliseconds", "'stops' AS feed"
    )
    laps_df = drop_null_keys(laps_df, LAP_KEY).selectExpr(
        *_LAP_RECORD_KEY, "milliseconds", "position", "'laps' AS feed"
    )
    combined_df = stops_df.unionByName(laps_df, allowMissingColumns=True)
    buffer_table = VersionedTable(
        spark, f"{folder}/arrived", Layout(("file_date", "feed"), (*LAP_KEY,))
    )
    match_table = VersionedTable(
        spark, f"{folder}/matches", Layout(("file_date",), (*STOP_KEY,))
    )
    match_table.create(_MATCHES_SCHEMA)

    def append_matches(label: str) -> None:
        version = buffer_table.commits_of(label)[-1].version
        records_df = new_df = buffer_table.written_by(version)
        if version:
            for feed, other_feed in permutations(["stops", "laps"]):
                probe_df = new_df.filter(col("feed") == feed).withColumn(
                    "feed", lit(other_feed)
                )
                buffered_df = buffer_table.read_matching(
                    probe_df.select(*_LAP_RECORD_KEY, "feed"), version - 1
                )
                records_df = records_df.union(buffered_df)
        matched_df = checkpoint(_join_stops_with_laps(records_df)).frame
        existing_df = match_table.read_matching(matched_df.select(*_STOP_RECORD_KEY))
        match_table.append(
            matched_df.join(existing_df.hint("merge"), _STOP_RECORD_KEY, "left_anti"),
            label,
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.write_once(
            buffer_table, partial(buffer_table.append, batch.rows.distinct())
        )
        batch.write_once(match_table, append_matches)

    for_each_micro_batch(combined_df, folder, process_batch)
    return match_table.read()


def _join_stops_with_laps(records_df: DataFrame) -> DataFrame:
    """Join stops to laps, choosing the join strategy from the actual size of the stops.

    Laps compress so well that Spark's size estimate makes them look small enough to broadcast.
    """
    stops_df = records_df.filter("feed = 'stops'").withColumnRenamed(
        "milliseconds", "stop_ms"
    )
    laps_df = records_df.filter("feed = 'laps'").withColumnRenamed(
        "milliseconds", "lap_ms"
    )
    # Few laps have a stop, so laps repeated across micro-batches are deduplicated after the join.
    return (
        prepare_lookup(stops_df.select(*_STOP_RECORD_KEY, "lap", "stop_ms").distinct())
        .join(laps_df.select(*_LAP_RECORD_KEY, "lap_ms", "position"), _LAP_RECORD_KEY)
        .distinct()
    )


def stream_dedup_pit_stops(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the pit stop stream for consumers that cannot tolerate duplicates.

    Duplicates and unchanged redeliveries are dropped; corrections are kept as separate records.
    """
    stops_df = read_stream(Exports(spark, sf_dir), "raw_pit_stops")
    return deduplicate_stops(stops_df, folder or scratch_folder(spark))


def stream_pit_lane_load(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Count pit stops and distinct drivers per race in sliding event-time windows.

    Windows are ten minutes long and slide every five, so each stop falls in two. Late-arriving
    stops are always counted, and duplicates are counted once.
    """
    exports = Exports(spark, sf_dir)
    stops_df = read_stream(exports, "raw_pit_stops")
    return count_pit_lane_traffic(
        stops_df, exports.races(), folder or scratch_folder(spark)
    )


def stream_pit_lap_match(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each pit stop that has a matching lap, with the driver's position and lap time.

    The join key includes ``file_date``, so a corrected stop is never paired with a stale lap.
    """
    exports = Exports(spark, sf_dir)
    stops_df = read_stream(exports, "raw_pit_stops")
    laps_df = read_stream(exports, "raw_lap_times")
    return match_stops_to_laps(stops_df, laps_df, folder or scratch_folder(spark))

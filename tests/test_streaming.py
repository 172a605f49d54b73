"""Tests for streaming jobs with out-of-order micro-batches, crashes and restarts."""

import random
from datetime import date
from pathlib import Path

import pytest
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.frames import estimate_input_bytes
from pitlake.session import default_settings
from pitlake.streaming import lap_feed, result_feed, sql, stop_feed
from tests.support import (
    add_file,
    measured,
    get_physical_plan,
    write_exports,
)

STREAMED_TABLES = ("raw_results", "raw_pit_stops", "raw_lap_times")
SQL_BY_QUERY = {
    lap_feed.stream_lap_times_upsert: sql.CURRENT_LAPS,
    lap_feed.stream_timing_board: sql.TIMING_BOARD,
    result_feed.stream_race_results: sql.ENRICHED_RESULTS,
    result_feed.stream_constructor_standings: sql.TEAM_STANDINGS,
    stop_feed.stream_dedup_pit_stops: sql.DISTINCT_STOP_RECORDS,
    stop_feed.stream_pit_lane_load: sql.PIT_LANE_TRAFFIC,
    stop_feed.stream_pit_lap_match: sql.STOPS_WITH_LAPS,
}
NUM_MICRO_BATCHES = 3


def simulate_crash_before_commit(stream_dir):
    """Delete the latest checkpoint commit to simulate a crash just after a micro-batch's writes."""
    commits_dir = Path(stream_dir, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        Path(commits_dir, filename).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [result_feed.stream_race_results, stop_feed.stream_pit_lap_match],
    ids=lambda job: job.__name__,
)
def test_shuffle_volume_does_not_grow_across_micro_batches(spark, tmp_path, job):
    exports_dir = write_exports(tmp_path / "exports")
    shuffle_counts = []
    for micro_batch in range(5):
        ids = range(micro_batch, 2_000, 5)
        base_row = {"race_id": 1, "lap": 1, "stop": "1", "file_date": date(2021, 3, 21)}
        for table_name in STREAMED_TABLES:
            add_file(
                exports_dir,
                table_name,
                [{**base_row, "result_id": n, "driver_id": n} for n in ids],
            )
        with measured(spark) as metrics:
            output_df = job(spark, exports_dir, str(tmp_path / "stream"))
        shuffle_counts.append(metrics["shuffled"])
    assert output_df.count() == 2_000
    assert shuffle_counts[-1] <= 1.05 * shuffle_counts[1]


def test_laps_are_not_broadcast_despite_small_file_size(spark):
    events_df = spark.range(40_000).selectExpr(
        "id DIV 2000 AS race_id",
        "id DIV 100 % 20 AS driver_id",
        "int(id DIV 2 % 50) AS lap",
        "string(lap) AS stop",
        "DATE '2021-03-21' AS file_date",
        "90000 AS milliseconds",
        "1 AS position",
        "IF(id % 2 = 0, 'laps', 'stops') AS feed",
    )
    checkpointed_df = checkpoint(events_df).frame
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(
            2 * estimate_input_bytes(checkpointed_df)
        )
    }
    with default_settings(spark, broadcast_conf):
        joined_df = stop_feed._join_stops_with_laps(checkpointed_df)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert joined_df.count() == 20_000

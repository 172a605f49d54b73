"""Tests for the shuffle volume of loads, audits and reports. All lap data is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from pitlake.models.anomalies import detect_lap_anomalies
from pitlake.operators import frames
from pitlake.plans import ingest, time_travel
from pitlake.plans.star import StarSchema
from pitlake.session import default_settings
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import FEEDS
from tests.support import assert_rows, measured, get_physical_plan, rows, write_exports

RACES, DRIVERS, DISTANCE = 10, 10, 50
NUM_LAPS = RACES * DRIVERS * DISTANCE
FILE_DATE = date(2021, 3, 21)


@pytest.fixture
def exports(spark, tmp_path):
    """Export a single batch of laps that includes ten duplicate rows."""
    laps = [
        {
            "race_id": race,
            "driver_id": driver,
            "lap": lap,
            "milliseconds": 90_000,
            "file_date": FILE_DATE,
        }
        for race in range(RACES)
        for driver in range(DRIVERS)
        for lap in range(1, DISTANCE + 1)
    ]
    return Exports(spark, write_exports(tmp_path, raw_lap_times=laps + laps[:10]))


def test_salted_joins_prune_unused_columns(spark, small_exports, as_if_huge):
    joined_df = StarSchema.of_newest(Exports(spark, small_exports)).results_with(
        "races", "drivers"
    )
    plan = get_physical_plan(joined_df.select("race_year", "points"))
    assert "_salt" in plan
    assert "fastest_lap_speed" not in plan and "race_name" not in plan


def test_initial_load_deduplicates_and_partitions_in_one_shuffle(
    spark, exports, as_if_huge
):
    with measured(spark) as metrics:
        assert ingest.ingest_lap_times(spark, exports.folder).count() == NUM_LAPS
    # Allow for a second shuffle: landing repartitions an export this small across the cores.
    assert metrics["shuffled"] < 2.2 * NUM_LAPS


def test_hot_key_detection_avoids_full_shuffle_of_results(spark, tmp_path, as_if_huge):
    results = [
        {
            "result_id": i,
            "race_id": i // 50,
            "driver_id": i % 50,
            "file_date": FILE_DATE,
        }
        for i in range(2_500)
    ]
    star = StarSchema.of_exports(
        Exports(spark, write_exports(tmp_path, raw_results=results))
    )
    with measured(spark) as metrics:
        star.results_with("races", "drivers")
        star.on(FILE_DATE).results_with("races")
    assert 0 < metrics["shuffled"] < len(results) / 5


def test_initial_table_version_is_shuffled_once(spark, exports, as_if_huge):
    with measured(spark) as metrics:
        versions_df = time_travel.vacuum_lap_history(spark, exports.folder)
        assert_rows(versions_df.select("version", "row_count"), [(0, NUM_LAPS)])
    assert metrics["shuffled"] < 1.1 * NUM_LAPS


def test_anomaly_detection_does_not_rejoin_laps_to_track_states(spark, exports):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        anomalies_df = detect_lap_anomalies(spark, exports.folder)
        with measured(spark) as metrics:
            assert_rows(anomalies_df, [])
    assert metrics["shuffled"] == 0


def test_partition_count_scales_with_input_size(exports, monkeypatch):
    input_bytes = frames.estimate_input_bytes(exports.table("raw_lap_times"))
    monkeypatch.setattr(frames, "INPUT_BYTES_PER_TASK", input_bytes // 20)
    row_counts = [
        row[1] for row in exports.laps().groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == NUM_LAPS and max(row_counts) < NUM_LAPS / 6

"""Tests for reading exports: scan pushdown, report options, and alternative directory layouts."""

from datetime import date

from pitlake.analytics.laps import circuit_lap_records, position_changes
from pitlake.quality import loads
from pitlake.quality import sql as quality_sql
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import FEEDS
from pitlake.streaming.lap_feed import stream_lap_times_upsert
from tests.support import assert_matches_sql, measured, get_physical_plan, rows


def test_report_prunes_unused_columns(spark, small_exports):
    plan = get_physical_plan(position_changes(spark, small_exports))
    assert (
        "struct<race_id:bigint,driver_id:bigint,lap:int,position:int,file_date:date>"
        in plan
    )
    assert "IsNotNull(driver_id)" in plan


def test_preview_shuffles_only_readings_for_first_ten_laps(
    spark, small_exports, monkeypatch
):
    monkeypatch.setattr(loads, "_READINGS_PER_LAP", 1)
    readings_df = Exports(spark, small_exports).table("raw_lap_times")
    with measured(spark) as metrics:
        preview_df = loads.get_first_laps(readings_df.union(readings_df))
        assert_matches_sql(preview_df, quality_sql.FIRST_LAPS, small_exports)
    assert metrics["shuffled"] <= 50


def test_batch_counts_can_be_filtered_by_race(spark, small_exports):
    counts_df = loads.race_results_batch_counts(spark, small_exports, races=[1, 40])
    assert not counts_df.isEmpty()
    expected_sql = (
        f"SELECT * FROM ({quality_sql.ROWS_PER_LAST_BATCH}) WHERE race_id IN (1, 40)"
    )
    assert_matches_sql(counts_df, expected_sql, small_exports)


def test_top_two_lap_records_are_prefix_of_top_ten(spark, small_exports):
    top_ten_df = circuit_lap_records(spark, small_exports)
    assert rows(circuit_lap_records(spark, small_exports, 2)) == rows(
        top_ten_df.filter("place <= 2")
    )

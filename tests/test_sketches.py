"""Check sketch estimates against exact values."""

from math import ceil, floor

import pytest

from pitlake.analytics import sketches
from pitlake.sources.sql import CALENDAR, TIMED_LAPS
from pitlake.tables.versioned import VersionedTable


@pytest.fixture(params=["medium_exports", "awkward_exports", "empty_exports"])
def exports(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_update_without_rescanning_earlier_batches(spark, tmp_path):
    sketch_table = VersionedTable(spark, str(tmp_path))
    for day, start_id in ((21, 0), (28, 100_000)):
        laps_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "1 AS race_id",
            "id DIV 50 AS driver_id",
            "id AS lap",
            f"DATE '2021-03-{day}' file_date",
        )
        sketches.write_batch_sketches(sketch_table, laps_df)
    latest_row = max(
        sketches.estimate_cumulative_distinct(sketch_table.read()).collect()
    )
    assert latest_row[1:] == pytest.approx((200_000, 200_000, 300_000, 6_000), rel=0.02)


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimates = {race.race_id: race.est_rows for race in heavy_hitters}
    assert {race.total_rows for race in heavy_hitters} <= {total}
    assert set(estimates) >= {
        race for race, count in exact_counts.items() if count >= 0.01 * total
    }
    for race, estimate in estimates.items():
        assert exact_counts[race] >= 0.005 * total
        assert abs(estimate - exact_counts[race]) <= 0.005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    race_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 3 = 0 THEN -2 WHEN id % 150 = 1 THEN -3 END"
    laps_df = spark.range(150_000).selectExpr(f"coalesce({race_expr}, id) AS race_id")
    exact_counts = dict(laps_df.groupBy("race_id").count().collect())
    assert_heavy_hitters(
        sketches.find_heavy_hitter_races(laps_df).collect(), exact_counts
    )

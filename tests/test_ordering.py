"""Check sliced windows against native Spark windows on data with skew, many ties and nulls."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, first, last, rank, when

from pitlake.operators import ordering
from pitlake.operators.frames import from_records
from pitlake.operators.ordering import (
    WindowMeasure,
    descending,
    exact_median,
    median_by_counts,
    ordered_window,
    with_rank,
)
from tests.support import assert_rows, measured, rows

SLICE_ROWS = 100


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", SLICE_ROWS)


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(5)
    records = [
        (
            rng.choice([1, 1, 1, None, rng.randrange(2, 300)]),
            rng.choice([0, 0, None, rng.randrange(-50, 50)]),
            record_id,
        )
        for record_id in range(3000)
    ]
    return from_records(spark, records, "season int, points int, id bigint")


@pytest.mark.parametrize("group", [["season"], []], ids=["per_season", "overall"])
def test_ties_share_rank_and_nulls_rank_last(scores, group):
    window = Window.partitionBy(*group).orderBy(desc_nulls_last("points"))
    expected_df = scores.withColumn("rank", rank().over(window))
    assert rows(with_rank(scores, group, descending("points"))) == rows(expected_df)


def test_running_aggregates_carry_across_slices(scores):
    sparse_df = scores.withColumn("rare", when(col("points") > 45, col("points")))
    window = Window.partitionBy("season").orderBy("id")
    expected_df = sparse_df.select(
        "*",
        F.sum("id").over(window),
        first("id").over(window),
        last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        count("*").over(Window.partitionBy("season")),
    )
    actual_df = ordered_window(
        sparse_df,
        ["season"],
        ["id"],
        total=ordering.running_sum("id"),
        first=ordering.first_value("id"),
        previous=ordering.previous_value("rare"),
        size=ordering.group_size(),
    )
    assert rows(actual_df) == rows(expected_df)


@pytest.mark.parametrize("median", [exact_median, median_by_counts])
def test_medians_are_exact(scores, median):
    varied_df = scores.withColumn("points", col("points") + col("id"))
    expected_df = (
        varied_df.groupBy("season")
        .agg(F.median("points").alias("median"))
        .dropna(subset="median")
    )
    assert rows(median(varied_df, ["season"], "points", "median")) == rows(expected_df)


def test_median_by_counts_handles_ties_without_shuffling_duplicates(spark):
    times = {
        1: [7],
        2: [1, 4],
        3: [1] * 500 + [4] * 500,
        4: [1] * 500 + [4] * 501,
        5: [None],
    }
    records = [
        (race, time) for race, race_times in times.items() for time in race_times
    ]
    laps_df = from_records(spark, records, "race int, time int")
    with measured(spark) as metrics:
        medians_df = median_by_counts(laps_df, ["race"], "time", "median")
        assert_rows(medians_df, [(1, 7.0), (2, 2.5), (3, 2.5), (4, 4.0)])
    assert metrics["shuffled"] < 30


def test_window_partition_size_is_bounded_despite_skew_and_ties(scores):
    rows_in_window = WindowMeasure(
        within=ordering.group_size().within,
        summary=count("*"),
        across=lambda summary_col, window: col(summary_col),
        combine=lambda slice_value, carried_value: slice_value,
    )
    sizes_df = ordered_window(scores, ["season"], ["points"], size=rows_in_window)
    assert scores.filter("season = 1 AND points = 0").count() > 8 * SLICE_ROWS
    assert sizes_df.agg(F.max("size")).first()[0] < 3 * SLICE_ROWS

"""Driver career statistics, team changes and teammate comparisons.

``results`` must have one row per race entry and include ``race_year`` and ``round``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from pitlake.operators.ordering import ordered_window, previous_value, running_sum
from pitlake.operators.pairs import pairs_within
from pitlake.sources.exports import Exports


def compute_career_stats(results: DataFrame) -> DataFrame:
    """Compute each driver's career totals, team changes and longest scoring streak."""
    order_cols = ["race_year", "round", "race_id"]
    starts = results.select(
        "driver_id", *order_cols, "constructor_id", "position", "points"
    )
    # Gaps and islands: the running count of non-scoring races is constant within a scoring streak.
    starts_with_streaks = ordered_window(
        starts.withColumn("pointless", expr("IF(points > 0, 0, 1)")),
        ["driver_id"],
        order_cols,
        run=running_sum("pointless"),
        last_team=previous_value("constructor_id"),
    )
    streak_stats = starts_with_streaks.groupBy("driver_id", "run").agg(
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
        count("*").alias("entries"),
        expr("count_if(position = 1) AS wins"),
        expr("count_if(position BETWEEN 1 AND 3) AS podiums"),
        expr("coalesce(sum(points), 0) AS total_points"),
        expr("count_if(constructor_id != last_team) AS team_changes"),
        expr("count_if(pointless = 0) AS scoring"),
    )
    sum_cols = ["entries", "wins", "podiums", "total_points", "team_changes"]
    return streak_stats.groupBy("driver_id").agg(
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        *(F.sum(column).alias(column) for column in sum_cols),
        F.max("scoring").alias("longest_scoring_run"),
    )


def find_team_changes(results: DataFrame) -> DataFrame:
    """Find seasons in which a driver's primary team differs from that of their previous season."""
    driver_team_stats = (
        results.filter("constructor_id IS NOT NULL")
        .groupBy("driver_id", "race_year", "constructor_id")
        .agg(count("*").alias("starts"), expr("coalesce(sum(points), 0) AS points"))
    )
    driver_seasons = driver_team_stats.groupBy("driver_id", "race_year").agg(
        expr("min_by(constructor_id, struct(-starts, constructor_id)) AS team"),
        expr("sum(points) / sum(starts) AS points_per_race"),
    )
    driver_window = Window.partitionBy("driver_id").orderBy("race_year")
    return driver_seasons.select(
        "driver_id",
        "race_year",
        lag("race_year").over(driver_window).alias("previous_year"),
        lag("team").over(driver_window).alias("from_constructor_id"),
        col("team").alias("to_constructor_id"),
        lag("points_per_race").over(driver_window).alias("points_per_race_before"),
        col("points_per_race").alias("points_per_race_after"),
    ).filter("from_constructor_id != to_constructor_id")


def compare_teammates(results: DataFrame) -> DataFrame:
    """Aggregate shared races, head-to-head results and points by season, team and driver pair."""
    group_keys = ["race_year", "constructor_id", "race_id"]
    entries = results.select(*group_keys, "driver_id", "position_order", "points")
    return (
        pairs_within(
            entries.filter("constructor_id IS NOT NULL"), group_keys, "driver_id"
        )
        .groupBy(
            "race_year",
            "constructor_id",
            col("a.driver_id").alias("driver_a"),
            col("b.driver_id").alias("driver_b"),
        )
        .agg(
            count("*").alias("races"),
            expr("count_if(a.position_order < b.position_order) AS a_ahead"),
            expr("count_if(b.position_order < a.position_order) AS b_ahead"),
            expr("coalesce(sum(a.points), 0) AS a_points"),
            expr("coalesce(sum(b.points), 0) AS b_points"),
        )
    )


def driver_careers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one career summary per driver, including team changes and longest scoring streak.

    Races are ordered by season, round and id. A streak can span seasons and ends at a race
    without points. A race with a null team does not count as a team change.
    """
    return compute_career_stats(Exports(spark, sf_dir).season_results())


def driver_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return driver transfers between seasons, with points per race before and after each.

    A driver's primary team for a season is the one they started most races for, with ties broken
    by lowest id, so a one-off appearance does not count as a transfer.
    """
    return find_team_changes(Exports(spark, sf_dir).season_results())


def teammate_head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each teammate pair's head-to-head record per season, to compare drivers in equal cars.

    Only races in which both drove for that team are included. A tied or null finishing order
    counts for neither driver.
    """
    return compare_teammates(Exports(spark, sf_dir).season_results())

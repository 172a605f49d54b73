"""Pit stop analytics: stint pace, stop costs and pit crew rankings.

``laps``, ``stops`` and ``results`` must have one row per key, as returned by ``Exports``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    lead,
    percentile,
    regr_slope,
    when,
)

from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.operators.frames import repartition_by_key
from pitlake.operators.ordering import exact_median, with_rank
from pitlake.sources.exports import Exports, join_race_calendar, filter_positive_times
from pitlake.sources.feeds import ENTRY_KEY, LAP_KEY, STOP_KEY


def with_stints(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``stint`` and ``last_stop_lap`` columns. A lap with a pit stop is the last of its stint.

    Unions stops with laps and applies a single window to avoid a range join.
    """
    stop_laps = stops.filter("lap IS NOT NULL").select(*LAP_KEY).distinct()
    cumulative_window = Window.partitionBy(*ENTRY_KEY).orderBy("lap")
    return (
        laps.unionByName(
            stop_laps.withColumn("stop_lap", col("lap")), allowMissingColumns=True
        )
        .withColumn("stops_made", count("stop_lap").over(cumulative_window))
        .withColumn("last_stop_lap", F.max("stop_lap").over(cumulative_window))
        .filter("stop_lap IS NULL")
        .withColumn("stint", expr("int(stops_made) + IF(last_stop_lap = lap, 0, 1)"))
        .drop("stop_lap", "stops_made")
    )


def aggregate_stints(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each stint's lap range, lap count, mean lap time and lap time regression slope."""
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("lap")
    is_inner_lap = lag("stint").over(entry_window) == lead("stint").over(entry_window)
    return (
        with_stints(filter_positive_times(laps), stops)
        .withColumn("inner_lap", when(is_inner_lap, col("lap")))
        .groupBy(*ENTRY_KEY, "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            count("*").alias("laps"),
            avg("milliseconds").alias("avg_ms"),
            regr_slope("milliseconds", "inner_lap").alias("ms_per_lap"),
        )
    )


def compute_stop_costs(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute the time and positions lost for each stop with a timed in-lap and out-lap.

    Unions stops with laps and reads adjacent laps with window functions to avoid three joins.
    """
    stop_laps = stops.filter("lap IS NOT NULL").select(*STOP_KEY, "lap")
    laps_and_stops = repartition_by_key(
        filter_positive_times(laps).unionByName(stop_laps, allowMissingColumns=True),
        ENTRY_KEY,
    )
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("number")

    def get_lap_value(column: str, offset: int) -> Column:
        return F.max(column).over(entry_window.rangeBetween(offset, offset))

    unbounded_window = entry_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_ms = percentile("milliseconds", 0.5).over(unbounded_window)
    time_lost = (get_lap_value("milliseconds", 0) - median_ms) + (
        get_lap_value("milliseconds", 1) - median_ms
    )
    places_lost = get_lap_value("position", 1) - get_lap_value("position", -1)
    return (
        laps_and_stops.withColumn("number", col("lap").cast("bigint"))
        .select(
            *STOP_KEY,
            "lap",
            time_lost.alias("time_lost_ms"),
            places_lost.alias("places_lost"),
        )
        .filter("stop IS NOT NULL AND time_lost_ms IS NOT NULL")
    )


def rank_pit_crews(stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Rank teams per season by their median gap to the fastest stop of the same race."""
    durations = checkpoint(
        filter_positive_times(stops).select(*ENTRY_KEY, "milliseconds")
    ).frame
    fastest_stops = durations.groupBy("race_id").agg(
        F.min("milliseconds").alias("quickest_ms")
    )
    race_baselines = prepare_lookup(
        join_race_calendar(fastest_stops, races).select(
            "race_id", "race_year", "quickest_ms"
        )
    )
    entry_teams = results.filter("constructor_id IS NOT NULL").select(
        *ENTRY_KEY, "constructor_id"
    )

    team_keys = ["race_year", "constructor_id"]
    stop_deltas = (
        durations.join(entry_teams, ENTRY_KEY)
        .join(race_baselines, "race_id")
        .selectExpr(
            *team_keys, "milliseconds", "milliseconds - quickest_ms AS excess_ms"
        )
    )
    agg_exprs = count("*").alias("stops"), F.min("milliseconds").alias("best_ms")
    season_stats = exact_median(
        stop_deltas, team_keys, "excess_ms", "median_excess_ms", *agg_exprs
    )
    summary = season_stats.select(*team_keys, "stops", "best_ms", "median_excess_ms")
    return with_rank(summary, ["race_year"], ["median_excess_ms"])


def stint_pace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average pace and per-lap degradation of each driver's stints.

    Degradation indicates tyre wear. It is the least-squares slope of lap time, excluding the
    stint's first and last laps because they include pit time. It is null if fewer than two laps
    remain.
    """
    exports = Exports(spark, sf_dir)
    return aggregate_stints(exports.laps(), exports.stops())


def pit_stop_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total on-track cost of each pit stop, which exceeds its stationary time.

    Time lost is the in-lap plus the out-lap, minus twice the driver's median lap time in that race.
    Positions lost is the change in position over those two laps.
    """
    exports = Exports(spark, sf_dir)
    return compute_stop_costs(exports.laps(), exports.stops())


def pit_crew_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank teams within each season by pit stop speed.

    Pit lanes differ in length, so each stop is compared with the fastest stop of the same race.
    Ranking on the exact median of those gaps limits the effect of outliers such as long repairs.
    """
    exports = Exports(spark, sf_dir)
    return rank_pit_crews(exports.stops(), exports.results(), exports.races())

"""Lap-level race analytics. ``laps`` must have one row per race, driver and lap number.

Partitions by race and driver are bounded by the race distance, so a standard window is safe. The
number of drivers per race is unbounded, so cross-driver windows use ``pitlake.operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, median, row_number, when

from pitlake.functions.times import fastest_lap
from pitlake.operators.dedup import keep_first
from pitlake.operators.ordering import (
    first_value,
    median_by_counts,
    ordered_window,
    previous_value,
    rank,
)
from pitlake.sources.exports import Exports, join_race_calendar, filter_positive_times
from pitlake.sources.feeds import ENTRY_KEY, LAP_KEY

CAUTION_RATIO = 1.25


def rank_lap_records(laps: DataFrame, races: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` fastest drivers at each circuit, with each driver's best lap.

    Spark prunes each circuit to its top rows before the shuffle for the final window.
    """
    lap_time = col("milliseconds")
    laps_by_entry = filter_positive_times(laps).groupBy(*ENTRY_KEY)
    best_in_race = laps_by_entry.agg(
        F.min(lap_time).alias("milliseconds"), fastest_lap(lap_time).alias("lap")
    )
    order_cols = ["milliseconds", *LAP_KEY]
    personal_bests = keep_first(
        join_race_calendar(best_in_race, races),
        ["circuit_id", "driver_id"],
        *order_cols,
    )
    circuit_rank = row_number().over(
        Window.partitionBy("circuit_id").orderBy(*order_cols)
    )
    return (
        personal_bests.withColumn("place", circuit_rank)
        .filter(col("place") <= top_n)
        .select(
            "circuit_id",
            "place",
            "race_id",
            "race_year",
            "driver_id",
            "lap",
            "milliseconds",
        )
    )


def compute_race_trace(laps: DataFrame) -> DataFrame:
    """Compute elapsed time, running order, gap and interval for consecutive laps from lap 1."""
    cumulative_window = (
        Window.partitionBy(*ENTRY_KEY)
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    elapsed_times = (
        filter_positive_times(laps)
        .filter("lap >= 1")
        .select(
            *LAP_KEY,
            F.sum("milliseconds").over(cumulative_window).alias("elapsed_ms"),
            row_number().over(cumulative_window).alias("counted"),
        )
        .filter("counted = lap")
        .drop("counted")
    )
    ranked = ordered_window(
        elapsed_times,
        ["race_id", "lap"],
        ["elapsed_ms", "driver_id"],
        place=rank(),
        leader_ms=first_value("elapsed_ms"),
        ahead_ms=previous_value("elapsed_ms"),
    )
    return ranked.selectExpr(
        *elapsed_times.columns,
        "int(place) AS running_order",
        "elapsed_ms - leader_ms AS gap_ms",
        "elapsed_ms - ahead_ms AS interval_ms",
    )


def compute_position_changes(laps: DataFrame) -> DataFrame:
    """Compute laps led, best position and lap-to-lap positions gained and lost per race entry."""
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("lap")
    is_consecutive = lag("lap").over(entry_window) + 1 == col("lap")
    position_gain = lag("position").over(entry_window).cast("bigint") - col("position")
    return (
        laps.filter("position IS NOT NULL")
        .withColumn("gain", when(is_consecutive, position_gain))
        .groupBy(*ENTRY_KEY)
        .agg(
            expr("count_if(position = 1) AS laps_led"),
            F.min("position").alias("best_position"),
            expr("sum(greatest(gain, 0)) AS places_gained"),
            expr("sum(greatest(-gain, 0)) AS places_lost"),
        )
    )


def detect_caution_periods(laps: DataFrame, ratio: float = CAUTION_RATIO) -> DataFrame:
    """Find lap ranges where the median across drivers exceeds ``ratio`` times the race baseline."""
    lap_medians = median_by_counts(
        filter_positive_times(laps), ["race_id", "lap"], "milliseconds", "field_ms"
    )
    race_window = Window.partitionBy("race_id")
    slow_laps = lap_medians.withColumn(
        "normal_ms", median("field_ms").over(race_window)
    ).filter(col("field_ms") > ratio * col("normal_ms"))
    # Gaps and islands: lap number minus row number is constant across consecutive laps.
    period_id = col("lap").cast("bigint") - row_number().over(
        race_window.orderBy("lap")
    )
    return (
        slow_laps.withColumn("period", period_id)
        .groupBy("race_id", "period")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            expr("max(field_ms / normal_ms) AS peak_ratio"),
        )
        .drop("period")
    )


def circuit_lap_records(spark: SparkSession, sf_dir: str, top_n: int = 10) -> DataFrame:
    """Return the all-time ``top_n`` fastest drivers at each circuit, with their best laps.

    Lap times superseded by a later batch are excluded. Ties are broken by lowest race id, driver
    id and lap number, so ranks are unique.
    """
    exports = Exports(spark, sf_dir)
    return rank_lap_records(exports.laps(), exports.races(), top_n)


def gap_to_leader(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return elapsed time, gap to the leader and interval to the car ahead for each lap.

    Running order is based on cumulative lap times rather than reported positions. A driver's trace
    ends at their first missing or untimed lap, because later cumulative times would be wrong.
    """
    return compute_race_trace(Exports(spark, sf_dir).laps())


def position_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return laps led and positions gained and lost on track, per driver and race.

    Uses reported positions and compares only consecutive laps.
    """
    return compute_position_changes(Exports(spark, sf_dir).laps())


def caution_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return periods in which the whole field slowed down, such as behind a safety car.

    The feeds have no track flag data, so a caution is inferred when a lap's median time is more
    than 25% above the race baseline. Using medians limits the effect of one car's spin or stop.
    """
    return detect_caution_periods(Exports(spark, sf_dir).laps())

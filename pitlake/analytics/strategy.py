"""Race strategy analytics: outcomes by pit stop count, and undercut success."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, zeroifnull

from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.sources.exports import Exports, join_race_calendar
from pitlake.sources.feeds import ENTRY_KEY, LAP_KEY

# A rival who stays out longer than this is on a different strategy, not responding to the stop.
RESPONSE_LAPS = 3


def aggregate_strategy_outcomes(
    results: DataFrame, stops: DataFrame, races: DataFrame
) -> DataFrame:
    """Aggregate the results of classified grid starters by circuit and pit stop count."""
    races_with_stops = join_race_calendar(
        stops.select("race_id").distinct(), races
    ).select("race_id", "circuit_id")
    stop_stats = stops.groupBy(*ENTRY_KEY).agg(
        count("*").alias("stops"), F.min("lap").alias("first_lap")
    )
    return (
        results.filter("grid >= 1 AND position IS NOT NULL")
        .join(prepare_lookup(races_with_stops), "race_id")
        .join(stop_stats, ENTRY_KEY, "left")
        .groupBy("circuit_id", zeroifnull("stops").alias("stops"))
        .agg(
            count("*").alias("finishers"),
            expr("count_if(position BETWEEN 1 AND 3) AS podiums"),
            expr("avg(bigint(grid) - position) AS avg_places_gained"),
            avg("first_lap").alias("avg_first_stop_lap"),
        )
    )


def find_undercut_attempts(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Return stops the car ahead responded to within ``RESPONSE_LAPS``, with a ``worked`` flag.

    Every join key includes the lap and a driver or position, so a large field does not cause skew.
    """
    lap_positions = checkpoint(
        laps.filter("position IS NOT NULL").select(*LAP_KEY, "position")
    ).frame
    pit_laps = checkpoint(
        stops.filter("lap IS NOT NULL").select(*LAP_KEY).distinct()
    ).frame

    positions_before = lap_positions.withColumn("lap", col("lap").cast("bigint") + 1)
    rivals_ahead = positions_before.groupBy(
        "race_id", "lap", expr("position + 1L AS position")
    ).agg(F.min("driver_id").alias("rival_id"))
    candidates = pit_laps.join(positions_before, LAP_KEY).join(
        rivals_ahead, ["race_id", "lap", "position"]
    )

    rival_lap_key = ["race_id", "rival_id", "rival_lap"]
    response_lap = expr(f"explode(sequence(lap, lap + {RESPONSE_LAPS}L))")
    attempts = (
        candidates.withColumn("rival_lap", response_lap)
        .join(pit_laps.toDF(*rival_lap_key), rival_lap_key)
        .groupBy(*LAP_KEY, "rival_id")
        .agg(F.min("rival_lap").cast("int").alias("rival_lap"))
        .filter("rival_lap > lap")
    )

    positions_after = lap_positions.selectExpr(*ENTRY_KEY, "lap - 1L", "position")
    return (
        attempts.join(
            positions_after.toDF(*ENTRY_KEY, "rival_lap", "own"),
            [*ENTRY_KEY, "rival_lap"],
        )
        .join(positions_after.toDF(*rival_lap_key, "rivals"), rival_lap_key)
        .selectExpr(*LAP_KEY, "rival_id", "rival_lap", "own < rivals AS worked")
    )


def pit_strategies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return race outcomes by circuit and pit stop count.

    Only classified drivers are included, since a retirement cuts a strategy short. Races with no
    recorded stops are excluded so that missing data is not mistaken for a no-stop race.
    """
    exports = Exports(spark, sf_dir)
    return aggregate_strategy_outcomes(
        exports.results(), exports.stops(), exports.races()
    )


def undercut_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each undercut attempt (pitting first to pass the car ahead) and whether it succeeded.

    The rival is the driver one position ahead on the lap before the stop, with ties broken by
    lowest driver ID. Positions are compared at the end of the rival's out-lap.
    """
    exports = Exports(spark, sf_dir)
    return find_undercut_attempts(exports.laps(), exports.stops())

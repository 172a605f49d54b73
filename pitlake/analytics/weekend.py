"""Race weekend analytics: qualifying pace, grid outcomes and weekend summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pitlake.functions.times import lap_time_ms
from pitlake.operators.ordering import first_value, ordered_window, rank
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import ENTRY_KEY

_SESSIONS = ("q1", "q2", "q3")


def compute_qualifying_pace(qualifying: DataFrame) -> DataFrame:
    """Return each entry's best valid session time, gap to the fastest and rank within the race."""
    session_times = qualifying.withColumns(
        {session: lap_time_ms(session) for session in _SESSIONS}
    )
    best_times = session_times.selectExpr(
        *ENTRY_KEY,
        "least(q1, q2, q3) AS best_ms",
        "CASE best_ms WHEN q1 THEN 'q1' WHEN q2 THEN 'q2' ELSE 'q3' END AS best_session",
    ).filter("best_ms IS NOT NULL")
    ranked = ordered_window(
        best_times,
        ["race_id"],
        ["best_ms"],
        pole_ms=first_value("best_ms"),
        place=rank(),
    )
    return ranked.selectExpr(
        *best_times.columns, "best_ms - pole_ms AS gap_ms", "int(place) AS pace_rank"
    )


def aggregate_grid_outcomes(results: DataFrame) -> DataFrame:
    """Aggregate race results by circuit and grid position."""
    return (
        results.filter("grid >= 1")
        .groupBy("circuit_id", "grid")
        .agg(
            count("*").alias("starts"),
            expr("count_if(position = 1) AS wins"),
            expr("count_if(position BETWEEN 1 AND 3) AS podiums"),
            expr("count_if(position BETWEEN 1 AND 10) AS top_tens"),
            expr("count_if(position IS NULL) AS unclassified"),
            expr("avg(bigint(grid) - position) AS avg_places_gained"),
        )
    )


def summarise_weekends(
    qualifying: DataFrame, results: DataFrame, laps: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return one summary row per entry that appears in any of the four feeds.

    The feeds are unioned and aggregated once, because chained outer joins would reshuffle an
    increasingly wide row for each feed.
    """
    valid_ms_expr = "IF(milliseconds > 0, milliseconds, NULL)"
    combined = results.select(*ENTRY_KEY, "grid", "position", "points")
    for feed in (
        qualifying.selectExpr(*ENTRY_KEY, "position AS qualifying_position"),
        laps.selectExpr(*ENTRY_KEY, "lap", f"{valid_ms_expr} AS lap_ms"),
        stops.selectExpr(*ENTRY_KEY, "stop", f"{valid_ms_expr} AS stop_ms"),
    ):
        combined = combined.unionByName(feed, allowMissingColumns=True)
    per_entry_columns = ["qualifying_position", "grid", "position", "points"]
    return combined.groupBy(*ENTRY_KEY).agg(
        *(F.max(column).alias(column) for column in per_entry_columns),
        count("lap").alias("laps"),
        F.min("lap_ms").alias("best_lap_ms"),
        count("stop").alias("stops"),
        F.sum("stop_ms").alias("pit_ms"),
    )


def qualifying_gap_to_fastest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each driver's best qualifying time and gap to the race's fastest, in milliseconds.

    Only strings in the exact format m:ss.SSS are parsed; values such as 'DNS' are ignored. Drivers
    with no valid time are excluded.
    """
    return compute_qualifying_pace(Exports(spark, sf_dir).qualifying())


def grid_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return race outcomes by circuit and grid position, an indicator of overtaking difficulty.

    Pit-lane starts, which the feed encodes as grid position 0, are excluded.
    """
    return aggregate_grid_outcomes(Exports(spark, sf_dir).season_results())


def race_weekend_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise qualifying, results, laps and pit stops in one row per driver and race.

    The feeds cover different seasons and may disagree, so an entry in any feed gets a row.
    """
    exports = Exports(spark, sf_dir)
    return summarise_weekends(
        exports.qualifying(), exports.results(), exports.laps(), exports.stops()
    )

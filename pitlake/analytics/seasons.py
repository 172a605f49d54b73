"""In-season standings and multi-season driver and team rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    get,
    grouping_id,
    lead,
    lit,
    min_by,
)

from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.operators.dedup import latest_per_key, drop_null_keys
from pitlake.operators.ordering import (
    descending,
    first_value,
    ordered_window,
    rank,
    with_rank,
)
from pitlake.operators.snapshots import collect_batch_dates, date_array, diff_snapshots
from pitlake.plans.ingest import clean_results
from pitlake.plans.presentation import rescore_results
from pitlake.plans.star import StarSchema
from pitlake.sources.exports import Exports, join_race_calendar
from pitlake.sources.feeds import ENTRY_KEY


def rank_careers(scores: DataFrame) -> DataFrame:
    """Rank drivers by total ``calculated_points``, breaking ties by fewest races."""
    career_totals = scores.groupBy("driver_id").agg(
        count("*").alias("total_races"),
        F.sum("calculated_points").alias("total_points"),
        avg("calculated_points").alias("avg_points"),
    )
    return with_rank(career_totals, [], [-col("total_points"), "total_races"])


def rank_team_form(scores: DataFrame) -> DataFrame:
    """Sum ``calculated_points`` per team and season, and rank by the rolling three-year total."""
    season_totals = scores.groupBy("race_year", "constructor_id").agg(
        F.sum("calculated_points").alias("total_points")
    )
    three_year_window = (
        Window.partitionBy("constructor_id").orderBy("race_year").rangeBetween(-2, 0)
    )
    rolling_totals = season_totals.withColumn(
        "three_year_points", F.sum("total_points").over(three_year_window)
    )
    return with_rank(rolling_totals, ["race_year"], [-col("three_year_points")])


def compute_running_standings(results: DataFrame) -> DataFrame:
    """Compute running totals and ranks per round, from each driver's first round of the season."""
    per_round = results.groupBy("race_year", "round", "driver_id").agg(
        *_points_and_wins_aggs()
    )
    scores = checkpoint(per_round).frame
    season_rounds = scores.groupBy("race_year").agg(
        collect_set("round").alias("rounds")
    )

    season_window = Window.partitionBy("race_year", "driver_id").orderBy("round")
    running_totals = scores.withColumns(
        {
            "total_points": F.sum("total_points").over(season_window),
            "wins": F.sum("wins").over(season_window),
            "next_start": lead("round").over(season_window),
        }
    )
    # Forward-fill each driver's totals until their next start.
    standings = running_totals.join(
        prepare_lookup(season_rounds), "race_year"
    ).selectExpr(
        "race_year",
        "explode(filter(rounds, r -> r >= round AND coalesce(r < next_start, true))) AS round",
        "driver_id",
        "total_points",
        "wins",
    )
    ranked = ordered_window(
        standings,
        ["race_year", "round"],
        descending("total_points", "wins"),
        place=rank(),
        lead=first_value("total_points"),
    )
    return ranked.selectExpr(
        *standings.columns, "int(place) AS rank", "lead - total_points AS points_behind"
    )


def compute_standings_changes(raw_results: DataFrame, races: DataFrame) -> DataFrame:
    """Find the teams whose points or rank changed with each batch of raw results.

    Results are pre-aggregated by validity interval, so only the aggregates are exploded across
    batch dates.
    """
    batch_dates = collect_batch_dates(raw_results)
    team_keys = ["race_year", "constructor_id"]
    valid_until = lead("file_date").over(
        Window.partitionBy(*ENTRY_KEY).orderBy("file_date")
    )
    versions = clean_results(drop_null_keys(raw_results, ENTRY_KEY)).withColumn(
        "until", valid_until
    )
    interval_totals = (
        join_race_calendar(versions.filter("constructor_id IS NOT NULL"), races)
        .groupBy(*team_keys, col("file_date").alias("since"), "until")
        .agg(*_points_and_wins_aggs())
    )
    snapshots = (
        interval_totals.withColumn("file_date", explode(date_array(batch_dates)))
        .filter("file_date >= since AND coalesce(file_date < until, true)")
        .groupBy("file_date", *team_keys)
        .agg(F.sum("total_points").alias("points"), F.sum("wins").alias("wins"))
    )
    ranked = with_rank(
        snapshots, ["file_date", "race_year"], descending("points", "wins")
    )
    return diff_snapshots(ranked.drop("wins"), team_keys, batch_dates).selectExpr(
        "file_date",
        *team_keys,
        "before.points AS old_points",
        "after.points AS new_points",
        "before.rank AS old_rank",
        "after.rank AS new_rank",
    )


def rollup_results(results: DataFrame) -> DataFrame:
    """Roll up entries, races, points and wins over the season, team and driver hierarchy."""
    rollup_cols = ["race_year", "constructor_id", "driver_id"]
    level = get(lit(["driver", "team", "season", "all"]), bit_count(grouping_id()))
    return (
        results.rollup(*rollup_cols)
        .agg(
            level.alias("level"),
            count("*").alias("entries"),
            count_distinct("race_id").alias("races"),
            *_points_and_wins_aggs(),
        )
        .select("level", *rollup_cols, "entries", "races", "total_points", "wins")
    )


def compute_retirement_rates(results: DataFrame) -> DataFrame:
    """Compute starts, retirement count and rate, and top retirement status per season and team."""
    team_keys = ["race_year", "constructor_id"]
    status_counts = (
        results.filter("constructor_id IS NOT NULL AND NOT position_text <=> 'W'")
        .groupBy(*team_keys, "status_id")
        .agg(
            count("*").alias("starts"), expr("count_if(position_text = 'R') AS retired")
        )
    )
    status_sort_key = (
        "IF(retired > 0 AND status_id IS NOT NULL, struct(-retired, status_id), NULL)"
    )
    return status_counts.groupBy(*team_keys).agg(
        F.sum("starts").alias("starts"),
        F.sum("retired").alias("retirements"),
        (F.sum("retired") / F.sum("starts")).alias("retirement_rate"),
        min_by("status_id", expr(status_sort_key)).alias("main_status_id"),
    )


def _points_and_wins_aggs() -> list[Column]:
    return [
        expr("coalesce(sum(points), 0) AS total_points"),
        expr("count_if(position = 1) AS wins"),
    ]


def _get_latest_scores(exports: Exports) -> DataFrame:
    rescored_results = rescore_results(StarSchema.of_exports(exports))
    return latest_per_key(rescored_results.drop("team_name", "driver_name"), ENTRY_KEY)


def dominant_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank drivers across all seasons by rescored points.

    The official points system changed over time, so top-ten finishes are rescored from ten points
    down to one. Ties are broken by fewest races.
    """
    return rank_careers(_get_latest_scores(Exports(spark, sf_dir)))


def dominant_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank teams per season by their rolling total of rescored points over three calendar years.

    The window separates sustained performance from one good season. Missed years count as zero.
    """
    return rank_team_form(_get_latest_scores(Exports(spark, sf_dir)))


def standings_by_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the driver standings after each round, for charting championship progress.

    Races with the same year and round number count as one round. A driver who misses a round stays
    in the standings with their points carried forward.
    """
    return compute_running_standings(Exports(spark, sf_dir).season_results())


def standings_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the teams whose points or rank changed in each batch, with old and new values.

    Late-arriving results and corrections can change published seasons, so this identifies whom to
    notify. Old or new values are null when the team is absent from that snapshot.
    """
    exports = Exports(spark, sf_dir)
    return compute_standings_changes(exports.table("raw_results"), exports.races())


def points_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up entries, races, points and wins by season, team and driver for a drill-down report.

    ``level`` distinguishes subtotals from rows with an unknown team, as both have a null team id.
    """
    return rollup_results(Exports(spark, sf_dir).season_results())


def team_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's retirement rate and most common retirement reason per season.

    This separates poor reliability from poor pace, which points alone cannot. Withdrawn entries
    do not count as starts, and ties between reasons are broken by lowest status id.
    """
    return compute_retirement_rates(Exports(spark, sf_dir).season_results())

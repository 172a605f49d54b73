"""Title-clinching rounds, and Monte Carlo title probabilities for unfinished championships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    min_by,
    rank,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.operators.frames import get_shuffle_partitions
from pitlake.operators.ordering import with_rank
from pitlake.operators.pairs import tiled_join
from pitlake.scratch import tidy
from pitlake.sources.exports import Exports

POINTS_FOR_A_WIN = 25
# By Hoeffding's bound, an estimate's error exceeds 0.02 with probability below one in four million.
NUM_TRIALS = 20_000

_SEASON_KEY = ["championship_id", "race_year"]
_PROGRESS_COLUMNS = ["races_run", "races_left"]


def championship_calendar(races: DataFrame, championship_races: DataFrame) -> DataFrame:
    """Return the races that belong to a championship, with their season and round."""
    matched_races = races.join(
        championship_races.filter("championship_id IS NOT NULL"), "race_id"
    )
    return matched_races.select("race_id", *_SEASON_KEY, "round")


@tidy
def deciding_rounds(
    results: DataFrame, calendar: DataFrame, points_for_a_win: int
) -> DataFrame:
    """Return each season's lead at the title-clinching round, or at the latest round if undecided."""
    calendar = checkpoint(calendar)
    round_totals = checkpoint(
        _select_points_and_wins(results)
        .join(calendar.join_side, "race_id")
        .groupBy(*_SEASON_KEY, "driver_id", "round")
        .agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"))
    ).frame
    remaining_window = (
        Window.partitionBy(*_SEASON_KEY)
        .orderBy("round")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    rounds = (
        calendar.frame.groupBy(*_SEASON_KEY, "round")
        .agg(zeroifnull(F.sum(count("*")).over(remaining_window)).alias("races_left"))
        .join(
            round_totals.select(*_SEASON_KEY, "round").distinct(),
            [*_SEASON_KEY, "round"],
        )
        .withColumnRenamed("round", "after")
    )

    # A driver's running total is valid from one round they entered until the next one they entered.
    driver_window = Window.partitionBy(*_SEASON_KEY, "driver_id").orderBy("round")
    running_total = struct(
        *(
            F.sum(metric).over(driver_window).alias(metric)
            for metric in ("points", "wins")
        )
    )
    running_totals = round_totals.withColumns(
        {"tally": running_total, "until": lead("round").over(driver_window)}
    )
    standings_window = Window.partitionBy(*_SEASON_KEY, "after").orderBy(
        desc("tally"), "driver_id"
    )
    top_two = (
        running_totals.join(prepare_lookup(rounds), _SEASON_KEY)
        .filter("round <= after AND (until IS NULL OR after < until)")
        .withColumn("place", row_number().over(standings_window))
        .filter("place <= 2")
        .groupBy(*_SEASON_KEY, "after", "races_left")
        .agg(
            min_by("driver_id", "place").alias("leader"),
            F.max("tally").alias("first"),
            expr("max(IF(place = 2, tally, NULL)) AS second"),
        )
    )
    # A driver who has not raced yet also counts as a rival, with zero points and wins.
    round_states = top_two.selectExpr(
        *_SEASON_KEY,
        "after",
        "greatest(second, struct(0L AS points, 0L AS wins)) AS rival",
        f"""first > struct(rival.points + {points_for_a_win:d} * races_left AS points,
                           rival.wins + races_left AS wins) AS safe""",
        """struct(IF(safe, after, NULL) AS decided_round, IF(safe, leader, NULL) AS driver_id,
                  first.points AS total_points,
                  first.points - nvl(second.points, 0) AS points_ahead, races_left) AS state""",
    )
    season_state_expr = (
        "nvl(min_by(state, IF(safe, after, NULL)), max_by(state, after)) AS state"
    )
    return (
        round_states.groupBy(*_SEASON_KEY)
        .agg(expr(season_state_expr))
        .select(*_SEASON_KEY, "state.*")
    )


@tidy
def title_chances(
    results: DataFrame, calendar: DataFrame, trials: int = NUM_TRIALS
) -> DataFrame:
    """Estimate each driver's title probability in unfinished seasons, splitting ties equally.

    Remaining races are simulated by sampling the season's completed races with replacement.
    Identical driver histories and identical samples are deduplicated and evaluated only once.
    """
    calendar = checkpoint(calendar)
    scores = checkpoint(_select_points_and_wins(results)).frame
    races = calendar.frame.join(
        scores.selectExpr("race_id", "true AS run").distinct(), "race_id", "left"
    )
    unfinished_seasons = checkpoint(
        races.groupBy(*_SEASON_KEY)
        .agg(
            count("run").alias("races_run"), expr("count_if(run IS NULL) AS races_left")
        )
        .filter("races_run > 0 AND races_left > 0")
    )
    completed_races = races.filter("run").join(
        unfinished_seasons.join_side, _SEASON_KEY
    )
    indexed_races = prepare_lookup(
        with_rank(completed_races, _SEASON_KEY, ["race_id"], "race")
    )
    nonzero_result_expr = (
        "IF(points != 0 OR wins > 0, struct(race, points, wins), NULL)"
    )
    drivers = checkpoint(
        scores.join(indexed_races, "race_id")
        .groupBy(*_SEASON_KEY, *_PROGRESS_COLUMNS, "driver_id")
        .agg(
            F.sum("points").alias("total_points"),
            expr(f"sort_array(collect_list({nonzero_result_expr})) AS record"),
        )
    ).frame
    history_counts = checkpoint(
        drivers.groupBy(*_SEASON_KEY, *_PROGRESS_COLUMNS, "record").count()
    ).frame

    def build_total_expr(metric: str) -> str:
        occurrences_expr = "1 + size(draws) - size(array_remove(draws, past.race))"
        return f"aggregate(record, 0L, (total, past) -> total + past.{metric} * ({occurrences_expr}))"

    sample_window = Window.partitionBy(*_SEASON_KEY, "draws")
    order_by = (
        expr(build_total_expr("points")).desc(),
        expr(build_total_expr("wins")).desc(),
    )
    probabilities = (
        tiled_join(
            history_counts,
            _sample_past_races(unfinished_seasons.frame, trials),
            _PROGRESS_COLUMNS,
        )
        .withColumn("place", rank().over(sample_window.orderBy(*order_by)))
        .filter("place = 1")
        .withColumn("share", col("weight") / F.sum("count").over(sample_window))
        .groupBy(*_SEASON_KEY, "record")
        .agg(F.sum("share").alias("chance"))
    )
    return drivers.join(
        prepare_lookup(probabilities), [*_SEASON_KEY, "record"], "left"
    ).selectExpr(
        *_SEASON_KEY,
        "driver_id",
        "total_points",
        "races_left",
        "least(nvl(chance, 0), 1) AS title_chance",
    )


def _select_points_and_wins(results: DataFrame) -> DataFrame:
    return results.selectExpr(
        "race_id",
        "driver_id",
        "bigint(nvl(points, 0)) AS points",
        "bigint(position <=> 1) AS wins",
    )


def _sample_past_races(seasons: DataFrame, trials: int) -> DataFrame:
    """Return distinct race samples (``draws``) and their ``weight`` per (races_run, races_left)."""
    sample_expr = "transform(sequence(1, races_left), n -> int(1 + pmod(xxhash64(trial, n), races_run)))"
    return checkpoint(
        seasons.select(*_PROGRESS_COLUMNS)
        .distinct()
        .repartition(get_shuffle_partitions(seasons.sparkSession), *_PROGRESS_COLUMNS)
        .withColumn("trial", explode(sequence(lit(1), lit(trials))))
        .groupBy(*_PROGRESS_COLUMNS, expr(f"sort_array({sample_expr}) AS draws"))
        .agg((count("*") / trials).alias("weight"))
    ).frame


def _load_results_and_calendar(exports: Exports) -> tuple[DataFrame, DataFrame]:
    calendar = championship_calendar(
        exports.races(), exports.table("championship_races")
    )
    return exports.results(), calendar


def title_deciders(
    spark: SparkSession, sf_dir: str, points_for_a_win: int = POINTS_FOR_A_WIN
) -> DataFrame:
    """Return the round in which each championship was clinched, and the winning driver.

    A title is clinched once a rival who won every remaining race would still be behind, with wins
    breaking ties on points. Undecided titles have a null round and driver, and show the latest lead.
    """
    return deciding_rounds(
        *_load_results_and_calendar(Exports(spark, sf_dir)), points_for_a_win
    )


def title_odds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each driver's title probability in championships with races remaining.

    Drivers are ranked by points, then wins; any still tied share the title. Sampling is hash-based,
    so the output is deterministic for the same input tables.
    """
    return title_chances(*_load_results_and_calendar(Exports(spark, sf_dir)))

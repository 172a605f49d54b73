"""Elo ratings from head-to-head matchups (``duels``) between teammates, who drive the same car.

Individual matchups are never materialised. A driver's actual score is derived from their rank
within the team in each race, and the expected score from the team's distinct ratings, each
weighted by its driver count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.operators.frames import union_all
from pitlake.operators.ordering import group_size, ordered_window, rank
from pitlake.operators.pairs import tiled_join
from pitlake.scratch import tidy
from pitlake.sources.exports import Exports

START_RATING = 1500
K_FACTOR = 16
SCALE = 400

_RACE_TEAM_KEY = ["race_year", "race_id", "constructor_id"]
_RATINGS_SCHEMA = "race_year int, driver_id bigint, duels bigint, rating double"


@tidy
def elo_ratings(results: DataFrame) -> DataFrame:
    """Return each driver's ``duels`` count and final ``rating`` for each season with a matchup.

    All matchups in a season use start-of-season ratings, so each season is a single batch update.
    """
    spark = results.sparkSession
    entries = checkpoint(_actual_scores(results), seasons=collect_set("race_year"))
    season_ratings = []
    ratings = ratings_lookup = union_all(spark, [], "driver_id bigint, rating double")
    for year in sorted(entries.figures["seasons"]):
        season_entries = entries.frame.filter(col("race_year") == year)
        rated_entries = season_entries.join(ratings_lookup, "driver_id", "left").fillna(
            {"rating": START_RATING}
        )
        outcomes = rated_entries.join(
            prepare_lookup(_expected_scores(rated_entries)), [*_RACE_TEAM_KEY, "rating"]
        ).selectExpr("driver_id", "duels", "score - expected AS surplus")
        updated = checkpoint(_update_ratings(ratings, outcomes))
        ratings = updated.frame.drop("duels")
        ratings_lookup = updated.join_side.drop("duels")
        season_ratings.append(
            updated.frame.filter("duels > 0").withColumn("race_year", lit(year))
        )
    return union_all(spark, season_ratings, _RATINGS_SCHEMA)


def _actual_scores(results: DataFrame) -> DataFrame:
    """Compute each entry's matchup count and score from its forward and reverse rank in the team."""
    valid_results = results.filter(
        "constructor_id IS NOT NULL AND position_order IS NOT NULL"
    )
    entries = valid_results.select(*_RACE_TEAM_KEY, "driver_id", "position_order")
    ranked = ordered_window(
        entries,
        _RACE_TEAM_KEY,
        ["position_order"],
        from_front=rank(),
        crew=group_size(),
    )
    with_reverse_rank = ordered_window(
        ranked.filter("crew > 1"),
        _RACE_TEAM_KEY,
        [-col("from_front")],
        from_back=rank(),
    )
    score_expr = "(crew - 1 + from_back - from_front) / 2 AS score"
    return with_reverse_rank.selectExpr(
        *_RACE_TEAM_KEY, "driver_id", "crew - 1 AS duels", score_expr
    )


def _expected_scores(rated_entries: DataFrame) -> DataFrame:
    """Compute the ``expected`` score against all teammates per race, team and distinct rating."""
    rating_counts = checkpoint(
        rated_entries.groupBy(*_RACE_TEAM_KEY, "rating").count()
    ).frame
    total_score_expr = f"sum(b.count / (1 + pow(10, (b.rating - a.rating) / {SCALE})))"
    self_match_score = 0.5
    return (
        tiled_join(rating_counts, rating_counts, _RACE_TEAM_KEY)
        .groupBy(*_RACE_TEAM_KEY, "a.rating")
        .agg((expr(total_score_expr) - self_match_score).alias("expected"))
    )


def _update_ratings(ratings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply one season's outcomes and return each driver's new rating and matchup count."""
    rating_expr = (
        f"nvl(max(rating), {START_RATING}) + {K_FACTOR} * nvl(sum(surplus), 0)"
    )
    return (
        outcomes.unionByName(ratings, allowMissingColumns=True)
        .groupBy("driver_id")
        .agg(F.sum("duels").alias("duels"), expr(rating_expr).alias("rating"))
    )


def driver_elo_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each driver's Elo rating at the end of every season in which they raced a teammate.

    The driver who finishes ahead wins the matchup. Teammates have the same car, so the rating
    isolates driver performance. Ratings start at 1500 and carry over seasons without matchups.
    """
    return elo_ratings(Exports(spark, sf_dir).season_results())

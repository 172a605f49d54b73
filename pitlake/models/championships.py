"""Infer each race's championship from the entry lists, since the calendar does not record it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.operators.graph import connected_components
from pitlake.operators.ordering import ordered_window, previous_value
from pitlake.plans.standings import rank_competitors
from pitlake.sources.exports import Exports


def infer_championships(results: DataFrame) -> DataFrame:
    """Return the ``entrants`` count and per-season ``championship_id`` of each race with results.

    A race is linked to an earlier round's race if that was the previous race for more than half its
    entrants. Each connected component is a championship, identified by its lowest race id.
    """
    race_cols = ["race_id", "race_year", "round"]
    entries = results.select(
        "driver_id", *race_cols, struct("race_id", "round").alias("race")
    )
    with_previous = ordered_window(
        entries,
        ["race_year", "driver_id"],
        ["round", "race_id"],
        previous=previous_value("race"),
    )
    previous_race_id = when(
        col("previous.round") < col("round"), col("previous.race_id")
    )
    races = checkpoint(
        with_previous.groupBy(*race_cols, previous_race_id.alias("origin"))
        .count()
        .groupBy(*race_cols)
        .agg(
            F.sum("count").alias("entrants"),
            expr(
                "IF(2 * max(count) > sum(count), max_by(origin, count), NULL) AS follows"
            ),
        )
    ).frame
    components = connected_components(
        races.selectExpr("race_id AS node"),
        races.selectExpr("follows AS source", "race_id AS target"),
    )
    membership = components.selectExpr(
        "node AS race_id", "component AS championship_id"
    )
    return races.drop("follows").join(membership, "race_id")


def race_championships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the championship of every completed race, inferred from its entrants.

    Guest drivers are a minority of any field, so they do not link separate championships. An open
    race with no majority from a single previous race forms its own championship.
    """
    return infer_championships(Exports(spark, sf_dir).season_results())


def championship_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank drivers within each championship and season.

    The season standings compare drivers who never raced each other; here rank 1 is a real champion.
    """
    results = Exports(spark, sf_dir).season_results()
    columns = ["race_id", "race_year", "round", "driver_id", "position", "points"]
    entries = checkpoint(results.select(*columns)).frame
    membership = prepare_lookup(
        infer_championships(entries).select("race_id", "championship_id")
    )
    return rank_competitors(
        entries.join(membership, "race_id"),
        ["driver_id"],
        ["race_year", "championship_id"],
    )

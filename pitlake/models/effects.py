"""Estimate separate driver and team effects on race results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.linear import solve
from pitlake.sources.exports import Exports

PENALTY = 10
MAX_ERROR_POINTS = 0.005


def fit_effects(results: DataFrame) -> DataFrame:
    """Fit a ridge regression of points on one effect per driver and one per team.

    MLlib would hold one coefficient per driver in the memory of a single machine, so the normal
    equations are solved with DataFrames instead. The matrix is diagonally dominant by a margin of
    the penalty, so each effect's error is at most the maximum residual divided by the penalty.
    """
    valid_results = results.filter("points IS NOT NULL AND constructor_id IS NOT NULL")
    pair_totals = checkpoint(
        valid_results.groupBy("driver_id", "constructor_id").agg(
            count("*").alias("weight"), F.sum("points").alias("points")
        ),
        mean=expr("coalesce(sum(points) / sum(weight), 0)"),
    )
    driver = "named_struct('kind', 'driver', 'id', driver_id)"
    team = "named_struct('kind', 'team', 'id', constructor_id)"
    off_diagonal = pair_totals.frame.selectExpr(
        f"stack(2, {driver}, {team}, {team}, {driver}) AS (node, other)",
        "weight",
        "points",
    )
    equations = off_diagonal.groupBy("node").agg(
        expr(f"sum(weight) + {PENALTY} AS diagonal"),
        expr(f"sum(points) - sum(weight) * {pair_totals.figures['mean']}D AS b"),
    )
    effects = solve(equations, off_diagonal.drop("points"), MAX_ERROR_POINTS * PENALTY)
    return effects.selectExpr(
        "node.*", f"diagonal - {PENALTY} AS entries", "x AS effect"
    )


def driver_team_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate every driver and team as 100 plus their estimated effect on points per race.

    Drivers who change teams make the two effects identifiable. The ridge penalty shrinks ratings
    based on few races towards 100, which limits the influence of a single lucky win.
    """
    effects = fit_effects(Exports(spark, sf_dir).results())
    return effects.selectExpr("kind", "id", "entries", "100 + effect AS rating")

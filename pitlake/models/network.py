"""Graph analysis of drivers, based on teammate relationships and finishing order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.operators.graph import (
    connected_components,
    pagerank,
    relay,
    shortest_paths,
    vertex,
)
from pitlake.operators.ordering import ordered_window, previous_value
from pitlake.sources.exports import Exports

DAMPING = 0.85
PAGERANK_TOLERANCE = 0.009

# Grouping key for the drivers of one team in one race.
_RACE_TEAM_KEY = ["race_id", "constructor_id"]


def find_teammate_components(results: DataFrame) -> DataFrame:
    """Return the lowest id and size of each driver's connected component in the teammate graph.

    Linking each driver to the lowest id per race and team gives the same components as all pairs.
    """
    entries = checkpoint(results.selectExpr("driver_id AS node", *_RACE_TEAM_KEY)).frame
    min_nodes = entries.groupBy(*_RACE_TEAM_KEY).agg(F.min("node").alias("source"))
    edges = entries.join(prepare_lookup(min_nodes), _RACE_TEAM_KEY).selectExpr(
        "source", "node AS target"
    )
    components = connected_components(entries.select("node").distinct(), edges)
    return components.toDF("driver_id", "group_id", "group_size")


def distances_to_top_winner(results: DataFrame) -> DataFrame:
    """Return each driver's ``hops`` to the driver with the most wins, and the next driver on the path."""
    entries = checkpoint(results.select("driver_id", *_RACE_TEAM_KEY, "position")).frame
    drivers = entries.groupBy("driver_id").agg(expr("count_if(position = 1) AS wins"))
    top_winner = drivers.orderBy(desc("wins"), "driver_id").limit(1)

    # Link the usual two-driver team directly, and larger teams through an intermediate relay node.
    team_entries = entries.filter("constructor_id IS NOT NULL")
    teams = team_entries.groupBy(*_RACE_TEAM_KEY).agg(
        count("*").alias("size"), F.min("driver_id").alias("lead")
    )
    hub_node = when(col("size") == 2, vertex("lead")).otherwise(relay(*_RACE_TEAM_KEY))
    teammates = team_entries.join(
        prepare_lookup(teams.filter("size > 1")), _RACE_TEAM_KEY
    )
    edges = teammates.select(
        vertex("driver_id").alias("source"), hub_node.alias("target")
    )
    paths = shortest_paths(edges, top_winner.select(vertex("driver_id").alias("node")))
    distances = paths.toDF("driver_id", "hops", "via_driver_id")
    return drivers.select("driver_id").join(distances, "driver_id", "left")


def compute_driver_pagerank(results: DataFrame) -> DataFrame:
    """Compute driver PageRank over edges from each finisher to those who finished directly ahead."""
    position_key = ["race_id", "position"]
    finishes = checkpoint(
        results.filter("position IS NOT NULL").select("driver_id", *position_key)
    ).frame
    position_summary = struct(
        "position",
        count("*").alias("holders"),
        F.min("driver_id").alias("one"),
        F.max("driver_id").alias("other"),
    )
    positions = finishes.groupBy(*position_key).agg(position_summary.alias("own"))
    with_previous = ordered_window(
        positions, ["race_id"], ["position"], ahead=previous_value("own")
    )
    enriched_finishes = finishes.join(prepare_lookup(with_previous), position_key)

    # Route edges through a relay node when more than two drivers share the target position.
    is_direct = col("holders") <= 2
    direct_targets = array_distinct(array(vertex("one"), vertex("other")))
    sources = enriched_finishes.filter("ahead IS NOT NULL").select(
        "driver_id", "race_id", "ahead.*"
    )
    driver_edges = sources.select(
        vertex("driver_id").alias("source"),
        explode(
            when(is_direct, direct_targets).otherwise(array(relay(*position_key)))
        ).alias("target"),
        when(is_direct, 1).otherwise(col("holders")).alias("votes"),
    )
    relay_targets = enriched_finishes.filter("own.holders > 2")
    edges = driver_edges.union(
        relay_targets.select(relay(*position_key), vertex("driver_id"), lit(1))
    )
    driver_nodes = finishes.select(vertex("driver_id").alias("node"))
    nodes = driver_nodes.union(relay_targets.select(relay(*position_key))).distinct()
    return pagerank(nodes, edges, DAMPING, PAGERANK_TOLERANCE).toDF(
        "driver_id", "score"
    )


def teammate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connected components of the teammate graph, each labelled with its lowest driver id.

    Only teammates have the same car, so drivers can be compared fairly within a component but not
    across components. A driver who never had a teammate forms a single-node component.
    """
    return find_teammate_components(Exports(spark, sf_dir).results())


def teammate_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each driver's shortest path in the teammate graph to the driver with the most wins.

    Shorter paths make comparisons with that driver more reliable. The lowest id breaks ties for both
    the top winner and the next driver on the path. Both path columns are null if there is no path.
    """
    return distances_to_top_winner(Exports(spark, sf_dir).results())


def driver_prestige(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score drivers across all championships, giving more weight to beating strong drivers.

    In each race, a classified driver gets one edge to every driver in the nearest better position.
    The resulting PageRank scores average 1 and are within one percent of the exact solution.
    """
    return compute_driver_pagerank(Exports(spark, sf_dir).results())

"""Connected components, shortest paths and PageRank as loops of joins.

A step joins the nodes' state to their edges and aggregates by target. Several steps make a pass,
which shuffles the edges once and ends in a checkpoint; only its row count or a few aggregates
return to Python. The loops run until the answer is complete; none has a limit on its steps.

Where every member of one group links to every member of another, the links go through a *relay*:
an extra node that passes on whatever it gets. A group then costs its size, not its size squared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from pitlake.operators.checkpoints import Checkpoint, checkpoint, prepare_lookup
from pitlake.scratch import tidy

STEPS_PER_PASS = 9
_HOPS_PER_CONTRACTION = 5


def vertex(id_column: str) -> Column:
    """The node of a driver or other thing with an id."""
    return expr(f"named_struct('id', bigint({id_column}), 'part', 0L, 'relay', false)")


def relay(id_column: str, part_column: str) -> Column:
    """The relay node of the group that two integer columns name."""
    return expr(
        f"named_struct('id', bigint({id_column}), 'part', bigint({part_column}), 'relay', true)"
    )


@tidy
def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each ``node`` with its ``component``, named after its lowest node, and that one's ``size``.

    ``links`` holds undirected ``(source, target)``. In every pass each node merges into the nearby
    node that comes first in a fresh hash order, which shrinks the graph by a constant factor
    whatever its shape (Boegeholz et al., "In-database connected component analysis", ICDE 2020).
    """

    def both_ways(pairs: DataFrame) -> Checkpoint:
        return checkpoint(_to_bidirectional_edges(pairs).distinct())

    merges = [nodes.selectExpr("node", "node AS label")]
    edges = both_ways(links)
    while edges.rows:
        merged = checkpoint(_label_by_min_hash_neighbor(edges, seed=len(merges)))
        merges.append(merged.frame)
        contracted = both_ways(
            edges.frame.join(merged.join_side.toDF("source", "new_source"), "source")
            .join(merged.join_side.toDF("target", "new_target"), "target")
            .selectExpr("new_source AS source", "new_target AS target")
        )
        edges.discard()
        edges = contracted

    def relabel(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("label", "final"), "label", "left")
        return joined.selectExpr("node", "coalesce(final, label) AS label")

    # From the last pass backwards, so that the large early tables are joined only once.
    labels = checkpoint(reduce(relabel, reversed(merges))).frame
    groups = labels.groupBy("label").agg(F.min("node"), count("*"))
    return labels.join(
        prepare_lookup(groups.toDF("label", "component", "size")), "label"
    ).drop("label")


@tidy
def shortest_paths(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Each vertex ``id`` that the origins reach, its ``hops``, and the id it is reached ``via``.

    ``links`` holds undirected ``(source, target)`` and ``origins`` holds ``node``. Passing a relay
    costs no hop. Of several equally short ways, the one through the lowest id is given.
    """
    links = _to_bidirectional_edges(links)
    loops = (
        origins.select("node").union(links.select("target")).selectExpr("node", "node")
    )
    edges = checkpoint(links.union(loops).distinct())
    offer = """IF(source = target OR source.relay, route,
                  named_struct('hops', route.hops + 1, 'via', source.id))"""

    def step(routes: DataFrame) -> DataFrame:
        """Nodes whose route has just improved offer it on; a loop keeps every node's own."""
        return (
            _join_source_state(edges, routes)
            .filter("improved OR source = target")
            .groupBy(col("target").alias("node"))
            .agg(
                expr(f"min({offer}) AS best"),
                expr("min(route) FILTER (WHERE source = target) AS known"),
            )
            .selectExpr("node", "best AS route", "NOT best <=> known AS improved")
        )

    start = "named_struct('hops', 0, 'via', bigint(NULL)) AS route"
    state = checkpoint(origins.selectExpr("node", start, "true AS improved"))
    while True:
        routes = state.frame
        for _ in range(STEPS_PER_PASS):
            routes = step(routes)
        earlier = state
        state = checkpoint(routes, improved=count_if("improved"))
        earlier.discard()
        if not state.figures["improved"]:
            return state.frame.filter("NOT node.relay").select("node.id", "route.*")


@tidy
def pagerank(
    nodes: DataFrame, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Each vertex ``id`` with its PageRank ``score``, averaging 1, within a relative ``tolerance``.

    ``nodes`` lists every ``node`` once, relays included, and ``links`` holds ``(source, target,
    votes)``. A vertex that casts no vote shares its score with everyone; that only scales the
    solution, so it is left out of the iteration and restored at the end.

    Any scores are exact for whatever base score each vertex would need to balance them. Once those
    bases agree within the tolerance, so do all scores with the true ones.
    """
    base = 1 - damping
    edges = _build_transition_weights(nodes, links, damping)

    def step(scores: DataFrame, relays_only: bool) -> DataFrame:
        renewed = "previous" if relays_only else f"{base}D + received"
        return (
            _join_source_state(edges, scores)
            .groupBy(col("target").alias("node"))
            .agg(
                expr("sum(score * share) AS received"),
                expr("max(score) FILTER (WHERE source = target) AS previous"),
            )
            .selectExpr(
                "node", "previous", f"IF(node.relay, received, {renewed}) AS score"
            )
        )

    needed = f"IF(node.relay, NULL, previous - score + {base}D)"
    settled = expr(f"coalesce(max({needed}) <= min({needed}) * {1 + tolerance}D, true)")
    mean = expr("avg(IF(node.relay, NULL, previous))")
    state = checkpoint(nodes.selectExpr("node", "1D AS score"))
    while True:
        scores = state.frame
        for _ in range(STEPS_PER_PASS):
            scores = step(scores, relays_only=False)
        # Relays lag one step behind, and must catch up for the last step to be an exact test.
        scores = step(step(scores, relays_only=True), relays_only=False)
        earlier = state
        state = checkpoint(scores, settled=settled, mean=mean)
        earlier.discard()
        if state.figures["settled"]:
            score = col("previous") / state.figures["mean"]
            return state.frame.filter("NOT node.relay").select(
                "node.id", score.alias("score")
            )


def _to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Each link between two different nodes, once in either direction."""
    both = "array(struct(source, target), struct(target AS source, source AS target))"
    return links.filter("source != target").selectExpr(f"inline({both})")


def _join_source_state(edges: Checkpoint, state: DataFrame) -> DataFrame:
    """Each edge with the state of its source."""
    sources = state.withColumnRenamed("node", "source")
    if edges.is_small:
        return sources.join(edges.join_side, "source")
    # Only after a shuffle of both sides can adaptive execution split a source with many edges.
    # Hashing the state, which has one row per node, saves sorting the edges at every step.
    return edges.frame.join(sources.hint("rebalance").hint("shuffle_hash"), "source")


def _label_by_min_hash_neighbor(edges: Checkpoint, seed: int) -> DataFrame:
    """Each ``node`` with the ``label`` of the node within a few hops whose hash is lowest."""
    first = expr(f"min_by(label, xxhash64(label, {seed})) AS label")
    around = edges.frame.selectExpr(
        "target AS node", "explode(array(source, target)) AS label"
    )
    labels = around.groupBy("node").agg(first)
    for _ in range(_HOPS_PER_CONTRACTION - 1):
        labels = (
            _join_source_state(edges, labels)
            .groupBy(col("target").alias("node"))
            .agg(first)
        )
    return labels


def _build_transition_weights(
    nodes: DataFrame, links: DataFrame, damping: float
) -> Checkpoint:
    """The ``share`` of its source's score that each edge carries, and an empty loop per node."""
    votes = checkpoint(
        links.groupBy("source", "target").agg(F.sum("votes").alias("votes"))
    ).frame
    cast = prepare_lookup(votes.groupBy("source").agg(F.sum("votes").alias("total")))
    share = f"IF(source.relay, 1, {damping}D) * votes / total AS share"
    shares = votes.join(cast, "source").selectExpr("source", "target", share)
    return checkpoint(shares.union(nodes.selectExpr("node", "node", "0D")))

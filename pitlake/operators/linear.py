"""Distributed solver for large sparse linear systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitlake.operators.checkpoints import Checkpoint, checkpoint


def solve(
    unknowns: DataFrame, off_diagonal: DataFrame, max_residual: float
) -> DataFrame:
    """Solve ``A x = b`` for a symmetric positive definite ``A`` and return ``x`` for each unknown.

    ``unknowns`` holds ``(node, diagonal, b)``. ``off_diagonal`` holds the remaining entries of
    ``A`` as ``(node, other, weight)``, covering both triangles. Uses Jacobi-preconditioned
    conjugate gradients, arranged so that each iteration needs one join and computes both inner
    products together (Chronopoulos and Gear, 1989). Stops when no absolute residual exceeds
    ``max_residual``.
    """
    zeros = [
        f"0D AS {vector}" for vector in ("x", "image", "direction", "direction_image")
    ]
    state = checkpoint(
        unknowns.selectExpr("node", "diagonal", "double(b) AS residual", *zeros)
    )
    alpha = beta = previous_norm = 0.0
    while True:
        state = _conjugate_gradient_step(state, off_diagonal, alpha, beta)
        if state.figures["worst"] <= max_residual:
            return state.frame.select("node", "diagonal", "x")
        norm = state.figures["norm"]
        curvature = state.figures["curvature"]
        if previous_norm:
            beta = norm / previous_norm
            curvature -= beta * norm / alpha
        alpha, previous_norm = norm / curvature, norm


def _conjugate_gradient_step(
    state: Checkpoint, off_diagonal: DataFrame, alpha: float, beta: float
) -> Checkpoint:
    """Run one iteration, then recompute ``image`` as ``A`` times the preconditioned residual.

    ``alpha`` is the step size and ``beta`` is the weight of the previous search direction.
    """
    direction = f"(residual / diagonal + {beta}D * direction)"
    direction_image = f"(image + {beta}D * direction_image)"
    residual = f"(residual - {alpha}D * {direction_image})"
    updated = state.frame.selectExpr(
        "node",
        "diagonal",
        f"x + {alpha}D * {direction} AS x",
        f"{residual} AS residual",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )
    preconditioned = state.join_side.selectExpr(
        "node AS other", f"{residual} / diagonal AS scaled"
    )
    terms = off_diagonal.join(preconditioned, "other").selectExpr(
        "node", "weight * scaled AS term"
    )
    state_aggs = [expr(f"max({name}) AS {name}") for name in updated.columns[1:]]
    image = expr("max(residual) + coalesce(sum(term), 0) AS image")
    next_state = checkpoint(
        updated.unionByName(terms, allowMissingColumns=True)
        .groupBy("node")
        .agg(*state_aggs, image),
        norm=expr("sum(residual * residual / diagonal)"),
        curvature=expr("sum(image * residual / diagonal)"),
        worst=expr("coalesce(max(abs(residual)), 0)"),
    )
    state.discard()
    return next_state

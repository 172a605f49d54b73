"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993).

Over all 64 bits, most fingerprints are roughly equidistant from any vantage point. A query would
take both branches at a third of the nodes, and its cost would grow with the root of the tree size.
Each node therefore measures distance within a single bit field. Triangle-inequality lower bounds
add up across fields, so the search distance limits how many split boundaries a query can cross, and
the number of leaves visited is polynomial in the tree depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BITS = 64
# An odd width ensures that some radius splits uniformly distributed points in half.
_FIELD_BITS = 5
_FIELDS = [
    np.uint64(2**_FIELD_BITS - 1) << np.uint64(low)
    for low in range(0, BITS, _FIELD_BITS)
]
_VANTAGE_CANDIDATES = 4
_QUERIES_PER_COMPARISON = 4096


class _SplitNode(NamedTuple):
    """An internal node: points within ``radius`` of ``vantage`` in one bit field are inside."""

    field: int
    vantage: np.uint64
    radius: int

    def beyond(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance minus the radius, in bits; zero or less means inside."""
        distances = np.bitwise_count((points ^ self.vantage) & _FIELDS[self.field])
        return distances.view(np.int8) - self.radius


class VantageTree:
    """Partition distinct fingerprints into numbered leaves of at most ``leaf_size`` points.

    Points inside an internal node's radius go to its first child, and the others to the second.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: dict[int, np.ndarray] = {}
        self._splits: dict[int, tuple[_SplitNode, int]] = {}
        self._points = points
        rng = np.random.default_rng(0)
        stack = [(0, np.arange(len(points)), -1)]
        while stack:
            node, point_idx, last_field = stack.pop()
            if len(point_idx) <= leaf_size:
                self.leaves[node] = point_idx
                continue
            split = _best_split(points[point_idx], last_field, rng)
            inside = split.beyond(points[point_idx]) <= 0
            child = 2 * len(self._splits) + 1
            self._splits[node] = (split, child)
            stack.append((child, point_idx[inside], split.field))
            stack.append((child + 1, point_idx[~inside], split.field))

    def reach(
        self, queries: np.ndarray, distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of queries that may match in it within ``distance``.

        By the triangle inequality, a query's gap to the other side of a split is a lower bound on
        its distance to all points there, within the node's field. The traversal sums the first
        positive gap in each field and prunes branches whose lower bound exceeds ``distance``.
        """
        zeros = np.zeros(len(queries), np.int8)
        stack = [(0, np.arange(len(queries)), zeros, zeros.astype(np.uint32))]
        while stack:
            node, query_idx, lower_bound, used_fields = stack.pop()
            if not len(query_idx):
                continue
            if node in self.leaves:
                yield node, query_idx
                continue
            split, child = self._splits[node]
            excess = split.beyond(queries[query_idx])
            field_bit = np.uint32(1 << split.field)
            field_unused = (used_fields & field_bit) == 0
            for branch, gap in ((child, excess), (child + 1, 1 - excess)):
                add_gap = field_unused & (gap > 0)
                new_bound = lower_bound + gap * add_gap
                keep = np.flatnonzero(np.maximum(new_bound, gap) <= distance)
                stack.append(
                    (
                        branch,
                        query_idx[keep],
                        new_bound[keep],
                        (used_fields | field_bit * add_gap)[keep],
                    )
                )

    def neighbours(
        self, queries: np.ndarray, distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and point indices for all pairs within ``distance``."""
        for leaf, query_idx in self.reach(queries, distance):
            point_idx = self.leaves[leaf]
            for start in range(0, len(query_idx), _QUERIES_PER_COMPARISON):
                batch_idx = query_idx[start : start + _QUERIES_PER_COMPARISON]
                distances = np.bitwise_count(
                    queries[batch_idx, None] ^ self._points[point_idx]
                )
                rows, cols = np.divmod(
                    np.flatnonzero(distances <= distance), len(point_idx)
                )
                yield batch_idx[rows], point_idx[cols]


def _best_split(
    points: np.ndarray, last_field: int, rng: np.random.Generator
) -> _SplitNode:
    """Return the most balanced of a few sampled splits in the next field where points differ."""
    differing_bits = np.bitwise_or.reduce(points ^ points[0])
    field_order = (
        (last_field + 1 + step) % len(_FIELDS) for step in range(len(_FIELDS))
    )
    field = next(field for field in field_order if differing_bits & _FIELDS[field])
    candidates = points[rng.integers(len(points), size=_VANTAGE_CANDIDATES)]
    distances = np.bitwise_count((candidates[:, None] ^ points) & _FIELDS[field])
    n_inside = np.cumsum(
        [np.bincount(row, minlength=_FIELD_BITS + 1) for row in distances], axis=1
    )
    best, radius = np.unravel_index(
        np.abs(2 * n_inside - len(points)).argmin(), n_inside.shape
    )
    return _SplitNode(field, candidates[best], int(radius))

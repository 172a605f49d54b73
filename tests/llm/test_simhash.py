"""Test SimHash fingerprints, vantage-point search and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pitlake.llm.queries import simhash_components
from pitlake.llm.simhash import (
    drop_near_duplicates,
    find_connected_components,
    near_duplicate_groups,
)
from pitlake.llm.vantage_tree import VantageTree
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.frames import from_records
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower_bytes, stored
from tests.support import assert_rows


def simhash(text):
    words = ascii_lower_bytes(text).split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(points, distance=2):
    """Map each distinct point to the set of points in its connected component."""
    groups = {point: {point} for point in points}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= distance and right not in groups[
            left
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_rows(records):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in records]
    groups = connected_components(point for _, point in fingerprints)
    for doc_id, point in fingerprints:
        ids = [
            other_id
            for other_id, other_point in fingerprints
            if other_point in groups[point] and other_id is not None
        ]
        yield doc_id, point, min(ids, default=None)


def clustered_points():
    """Generate random points, a dense cluster, and a chain where only adjacent points are close."""
    rng = random.Random(5)
    points = [rng.getrandbits(64) for _ in range(300)]
    points += [
        points[0] ^ sum(1 << bit for bit in rng.sample(range(24), 3))
        for _ in range(300)
    ]
    for _ in range(100):
        points.append(points[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_tree_search_matches_brute_force_and_prunes_leaves(distance):
    points = clustered_points()
    tree = VantageTree(points, leaf_size=4)
    actual_pairs = np.concatenate(list(tree.neighbours(points, distance)), axis=1).T
    expected_pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= distance)
    assert sorted(actual_pairs.tolist()) == expected_pairs.tolist()
    visits = sum(
        len(query_indices) for _, query_indices in tree.reach(points, distance)
    )
    assert visits < 0.5 * len(points) * len(tree.leaves)


@pytest.mark.parametrize("distance", [1, 2, 3, 64])
@pytest.mark.parametrize("bits", [range(9), range(55, 64), range(0, 64, 7)], ids=str)
def test_deep_tree_finds_all_pairs_when_few_bits_differ(bits, distance):
    rng = random.Random(distance)
    samples = [sum(rng.getrandbits(1) << bit for bit in bits) for _ in range(300)]
    points = np.unique(np.array(samples, np.uint64))
    tree = VantageTree(points, leaf_size=1)
    actual_pairs = np.concatenate(list(tree.neighbours(points, distance)), axis=1).T
    expected_pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= distance)
    assert sorted(actual_pairs.tolist()) == expected_pairs.tolist()


def test_leaf_visits_per_query_are_bounded_by_depth_squared():
    points = np.random.default_rng(0).integers(2**64, size=2**17, dtype=np.uint64)
    tree = VantageTree(points, leaf_size=8)
    visits = sum(
        len(query_indices) for _, query_indices in tree.reach(points[:200], distance=2)
    )
    assert visits / 200 < np.log2(len(tree.leaves)) ** 2 / 3


def test_connected_components_span_shard_boundaries(spark):
    points = clustered_points().view(np.int64).tolist()
    fingerprints = checkpoint(
        from_records(spark, [(point,) for point in points], "fingerprint bigint")
    )
    groups = connected_components(points)
    expected = [
        (point, min(group)) for point, group in groups.items() if len(group) > 1
    ]
    assert_rows(
        find_connected_components(fingerprints, max_distance=2, shard_size=10), expected
    )


def test_sample_document_fingerprints_and_components_match_brute_force(
    spark, small_exports
):
    expected = expected_rows(stored(small_exports, "documents", "doc_id", "text"))
    assert_rows(
        simhash_components(spark, small_exports),
        [(doc_id, f"{point:016x}", component) for doc_id, point, component in expected],
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(odd_documents):
    expected = [
        (doc_id, component) for doc_id, _, component in expected_rows(EDGE_CASE_ROWS)
    ]
    assert_rows(
        near_duplicate_groups(odd_documents).select("doc_id", "component_id"), expected
    )

    deduplicated_df = drop_near_duplicates(odd_documents)
    groups = connected_components(simhash(text) for _, text in EDGE_CASE_ROWS)
    assert deduplicated_df.columns == odd_documents.columns
    retained_components = [
        min(groups[simhash(row.text)]) for row in deduplicated_df.collect()
    ]
    assert sorted(retained_components) == sorted(set(map(min, groups.values())))

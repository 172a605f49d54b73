"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. A tree built on a
bounded sample partitions them into *shards*. Each fingerprint is indexed in one primary shard and
replicated as a probe (a ``visitor`` row) to the higher-numbered shards within its search radius.
Each task builds a tree over a shard's indexed fingerprints and streams the probes through it. The
sample affects only partitioning, not recall: every match is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from pitlake.llm.arrays import group_indices_by_key, release_memory
from pitlake.llm.corpus import (
    DOCUMENT_KEY,
    select_kept_documents,
    text_hash,
    select_texts,
)
from pitlake.llm.vantage_tree import BITS, VantageTree
from pitlake.operators.checkpoints import Checkpoint, checkpoint, prepare_lookup
from pitlake.operators.frames import get_shuffle_partitions
from pitlake.operators.graph import connected_components
from pitlake.scratch import tidy

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

SHARD_SIZE = 500_000
# MAX_SHARDS caps the size of the sample and of the routing tree sent to every task.
MIN_SHARDS, MAX_SHARDS = 16, 131_072
SAMPLES_PER_SHARD = 32
_LEAF_SIZE = 128
_SHINGLE_BATCH_SIZE = 65_536


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text column as a bigint.

    A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    Text shorter than ``shingle_words`` is a single shingle; text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(batch: pa.Array) -> pa.Array:
        release_memory()
        values = (_simhash(text.as_py(), shingle_words) for text in batch)
        return pa.array(np.fromiter(values, np.int64, len(batch)))

    return simhash(text.cast("binary"))


@tidy
def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Transitively group documents with fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the
    group's smallest id) and ``kept`` (true for that document's rows). Null and empty texts have
    fingerprint 0 and are matched normally. Duplicate rows get identical results. Null ids sort
    last. Empty input returns no rows.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed = checkpoint(
        select_texts(documents, text_hash()).select(*DOCUMENT_KEY, fingerprint_col)
    ).frame
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    distinct = checkpoint(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = find_connected_components(distinct, max_distance, shard_size)
    members = checkpoint(distinct.frame.join(components, "fingerprint")).frame
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("leader"))
    matched = members.join(prepare_lookup(canonical_docs), "component").select(
        "fingerprint", "leader"
    )
    canonical_lookup = distinct.frame.join(matched, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return hashed.join(prepare_lookup(canonical_lookup), "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("leader")).alias("kept"),
    )


@tidy
def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one canonical row per ``near_duplicate_groups`` group, preserving all columns."""
    return select_kept_documents(documents, near_duplicate_groups(documents, **options))


def find_connected_components(
    distinct: Checkpoint, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the ``component`` id of each distinct ``fingerprint`` that has a neighbour."""
    points = distinct.frame.select("fingerprint")
    n_shards = min(MAX_SHARDS, max(MIN_SHARDS, -(-distinct.rows // shard_size)))
    fraction = min(1.0, n_shards * SAMPLES_PER_SHARD / max(1, distinct.rows))
    sample = _to_uint64(
        points.sample(fraction=fraction, seed=0).toArrow()["fingerprint"]
    )
    routing_tree = VantageTree(np.sort(sample), SAMPLES_PER_SHARD)

    routed = points.mapInArrow(
        partial(_route_to_shards, atlas=routing_tree, distance=max_distance),
        "shard bigint, visitor boolean, fingerprint bigint",
    )
    edges = checkpoint(
        routed.repartition(
            max(n_shards, get_shuffle_partitions(points.sparkSession)), "shard"
        )
        .sortWithinPartitions("shard", "visitor")
        .mapInArrow(
            partial(_search_shards, distance=max_distance),
            "source bigint, target bigint",
        )
    )
    nodes = edges.frame.selectExpr("explode(array(source, target)) AS node").distinct()
    components = connected_components(nodes, edges.frame)
    edges.discard()
    return components.selectExpr("node AS fingerprint", "component")


def _simhash(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _route_to_shards(
    batches: Iterable[pa.RecordBatch], atlas: VantageTree, distance: int
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its primary shard and any later shard that may hold a neighbour."""
    for batch in filter(len, batches):
        points = _to_uint64(batch["fingerprint"])
        primary_shard = np.empty(len(points), np.int64)
        for shard, primary_rows in atlas.reach(points, 0):
            primary_shard[primary_rows] = shard
        candidates, row_groups = zip(*atlas.reach(points, distance), strict=True)
        shard = np.repeat(candidates, list(map(len, row_groups)))
        row_ids = np.concatenate(row_groups)
        assignments = {
            "shard": shard,
            "visitor": shard > primary_shard[row_ids],
            "fingerprint": batch["fingerprint"].take(row_ids),
        }
        yield pa.record_batch(assignments).filter(shard >= primary_shard[row_ids])


def _search_shards(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's near-duplicate edges. Rows must be sorted by shard, with probes last."""

    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            keys = 2 * batch["shard"].to_numpy() + batch["visitor"].to_numpy(
                zero_copy_only=False
            )
            for key, rows in group_indices_by_key(keys):
                yield key, _to_uint64(batch["fingerprint"])[rows]

    shard, probe_key = None, None
    for key, group in groupby(iter_chunks(), key=itemgetter(0)):
        chunks = (points for _, points in group)
        if key % 2 == 0:
            shard = _Shard(np.concatenate(list(chunks)), distance)
            probe_key = key + 1
            yield shard.own_links()
        elif key == probe_key:
            yield from map(shard.links_of, chunks)


class _Shard:
    """A search index over one shard's fingerprints, clustered with union-find.

    Matching pairs are reduced to edges to the cluster root as they are found. This preserves
    connectivity while keeping the edge count of a dense cluster linear in its size.
    """

    def __init__(self, fingerprints: np.ndarray, distance: int):
        self._residents = fingerprints
        self._distance = distance
        self._tree = VantageTree(fingerprints, _LEAF_SIZE)
        self._parents = np.arange(len(fingerprints))
        for left, right in self._tree.neighbours(fingerprints, distance):
            while len(left):
                left = self._roots(left)
                right = self._roots(right)
                disjoint = left != right
                left, right = (
                    np.maximum(left, right)[disjoint],
                    np.minimum(left, right)[disjoint],
                )
                np.minimum.at(self._parents, left, right)

    def own_links(self) -> pa.RecordBatch:
        non_roots = np.flatnonzero(self._parents != np.arange(len(self._parents)))
        return self._links(self._residents[non_roots], self._roots(non_roots))

    def links_of(self, probes: np.ndarray) -> pa.RecordBatch:
        size = len(self._residents)
        matches = self._tree.neighbours(probes, self._distance)
        edge_keys = [
            np.unique(probe * size + self._roots(member)) for probe, member in matches
        ]
        probe, root = np.divmod(np.unique(np.concatenate(edge_keys)), size)
        return self._links(probes[probe], root)

    def _links(self, sources: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
        targets = self._residents[roots]
        return pa.record_batch(
            {"source": sources.view(np.int64), "target": targets.view(np.int64)}
        )

    def _roots(self, members: np.ndarray) -> np.ndarray:
        roots = self._parents[members]
        while not np.array_equal(parents := self._parents[roots], roots):
            self._parents[members] = roots = parents
        return roots

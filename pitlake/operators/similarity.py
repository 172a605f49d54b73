"""Fuzzy matching of strings within edit distance two, without an all-pairs comparison.

Each string is split into six segments. Two edits affect at most two of them, so the other four
appear in every matching string, in order and at nearly the same offsets (the pigeonhole filter of
Li et al., "Pass-Join", VLDB 2011). Strings are joined on a hash of those four segments, so only
candidates with two thirds in common are compared. There are no false negatives at any block size.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from pitlake.operators import pairs
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.frames import get_shuffle_partitions
from pitlake.operators.pairs import pairs_within, tiled_join

MAX_EDITS = 2
_NUM_SEGMENTS = 6

# All the ways a string can differ from a match that is `length_diff` characters shorter: which two
# segments are edited, and how far the first edit shifts the segments between them.
_EDIT_PATTERNS = [
    (first, second, length_diff, shift)
    for first, second in combinations(range(_NUM_SEGMENTS), 2)
    for length_diff in range(MAX_EDITS + 1)
    for shift in ([0] if second == first + 1 else range(length_diff - 1, 2))
]


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Find pairs of distinct texts in the same block that are at most ``MAX_EDITS`` edits apart.

    Takes ``(block, text)`` rows and returns ``block``, ``text_a``, ``text_b`` and their Levenshtein
    ``distance``.
    """
    patterns = ", ".join(f"struct{pattern}" for pattern in _EDIT_PATTERNS)

    def build_offset_sql(segment: str) -> str:
        return f"int(({segment}) * short_length DIV {_NUM_SEGMENTS})"

    def build_substring_sql(start: str, end: str, shift: str) -> str:
        return f"substring(text, {build_offset_sql(start)} + {shift} + 1, {build_offset_sql(end)} - {build_offset_sql(start)})"

    prefix = build_substring_sql("0", "first", "0")
    middle = build_substring_sql("first + 1", "second", "shift")
    suffix = build_substring_sql("second + 1", str(_NUM_SEGMENTS), "longer")
    distinct_texts = texts.select("block", "text").distinct()
    # Each text explodes into dozens of rows, so partitions must not be sized by their input.
    signatures = (
        distinct_texts.repartition(get_shuffle_partitions(texts.sparkSession))
        .selectExpr("*", f"inline(array({patterns})) AS (first, second, longer, shift)")
        .withColumn("short_length", expr("length(text) - longer"))
        .filter("short_length >= 0")
        .selectExpr(
            "block",
            "text",
            "longer = 0 AND shift = 0 AS in_place",
            f"xxhash64(short_length, first, second, {prefix}, {middle}, {suffix}) AS signature",
        )
    )
    shorter = signatures.filter("in_place").selectExpr(
        "block", "signature", "text AS text_a"
    )
    longer = signatures.selectExpr("block", "signature", "text AS text_b")
    join_key = ["signature", "block"]
    # Block size is an upper bound on signature frequency and is far cheaper to compute.
    has_large_block = (
        not distinct_texts.groupBy("block")
        .count()
        .filter(f"count > {pairs.TILE_ROWS}")
        .isEmpty()
    )
    candidates = (
        tiled_join(longer, shorter, join_key)
        if has_large_block
        else longer.join(shorter.hint("merge"), join_key)
    )
    return (
        candidates.filter("length(text_a) <= length(text_b)")
        .filter("length(text_a) < length(text_b) OR text_a < text_b")
        .select("block", "text_a", "text_b")
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .filter("distance >= 0")
        .distinct()
    )


def find_near_duplicates(records: DataFrame) -> DataFrame:
    """Find pairs of ``(id, block, text)`` records in the same block with equal or similar text.

    Returns ``block``, ``id_a``, ``id_b`` and ``distance``, with ``id_a < id_b``. Fuzzy matching
    runs once per distinct text, however many records share it.
    """
    records = checkpoint(records).frame
    exact_matches = pairs_within(records, ["block", "text"], "id").selectExpr(
        "block", "a.id AS id_a", "b.id AS id_b", "0 AS distance"
    )
    fuzzy_matches = find_similar_texts(records)
    for side in "ab":
        id_lookup = records.selectExpr(
            "block", f"text AS text_{side}", f"id AS id_{side}"
        )
        fuzzy_matches = tiled_join(
            checkpoint(fuzzy_matches).frame, id_lookup, ["block", f"text_{side}"]
        )
    fuzzy_matches = fuzzy_matches.selectExpr(
        "block", "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "distance"
    )
    return exact_matches.unionByName(fuzzy_matches)

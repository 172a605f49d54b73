"""Gap-weighted subsequence kernel for words (Lodhi et al., JMLR 2002).

A word's features are its subsequences, with weights that decay for each skipped letter, so a word
with inserted letters stays similar to the original. Gaps are bounded and subsequences are hashed,
keeping the feature space small enough to compute explicitly. Feature vectors are L2-normalised,
so a word's kernel with itself is 1.

Non-letters (digits, punctuation, emoji and zero-width characters) incur no gap penalty. Case,
Unicode font variants and elongation (as in "fooool") are normalised away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa

from pitlake.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    offsets_to_parent_indices,
    chunk_by_size,
    concat_ranges,
    find_run_starts,
)

# Maximum skipped letters by subsequence length. Short subsequences with gaps match too many words.
SKIPPED_BY_LENGTH = {4: 0, 6: 2}
MAX_SKIPPED = max(SKIPPED_BY_LENGTH.values())
MAX_SPAN = max(length + skipped for length, skipped in SKIPPED_BY_LENGTH.items())
DECAY = 0.7
FEATURE_BITS = 22
FEATURES = 1 << FEATURE_BITS

_PATTERNS = [
    (0, *offsets)
    for length, skipped in SKIPPED_BY_LENGTH.items()
    for offsets in combinations(range(1, length + skipped), length - 1)
]
_PREFIXES = sorted(
    {pattern[: end + 1] for pattern in _PATTERNS for end in range(len(pattern))}
)
_MAX_PATTERN_OFFSET = max(pattern[-1] for pattern in _PATTERNS)
_SKIP_BITS = MAX_SKIPPED.bit_length()
_WEIGHTS = (DECAY ** np.arange(1 << _SKIP_BITS)).astype(np.float32)
_NON_LETTER = re.compile(r"[^\w\n]|[\d_]")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 16_384


class Features(NamedTuple):
    """Sparse word feature vectors in coordinate (COO) format, sorted by word."""

    word: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def extract_word_features(words: pa.Array) -> Features:
    """Extract subsequence features from UTF-8 words, which must not contain whitespace."""
    code_points, offsets = _encode_with_boundary_markers(words)
    word_ids = offsets_to_parent_indices(offsets)
    remaining = offsets[word_ids + 1] - np.arange(len(word_ids))
    padded = np.pad(code_points, (0, _MAX_PATTERN_OFFSET))

    hashes = {(): np.zeros(len(word_ids), np.uint32)}
    for prefix in _PREFIXES:
        hashes[prefix] = (
            hashes[prefix[:-1]] + padded[prefix[-1] :][: len(word_ids)]
        ) * _HASH_MULTIPLIER

    keys = []
    word_bits = word_ids << (FEATURE_BITS + _SKIP_BITS)
    for pattern in _PATTERNS:
        feature_ids = hashes[pattern] >> (32 - FEATURE_BITS)
        skipped = pattern[-1] + 1 - len(pattern)
        keys.append(
            (word_bits | (feature_ids << _SKIP_BITS | skipped))[remaining > pattern[-1]]
        )
    keys = np.sort(np.concatenate(keys))

    run_starts = find_run_starts(keys >> _SKIP_BITS)
    values = np.add.reduceat(_WEIGHTS[keys & (len(_WEIGHTS) - 1)], run_starts)
    entries = keys[run_starts] >> _SKIP_BITS
    word_ids = entries >> FEATURE_BITS
    norms = np.sqrt(np.bincount(word_ids, values * values, len(words))).astype(
        np.float32
    )
    return Features(word_ids, entries & (FEATURES - 1), values / norms[word_ids])


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel value for every (word, landmark) pair."""
    landmark_features = extract_word_features(landmarks)
    order = np.argsort(landmark_features.feature)
    offsets = lengths_to_offsets(
        np.bincount(landmark_features.feature, minlength=FEATURES)
    )
    matrix = np.zeros((len(words), len(landmarks)), np.float32)
    for chunk, features in _iter_feature_chunks(words, _CHUNK_BYTES // 4):
        n_matches = offsets[features.feature + 1] - offsets[features.feature]
        matches = order[concat_ranges(offsets[features.feature], n_matches)]
        cells = (
            np.repeat(features.word, n_matches) * len(landmarks)
            + landmark_features.word[matches]
        )
        products = (
            np.repeat(features.value, n_matches) * landmark_features.value[matches]
        )
        matrix[chunk] = np.bincount(cells, products, matrix[chunk].size).reshape(
            matrix[chunk].shape
        )
    return matrix


def kernel_sums(
    words: pa.Array, landmarks: pa.Array, coefficients: np.ndarray
) -> np.ndarray:
    """Compute ``kernel_matrix(words, landmarks) @ coefficients`` with one dot product per word."""
    landmark_features = extract_word_features(landmarks)
    weights = np.zeros(FEATURES, np.float32)
    np.add.at(
        weights,
        landmark_features.feature,
        (landmark_features.value * coefficients[landmark_features.word]).astype(
            np.float32
        ),
    )
    sums = np.zeros(len(words))
    for chunk, features in _iter_feature_chunks(words, _CHUNK_BYTES):
        sums[chunk] = np.bincount(
            features.word, features.value * weights[features.feature], len(sums[chunk])
        )
    return sums


def max_subsequence_log_odds(
    words: pa.Array, positive_counts: np.ndarray, negative_counts: np.ndarray
) -> np.ndarray:
    """Return the maximum positive-class log odds over each word's subsequences.

    ``positive_counts`` and ``negative_counts`` give each word's frequency in the two classes.
    """
    counts = np.ones((2, FEATURES), np.float32)
    for chunk, features in _iter_feature_chunks(words, _CHUNK_BYTES):
        for totals, word_counts in zip(
            counts, (positive_counts, negative_counts), strict=True
        ):
            np.add.at(
                totals,
                features.feature,
                word_counts[chunk].astype(np.float32)[features.word],
            )
    log_odds = np.log(counts[0] / counts[1])
    positive_ids = np.flatnonzero(positive_counts)
    max_log_odds = np.full(len(words), log_odds.min())
    for chunk, features in _iter_feature_chunks(words.take(positive_ids), _CHUNK_BYTES):
        np.maximum.at(
            max_log_odds, positive_ids[chunk][features.word], log_odds[features.feature]
        )
    return max_log_odds


def plain_letters(lines: str) -> str:
    """Normalise one word per line: apply NFKC, lowercase, drop non-letters and collapse elongation."""
    return _REPEATED_CHARS.sub(
        r"\1", _NON_LETTER.sub("", normalize("NFKC", lines).lower())
    )


def _encode_with_boundary_markers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the normalised words, each wrapped in ``^`` and ``$``."""
    data, offsets = flatten_strings(words)
    lines = np.insert(data, offsets[1:], ord("\n")).tobytes().decode(errors="replace")
    normalised = plain_letters(lines)
    code_points = np.frombuffer(
        ("^" + normalised.replace("\n", "$^")).encode("utf-32-le"), np.uint32
    )
    return code_points[:-1], np.flatnonzero(code_points == ord("^"))


def _iter_feature_chunks(
    words: pa.Array, size: int
) -> Iterator[tuple[slice, Features]]:
    for chunk in chunk_by_size(np.diff(flatten_strings(words)[1]), size):
        yield chunk, extract_word_features(words[chunk])

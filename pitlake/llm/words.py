"""Group a task's documents into size-bounded blocks and tokenize them into word ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pitlake.llm.arrays import (
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    chunk_by_size,
    release_memory,
)

# Processing a block takes about twenty times its size in memory.
BLOCK_BYTES = 6 * 1024 * 1024
ROW_BYTES = 16
SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus a per-row overhead, so empty texts also count."""
    return pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES


def blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``size`` bytes of ``text``, without splitting a text."""
    release_memory()
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = text_sizes(batch["text"])
        for chunk in chunk_by_size(sizes, size // 8):
            buffer.append(batch[chunk])
            buffered_bytes += sizes[chunk].sum()
            if buffered_bytes >= size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, with A-Z lowercased, and each text's offsets into them."""
    data, offsets = flatten_strings(texts)
    translated = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = translated != SPACE
    is_boundary = np.ones(len(translated) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return unflatten_strings(
        translated[in_word], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def encode_words(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    """Dictionary-encode words, assigning ids in order of first appearance."""
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )


def tokenize(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    return encode_words(*split_words(texts, translation_table))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a non-negative 63-bit hash of each word that is stable across processes."""
    hashes = map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return (np.fromiter(hashes, np.uint64, len(words)) >> 1).astype(np.int64)

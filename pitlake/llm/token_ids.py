"""Encode texts as token ids, with a per-task cache so each distinct word is encoded only once."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pitlake.llm.arrays import (
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    concat_ranges,
)
from pitlake.llm.words import SPACE

MAX_CACHE_BYTES = 48 * 1024 * 1024
_CHUNKS_PER_CALL = 200
# Lookup table of UTF-8 leading bytes that can start a whitespace or control character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])


class TokenEncoder:
    """Encode texts using a ``tokenizers`` definition, without adding special tokens.

    In plain byte-level BPE, a token never crosses the space before a word, so texts are split into
    chunks at those spaces and each chunk's ids are cached. Other tokenizer types bypass the cache
    and encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunks = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_chunks:
            encoded = [self._ids_of(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))
        if self._chunks.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()

        data, text_offsets = flatten_strings(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = unflatten_strings(data, chunk_offsets).dictionary_encode()
        cache_idx = self._entries(chunks.dictionary)[chunks.indices.to_numpy()]
        lengths = np.diff(self._bounds)[cache_idx]
        ids = self._ids[concat_ranges(self._bounds[cache_idx], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``chunks``, caching any misses."""
        matches = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_idx = np.full(len(chunks), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._chunks) + np.arange(len(misses))
            self._learn(chunks.take(misses))
        return cache_idx

    def _learn(self, chunks: pa.Array) -> None:
        """Batch-encode and cache chunks, using token byte lengths to find each chunk's ids."""
        data, offsets = flatten_strings(chunks)
        continues_batch = _word_boundary_mask(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        continues_batch[::_CHUNKS_PER_CALL] = False
        batches = unflatten_strings(
            data, offsets[np.append(~continues_batch, True)]
        ).to_pylist()
        ids = np.concatenate([self._ids_of(batch.decode()) for batch in batches])
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._bounds = np.append(self._bounds, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)
        self._chunks = pa.concat_arrays([self._chunks, chunks])

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces followed by a byte that cannot start whitespace; includes an end position."""
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    return is_boundary


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in text or not text.isascii()
            for token in definition.get("added_tokens", [])
            for text in [token["content"]]
        )
    )

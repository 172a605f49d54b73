"""A distributed positional inverted index, with phrase and proximity search.

As in a search engine, the index is partitioned by document: each table row is a *segment* holding
the terms and postings of about a million words. Building and searching therefore need no shuffle,
and frequent words cause no skew because their postings are spread across all segments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from pitlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    chunk_by_size,
    concat_ranges,
)
from pitlake.llm.compact import pack, unpack
from pitlake.llm.corpus import DOCUMENT_KEY, text_hash, select_texts, text_or_empty
from pitlake.llm.words import (
    PUNCTUATION_TRANSLATION,
    BLOCK_BYTES,
    ROW_BYTES,
    blocks,
    tokenize,
)
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.frames import union_all
from pitlake.session import default_settings

# Approximate size of each block of query text sent to the segments.
QUERY_BLOCK_BYTES = 2 * 1024 * 1024
_CANDIDATE_BATCH_SIZE = 1_000_000
# A posting is one integer with the term id in the high bits and the position in the low bits, so
# all posting lists form a single sorted array.
_POSITION_BITS = 32
_NO_TERM = -1

_SEGMENT_SCHEMA = pa.schema(
    [(name, pa.list_(pa.int64())) for name in (*DOCUMENT_KEY, "n_words")]
    + [("postings", pa.binary())]
)
_MATCH_SCHEMA = """doc_id bigint, text_hash bigint, query bigint, first_word bigint,
    last_word bigint"""


class Phrases(NamedTuple):
    """Distinct phrases as rows of indices into ``vocabulary``, with the queries containing each."""

    vocabulary: pa.Array
    terms: np.ndarray
    queries: np.ndarray
    query_bounds: np.ndarray


class PositionalIndex:
    """The index stored in ``folder``. Words are runs of letters and digits, with A-Z lower-cased."""

    def __init__(self, spark: SparkSession, folder: str):
        self._segments = spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
            folder
        )

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str, segment_bytes: int = BLOCK_BYTES
    ) -> PositionalIndex:
        """Index every word of the documents, appending to any existing index in ``folder``."""
        segments = select_texts(documents, text_hash()).mapInArrow(
            partial(_build_segments, size=segment_bytes),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
        # Rows are megabytes each and already compressed; Parquet must check its size after every row.
        options = {
            "compression": "none",
            "parquet.block.size": 16 * 1024 * 1024,
            "parquet.page.size.row.check.min": 1,
        }
        segments.write.options(**options).mode("append").parquet(folder)
        return cls(documents.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        return self._segments.select(inline(arrays_zip(*DOCUMENT_KEY, "n_words")))

    def search(
        self,
        queries: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of any ``window`` consecutive words of each ``query``'s ``text``.

        A shorter text is treated as one phrase. Each word may be up to ``slop`` positions from its
        expected position relative to the phrase's rarest word. Returns ``doc_id``, ``text_hash``,
        ``query`` (bigint), ``first_word`` and ``last_word``. Overlapping matches of the same query
        may be merged.
        """
        spark = queries.sparkSession
        distinct_queries = checkpoint(
            queries.select("query", text_or_empty().alias("text")).distinct(),
            size=F.sum(octet_length("text") + ROW_BYTES),
        )
        n_blocks = -(-(distinct_queries.figures["size"] or 0) // block_bytes)
        match_dfs = []
        small_batch_settings = {
            "spark.sql.parquet.columnarReaderBatchSize": "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        }
        for block_index in range(n_blocks):
            block = distinct_queries.frame.where(
                pmod(xxhash64("query", "text"), n_blocks) == block_index
            )
            search_fn = partial(
                _search_segments, queries=block.toArrow(), window=window, slop=slop
            )
            with default_settings(spark, small_batch_settings):
                match_dfs.append(
                    checkpoint(
                        self._segments.mapInArrow(search_fn, _MATCH_SCHEMA)
                    ).frame
                )
        distinct_queries.discard()
        return union_all(spark, match_dfs, _MATCH_SCHEMA)


def _build_segments(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size):
        vocabulary, term_ids, offsets = tokenize(block["text"], PUNCTUATION_TRANSLATION)
        positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))) % (
            1 << _POSITION_BITS
        )
        postings = pack(vocabulary, np.bincount(term_ids), positions)
        columns = [
            *(block[name].to_pylist() for name in DOCUMENT_KEY),
            np.diff(offsets),
            postings,
        ]
        yield pa.record_batch([[column] for column in columns], schema=_SEGMENT_SCHEMA)


def _build_phrases(queries: pa.Table, window: int) -> Phrases:
    vocabulary, term_ids, offsets = tokenize(queries["text"], PUNCTUATION_TRANSLATION)
    lengths = np.diff(offsets)
    phrase_counts = np.where(lengths > 0, np.maximum(1, lengths - window + 1), 0)
    query_indices = offsets_to_parent_indices(lengths_to_offsets(phrase_counts))
    positions = concat_ranges(offsets[:-1], phrase_counts)[:, None] + np.arange(window)
    padded_ids = np.pad(term_ids, (0, window)).astype(np.int32)
    terms = np.where(
        positions < offsets[query_indices + 1, None], padded_ids[positions], _NO_TERM
    )
    terms, phrase_ids = np.unique(terms, axis=0, return_inverse=True)
    phrase_ids, query_indices = np.divmod(
        np.unique(phrase_ids * len(queries) + query_indices), max(1, len(queries))
    )
    return Phrases(
        vocabulary, terms, query_indices, lengths_to_offsets(np.bincount(phrase_ids))
    )


def _search_segments(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, window: int, slop: int
) -> Iterator[pa.RecordBatch]:
    phrases = _build_phrases(queries, window)
    for batch in batches:
        for row in range(len(batch)):
            segment = _Segment(
                batch["postings"][row].as_py(), batch["n_words"][row].values
            )
            for phrase_ids, first, last in segment.matches(phrases, slop):
                query_counts = np.diff(phrases.query_bounds)[phrase_ids]
                query_indices = phrases.queries[
                    concat_ranges(phrases.query_bounds[phrase_ids], query_counts)
                ]
                query_indices, first, last = _merge_overlapping_spans(
                    query_indices, *np.repeat([first, last], query_counts, 1)
                )
                doc_indices = segment.document_at(first)
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][row].values.take(doc_indices)
                            for name in DOCUMENT_KEY
                        },
                        "query": queries["query"].take(query_indices).combine_chunks(),
                        "first_word": first - segment.bounds[doc_indices],
                        "last_word": last - segment.bounds[doc_indices],
                    }
                )


def _merge_overlapping_spans(
    keys: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans that share a key."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    starts = np.sort(key_indices << _POSITION_BITS | first)
    ends = np.sort(key_indices << _POSITION_BITS | last)
    is_span_start = starts > np.append(-1, ends)[:-1]
    key_indices, first = np.divmod(starts[is_span_start], 1 << _POSITION_BITS)
    return (
        unique_keys[key_indices],
        first,
        ends[np.roll(is_span_start, -1)] % (1 << _POSITION_BITS),
    )


class _Segment:
    """An in-memory segment. Positions are segment-wide; ``bounds`` holds the document offsets."""

    def __init__(self, postings: bytes, n_words: pa.Array):
        self._vocabulary, self._frequency, self._positions = unpack(postings)
        self._lists = lengths_to_offsets(self._frequency)
        self._postings = (
            offsets_to_parent_indices(self._lists) << _POSITION_BITS | self._positions
        )
        self.bounds = lengths_to_offsets(n_words.to_numpy())

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def matches(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase id, first position and last position of every match, in batches."""
        query_term_ids = (
            pc.index_in(self._vocabulary, phrases.vocabulary)
            .fill_null(_NO_TERM)
            .to_numpy()
        )
        segment_term_ids = np.full(len(phrases.vocabulary) + 1, _NO_TERM, np.int32)
        segment_term_ids[query_term_ids[query_term_ids != _NO_TERM]] = np.flatnonzero(
            query_term_ids != _NO_TERM
        )
        terms = segment_term_ids[phrases.terms]
        candidate_phrases = np.flatnonzero(
            ((terms != _NO_TERM) == (phrases.terms != _NO_TERM)).all(axis=1)
        )

        frequencies = np.append(self._frequency, len(self._positions) + 1)[
            terms[candidate_phrases]
        ]
        offsets = np.argsort(frequencies, axis=1, kind="stable")
        terms = np.take_along_axis(terms[candidate_phrases], offsets, axis=1).astype(
            np.int64
        )
        for chunk in chunk_by_size(self._frequency[terms[:, 0]], _CANDIDATE_BATCH_SIZE):
            phrase_indices, first, last = self._intersect(
                terms[chunk], offsets[chunk], slop
            )
            yield _merge_overlapping_spans(
                candidate_phrases[chunk][phrase_indices], first, last
            )

    def _intersect(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> np.ndarray:
        """Intersect each phrase's posting lists by position, starting with its rarest term."""
        counts = self._frequency[terms[:, 0]]
        anchors = self._positions[concat_ranges(self._lists[terms[:, 0]], counts)]
        doc_indices = self.document_at(anchors)
        doc_bounds = self.bounds[doc_indices], self.bounds[doc_indices + 1] - 1
        candidates = np.stack(
            [
                offsets_to_parent_indices(lengths_to_offsets(counts)),
                anchors,
                anchors,
                anchors,
                *doc_bounds,
            ]
        )
        for rank in range(1, terms.shape[1]):
            phrase_indices, first, last, anchors, doc_starts, doc_ends = candidates
            term_ids = terms[phrase_indices, rank]
            expected_positions = (
                anchors + offsets[phrase_indices, rank] - offsets[phrase_indices, 0]
            )
            matched_positions = np.where(term_ids == _NO_TERM, anchors, -1)
            for shift in sorted(range(-slop, slop + 1), key=abs):
                positions = expected_positions + shift
                target_postings = term_ids << _POSITION_BITS | positions
                stored_postings = self._postings.take(
                    np.searchsorted(self._postings, target_postings), mode="clip"
                )
                is_match = (
                    (matched_positions < 0)
                    & (stored_postings == target_postings)
                    & (doc_starts <= positions)
                    & (positions <= doc_ends)
                )
                matched_positions[is_match] = positions[is_match]
            first[:], last[:] = np.minimum(first, matched_positions), np.maximum(
                last, matched_positions
            )
            candidates = candidates[:, matched_positions >= 0]
        return candidates[:3]

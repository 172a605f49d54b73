"""Hierarchical multi-length packing of tokenised documents into training sequences.

Each document is assigned to the shortest context length (*tier*) that fits it; documents longer
than every tier are first split into full windows. Tiers are packed best-fit, longest first, and
remaining capacity is filled from shorter tiers. Each tier's sequences are then distributed into
*step groups* with equal token counts and similar attention cost. Each task processes its partition
one bounded pool at a time, so there is no shuffle and only a task's last sequence can need padding.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from pitlake.llm.arrays import chunk_by_size
from pitlake.llm.corpus import select_texts
from pitlake.llm.token_ids import TokenEncoder
from pitlake.llm.words import blocks, text_sizes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Sequence and step group ids use this many low bits for a counter, with the partition id above them.
_COUNT_BITS = 32
_ENCODE_BATCH_BYTES = 1024 * 1024

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("step_group", pa.int64()),
        ("tier", pa.int32()),
        ("token_ids", pa.binary()),
        ("pieces", pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))),
    ]
)
_length = attrgetter("length")


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ascending context lengths, the end-of-document token id, tokens per
    training step, and bytes of text per packing pool."""

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    end_id: int = 1
    step_tokens: int = 32_768
    pool_bytes: int = 4 * 1024 * 1024

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError("a step must hold a sequence of the longest tier")


class Piece(NamedTuple):
    """A slice of a document's token ``ids``, defined by ``start`` and ``length``."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    length: int


class PackedSequence(NamedTuple):
    tier: int
    pieces: list[Piece]

    @property
    def room(self) -> int:
        return self.tier - sum(map(_length, self.pieces))

    @property
    def cost(self) -> int:
        """The attention cost when tokens attend only within their own piece."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    layout: PackingConfig | None = None,
) -> DataFrame:
    """Tokenise and pack documents so that each token appears in exactly one sequence.

    ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR`` and is only needed on
    the driver. Returns one row per sequence with ``sequence_id`` and ``step_group`` (unique, not
    consecutive), ``tier`` (the padded length), ``token_ids`` as little-endian 32-bit integers, and
    ``pieces``, each with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``offset``.

    A null or empty text produces only the end-of-document token. Duplicate rows are packed
    separately, null ids are preserved, and an empty input returns no rows.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    pack_fn = partial(
        _pack_partition,
        definition=path.read_text("utf-8"),
        layout=layout or PackingConfig(),
    )
    valid_utf8_df = select_texts(documents).withColumn("text", make_valid_utf8("text"))
    return valid_utf8_df.mapInArrow(pack_fn, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of ``token_ids``."""
    return sequences.withColumn("piece", explode("pieces")).selectExpr(
        *("piece.*", "sequence_id", "tier", "step_group"),
        "substring(token_ids, int(4 * piece.offset + 1), int(4 * piece.length)) AS token_ids",
    )


def pack_pool(pieces: Iterable[Piece], tiers: Sequence[int]) -> list[PackedSequence]:
    """Pack pieces no longer than the last tier. Every sequence but the last is exactly full."""
    queues: list[list[Piece]] = [[] for _ in tiers]

    def enqueue(piece: Piece) -> None:
        insort(queues[bisect_left(tiers, piece.length)], piece, key=_length)

    def pop_best_fit(capacity: int) -> Piece:
        """Pop the longest piece that fits, or split the shortest piece if none does."""
        for queue in reversed(queues):
            if n_fitting := bisect_right(queue, capacity, key=_length):
                return queue.pop(n_fitting - 1)
        shortest = next(filter(None, queues)).pop(0)
        enqueue(
            shortest._replace(
                start=shortest.start + capacity, length=shortest.length - capacity
            )
        )
        return shortest._replace(length=capacity)

    for piece in sorted(pieces, key=_length):
        enqueue(piece)
    sequences = []
    for tier, queue in reversed(list(zip(tiers, queues, strict=True))):
        while queue:
            capacity, packed_pieces = tier, []
            while capacity and any(queues):
                packed_pieces.append(pop_best_fit(capacity))
                capacity -= packed_pieces[-1].length
            sequences.append(PackedSequence(tier, packed_pieces))
    return sequences


def balance_sequences(
    sequences: Sequence[PackedSequence], group_size: int
) -> list[list[PackedSequence]]:
    """Distribute sequences into groups of at most ``group_size``, balancing attention cost.

    Each round assigns the most expensive remaining sequences to the lowest-cost groups.
    """
    groups: list[list[PackedSequence]] = [
        [] for _ in range(-(-len(sequences) // group_size))
    ]
    costs = [0] * len(groups)
    remaining = sorted(sequences, key=attrgetter("cost"))
    while remaining:
        for group_index in sorted(range(len(groups)), key=costs.__getitem__)[
            : len(remaining)
        ]:
            groups[group_index].append(remaining.pop())
            costs[group_index] += groups[group_index][-1].cost
    return groups


def _pack_partition(
    batches: Iterable[pa.RecordBatch], definition: str, layout: PackingConfig
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << _COUNT_BITS
    sequence_ids = count(base_id)
    for group_id, group in enumerate(
        _build_step_groups(_tokenize_into_pools(batches, definition, layout), layout),
        base_id,
    ):
        rows = [
            (next(sequence_ids), group_id, *_serialise_sequence(sequence))
            for sequence in group
        ]
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_SEQUENCE_SCHEMA)


def _tokenize_into_pools(
    batches: Iterable[pa.RecordBatch], definition: str, layout: PackingConfig
) -> Iterator[list[Piece]]:
    encoder, max_length = None, layout.tiers[-1]
    for block in blocks(batches, layout.pool_bytes):
        encoder = encoder or TokenEncoder(definition)
        encoded_docs, pool = [], []
        for chunk in chunk_by_size(text_sizes(block["text"]), _ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(block["text"][chunk])
            encoded_docs += np.split(ids, offsets[1:-1])
        for doc_id, token_ids in zip(
            block["doc_id"].to_pylist(), encoded_docs, strict=True
        ):
            ids_with_eos = np.append(token_ids, layout.end_id).astype("<u4")
            starts = range(0, len(ids_with_eos), max_length)
            pool += [
                Piece(
                    doc_id,
                    ids_with_eos,
                    start,
                    min(max_length, len(ids_with_eos) - start),
                )
                for start in starts
            ]
        yield pool


def _build_step_groups(
    pools: Iterable[list[Piece]], layout: PackingConfig
) -> Iterator[list[PackedSequence]]:
    """Pack each pool into step groups, carrying incomplete sequences and groups over to the next.

    The final leftover pieces go into one longest-tier sequence, filled with pending short sequences.
    """
    pending_by_tier: dict[int, list[PackedSequence]] = {
        tier: [] for tier in layout.tiers
    }
    leftover_pieces: list[Piece] = []
    for pool in pools:
        sequences = pack_pool(pool + leftover_pieces, layout.tiers)
        leftover_pieces = sequences.pop().pieces if sequences[-1].room else []
        for sequence in sequences:
            pending_by_tier[sequence.tier].append(sequence)
        for tier, queue in pending_by_tier.items():
            group_size = layout.step_tokens // tier
            n_to_emit = len(queue) - len(queue) % group_size
            yield from balance_sequences(queue[:n_to_emit], group_size)
            del queue[:n_to_emit]
    if leftover_pieces:
        last_sequence = PackedSequence(layout.tiers[-1], leftover_pieces)
        for tier in reversed(layout.tiers):
            while pending_by_tier[tier] and tier <= last_sequence.room:
                last_sequence.pieces.extend(pending_by_tier[tier].pop().pieces)
        pending_by_tier[last_sequence.tier].append(last_sequence)
    for tier, queue in pending_by_tier.items():
        yield from balance_sequences(queue, layout.step_tokens // tier)


def _serialise_sequence(sequence: PackedSequence) -> tuple[int, bytes, list[tuple]]:
    tier, pieces = sequence
    token_ids = b"".join(
        ids[start : start + length].tobytes() for _, ids, start, length in pieces
    )
    offsets = accumulate(map(_length, pieces[:-1]), initial=0)
    piece_metadata = [
        (doc_id, start, length, len(ids), offset)
        for (doc_id, ids, start, length), offset in zip(pieces, offsets, strict=True)
    ]
    return tier, token_ids, piece_metadata

"""Test sequence packing by comparing unpacked token IDs with the reference tokenizer's output."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitlake.llm import token_ids
from pitlake.llm.packing import (
    DEFAULT_TOKENIZER,
    PackingConfig,
    PackedSequence,
    Piece,
    balance_sequences,
    pack_documents,
    pack_pool,
    explode_pieces,
)
from pitlake.llm.queries import packed_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, stored

FRAGMENTS = [*"  \n\u00a0\u2003\u3000\x1ca7é€.", "the", "'s"]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return token_ids.TokenEncoder(read_tokenizer_definition())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.chunked_array([texts]))
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_cached_chunk_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoding_with_full_cache_matches_reference_for_each_tokenizer(
    name, monkeypatch
):
    monkeypatch.setattr(token_ids, "MAX_CACHE_BYTES", 0)
    encoders = token_ids.TokenEncoder(
        read_tokenizer_definition(name)
    ), Tokenizer.from_str(read_tokenizer_definition(name))
    for _ in range(2):
        assert_same_ids(*encoders, [text for _, text in EDGE_CASE_TEXTS[1:8]])


def test_fills_gaps_from_shorter_tiers_preferring_whole_pieces():
    pieces = [
        Piece(length, np.zeros(length), 0, length) for length in (13, 7, 6, 4, 3, 2)
    ]
    packed = pack_pool(pieces, tiers=(4, 8, 16))
    contents = [
        (tier, [(p.doc_id, p.start, p.length) for p in seq_pieces])
        for tier, seq_pieces in packed
    ]
    assert contents == [
        (16, [(13, 0, 13), (3, 0, 3)]),
        (8, [(7, 0, 7), (2, 0, 1)]),
        (8, [(6, 0, 6), (2, 1, 1), (4, 0, 1)]),
        (4, [(4, 1, 3)]),
    ]


def test_step_groups_have_equal_size_and_balanced_cost():
    rng = random.Random(1)
    sequences = [
        PackedSequence(99, [Piece(0, np.zeros(0), 0, rng.randrange(99))])
        for _ in range(160)
    ]
    groups = balance_sequences(sequences, 16)
    costs = [sum(sequence.cost for sequence in group) for group in groups]
    assert list(map(len, groups)) == [16] * 10
    assert max(costs) < 1.01 * min(costs)


def test_packs_every_token_of_edge_case_rows_exactly_once(odd_documents, tokenizer):
    config = PackingConfig(tiers=(16, 64), step_tokens=256, pool_bytes=400)
    pieces = explode_pieces(pack_documents(odd_documents, layout=config)).collect()
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + offset, token)
        for piece in pieces
        for offset, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    )
    tokens_with_eos = [
        (doc_id, [*encode_token_ids(tokenizer, text), 1])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(ids), *token)
        for doc_id, ids in tokens_with_eos
        for token in enumerate(ids)
    ]
    assert packed == Counter(expected)

    step_sizes = Counter()
    for piece in pieces:
        step_sizes[piece.step_group, piece.tier] += piece.length
    assert len(step_sizes) == len({step for step, _ in step_sizes})
    assert (
        max(step_sizes.values()) == 256
        and sum(size < 256 for size in step_sizes.values()) <= 6
    )


def test_sample_documents_pack_contiguously_with_at_most_one_partial_sequence(
    spark, small_exports, tokenizer
):
    texts = stored(small_exports, "documents", "doc_id", "text")
    tokens_with_eos = {
        doc_id: np.array([*encode_token_ids(tokenizer, text), 1], "<u4")
        for doc_id, text in texts
    }
    sequence_lengths = defaultdict(int)
    for piece in packed_pieces(spark, small_exports).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            tokens_with_eos[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sum(sequence_lengths.values()) == sum(map(len, tokens_with_eos.values()))
    assert (
        sum(size not in PackingConfig().tiers for size in sequence_lengths.values())
        <= 1
    )

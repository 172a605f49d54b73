"""Test the array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlake.llm.compact import pack, unpack
from pitlake.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    blocks,
    tokenize,
)
from tests.llm.corpora import ascii_lower_bytes


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\x1faZ9_É\u00a0.", max_size=12), max_size=6))
def test_tokenize_matches_regex(texts):
    patterns = {
        WHITESPACE_TRANSLATION: rb"[^\x20\x09-\x0D]+",
        PUNCTUATION_TRANSLATION: rb"[0-9a-z\x80-\xff]+",
    }
    for translation, pattern in patterns.items():
        vocabulary, token_ids, offsets = tokenize(
            pa.array(["cut off", *texts])[1:], translation
        )
        tokens = vocabulary.take(token_ids).to_pylist()
        actual = [
            tokens[start:end] for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        assert actual == [
            re.findall(pattern, ascii_lower_bytes(text)) for text in texts
        ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**63 - 1)),
    st.lists(st.binary()),
    st.lists(st.floats(width=32, allow_nan=False)),
)
def test_pack_unpack_round_trip(integers, strings, floats):
    arrays = (
        np.array(integers, np.int64),
        pa.array(strings, pa.binary()),
        np.float32(floats),
    )
    assert [array.tolist() for array in unpack(pack(*arrays))] == [
        integers,
        strings,
        floats,
    ]


def test_blocks_stay_near_target_size_without_splitting_texts():
    texts = ["a" * length for length in [*range(300), 50_000, 0, 7]]
    chunks = [
        block["text"].to_pylist()
        for block in blocks([pa.record_batch({"text": texts})], 4_000)
    ]
    assert [text for block in chunks for text in block] == texts
    assert sorted(len("".join(block)) for block in chunks)[-2] < 4_500

"""Test trie-based exact deduplication against a dict reference, with and without spilling."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlake.llm.exact_dedup import MAX_TRIE_BYTES, drop_exact_copies, exact_groups
from pitlake.llm.radix_trie import RadixTrie
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ascii_lower_bytes
from tests.support import assert_rows


def expected_groups(records, select_id):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[ascii_lower_bytes(text)].append(doc_id)
    for content, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            is_kept = i == ids.index(keep_id)
            yield doc_id, keep_id, len(ids), is_kept, sha256(content).hexdigest()


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab", max_size=5), max_size=40))
def test_each_key_is_fully_in_memory_or_fully_spilled(operations):
    trie = RadixTrie()
    spilled = defaultdict(list)
    inserted = defaultdict(list)
    for member, text in enumerate(operations):
        if text is None:
            for key, terminal in trie.spill():
                spilled[key] += terminal.members
            continue
        inserted[text.encode()].append(member)
        if not trie.insert(text.encode(), member):
            spilled[text.encode()].append(member)

    in_memory = dict(trie.items())
    assert bool(in_memory) == bool(inserted) and not in_memory.keys() & spilled.keys()
    assert {
        key: terminal.members for key, terminal in in_memory.items()
    } | spilled == inserted
    assert all(
        terminal.smallest == min(inserted[key]) for key, terminal in in_memory.items()
    )


@pytest.mark.parametrize(
    ("keep", "memory"), [("smallest", MAX_TRIE_BYTES), ("largest", 12_000)]
)
def test_exact_groups_match_reference_regardless_of_memory_limit(spark, keep, memory):
    records = EDGE_CASE_ROWS + [
        (100 + n, f"Text {n % 70 if n % 3 else 'hot'}") for n in range(300)
    ]
    groups_df = exact_groups(documents(spark, records), keep=keep, trie_bytes=memory)
    select_id = min if keep == "smallest" else max
    assert_rows(groups_df.drop("text_hash"), expected_groups(records, select_id))


def test_dedup_keeps_one_row_per_text_and_preserves_columns(odd_documents, either_plan):
    deduped_df = drop_exact_copies(odd_documents, keep="largest")
    assert deduped_df.columns == odd_documents.columns
    expected = [
        (row[0], row[4]) for row in expected_groups(EDGE_CASE_ROWS, max) if row[3]
    ]
    actual = [
        (row.doc_id, sha256(ascii_lower_bytes(row.text)).hexdigest())
        for row in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(expected)

"""Test phrase and proximity search against a brute-force reference."""

import random
import re

from pitlake.llm.decontamination import (
    contamination,
    drop_contaminated,
    compute_benchmark_overlap,
)
from pitlake.llm.positional_index import PositionalIndex
from pitlake.operators.frames import from_records
from tests.llm.corpora import (
    BENCHMARK_ITEMS,
    EDGE_CASE_ROWS,
    documents,
    ascii_lower_bytes,
)
from tests.support import assert_rows

COLUMNS = "doc_id", "n_words", "n_hit", "string(items)", "contaminated"


def benchmark(spark, items, key="item_id"):
    return from_records(spark, items, f"{key} bigint, text string")


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", ascii_lower_bytes(text))


def expected_rows(records, items, window=13):
    for doc_id, text in records:
        doc_words, hit_positions, matched_ids = words(text), set(), set()
        for item_id, item_words in ((item_id, words(text)) for item_id, text in items):
            n = min(window, len(item_words))
            ngrams = [
                item_words[i : i + n]
                for i in range(len(item_words) - n + 1)
                if item_words
            ]
            for start in (
                i for i in range(len(doc_words)) if doc_words[i : i + n] in ngrams
            ):
                hit_positions |= set(range(start, start + n))
                matched_ids |= {item_id} - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
        yield doc_id, len(doc_words), len(hit_positions), str(
            sorted(matched_ids)
        ), contaminated


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_documents):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (None, "another text"),
        (5, "again " * 14),
    ]
    expected = list(expected_rows(EDGE_CASE_ROWS, items))
    report_df = contamination(odd_documents, benchmark(spark, items))
    assert_rows(report_df.selectExpr(*COLUMNS), expected)

    clean_df = drop_contaminated(odd_documents, benchmark(spark, items))
    assert clean_df.columns == odd_documents.columns
    assert_rows(clean_df.select("doc_id"), [row[:1] for row in expected if not row[-1]])


def test_incrementally_built_multi_segment_index_finds_all_ngrams(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(90)]
    records = list(enumerate(texts[:80]))
    items = list(enumerate(text[:11] for text in texts[80:]))
    for batch in (records[:40], records[40:]):
        PositionalIndex.build(documents(spark, batch), str(tmp_path), segment_bytes=300)
    overlap_df = compute_benchmark_overlap(
        PositionalIndex(spark, str(tmp_path)), benchmark(spark, items), window=5
    )
    assert_rows(
        overlap_df.selectExpr(*COLUMNS), expected_rows(records, items, window=5)
    )


def test_proximity_search_allows_slop_within_document_boundaries(spark, tmp_path):
    texts = [
        "so red fox runs",
        "red old fox runs",
        "red big old shy fox runs",
        "red fox",
        "runs",
    ]
    df = from_records(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(1)
    index = PositionalIndex.build(df, str(tmp_path))
    queries_df = benchmark(spark, [(7, "Red fox runs."), (8, "shy")], key="query")

    exact_hits = [(0, 7, 1, 3), (2, 8, 3, 3)]
    assert_rows(
        index.search(queries_df, 13, block_bytes=20).drop("text_hash"), exact_hits
    )
    assert_rows(
        index.search(queries_df, 13, slop=1).drop("text_hash"),
        [*exact_hits, (1, 7, 0, 3)],
    )
    assert index.search(queries_df.limit(0), 13).isEmpty()

"""Tests for exact and fuzzy license notice matching in synthetic text."""

import pytest

from pitlake.llm.license_templates import NOTICES, Template
from pitlake.llm.licenses import find_license_spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose

BSD = next(notice.text for notice in NOTICES if notice.label == "bsd")


def collect_license_spans(spark, texts, **options):
    spans_df = find_license_spans(
        documents(spark, list(enumerate(texts))), **options
    ).orderBy("doc_id")
    return [
        [
            (span.label, span.first_word, span.last_word, round(span.score, 2))
            for span in row.spans
        ]
        for row in spans_df.collect()
    ]


def test_matches_edited_notice_as_one_span_and_ignores_fragments_and_reordered_words(
    spark,
):
    edited = BSD.replace("and binary", "and also in binary").replace(
        "the following", "following"
    )
    texts = [
        f"{generate_prose(1, 30)}\n# {BSD.upper()} {generate_prose(2, 10)}",
        edited,
        f"{BSD} {BSD}",
        " ".join(BSD.split()[:8]),
        " ".join(sorted(BSD.split())),
    ]
    assert collect_license_spans(spark, texts) == [
        [("bsd", 30, 50, 1.0)],
        [("bsd", 0, 21, 0.91)],
        [("bsd", 0, 20, 1.0), ("bsd", 21, 41, 1.0)],
        [],
        [],
    ]


def test_exact_templates_reject_edits_and_report_overlapping_matches(spark):
    templates = [
        Template("echo", "la la", exact=True),
        Template("long", "a b c d e", exact=True),
    ]
    assert collect_license_spans(
        spark, ["La la, la", "a b c x c d e", "x a b c d e"], templates=templates
    ) == [
        [("echo", 0, 1, 1.0), ("echo", 1, 2, 1.0)],
        [],
        [("long", 1, 5, 1.0)],
    ]


def test_returns_one_row_per_edge_case_and_scans_long_texts_fully(odd_documents):
    results = find_license_spans(odd_documents).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    span_starts = sorted(
        (row.doc_id, [s.first_word for s in row.spans]) for row in results if row.spans
    )
    assert span_starts == [(7, [6_003]), (9, [0, 2, 5, 8]), (9, [0, 2, 5, 8])]


def test_rejects_template_without_words(odd_documents):
    with pytest.raises(ValueError, match="no words"):
        find_license_spans(odd_documents, [Template("none", "...")])

"""Tests for frequent line removal against a Python reference, and for line index compaction."""

from collections import Counter

from pitlake.llm.line_dedup import (
    LineIndex,
    drop_frequent_lines,
    hash_lines,
    remove_frequent_lines,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ascii_lower_bytes
from tests.support import assert_rows, get_physical_plan


def test_drops_only_lines_found_in_at_least_ten_documents(odd_documents, either_plan):
    def normalize(line):
        return ascii_lower_bytes(line).strip()

    lines = {row: (row[1] or "").split("\n") for row in EDGE_CASE_ROWS}
    counts = Counter(
        key
        for doc_lines in lines.values()
        for key in set(map(normalize, doc_lines))
        if key
    )
    expected = []
    for row in EDGE_CASE_ROWS:
        retained_lines = [line for line in lines[row] if counts[normalize(line)] < 10]
        expected.append(
            (
                row[0],
                "\n".join(retained_lines),
                len(lines[row]),
                len(lines[row]) - len(retained_lines),
            )
        )
    assert (counts[b"menu"], counts[b"rare line"]) == (11, 9)
    assert_rows(drop_frequent_lines(odd_documents), expected)


def test_reopened_index_accumulates_counts_compacts_runs_and_skips_duplicate_batches(
    spark, tmp_path
):
    def make_batch(batch_id):
        extra_lines = "\nsometimes" * (batch_id % 2 == 0) + "\ntwice" * (batch_id < 2)
        return documents(spark, [(batch_id, f"always\nonly {batch_id}{extra_lines}")])

    for batch_id in (0, 1, 1, 2, 3, 4):
        index = LineIndex(spark, str(tmp_path), min_documents=3)
        index.add(f"day {batch_id}", hash_lines(make_batch(batch_id)))

    assert list(map(len, index.levels)) == [1, 0, 1]
    assert len(list(tmp_path.glob("run-*"))) == 2
    assert_rows(
        remove_frequent_lines(make_batch(0), hash_lines(make_batch(0)), index),
        [(0, "only 0\ntwice", 4, 2)],
    )
    # A line that is already frequent in an older run is not stored again.
    assert spark.read.parquet(index.levels[0][0]).count() == 2
    plan = get_physical_plan(index.uncounted(hash_lines(make_batch(5))))
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan

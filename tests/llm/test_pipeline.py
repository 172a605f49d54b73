"""End-to-end tests on synthetic documents with duplicates, toxicity and benchmark contamination."""

from pathlib import Path

import pytest

import corpus_pipeline
from pitlake.scratch import shared_folder
from tests.llm.corpora import (
    INSULTS,
    BENCHMARK_ITEMS,
    generate_prose,
    with_word,
    write_corpus,
)


def test_each_stage_filters_injected_cases_and_keeps_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_prose(doc_id, 40) for doc_id in range(200)}
    toxic = {
        200 + n: with_word(generate_prose(-n - 1, 40), INSULTS[n % 5], n)
        for n in range(80)
    }
    long_text = generate_prose("long", 3_000)
    injected = {
        300: clean[0].title().replace("É", "é"),
        301: long_text,
        302: long_text.replace(" ", "  ", 5),
        303: f"{long_text} more",
        304: f"{generate_prose('short', 50)} {BENCHMARK_ITEMS[0][1]}",
        305: f"{generate_prose('diluted', 500)} {BENCHMARK_ITEMS[0][1]}",
        306: None,
        307: "",
    }
    folder = write_corpus(
        tmp_path,
        documents=[*clean.items(), *toxic.items(), *injected.items()],
        labels=[(doc_id, 1, int(doc_id in toxic)) for doc_id in range(20, 270)],
        benchmark=BENCHMARK_ITEMS,
    )
    paths_before = set(Path(shared_folder(spark)).iterdir())
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert packed_ids == clean.keys() - {0} | {300, 301, 305, 307}
    assert len(set(Path(shared_folder(spark)).iterdir()) - paths_before) == 1


def test_stages_handle_edge_case_rows_and_preserve_columns(
    spark, odd_corpus, odd_documents
):
    *filters, (_, pack) = corpus_pipeline.STAGES
    docs = odd_documents
    for _, stage in filters:
        docs = spark.createDataFrame(stage(spark, docs, odd_corpus).toArrow())
        assert docs.columns == odd_documents.columns
    first_pieces_df = pack(spark, docs, odd_corpus).filter("start = 0")
    assert (
        first_pieces_df.count()
        == docs.count()
        == docs.select("text").distinct().count()
        > 20
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    folder = write_corpus(
        tmp_path, documents=[(n, generate_prose(n, 5)) for n in range(6)]
    )
    output, started_stages = tmp_path / "output", []

    def patch_stages(**conditions):
        def make_stage(name):
            return lambda spark, docs, _: started_stages.append(name) or docs.filter(
                conditions[name]
            )

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )

    patch_stages(
        even="doc_id % 2 = 0", late="assert_true(doc_id < 4, 'gave up') IS NULL"
    )
    with pytest.raises(Exception, match="gave up"):
        corpus_pipeline.run_with_checkpoints(spark, folder, str(output))
    assert [path.name for path in output.iterdir()] == ["even"]

    patch_stages(even="doc_id % 2 = 0", late="doc_id > 0")
    result_df = corpus_pipeline.run_with_checkpoints(spark, folder, str(output))
    assert sorted(row.doc_id for row in result_df.collect()) == [2, 4]
    assert started_stages == ["even", "late", "late"]


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []

import pytest

from pitlake.llm.corpus import SMALL_BATCH_CONFIG
from pitlake.session import default_settings
from tests.llm.corpora import (
    BENCHMARK_ITEMS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    write_corpus,
)


@pytest.fixture(scope="package", autouse=True)
def small_batches(spark):
    """Apply the corpus queries' Spark config to the tests in this package only."""
    with default_settings(spark, SMALL_BATCH_CONFIG):
        yield


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=EDGE_CASE_TEXTS,
        benchmark=BENCHMARK_ITEMS,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture
def odd_documents(spark):
    return documents(spark, EDGE_CASE_ROWS)

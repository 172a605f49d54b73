"""Tests for corpus queries: parity with reference SQL, empty inputs and physical plans."""

import duckdb
import pytest

from pitlake.llm import queries, sql
from pitlake.llm.corpus import SCHEMAS, SMALL_BATCH_CONFIG, read_table
from tests.support import assert_rows, get_physical_plan

SQL_BY_QUERY = {
    queries.frequent_line_removal: sql.FREQUENT_LINE_REMOVAL,
    queries.exact_copy_groups: sql.EXACT_COPY_GROUPS,
    queries.license_findings: sql.BASE_LICENSE_PHRASES,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP,
}
SHUFFLE_FREE_QUERIES = [
    queries.page_main_texts,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.quality_scores,
]
QUERIES = [
    *SQL_BY_QUERY,
    *SHUFFLE_FREE_QUERIES,
    queries.simhash_components,
    queries.language_model_scores,
]


def name(query):
    return query.__name__


@pytest.mark.parametrize("data", ["small_exports", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name)
def test_matches_sql(spark, request, query, data):
    folder = request.getfixturevalue(data)
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    expected = connection.sql(SQL_BY_QUERY[query])
    actual = query(spark, folder).select(expected.columns)
    assert connection.from_arrow(actual.limit(0).toArrow()).types == expected.types
    assert_rows(actual, expected.fetchall())


@pytest.mark.parametrize("query", QUERIES, ids=name)
def test_empty_tables_produce_no_rows(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert result_df.collect() == []
    if query in SHUFFLE_FREE_QUERIES:
        assert "Exchange" not in get_physical_plan(result_df)


def test_read_table_applies_small_batch_config_unless_overridden(spark, empty_corpus):
    session = spark.newSession()
    overridden_key = "spark.sql.parquet.columnarReaderBatchSize"
    session.conf.set(overridden_key, "1000")
    read_table(session, empty_corpus, "documents")
    settings = {key: session.conf.get(key, None) for key in SMALL_BATCH_CONFIG}
    assert settings == {**SMALL_BATCH_CONFIG, overridden_key: "1000"}

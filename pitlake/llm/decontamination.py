"""Detect benchmark contamination in training documents using the positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    zeroifnull,
)

from pitlake.llm.corpus import DOCUMENT_KEY, exclude_documents
from pitlake.llm.positional_index import PositionalIndex
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.dedup import null_safe_join_condition
from pitlake.scratch import scratch_folder, tidy

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def compute_benchmark_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark items (``item_id``, ``text``).

    A word is a *hit* if it is part of a match of ``window`` consecutive words from an item, or of
    an entire shorter item. Returns one row per indexed row with ``doc_id``, ``text_hash``,
    ``n_words``, ``n_hit``, ``items`` (sorted ids of the matched items) and ``contaminated``, which
    is true if there is at least one hit and at least ``min_hit_percent`` of the words are hits.

    Null and empty texts have no words and never match. Duplicate rows get identical results, and
    a null ``doc_id`` is treated as a regular id. Items that share an id count as one. Items with
    a null id produce hits but are omitted from ``items``. An empty benchmark produces no hits.
    """
    queries_df = benchmark.select(col("item_id").cast("bigint").alias("query"), "text")
    # Deduplicate matches so that a heavily duplicated row does not skew one window partition.
    matches_df = index.search(queries_df, window, slop).distinct()
    window_spec = Window.partitionBy(DOCUMENT_KEY).orderBy("first_word", "last_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = col("last_word") - greatest(col("first_word") - 1, prev_max_end)
    hits_df = (
        matches_df.withColumn("fresh", greatest(new_hit_count, lit(0)))
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.sum("fresh").alias("hit"), sort_array(collect_set("query")).alias("found")
        )
    )
    return (
        index.documents()
        .alias("indexed")
        .join(
            hits_df.alias("hits"),
            null_safe_join_condition("indexed", "hits", DOCUMENT_KEY),
            "left",
        )
        .select(
            "indexed.*",
            zeroifnull("hit").alias("n_hit"),
            coalesce("found", array()).alias("items"),
            (100 * col("hit") >= min_hit_percent * col("n_words"))
            .eqNullSafe(True)
            .alias("contaminated"),
        )
    )


@tidy
def contamination(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Run ``compute_benchmark_overlap`` on a temporary index. Empty input returns no rows."""
    index = PositionalIndex.build(documents, scratch_folder(documents.sparkSession))
    return checkpoint(compute_benchmark_overlap(index, benchmark, **options)).frame


@tidy
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents flagged as ``contaminated``, preserving all columns."""
    return exclude_documents(
        documents, contamination(documents, benchmark, **options).filter("contaminated")
    )

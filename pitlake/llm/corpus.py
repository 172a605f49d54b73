"""Corpus table schemas, the document key, and helpers for filtering documents by that key."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
    xxhash64,
)

from pitlake.operators.checkpoints import Checkpoint, checkpoint, fits_broadcast

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# The key includes the text hash so that different texts with a null or reused id stay distinct.
DOCUMENT_KEY = ["doc_id", "text_hash"]
# Higher than the usual broadcast threshold, because the alternative is to shuffle every text.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Spark's default buffer sizes assume narrow rows. With full texts they use 250 MB more per task.
SMALL_BATCH_CONFIG = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024),
    "parquet.block.size": str(16 * 1024 * 1024),
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply ``SMALL_BATCH_CONFIG`` without overriding settings the caller has already set.

    The settings persist for the session, because returned DataFrames are evaluated lazily.
    """
    for key, value in SMALL_BATCH_CONFIG.items():
        if all(
            spark.conf.get(name, None) is None for name in (key, f"spark.hadoop.{key}")
        ):
            spark.conf.set(key, value)


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read ``<base_dir>/<table>.parquet`` using its schema from ``SCHEMAS``.

    As a side effect, this calls ``use_small_batches`` on the session.
    """
    use_small_batches(spark)
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{base_dir.rstrip('/')}/{table}.parquet"
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def text_hash(column: str = "text") -> Column:
    return xxhash64(text_or_empty(column)).alias("text_hash")


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls as empty strings) and ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # Fast path: on pure ASCII, ``lower`` is equivalent and many times faster.
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` ids as holdout data by hashing ``doc_id``. False for null ids."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def join_documents(documents: DataFrame, lookup: Checkpoint, how: str) -> DataFrame:
    """Join documents to ``lookup`` on ``DOCUMENT_KEY``, aliased as ``document`` and ``finding``.

    Broadcasts a small lookup table. Otherwise uses a shuffle hash join to avoid sorting the texts.
    """
    broadcast_enabled = fits_broadcast(documents.sparkSession, 0)
    use_broadcast = lookup.is_small or (
        broadcast_enabled and lookup.figures["size_bytes"] <= MAX_BROADCAST_BYTES
    )
    lookup_df = lookup.frame.hint("broadcast" if use_broadcast else "shuffle_hash")
    same_id = col("document.doc_id").eqNullSafe(col("finding.doc_id"))
    same_text = text_hash("document.text") == col("finding.text_hash")
    return documents.alias("document").join(
        lookup_df.alias("finding"), same_id & same_text, how
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``DOCUMENT_KEY`` is in ``excluded_df``, preserving all columns."""
    return join_documents(
        documents, checkpoint(excluded_df.select(DOCUMENT_KEY).distinct()), "left_anti"
    )


def select_kept_documents(documents: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one row per document marked ``kept`` in ``flags_df`` (one flag per input row)."""
    counts_df = flags_df.groupBy(DOCUMENT_KEY).agg(
        bool_or("kept").alias("kept"), count("*")
    )
    affected_keys = checkpoint(
        counts_df.toDF(*DOCUMENT_KEY, "kept", "rows")
        .filter("NOT kept OR rows > 1")
        .drop("rows"),
        repeated=count_if("kept"),
    )
    unique_df = join_documents(documents, affected_keys, "left_anti")
    if not affected_keys.figures["repeated"]:
        return unique_df
    duplicates_df = join_documents(
        documents, checkpoint(affected_keys.frame.filter("kept")), "left_semi"
    )
    return unique_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))

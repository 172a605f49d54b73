"""Queries that run each operator with its production settings on the tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    floor,
    length,
    log2,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from pitlake.llm import toxicity
from pitlake.llm.corpus import held_out, read_table
from pitlake.llm.decontamination import contamination
from pitlake.llm.exact_dedup import exact_groups
from pitlake.llm.html_extraction import extract_pages
from pitlake.llm.language_model import score_documents
from pitlake.llm.license_templates import BASE_PHRASES
from pitlake.llm.licenses import find_license_spans
from pitlake.llm.line_dedup import drop_frequent_lines
from pitlake.llm.packing import pack_documents, explode_pieces
from pitlake.llm.quality import fit_quality
from pitlake.llm.simhash import near_duplicate_groups

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUALITY_THRESHOLD = 0.3


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    extracted = extract_pages(read_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def frequent_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    cleaned = drop_frequent_lines(read_table(spark, folder, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return exact_groups(read_table(spark, folder, "documents"), keep="largest").drop(
        "text_hash"
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labelled documents, excluding the held-out split."""
    documents = read_table(spark, folder, "documents")
    return toxicity.fit_toxicity(
        documents, _read_training_labels(spark, folder, "toxic")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    score = fit_toxicity_model(spark, folder).score()
    return _predict_labels(
        read_table(spark, folder, "documents"), score, toxicity.THRESHOLD
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Find licenses named or quoted in each document; *base* covers only ``BASE_PHRASES``."""

    def format_labels(spans_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_column}.label")), ",")

    with_spans = find_license_spans(read_table(spark, folder, "documents"))
    base_spans = F.filter("spans", lambda span: span.template < len(BASE_PHRASES))
    return with_spans.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        zeroifnull(array_max("spans.score")).alias("score"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus."""
    documents = read_table(spark, folder, "documents")
    return score_documents(documents, ~held_out(LANGUAGE_MODEL_FOLDS)).select(
        "doc_id",
        (~col("training")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a hash of the matched item ids."""
    tables = (read_table(spark, folder, table) for table in ("documents", "benchmark"))
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its checksum."""
    return explode_pieces(
        pack_documents(read_table(spark, folder, "documents"))
    ).select(
        *("doc_id", "start", "length"),
        crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "tier", "step_group"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality scores and predicted labels, with a log2 length bucket as the only metadata."""
    documents = read_table(spark, folder, "documents")
    labels = _read_training_labels(spark, folder, "quality")
    model = fit_quality(documents, labels, metadata=[floor(log2("n_chars"))])
    return _predict_labels(documents, model.score(), QUALITY_THRESHOLD)


def _read_training_labels(
    spark: SparkSession, folder: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~held_out(CLASSIFIER_FOLDS))
    return labels.select("doc_id", col(label_column).alias("label"))


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out(CLASSIFIER_FOLDS), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

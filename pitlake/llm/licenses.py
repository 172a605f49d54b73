"""License text detection by diagonal voting, using only the DataFrame API.

Every rolling word n-gram of a document is hashed and joined to the template n-grams. Each match
votes for its *diagonal*: its document position minus its template position. An exact copy puts all
votes on one diagonal, while each inserted or deleted word shifts the remaining votes to an adjacent
one, so nearby diagonals are merged before the span they cover is verified.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pitlake.llm.corpus import DOCUMENT_KEY, ascii_lower, text_hash, select_texts
from pitlake.llm.license_templates import TEMPLATES, Template
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.dedup import null_safe_join_condition
from pitlake.operators.frames import from_records

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
MAX_SHIFT = 8
MIN_SCORE = 0.6
# The templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 500_000

_TEMPLATE_COLUMNS = [
    "template",
    "label",
    "template_words",
    "width",
    "max_shift",
    "min_score",
]
_GRAM_SCHEMA = """template int, label string, template_words int, width int, max_shift int,
    min_score double, template_place int, expected array<string>"""


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = GRAM_WORDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Find all exact and approximate occurrences of the templates in each document.

    Returns one row per input row with ``doc_id``, ``n_words`` and ``spans``. Spans are sorted by
    position and contain ``first_word`` and ``last_word`` (zero-based), ``template`` (its index),
    ``label`` and ``score``. The score is the number of matched template words divided by the greater
    of the template and span lengths; it must be at least ``min_score``, or 1 for an exact template.
    Null and empty texts have no words and no spans. Duplicate rows get identical results, a null id
    is treated like any other id, and an empty input returns no rows.
    """
    template_ngrams, widths = _build_template_ngrams(
        documents.sparkSession, templates, ngram_size, min_score
    )
    # Keep each document's first n-gram even if unmatched, so the same scan also lists all documents.
    matches = checkpoint(
        _build_document_ngrams(documents, widths)
        .join(broadcast(template_ngrams), "gram_hash", "left")
        .filter("template IS NOT NULL OR opening")
        .withColumn("same_words", expr("slice(found, 1, width) = expected"))
        .drop("gram_hash", "found", "expected")
    ).frame
    scanned_docs = matches.filter("opening AND coalesce(first_of_hash, true)").select(
        *DOCUMENT_KEY, "n_words"
    )
    span = struct("first_word", "last_word", "template", "label", "score")
    grouped_spans = _verify_bands(
        _group_diagonal_bands(matches.filter("same_words"))
    ).groupBy(DOCUMENT_KEY)
    spans_by_doc = grouped_spans.agg(sort_array(collect_list(span)).alias("spans"))
    return (
        scanned_docs.alias("scanned")
        .join(
            spans_by_doc.alias("listed"),
            null_safe_join_condition("scanned", "listed", DOCUMENT_KEY),
            "left",
        )
        .selectExpr("scanned.doc_id", "n_words", "coalesce(spans, array()) AS spans")
    )


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[Template],
    ngram_size: int,
    min_score: float,
) -> tuple[DataFrame, list[int]]:
    """Return the template n-grams with their positions, and the distinct n-gram widths.

    A template shorter than ``ngram_size`` produces a single, shorter n-gram.
    """
    records = []
    for template_index, template in enumerate(templates):
        words = re.findall(WORD, template.text.encode().lower().decode())
        if not words:
            raise ValueError(f"a template of {template.label} has no words")
        width = min(ngram_size, len(words))
        thresholds = (
            (0, 1.0) if template.exact else (min(MAX_SHIFT, len(words) // 4), min_score)
        )
        metadata = (template_index, template.label, len(words), width, *thresholds)
        records += [
            (*metadata, position, words[position : position + width])
            for position in range(len(words) - width + 1)
        ]
    if not 0 < len(records) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    hash_window = Window.partitionBy("gram_hash").orderBy("template", "template_place")
    ngrams = (
        from_records(spark, records, _GRAM_SCHEMA)
        .coalesce(1)
        .withColumn("gram_hash", xxhash64("width", "expected"))
        .withColumn("first_of_hash", row_number().over(hash_window) == 1)
    )
    return ngrams, sorted({len(record[-1]) for record in records})


def _build_document_ngrams(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per word position and width, with its hash and the words starting there."""
    words = regexp_extract_all(ascii_lower(col("text")), lit(WORD), lit(0))
    tokenized_df = select_texts(documents, text_hash()).select(
        *DOCUMENT_KEY, words.alias("words")
    )
    shifted_words = [
        F.slice("words", offset + 1, size("words")).alias(f"word_{offset}")
        for offset in range(widths[-1])
    ]
    windows_df = tokenized_df.select(
        *DOCUMENT_KEY,
        size("words").cast("bigint").alias("n_words"),
        arrays_zip(*shifted_words).alias("windows"),
    )
    exploded_df = windows_df.select(
        *DOCUMENT_KEY, "n_words", posexplode_outer("windows").alias("place", "window")
    )
    window_words = [col(f"window.word_{offset}") for offset in range(widths[-1])]
    hashes = array(*(xxhash64(lit(width), *window_words[:width]) for width in widths))
    return exploded_df.select(
        "*", posexplode(hashes).alias("variant", "gram_hash")
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        "place",
        "gram_hash",
        array(*window_words).alias("found"),
        expr("coalesce(place, 0) = 0 AND variant = 0 AS opening"),
    )


def _group_diagonal_bands(matches: DataFrame) -> DataFrame:
    """Collect the matched template positions per diagonal and group nearby diagonals into bands."""
    diagonal = (col("place") - col("template_place")).cast("bigint").alias("diagonal")
    votes = matches.groupBy(*DOCUMENT_KEY, *_TEMPLATE_COLUMNS, diagonal).agg(
        collect_set("template_place").alias("votes")
    )
    diagonal_window = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(diagonal_window)
    return votes.withColumn("apart", shift > col("max_shift")).withColumn(
        "band", count_if("apart").over(diagonal_window)
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Compute each band's span and score, and keep the spans that reach ``min_score``."""

    def expand_ngram_positions(start: Column) -> Column:
        return sequence(start, start + col("width") - 1)

    spans = bands.groupBy(*DOCUMENT_KEY, *_TEMPLATE_COLUMNS, "band").agg(
        expr("min(diagonal + array_min(votes)) AS first_word"),
        expr("max(diagonal + array_max(votes) + width - 1) AS last_word"),
        expr("array_distinct(flatten(collect_set(votes))) AS votes"),
    )
    n_matched_words = size(
        array_distinct(flatten(transform("votes", expand_ngram_positions)))
    )
    score = n_matched_words / expr(
        "greatest(template_words, last_word - first_word + 1)"
    )
    return spans.withColumn("score", score).filter("score >= min_score")

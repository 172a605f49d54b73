"""Fit a classifier on a bounded sample of labelled documents and use it for batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from pitlake.llm.arrays import chunk_by_size, release_memory
from pitlake.llm.words import text_sizes
from pitlake.operators.frames import union

MAX_ROWS_PER_CLASS = 3_000
MAX_SAMPLE_BYTES = 16 * 1024 * 1024
_SCORING_BATCH_BYTES = 4 * 1024 * 1024


def fit_on_sample(
    inputs: DataFrame,
    labels: DataFrame,
    fit: Callable[[pa.Table], Sequence[np.ndarray]],
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> list[np.ndarray]:
    """Run ``fit`` on a sample of the labelled ``inputs`` and return the fitted arrays.

    ``labels`` holds ``doc_id`` and ``label``; labels other than 0 and 1, and null ids, are ignored.
    The sample takes each class's first ``max_rows_per_class`` ids in hash order and keeps the whole
    texts that fit within ``max_bytes`` in total. It does not depend on the input partitioning.
    """
    id_hash = xxhash64("doc_id")
    matched_labels = labels.select("doc_id", "label").join(
        inputs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = union(
        matched_labels.filter(col("label") == label)
        .distinct()
        .orderBy(id_hash)
        .limit(max_rows_per_class)
        for label in (0, 1)
    )
    sample = inputs.join(broadcast(sampled_labels), "doc_id").dropDuplicates(
        ["doc_id", "text", "label"]
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample_batches := list(_limit_by_bytes(batches, max_bytes)):
            buffer = BytesIO()
            np.savez(buffer, *fit(pa.Table.from_batches(sample_batches)))
            release_memory()
            yield pa.record_batch({"model": [buffer.getvalue()]})

    sorted_sample = sample.repartition(1).sortWithinPartitions(id_hash, "text", "label")
    if model_rows := sorted_sample.mapInArrow(fit_partition, "model binary").collect():
        return list(np.load(BytesIO(model_rows[0].model)).values())
    return list(fit(sample.limit(0).toArrow()))


def score_column(
    predict: Callable[..., np.ndarray], text: Column, *extra_cols: Column
) -> Column:
    """Apply ``predict`` to non-null ``text`` and any extra columns, a few megabytes at a time."""

    @arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        chunks = chunk_by_size(text_sizes(columns[0]), _SCORING_BATCH_BYTES)
        scores = [predict(*(column[chunk] for column in columns)) for chunk in chunks]
        release_memory()
        return pa.array(np.concatenate([[], *scores]))

    # Mark the UDF nondeterministic so Spark does not inline it into every filter and expression.
    return score.asNondeterministic()(text, *extra_cols)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))


def _limit_by_bytes(
    batches: Iterator[pa.RecordBatch], bytes_left: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep_mask = []
        for size in text_sizes(batch["text"]).tolist():
            keep_mask.append(size <= bytes_left)
            bytes_left -= size if size <= bytes_left else 0
        yield batch.filter(keep_mask)

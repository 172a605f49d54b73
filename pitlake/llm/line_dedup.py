"""Boilerplate line removal, backed by an LSM-style index of line hashes.

This module uses only the DataFrame API. A *run* is a table of 128-bit line hashes with document
counts, bucketed and sorted by hash, so a sort-merge join against it shuffles only the new batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from pitlake.files import HadoopFileSystem, allocate_run_folder
from pitlake.llm.corpus import (
    DOCUMENT_KEY,
    ascii_lower,
    join_documents,
    text_hash,
    select_texts,
)
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.frames import get_shuffle_partitions, union_all
from pitlake.scratch import scratch_folder, tidy

MIN_DOCUMENTS = 10
WHITE_SPACE = " \t\n\v\f\r"

_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high bigint, hash_low bigint, documents bigint"


def hash_lines(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return the document key, ``position`` and hash of each normalised line.

    Normalisation trims whitespace and lower-cases A-Z. Lines with fewer than ``min_length`` code
    points after normalisation are excluded, so they are never removed as boilerplate.
    """
    lines = select_texts(documents, text_hash()).select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    normalised_lines = lines.filter(length(trimmed) >= min_length).withColumn(
        "key", ascii_lower(trimmed)
    )
    return normalised_lines.select(
        *DOCUMENT_KEY,
        "position",
        *(xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS),
    )


class LineIndex:
    """Incremental index of the number of documents that contain each line.

    Each batch is written as a level-0 run, and ``fan_in`` runs on one level are compacted into a
    single run on the next, so a hash is rewritten only a logarithmic number of times. A small
    manifest commits each batch atomically. A reopened index keeps the settings it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        fan_in: int = 2,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self._folder = self._files.absolute(folder)
        manifests = [
            name
            for name in self._files.children(folder)
            if name.startswith("manifest-")
        ]
        self._state = {
            "min_documents": min_documents,
            "fan_in": fan_in,
            "buckets": get_shuffle_partitions(spark),
            "batches": [],
            "levels": [],
        }
        if manifests:
            self._state = json.loads(
                self._files.read_text(f"{self._folder}/{manifests[-1]}")
            )

    @property
    def levels(self) -> list[list[str]]:
        """The paths of the runs on each level."""
        return [list(level) for level in self._state["levels"]]

    def uncounted(self, line_hashes: DataFrame) -> DataFrame:
        """Count a batch's documents per hash, excluding hashes already frequent in any one run."""
        counts = (
            line_hashes.select(*_HASH_COLUMNS, *DOCUMENT_KEY)
            .distinct()
            .groupBy(_HASH_COLUMNS)
            .agg(count("*"))
        ).toDF(*_HASH_COLUMNS, "documents")
        for level in reversed(self.levels):
            for run_path in level:
                frequent_hashes = self._read(run_path).filter(self._is_frequent)
                counts = counts.join(
                    frequent_hashes.hint("merge"), _HASH_COLUMNS, "left_anti"
                )
        return counts

    def add(self, batch_id: str, line_hashes: DataFrame) -> None:
        """Index the ``hash_lines`` output for new documents, skipping already committed batches."""
        if batch_id in self._state["batches"]:
            return
        run_path = self._write(self.uncounted(line_hashes))
        levels, obsolete_paths = self.levels, []
        for level in levels:
            level.append(run_path)
            if len(level) < self._state["fan_in"]:
                break
            run_path = self._write(self._summed(level))
            obsolete_paths += level
            level.clear()
        else:
            levels.append([run_path])

        state = {
            **self._state,
            "levels": levels,
            "batches": [*self._state["batches"], batch_id],
        }
        manifest_name = f"manifest-{len(state['batches']):010d}.json"
        self._files.publish_text(self._folder, manifest_name, json.dumps(state))
        self._state = state
        for path in obsolete_paths:
            self._files.discard(path)

    def frequent(self) -> DataFrame:
        """Return the hashes of lines seen in at least ``min_documents`` documents so far."""
        run_paths = [run_path for level in self.levels for run_path in level]
        return self._summed(run_paths).filter(self._is_frequent).select(_HASH_COLUMNS)

    @property
    def _is_frequent(self) -> Column:
        return col("documents") >= self._state["min_documents"]

    def _summed(self, run_paths: list[str]) -> DataFrame:
        counts = union_all(self._spark, map(self._read, run_paths), _RUN_SCHEMA)
        return counts.groupBy(_HASH_COLUMNS).agg(F.sum("documents").alias("documents"))

    def _write(self, counts: DataFrame) -> str:
        run_path = allocate_run_folder(self._folder, "run-")
        n_buckets = self._state["buckets"]
        writer = (
            counts.repartition(n_buckets, *_HASH_COLUMNS)
            .write.bucketBy(n_buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with self._table_name() as table:
            writer.saveAsTable(table, format="parquet", path=run_path)
        return run_path

    def _read(self, run_path: str) -> DataFrame:
        bucket_columns = ", ".join(_HASH_COLUMNS)
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({bucket_columns}) "
                f"SORTED BY ({bucket_columns}) INTO {self._state['buckets']} BUCKETS LOCATION {{run}}",
                run=run_path,
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary external table name; Spark keeps bucket metadata only in its catalog."""
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def remove_frequent_lines(
    documents: DataFrame, line_hashes: DataFrame, index: LineIndex
) -> DataFrame:
    """Remove the lines that are frequent in the index, given the documents' ``hash_lines`` output."""
    frequent_hashes = checkpoint(index.frequent())
    dropped_positions = checkpoint(
        line_hashes.join(frequent_hashes.join_side, _HASH_COLUMNS, "left_semi")
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
    frequent_hashes.discard()
    lines_df = join_documents(
        select_texts(documents), dropped_positions, "left"
    ).selectExpr(
        "document.doc_id",
        r"split(text, '\n') AS lines",
        "coalesce(dropped, array()) AS dropped",
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return lines_df.select(
        "doc_id",
        array_join(
            transform(retained_positions, lambda pos: get("lines", pos)), "\n"
        ).alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        size("dropped").cast("bigint").alias("n_dropped"),
    )


@tidy
def drop_frequent_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = 1,
    batches: int = 3,
) -> DataFrame:
    """Remove every line whose normalised form occurs in at least ``min_documents`` documents.

    The corpus is added to a new ``LineIndex`` in ``batches`` batches; the batch count does not
    affect the result. Returns one row per input row with ``doc_id``, the remaining ``text``,
    ``n_lines`` and ``n_dropped``. A null or empty text counts as one empty line. Rows with the same
    id and text count as one document, and a null id is treated like any other id. An empty input
    returns no rows.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, scratch_folder(spark), min_documents)
    line_hashes = checkpoint(hash_lines(documents, min_length))
    for batch_id in range(batches):
        index.add(
            str(batch_id),
            line_hashes.frame.filter(
                pmod(xxhash64(*DOCUMENT_KEY), batches) == batch_id
            ),
        )
    return remove_frequent_lines(documents, line_hashes.frame, index)

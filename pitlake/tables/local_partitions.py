"""Write large numbers of partitions to a local or mounted filesystem.

Without its native library, Hadoop spawns a ``chmod`` process for every local directory, file and
checksum file it creates, which takes far longer than writing a small partition. To avoid this,
Spark only shuffles and sorts the rows, and each task writes its partitions with Arrow.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from pitlake.files import HadoopFileSystem, allocate_run_folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Below this many rows per file, dictionary encoding adds time and saves almost no space.
DICTIONARY_ENCODING_MIN_ROWS = 400

_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"
# Codecs and data types that Arrow and Spark write the same way.
_SUPPORTED_CODECS = ("snappy", "gzip", "zstd")
_SUPPORTED_TYPES = (
    IntegralType,
    FloatType,
    DoubleType,
    BooleanType,
    StringType,
    DateType,
)


def supports_local_write(
    rows: DataFrame, partition_by: Sequence[str], location: str
) -> bool:
    """Check for integer partition columns, supported types and settings, and a local path."""
    spark = rows.sparkSession
    column_types = {field.name: field.dataType for field in rows.schema}
    return (
        all(
            isinstance(column_types.get(column), IntegralType)
            for column in partition_by
        )
        and all(
            isinstance(data_type, _SUPPORTED_TYPES)
            for data_type in column_types.values()
        )
        and len(column_types) > len(partition_by)
        and spark.conf.get(_CODEC_CONFIG_KEY) in _SUPPORTED_CODECS
        and spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
        and HadoopFileSystem(spark, location).is_local()
    )


@contextmanager
def staged(
    rows: DataFrame, partition_by: Sequence[str], parent: str
) -> Iterator[DataFrame]:
    """Stage rows in a hidden directory under ``parent`` and yield a manifest of the files.

    The manifest lists one ``file`` per task and ``partition``. Each task attempt writes to its own
    directory, and only the attempt that Spark commits is listed. Files still in the staging
    directory are deleted when the context exits.
    """
    spark = rows.sparkSession
    fs = HadoopFileSystem(spark, parent)
    staging_dir = allocate_run_folder(parent, "_staging_")
    local_dir = fs.local_path(staging_dir)
    codec = spark.conf.get(_CODEC_CONFIG_KEY)

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["_partition"])
            data_batch = batch.drop_columns("_partition")
            run_ends = runs.run_ends.to_pylist()
            for partition, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield partition, data_batch[start:end]

    def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, written_files = uuid4().hex, []
        os.makedirs(f"{local_dir}/{attempt_id}")
        for partition, group in groupby(split_by_partition(batches), itemgetter(0)):
            file_path = f"{local_dir}/{attempt_id}/part-{len(written_files)}-{attempt_id}.{codec}.parquet"
            _write_file(map(itemgetter(1), group), file_path, codec)
            written_files.append({"partition": partition, "file": file_path})
        if written_files:
            yield pa.RecordBatch.from_pylist(written_files)

    path_exprs = [
        f"'{key}=' || nvl(string(`{key}`), '{NULL_PARTITION}')" for key in partition_by
    ]
    manifest_df = (
        rows.sortWithinPartitions(*partition_by)
        .withColumn("_partition", concat_ws("/", *map(expr, path_exprs)))
        .drop(*partition_by)
        .mapInArrow(write_partitions, "partition string, file string")
    )
    try:
        manifest_df.write.parquet(f"{staging_dir}/listing")
        yield spark.read.schema(manifest_df.schema).parquet(f"{staging_dir}/listing")
    finally:
        fs.discard(staging_dir)


def move_staged_files(manifest_df: DataFrame, location: str) -> None:
    """Move staged files into their partition directories. Task retries skip files already moved."""
    table_dir = HadoopFileSystem(manifest_df.sparkSession, location).local_path(
        location
    )

    def move_file(row: Row) -> None:
        target_path = f"{table_dir}/{row.partition}/{os.path.basename(row.file)}"
        if not os.path.exists(target_path):
            os.makedirs(os.path.dirname(target_path), exist_ok=True)
            os.rename(row.file, target_path)

    manifest_df.foreach(move_file)


def _write_file(batches: Iterator[pa.RecordBatch], file_path: str, codec: str) -> None:
    # Peek at two batches, since even a large partition may start with the last few rows of a batch.
    first_batches = list(islice(batches, 2))
    write_options = {
        "compression": codec,
        "use_dictionary": sum(map(len, first_batches)) >= DICTIONARY_ENCODING_MIN_ROWS,
    }
    with (
        pa.OSFile(file_path, "wb") as sink,
        pq.ParquetWriter(
            sink, first_batches[0].schema, store_schema=False, **write_options
        ) as writer,
    ):
        for batch in chain(first_batches, batches):
            writer.write_batch(batch)

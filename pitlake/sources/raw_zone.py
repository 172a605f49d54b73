"""The raw layer: text files stored under ``<root>/<file date>/<feed's file name>``.

A feed's path may be a single file or a directory of files; both are read the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    input_file_name,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_json,
    when,
)

from pitlake.files import HadoopFileSystem, allocate_run_folder
from pitlake.operators.frames import ensure_min_partitions, union_all
from pitlake.sources.feeds import Feed, Format

# Multi-line and gzipped files are not splittable, so file size determines read parallelism.
LINES_PER_FILE = 1_000_000
OBJECTS_PER_DOCUMENT = 10_000
# Empty marker file indicating that a batch's CSV fields contain line breaks.
QUOTED_LINE_BREAKS_MARKER = "_QUOTED_LINE_BREAKS"

# RFC 4180: quotes are escaped by doubling and whitespace is preserved.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_CORRUPT_RECORD_ERROR_PREFIX = "unreadable record in "


class CorruptRawFileError(ValueError):
    """A raw file is truncated or otherwise unreadable. None of its data was stored."""


@contextmanager
def reporting_damage() -> Iterator[None]:
    """Raise ``CorruptRawFileError`` if a Spark job in the block fails on a corrupt raw file."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(rf"{_CORRUPT_RECORD_ERROR_PREFIX}\S+", str(error)):
            raise CorruptRawFileError(error_match[0]) from error
        raise


@dataclass(frozen=True)
class RawZone:
    """Raw feed files under one root, with one directory per file date."""

    spark: SparkSession
    root: str

    def path(self, feed: Feed, file_date: date) -> str:
        return f"{self.root}/{file_date}/{feed.file_name}"

    def read(self, feed: Feed, file_date: date) -> DataFrame:
        """Read one batch using its declared schema, with snake_case columns and ``file_date``.

        Values that cannot be cast become null. A missing batch raises an error, and a corrupt
        record fails the job that reads it.
        """
        path = self.path(feed, file_date)
        read_fn = _read_csv if feed.format is Format.CSV else _read_json
        df = read_fn(self.spark, feed, path)
        return df.toDF(*feed.columns).withColumn("file_date", lit(file_date))

    def read_all(self, feed: Feed) -> DataFrame:
        """Load every delivered batch of a feed with ``read`` and union the results."""
        schema = ", ".join([*map(" ".join, feed.columns.items()), "file_date date"])
        return union_all(
            self.spark, (self.read(feed, day) for day in self.dates(feed)), schema
        )

    def read_inferred(self, feed: Feed, file_date: date) -> DataFrame:
        """Read one JSON batch with schema inference, keeping all fields and their source names.

        Inference needs an extra scan, so use this to inspect a batch rather than to load it.
        """
        if feed.format is Format.CSV:
            raise ValueError(f"{feed.name} is not a JSON feed")
        multiline = feed.format is Format.JSON_DOCUMENT
        return self.spark.read.json(self.path(feed, file_date), multiLine=multiline)

    def land(
        self, feed: Feed, batches: DataFrame, compressed: bool = False
    ) -> list[date]:
        """Write an exported table's batches in the feed's format and return all landed dates.

        All batches are staged in one pass, then each is moved as a unit to its date directory.
        Batches that have already landed are skipped, so a growing export can be landed weekly.
        With ``compressed``, files are gzipped; they are read the same way as uncompressed files.
        """
        fs = HadoopFileSystem(self.spark, self.root)
        staging = allocate_run_folder(self.root, "_landing_")
        landed_dates = self.dates(feed)
        options = _GZIP_OPTIONS if compressed else {}
        try:
            df = batches.select(*feed.columns, "file_date").toDF(
                *feed.fields, "file_date"
            )
            _write(
                feed, df.filter(~col("file_date").isin(landed_dates)), staging, options
            )
            for name in fs.children(staging):
                if name.startswith("file_date="):
                    landed_dates.append(
                        date.fromisoformat(name.removeprefix("file_date="))
                    )
                    fs.move(f"{staging}/{name}", self.path(feed, landed_dates[-1]))
        finally:
            fs.discard(staging)
        return sorted(landed_dates)

    def land_empty(self, feed: Feed, file_date: date) -> None:
        """Create an empty directory to distinguish a batch with no rows from a missing batch."""
        HadoopFileSystem(self.spark, self.root).make_folder(self.path(feed, file_date))

    def dates(self, feed: Feed) -> list[date]:
        """Return the dates for which a feed has been delivered, oldest first."""
        fs = HadoopFileSystem(self.spark, self.root)
        names = [
            name for name in fs.children(self.root) if re.fullmatch("[0-9-]{10}", name)
        ]
        return [
            day
            for day in map(date.fromisoformat, names)
            if fs.exists(self.path(feed, day))
        ]


def _read_json(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read a JSON feed, failing on corrupt records whose fields are all null.

    Spark keeps the other fields when one value is invalid, but nulls all fields of malformed JSON.
    """
    reader = spark.read.schema(f"{feed.schema}, {_CORRUPT_RECORD_COLUMN} string")
    multiline = feed.format is Format.JSON_DOCUMENT
    df = reader.json(
        path, multiLine=multiline, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    return df.filter(
        _filter_or_raise(isnotnull(_CORRUPT_RECORD_COLUMN) & _all_null(feed))
    ).drop(_CORRUPT_RECORD_COLUMN)


def _read_csv(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read CSV fields as strings, then cast, so only a wrong field count makes a record corrupt."""
    multiline = (
        feed.quoted_line_breaks
        or QUOTED_LINE_BREAKS_MARKER in HadoopFileSystem(spark, path).children(path)
    )
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in (*feed.fields, _CORRUPT_RECORD_COLUMN))
    )
    df = reader.options(
        **_CSV_DIALECT, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    ).csv(
        path,
        header=feed.header,
        multiLine=multiline,
        # Spark would otherwise infer the line separator from the first line break, even a quoted
        # one. The last field is numeric, so casting it strips the CR left by a CRLF.
        lineSep="\n" if multiline and not feed.header else None,
    )
    is_blank = col(_CORRUPT_RECORD_COLUMN).rlike(r"\A\s*\z")
    # Spark only checks the field count if no columns are pruned, which the last condition ensures.
    valid_df = df.filter(
        _filter_or_raise(~is_blank, wanted=is_blank.isNull() & ~_all_null(feed))
    )
    return valid_df.select(
        *(col(name).try_cast(dtype) for name, dtype in feed.fields.items())
    )


def _all_null(feed: Feed) -> Column:
    return expr(" AND ".join(f"`{field}` IS NULL" for field in feed.fields))


def _filter_or_raise(damaged: Column, wanted: Column | bool = True) -> Column:
    """Build a predicate that keeps ``wanted`` rows and raises on ``damaged`` ones, naming the file.

    ``input_file_name`` also makes the predicate non-deterministic. The optimizer would otherwise
    infer a constraint for every combination of downstream column aliases, which takes minutes.
    """
    error_message = concat(lit(_CORRUPT_RECORD_ERROR_PREFIX), input_file_name())
    return when(damaged, raise_error(error_message)).otherwise(wanted)


def _write(feed: Feed, df: DataFrame, folder: str, options: Mapping[str, str]) -> None:
    if feed.format is Format.CSV:
        _write_csv(
            feed, df if feed.header else ensure_min_partitions(df), folder, options
        )
    elif feed.format is Format.JSON_LINES:
        writer = df.write.partitionBy("file_date").options(**options)
        writer.option("maxRecordsPerFile", LINES_PER_FILE).json(folder)
    else:
        writer = (
            _build_json_documents(feed, df)
            .write.partitionBy("file_date")
            .options(**options)
        )
        writer.option("maxRecordsPerFile", 1).text(folder)


def _write_csv(
    feed: Feed, df: DataFrame, folder: str, options: Mapping[str, str]
) -> None:
    row_text = concat_ws(
        "", *(name for name, dtype in feed.fields.items() if dtype == "string")
    )
    multiline_date = when(row_text.rlike(r"[\r\n]"), col("file_date").cast("string"))
    observation = Observation()
    writer = df.observe(observation, collect_set(multiline_date).alias("batches")).write
    csv_options = {
        **_CSV_DIALECT,
        "header": feed.header,
        "maxRecordsPerFile": LINES_PER_FILE,
    }
    writer.partitionBy("file_date").options(**csv_options, **options).csv(folder)
    for file_date in observation.get["batches"]:
        fs = HadoopFileSystem(df.sparkSession, folder)
        fs.publish_text(
            f"{folder}/file_date={file_date}", QUOTED_LINE_BREAKS_MARKER, ""
        )


def _build_json_documents(feed: Feed, df: DataFrame) -> DataFrame:
    """Group records into JSON arrays of bounded length, one row per output file.

    Records are assigned round-robin to pairs of documents by scan position, which is stable across
    task retries. Assigning by value could put an unbounded number of duplicates in one document.
    """
    indexed_df = df.select(
        "file_date",
        monotonically_increasing_id().alias("place"),
        to_json(struct(*feed.fields)).alias("record"),
    )
    document_id = expr(f"place DIV {2 * OBJECTS_PER_DOCUMENT} * 2 + place % 2").alias(
        "document"
    )
    text = concat(lit("[\n"), array_join(collect_list("record"), ",\n"), lit("\n]"))
    return (
        indexed_df.groupBy("file_date", document_id)
        .agg(text.alias("text"))
        .drop("document")
    )

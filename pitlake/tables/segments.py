"""Merge-on-read segment storage for versioned tables.

Data files are immutable. A row is identified by its file and its position in that file. Spark's
scan metadata provides both, so plain Parquet files can be imported without a rewrite. An updated
row carries a tombstone, the ID of the row it replaces, and a delete writes only tombstones. A
version is read by scanning its segments and anti-joining against their tombstones.

That join is always a broadcast join, so reads never shuffle: a commit that would leave too many
tombstones to broadcast also compacts just the files containing deleted rows. Compaction avoids
shuffling their rows too, by filtering them against bitmaps of the deleted positions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import array, broadcast, expr, spark_partition_id, xxhash64
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pitlake.files import HadoopFileSystem, allocate_run_folder
from pitlake.operators.checkpoints import FIELD_BYTES, checkpoint, fits_broadcast
from pitlake.operators.dedup import keep_first, drop_null_keys
from pitlake.operators.frames import empty, estimate_input_bytes, union
from pitlake.tables.commits import Layout, Segment

MAX_SEGMENTS = 100
# Inputs up to this size produce about one file, so they skip sampling for range partitioning.
SINGLE_FILE_INPUT_BYTES = 4 * 1024 * 1024
# At one bit per row, the deletion bitmaps for this many rows take about 10 MB to broadcast.
ROWS_PER_FILE_GROUP = 64_000_000

ROW_ID = ["_file", "_position"]
DELETED_ROW_ID = ["_retired_file", "_retired_position"]
# Segment name for the files already in a table's directory when the table was converted.
IMPORTED_SEGMENT = "adopted"
_SEGMENT_PREFIX = "_segment="
_FILE_NAME = "_metadata.file_name"
_SEGMENT_NAME = f"coalesce(_segment, '{IMPORTED_SEGMENT}')"
# Map a row position to its bitmap, word and bit. Each bitmap has 16 words of 64 bits.
_WORDS_PER_BITMAP = 16
_BITMAP_INDEX_EXPR = "shiftright(_position, 10) AS _bitmap"
_WORD = f"int(shiftright(_position, 6) & {_WORDS_PER_BITMAP - 1})"
_BIT = "int(_position & 63)"


def tombstone_exprs(table_alias: str | None = None) -> list[str]:
    """Return select expressions that give a new row a tombstone for the stored row it replaces."""
    qualifier = f"{table_alias}." if table_alias else ""
    return [
        f"{qualifier}{id_column} AS {tombstone_column}"
        for id_column, tombstone_column in zip(ROW_ID, DELETED_ROW_ID)
    ]


@dataclass(frozen=True)
class SegmentStore:
    """Read and write the segments in a table directory, using one schema and layout."""

    spark: SparkSession
    path: str
    schema: StructType
    layout: Layout

    @property
    def root(self) -> str:
        return f"{self.path}/_segments"

    @property
    def columns(self) -> list[str]:
        """The table's column names, quoted for use in expressions."""
        return [f"`{name}`" for name in self.schema.names]

    def folder(self, segment: Segment) -> str:
        return (
            self.path
            if segment.name == IMPORTED_SEGMENT
            else f"{self.root}/{_SEGMENT_PREFIX}{segment.name}"
        )

    def partitions(self, segments: Sequence[Segment]) -> tuple[str, ...]:
        """Return the segments' values for the first partition column, as in directory names."""
        if not self.layout.partition_by:
            return ()
        fs = HadoopFileSystem(self.spark, self.path)
        names = {
            name for segment in segments for name in fs.children(self.folder(segment))
        }
        return tuple(sorted(name.partition("=")[2] for name in names if "=" in name))

    def write(self, rows: DataFrame, source: DataFrame | None = None) -> Segment:
        """Write rows to files of about the advisory size; a skewed race or season gets several.

        If ``rows`` derives from several inputs, pass the one that bounds its row count as
        ``source`` for the size estimate.
        """
        is_small_input = (
            estimate_input_bytes(rows if source is None else source)
            <= SINGLE_FILE_INPUT_BYTES
        )
        rows = rows.to(self._stored_schema)
        sort_columns = [*self.layout.partition_by, *self.layout.cluster_by]
        if self.layout.cluster_by and not is_small_input:
            salted_df = rows.withColumn("_salt", spark_partition_id())
            rows = salted_df.repartitionByRange(*sort_columns, "_salt").drop("_salt")
        elif sort_columns:
            rows = rows.hint(
                "rebalance", *(self.layout.partition_by or sort_columns[:1])
            )
        return self._save(
            rows.sortWithinPartitions(*sort_columns) if sort_columns else rows,
            "count(*)",
        )

    def write_distinct(self, rows: DataFrame, key: Sequence[str]) -> Segment:
        """Like ``write``, but deduplicate rows during the sort that clusters the files.

        ``key`` is nearly unique per row, so it is used instead of a salt.
        """
        if (
            not self.layout.cluster_by
            or estimate_input_bytes(rows) <= SINGLE_FILE_INPUT_BYTES
        ):
            return self.write(rows.distinct())
        sort_columns = list(
            dict.fromkeys([*self.layout.partition_by, *self.layout.cluster_by, *key])
        )
        all_columns = list(dict.fromkeys([*sort_columns, *rows.columns]))
        deduplicated_df = keep_first(
            rows.repartitionByRange(*sort_columns), all_columns, sort_columns[0]
        )
        return self._save(
            deduplicated_df.sortWithinPartitions(*sort_columns).to(self._stored_schema),
            "count(*)",
        )

    def write_removal(self, to_delete_df: DataFrame) -> Segment:
        """Write tombstones for the given live rows, without their data values."""
        tombstones_df = to_delete_df.selectExpr(
            *self.layout.partition_by, *tombstone_exprs()
        ).to(self._stored_schema)
        return self._save(
            tombstones_df.hint("rebalance", *self.layout.partition_by), "0"
        )

    def scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read all rows, deleted or not, with their IDs, ``_segment`` and ``_file_name``."""
        schema = StructType(
            [*self._stored_schema, StructField("_segment", StringType())]
        )
        metadata_exprs = ["_segment", f"{_FILE_NAME} AS _file_name"]
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*map(self.folder, group))
            .filter(_active_files_predicate(group))
            .selectExpr(
                *self.columns, *self._row_id(moved), *DELETED_ROW_ID, *metadata_exprs
            )
            for base_path, moved, group in self._read_alike(segments)
        ]
        return (
            union(scans)
            if scans
            else empty(self.spark, schema.add("_file_name", "string"))
        )

    def few_retired(self, segments: Sequence[Segment]) -> bool:
        """Check whether the segments' tombstones can be broadcast, so reads need no shuffle."""
        num_tombstones = sum(segment.retired for segment in segments)
        return not num_tombstones or fits_broadcast(
            self.spark, num_tombstones * FIELD_BYTES * (len(ROW_ID) + 1)
        )

    def retired_ids(self, segments: Sequence[Segment]) -> DataFrame:
        """Return the row IDs the segments delete, with a join hint based on the recorded counts."""
        return self._retired(segments).hint(
            "broadcast" if self.few_retired(segments) else "merge"
        )

    def retired_rows(
        self, segments: Sequence[Segment], tombstone_segments: Sequence[Segment]
    ) -> DataFrame:
        """Return the rows deleted by ``tombstone_segments``, with IDs, without shuffling them."""
        stored_df = self.scan(segments)
        columns = [*self.columns, *ROW_ID]
        if self.few_retired(tombstone_segments):
            return stored_df.join(
                self.retired_ids(tombstone_segments), ROW_ID, "left_semi"
            ).selectExpr(*columns)
        affected_df = stored_df.filter(
            _in_predicate(
                "xxhash64(_file_name)", self._worn_files(segments, tombstone_segments)
            )
        )
        deleted_dfs = [
            checkpoint(flagged_df.filter("_is_retired").selectExpr(*columns)).frame
            for flagged_df in self._sifted(
                affected_df, _count_rows_by_file(affected_df), tombstone_segments
            )
        ]
        return union(deleted_dfs or [stored_df.selectExpr(*columns).limit(0)])

    def repeats(self, segment: Segment, key: Sequence[str]) -> bool:
        """Check a segment for duplicate keys, ignoring keys with nulls. Only key columns are read.

        Keys that differ only in the low bits of an integer, such as a driver's laps, are shuffled
        as one bitmask with a bit per key. A duplicate results in fewer set bits than rows.
        """
        keys_df = drop_null_keys(self.scan([segment]), key).select(*key)
        integer_columns = [
            field.name
            for field in keys_df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        if not integer_columns:
            return not keys_df.groupBy(*key).count().filter("count > 1").isEmpty()
        column_order = [
            *self.layout.partition_by,
            *self.layout.cluster_by,
            *integer_columns,
        ]
        bitmask_column = max(integer_columns, key=column_order.index)
        other_columns = [name for name in keys_df.columns if name != bitmask_column]
        bit_count_expr = (
            f"bit_count(bit_or(shiftleft(1L, int(`{bitmask_column}` & 63))))"
        )
        grouped_keys = keys_df.groupBy(
            *other_columns, expr(f"shiftright(`{bitmask_column}`, 6)")
        )
        return (
            not grouped_keys.agg(expr(f"count(*) > {bit_count_expr} AS _repeats"))
            .filter("_repeats")
            .isEmpty()
        )

    def settled(
        self, retained: Sequence[Segment], written: Sequence[Segment]
    ) -> tuple[Segment, ...]:
        """Return the segments of a new version, compacted as needed to keep reads cheap."""
        segments = (*retained, *written)
        small_segments = []
        if len(segments) > MAX_SEGMENTS:
            small_segments = sorted(retained, key=lambda segment: segment.rows)[
                : len(retained) - MAX_SEGMENTS // 2
            ]
        if small_segments or not self.few_retired(segments):
            return self.purged(segments, small_segments)
        return segments

    def purged(
        self,
        segments: Sequence[Segment],
        segments_to_compact: Collection[Segment] = (),
        keep_ids: bool = False,
    ) -> tuple[Segment, ...]:
        """Purge deleted rows and return segments containing the same live rows.

        Only files containing deleted rows and those in ``segments_to_compact`` are rewritten. With
        ``keep_ids``, rewritten rows keep their IDs, so tombstones in later versions still apply.
        """
        affected_file_hashes = self._worn_files(segments, segments)
        segment_names = [segment.name for segment in segments_to_compact]
        needs_rewrite = expr(
            _in_predicate("xxhash64(_file_name)", affected_file_hashes)
        )
        if segment_names:
            needs_rewrite |= expr(_SEGMENT_NAME).isin(segment_names)

        affected_df = self.scan(
            [segment for segment in segments if segment.rows]
        ).filter(needs_rewrite)
        file_stats = _count_rows_by_file(affected_df)
        dropped_by_segment: dict[str, Counter[str]] = {
            segment.name: Counter() for segment in segments
        }
        for stats in file_stats:
            dropped_by_segment[stats.segment][stats.file_name] += stats.rows
        updated_segments = [
            replace(
                s,
                rows=s.rows - sum(rows_by_file.values()),
                retired=0,
                dropped=(*s.dropped, *rows_by_file),
            )
            for s, rows_by_file in zip(
                segments, dropped_by_segment.values(), strict=True
            )
        ]
        write_segment = self.write if segments_to_compact else self._write_unshuffled
        for flagged_df in self._sifted(affected_df, file_stats, segments):
            live_df = flagged_df.filter("NOT _is_retired").selectExpr(
                *self.columns, *ROW_ID
            )
            rewritten_segment = write_segment(
                live_df if keep_ids else live_df.drop(*ROW_ID)
            )
            updated_segments.append(replace(rewritten_segment, moved=keep_ids))
        return tuple(segment for segment in updated_segments if segment.rows)

    def live(
        self,
        segments: Sequence[Segment],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the live rows of the version made up of these segments, with their IDs.

        Filters on the result are pushed down to the scan, but joins are not. Pass a join that only
        removes rows as ``prefilter`` to run it before the tombstone anti-join.
        """
        df = self.scan([segment for segment in segments if segment.rows])
        if prefilter:
            df = prefilter(df)
        if any(segment.retired for segment in segments):
            df = df.join(self.retired_ids(segments), ROW_ID, "left_anti")
        return df.selectExpr(*self.columns, *ROW_ID)

    def live_sql(self, segments: Sequence[Segment]) -> str:
        """Return ``live`` as a view query, for readers that only use SQL and the catalog."""
        cast_exprs = [f"{self._typed(name)} AS `{name}`" for name in self.schema.names]
        scans = [
            f"""SELECT {", ".join([*cast_exprs, *self._row_id(moved)])}
                FROM {self._files_sql(base_path, group)} WHERE {_active_files_predicate(group)}"""
            for base_path, moved, group in self._read_alike(
                [s for s in segments if s.rows]
            )
        ]
        select_body = (
            f"{', '.join(self.columns)} FROM ({' UNION ALL '.join(scans)}) AS stored"
        )
        tombstone_segments = [segment for segment in segments if segment.retired]
        if not tombstone_segments:
            return f"SELECT {select_body}"
        return f"""
            SELECT /*+ {"BROADCAST" if self.few_retired(tombstone_segments) else "MERGE"}(later) */ {select_body}
            LEFT ANTI JOIN {self._files_sql(self.root, tombstone_segments)} AS later
            ON stored._file = later._retired_file AND stored._position = later._retired_position"""

    @property
    def _stored_schema(self) -> StructType:
        id_fields = [
            StructField(name, LongType()) for name in (*ROW_ID, *DELETED_ROW_ID)
        ]
        return StructType([*self.schema, *id_fields])

    def _typed(self, column: str) -> str:
        """Cast a column to its declared type; a view would otherwise infer partition types."""
        return f"CAST(`{column}` AS {self.schema[column].dataType.simpleString()})"

    def _row_id(self, moved: bool) -> list[str]:
        """Return row ID expressions: file and position, or the stored ID if compaction moved it.

        Files are identified by name, so a table still works after it is relocated. Files with the
        same name in different partitions share a file ID, so a hash of the partition values is
        mixed into the position to distinguish their rows.
        """
        if moved:
            return ROW_ID
        position_expr = "_metadata.row_index"
        partition_exprs = [
            f"`{name}` IS NULL, {self._typed(name)}"
            for name in self.layout.partition_by
        ]
        if partition_exprs:
            position_expr += f" ^ xxhash64({', '.join(partition_exprs)})"
        return [f"xxhash64({_FILE_NAME}) AS _file", f"{position_expr} AS _position"]

    def _retired(self, segments: Sequence[Segment]) -> DataFrame:
        stored_df = self.scan([segment for segment in segments if segment.retired])
        return (
            stored_df.filter("_retired_file IS NOT NULL")
            .select(*DELETED_ROW_ID)
            .toDF(*ROW_ID)
        )

    def _worn_files(
        self, segments: Sequence[Segment], tombstone_segments: Sequence[Segment]
    ) -> list[int]:
        """Return the name hashes of files containing rows deleted by ``tombstone_segments``."""
        file_hashes = [
            row[0]
            for row in self._retired(tombstone_segments)
            .select("_file")
            .distinct()
            .collect()
        ]
        if moved_segments := [segment for segment in segments if segment.moved]:
            current_files_df = (
                self.scan(moved_segments)
                .filter(_in_predicate("_file", file_hashes))
                .select(xxhash64("_file_name"))
            )
            file_hashes += [row[0] for row in current_files_df.distinct().collect()]
        return file_hashes

    def _sifted(
        self,
        stored_df: DataFrame,
        file_stats: Sequence[Row],
        segments: Sequence[Segment],
    ) -> Iterator[DataFrame]:
        """Yield rows flagged with ``_is_retired``, one file group at a time to bound broadcasts."""
        word_exprs = [
            f"bit_or(IF({_WORD} = {index}, shiftleft(1L, {_BIT}), 0L))"
            for index in range(_WORDS_PER_BITMAP)
        ]
        for file_names, origin_hashes in _group_files(file_stats):
            bitmaps_df = (
                self._retired(segments)
                .filter(_in_predicate("_file", origin_hashes))
                .groupBy("_file", expr(_BITMAP_INDEX_EXPR))
                .agg(array(*map(expr, word_exprs)).alias("_words"))
            )
            yield (
                stored_df.filter(_in_predicate("_file_name", file_names))
                .selectExpr("*", _BITMAP_INDEX_EXPR)
                .join(broadcast(bitmaps_df), ["_file", "_bitmap"], "left")
                .selectExpr(
                    "*", f"getbit(_words[{_WORD}], {_BIT}) <=> 1 AS _is_retired"
                )
            )

    def _write_unshuffled(self, rows: DataFrame) -> Segment:
        """Write rows from sorted files without a shuffle; Parquet can still skip pages by range."""
        rows = rows.to(self._stored_schema)
        if self.layout.partition_by:
            rows = rows.sortWithinPartitions(
                *self.layout.partition_by, *self.layout.cluster_by
            )
        return self._save(rows, "count(*)")

    def _read_alike(
        self, segments: Sequence[Segment]
    ) -> list[tuple[str, bool, list[Segment]]]:
        """Group segments by base path and ``moved`` flag, so each group can share a scan."""

        def get_scan_key(segment: Segment) -> tuple[str, bool]:
            return (
                self.path if segment.name == IMPORTED_SEGMENT else self.root
            ), segment.moved

        return [
            (*key, list(group))
            for key, group in groupby(sorted(segments, key=get_scan_key), get_scan_key)
        ]

    def _files_sql(self, base_path: str, segments: Sequence[Segment]) -> str:
        folders = [self.folder(segment) for segment in segments]
        relative_paths = ",".join(
            folder.removeprefix(f"{base_path}/") for folder in folders
        )
        path = folders[0] if len(folders) == 1 else f"{base_path}/{{{relative_paths}}}"
        return f"parquet.`{path}` WITH ('basePath' = {base_path!r})"

    def _save(self, rows: DataFrame, added: str) -> Segment:
        # Observe the counts in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        metrics = expr(f"{added} AS rows"), expr("count(_retired_file) AS retired")
        writer = rows.observe(observation, *metrics).write.partitionBy(
            *self.layout.partition_by
        )
        folder = allocate_run_folder(self.root, _SEGMENT_PREFIX)
        try:
            writer.parquet(folder)
        except Exception:
            HadoopFileSystem(self.spark, folder).discard(folder)
            raise
        return Segment(folder.rpartition(_SEGMENT_PREFIX)[2], **observation.get)


def _count_rows_by_file(stored_df: DataFrame) -> list[Row]:
    """Count rows per scanned file and ``origin``, the file hash in their row IDs."""
    counts_df = stored_df.groupBy(expr(_SEGMENT_NAME), "_file_name", "_file").count()
    return counts_df.toDF("segment", "file_name", "origin", "rows").collect()


def _group_files(file_stats: Sequence[Row]) -> list[tuple[list[str], list[int]]]:
    """Return names and origins of whole files, in groups of about ``ROWS_PER_FILE_GROUP`` rows."""
    group_id_by_file: dict[str, int] = {}
    groups: dict[int, tuple[set[str], set[int]]] = {}
    cumulative_rows = 0
    for stats in sorted(file_stats):
        group_id = group_id_by_file.setdefault(
            stats.file_name, cumulative_rows // ROWS_PER_FILE_GROUP
        )
        file_names, origin_hashes = groups.setdefault(group_id, (set(), set()))
        file_names.add(stats.file_name)
        origin_hashes.add(stats.origin)
        cumulative_rows += stats.rows
    return [
        (sorted(file_names), sorted(origin_hashes))
        for file_names, origin_hashes in groups.values()
    ]


def _in_predicate(expression: str, values: Sequence[int | str]) -> str:
    return f"{expression} IN ({', '.join(map(repr, values))})" if values else "false"


def _active_files_predicate(segments: Sequence[Segment]) -> str:
    """Build a predicate excluding dropped files. Spark applies it to the file listing, not rows."""
    return f"NOT {_in_predicate(_FILE_NAME, [name for s in segments for name in s.dropped])}"

"""Merge, update, delete and time travel on plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, lit, struct, when
from pyspark.sql.types import StructType

from pitlake.files import HadoopFileSystem
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.dedup import drop_null_keys
from pitlake.operators.frames import union
from pitlake.scratch import scratch_scope
from pitlake.tables import catalog
from pitlake.tables.commits import Commit, CommitLog, Layout, Segment
from pitlake.tables.merge import MergeSpec, resolve_assignments
from pitlake.tables.reach import KeyPruner
from pitlake.tables.segments import (
    IMPORTED_SEGMENT,
    DELETED_ROW_ID,
    ROW_ID,
    SegmentStore,
    tombstone_exprs,
)

# Below this size, joining the full target table is cheaper than a second pass over the source.
NARROW_TARGET_ABOVE_ROWS = 2_000_000
_PATH_PROPERTY = "pitlake.path"


class VersionUnavailableError(LookupError):
    """The requested version was never committed, or has expired."""


class AmbiguousMergeError(ValueError):
    """Multiple source rows would update the same target row, or be written with the same key."""


class VersionedTable:
    """A Parquet table in which every change is an atomic, versioned commit.

    A commit writes only the changed rows, and occasionally rewrites files with many stale rows.
    It can record a ``batch`` ID, which lets a restarted job skip batches already applied, and an
    explicit commit timestamp ``at``. A table supports one writer at a time and any number of
    readers.

    If ``name`` is given, the latest version is registered in the catalog under that name. The
    ``before_commit`` hook runs after the data files are written and can abort the commit by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        name: str | None = None,
        before_commit: Callable[[VersionedTable, Commit], None] | None = None,
    ):
        self.spark = spark
        self.files = HadoopFileSystem(spark, path)
        self.path = self.files.absolute(path)
        self.log = CommitLog(self.files, self.path)
        self._name = name
        self._first_layout = layout
        self._before_commit = before_commit

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> VersionedTable:
        """Open a versioned table by its catalog name."""
        path = catalog.table_properties(spark, name).get(_PATH_PROPERTY)
        if path is None:
            raise ValueError(f"{name} is not a versioned table")
        return cls(spark, path, name=name)

    @classmethod
    def convert_folder(
        cls, spark: SparkSession, path: str, name: str | None = None
    ) -> VersionedTable:
        """Import a Parquet directory as version 0 without rewriting it, unless already converted."""
        table = cls(spark, path, name=name)
        if table.head is None:
            df = spark.read.parquet(path)
            layout = Layout(partition_by=_partition_columns(table.files, table.path))
            store = SegmentStore(spark, table.path, df.schema, layout)
            table._publish(
                None, "CONVERT", store, added=[Segment(IMPORTED_SEGMENT, df.count(), 0)]
            )
        return table

    @classmethod
    def convert_table(cls, spark: SparkSession, name: str) -> VersionedTable:
        """Convert a plain Parquet table to a versioned table with the same name.

        Dropping a managed table would delete its files, so it is renamed to ``<name>_files``.
        """
        if _PATH_PROPERTY in catalog.table_properties(spark, name):
            return cls.named(spark, name)
        backing_table = name
        if catalog.table_type(spark, name) == "MANAGED":
            backing_table = f"{name}_files"
            spark.sql(f"ALTER TABLE {name} RENAME TO {backing_table}")
        return cls.convert_folder(
            spark, catalog.table_location(spark, backing_table), name
        )

    @property
    def name(self) -> str | None:
        """The catalog name. Defaults to the last committed name if it still points to this path."""
        if self._name is None and (head := self.head) and head.name:
            if self.spark.catalog.tableExists(head.name):
                catalog_path = catalog.table_properties(self.spark, head.name).get(
                    _PATH_PROPERTY
                )
                self._name = head.name if catalog_path == self.path else None
        return self._name

    @property
    def head(self) -> Commit | None:
        """The latest commit, or None if the table does not exist yet."""
        commits = self.log.commits()
        return commits[-1] if commits else None

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for a readable version, by default the latest."""
        for commit in reversed(self.log.readable()):
            if version in (None, commit.version):
                return commit
        version_label = "version" if version is None else f"version {version}"
        raise VersionUnavailableError(f"{self.path} has no readable {version_label}")

    def commits_of(self, batch: str) -> list[Commit]:
        """Return the commits that applied a batch and were not rolled back, oldest first."""
        return [commit for commit in self.log.in_force() if commit.batch == batch]

    def store(self, commit: Commit) -> SegmentStore:
        """Return a segment store that uses the commit's schema and layout."""
        return SegmentStore(self.spark, self.path, commit.schema, commit.layout)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version, by default the latest. Later commits do not affect it."""
        commit = self.commit(version)
        return self.store(commit).live(commit.segments).drop(*ROW_ID)

    def read_matching(
        self, keys_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Read the rows of a version that match a row of ``keys_df`` on all of its columns."""
        commit = self.commit(version)
        key_filter = (
            _build_key_filter(keys_df, commit.layout) if commit.row_count else None
        )
        return self.store(commit).live(commit.segments, key_filter).drop(*ROW_ID)

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the latest version committed at or before a timezone-aware timestamp."""
        prior_commits = [
            commit for commit in self.log.commits() if commit.commit_time <= timestamp
        ]
        if not prior_commits:
            raise VersionUnavailableError(f"{self.path} did not exist at {timestamp}")
        return self.read(prior_commits[-1].version)

    def read_versions(self) -> DataFrame:
        """Return the union of all readable versions, with an added ``version`` column."""
        versions = [commit.version for commit in self.log.readable()]
        return union(self.read(v).withColumn("version", lit(v)) for v in versions)

    def written_by(self, version: int, mark_updates: str | None = None) -> DataFrame:
        """Return the rows a commit inserted or updated, scanning only the files it wrote.

        ``mark_updates`` names an optional boolean column that is true for updated rows.
        """
        commit = self.commit(version)
        data_segments = [segment for segment in commit.written if segment.rows]
        store = self.store(commit)
        flag_exprs = (
            [f"_retired_file IS NOT NULL AS `{mark_updates}`"] if mark_updates else []
        )
        return store.scan(data_segments).selectExpr(*store.columns, *flag_exprs)

    def partitions(self) -> DataFrame:
        """Return the non-empty partitions of the latest version, each with its ``row_count``."""
        partition_columns = self.commit().layout.partition_by
        return (
            self.read().groupBy(*partition_columns).agg(count("*").alias("row_count"))
        )

    def history(self) -> DataFrame:
        """Return the time, operation, batch and row counts of each commit, including expired ones."""
        return self.log.history(self.spark)

    def changes(self, since: int) -> DataFrame:
        """Return the change data feed for the commits after version ``since``.

        Each row has a ``version`` and the structs ``before`` (null for inserts) and ``after`` (null
        for deletes). Commits that replace the whole table have no row-level changes and raise
        ``ValueError``.
        """
        base_commit = self.commit(since)
        commits = self.log.commits()[since:]
        written: dict[Segment, int] = {}
        for commit in commits[1:]:
            if commit.operation in ("WRITE", "RESTORE"):
                raise ValueError(f"version {commit.version} replaced the whole table")
            written |= dict.fromkeys(commit.written, commit.version)

        store = self.store(base_commit)
        row_struct = struct(*store.columns)
        # Segments never gain files, so a segment's earliest entry covers all rows replaced since.
        earliest_segments = {
            s.name: s for commit in commits[-2::-1] for s in commit.segments if s.rows
        }
        before_df = (
            store.retired_rows(list(earliest_segments.values()), list(written))
            .select(*ROW_ID, row_struct)
            .toDF(*DELETED_ROW_ID, "before")
        )
        map_entries = chain.from_iterable(
            (s.name, version) for s, version in written.items()
        )
        version_map = create_map(*map(lit, map_entries)).cast("map<string,int>")
        is_data_row = col("_segment").isin(
            [segment.name for segment in written if segment.rows]
        )
        after_df = store.scan(list(written)).select(
            *DELETED_ROW_ID,
            version_map[col("_segment")].alias("version"),
            when(is_data_row, row_struct).alias("after"),
        )
        if len(written) == 1 and not any(segment.rows for segment in written):
            # All changes come from a single delete, so no join is needed to look up the version.
            version = lit(*written.values()).alias("version")
            null_after = (
                lit(None).cast(after_df.schema["after"].dataType).alias("after")
            )
            return before_df.select(version, "before", null_after)
        if not store.few_retired(list(written)):
            # Force a sort-merge join: based on file size, Spark would broadcast millions of rows.
            before_df = before_df.hint("merge")
        # Inserts bypass the join, where their null join keys would skew into a single task.
        inserts_df = after_df.filter("_retired_file IS NULL")
        return (
            after_df.join(before_df, DELETED_ROW_ID)
            .unionByName(inserts_df, allowMissingColumns=True)
            .select("version", "before", "after")
        )

    def create(self, schema: StructType | str, at: datetime | None = None) -> Commit:
        """Create an empty table if it does not exist."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return self.head or self._publish(
            None, "CREATE", self._new_store(schema, None), at=at
        )

    def overwrite(
        self, rows: DataFrame, batch: str | None = None, at: datetime | None = None
    ) -> Commit:
        """Create the table, or replace all its rows and its schema."""
        head = self.head
        store = self._new_store(rows.schema, head)
        return self._publish(head, "WRITE", store, (), [store.write(rows)], batch, at)

    def append(
        self, rows: DataFrame, batch: str | None = None, at: datetime | None = None
    ) -> Commit:
        """Append rows, creating the table if it does not exist."""
        head = self.head
        if head is None:
            return self.overwrite(rows, batch, at)
        store = self.store(head)
        added = store.write(rows.selectExpr(*store.columns))
        return self._publish(head, "APPEND", store, head.segments, [added], batch, at)

    def upsert(
        self,
        rows: DataFrame,
        how: MergeSpec,
        batch: str | None = None,
        at: datetime | None = None,
    ) -> Commit:
        """Merge rows into the table, creating it from them if it does not exist.

        In both cases, duplicate keys are rejected unless they contain a null.
        """
        head = self.head
        if head is None:
            store = self._new_store(rows.schema, None)
            added = (
                store.write_distinct(rows, how.on)
                if how.drop_copies
                else store.write(rows)
            )
            operation, retained = "WRITE", ()
        else:
            store = self.store(head)
            operation = "MERGE"
            retained = head.segments
            added = self._write_merge(head, rows, how)
        if not how.unique_source:
            self._refuse_repeats(store, added, how.on)
        return self._publish(head, operation, store, retained, [added], batch, at)

    def merge(
        self,
        source: DataFrame,
        how: MergeSpec,
        batch: str | None = None,
        at: datetime | None = None,
    ) -> Commit:
        """Update matched rows and insert unmatched source rows."""
        head = self.commit()
        store = self.store(head)
        added = self._write_merge(head, source, how)
        if not how.unique_source and added.retired > 1:
            self._refuse_repeats(store, added, DELETED_ROW_ID)
        return self._publish(head, "MERGE", store, head.segments, [added], batch, at)

    def update(self, condition: Column | str, assignments: Mapping[str, str]) -> Commit:
        """Set columns to SQL expressions where the condition is true; null counts as false."""
        head = self.commit()
        store = self.store(head)
        values = resolve_assignments(assignments, head.schema.names)
        exprs = [
            f"{values.get(name, f'`{name}`')} AS `{name}`" for name in head.schema.names
        ]
        updated_df = (
            store.live(head.segments)
            .filter(condition)
            .selectExpr(*exprs, *tombstone_exprs())
        )
        return self._publish(
            head, "UPDATE", store, head.segments, [store.write(updated_df)]
        )

    def delete(self, condition: Column | str) -> Commit:
        """Delete the rows where the condition is true; null counts as false."""
        return self._delete(lambda df: df.filter(condition))

    def delete_matching(self, keys_df: DataFrame) -> Commit:
        """Delete the rows that match a row of ``keys_df`` on all of its columns."""
        return self._delete(_build_key_filter(keys_df, self.commit().layout))

    def replace_where(
        self, condition: Column | str, rows: DataFrame, batch: str | None = None
    ) -> Commit:
        """Delete the rows where the condition is true and insert ``rows``, in one commit."""
        head = self.head
        if head is None:
            return self.overwrite(rows, batch)
        store = self.store(head)
        added = [store.write(rows.selectExpr(*store.columns))]
        if head.row_count:
            added.append(
                store.write_removal(store.live(head.segments).filter(condition))
            )
        return self._publish(head, "REPLACE", store, head.segments, added, batch)

    def restore(self, version: int) -> Commit:
        """Restore an earlier version as a new commit. No data is copied.

        Batches applied after that version are treated as not loaded, so the next run reapplies them.
        """
        head, target = self.commit(), self.commit(version)
        return self._publish(
            head, "RESTORE", self.store(target), target.segments, restored=version
        )

    def roll_back(self, batch: str) -> Commit:
        """Restore the version preceding a batch, reverting the batch and all later commits."""
        commits = self.commits_of(batch)
        if not commits:
            raise VersionUnavailableError(
                f"{self.path} does not hold the batch {batch}"
            )
        return self.restore(commits[0].version - 1)

    def compact(self) -> Commit:
        """Rewrite the latest version as a single segment, so it can be read with a plain scan."""
        head = self.commit()
        store = self.store(head)
        compacted = store.write(self.read(head.version))
        return self._publish(
            head, "COMPACT", store, [compacted] if compacted.rows else []
        )

    def register(self) -> None:
        """Register the latest version in the catalog, if the table has a name.

        A version stored as one plain directory becomes an external table; any other becomes a view.
        """
        if self.name is None:
            return
        head = self.commit()
        store = self.store(head)
        properties = {_PATH_PROPERTY: self.path}
        if len(head.segments) > 1 or any(segment.dropped for segment in head.segments):
            catalog.register_view(
                self.spark, self.name, store.live_sql(head.segments), properties
            )
            return
        location = (
            store.folder(head.segments[0])
            if head.segments
            else f"{self.path}/_log/no_rows"
        )
        self.files.make_folder(location)
        catalog.register_external_table(
            self.spark,
            self.name,
            location,
            head.schema,
            head.layout.partition_by,
            properties,
        )

    def _delete(self, row_filter: Callable[[DataFrame], DataFrame]) -> Commit:
        head = self.commit()
        store = self.store(head)
        tombstone_segment = store.write_removal(store.live(head.segments, row_filter))
        return self._publish(head, "DELETE", store, head.segments, [tombstone_segment])

    def _write_merge(self, head: Commit, source: DataFrame, how: MergeSpec) -> Segment:
        """Write the merged rows, pruning a large target by source key to limit scan and shuffle."""
        store = self.store(head)
        if how.drop_copies:
            source = source.distinct()
        with scratch_scope(self.spark):
            key_filter = None
            if head.row_count > NARROW_TARGET_ABOVE_ROWS:
                source = checkpoint(source).frame
                key_filter = KeyPruner(source.select(*how.on), head.layout).candidates
            target = store.live(head.segments, key_filter)
            return store.write(
                how.rows_to_write(source, target, head.schema.names), source
            )

    def _refuse_repeats(
        self, store: SegmentStore, added: Segment, key: Sequence[str]
    ) -> None:
        if added.rows > 1 and store.repeats(added, key):
            self.files.discard(store.folder(added))
            raise AmbiguousMergeError(
                f"several source rows are meant for one row of {self.path}"
            )

    def _new_store(self, schema: StructType, head: Commit | None) -> SegmentStore:
        layout = head.layout if head else self._first_layout
        return SegmentStore(self.spark, self.path, schema.toNullable(), layout)

    def _publish(
        self,
        parent: Commit | None,
        operation: str,
        store: SegmentStore,
        retained: Sequence[Segment] = (),
        added: Sequence[Segment] = (),
        batch: str | None = None,
        at: datetime | None = None,
        restored: int | None = None,
    ) -> Commit:
        """Commit the ``retained`` and ``added`` segments as the next version after ``parent``."""
        commit_time = at or datetime.now(timezone.utc)
        if parent and commit_time < parent.commit_time:
            if at:
                raise ValueError(
                    f"{at} is before the commit of version {parent.version}"
                )
            commit_time = parent.commit_time
        written = tuple(segment for segment in added if segment.rows or segment.retired)
        commit = Commit(
            version=parent.version + 1 if parent else 0,
            commit_time=commit_time,
            operation=operation,
            batch=batch,
            name=self.name,
            schema=store.schema,
            layout=store.layout,
            segments=store.settled(retained, written),
            written=written,
            partitions=store.partitions(written),
            restored=restored,
        )
        if self._before_commit:
            self._before_commit(self, commit)
        self.log.add(commit)
        self.register()
        return commit


def _build_key_filter(
    keys_df: DataFrame, layout: Layout
) -> Callable[[DataFrame], DataFrame]:
    return KeyPruner(drop_null_keys(keys_df, keys_df.columns), layout).matches


def _partition_columns(fs: HadoopFileSystem, folder: str) -> tuple[str, ...]:
    """Infer the partition columns from Hive-style ``name=value`` subdirectories."""
    for child in fs.children(folder):
        if "=" in child:
            return (
                child.partition("=")[0],
                *_partition_columns(fs, f"{folder}/{child}"),
            )
    return ()

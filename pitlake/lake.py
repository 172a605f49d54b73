"""Data lake layout: raw files, processed tables and presentation tables under one root folder."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pitlake.scratch import scratch_folder
from pitlake.sources.raw_zone import RawZone
from pitlake.tables.catalog import create_database
from pitlake.tables.commits import Commit, Layout
from pitlake.tables.versioned import VersionedTable, VersionUnavailableError

LAYERS = ("raw", "processed", "presentation")

BY_SEASON = Layout(partition_by=("race_year",))
BY_RACE = Layout(cluster_by=("race_id", "driver_id"))
BY_RACE_AND_LAP = Layout(cluster_by=("race_id", "driver_id", "lap"))
BY_BATCH = Layout(partition_by=("file_date",))
BY_CLUB = Layout(cluster_by=("race_id", "provider", "driver_id"))
BY_SEASON_AND_RACE = Layout(BY_SEASON.partition_by, BY_RACE.cluster_by)

# Layer and layout per table. There are too many races to partition by, so facts cluster by race.
TABLES = {
    "circuits": ("processed", Layout()),
    "races": ("processed", BY_SEASON),
    "constructors": ("processed", Layout()),
    "drivers": ("processed", Layout()),
    "results": ("processed", BY_RACE),
    "pit_stops": ("processed", BY_RACE),
    "lap_times": ("processed", BY_RACE_AND_LAP),
    "qualifying": ("processed", BY_RACE),
    "run_log": ("processed", Layout()),
    "erased_drivers": ("processed", Layout()),
    "club_results": ("processed", BY_CLUB),
    "club_pit_stops": ("processed", BY_CLUB),
    "club_lap_times": ("processed", BY_CLUB),
    "club_qualifying": ("processed", BY_CLUB),
    "club_deliveries": ("processed", BY_BATCH),
    "club_quarantine": ("processed", BY_BATCH),
    "race_results": ("presentation", BY_SEASON_AND_RACE),
    "driver_standings": ("presentation", BY_SEASON),
    "constructor_standings": ("presentation", BY_SEASON),
    "calculated_race_results": ("presentation", BY_RACE),
}


class Lake:
    """Entry point to the raw zone and versioned tables under ``root``.

    If ``name`` is given, the databases ``<name>_raw``, ``<name>_processed`` and
    ``<name>_presentation`` are created if missing, and every table can be queried there with SQL.
    The ``before_commit`` hook is passed to every table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        before_commit: Callable[[VersionedTable, Commit], None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.raw = RawZone(spark, f"{self.root}/raw")
        self._before_commit = before_commit
        self._tables: dict[str, VersionedTable] = {}
        if name:
            for layer in LAYERS:
                create_database(spark, f"{name}_{layer}", f"{self.root}/{layer}")

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Lake:
        """Create an empty lake in the shared scratch folder."""
        root = scratch_folder(spark)
        return cls(spark, root, name=root.rpartition("/")[2] if in_catalog else None)

    def table(self, table_name: str) -> VersionedTable:
        """Return a handle to a table in ``TABLES``, even if it has not been written yet."""
        if table_name not in self._tables:
            layer, layout = TABLES[table_name]
            self._tables[table_name] = VersionedTable(
                self.spark,
                f"{self.root}/{layer}/{table_name}",
                layout,
                name=f"{self.name}_{layer}.{table_name}" if self.name else None,
                before_commit=self._before_commit,
            )
        return self._tables[table_name]

    def register_tables(self) -> None:
        """Sync the catalog with the stored tables, after a crash or when using a new catalog."""
        for table in map(self.table, TABLES):
            if table.head:
                table.register()

    def create_views(self, as_of: datetime | None = None) -> None:
        """Create a temp view of each table under its unqualified name, optionally at ``as_of``.

        Tables with no readable version at that time get no view.
        """
        for name in TABLES:
            self.spark.catalog.dropTempView(name)
            with suppress(VersionUnavailableError):
                table = self.table(name)
                (table.read_as_of(as_of) if as_of else table.read()).createTempView(
                    name
                )

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out weekly feed rows that belong to erased drivers."""
        erased_drivers = self.table("erased_drivers")
        if "driver_id" not in df.columns or erased_drivers.head is None:
            return df
        return df.join(erased_drivers.read(), "driver_id", "left_anti").select(
            *df.columns
        )

    def batch_commit(self, table_name: str, file_date: date) -> Commit:
        """Return the latest commit that applied a batch to a table."""
        commits = self.table(table_name).commits_of(str(file_date))
        if not commits:
            raise VersionUnavailableError(
                f"the batch of {file_date} has not been loaded into {table_name}"
            )
        return commits[-1]

    def after_batch(self, table_name: str, file_date: date) -> DataFrame:
        """Read the table snapshot as of a batch's commit, ignoring any later batches."""
        return self.table(table_name).read(
            self.batch_commit(table_name, file_date).version
        )

    def batch_rows(self, table_name: str, file_date: date) -> DataFrame:
        """Read the rows that a batch wrote to a fact table, without a full table scan."""
        return self.table(table_name).written_by(
            self.batch_commit(table_name, file_date).version
        )

"""Ingest raw files into processed tables.

Circuits, races, constructors and drivers are full snapshots, so each batch overwrites its table.
Results, pit stops, laps and qualifying are incremental feeds, so each batch is upserted: matched
rows have all columns updated, rows with a null key column never match, and no rows are
deleted.

``IngestionSpec.run`` loads one date into a lake. The ``ingest_*`` functions replay a whole export.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, when

from pitlake.functions.names import full_name
from pitlake.functions.times import clock_seconds, utc_timestamp
from pitlake.lake import Lake
from pitlake.operators.dedup import keep_first
from pitlake.sources import feeds
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import ENTRY_KEY, LAP_KEY, STOP_KEY
from pitlake.sources.raw_zone import reporting_damage
from pitlake.tables.commits import Commit
from pitlake.tables.merge import SOURCE_NOT_OLDER, MergeSpec

WEEKLY_EXPORT = "weekly_export"
_LINEAGE_COLUMNS = ("data_source", "file_date", "ingestion_date")


def clean_circuits(raw: DataFrame) -> DataFrame:
    """Rename the circuit id and coordinate columns to match the processed schema."""
    column_mapping = {
        "circuit_id": "id",
        "lat": "latitude",
        "lng": "longitude",
        "alt": "altitude",
    }
    return raw.withColumnsRenamed(column_mapping)


def clean_races(raw: DataFrame) -> DataFrame:
    """Rename ``year`` and add the UTC start timestamp, which is null unless date and time are valid."""
    start_ts = utc_timestamp("date", clock_seconds("time"))
    return raw.withColumnRenamed("year", "race_year").withColumn(
        "race_time_stamp", start_ts
    )


def clean_constructors(raw: DataFrame) -> DataFrame:
    """Drop the ``url`` column."""
    return raw.drop("url")


def clean_drivers(raw: DataFrame) -> DataFrame:
    """Replace the ``name`` struct with the full name as a string."""
    return raw.withColumn("name", full_name("name"))


def clean_results(raw: DataFrame) -> DataFrame:
    """Deduplicate by batch and entry, keeping the lowest id, and cast ``position_text`` to int."""
    text = col("position_text")
    position = when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
    return keep_first(raw, [*ENTRY_KEY, "file_date"], "result_id").withColumn(
        "position_text", position
    )


def drop_repeats(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates; the source may write a row several times in one batch."""
    return raw.distinct()


@dataclass(frozen=True)
class IngestionSpec:
    """Ingestion settings for one feed. Without a ``key``, each batch overwrites the table."""

    feed: feeds.Feed
    clean: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    key: Sequence[str] | None = None

    @property
    def only_drops_repeats(self) -> bool:
        """Whether cleaning only drops exact duplicates and can be deferred to the merge."""
        return self.key is not None and self.clean is drop_repeats

    def processed(self, raw: DataFrame, data_source: str) -> DataFrame:
        """Clean raw rows and conform them to the processed table's schema."""
        return self.stamped(self.clean(raw), data_source)

    def stamped(self, cleaned: DataFrame, data_source: str) -> DataFrame:
        """Add the data source and ingestion timestamp, then select the table's columns."""
        lineage_columns = {
            "data_source": lit(data_source),
            "ingestion_date": current_timestamp(),
        }
        return cleaned.withColumns(lineage_columns).select(*self.columns)

    def run(
        self, lake: Lake, file_date: date, data_source: str = WEEKLY_EXPORT
    ) -> Commit:
        """Load the feed's raw files for one date into its table in a single commit.

        Rows for erased drivers are excluded. A corrupt record raises ``CorruptRawFileError``, and
        conflicting rows for one key raise ``AmbiguousMergeError``; the batch can then be redelivered.
        """
        raw = lake.without_erased(lake.raw.read(self.feed, file_date))
        source_df = self.stamped(
            raw if self.only_drops_repeats else self.clean(raw), data_source
        )
        table = lake.table(self.feed.name)
        with reporting_damage():
            if self.key is None:
                return table.overwrite(source_df, batch=str(file_date))
            merge_spec = MergeSpec(
                self.key,
                update_if=SOURCE_NOT_OLDER,
                drop_copies=self.only_drops_repeats,
            )
            return table.upsert(source_df, merge_spec, batch=str(file_date))


CIRCUITS = IngestionSpec(
    feeds.CIRCUITS,
    clean_circuits,
    columns=(
        "id",
        "circuit_ref",
        "name",
        "location",
        "latitude",
        "longitude",
        "altitude",
        "url",
    )
    + _LINEAGE_COLUMNS,
)
RACES = IngestionSpec(
    feeds.RACES,
    clean_races,
    columns=("race_id", "race_year", "round", "circuit_id", "name")
    + ("ingestion_date", "race_time_stamp"),
)
CONSTRUCTORS = IngestionSpec(
    feeds.CONSTRUCTORS,
    clean_constructors,
    columns=("constructor_id", "constructor_ref", "name", "nationality")
    + ("data_source", "file_date"),
)
DRIVERS = IngestionSpec(
    feeds.DRIVERS,
    clean_drivers,
    columns=("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality")
    + ("ingestion_date",),
)
RESULTS = IngestionSpec(
    feeds.RESULTS,
    clean_results,
    columns=(*feeds.RESULTS.columns, *_LINEAGE_COLUMNS),
    key=["result_id", "race_id"],
)
PIT_STOPS = IngestionSpec(
    feeds.PIT_STOPS,
    drop_repeats,
    columns=(*feeds.PIT_STOPS.columns, *_LINEAGE_COLUMNS),
    key=STOP_KEY,
)
LAP_TIMES = IngestionSpec(
    feeds.LAP_TIMES,
    drop_repeats,
    columns=(*feeds.LAP_TIMES.columns, *_LINEAGE_COLUMNS),
    key=LAP_KEY,
)
QUALIFYING = IngestionSpec(
    feeds.QUALIFYING,
    drop_repeats,
    columns=(*feeds.QUALIFYING.columns, *_LINEAGE_COLUMNS),
    key=["qualify_id", "race_id"],
)

INGESTIONS = {
    spec.feed.name: spec
    for spec in (
        CIRCUITS,
        RACES,
        CONSTRUCTORS,
        DRIVERS,
        RESULTS,
        PIT_STOPS,
        LAP_TIMES,
        QUALIFYING,
    )
}


def load_export(lake: Lake, exports: Exports, spec: IngestionSpec) -> DataFrame:
    """Land every exported batch of a feed as raw files, load them in order, and read the table."""
    raw = exports.table(f"raw_{spec.feed.name}")
    for file_date in lake.raw.land(spec.feed, raw):
        spec.run(lake, file_date)
    table = lake.table(spec.feed.name)
    if table.head is None:
        table.create(spec.processed(raw, WEEKLY_EXPORT).schema)
    return table.read()


def ingest_circuits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the circuits table, overwriting it with each weekly CSV snapshot.

    Strings are stored unchanged, except that CSV cannot distinguish an empty string from null.
    """
    return load_export(Lake.scratch(spark), Exports(spark, sf_dir), CIRCUITS)


def ingest_races(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the races table, overwriting it with each weekly CSV snapshot.

    It is an external table, partitioned by season and read here by its catalog name. A start time
    such as 'TBC' or '25:00:00' leaves ``race_time_stamp`` null and never fails the load.
    """
    lake = Lake.scratch(spark, in_catalog=True)
    load_export(lake, Exports(spark, sf_dir), RACES)
    return spark.table(lake.table("races").name).select(*RACES.columns)


def ingest_constructors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the constructors table, overwriting it with each weekly JSON Lines snapshot.

    The table has no ingestion timestamp, so reloading a batch is fully idempotent.
    """
    return load_export(Lake.scratch(spark), Exports(spark, sf_dir), CONSTRUCTORS)


def ingest_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the drivers table, overwriting it with each weekly nested JSON snapshot.

    ``name`` concatenates the unmodified forename and surname, and is null if either is missing.
    """
    return load_export(Lake.scratch(spark), Exports(spark, sf_dir), DRIVERS)


def ingest_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the results table, upserting each weekly JSON Lines file on result id and race id.

    Duplicates of a race and driver within a batch resolve to the lowest result id, so reruns are
    deterministic. A result reissued later under a new id is inserted alongside the original.
    """
    return load_export(Lake.scratch(spark), Exports(spark, sf_dir), RESULTS)


def ingest_pit_stops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the pit stops table, upserting each weekly multi-line JSON batch.

    The merge key is race, driver and stop number. The stop number is compared as a string.
    """
    return load_export(Lake.scratch(spark), Exports(spark, sf_dir), PIT_STOPS)


def ingest_lap_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the lap times table, upserting each weekly folder of headerless CSV files.

    This is the lake's largest table. Each batch writes its own rows without rewriting any others.
    """
    return load_export(Lake.scratch(spark), Exports(spark, sf_dir), LAP_TIMES)


def ingest_qualifying(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the qualifying table, upserting each weekly folder of multi-line JSON files.

    The merge key is ``qualify_id`` and ``race_id``. Session times remain strings.
    """
    return load_export(Lake.scratch(spark), Exports(spark, sf_dir), QUALIFYING)

"""Source database exports: one Parquet table per feed, containing all weekly batches."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitlake.operators.dedup import latest_per_key
from pitlake.operators.frames import repartition_by_key
from pitlake.sources.feeds import ENTRY_KEY, FEEDS, LAP_KEY, STOP_KEY

# Default as-of date for reports; the CLI passes the actual date.
REPORT_DATE = date(2021, 4, 27)

SCHEMAS = {
    **{
        f"raw_{name}": ", ".join(
            [*map(" ".join, feed.columns.items()), "file_date date"]
        )
        for name, feed in FEEDS.items()
    },
    "driver_updates": """update_id bigint, driver_id bigint, dob date,
        name struct<forename:string,surname:string>, file_date date""",
    "erasure_requests": "request_id bigint, driver_id bigint, requested_at timestamp_ntz",
    "championship_races": "race_id bigint, championship_id bigint",
    "landed_files": """file_id bigint, provider string, feed string, file_path string,
        body string, file_date date""",
}


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the dimension rows with the latest ``file_date``."""
    return snapshots.filter(
        col("file_date") == snapshots.select(F.max("file_date")).scalar()
    )


def join_race_calendar(facts: DataFrame, races: DataFrame) -> DataFrame:
    """Inner join facts to races, adding ``race_year``, ``round`` and ``circuit_id``."""
    return facts.join(
        races.select("race_id", "race_year", "round", "circuit_id"), "race_id"
    )


def filter_positive_times(df: DataFrame) -> DataFrame:
    """Keep laps or stops with a positive time; timing systems write 0 or -1 for a missing time."""
    return df.filter("milliseconds > 0")


@dataclass(frozen=True)
class Exports:
    """Reader for a folder of exported tables, either raw or with all corrections applied.

    The current state of a dimension is its latest snapshot. The current state of a fact table is
    the latest record per key, excluding rows with a null in any key column.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read all batches of a table, including duplicates."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def races(self) -> DataFrame:
        """Return the latest race calendar, with ``year`` renamed to ``race_year``."""
        return get_latest_snapshot(self.table("raw_races")).withColumnRenamed(
            "year", "race_year"
        )

    def drivers(self) -> DataFrame:
        """Return the latest snapshot of the drivers dimension."""
        return get_latest_snapshot(self.table("raw_drivers"))

    def results(self) -> DataFrame:
        """Return the latest result for each entry."""
        return latest_per_key(self.table("raw_results"), ENTRY_KEY, lowest="result_id")

    def season_results(self) -> DataFrame:
        """Return results for races in the latest calendar, with their season, round and circuit."""
        return join_race_calendar(self.results(), self.races())

    def qualifying(self) -> DataFrame:
        """Return the latest qualifying record for each entry."""
        return latest_per_key(
            self.table("raw_qualifying"), ENTRY_KEY, lowest="qualify_id"
        )

    def stops(self) -> DataFrame:
        """Return the latest record per pit stop, without the ``time`` and ``duration`` strings."""
        return latest_per_key(
            self.table("raw_pit_stops").drop("time", "duration"), STOP_KEY
        )

    def laps(self) -> DataFrame:
        """Return the latest record per lap, without ``time``, which duplicates ``milliseconds``."""
        return latest_per_key(
            repartition_by_key(self.table("raw_lap_times").drop("time"), ENTRY_KEY),
            LAP_KEY,
        )

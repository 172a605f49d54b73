"""Star schema joins between the results fact table and its four dimensions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from pitlake.lake import Lake
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.dedup import drop_null_keys
from pitlake.operators.frames import repartition_by_key
from pitlake.operators.skew import has_hot_key, needs_shuffle, salted_join
from pitlake.plans.ingest import INGESTIONS, clean_results
from pitlake.sources.exports import Exports, get_latest_snapshot
from pitlake.sources.feeds import ENTRY_KEY

# Columns selected from each dimension: the join key first, then the attributes added to results.
DIMENSIONS = {
    "races": (
        "race_id",
        "race_year",
        "circuit_id",
        "name AS race_name",
        "race_time_stamp AS race_date",
    ),
    "circuits": ("id AS circuit_id", "location AS circuit_location"),
    "drivers": (
        "driver_id",
        "name AS driver_name",
        "number AS driver_number",
        "nationality AS driver_nationality",
    ),
    "constructors": ("constructor_id", "name AS team"),
}
# Dimensions that can be looked up together, once per driver-team pair.
_DRIVER_TEAM_DIMENSIONS = {"drivers", "constructors"}
# Maximum number of results for one race to process in a single task.
MAX_RACE_RESULTS = 1_000_000


@dataclass(frozen=True)
class StarSchema:
    """The results star schema; ``rows`` returns each of its tables in processed form.

    With ``many_batches``, every table holds several batches, and each result is joined to the
    dimension snapshots with the same ``file_date``. ``sent`` holds the raw results when cleaning
    requires a shuffle, and is then used to find driver-team pairs and hot keys. ``clean`` cleans
    the raw results per entry key, which lets a join reuse that shuffle.
    """

    rows: Callable[[str], DataFrame]
    many_batches: bool = False
    sent: DataFrame | None = None
    clean: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of_batch(cls, lake: Lake, file_date: date) -> StarSchema:
        """Build the schema for one batch from the lake's processed tables as of that batch."""

        def read_table(table: str) -> DataFrame:
            read = lake.after_batch if table in DIMENSIONS else lake.batch_rows
            return read(table, file_date)

        return cls(read_table)

    @classmethod
    def of_exports(cls, exports: Exports) -> StarSchema:
        """Build the schema for all batches by cleaning the raw exports directly."""

        @cache
        def read_table(table: str) -> DataFrame:
            return INGESTIONS[table].clean(exports.table(f"raw_{table}"))

        return cls(
            read_table,
            many_batches=True,
            sent=exports.table("raw_results"),
            clean=clean_results,
        )

    @classmethod
    def of_newest(cls, exports: Exports) -> StarSchema:
        """Build the schema from fully corrected results and each dimension's latest snapshot."""
        all_batches = cls.of_exports(exports)

        def read_table(table: str) -> DataFrame:
            return (
                exports.results()
                if table == "results"
                else get_latest_snapshot(all_batches.rows(table))
            )

        return cls(read_table, sent=all_batches.sent)

    def on(self, file_date: date) -> StarSchema:
        """Filter a multi-batch schema to the batch with the given ``file_date``."""
        batch_filter = col("file_date") == file_date
        raw_results = None if self.sent is None else self.sent.filter(batch_filter)
        return StarSchema(
            lambda table: self.rows(table).filter(batch_filter),
            sent=raw_results,
            clean=self.clean,
        )

    def describe(
        self,
        results: DataFrame,
        *dimensions: str,
        how: str = "inner",
        sent: DataFrame | None = None,
    ) -> DataFrame:
        """Join dimensions to results; ``has_<dimension>`` is null for unmatched outer join rows.

        Drivers, teams and races grow with the data, so no broadcast is forced. Spark picks the join
        strategy by size, and hot race, driver or team keys are salted in shuffle joins.
        """
        enriched = results
        key_source = results if sent is None else sent
        for name in dimensions:
            dimension = self._dimension(name)
            join_key = [dimension.columns[0], *self._batch]
            skew_source = key_source if join_key[0] in key_source.columns else enriched
            enriched = salted_join(
                enriched, dimension, join_key, how, skew_source, ENTRY_KEY
            )
        return enriched

    def results_with(self, *dimensions: str) -> DataFrame:
        """Return the results inner-joined to the given dimensions.

        Columns added by a join are carried through every later shuffle, so large dimensions are
        joined before broadcast ones. Races are joined last within their group, since the circuits
        join has to follow them.
        """
        large_dimensions = {
            name for name in dimensions if needs_shuffle(self._dimension(name))
        }
        if large_dimensions >= _DRIVER_TEAM_DIMENSIONS:
            results = self._seated()
            remaining = [
                name for name in dimensions if name not in _DRIVER_TEAM_DIMENSIONS
            ]
        elif "drivers" in large_dimensions and self._can_clean_by_driver():
            results = self._cleaned_by_driver()
            remaining = list(dimensions)
        else:
            results = self.rows("results")
            remaining = list(dimensions)
        remaining.sort(
            key=lambda name: (
                name == "circuits",
                name not in large_dimensions,
                name == "races",
            )
        )
        return self.describe(results, *remaining, sent=self.sent)

    def results_by_race(self) -> DataFrame:
        """Return the results that match all four dimensions, with race and circuit attributes.

        Results are shuffled once: cleaning, the races join and any later grouping by race or entry
        reuse that partitioning. For drivers and teams, only the unmatched IDs are broadcast. If
        there are too many, or a race is too large for one task, the dimensions are joined in turn.
        """
        if self.clean is None or has_hot_key(
            self.sent, ["race_id"], above=MAX_RACE_RESULTS
        ):
            return self.results_with(*DIMENSIONS)
        unmatched_ids = [
            checkpoint(self._unknown_ids(name))
            for name in sorted(_DRIVER_TEAM_DIMENSIONS)
        ]
        if not all(ids.is_small for ids in unmatched_ids):
            for ids in unmatched_ids:
                ids.discard()
            return self.results_with(*DIMENSIONS)

        results = self.clean(
            repartition_by_key(drop_null_keys(self.sent, ENTRY_KEY), ["race_id"])
        )
        for ids in unmatched_ids:
            join_key = ids.frame.columns
            results = drop_null_keys(results, join_key).join(
                ids.join_side, join_key, "anti"
            )
        circuit_key = ["circuit_id", *self._batch]
        races = self._dimension("races").join(self._dimension("circuits"), circuit_key)
        joined = results.join(
            races.withColumnRenamed("file_date", "_day").hint("merge"), "race_id"
        )
        return (
            _filter_equal_after_join(joined, "file_date", "_day")
            if self.many_batches
            else joined
        )

    @property
    def _batch(self) -> list[str]:
        return ["file_date"] if self.many_batches else []

    def _dimension(self, name: str) -> DataFrame:
        return self.rows(name).selectExpr(
            *DIMENSIONS[name], *self._batch, f"true AS has_{name}"
        )

    def _unknown_ids(self, name: str) -> DataFrame:
        """Return the IDs in the raw results that are missing from a dimension, per batch."""
        dimension = self._dimension(name)
        key = [dimension.columns[0], *self._batch]
        match_flag = f"has_{name}"
        referenced_ids = drop_null_keys(self.sent, key).select(
            *key, lit(False).alias(match_flag)
        )
        ids = referenced_ids.unionByName(dimension.select(*key, match_flag))
        return (
            ids.groupBy(*key)
            .agg(bool_or(match_flag).alias(match_flag))
            .filter(~col(match_flag))
            .drop(match_flag)
        )

    def _can_clean_by_driver(self) -> bool:
        return self.clean is not None and not has_hot_key(
            self.sent, ["driver_id", *self._batch]
        )

    def _cleaned_by_driver(self) -> DataFrame:
        """Clean results with a non-null driver key, in a shuffle the drivers join can reuse."""
        driver_key = ["driver_id", *self._batch]
        return self.clean(
            drop_null_keys(self.sent, driver_key).repartition(*driver_key)
        )

    def _seated(self) -> DataFrame:
        """Join driver and team attributes per driver-team pair, so results are shuffled once."""
        results = self.rows("results")
        key_source = results if self.sent is None else self.sent
        driver_key = ["driver_id", *self._batch]
        team_key = ["constructor_id", *self._batch]
        driver_team_key = ["driver_id", *team_key]
        driver_teams = (
            key_source.select(*driver_team_key)
            .distinct()
            .join(self._dimension("constructors"), team_key)
            .join(self._dimension("drivers"), driver_key)
        )
        if not self._can_clean_by_driver():
            return salted_join(
                results, driver_teams, driver_team_key, "inner", key_source, ENTRY_KEY
            )
        results = self._cleaned_by_driver()
        joined = results.join(
            driver_teams.withColumnRenamed("constructor_id", "_team"), driver_key
        )
        return _filter_equal_after_join(joined, "constructor_id", "_team")


def _filter_equal_after_join(
    joined: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Keep the joined rows where ``left_col`` equals ``right_col``, then drop ``right_col``.

    Uses ``between`` because Spark would push a plain equality into the join key and shuffle the
    results again.
    """
    return joined.filter(col(left_col).between(col(right_col), col(right_col))).drop(
        right_col
    )

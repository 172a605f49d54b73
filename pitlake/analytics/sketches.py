"""Approximate aggregations over the lap table using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from pitlake.operators.dedup import drop_null_keys
from pitlake.scratch import scratch_folder
from pitlake.sources.exports import Exports, join_race_calendar, filter_positive_times
from pitlake.sources.feeds import LAP_KEY
from pitlake.tables.merge import MergeSpec
from pitlake.tables.versioned import VersionedTable

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^16 HyperLogLog registers use at most 64 KB and give a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16
# This many counters keeps the error in each race's count below 0.1% of the total row count.
MAX_TRACKED_RACES = 4_096
HEAVY_HITTER_THRESHOLD = 0.0075


def estimate_lap_percentiles(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the lap count and approximate p50, p90 and p99 lap times per circuit and season."""
    quantiles = percentile_approx("milliseconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        join_race_calendar(filter_positive_times(laps), races)
        .groupBy("circuit_id", "race_year")
        .agg(count("*").alias("laps"), quantiles.alias("ms"))
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
        )
    )


def write_batch_sketches(sketch_table: VersionedTable, laps: DataFrame) -> None:
    """Upsert a row count and HyperLogLog sketches for each batch in ``laps``, in one pass."""
    batch_sketches = (
        drop_null_keys(laps, LAP_KEY)
        .groupBy("file_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*LAP_KEY), DISTINCT_SKETCH_BITS).alias("keys"),
            hll_sketch_agg("driver_id", DISTINCT_SKETCH_BITS).alias("drivers"),
        )
    )
    sketch_table.upsert(batch_sketches, MergeSpec(["file_date"], unique_source=True))


def estimate_cumulative_distinct(batch_sketches: DataFrame) -> DataFrame:
    """Estimate distinct laps per batch, and laps and drivers to date, from per-batch sketches."""
    cumulative_window = Window.orderBy("file_date")
    return batch_sketches.select(
        "file_date",
        "row_count",
        hll_sketch_estimate("keys").alias("batch_keys"),
        hll_sketch_estimate(hll_union_agg("keys").over(cumulative_window)).alias(
            "keys_to_date"
        ),
        hll_sketch_estimate(hll_union_agg("drivers").over(cumulative_window)).alias(
            "drivers_to_date"
        ),
    )


def find_heavy_hitter_races(df: DataFrame) -> DataFrame:
    """Find races with a row share of at least ``HEAVY_HITTER_THRESHOLD``, using a top-k sketch."""
    top_k_expr = f"approx_top_k(race_id, {int(1 / HEAVY_HITTER_THRESHOLD)}, {MAX_TRACKED_RACES}) AS top"
    return (
        df.selectExpr(top_k_expr, "count(*) AS total_rows")
        .selectExpr("inline(top) AS (race_id, est_rows)", "total_rows")
        .filter(col("est_rows") >= HEAVY_HITTER_THRESHOLD * col("total_rows"))
    )


def approx_lap_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate lap time percentiles per circuit and season, as a baseline for individual laps.

    The count is exact. Each percentile is an observed lap time with a rank error of at most 0.1%.
    """
    exports = Exports(spark, sf_dir)
    return estimate_lap_percentiles(exports.laps(), exports.races())


def approx_distinct_lap_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct laps per batch, and laps and drivers to date, for sizing each merge.

    A summary of a few kilobytes is stored per batch, so earlier batches are never rescanned.
    """
    sketch_table = VersionedTable(spark, scratch_folder(spark))
    write_batch_sketches(sketch_table, Exports(spark, sf_dir).table("raw_lap_times"))
    return estimate_cumulative_distinct(sketch_table.read())


def approx_heavy_races(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find races with enough raw lap rows to cause data skew during a load.

    Races with at least 1% of the rows are always reported, and those under 0.5% never are. Runs in
    a single pass without shuffling per-race counts.
    """
    return find_heavy_hitter_races(Exports(spark, sf_dir).table("raw_lap_times"))

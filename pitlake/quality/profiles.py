"""Data profiling of each weekly batch, to detect upstream changes from week to week."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
)

from pitlake.operators.dedup import null_key_condition
from pitlake.operators.frames import union
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import FEEDS, LAP_KEY, STOP_KEY

# The source's sentinel for null in string columns.
NULL_MARKER = "\\N"

_SOURCE_KEYS = {
    "raw_results": ["result_id"],
    "raw_qualifying": ["qualify_id"],
    "raw_pit_stops": STOP_KEY,
    "raw_lap_times": LAP_KEY,
}


def count_missing_values(batches: DataFrame) -> DataFrame:
    """Count nulls, null markers and blank strings per batch and column."""

    def profile_column(column: str, sql_type: str) -> Column:
        string_sql = f"`{column}`" if sql_type == "string" else "string(NULL)"
        return expr(f"""struct('{column}' AS column_name,
                       count(*) AS row_count,
                       count_if(`{column}` IS NULL) AS null_rows,
                       count_if({string_sql} = r'{NULL_MARKER}') AS marked_rows,
                       count_if(trim({string_sql}) = '') AS blank_rows)""")

    profiles = array(*starmap(profile_column, batches.drop("file_date").dtypes))
    per_batch = batches.groupBy("file_date").agg(profiles.alias("profiles"))
    return per_batch.select("file_date", inline("profiles"))


def count_rows_by_change_type(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the duplicate, null-key, new, corrected and resent (unchanged) rows in each batch."""
    values = struct(*batches.drop(*key, "file_date").columns)
    previous_values = lag(values).over(Window.partitionBy(*key).orderBy("file_date"))
    change_type = (
        when(expr(null_key_condition(key)), "keyless")
        .when(previous_values.isNull(), "new")
        .when(previous_values.eqNullSafe(values), "resent")
        .otherwise("corrected")
    )
    count_exprs = [
        count_if(col("kind") == name).alias(f"{name}_rows")
        for name in ("keyless", "new", "corrected", "resent")
    ]
    return (
        batches.groupBy(*batches.columns)
        .agg((count("*") - 1).alias("repeats"))
        .withColumn("kind", change_type)
        .groupBy("file_date")
        .agg(F.sum("repeats").alias("repeated_rows"), *count_exprs)
    )


def profile_feed_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each type of missing value per batch, for every column of the eight feeds.

    Loads silently convert invalid values to null, so a field that the source has renamed or stopped
    populating is only visible here. Each feed is read once.
    """
    exports = Exports(spark, sf_dir)
    return union(
        count_missing_values(exports.table(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in (f"raw_{feed}" for feed in FEEDS)
    )


def batch_composition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows by change type per fact feed and batch; the five counts sum to the batch size.

    An upsert reports both corrections and unchanged resends as updates. Only corrections affect
    reports, and a spike in resends means that the source has started exporting redundant rows.
    """
    exports = Exports(spark, sf_dir)
    return union(
        count_rows_by_change_type(exports.table(table), key).select(
            lit(table).alias("table_name"), "*"
        )
        for table, key in _SOURCE_KEYS.items()
    )

"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct, when
from pyspark.sql.types import DateType, NumericType


def null_key_condition(key: Sequence[str]) -> str:
    """Build a SQL condition that matches rows with a null in any key column."""
    return " OR ".join(f"`{column}` IS NULL" for column in key)


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in ``key``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(f"NOT ({null_key_condition(key)})")


def null_safe_join_condition(
    left_alias: str, right_alias: str, key: Sequence[str]
) -> Column:
    """Build a null-safe equality condition for joining two aliased DataFrames on ``key``."""
    return expr(
        " AND ".join(
            f"{left_alias}.`{column}` <=> {right_alias}.`{column}`" for column in key
        )
    )


def keep_first(df: DataFrame, key: Sequence[str], *order_by: Column | str) -> DataFrame:
    """Keep the first row per key according to ``order_by``, treating null keys as equal.

    Tied rows must be exact duplicates, or the result is nondeterministic. Spark keeps only each
    task's first row per key before the shuffle, so heavily duplicated keys are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    batches: DataFrame, key: Sequence[str], lowest: str | None = None
) -> DataFrame:
    """Return the latest row per non-null key, breaking ties by the ``lowest`` column, ascending."""
    valid_df = drop_null_keys(batches, key)
    if lowest:
        return keep_first(valid_df, key, desc("file_date"), lowest)
    value_fields = [field for field in valid_df.schema if field.name not in key]
    if not all(
        isinstance(field.dataType, NumericType | DateType) for field in value_fields
    ):
        return keep_first(valid_df, key, desc("file_date"))
    # Fixed-width values allow a hash aggregate, which avoids two sorts on the largest tables.
    latest_exprs = [
        expr(f"max_by(`{field.name}`, file_date) AS `{field.name}`")
        for field in value_fields
    ]
    return valid_df.groupBy(*key).agg(*latest_exprs).select(*valid_df.columns)


def simulate_upserts(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the result of upserting every batch on ``key``, without writing a table.

    Non-null keys keep their latest row. A key containing a null never matches, so all distinct
    rows with such keys are retained from every batch.
    """
    with_row_key = batches.withColumn(
        "_row", when(expr(null_key_condition(key)), struct(*batches.columns))
    )
    return keep_first(with_row_key, [*key, "_row"], desc("file_date")).drop("_row")

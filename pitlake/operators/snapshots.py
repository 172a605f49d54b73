"""Helpers for batch dates and for detecting changes between full snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

MAX_CALENDAR_VALUES = 100_000


def collect_calendar_values(frame: DataFrame, column: str) -> list:
    """Collect the distinct non-null values of a date or year column into a sorted list.

    Raises ``ValueError`` rather than truncating if there are more than ``MAX_CALENDAR_VALUES``.
    """
    values = frame.select(column).filter(isnotnull(column)).distinct()
    rows = values.orderBy(column).take(MAX_CALENDAR_VALUES + 1)
    if len(rows) > MAX_CALENDAR_VALUES:
        raise ValueError(
            f"{column} has over {MAX_CALENDAR_VALUES} values; use a join instead"
        )
    return [row[0] for row in rows]


def collect_batch_dates(frame: DataFrame) -> list[date]:
    """Return a feed's batch dates, oldest first."""
    return collect_calendar_values(frame, "file_date")


def date_array(dates: Sequence[date]) -> Column:
    """Build an ``array<date>`` literal that keeps its type even when empty."""
    return lit([day.isoformat() for day in dates]).cast("array<date>")


def changed_columns(columns: Sequence[str]) -> Column:
    """Build a string column listing the fields that differ between ``before`` and ``after``.

    Names are sorted alphabetically and comma-separated. Fields are compared null-safely, and the
    result is null if either struct is null.
    """
    name_exprs = ", ".join(
        f"IF(before.{c} <=> after.{c}, NULL, '{c}')" for c in sorted(columns)
    )
    return expr(
        f"IF(before IS NULL OR after IS NULL, NULL, concat_ws(',', {name_exprs}))"
    )


def diff_snapshots(
    snapshots: DataFrame, key: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Compute the changes between consecutive snapshots, given all snapshot ``dates`` in order.

    Returns the key, the later ``file_date`` and the other columns as structs ``before`` and
    ``after``, null where the key is absent. Keys are unique within a snapshot, so one shuffle and a
    small window replace a self-join for every pair of dates.
    """
    snapshot_dates = date_array(dates)
    value_columns = [
        column for column in snapshots.columns if column not in (*key, "file_date")
    ]
    indexed = snapshots.select(
        *key,
        array_position(snapshot_dates, col("file_date")).cast("int").alias("snapshot"),
        struct(*value_columns).alias("state"),
    )
    window = Window.partitionBy(*key).orderBy("snapshot")
    is_consecutive = lag("snapshot").over(window) == col("snapshot") - 1
    with_adjacent = indexed.withColumns(
        {
            "earlier": when(is_consecutive, lag("state").over(window)),
            "stays": lead("snapshot").over(window).eqNullSafe(col("snapshot") + 1),
        }
    )
    transitions = with_adjacent.selectExpr(
        *key,
        """stack(2, snapshot, earlier, state,
                    CASE WHEN NOT stays THEN snapshot + 1 END, state, NULL)
           AS (step, before, after)""",
    )
    return transitions.filter(
        f"step BETWEEN 2 AND {len(dates)} AND NOT before <=> after"
    ).select(
        *key,
        element_at(snapshot_dates, col("step")).alias("file_date"),
        "before",
        "after",
    )

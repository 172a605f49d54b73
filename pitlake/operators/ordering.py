"""Skew-tolerant ranks, running aggregates and exact medians for groups of any size.

A window function processes each group in a single task, which does not scale when one season or
mass-entry race holds a third of the rows. Oversized groups are instead range-partitioned into
slices using sampled boundaries. The window is evaluated per slice and then combined with a one-row
summary of each of the other slices. Sampling only affects the partitioning; results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    first,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    negate,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pitlake.operators.checkpoints import Checkpoint, checkpoint
from pitlake.operators.dedup import null_safe_join_condition

SLICE_ROWS = 100_000
# Slices grow beyond SLICE_ROWS to stay within this limit, which bounds the size of the sample, the
# boundaries and the slice summaries regardless of input size.
MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 20
# Enough for the boundaries or summaries of MAX_SLICES slices, unless the keys are long strings.
MAX_SLICE_TABLE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed from per-slice partial results.

    ``within`` evaluates it inside one ordered slice, ``summary`` aggregates a slice, ``across``
    derives each slice's carry-over from the ordered summaries, and ``combine`` merges the local
    result with that carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def rank() -> WindowMeasure:
    """Return a measure for the 1-based rank; ties share a rank and leave gaps."""
    return WindowMeasure(
        within=lambda window: F.rank().over(window).cast("bigint"),
        summary=count("*"),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: local + zeroifnull(carry),
    )


def group_size() -> WindowMeasure:
    """Return a measure for the number of rows in the group."""
    return WindowMeasure(
        within=lambda window: count("*").over(_unbounded_frame(window)),
        summary=count("*"),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def first_value(column: str) -> WindowMeasure:
    """Return a measure for the group's first value. The column must not contain nulls."""
    return WindowMeasure(
        within=lambda window: first(column).over(_cumulative_frame(window)),
        summary=min_by(column, "_key"),
        across=lambda summary, window: first(summary).over(_cumulative_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def previous_value(column: str) -> WindowMeasure:
    """Return a measure for the previous non-null value. The ordering must have no ties."""
    return WindowMeasure(
        within=lambda window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=max_by(column, when(isnotnull(column), col("_key"))),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def running_sum(column: str) -> WindowMeasure:
    """Return a measure for the cumulative sum up to and including the current row.

    The column must not contain nulls and the ordering must have no ties.
    """
    return WindowMeasure(
        within=lambda window: F.sum(column).over(_cumulative_frame(window)),
        summary=F.sum(column),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: local + zeroifnull(carry),
    )


def descending(*columns: str) -> list[Column]:
    """Build ascending sort keys equivalent to ``DESC NULLS LAST`` on numeric columns."""
    return [key for column in columns for key in (isnull(column), negate(column))]


def ordered_window(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add each measure as a column, partitioned by ``group`` and sorted ascending by ``order``."""
    if not group:
        single_group = frame.withColumn("_all", lit(True))
        return ordered_window(single_group, ["_all"], order, **measures).drop("_all")

    sort_keys = [f"_order_{index}" for index in range(len(order))]
    source = checkpoint(frame.select("*", *order).toDF(*frame.columns, *sort_keys))
    boundaries = _compute_slice_boundaries(source, group, sort_keys)
    if boundaries is None:
        window = Window.partitionBy(*group).orderBy(*sort_keys)
        columns = {name: measure.within(window) for name, measure in measures.items()}
        return source.frame.withColumns(columns).drop(*sort_keys)

    sliced = _with_slice(source.frame, boundaries, group, sort_keys)
    window = Window.partitionBy(*group, "_slice", "_salt").orderBy(*sort_keys)
    local = sliced.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )
    summary_window = Window.partitionBy(*group).orderBy("_slice")
    carry = (
        sliced.filter("_cuts IS NOT NULL")
        .groupBy(*group, "_slice")
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .withColumns(
            {
                name: measure.across(name, summary_window)
                for name, measure in measures.items()
            }
        )
    )
    joined = local.alias("own").join(
        _prepare_slice_lookup(checkpoint(carry)).alias("inherited"),
        null_safe_join_condition("own", "inherited", [*group, "_slice"]),
        "left",
    )
    return joined.select(
        *(f"own.{column}" for column in frame.columns),
        *(
            measure.combine(col(f"own.{name}"), col(f"inherited.{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def with_rank(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
) -> DataFrame:
    """Add SQL's ``rank()`` within each group, as an integer column."""
    ranked = ordered_window(frame, group, order, **{name: rank()})
    return ranked.withColumn(name, col(name).cast("int"))


def exact_median(
    frame: DataFrame, group: Sequence[str], column: str, name: str, *others: Column
) -> DataFrame:
    """Return the median of each group's non-null values, plus any aggregates in ``others``.

    For an even count, the two middle values are averaged. Avoids Spark's built-in ``median``, which
    buffers an entire group in the memory of one task.
    """
    non_null = frame.filter(isnotnull(column))
    order = [column, monotonically_increasing_id()]
    ranked = ordered_window(non_null, group, order, _place=rank(), _size=group_size())
    median = expr(
        f"avg(CASE WHEN 2 * _place BETWEEN _size AND _size + 2 THEN `{column}` END)"
    )
    return ranked.groupBy(*group).agg(median.alias(name), *others)


def median_by_counts(
    frame: DataFrame, group: Sequence[str], column: str, name: str
) -> DataFrame:
    """Compute the exact median of integers in a bounded range, such as lap times in milliseconds.

    Values are pre-aggregated into counts, so each window partition has one row per distinct value.
    The range bounds its size however large the group is, so no checkpoint or sampling is needed.
    """
    counts = (
        frame.filter(isnotnull(column))
        .groupBy(*group, column)
        .agg(count("*").alias("_n"))
    )
    window = Window.partitionBy(*group).orderBy(column)
    cumulative_counts = counts.withColumns(
        {
            "_last": F.sum("_n").over(_cumulative_frame(window)),
            "_size": F.sum("_n").over(_unbounded_frame(window)),
        }
    )
    middle_values = cumulative_counts.filter(
        "_size BETWEEN 2 * (_last - _n) AND 2 * _last"
    )
    return middle_values.groupBy(*group).agg(avg(column).alias(name))


def _prepare_slice_lookup(table: Checkpoint) -> DataFrame:
    """Hint a broadcast join for slice boundaries or summaries, or a sort-merge join if too large.

    Broadcasting is preferred because a shuffle would reintroduce the skew that slicing removes.
    """
    can_broadcast = table.figures["size_bytes"] <= MAX_SLICE_TABLE_BYTES
    return table.frame.hint("broadcast" if can_broadcast else "merge")


def _compute_slice_boundaries(
    rows: Checkpoint, group: Sequence[str], sort_keys: Sequence[str]
) -> Checkpoint | None:
    """Return the sorted slice boundaries of each oversized group, or None if there are none."""
    if rows.rows <= SLICE_ROWS:
        return None
    rows_per_slice = max(SLICE_ROWS, rows.rows // MAX_SLICES)
    sample = rows.frame.sample(
        fraction=min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0
    )
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*sort_keys))
    boundaries = checkpoint(
        sample.withColumn("_sampled", row_number)
        .filter(f"_sampled % {SAMPLES_PER_SLICE} = 0")
        .groupBy(*group)
        .agg(sort_array(collect_set(struct(*sort_keys))).alias("_cuts")),
        longest=F.max(size("_cuts")),
    )
    return boundaries if boundaries.rows else None


def _with_slice(
    rows: DataFrame,
    boundaries: Checkpoint,
    group: Sequence[str],
    sort_keys: Sequence[str],
) -> DataFrame:
    """Assign each row a slice number by binary search over its group's boundaries.

    Rows between boundaries get even numbers. Rows equal to a boundary get a separate odd-numbered
    slice. These rows all tie, so that slice is salted to spread large ties across many tasks.
    """
    sliced = (
        rows.alias("rows")
        .join(
            _prepare_slice_lookup(boundaries).alias("cuts"),
            null_safe_join_condition("rows", "cuts", group),
            "left",
        )
        .select(
            "rows.*", "_cuts", struct(*sort_keys).alias("_key"), lit(0).alias("_below")
        )
    )
    for bit in reversed(range(boundaries.figures["longest"].bit_length())):
        probe_index = f"_below + {1 << bit}"
        next_index = expr(
            f"IF(get(_cuts, {probe_index} - 1) < _key, {probe_index}, _below)"
        )
        sliced = sliced.withColumn("_below", next_index)
    on_boundary = "get(_cuts, _below) <=> _key"
    return sliced.selectExpr(
        "*",
        f"2 * _below + IF({on_boundary}, 1, 0) AS _slice",
        f"IF({on_boundary}, spark_partition_id(), 0) AS _salt",
    )

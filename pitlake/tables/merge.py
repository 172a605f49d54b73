"""SQL MERGE implemented as a single left join that returns only inserted and updated rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitlake.tables.segments import tombstone_exprs

ALL_COLUMNS = "*"
# An ``update_if`` condition that stops a late-arriving batch from overwriting newer corrections.
SOURCE_NOT_OLDER = "source.file_date >= target.file_date"
Assignments = Mapping[str, str] | Literal["*"] | None


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for a merge. Expressions are SQL using the aliases ``source`` and ``target``.

    ``update`` sets columns of matched rows where ``update_if`` is true; other columns keep their
    values. ``insert`` sets columns of new rows; other columns are null. Either may be
    ``ALL_COLUMNS`` to copy the source columns by name, or None to skip that action. A null in the
    merge key ``on`` never matches unless ``match_nulls`` is set.

    Multiple source rows must not update the same target row, and an upsert requires unique source
    keys. Callers that have already deduplicated by key can set ``unique_source`` to skip the check.
    With ``drop_copies``, source rows that are identical in every column are deduplicated.
    """

    on: Sequence[str]
    update: Assignments = ALL_COLUMNS
    insert: Assignments = ALL_COLUMNS
    update_if: str = "true"
    match_nulls: bool = False
    unique_source: bool = False
    drop_copies: bool = False

    def rows_to_write(
        self, source_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Return the inserted and updated rows. Each update has the ID of the row it replaces."""
        equality_op = "<=>" if self.match_nulls else "="
        join_condition = " AND ".join(
            f"source.`{key}` {equality_op} target.`{key}`" for key in self.on
        )
        is_matched = "target._file IS NOT NULL"
        updates = resolve_assignments(self.update, columns)
        inserts = resolve_assignments(self.insert, columns)

        def build_column_expr(column: str) -> str:
            update_expr = updates.get(column, f"target.`{column}`")
            insert_expr = inserts.get(column, "NULL")
            merge_expr = (
                update_expr
                if update_expr == insert_expr
                else f"IF({is_matched}, {update_expr}, {insert_expr})"
            )
            return f"{merge_expr} AS `{column}`"

        return (
            source_df.alias("source")
            .join(target_df.alias("target"), expr(join_condition), "left")
            .filter(
                f"IF({is_matched}, {self.update_if if updates else False}, {bool(inserts)})"
            )
            .selectExpr(*map(build_column_expr, columns), *tombstone_exprs("target"))
        )


def any_column_changed(*columns: str) -> str:
    """Build an ``update_if`` condition that is true only if one of these columns differs."""
    all_unchanged = " AND ".join(
        f"source.`{column}` <=> target.`{column}`" for column in columns
    )
    return f"NOT ({all_unchanged})"


def resolve_assignments(
    assignments: Assignments, columns: Sequence[str]
) -> Mapping[str, str]:
    """Return a column-to-expression mapping, validated against the table's columns."""
    if assignments == ALL_COLUMNS:
        return {column: f"source.`{column}`" for column in columns}
    unknown_columns = sorted(set(assignments or ()) - set(columns))
    if unknown_columns:
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
    return assignments or {}

"""Prune a table to the rows that can match a set of keys, before any of it is shuffled."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, isnull, lit
from pyspark.sql.types import IntegralType

from pitlake.operators.checkpoints import Checkpoint, checkpoint
from pitlake.tables.commits import Layout

MAX_RANGES = 64
_NUM_BINS = 4096


class KeyPruner:
    """Prune a table with the given layout by the distinct keys in ``keys_df``, matched null-safely.

    The keys' partition values drive partition pruning. Their values for the leading clustering
    column become a few range predicates, which Parquet uses to skip files and pages.
    """

    def __init__(self, keys_df: DataFrame, layout: Layout):
        partition_columns = [
            name for name in layout.partition_by if name in keys_df.columns
        ]
        self._clustered = [
            name
            for name in layout.cluster_by[:1]
            if name in keys_df.columns
            and isinstance(keys_df.schema[name].dataType, IntegralType)
        ]
        metrics = {
            f"of_{name}": collect_set(col(name).cast("string"))
            for name in partition_columns
        }
        metrics |= {
            f"of_{name}": array(F.min(name), F.max(name)) for name in self._clustered
        }
        self._keys = checkpoint(keys_df.distinct(), **metrics)

        self._nearby = lit(True)
        for name in partition_columns:
            values = list(self._keys.figures[f"of_{name}"])
            self._nearby &= isnull(name) | col(name).cast("string").isin(values)
        for name in self._clustered:
            self._nearby &= self._in_ranges(name, *self._keys.figures[f"of_{name}"])

    def matches(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match one of the keys."""
        return _semi_join(df.filter(self._nearby), self._keys)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the matching rows, plus any that cannot be filtered out without a shuffle."""
        if self._keys.is_small:
            return self.matches(df)
        pruned_df = df.filter(self._nearby)
        if not self._clustered:
            return pruned_df
        cluster_keys = checkpoint(self._keys.frame.select(*self._clustered).distinct())
        return (
            _semi_join(pruned_df, cluster_keys) if cluster_keys.is_small else pruned_df
        )

    def _in_ranges(
        self, column: str, min_value: int | None, max_value: int | None
    ) -> Column:
        """Build a predicate of up to ``MAX_RANGES`` key ranges, excluding the widest gaps."""
        if min_value is None:
            return isnull(column)
        bin_width = (max_value - min_value) // _NUM_BINS + 1
        keys_by_bin = self._keys.frame.groupBy(
            expr(f"`{column}` DIV {bin_width}").alias("_bin")
        )
        bin_bounds_df = keys_by_bin.agg(F.min(column), F.max(column)).filter(
            "_bin IS NOT NULL"
        )
        bin_bounds = sorted(row[1:] for row in bin_bounds_df.collect())
        gaps = [(end, start) for (_, end), (start, _) in pairwise(bin_bounds)]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        bounds = sorted(
            [min_value, max_value, *(bound for gap in widest_gaps for bound in gap)]
        )
        ranges = zip(bounds[::2], bounds[1::2], strict=True)
        predicates = [f"`{column}` BETWEEN {start} AND {end}" for start, end in ranges]
        return expr(" OR ".join([f"`{column}` IS NULL", *predicates]))


def _semi_join(df: DataFrame, keys: Checkpoint) -> DataFrame:
    key_columns = keys.frame.columns
    join_condition = " AND ".join(
        f"`{name}` <=> `_wanted_{name}`" for name in key_columns
    )
    keys_df = keys.join_side.toDF(*(f"_wanted_{name}" for name in key_columns))
    return df.join(keys_df, expr(join_condition), "left_semi")

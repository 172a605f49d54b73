"""Many-to-many joins for keys that may be skewed on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.frames import get_shuffle_partitions

TILE_ROWS = 1_000


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join on ``key``, aliasing the sides as ``a`` and ``b``. Both inputs are read twice.

    On each side, a key's rows are hashed into buckets of about ``TILE_ROWS``. Every pair of buckets
    (a tile) gets its own join key, which bounds the share of a key's pairs handled by one task.
    """
    tagged_keys = left.select(*key, lit(True)).union(right.select(*key, lit(False)))
    bucket_counts = (
        tagged_keys.toDF(*key, "_left")
        .groupBy(*key)
        .agg(
            expr(f"ceil(count_if(_left) / {TILE_ROWS}) AS _rows"),
            expr(f"ceil(count_if(NOT _left) / {TILE_ROWS}) AS _columns"),
        )
    )
    hot_keys = checkpoint(bucket_counts.filter("_rows * _columns > 1"))
    if not hot_keys.rows:
        hot_keys.discard()
        return left.alias("a").join(right.alias("b"), list(key))

    tile_key = [*key, "_row", "_column"]

    def assign_tiles(
        side: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        with_counts = side.join(hot_keys.join_side, list(key), "left").fillna(
            {"_rows": 1, "_columns": 1}
        )
        tiles = with_counts.select(
            *side.columns,
            pmod(xxhash64(*side.columns), f"{hashed_axis}s").alias(hashed_axis),
            expr(f"explode(sequence(0, {replicated_axis}s - 1)) AS {replicated_axis}"),
        )
        # Set the partition count explicitly, or AQE would coalesce these small inputs.
        return tiles.repartition(get_shuffle_partitions(side.sparkSession), *tile_key)

    left_tiles = assign_tiles(left, "_row", "_column")
    right_tiles = assign_tiles(right, "_column", "_row")
    return (
        left_tiles.alias("a")
        .join(right_tiles.alias("b"), tile_key)
        .drop("_row", "_column")
    )


def pairs_within(members: DataFrame, group: Sequence[str], id_column: str) -> DataFrame:
    """Return each unordered pair in a group, aliased as ``a`` (the lower id) and ``b``."""
    rows = checkpoint(members).frame
    return tiled_join(rows, rows, group).filter(f"a.{id_column} < b.{id_column}")

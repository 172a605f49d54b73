"""Salted joins between facts with skewed keys and a large dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from pitlake.operators.checkpoints import checkpoint, fits_broadcast
from pitlake.operators.dedup import null_safe_join_condition, drop_null_keys
from pitlake.operators.frames import estimate_input_bytes, get_shuffle_partitions

ROWS_PER_SALT = 1_000
# Salt only the most frequent keys to bound the broadcast size; the remaining keys are less skewed.
MAX_HOT_KEYS = 10_000


def needs_shuffle(dimension: DataFrame) -> bool:
    """Return whether the dimension's estimated input is too large to rely on a broadcast join."""
    return not fits_broadcast(dimension.sparkSession, estimate_input_bytes(dimension))


def has_hot_key(facts: DataFrame, key: Sequence[str], above: int | None = None) -> bool:
    """Return whether any key without nulls has over ``above`` rows (default ``ROWS_PER_SALT``)."""
    key_counts = drop_null_keys(facts, key).groupBy(*key).count()
    return not key_counts.filter(col("count") > (above or ROWS_PER_SALT)).isEmpty()


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str,
    key_source: DataFrame,
    salt_columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Inner or left join on ``key``, salting hot keys to spread their rows across tasks.

    Key frequencies come from ``key_source``: the facts, or a cheaper DataFrame with a similar key
    distribution. Counting is skipped if Spark will broadcast the dimension, since the facts are
    then not shuffled.

    Each fact row's salt is a hash of ``salt_columns``. These must be carried through all upstream
    shuffles even if the result does not use them, so keep the list short.
    """
    spark = facts.sparkSession
    if facts.isStreaming or not needs_shuffle(dimension):
        return facts.join(dimension, list(key), how)

    # An inner join drops null keys before the shuffle, so they cannot cause skew.
    key_source = drop_null_keys(key_source, key) if how == "inner" else key_source
    num_salts = f"least(ceil(count(*) / {ROWS_PER_SALT}), {get_shuffle_partitions(spark)}) AS _salts"
    salt_counts = key_source.groupBy(*key).agg(expr(num_salts)).filter("_salts > 1")
    hot_keys = checkpoint(salt_counts.orderBy(desc("_salts")).limit(MAX_HOT_KEYS))
    if not hot_keys.rows:
        hot_keys.discard()
        return facts.join(dimension, list(key), how)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        lookup = broadcast(hot_keys.frame).alias("hot")
        with_counts = side.alias("side").join(
            lookup, null_safe_join_condition("side", "hot", key), "left"
        )
        return with_counts.selectExpr("side.*", f"{salt_expr} AS _salt")

    hash_inputs = ", ".join(f"side.{column}" for column in salt_columns)
    salted_facts = add_salt(facts, f"pmod(xxhash64({hash_inputs}), nvl(_salts, 1))")
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0, nvl(_salts, 1) - 1))"
    )
    return salted_facts.join(replicated_dimension, [*key, "_salt"], how).drop("_salt")

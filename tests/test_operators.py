"""Tests for scratch directories, broadcast size checks, pair generation and fuzzy matching."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id, struct

from pitlake.files import HadoopFileSystem
from pitlake.operators import skew, snapshots
from pitlake.operators.checkpoints import checkpoint, fits_broadcast, prepare_lookup
from pitlake.operators.dedup import keep_first
from pitlake.operators.frames import from_records
from pitlake.operators.pairs import pairs_within
from pitlake.operators.similarity import find_near_duplicates
from pitlake.scratch import scratch_scope, shared_folder, tidy
from pitlake.session import default_settings, run_concurrently
from tests.support import assert_rows, get_physical_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_checkpoint_writes_to_configured_directory(spark):
    ckpt = checkpoint(spark.range(5), top=F.max("id"))
    assert Path(ckpt.folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert (ckpt.rows, ckpt.figures["top"]) == (5, 4)


def test_cluster_without_checkpoint_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_directories(spark):
    existing = checkpoint(spark.range(1))
    with scratch_scope(spark):
        scoped = run_concurrently(
            spark, lambda num_rows: checkpoint(spark.range(num_rows)), [1, 2]
        )
    assert [Path(ckpt.folder).exists() for ckpt in (existing, *scoped)] == [
        True,
        False,
        False,
    ]


def test_tidy_keeps_only_checkpoints_read_by_result(spark):
    checkpoints = []

    @tidy
    def job():
        checkpoints.append(checkpoint(spark.range(3)))
        checkpoints.append(checkpoint(checkpoints[0].frame.filter("id > 0")))
        return checkpoints[1].frame

    assert job().count() == 2
    assert [Path(ckpt.folder).exists() for ckpt in checkpoints] == [False, True]


def test_discard_skips_directories_not_created_by_current_run(spark, tmp_path):
    checkpoint_dir = Path(checkpoint(spark.range(1)).folder)
    same_name_dir = tmp_path / checkpoint_dir.name
    same_name_dir.mkdir()
    for directory in (tmp_path, same_name_dir):
        assert not HadoopFileSystem(spark, str(directory)).discard(str(directory))
    assert same_name_dir.exists() and checkpoint_dir.exists()


def test_default_settings_respect_explicit_config_and_reset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", BROADCAST_THRESHOLD_KEY: "1k"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert fits_broadcast(spark, 1024) and not fits_broadcast(spark, 1025)
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY, None) is None


def test_lookup_broadcast_depends_on_memory_size_not_disk_size(spark):
    def get_join_plan(text_length):
        lookup_df = spark.range(20).withColumn(
            "note", struct(repeat(lit("x"), text_length))
        )
        return get_physical_plan(
            spark.range(10**9).join(prepare_lookup(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(1_000_000)


def test_keep_first_deduplicates_before_shuffle(spark):
    plan = get_physical_plan(
        keep_first(spark.range(9).selectExpr("id DIV 3 AS key", "id"), ["key"], "id")
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_high_cardinality_calendar_column_raises_instead_of_truncating(
    spark, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_CALENDAR_VALUES", 3)
    assert snapshots.collect_calendar_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="use a join"):
        snapshots.collect_calendar_values(spark.range(4), "id")


def test_pairs_within_emits_each_pair_once_per_group(spark, either_plan):
    members = [(1, member_id) for member_id in range(9)] + [(2, 1), (2, 5), (3, 7)]
    pairs_df = pairs_within(
        from_records(spark, members, "crew int, id int"), ["crew"], "id"
    )
    expected = [(a[0], a[1], b[1]) for a, b in combinations(members, 2) if a[0] == b[0]]
    assert_rows(pairs_df.select("crew", "a.id", "b.id"), expected)


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    facts_df = spark.range(6_000).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id % 900, 1)) AS race"
    )
    races_df = spark.range(800).selectExpr("id AS race", "-id AS season")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            joined_df = skew.salted_join(facts_df, races_df, ["race"], "left", facts_df)
            joined_rows = joined_df.withColumn("task", spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
    assert_rows(
        facts_df.join(races_df, "race", "left"), [row[:3] for row in joined_rows]
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 0.07 * len(
        joined_rows
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != right_char)
                )
            )
    return row[-1]


def test_near_duplicates_match_brute_force_comparison(spark, either_plan):
    rng = random.Random(11)
    alphabet = "abcé😀"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = ["".join(rng.choices(alphabet, k=length)) for length in range(20)]
    texts = [add_typos(text) for text in originals for _ in range(14)]
    records = [
        (record_id, rng.choice([1, 1, 1, 2]), text)
        for record_id, text in enumerate(texts)
    ]
    expected = [
        (block_a, id_a, id_b, distance)
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(records, 2)
        if block_a == block_b and (distance := edit_distance(text_a, text_b)) <= 2
    ]
    pairs_df = find_near_duplicates(
        from_records(spark, records, "id bigint, block int, text string")
    )
    assert len(expected) > 500
    assert_rows(pairs_df, expected)

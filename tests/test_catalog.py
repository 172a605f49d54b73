"""Tests for plain Parquet tables in the Spark catalog."""

from datetime import date
from pathlib import Path
from threading import Barrier, Lock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from pitlake.files import allocate_run_folder
from pitlake.operators.frames import from_records
from pitlake.plans.publishing import publish_results, publish_results_tables
from pitlake.tables import catalog
from tests.support import assert_rows, data_files, write_exports


@pytest.fixture
def database(spark, tmp_path):
    name = f"database_{uuid4().hex}"
    catalog.create_database(spark, name, str(tmp_path))
    return name


@pytest.fixture
def own_table(spark, tmp_path):
    """Return the name and path for a table not yet created, in a folder owned by this run."""
    folder = Path(allocate_run_folder(str(tmp_path), "database_"))
    catalog.create_database(spark, folder.name, str(folder))
    return f"{folder.name}.stops", folder / "stops"


def test_overwrite_replaces_only_partitions_in_batch(spark, database, tmp_path):
    name = f"{database}.stops"
    initial_df = from_records(
        spark, [(1, "a"), (1, "b"), (2, "c")], "race_id bigint, stop string"
    )
    catalog.overwrite_partitions(initial_df, name, ["race_id"])
    files_before = data_files(tmp_path / "stops" / "race_id=2")

    batch_df = from_records(
        spark, [(1, "d"), (3, "e"), (3, "e")], "race_id bigint, stop string"
    )
    for columns in (["race_id", "stop"], ["stop", "race_id"]):
        catalog.overwrite_partitions(batch_df.select(*columns), name, ["race_id"])
        assert_rows(
            catalog.read_partitioned(spark, name), [("d", 1), ("c", 2), *[("e", 3)] * 2]
        )
    assert data_files(tmp_path / "stops" / "race_id=2") == files_before != {}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_hot_partition_is_written_by_multiple_tasks(spark, database, tmp_path):
    df = spark.range(3000, numPartitions=6).selectExpr("1 AS race_id", "'copy' AS stop")
    catalog.save_managed(df, f"{database}.stops", ["race_id"])
    assert len(data_files(tmp_path / "stops" / "race_id=1")) > 1


def test_list_partitions_preserves_types_nulls_and_special_characters(spark, database):
    partitions = [(2020, "a=b/c"), (2020, "x+y 100%"), (None, None)]
    df = from_records(
        spark, [(1, *values) for values in partitions], "n int, year int, t string"
    )
    catalog.save_managed(df, f"{database}.teams", ["year", "t"])
    assert_rows(catalog.list_partitions(spark, f"{database}.teams"), partitions)


def test_republishing_overwrites_all_three_tables(spark, database, tmp_path):
    for results in ([(1, 5), (2, 6)], [(3, None)]):
        df = from_records(spark, results, "result_id bigint, constructor_id bigint")
        publish_results(df, database, str(tmp_path))
    expected_types = {
        "managed": "MANAGED",
        "external": "EXTERNAL",
        "by_team": "MANAGED",
    }
    for table, expected_type in expected_types.items():
        assert catalog.table_type(spark, f"{database}.results_{table}") == expected_type
        assert_rows(spark.table(f"{database}.results_{table}"), [(3, None)])


def test_register_external_table_does_not_replace_managed_table(
    spark, database, tmp_path
):
    df = spark.range(2)
    catalog.save_managed(df, f"{database}.kept")
    with pytest.raises(ValueError, match="managed table"):
        catalog.register_external_table(
            spark, f"{database}.kept", str(tmp_path / "other"), df.schema
        )
    assert spark.table(f"{database}.kept").count() == 2


def test_bulk_partition_swap_leaves_no_hadoop_sidecar_files(
    spark, own_table, monkeypatch
):
    monkeypatch.setattr(catalog, "PARTITIONS_PER_STATEMENT", 2)
    name, folder = own_table
    schema = "stop string, day date, race_id bigint"
    unchanged_rows = [("", date(1, 1, 1), 2), (None, None, 2**63 - 1)]
    old_rows = [("old", None, race) for race in (None, -(2**63), 0, 0)]
    catalog.overwrite_partitions(
        from_records(spark, unchanged_rows + old_rows, schema), name, ["race_id"]
    )
    files_before = data_files(folder / "race_id=2")

    new_rows = [("né", date(2021, 3, 28), race) for race in (None, -(2**63), 0, 3, 3)]
    batch_df = from_records(spark, new_rows, schema)
    for df in (batch_df, batch_df.select("race_id", "day", "stop"), batch_df.limit(0)):
        catalog.overwrite_partitions(df, name, ["race_id"])
        assert_rows(spark.table(name), unchanged_rows + new_rows)
    assert_rows(catalog.read_partitioned(spark, name), unchanged_rows + new_rows)
    assert data_files(folder / "race_id=2") == files_before != {}
    assert {file.suffix for file in folder.glob("*/*")} == {".parquet"}
    assert not list(folder.parent.rglob("_staging_*"))


def test_failed_overwrite_leaves_table_unchanged(spark, own_table):
    name, folder = own_table
    df = spark.range(3).selectExpr("'old' AS stop", "id AS race_id")
    catalog.overwrite_partitions(df, name, ["race_id"])
    files_before = data_files(folder)
    failing_df = df.selectExpr(
        "IF(race_id = 2, raise_error('torn'), 'new') AS stop", "race_id"
    )
    with pytest.raises(Exception, match="torn"):
        catalog.overwrite_partitions(failing_df, name, ["race_id"])
    assert data_files(folder) == files_before
    assert_rows(spark.table(name), [("old", race) for race in range(3)])


def test_many_partitions_are_read_in_multiple_scans(spark, own_table, monkeypatch):
    name, _ = own_table
    stops = [("a", race) for race in (None, *range(39))]
    catalog.save_managed(
        from_records(spark, stops, "stop string, race bigint"), name, ["race"]
    )
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    files_listed = metrics.METRIC_FILES_DISCOVERED()
    original_checkpoint = catalog.checkpoint
    files_per_scan = []
    lock = Lock()

    def checkpoint_and_count_files(scan_df):
        with lock:
            count_before = files_listed.getCount()
            checkpointed = original_checkpoint(scan_df)
            files_per_scan.append(
                files_listed.getCount()
                - count_before
                - len(checkpointed.frame.inputFiles())
            )
        return checkpointed

    monkeypatch.setattr(catalog, "checkpoint", checkpoint_and_count_files)
    monkeypatch.setattr(catalog, "PARTITIONS_PER_SCAN", 15)
    assert_rows(catalog.read_partitioned(spark, name), stops)
    assert sum(files_per_scan) == len(stops) and max(files_per_scan) <= 20


def test_scans_run_concurrently_and_split_available_cores(
    spark, own_table, monkeypatch
):
    name, _ = own_table
    stops = [("a", race) for race in range(60)]
    catalog.save_managed(
        from_records(spark, stops, "stop string, race bigint"), name, ["race"]
    )
    original_checkpoint = catalog.checkpoint
    barrier = Barrier(4, timeout=60)
    task_counts = []

    def checkpoint_after_barrier(scan_df):
        barrier.wait()
        task_counts.append(scan_df.rdd.getNumPartitions())
        return original_checkpoint(scan_df)

    monkeypatch.setattr(catalog, "checkpoint", checkpoint_after_barrier)
    assert_rows(catalog.read_partitioned(spark, name), stops)
    assert task_counts == [2] * 4


@pytest.mark.parametrize("parent", ["a b", "50% é", "a%20b"])
def test_writes_partitions_to_path_with_special_characters(spark, tmp_path, parent):
    folder = Path(allocate_run_folder(str(tmp_path / parent), "database_"))
    catalog.create_database(spark, folder.name, str(folder))
    for stop in "ab":
        df = from_records(spark, [(stop, 1)], "stop string, race_id bigint")
        catalog.overwrite_partitions(df, f"{folder.name}.stops", ["race_id"])
        assert_rows(spark.table(f"{folder.name}.stops"), [(stop, 1)])
    assert [path.name for path in tmp_path.iterdir()] == [parent]


def test_counting_published_rows_checkpoints_only_constructor_id(
    spark, tmp_path, monkeypatch
):
    teams = [None, None, *range(20)]
    results = [{"result_id": n, "constructor_id": team} for n, team in enumerate(teams)]
    original_checkpoint = catalog.checkpoint
    checkpointed_columns = set()

    def checkpoint_and_record_columns(scan_df):
        checkpointed_columns.update(scan_df.columns)
        return original_checkpoint(scan_df)

    monkeypatch.setattr(catalog, "checkpoint", checkpoint_and_record_columns)
    monkeypatch.setattr(catalog, "PARTITIONS_PER_STATEMENT", 2)
    counts_df = publish_results_tables(
        spark, write_exports(tmp_path, raw_results=results)
    )
    assert_rows(counts_df, [(team, *[teams.count(team)] * 4) for team in set(teams)])
    assert checkpointed_columns == {"constructor_id"}


def test_only_large_partitions_use_dictionary_encoding(spark, own_table):
    name, folder = own_table
    teams = [1] * 5 + [2] * 1_000
    df = from_records(
        spark, [("a", team) for team in teams], "stop string, team bigint"
    )
    catalog.save_managed(df.coalesce(1), name, ["team"])
    assert_rows(spark.table(name), [("a", team) for team in teams])
    has_dictionary = {
        file.parent.name: pq.read_metadata(file)
        .row_group(0)
        .column(0)
        .has_dictionary_page
        for file in data_files(folder)
    }
    assert has_dictionary == {"team=1": False, "team=2": True}

"""Tests for versioned table merge, update, delete and time travel. All people are fictional."""

import os
import random
import shutil
from datetime import date, datetime, timezone
from uuid import uuid4

import pytest
from pyspark import TaskContext

from pitlake.operators.frames import from_records
from pitlake.plans.register import (
    driver_register_as_of_version,
    merge_daily_updates,
    restore_deleted_rows,
)
from pitlake.sources.exports import SCHEMAS
from pitlake.tables import catalog, segments, versioned
from pitlake.tables.merge import MergeSpec
from pitlake.tables.versioned import VersionedTable, VersionUnavailableError
from tests.support import assert_rows, data_files

SCHEMA = "id bigint, season int, points int"
MERGE_BY_ID = MergeSpec(["id"])


def day(day_of_month):
    return datetime(2021, 3, day_of_month, tzinfo=timezone.utc)


@pytest.fixture
def frame(spark):
    return lambda *records: from_records(spark, records, SCHEMA)


@pytest.fixture
def name():
    return f"table_{uuid4().hex}"


def test_history_tracks_daily_merges_delete_and_restore(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.create("id bigint, name string, created date, updated date")
    ids_by_day = {1: range(1, 11), 2: range(6, 16), 3: [*range(1, 6), *range(16, 21)]}
    for day_of_month, ids in ids_by_day.items():
        records = [(key, "ann" if day_of_month == 1 else "ANN") for key in ids]
        timestamp_sql = f"TIMESTAMP '2021-03-0{day_of_month} 12:00:00'"
        merge_spec = MergeSpec(
            ["id"],
            update={"name": "source.name", "updated": timestamp_sql},
            insert={"id": "source.id", "name": "source.name", "created": timestamp_sql},
        )
        table.merge(from_records(spark, records, "id bigint, name string"), merge_spec)
    table.delete("id = 1")
    restore_deleted_rows(table, 3, ["id"])

    assert_rows(
        table.history().drop("commit_time", "batch"),
        [
            (0, "CREATE", 0, 0, 0, 0),
            (1, "MERGE", 10, 0, 0, 10),
            (2, "MERGE", 5, 5, 0, 15),
            (3, "MERGE", 5, 5, 0, 20),
            (4, "DELETE", 0, 0, 1, 19),
            (5, "MERGE", 1, 0, 0, 20),
        ],
    )
    created_date = date(2021, 3, 1)
    updated_date = date(2021, 3, 3)
    assert_rows(
        table.read_versions().filter("id = 1").drop("id"),
        [
            ("ann", created_date, None, 1),
            ("ann", created_date, None, 2),
            ("ANN", created_date, updated_date, 3),
            ("ANN", created_date, updated_date, 5),
        ],
    )


def test_merge_daily_updates_filters_by_id_ranges(spark, tmp_path):
    records = [
        (driver_id, driver_id, None, ("Ann", "Lind"), date(2021, 3, 1))
        for driver_id in range(1, 21)
    ]
    updates_df = from_records(spark, records, SCHEMAS["driver_updates"])
    table = VersionedTable(spark, str(tmp_path))
    merge_daily_updates(
        table, updates_df, date(2021, 3, 1), id_ranges=[(1, 2), (16, 18)]
    )
    assert_rows(table.read().select("driver_id"), [(1,), (2,), (16,), (17,), (18,)])


def test_driver_register_raises_for_nonexistent_version(spark, empty_exports):
    with pytest.raises(VersionUnavailableError):
        driver_register_as_of_version(spark, empty_exports, version=99)


def test_retried_tasks_write_and_count_rows_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    df = spark.range(30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    table = VersionedTable(spark, str(tmp_path))
    assert table.overwrite(df).row_count == table.read().count() == 30_000


def test_converts_partitioned_folder_without_rewriting_files(spark, tmp_path, frame):
    table_dir = str(tmp_path / "plain")
    frame((1, 1, 1), (1, 1, 1), (2, 2, 2)).coalesce(1).write.partitionBy(
        "season"
    ).parquet(table_dir)
    files_before = data_files(table_dir)
    table = VersionedTable.convert_folder(spark, table_dir)
    assert data_files(table_dir) == files_before

    table.delete("season = 2")
    assert VersionedTable.convert_folder(spark, table_dir).head.version == 1
    assert_rows(table.read(), [(1, 1, 1), (1, 1, 1)])


def test_managed_table_conversion_keeps_name_and_is_idempotent(spark, frame, name):
    catalog.save_managed(frame((1, 1, 1), (2, 2, 2)), name)
    with pytest.raises(ValueError, match="not a versioned table"):
        VersionedTable.named(spark, name)
    VersionedTable.convert_table(spark, name)
    table = VersionedTable.convert_table(spark, name)
    assert table.head.version == 0
    table.delete("id = 1")
    assert_rows(spark.table(name), [(2, 2, 2)])

"""Test helpers for writing small exports and comparing Spark results with DuckDB SQL."""

import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitlake.operators import ordering, pairs, skew
from pitlake.session import default_settings
from pitlake.sources.exports import SCHEMAS
from pitlake.tables import segments, versioned


@contextmanager
def plans_for_huge_inputs(spark):
    """Lower every size threshold so that small inputs exercise the large-input code paths."""
    no_broadcasts = default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with pytest.MonkeyPatch.context() as patch, no_broadcasts:
        patch.setattr(ordering, "SLICE_ROWS", 4)
        patch.setattr(ordering, "SAMPLES_PER_SLICE", 2)
        patch.setattr(ordering, "MAX_SLICE_TABLE_BYTES", -1)
        patch.setattr(pairs, "TILE_ROWS", 2)
        patch.setattr(skew, "ROWS_PER_SALT", 5)
        patch.setattr(segments, "SINGLE_FILE_INPUT_BYTES", -1)
        patch.setattr(versioned, "NARROW_TARGET_ABOVE_ROWS", 0)
        yield


@contextmanager
def started_together(request, check):
    """Submit ``check`` for the ``job`` of each selected test in a class; yield futures keyed by job.

    Query planning dominates the runtime on small inputs, so several jobs can run concurrently.
    """
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    jobs = [test.callspec.params["job"] for test in selected_tests]
    pool = ThreadPoolExecutor(6)
    try:
        yield {job: pool.submit(check, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)


def add_file(folder, table, rows):
    """Append dict rows to an exported table as a new Parquet file; missing keys become null."""
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{uuid4().hex}.parquet")


def write_exports(folder, **tables):
    """Write all export tables to a folder, leaving unspecified tables empty."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def connect(exports):
    """Return an in-memory DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(exports, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def fetch(exports, sql):
    return connect(exports).execute(sql).fetchall()


def get_physical_plan(df):
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def measured(spark):
    """Yield a Counter, populated on exit with the block's ``read`` and ``shuffled`` row counts."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        empty_list = spark._jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(empty_list, False, False, no_quantiles, empty_list)
            .iterator()
        )

    stages_desc = iter_stages()
    baseline_stage_id = stages_desc.next().stageId() if stages_desc.hasNext() else -1
    metrics = Counter()
    yield metrics
    stages_desc = iter_stages()
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > baseline_stage_id
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def data_files(folder):
    """Map each Parquet file under a folder to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def rows(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df, expected):
    assert rows(df) == Counter(expected)


def assert_matches_sql(df, sql, exports, clock_column=None):
    """Assert that column names, types and rows match the DuckDB query result.

    ``clock_column`` holds wall-clock timestamps, so it is only required to be non-null.
    """
    connection = connect(exports)
    actual = df.toArrow()
    if clock_column:
        assert actual[clock_column].null_count == 0
        actual = actual.drop_columns(clock_column)
    connection.register("actual", actual)
    connection.execute(f"CREATE TABLE expected AS {sql}")

    def get_schema(table):
        column_info = connection.execute(f"DESCRIBE {table}").fetchall()
        return [
            (name, dtype.removesuffix(" WITH TIME ZONE"))
            for name, dtype, *_ in column_info
        ]

    assert get_schema("actual") == get_schema("expected")
    # The offset keeps exact halves away from the rounding boundary.
    select_list = ", ".join(
        (
            f'round("{name}" + pi() / 1e7, 5)'
            if dtype == "DOUBLE"
            else f'"{name}"::{dtype}'
        )
        for name, dtype in get_schema("expected")
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_query = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
        assert connection.execute(diff_query).fetchall() == [], f"rows only in {left}"

"""Tests for landing and reading raw files. All files are synthetic, some deliberately corrupt."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from pitlake.operators.frames import from_records
from pitlake.session import default_settings
from pitlake.sources import feeds, raw_zone
from pitlake.sources.exports import SCHEMAS
from pitlake.sources.raw_zone import CorruptRawFileError, RawZone, reporting_damage
from tests.support import assert_rows, rows

MARCH, APRIL = date(2021, 3, 21), date(2021, 4, 4)
TEXTS = [
    "a\r\nb",
    "\r",
    "a\n",
    '"',
    ' "a" ',
    "\\",
    '\\"',
    "\\N",
    "#x",
    "a,b",
    "\0",
    "null",
    "😀é",
]
VALUES = {
    "bigint": [2**63 - 1, -1, None],
    "int": [-(2**31), 0, None],
    "double": [0.1, 1e-320, float("inf"), None],
    "float": [201.125, float("-inf"), None],
    "date": [date(1582, 10, 10), date(2021, 2, 28), None],
    "string": [*TEXTS, "x" * 50_000, None],
    "struct<forename:string,surname:string>": [{"forename": " Ann"}, {}, None],
}


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, str(tmp_path))


def deliver(raw, file_name, text):
    path = Path(raw.root, str(MARCH), file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def build_export_df(spark, feed, file_dates):
    def build_record(record_id):
        dtypes = list(feed.fields.values())[1:]
        return record_id, *(
            VALUES[dtype][record_id % len(VALUES[dtype])] for dtype in dtypes
        )

    records = [
        (*build_record(i), file_date) for file_date in file_dates for i in range(15)
    ]
    return from_records(spark, records * 2, SCHEMAS[f"raw_{feed.name}"])


@pytest.mark.parametrize("feed", feeds.FEEDS.values(), ids=feeds.FEEDS)
def test_land_and_read_round_trip_preserves_values(spark, raw, feed):
    export_df = build_export_df(spark, feed, [MARCH])
    assert raw.land(feed, export_df) == [MARCH]
    assert rows(raw.read(feed, MARCH)) == rows(export_df)


def test_incremental_landing_writes_only_new_batch(spark, raw):
    raw.land(feeds.DRIVERS, build_export_df(spark, feeds.DRIVERS, [MARCH]))
    initial_paths = sorted(Path(raw.root, str(MARCH)).rglob("*"))
    assert raw.land(
        feeds.DRIVERS, build_export_df(spark, feeds.DRIVERS, [APRIL, MARCH])
    ) == [MARCH, APRIL]
    assert sorted(Path(raw.root, str(MARCH)).rglob("*")) == initial_paths
    assert sorted(path.name for path in Path(raw.root).iterdir()) == [
        str(MARCH),
        str(APRIL),
    ]


def test_json_document_size_is_bounded_with_duplicate_rows(spark, raw, monkeypatch):
    monkeypatch.setattr(raw_zone, "OBJECTS_PER_DOCUMENT", 5)
    stop = (1, 1, "1", 1, "12:00:00", "20.0", 20_000, MARCH)
    raw.land(
        feeds.PIT_STOPS, from_records(spark, [stop] * 60, SCHEMAS["raw_pit_stops"])
    )
    files = Path(raw.path(feeds.PIT_STOPS, MARCH)).glob("part-*")
    record_counts = [path.read_text().count("raceId") for path in files]
    assert (sum(record_counts), max(record_counts)) == (60, 5)


def test_csv_read_handles_mixed_line_endings_and_invalid_numbers(raw):
    deliver(
        raw, "lap_times/a.csv", '1,2,1,\\N,"1:30.000",90000\r\n\r\n1,2,2,3,,"91000"\r\n'
    )
    deliver(raw, "lap_times/b.csv", "1,2,3,3,\\N,\\N\n\n1,2,4,3,1:32.000,92000")
    assert_rows(
        raw.read(feeds.LAP_TIMES, MARCH).drop("race_id", "driver_id", "file_date"),
        [
            (1, None, "1:30.000", 90_000),
            (2, 3, None, 91_000),
            (3, 3, "\\N", None),
            (4, 3, "1:32.000", 92_000),
        ],
    )


def test_explicit_schema_nulls_mismatched_values_that_inference_keeps(raw):
    deliver(
        raw, "results.json", '{"resultId": 1, "points": 12.5, "grid": 4, "laps": 50}\n'
    )
    explicit_df = raw.read(feeds.RESULTS, MARCH)
    assert_rows(explicit_df.select("result_id", "points", "grid"), [(1, None, 4)])
    inferred_df = raw.read_inferred(feeds.RESULTS, MARCH)
    assert inferred_df.first().asDict() == {
        "grid": 4,
        "laps": 50,
        "points": 12.5,
        "resultId": 1,
    }


def test_empty_delivery_returns_no_rows_and_missing_delivery_raises(raw):
    raw.land_empty(feeds.QUALIFYING, MARCH)
    assert raw.read(feeds.QUALIFYING, MARCH).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        raw.read(feeds.QUALIFYING, APRIL)


@pytest.mark.parametrize(
    ("feed", "text"),
    [
        (
            feeds.PIT_STOPS,
            '[{"raceId": 1, "lap": 3},\n{"raceId": 1, "lap": 9},\n{"raceId": 1, "la',
        ),
        (feeds.PIT_STOPS, '[{"raceId": 1, "lap": "x"},\n{"raceId": 1, "lap": 9}'),
        (feeds.RESULTS, '{"resultId": 1}\n{"resultId": 2, "raceId": 5, "time": "1:3'),
        (feeds.DRIVERS, '{"driverId": 1, "name": {"forename": "An'),
        (feeds.LAP_TIMES, "1,2,1,1,1:30.000,90000\n1,2,2"),
        (feeds.LAP_TIMES, "1,2,1,1,1:30.000,90000,7"),
        (
            feeds.RACES,
            'raceId,year,round,circuitId,name,date,time,url\n1,2020,1,1,"Elm',
        ),
    ],
    ids=["document", "open array", "line", "nested", "short", "long", "quoted"],
)
def test_corrupt_record_raises_error_with_file_name(raw, feed, text):
    deliver(raw, feed.file_name, text)
    with pytest.raises(CorruptRawFileError, match=feed.file_name), reporting_damage():
        raw.read(feed, MARCH).select(next(iter(feed.columns))).collect()


def test_large_lap_file_is_split_across_partitions(spark, raw):
    deliver(
        raw,
        "lap_times/all.csv",
        "".join(f"1,2,{n},1,1:30.000,90000\n" for n in range(9_000)),
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        partition_ids = (
            raw.read(feeds.LAP_TIMES, MARCH)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert len(partition_ids) == 9_000 and len(set(partition_ids)) > 3

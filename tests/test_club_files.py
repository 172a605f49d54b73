"""Edge cases for strict parsing. All inputs are synthetic, and most are deliberately malformed."""

from datetime import date

import pytest

from pitlake.lake import Lake
from pitlake.operators.frames import from_records
from pitlake.plans.club_loads import load_deliveries
from pitlake.plans.clubs import load_club_feed
from pitlake.sources.exports import SCHEMAS
from tests.support import assert_rows


@pytest.fixture
def files(spark):
    def build_landed_files(feed, bodies):
        records = [
            (n, "elm", feed, feed, body, date(2021, 3, 21))
            for n, body in enumerate(bodies)
        ]
        return from_records(spark, records, SCHEMAS["landed_files"])

    return build_landed_files


@pytest.fixture
def load(files, tmp_path):
    return lambda feed, *bodies: load_club_feed(
        files(feed, bodies), feed, str(tmp_path / feed)
    )


def test_csv_lines_are_accepted_or_quarantined_with_raw_text(load):
    rejected_lines = {
        "raceId,driverId,lap,position,time,milliseconds": "no_id",
        "9223372036854775808,1,1,1,a,1": "no_id",
        "3,1,1,1,a": "malformed",
        "3,1,1,1,a,1,": "malformed",
        '3,1,1,1,"a,1': "malformed",
        '3,1,1,1,a"b,1': "malformed",
        '3,1,1,1,"a" ,1': "malformed",
        " ": "malformed",
    }
    valid_lines = ['1,"007",+1,2147483648,"a,""b""",-0', '2,,"", 1, x ,1.0']
    result = load("lap_times", None, "\r\n".join([*valid_lines, "", *rejected_lines]))
    assert_rows(
        result.accepted.drop("provider", "file_date"),
        [(1, 1, 7, None, None, 'a,"b"', 0), (1, 2, None, None, None, " x ", None)],
    )
    assert_rows(
        result.quarantined.select("file_id", "text", "problem"),
        [(1, *line) for line in rejected_lines.items()],
    )


def test_parses_very_long_quoted_field(load):
    quoted = 'a""' * 40_000
    result = load("lap_times", f'1,1,1,1,"{quoted}",1')
    assert_rows(result.accepted.select("time"), [('a"' * 40_000,)])


def test_accepts_only_lines_with_exactly_one_json_object(load):
    malformed = [
        '{"resultId": 1} x',
        '{"resultId": 1}{"resultId": 2}',
        '{"resultId": 1},{"resultId": 2}',
        '{"resultId": 1}]',
        '[{"resultId": 1}]',
        '{"resultId": 1,}',
        "{'resultId': 1}",
        '{"resultId": 01}',
        '{"resultId": 1, "points": NaN}',
        '{"resultId": 1, "time": "cut',
    ]
    without_id = ['{"resultId": "1"}', '{"resultId": 1.0}', '{"resultid": 1}', "{}"]
    result = load("results", "\n".join([' {"resultId": 7}\t', *malformed, *without_id]))
    assert_rows(result.accepted.select("result_id"), [(7,)])
    assert_rows(
        result.quarantined.select("text", "problem"),
        [
            *((line, "malformed") for line in malformed),
            *((line, "no_id") for line in without_id),
        ],
    )


def test_json_type_mismatch_affects_only_that_column(load):
    cases = {
        '"points": 1, "points": 2, "time": "a", "time": null': (2, None, None),
        '"points": 1, "points": "x", "time": 5, "fastestLapSpeed": 2e2': (
            None,
            "5",
            200,
        ),
        '"points": 2147483648, "time": true, "fastestLapSpeed": "NaN"': (
            None,
            "true",
            None,
        ),
        '"points": 1e2, "time": [1,{"a":2}], "fastestLapSpeed": 7': (
            None,
            '[1,{"a":2}]',
            7,
        ),
        '"points": {"a": 1, "a": 2}, "time": "\\u00e9\\n"': (None, "é\n", None),
        f'"points": {"9" * 50}, "time": 1.50, "fastestLapSpeed": 0.5': (
            None,
            "1.50",
            0.5,
        ),
        '"points": -0, "Time": "a", "note": {"points": 3}': (0, None, None),
    }
    lines = [
        f'{{{fields}, "resultId": {result_id}}}'
        for result_id, fields in enumerate(cases)
    ]
    accepted_df = load("results", "\n".join(lines)).accepted
    assert_rows(
        accepted_df.select("result_id", "points", "time", "fastest_lap_speed"),
        [(result_id, *values) for result_id, values in enumerate(cases.values())],
    )


def test_string_columns_preserve_number_format_in_json_lines_and_arrays(load):
    values = [
        "23.400",
        "12345678.9",
        "1e400",
        "-0",
        "0.12345678901234567890123",
        '[1.50,"2.50"]',
    ]
    objects = [
        f'{{"resultId": 1, "raceId": 1, "note": "a\\" 1.0", "time": {v}}}'
        for v in values
    ]
    lines = load("results", "\n".join(objects))
    array = load("pit_stops", f"[{','.join(objects)}]")
    for result in (lines, array):
        assert_rows(result.accepted.select("time"), [(value,) for value in values])


def test_non_object_name_and_invalid_dob_parse_as_null(load):
    cases = {
        '"name": {"forename": 1, "x": []}, "dob": "2000-02-29"': (
            "1",
            date(2000, 2, 29),
        ),
        '"name": "Ann Lind", "dob": "2001-02-29"': (None, None),
        '"name": [{"forename": "Ann"}], "dob": "2000-01-02"': (None, date(2000, 1, 2)),
        '"name": {"forename": "Ann"}, "name": 5, "dob": 2000': (None, None),
        '"name": "{\\"forename\\": \\"Ann\\"}", "dob": "2000-01-02 "': (None, None),
    }
    lines = [
        f'{{{fields}, "driverId": {driver_id}}}'
        for driver_id, fields in enumerate(cases)
    ]
    assert_rows(
        load("drivers", "\n".join(lines)).accepted.select(
            "driver_id", "name.forename", "dob"
        ),
        [(driver_id, *values) for driver_id, values in enumerate(cases.values())],
    )


def test_malformed_json_rejects_document_but_missing_id_rejects_only_record(load):
    stop = '{\n "raceId": 1,\n "stop": 2\n}'
    malformed = [
        f"[{stop},\n{stop}",
        f"[{stop}, null]",
        f"[[{stop}]]",
        f"{stop}\n{stop}",
        " ",
    ]
    result = load("pit_stops", stop, f'[{stop}, {{"lap": 3}}]', "[]", "", *malformed)
    assert_rows(result.accepted.select("file_id", "stop"), [(0, "2"), (1, "2")])
    assert_rows(
        result.quarantined.select("text", "problem"),
        [('{"lap":3}', "no_id"), *((body, "malformed") for body in malformed)],
    )


def test_resent_quarantined_delivery_loads_without_overwriting_corrections(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    day1 = date(2021, 3, 21)
    day2 = date(2021, 3, 28)

    def load_batch(file_date, **bodies):
        records = [
            (0, club, "lap_times", "", body, file_date) for club, body in bodies.items()
        ]
        load_deliveries(
            lake, from_records(spark, records, SCHEMAS["landed_files"]), file_date
        )

    load_batch(
        day1,
        ash="1,1,1,1,,90\n1,,2,1,,91",
        elm="1,1,1,1,,90\n1,1,1,1,,91",
        fir="1,1",
        oak="",
    )
    load_batch(day2, elm="1,1,1,1,,95")
    load_batch(day1, ash="1,1,1,1,,77", elm="1,1,1,1,,90\n1,1,2,1,,91", oak="")

    assert_rows(
        lake.table("club_deliveries").read().drop("feed"),
        [
            ("ash", day1, "loaded", 1, 0, 1),
            ("elm", day1, "loaded", 1, 1, 2),
            ("elm", day2, "loaded", 1, 0, 1),
            ("fir", day1, "damaged", 0, 0, 0),
            ("oak", day1, "empty", 0, 0, 0),
        ],
    )
    laps_df = (
        lake.table("club_lap_times").read().select("provider", "lap", "milliseconds")
    )
    assert_rows(laps_df, [("ash", 1, 90), ("elm", 1, 95), ("elm", 2, 91)])
    assert_rows(
        lake.table("club_quarantine").read().select("provider", "reason"),
        [
            ("ash", "null_key"),
            ("elm", "conflict"),
            ("fir", "damaged"),
            ("oak", "empty"),
        ],
    )

"""End-to-end CLI tests for two weekly data lake loads. All names in the test data are fictional."""

import json
import os
import shutil
from datetime import date
from pathlib import Path

import pytest

from pitlake.cli import main, discover_reports
from pitlake.quality.loads import results_per_race
from pitlake.scratch import shared_folder
from tests.support import rows

FIRST = date(2021, 3, 21)
SECOND = date(2021, 3, 28)
ANN, BO = "Ann Lind", "Bo Voss"


def result(result_id, race_id, driver_id, position, points):
    ids = {
        "resultId": result_id,
        "raceId": race_id,
        "driverId": driver_id,
        "constructorId": driver_id,
    }
    return json.dumps({**ids, "position": position, "points": points})


SNAPSHOTS = {
    "circuits.csv": [
        "circuitId,circuitRef,name,location,lat,lng,alt,url",
        "1,elm,Elm,Ash,1,2,3,",
    ],
    "races.csv": [
        "raceId,year,round,circuitId,name,date,time,url",
        "1,2020,1,1,Elm Cup,2020-05-01,14:00:00,",
        "2,2021,1,1,Elm Cup,2021-03-14,\\N,",
    ],
    "constructors.json": [
        '{"constructorId": 1, "name": "Red"}',
        '{"constructorId": 2, "name": "Blue"}',
    ],
    "drivers.json": [
        '{"driverId": 1, "name": {"forename": "Ann", "surname": "Lind"}}',
        '{"driverId": 2, "name": {"forename": "Bo", "surname": "Voss"}}',
    ],
    "pit_stops.json": ["[", '{"raceId": 2, "driverId": 1, "stop": 1, "lap": 9}', "]"],
    "lap_times/part_1.csv": ["2,1,1,1,1:30.000,90000"],
    "qualifying/part_1.json": [
        "[",
        '{"qualifyId": 1, "raceId": 2, "driverId": 1}',
        "]",
    ],
}
RESULTS = {
    FIRST: [result(1, 1, 1, 1, 25), result(2, 2, 1, 1, 25), result(3, 2, 2, 2, 18)],
    # A penalty swaps the two finishing positions in the second race.
    SECOND: [result(2, 2, 1, 2, 18), result(3, 2, 2, 1, 25)],
}


def deliver(root, file_date, files):
    for relative_path, lines in files.items():
        path = Path(root, "raw", str(file_date), relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))


def run(*args):
    main([str(arg) for arg in args])


def test_report_writes_output_and_cleans_up_scratch_data(
    spark, small_exports, tmp_path
):
    paths_before = set(Path(shared_folder(spark)).iterdir())
    run("report", "dominant_drivers", small_exports, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).filter("rank = 1").count() >= 1
    assert set(Path(shared_folder(spark)).iterdir()) == paths_before


def test_every_report_is_listed_with_a_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(discover_reports()) > 100
    assert all(line.endswith(".") for line in lines)


def test_every_report_is_in_the_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_reports() if f"`{name}`" not in readme] == []

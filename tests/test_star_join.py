"""Shuffle volume tests for the star join. All races, drivers and teams are fictional."""

from datetime import date
from random import Random

import pytest
from pitlake.plans.star import StarSchema
from pitlake.quality import loads
from pitlake.session import default_settings
from pitlake.sources.exports import Exports
from tests.support import (
    add_file,
    assert_rows,
    measured,
    get_physical_plan,
    rows,
    write_exports,
)

RACES, DRIVERS, TEAMS = 100, 30, 16
NUM_RESULTS = RACES * DRIVERS
FILE_DATE = date(2021, 3, 28)
# Every driver changes team in mid-season.
ENTRIES = [
    (race, driver, driver // 2 + race // 50)
    for race in range(RACES)
    for driver in range(DRIVERS)
]
EXPECTED_JOINED_ROWS = [
    (race, f"Driver {driver}", f"Team {team}") for race, driver, team in ENTRIES
]


def result(result_id, race_id, driver_id, constructor_id):
    ids = {
        "result_id": result_id,
        "race_id": race_id,
        "driver_id": driver_id,
        "constructor_id": constructor_id,
    }
    return ids | {"file_date": FILE_DATE}


def snapshot(num_rows, make_row):
    """Build dimension rows, padded with random text so the file exceeds the broadcast threshold."""
    padding = {"url": Random(0).randbytes(50_000).hex(), "file_date": FILE_DATE}
    return [
        make_row(0) | padding,
        *(make_row(i) | {"file_date": FILE_DATE} for i in range(1, num_rows)),
    ]


@pytest.fixture
def exports(spark, tmp_path):
    """Yield a single batch of exports, with only the circuits dimension eligible for broadcast."""
    exports_dir = write_exports(
        tmp_path,
        raw_results=[
            result(result_id, *entry) for result_id, entry in enumerate(ENTRIES)
        ],
        raw_circuits=[{"circuit_id": 1, "file_date": FILE_DATE}],
        raw_races=snapshot(
            RACES, lambda n: {"race_id": n, "year": 2021, "circuit_id": 1}
        ),
        raw_constructors=snapshot(
            TEAMS, lambda n: {"constructor_id": n, "name": f"Team {n}"}
        ),
        raw_drivers=snapshot(
            DRIVERS,
            lambda n: {
                "driver_id": n,
                "name": {"forename": "Driver", "surname": str(n)},
            },
        ),
    )
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "4k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, broadcast_conf):
        yield Exports(spark, exports_dir)


def join_drivers_and_teams(star):
    return star.results_with("drivers", "constructors").select(
        "race_id", "driver_name", "team"
    )


def test_driver_and_team_joins_shuffle_results_once(spark, exports):
    read_cleaned = StarSchema.of_exports(exports).rows
    star = StarSchema(
        lambda name: (
            exports.table("raw_results") if name == "results" else read_cleaned(name)
        )
    )
    with measured(spark) as metrics:
        assert_rows(join_drivers_and_teams(star), EXPECTED_JOINED_ROWS)
    assert metrics["shuffled"] < 1.2 * NUM_RESULTS


def test_deduplication_shares_shuffle_with_first_join(spark, exports):
    # Deduplication keeps the lowest result_id even if its team is unknown or null,
    # in which case the join drops the entry.
    duplicates = [
        result(-1, 0, 0, 999),
        result(-2, 0, 1, None),
        result(NUM_RESULTS, 0, 2, 7),
    ]
    add_file(exports.folder, "raw_results", duplicates * 2)
    star = StarSchema.of_exports(exports)
    for star_variant in (star, star.on(FILE_DATE)):
        with measured(spark) as metrics:
            assert_rows(join_drivers_and_teams(star_variant), EXPECTED_JOINED_ROWS[2:])
        assert metrics["shuffled"] < 1.2 * NUM_RESULTS


def test_heavily_duplicated_rows_are_dropped_before_shuffle(spark, exports):
    add_file(exports.folder, "raw_results", [result(0, *ENTRIES[0])] * 5 * NUM_RESULTS)
    with measured(spark) as metrics:
        assert_rows(
            join_drivers_and_teams(StarSchema.of_exports(exports)), EXPECTED_JOINED_ROWS
        )
    assert metrics["shuffled"] < 2.3 * NUM_RESULTS


def test_race_and_circuit_text_columns_are_not_shuffled_with_results(exports):
    joined_df = StarSchema.of_exports(exports).results_with(
        "races", "circuits", "drivers"
    )
    exchanges = [
        node
        for node in get_physical_plan(joined_df).split("\n\n")
        if ") Exchange\n" in node
    ]
    result_exchanges = "".join(node for node in exchanges if "grid#" in node)
    assert (
        result_exchanges
        and "race_name" not in result_exchanges
        and "circuit_location" not in result_exchanges
    )


def test_null_race_ids_do_not_trigger_salting(exports):
    add_file(
        exports.folder,
        "raw_results",
        [result(-n, None, n, 0) for n in range(1, NUM_RESULTS)],
    )
    joined_df = StarSchema.of_exports(exports).results_with("races")
    assert "_salt" not in get_physical_plan(joined_df.select("race_year")).replace(
        exports.folder, ""
    )
    assert joined_df.count() == NUM_RESULTS


def test_batch_counts_shuffle_results_at_most_three_times(spark, exports):
    with measured(spark) as metrics:
        counts_df = loads.race_results_batch_counts(spark, exports.folder)
        assert_rows(
            counts_df, [(FILE_DATE, 2021, race, DRIVERS) for race in range(RACES)]
        )
    assert metrics["shuffled"] < 3.4 * NUM_RESULTS


def test_affected_seasons_shuffles_results_at_most_three_times(spark, exports):
    with measured(spark) as metrics:
        assert_rows(
            loads.affected_seasons(spark, exports.folder),
            [(FILE_DATE, 2021, NUM_RESULTS, NUM_RESULTS)],
        )
    assert metrics["shuffled"] < 3.4 * NUM_RESULTS


def test_batch_counts_shuffle_results_once(spark, exports):
    # Deduplication keeps the lowest result_id even if its team is unknown or null,
    # in which case the join drops the entry.
    unmatched_keys = [
        (0, 0, 999),
        (0, 1, None),
        (1, 999, 0),
        (1, None, 0),
        (999, 0, 0),
        (None, 0, 0),
    ]
    add_file(
        exports.folder,
        "raw_results",
        [result(-n, *ids) for n, ids in enumerate(unmatched_keys, 1)],
    )
    unaffected_counts = [(FILE_DATE, 2021, race, DRIVERS) for race in range(1, RACES)]
    with measured(spark) as metrics:
        counts_df = loads.race_results_batch_counts(spark, exports.folder)
        assert_rows(counts_df, [(FILE_DATE, 2021, 0, DRIVERS - 2), *unaffected_counts])
    assert metrics["shuffled"] < 1.2 * NUM_RESULTS


def test_skewed_race_is_salted(exports, monkeypatch):
    monkeypatch.setattr("pitlake.plans.star.MAX_RACE_RESULTS", NUM_RESULTS)
    add_file(
        exports.folder,
        "raw_results",
        [result(-n, 0, -n, 0) for n in range(1, NUM_RESULTS)],
    )
    joined_df = StarSchema.of_exports(exports).results_by_race()
    assert "_salt#" in get_physical_plan(joined_df)
    assert joined_df.count() == NUM_RESULTS


def test_affected_seasons_shuffles_results_once(spark, exports):
    with measured(spark) as metrics:
        assert_rows(
            loads.affected_seasons(spark, exports.folder),
            [(FILE_DATE, 2021, NUM_RESULTS, NUM_RESULTS)],
        )
    assert metrics["shuffled"] < 1.2 * NUM_RESULTS


def test_deduplication_shares_shuffle_with_driver_only_join(spark, exports):
    add_file(exports.folder, "raw_results", [result(NUM_RESULTS, 0, 2, 7)] * 2)
    with measured(spark) as metrics:
        joined_df = StarSchema.of_exports(exports).results_with("drivers")
        assert_rows(joined_df.select("race_id", "driver_id", "constructor_id"), ENTRIES)
    assert metrics["shuffled"] < 1.2 * NUM_RESULTS

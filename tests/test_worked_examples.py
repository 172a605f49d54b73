"""Tests on a small race and a small season, with hand-computed expected values."""

from datetime import date

import pytest

from pitlake.analytics import careers, laps, pit_stops, seasons, strategy
from pitlake.models.championships import infer_championships
from pitlake.operators.frames import from_records
from pitlake.plans.presentation import repair_race_results
from pitlake.quality import lap_checks, profiles
from pitlake.quality.races import (
    get_first_delivery_dates,
    find_inconsistent_classifications,
)
from tests.support import assert_rows, write_exports

MARCH, APRIL = date(2021, 3, 21), date(2021, 4, 4)

# Driver 2 follows driver 1, pits a lap earlier, and comes out ahead.
LAP_SECONDS = {1: [90, 91, 92, 103, 100, 90], 2: [91, 91, 102, 98, 88, 89]}
POSITIONS = {1: [1, 1, 1, 1, 2, 2], 2: [2, 2, 2, 2, 1, 1]}


@pytest.fixture(scope="module")
def race(spark):
    records = [
        (1, driver, lap, position, 1000 * seconds)
        for driver in LAP_SECONDS
        for lap, (position, seconds) in enumerate(
            zip(POSITIONS[driver], LAP_SECONDS[driver]), start=1
        )
    ]
    schema = "race_id int, driver_id int, lap int, position int, milliseconds int"
    return from_records(spark, records, schema)


@pytest.fixture(scope="module")
def stops(spark):
    schema = "race_id int, driver_id int, stop string, lap int"
    return from_records(spark, [(1, 1, "1", 4), (1, 2, "1", 3)], schema)


@pytest.fixture(scope="module")
def season(spark):
    """Return results where races 1 and 2 form one championship and driver 4 is a guest from race 3."""
    records = [
        (2021, 1, 1, 1, 7, 1, 10),
        (2021, 1, 1, 2, 7, 2, 5),
        (2021, 1, 1, 3, 8, None, None),
        (2021, 1, 3, 4, 9, 2, 15),
        (2021, 2, 2, 1, 8, 2, 5),
        (2021, 2, 2, 2, 7, 1, 10),
        (2021, 2, 2, 4, 9, 2, 0),
    ]
    columns = "race_year round race_id driver_id constructor_id position points".split()
    return from_records(
        spark, records, ", ".join(f"{column} int" for column in columns)
    )


def test_race_trace_uses_cumulative_time_and_ends_at_missing_lap(race):
    trace_df = laps.compute_race_trace(race.filter("driver_id = 1 OR lap != 5")).filter(
        "driver_id = 2"
    )
    assert_rows(
        trace_df.select("lap", "gap_ms"), [(1, 1000), (2, 1000), (3, 11_000), (4, 6000)]
    )


def test_pit_stop_ends_stint_and_is_excluded_from_degradation(race, stops):
    assert_rows(
        pit_stops.aggregate_stints(race, stops)
        .filter("driver_id = 1")
        .drop("race_id", "driver_id"),
        [(1, 1, 4, 4, 94_000, 1000), (2, 5, 6, 2, 95_000, None)],
    )


def test_stop_cost_is_in_and_out_laps_minus_two_baseline_laps(race, stops):
    costs_df = pit_stops.compute_stop_costs(race, stops).select(
        "driver_id", "time_lost_ms", "places_lost"
    )
    assert_rows(costs_df, [(1, 20_000, 1), (2, 18_000, 0)])


def test_undercut_requires_trailing_driver_to_pit_first(race, stops):
    assert_rows(strategy.find_undercut_attempts(race, stops), [(1, 2, 3, 1, 4, True)])


def test_running_standings_keep_driver_who_misses_a_round(season):
    absent_driver_df = seasons.compute_running_standings(season).filter("driver_id = 3")
    assert_rows(
        absent_driver_df.select("round", "rank", "points_behind"),
        [(1, 4, 15), (2, 4, 15)],
    )


def test_career_stats_count_team_changes_and_scoring_streaks(season):
    stats_df = careers.compute_career_stats(season)
    assert_rows(
        stats_df.select("driver_id", "team_changes", "longest_scoring_run"),
        [(1, 1, 2), (2, 0, 2), (3, 0, 0), (4, 0, 1)],
    )


def test_guest_driver_does_not_merge_championships(season):
    races_df = infer_championships(season).select("race_id", "championship_id")
    assert_rows(races_df, [(1, 1), (2, 1), (3, 3)])


def test_flags_duplicate_and_missing_positions_but_not_retirements(season):
    assert_rows(
        find_inconsistent_classifications(season), [(2, 3, 1, 1, 0), (3, 1, 0, 0, 1)]
    )


def test_detects_fastest_lap_mismatches_in_both_directions(spark, race):
    schema = "race_id int, driver_id int, fastest_lap_time string"
    official_df = from_records(spark, [(1, 1, "1:29.500"), (1, 2, "1:29.000")], schema)
    assert_rows(
        lap_checks.find_fastest_lap_mismatches(race, official_df).drop("race_id"),
        [
            (1, 1, 90_000, 89_500, "official_lap_missing"),
            (2, 5, 88_000, 89_000, "quicker_lap_timed"),
        ],
    )


def test_strategy_outcomes_count_finishers_in_races_with_pit_stop_data(spark, stops):
    records = [(1, 1, 1, 2), (1, 2, 5, 1), (1, 3, 2, 4), (1, 4, 3, None), (2, 1, 1, 1)]
    results_df = from_records(
        spark, records, "race_id int, driver_id int, grid int, position int"
    )
    calendar_df = spark.range(1, 3).selectExpr(
        "id AS race_id", "2021 AS race_year", "id AS round", "9 AS circuit_id"
    )
    assert_rows(
        strategy.aggregate_strategy_outcomes(results_df, stops, calendar_df),
        [(9, 1, 2, 2, 1.5, 3.5), (9, 0, 1, 0, -2, None)],
    )


def test_team_changes_track_primary_team_and_ignore_guest_drives(spark):
    records = [(2018, 7, 4), (2018, 7, 2), (2018, 9, 0), (2019, 7, 10)]
    records += [(2021, 8, 1), (2021, 8, None)]
    results_df = from_records(
        spark, records, "race_year int, constructor_id int, points int"
    )
    changes_df = careers.find_team_changes(results_df.selectExpr("*", "1 AS driver_id"))
    assert_rows(changes_df, [(1, 2021, 2019, 7, 8, 10, 0.5)])


def test_retirement_rates_exclude_withdrawals_and_report_most_common_cause(spark):
    records = [("1", 1), ("R", 5), ("R", 5), ("R", 3), ("W", 3), ("W", 3)]
    results_df = from_records(spark, records, "position_text string, status_id int")
    rates_df = seasons.compute_retirement_rates(
        results_df.selectExpr("*", "2021 race_year", "7 constructor_id")
    )
    assert_rows(rates_df, [(2021, 7, 4, 3, 0.75, 5)])


@pytest.fixture(scope="module")
def batches(spark):
    march_rows = [(1, "a"), (1, "a"), (2, "\\N"), (None, " ")]
    april_rows = [(1, "a"), (2, None), (3, "")]
    records = [(*row, MARCH) for row in march_rows] + [
        (*row, APRIL) for row in april_rows
    ]
    return from_records(spark, records, "race_id int, time string, file_date date")


def test_counts_nulls_null_markers_and_blanks_separately(batches):
    counts_df = (
        profiles.count_missing_values(batches)
        .filter("column_name = 'time'")
        .drop("column_name")
    )
    assert_rows(counts_df, [(MARCH, 4, 0, 1, 1), (APRIL, 3, 1, 0, 1)])


def test_counts_duplicate_null_key_new_updated_and_unchanged_rows(batches):
    counts_df = profiles.count_rows_by_change_type(batches, ["race_id"])
    assert_rows(counts_df, [(MARCH, 1, 1, 2, 0, 0), (APRIL, 0, 0, 1, 1, 1)])


def test_first_delivery_date_is_null_for_race_missing_from_all_batches(spark, batches):
    coverage_df = get_first_delivery_dates(
        spark.range(2, 5).toDF("race_id"), {"results": batches}
    )
    assert_rows(coverage_df, [(2, MARCH), (3, APRIL), (4, None)])


@pytest.fixture(scope="module")
def late_driver(spark, tmp_path_factory):
    """Write exports for a fictional race. A later snapshot adds its winner and renames a team."""

    def build_snapshots(march_rows, april_rows):
        dated_batches = [(MARCH, march_rows), (APRIL, april_rows)]
        return [
            {**row, "file_date": file_date}
            for file_date, batch_rows in dated_batches
            for row in batch_rows
        ]

    drivers = [
        {"driver_id": n, "name": {"forename": "Ann", "surname": "ABC"[n]}}
        for n in range(3)
    ]
    teams = [
        {"constructor_id": n, "name": name} for n, name in enumerate(["Red", "Blue"])
    ]
    race = {"race_id": 1, "year": 2021, "round": 1, "circuit_id": 1}
    circuit = {"circuit_id": 1}
    results = [
        {
            "result_id": n,
            "race_id": 1,
            "driver_id": n,
            "constructor_id": n % 2,
            "points": 5 + n,
        }
        for n in range(3)
    ]
    return write_exports(
        tmp_path_factory.mktemp("late_driver"),
        raw_circuits=build_snapshots([circuit], [circuit]),
        raw_races=build_snapshots([race], [race]),
        raw_drivers=build_snapshots(drivers[:2], drivers),
        raw_constructors=build_snapshots(
            teams, [teams[0], {**teams[1], "name": "Navy"}]
        ),
        raw_results=build_snapshots(results, []),
    )


def test_repair_inserts_late_arriving_driver_and_updates_team_name(spark, late_driver):
    repairs_df = repair_race_results(spark, late_driver)
    assert_rows(repairs_df, [(1, 1, "update", "team"), (1, 2, "insert", None)])

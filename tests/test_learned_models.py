"""Tests for holdout-season forecasts, clustering, and injected anomalies. Drivers are fictional."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlake.models import (
    anomalies,
    effects,
    elo,
    forecasts,
    identity,
    network,
    race_types,
)
from pitlake.operators.frames import from_records
from pitlake.sources import sql
from tests.support import assert_rows, fetch

STARTS = f"""
    WITH {sql.SEASON_RESULTS}
    SELECT race_year = max(race_year) OVER (), race_id, driver_id,
           coalesce(position BETWEEN 1 AND 3, false)
    FROM season_results WHERE grid >= 1"""
PACES = f"""
    WITH {sql.TIMED_LAPS}, {sql.QUALIFYING}, {sql.CALENDAR}
    SELECT race_year = max(race_year) OVER (), race_id, driver_id, median(milliseconds)::DOUBLE
    FROM timed_laps JOIN qualifying USING (race_id, driver_id) JOIN calendar USING (race_id)
    WHERE {sql.lap_time_ms("q1")} IS NOT NULL
    GROUP BY race_year, race_id, driver_id HAVING count(*) >= 5"""
RACE_FEATURES = f"""
    WITH {sql.TIMED_LAPS}, {sql.STOPS}
    SELECT race_id, median(milliseconds)::DOUBLE,
           (SELECT count(*) FROM stops WHERE race_id = l.race_id) / count(DISTINCT driver_id)
    FROM timed_laps l GROUP BY race_id"""


def forecast_and_baseline_errors(forecast_df, examples):
    """Return latest-season errors for the forecast and for a training-mean baseline."""
    scored = forecast_df.collect()
    assert sorted(row[:3] for row in scored) == sorted(
        row[1:] for row in examples if row[0]
    )
    labels, predictions = np.array([row[2:] for row in scored], dtype=float).T
    assert np.isfinite(predictions).all()
    return (
        predictions - labels,
        np.mean([row[3] for row in examples if not row[0]]) - labels,
    )


def test_podium_forecast_outperforms_base_rate(spark, medium_exports):
    forecast_df = forecasts.predict_podium(spark, medium_exports)
    errors, baseline_errors = forecast_and_baseline_errors(
        forecast_df, fetch(medium_exports, STARTS)
    )
    assert np.mean(errors**2) <= 0.9 * np.mean(baseline_errors**2)


def test_race_pace_forecast_outperforms_mean_baseline(spark, medium_exports):
    forecast_df = forecasts.predict_race_pace(spark, medium_exports)
    errors, baseline_errors = forecast_and_baseline_errors(
        forecast_df, fetch(medium_exports, PACES)
    )
    assert np.mean(abs(errors)) <= 0.25 * np.mean(abs(baseline_errors))


def test_race_pace_forecast_handles_unseen_circuit_and_zero_qualifying_time(spark):
    examples_df = from_records(
        spark,
        [
            (1, 1, 2020, 1, 80_000, 88_000),
            (2, 1, 2021, 2, 100_000, 1),
            (2, 2, 2021, 2, 0, 1),
        ],
        "race_id int, driver_id int, race_year int, circuit_id int, q1_ms int, median_ms double",
    )
    forecast_df = forecasts.race_pace_forecast(examples_df).select(
        "driver_id", F.round("predicted_ms")
    )
    assert_rows(forecast_df, [(1, 110_000), (2, 88_000)])
    assert forecasts.race_pace_forecast(
        examples_df.filter("race_year = 2021")
    ).isEmpty()


def test_flags_injected_anomalies_but_not_pit_stops_cautions_or_tyre_wear(
    spark, either_plan
):
    rng = random.Random(4)
    opening_in_and_out_laps = {(0, 1): 10, (1, 9): 10, (2, 11): 1.3}
    anomaly_factors = {
        (3, 6): 1.2,
        (5, 15): 1.15,
        (7, 25): 0.8,
        **opening_in_and_out_laps,
    }
    laps = []
    stops = [(1, driver, 8 + driver) for driver in range(12)]
    for _, driver, stop_lap in stops:
        for lap in range(1, 31):
            tyre_age = lap - stop_lap if lap > stop_lap else lap
            lap_ms = (90_000 + 700 * driver + 80 * tyre_age) * rng.gauss(1, 0.002)
            lap_ms *= anomaly_factors.get((driver, lap), 1) * (
                1.5 if lap in (3, 4, 22) else 1
            )
            lap_ms += 12_000 * (lap in (1, stop_lap, stop_lap + 1))
            laps.append((1, driver, lap, round(lap_ms), round(lap_ms)))
    laps[-1] = (*laps[-1][:3], 2 * laps[-1][3], laps[-1][4])

    key_schema = "race_id int, driver_id int, lap int"
    anomalies_df = anomalies.lap_anomalies(
        from_records(spark, laps, f"{key_schema}, milliseconds int, text_ms int"),
        from_records(spark, stops, key_schema),
        from_records(spark, [], "race_id int, circuit_id int"),
    )
    incidents = [
        (*lap, "incident") for lap, factor in anomaly_factors.items() if factor > 1
    ]
    faults = [(7, 25, "timing_fault"), (11, 30, "timing_fault")]
    assert_rows(anomalies_df.select("driver_id", "lap", "kind"), incidents + faults)


def test_anomaly_detection_handles_one_or_two_car_races_and_long_pit_stops(spark):
    extra_seconds = {
        (1, 1, 5): 810,
        (2, 1, 1): 810,
        (2, 1, 7): 30,
        (1, 2, 9): 320,
        (1, 1, 3): 20,
    }
    extra_seconds |= {(1, 1, 11): 45, (1, 2, 11): 45, (2, 1, 4): 20}
    laps = [
        (
            race,
            driver,
            lap,
            1000 * (90 + extra_seconds.get((race, driver, lap), 0)),
            None,
        )
        for race, driver in [(1, 1), (1, 2), (2, 1)]
        for lap in range(1, 15)
    ]
    stops = [
        (1, 1, 3, 20_000),
        (1, 2, 8, 320_000),
        (2, 1, 4, 20_000),
        (1, 1, 12, 20_000),
    ]
    base_schema = "race_id int, driver_id int, lap int, milliseconds int"
    anomalies_df = anomalies.lap_anomalies(
        from_records(spark, laps, f"{base_schema}, text_ms int"),
        from_records(spark, stops, base_schema),
        from_records(spark, [], "race_id int, circuit_id int"),
    )
    assert_rows(
        anomalies_df.select("race_id", "driver_id", "lap"),
        [(1, 1, 5), (2, 1, 1), (2, 1, 7)],
    )


def test_anomalies_are_rare_and_unique_on_realistic_data(spark, medium_exports):
    flagged = anomalies.detect_lap_anomalies(spark, medium_exports).collect()
    [(num_laps,)] = fetch(
        medium_exports, f"WITH {sql.TIMED_LAPS} SELECT count(*) FROM timed_laps"
    )
    assert 0 < len({lap[:3] for lap in flagged}) == len(flagged) < 0.02 * num_laps


def test_identity_resolution_merges_spelling_variants_but_not_namesakes_or_twins(spark):
    dob_a = date(1990, 1, 1)
    dob_b = date(1995, 5, 5)
    file_date = date(2021, 3, 21)
    people = [
        (1, "Åsa", "Lindqvist", dob_a, 1),
        (2, " ASA", "Lindqvist Jr.", dob_a, 1),
        (3, "Asa", "Lindkvist", dob_a, 1),
        (4, "Åsa", "Lindqvist", dob_b, 4),
        (5, "Asa", "Lindqvist", None, 5),
        (6, "Maria", "Okonkwo", dob_a, 6),
        (7, "Marta", "Okonkwo", dob_a, 7),
        (8, "Bo", "Voss", dob_b, 8),
        (8, "Bo", "Voss-Berg", dob_b, 8),
        (9, "Bo", "Voss Berg", None, 8),
        (10, None, "Voss", dob_b, 10),
        (11, "Marta", "Okonkwo", dob_a, 7),
        (12, "Marta", "Okonkwa", dob_a, 7),
        (13, "Jonas", "Lindqvist", dob_b, 13),
        (14, "Jonas", "Lindqvist", dob_b, 13),
        (15, "Jonas", "Lindqvist", None, 13),
    ]
    drivers_df = from_records(
        spark,
        [
            (key, (forename, surname), dob, file_date)
            for key, forename, surname, dob, _ in people
        ],
        "driver_id bigint, name struct<forename:string,surname:string>, dob date, file_date date",
    )
    starts = [(1, 1, 25), (2, 3, 18), (3, 6, 10), (3, 7, 8)]
    results_df = from_records(
        spark, starts, "race_id bigint, driver_id bigint, points int"
    )

    identities_df = identity.resolve_identities(drivers_df, results_df)
    resolved = {row.driver_id: row for row in identities_df.collect()}
    assert {key: row.person_id for key, row in resolved.items()} == {
        p[0]: p[4] for p in people
    }
    assert {key for key, row in resolved.items() if row.kept_apart} == {7, 11, 12}
    assert resolved[2][-3:] == (3, 2, 43)


@pytest.mark.parametrize(
    "model",
    [
        network.teammate_groups,
        network.teammate_distance,
        network.driver_prestige,
        elo.driver_elo_ratings,
        effects.driver_team_effects,
        forecasts.predict_podium,
        forecasts.predict_race_pace,
        race_types.cluster_races,
        anomalies.detect_lap_anomalies,
        identity.resolve_driver_identities,
    ],
    ids=lambda model: model.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_exports, model):
    assert model(spark, empty_exports).collect() == []

"""Test deciding rounds against hand-computed values and title odds against exact enumeration."""

from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from math import factorial, prod

import pytest

from pitlake.models.titles import deciding_rounds, title_chances, title_odds
from pitlake.operators.frames import from_records
from pitlake.sources.sql import CALENDAR, RESULTS
from tests.support import assert_rows, fetch

RESULT_COLUMNS = "race_id bigint, driver_id bigint, position int, points int"
RACE_COLUMNS = "race_id bigint, championship_id bigint, race_year int, round int"


def exact_title_probabilities(results, races):
    scores = defaultdict(dict)
    races_by_season = defaultdict(list)
    for race, driver, position, points in results:
        scores[race][driver] = (points or 0, position == 1)
    for race, championship, year, _ in races:
        races_by_season[championship, year].append(race)

    def sum_points_and_wins(driver, race_ids):
        return tuple(
            map(sum, zip(*(scores[race].get(driver, (0, 0)) for race in race_ids)))
        )

    probabilities = {}
    for season, season_races in races_by_season.items():
        completed = [race for race in season_races if race in scores]
        remaining, drivers = len(season_races) - len(completed), {
            driver for race in completed for driver in scores[race]
        }
        driver_probs = Counter()
        for scenario in combinations_with_replacement(completed, remaining):
            num_orderings = factorial(remaining) / prod(
                map(factorial, Counter(scenario).values())
            )
            totals = {
                driver: sum_points_and_wins(driver, [*completed, *scenario])
                for driver in drivers
            }
            best_total = max(totals.values())
            champions = [driver for driver in drivers if totals[driver] == best_total]
            driver_probs.update(
                dict.fromkeys(
                    champions,
                    num_orderings / len(completed) ** remaining / len(champions),
                )
            )
        probabilities |= {
            (*season, d, sum_points_and_wins(d, completed)[0], remaining): driver_probs[
                d
            ]
            for d in drivers
            if remaining
        }
    return probabilities


def assert_title_probabilities(df, results, races):
    actual = {row[:5]: row.title_chance for row in df.collect()}
    assert actual and actual == pytest.approx(
        exact_title_probabilities(results, races), abs=0.02
    )
    for season in {key[:2] for key in actual}:
        assert sum(actual[key] for key in actual if key[:2] == season) == pytest.approx(
            1
        )


def test_title_is_clinched_only_when_no_rival_or_newcomer_can_tie(spark):
    races = [
        (10 * championship + n, championship, 2021, n)
        for championship in (1, 2, 3)
        for n in (1, 2, 3)
    ]
    results = [
        (11, 1, 1, 25),
        (11, 2, 2, 0),
        (12, 1, 1, 25),
        (12, 2, 2, 25),
        (13, 2, 1, 25),
    ]
    results += [(21, 3, 1, 25), (21, 4, 2, None), (22, 3, 2, 0), (31, 5, 1, 50)]
    input_dfs = from_records(spark, results, RESULT_COLUMNS), from_records(
        spark, races, RACE_COLUMNS
    )
    assert_rows(
        deciding_rounds(*input_dfs, points_for_a_win=25).drop("race_year"),
        [(1, 2, 1, 50, 25, 1), (2, None, None, 25, 25, 1), (3, None, None, 50, 50, 2)],
    )


def test_tied_drivers_share_title_and_completed_season_has_no_odds(spark, either_plan):
    races = [(n, 1, 2021, n) for n in range(1, 7)] + [(9, 2, 2021, 1)]
    results = [
        (1, 1, 1, 10),
        (1, 2, 1, 10),
        (1, 3, 3, -2),
        (2, 3, 1, 12),
        (2, 4, 2, None),
    ]
    results += [(3, 5, 2, 10), (9, 1, 1, 25)]
    input_dfs = from_records(spark, results, RESULT_COLUMNS), from_records(
        spark, races, RACE_COLUMNS
    )
    assert_title_probabilities(title_chances(*input_dfs), results, races)


def test_title_odds_approximate_exact_probabilities_on_sample_data(
    spark, medium_exports
):
    results_sql = (
        f"WITH {RESULTS} SELECT race_id, driver_id, position, points FROM results"
    )
    races_sql = f"""
        WITH {CALENDAR} SELECT race_id, championship_id, race_year, round
        FROM calendar JOIN championship_races USING (race_id) WHERE championship_id IS NOT NULL"""
    tables = fetch(medium_exports, results_sql), fetch(medium_exports, races_sql)
    assert_title_probabilities(title_odds(spark, medium_exports), *tables)


def test_empty_input_returns_no_odds(spark, empty_exports):
    assert title_odds(spark, empty_exports).collect() == []

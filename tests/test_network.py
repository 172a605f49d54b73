"""Check connected components, shortest paths and PageRank against brute-force Python references."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from pitlake.models import network
from pitlake.operators.frames import from_records
from pitlake.sources.sql import RESULTS
from tests.support import assert_rows, fetch

SCHEMA = "race_id bigint, constructor_id bigint, driver_id bigint, position int"


def fetch_latest_results(exports):
    columns = "race_id, constructor_id, driver_id, position"
    return fetch(exports, f"WITH {RESULTS} SELECT {columns} FROM results")


def edge_case_results():
    """Build a long teammate chain, large teams with ties, a disjoint pair and isolated drivers."""
    chain = [
        (race, 1, race + seat, seat + 1) for race in range(1, 19) for seat in (0, 1)
    ]
    large_team = [
        (50, 7, driver, 2 + driver % 3) for driver in (5, 6, *range(100, 130))
    ]
    overlapping_team = [(51, 7, driver, 2) for driver in (129, 128, 200, -4)]
    disjoint_pair = [(60, 2, 300, 5), (60, 2, 301, None)]
    isolated_drivers = [(1, None, 400, 3), (1, None, 401, None), (2, 9, 402, 1)]
    return chain + large_team + overlapping_team + disjoint_pair + isolated_drivers


def shortest_paths_from(source, results):
    lineups = defaultdict(list)
    teammates = defaultdict(set)
    for race, team, driver, _ in results:
        if team is not None:
            lineups[race, team].append(driver)
    for lineup in lineups.values():
        for driver, teammate in permutations(lineup, 2):
            teammates[driver].add(teammate)
    paths, frontier, hops = {source: (0, None)}, {source}, 0
    while frontier:
        hops += 1
        next_frontier = set().union(*(teammates[driver] for driver in frontier)) - set(
            paths
        )
        paths |= {
            driver: (hops, min(teammates[driver] & frontier))
            for driver in next_frontier
        }
        frontier = next_frontier
    return paths


def expected_groups(results):
    components = {}
    for driver in sorted({row[2] for row in results}):
        if driver not in components:
            members = shortest_paths_from(driver, results)
            components |= dict.fromkeys(members, (driver, len(members)))
    return [(driver, *component) for driver, component in components.items()]


def expected_distances(results):
    drivers = {row[2] for row in results}
    wins = Counter(driver for _, _, driver, position in results if position == 1)
    paths = shortest_paths_from(
        min(drivers, key=lambda driver: (-wins[driver], driver)), results
    )
    return [(driver, *paths.get(driver, (None, None))) for driver in drivers]


def expected_prestige(results):
    finishers_by_race = defaultdict(lambda: defaultdict(list))
    drivers = sorted(
        {driver for _, _, driver, position in results if position is not None}
    )
    for race, _, driver, position in results:
        if position is not None:
            finishers_by_race[race][position].append(drivers.index(driver))
    adjacency = np.zeros((len(drivers), len(drivers)))
    for race in finishers_by_race.values():
        positions = sorted(race)
        for ahead, behind in zip(positions, positions[1:]):
            adjacency[np.ix_(race[behind], race[ahead])] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(drivers)) - 0.85 * transition, np.full(len(drivers), 0.15)
    )
    return pytest.approx(dict(zip(drivers, scores)), rel=0.01)


def test_connected_components_on_edge_cases(spark, either_plan):
    groups_df = network.find_teammate_components(
        from_records(spark, edge_case_results(), SCHEMA)
    )
    assert_rows(groups_df, expected_groups(edge_case_results()))


def test_distances_on_edge_cases(spark, as_if_huge):
    distances_df = network.distances_to_top_winner(
        from_records(spark, edge_case_results(), SCHEMA)
    )
    assert_rows(distances_df, expected_distances(edge_case_results()))


def test_pagerank_on_edge_cases(spark, as_if_huge):
    scores_df = network.compute_driver_pagerank(
        from_records(spark, edge_case_results(), SCHEMA)
    )
    assert dict(scores_df.collect()) == expected_prestige(edge_case_results())


def test_other_drivers_are_unreachable_when_top_winner_has_no_teammates(spark):
    results_df = from_records(
        spark, [(1, None, 9, 1), (1, 5, 1, 2), (1, 5, 2, 3)], SCHEMA
    )
    distances_df = network.distances_to_top_winner(results_df)
    assert_rows(distances_df, [(9, 0, None), (1, None, None), (2, None, None)])


def test_connected_components_on_realistic_data(spark, medium_exports):
    groups_df = network.teammate_groups(spark, medium_exports)
    assert_rows(groups_df, expected_groups(fetch_latest_results(medium_exports)))


def test_distances_on_realistic_data(spark, medium_exports):
    distances_df = network.teammate_distance(spark, medium_exports)
    assert_rows(distances_df, expected_distances(fetch_latest_results(medium_exports)))


def test_pagerank_on_realistic_data(spark, medium_exports):
    scores = dict(network.driver_prestige(spark, medium_exports).collect())
    assert scores == expected_prestige(fetch_latest_results(medium_exports))
    assert np.mean(list(scores.values())) == pytest.approx(1)

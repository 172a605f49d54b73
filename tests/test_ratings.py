"""Check Elo against a pairwise reference, and driver and team effects against a dense solver."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from pitlake.models.effects import driver_team_effects
from pitlake.models.elo import driver_elo_ratings, elo_ratings
from pitlake.operators import pairs
from pitlake.operators.frames import from_records
from pitlake.sources.sql import RESULTS, SEASON_RESULTS

DUEL_COLUMNS = "race_year, race_id, constructor_id, driver_id, position_order"


def assert_elo(df, results):
    lineups = defaultdict(list)
    for year, race, team, driver, position_order in results:
        if team is not None and position_order is not None:
            lineups[year, race, team].append((driver, position_order))
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for season in sorted({year for year, _, _ in lineups}):
        matchups, residuals = Counter(), Counter()
        for (year, _, _), lineup in lineups.items():
            for (driver, pos), (teammate, teammate_pos) in permutations(
                lineup * (year == season), 2
            ):
                score = 0.5 if pos == teammate_pos else pos < teammate_pos
                matchups[driver] += 1
                residuals[driver] += score - 1 / (
                    1 + 10 ** ((ratings[teammate] - ratings[driver]) / 400)
                )
        for driver in matchups:
            ratings[driver] += 16 * residuals[driver]
            expected[season, driver, matchups[driver]] = ratings[driver]
    assert {row[:3]: row.rating for row in df.collect()} == pytest.approx(
        expected, abs=1e-6
    )


def test_elo_is_exact_for_large_team_with_wide_rating_spread(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ROWS", 100)
    rng = random.Random(2)
    results = [
        (year, race, 1, driver, driver // 2 + rng.randrange(30))
        for year, race in [(2019, 1), (2019, 2), (2019, 3), (2021, 4)]
        for driver in rng.sample(range(520), 500)
    ]
    results += [(2020, 5, 2, 1, 2), (2020, 5, 2, 259, 1), (2021, 4, 2, 600, 1)]
    schema = ", ".join(f"{column} int" for column in DUEL_COLUMNS.split(", "))
    assert_elo(elo_ratings(from_records(spark, results, schema)), results)

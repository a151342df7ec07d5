"""Match forecasts: the fit against small changes of it, chances against plain sums, on made-up matches."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from touchline.operators import ratings
from touchline.plans import league_jobs


def aim(values, matches, clubs):
    """Log likelihood of the scores less half the sum of squares, written out match by match."""
    base, ground, attack, defence = values[0], values[1], values[2:2 + clubs], values[2 + clubs:]
    total = -sum(v * v for v in values) / 2
    for h, a, x, y in matches:
        for log_mean, goals in ((base + ground + attack[h] - defence[a], x), (base + attack[a] - defence[h], y)):
            total += goals * log_mean - math.exp(log_mean) - math.lgamma(goals + 1)
    return total


@pytest.mark.parametrize("top", [4, 90])
def test_no_small_change_of_the_ratings_is_better(top):
    rng = random.Random(top)
    matches = [(h, a, rng.randint(0, top), rng.randint(0, 3)) for h in range(5) for a in range(5) if h != a]
    home, away, x, y = map(np.array, zip(*matches))
    found = ratings.fit(ratings.design(home, away, 6), np.concatenate([x, y]).astype(float))
    best = aim(found, matches, 6)
    for i in range(len(found)):
        for change in (-1e-3, 1e-3):
            assert aim([v + change * (j == i) for j, v in enumerate(found)], matches, 6) < best
    assert found[2 + 5] == found[2 + 6 + 5] == 0


def test_chances_are_sums_over_scores():
    def chance(mean, goals):
        return math.exp(goals * math.log(mean) - mean - math.lgamma(goals + 1))

    for home, away in ((1.4, 1.1), (0.02, 3.0), (25.0, 0.5)):
        scores = [(i, j, chance(home, i) * chance(away, j)) for i in range(90) for j in range(90)]
        want = [sum(p for i, j, p in scores if (i > j) - (i < j) == side) for side in (1, 0, -1)]
        assert ratings.outcomes(home, away) == pytest.approx(want, abs=1e-12)


def test_which_matches_are_forecast(spark):
    schema = ("league_id long, edition long, code long, event long, team_h long, team_a long, team_h_score long, "
              "team_a_score long, started boolean, finished boolean")
    rows = [(1, 2024, 1, 1, 10, 20, 2, 0, True, True), (1, 2024, 2, 2, 20, 10, None, None, None, None),
            (1, 2024, 3, None, 10, 30, None, None, False, False), (1, 2024, 4, 2, 30, 20, 1, 0, True, False),
            (1, 2024, 5, 2, 30, 20, None, 1, True, True), (2, 2024, 6, 1, 1, 2, None, None, False, None),
            (3, 2024, 7, 1, 1, 2, 1, 1, True, True)]
    got = {r.code: r for r in ratings.fixture_forecast(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {2, 3} and got[3].event is None and got[2].event == 2
    assert got[3].home_goals > got[3].away_goals and got[2].away_goals > got[2].home_goals
    assert all(r.p_home + r.p_draw + r.p_away == pytest.approx(1) for r in got.values())


def test_given_leagues(spark, sf_small):
    rows = league_jobs.fixture_forecast(spark, sf_small).collect()
    assert rows and len({(r.league_id, r.edition, r.code) for r in rows}) == len(rows)
    assert all(0.02 < r.home_goals < 20 and 0 < r.p_draw < 1 for r in rows)

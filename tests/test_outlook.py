"""The season outlook against every possible ending of a tiny league."""

from __future__ import annotations

import itertools
import math

import pytest

from tests.builders import clubs, fixtures
from touchline.operators import outlook, staging

PLAYED = [(1, 2, 2, 0), (2, 3, 1, 1), (3, 1, 0, 1)]
LEFT = [(2, 1), (3, 2)]


def poisson(mean: float, goals: int) -> float:
    return math.exp(-mean) * mean**goals / math.factorial(goals)


def by_enumeration() -> dict[int, tuple[float, float, float]]:
    """Expected points, chance of the first and of the last rank for each club, over all scores up to 9 goals."""
    home_mean = sum(h for *_, h, _ in PLAYED) / len(PLAYED)
    away_mean = sum(a for *_, a in PLAYED) / len(PLAYED)
    points, scored, conceded, games = ({t: 0 for t in (1, 2, 3)} for _ in range(4))

    def play(points, scored, conceded, home, away, h, a):
        for team, own, other in ((home, h, a), (away, a, h)):
            points[team] += 3 * (own > other) + (own == other)
            scored[team] += own
            conceded[team] += other

    for home, away, h, a in PLAYED:
        play(points, scored, conceded, home, away, h, a)
        games[home] += 1
        games[away] += 1
    usual = (home_mean + away_mean) / 2
    attack, defence = ({t: g[t] / games[t] / usual for t in g} for g in (scored, conceded))
    means = [m for home, away in LEFT
             for m in (home_mean * attack[home] * defence[away], away_mean * attack[away] * defence[home])]
    total = {t: [0.0, 0.0, 0.0] for t in points}
    for goals in itertools.product(range(10), repeat=2 * len(LEFT)):
        chance = math.prod(poisson(m, g) for m, g in zip(means, goals))
        final = [dict(points), dict(scored), dict(conceded)]
        for i, (home, away) in enumerate(LEFT):
            play(*final, home, away, goals[2 * i], goals[2 * i + 1])
        order = sorted(points, key=lambda t: (-final[0][t], final[2][t] - final[1][t], -final[1][t], t))
        for t in points:
            total[t][0] += chance * final[0][t]
        total[order[0]][1] += chance
        total[order[-1]][2] += chance
    return {t: tuple(v) for t, v in total.items()}


def test_outlook_matches_enumeration(spark):
    rows = [(100 + i, 1, h, a, hs, as_, True, "2025-09-01") for i, (h, a, hs, as_) in enumerate(PLAYED)]
    rows += [(200, 2, *LEFT[0], None, None, False, "2026-03-01"), (201, None, *LEFT[1], None, None, None, None)]
    found = outlook.season_outlook(staging.stage_matches(fixtures(spark, rows)),
                                   staging.latest_clubs(clubs(spark, {1: "Alder", 2: "Birch"}))).collect()
    want = by_enumeration()
    assert {r["team_id"]: (r["club"], r["points"], r["remaining"]) for r in found} == {
        1: ("Alder", 6, 1), 2: ("Birch", 1, 2), 3: (None, 1, 1)}
    for r in found:
        expected, first, last = want[r["team_id"]]
        assert r["expected_points"] == pytest.approx(expected, abs=0.01)
        assert r["p_first"] == pytest.approx(first, abs=0.02)
        assert r["p_last"] == pytest.approx(last, abs=0.02)


def test_outlook_needs_a_played_match(spark):
    rows = [(100, 1, 1, 2, None, None, False, "2025-09-01"), (101, 1, 2, 1, None, None, True, "2025-09-02")]
    matches = staging.stage_matches(fixtures(spark, rows))
    assert outlook.season_outlook(matches, staging.latest_clubs(clubs(spark, {1: "Alder"}))).isEmpty()

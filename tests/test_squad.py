"""Best squads against trying every squad, on made-up players."""

from __future__ import annotations

import random
from itertools import combinations, product

from touchline.operators.squad import best_of, best_squad
from touchline.plans import league_jobs


def every_squad(players, wanted, limit, budget):
    by_place = [list(combinations([p for p in players if p[1] == place], n)) for place, n in wanted.items()]
    legal = []
    for parts in product(*by_place):
        squad = [p for part in parts for p in part]
        teams = [p[2] for p in squad]
        if sum(p[3] for p in squad) <= budget and all(teams.count(t) <= limit for t in teams):
            legal.append(sum(p[4] for p in squad))
    return max(legal, default=None)


def check_legal(found, players, wanted, limit, budget):
    ids, cost, points = found
    squad = [p for p in players if p[0] in ids]
    assert ids == sorted(set(ids)) and len(squad) == len(ids) == sum(wanted.values())
    assert all(sum(p[1] == place for p in squad) == n for place, n in wanted.items())
    assert all(sum(p[2] == t for p in squad) <= limit for t in {p[2] for p in squad})
    assert cost == sum(p[3] for p in squad) <= budget and points == sum(p[4] for p in squad)


def test_best_squads_match_trying_all():
    rng = random.Random(7)
    solved = 0
    for _ in range(400):
        wanted = {1: rng.randint(0, 1), 2: rng.randint(1, 3), 5: rng.randint(0, 2)}
        limit, budget = rng.randint(1, 3), rng.randint(5, 60)
        players = [(i, rng.choice([1, 2, 2, 5, 9]), rng.randint(1, rng.choice([2, 6])), rng.randint(1, 12), rng.randint(-3, 15))
                   for i in range(rng.randint(3, 16))]
        found, want = best_of(players, wanted, limit, budget), every_squad(players, wanted, limit, budget)
        assert (found and found[2]) == want if found else want is None
        if found:
            check_legal(found, players, wanted, limit, budget)
            solved += 1
    assert solved > 100


def test_settings_decide_per_edition(spark):
    def load(rows, schema):
        return spark.createDataFrame(rows, f"league_id long, edition long, {schema}, _load_id long, _row_id string")

    rows = [(1, 2024, i, 1 + i % 2, i // 2, 10 * i, 5 * i, 1, f"a{i}") for i in range(1, 9)]
    rows += [(1, 2024, 8, 1, 4, 990, 900, 2, "b"), (1, 2024, 7, 2, 3, None, 500, 2, "c")]
    rows += [(e, 2024, i, 1 + i % 2, i, 10, 5, 1, f"{e}-{i}") for e in (2, 3, 4) for i in range(1, 9)]
    players = load(rows + rows[:3], "id long, element_type long, team long, now_cost long, total_points long")
    places = load([(e, 2024, p, n, k, f"{e}{p}{k}") for e in (1, 2, 3, 4) for p, n, k in ((1, 9, 1), (1, 1, 2), (2, None if e == 2 else 1, 2))],
                  "id long, squad_select long")
    feeds = load([(1, 2024, 1, 2, "r"), (1, 2024, 5, 1, "q"), (2, 2024, 1, 1, "s"), (3, 2024, None, 1, "t"), (4, 2024, 0, 1, "u")],
                 "game_settings__squad_team_limit long")
    got = [tuple(r) for r in best_squad(players, places, feeds).collect()]
    # Player 8 leaves 10 for the other place, which is the price of player 1 alone.
    assert got == [(1, 2024, [1, 8], 1000, 905)]


def test_squads_of_given_leagues_are_legal(spark, sf_small):
    squads = league_jobs.best_squad(spark, sf_small).collect()
    assert squads and all(r["cost"] <= 1000 and len(set(r["player_ids"])) == len(r["player_ids"]) for r in squads)

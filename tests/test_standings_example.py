"""The worked league example: four clubs, seven fixtures, and its edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import clubs, fixtures, gameweeks
from touchline.operators import league, staging

CLUBS = {1: "Alder", 2: "Birch", 3: "Cedar", 4: "Dune"}
FIXTURES = [
    (101, 1, 1, 2, 2, 0, True, "2025-08-16"),
    (102, 1, 3, 4, 1, 1, True, "2025-08-16"),
    (103, 2, 2, 3, 0, 3, True, "2025-12-27"),
    (104, 2, 4, 1, 1, 2, True, "2025-12-27"),
    (105, 3, 1, 3, 1, 0, False, "2026-01-03"),
    (106, 3, 2, 4, None, None, False, "2026-01-03"),
    (107, None, 4, 2, None, None, False, None),
]


def build(spark, fixture_frame):
    matches = staging.stage_matches(fixture_frame)
    cl = staging.latest_clubs(clubs(spark, CLUBS))
    gw = staging.stage_gameweeks(gameweeks(spark, [1, 2, 3, 4]))
    return matches, cl, gw


def table_of(spark, fixture_frame):
    matches, cl, gw = build(spark, fixture_frame)
    rows = league.standings(matches, cl, gw).collect()
    return {r["team"]: (r["played"], r["w"], r["d"], r["l"], r["gf"], r["gc"], r["gd"], r["points"],
                        r["season"]) for r in rows}, [r["team"] for r in rows]


def test_worked_example(spark):
    table, order = table_of(spark, fixtures(spark, FIXTURES))
    assert table == {
        "Alder": (2, 2, 0, 0, 5, 1, 4, 6, "2025-2026"),
        "Cedar": (2, 1, 1, 0, 4, 2, 2, 4, "2025-2026"),
        "Dune": (2, 0, 1, 1, 2, 3, -1, 1, "2025-2026"),
        "Birch": (2, 0, 0, 2, 0, 5, -5, 0, "2025-2026"),
    }
    assert order == ["Alder", "Cedar", "Dune", "Birch"]


def test_results_and_latest_gameweek(spark):
    matches, cl, gw = build(spark, fixtures(spark, FIXTURES))
    results = league.match_results(matches, cl, gw).collect()
    assert len(results) == 4
    first = [r for r in results if r["home_team"] == "Alder" and r["away_team"] == "Birch"][0]
    assert (first["gd"], first["result_f_home"], first["points_f_home"], first["result_f_away"],
            first["points_f_away"]) == (-2, "W", 3, "L", 0)
    latest = league.latest_gameweek(matches).first()
    assert (latest["gameweek"], latest["season"]) == (2, "2025-2026")


def test_newer_load_wins(spark):
    second = fixtures(spark, [(105, 3, 1, 3, 1, 1, True, "2026-01-03")], load_id=3)
    table, _ = table_of(spark, fixtures(spark, FIXTURES).unionByName(second))
    assert table["Alder"][7] == 7 and table["Cedar"][7] == 5


def test_moved_fixture_keeps_latest_gameweek(spark):
    moved = fixtures(spark, [(106, 4, 2, 4, None, None, False, "2026-01-10")], load_id=3)
    matches = staging.stage_matches(fixtures(spark, FIXTURES).unionByName(moved))
    rows = matches.filter(F.col("code") == 106).collect()
    assert [(r["event"], r["_load_id"]) for r in rows] == [(4, 3)]


def test_replayed_batch_changes_nothing(spark):
    once = fixtures(spark, FIXTURES)
    table, _ = table_of(spark, once.unionByName(once))
    assert table == table_of(spark, once)[0]


def test_single_match_zero_fills(spark):
    table, _ = table_of(spark, fixtures(spark, FIXTURES[:1]))
    assert table == {"Alder": (1, 1, 0, 0, 2, 0, 2, 3, "2025-2026"),
                     "Birch": (1, 0, 0, 1, 0, 2, -2, 0, "2025-2026")}


def test_repeated_fixture_counts_the_lowest_home_score(spark):
    # Match 101 again under a new code, same gameweek and kickoff, ending 0-1.
    repeat = fixtures(spark, [(108, 1, 1, 2, 0, 1, True, "2025-08-16")])
    table, _ = table_of(spark, fixtures(spark, FIXTURES).unionByName(repeat))
    assert table["Alder"][1:4] == (1, 0, 1)
    assert table["Birch"][1:4] == (1, 0, 1)
    assert table["Alder"][4] == 5 and table["Birch"][4] == 1


def test_two_editions_stay_separate(spark):
    a = fixtures(spark, FIXTURES, edition=2025)
    b = fixtures(spark, FIXTURES, edition=2026)
    matches = staging.stage_matches(a.unionByName(b))
    cl = staging.latest_clubs(clubs(spark, CLUBS, edition=2025).unionByName(
        clubs(spark, CLUBS, edition=2026)))
    gw = staging.stage_gameweeks(gameweeks(spark, [1, 2, 3], edition=2025).unionByName(
        gameweeks(spark, [1, 2, 3], edition=2026)))
    rows = league.standings(matches, cl, gw).collect()
    by_edition = {}
    for r in rows:
        by_edition.setdefault(r["edition"], {})[r["team"]] = r["points"]
    assert by_edition[2025] == by_edition[2026] == {"Alder": 6, "Cedar": 4, "Dune": 1, "Birch": 0}


def test_laws_hold(spark, sf_small):
    from touchline.plans.league_jobs import LeagueData

    d = LeagueData(spark, sf_small)
    totals = d.standings.agg(F.sum("w").alias("w"), F.sum("l").alias("l"),
                             F.count_if(F.col("played") != F.col("w") + F.col("d") + F.col("l"))
                             .alias("bad")).first()
    assert totals["w"] == totals["l"] and totals["bad"] == 0


def test_rows_repeat_only_through_a_shared_club_name(spark):
    # Clubs 1 and 5 share the name "Alder"; their identical results must appear once.
    names = {**CLUBS, 5: "Alder"}
    rows = [(101, 1, 1, 2, 2, 0, True, "2025-08-16"), (201, 1, 5, 2, 2, 0, True, "2025-08-16"),
            (102, 1, 3, 4, 1, 1, True, "2025-08-16")]
    matches = staging.stage_matches(fixtures(spark, rows))
    cl = staging.latest_clubs(clubs(spark, names))
    gw = staging.stage_gameweeks(gameweeks(spark, [1]))
    results = league.match_results(matches, cl, gw).collect()
    assert sorted((r["home_team"], r["away_team"]) for r in results) == [("Alder", "Birch"), ("Cedar", "Dune")]
    shared = league.shared_names(cl).collect()
    assert [(r["_shared"]) for r in shared] == ["Alder"]

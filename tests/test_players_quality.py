"""Percentile thresholds against a brute-force answer, quality checks with planted
faults, and invariants of the player marts on the test tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import raw
from tests.conftest import rows_of
from touchline.operators import players, quality, staging
from touchline.plans import league_jobs, quality_jobs


@pytest.mark.parametrize("which", ["small", "odd"])
def test_points_percentiles_within_allowed_error(spark, sf_small, odd_dir, which):
    folder = sf_small if which == "small" else odd_dir
    got = {(r["league_id"], r["edition"], r["p"]): (r["points_at_rank"], r["n_players"])
           for r in league_jobs.points_percentiles(spark, folder).collect()}
    loads = spark.read.parquet(os.path.join(folder, "player_loads.parquet"))
    latest = players.current_players(loads)  # latest per (id, name); reduce to per id below
    per_id = {}
    for r in loads.select("league_id", "edition", "id", "_load_id", "_list_idx", "total_points").collect():
        key = (r["league_id"], r["edition"], r["id"])
        rank = (r["_load_id"], r["_list_idx"])
        if key not in per_id or rank > per_id[key][0]:
            per_id[key] = (rank, r["total_points"])
    by_scope = {}
    for (lg, ed, _), (_, pts) in per_id.items():
        if pts is not None:
            by_scope.setdefault((lg, ed), []).append(pts)
    assert latest.count() > 0 and got
    for (lg, ed, p), (value, n) in got.items():
        points = sorted(by_scope[(lg, ed)], reverse=True)
        assert n == len(points)
        k = max(1, math.ceil(p * n / 100))
        slack = max(1, n // 100)
        window = points[max(0, k - 1 - slack): k + slack]
        assert value in window, (lg, ed, p, value, points[k - 1])


def test_chip_violations_and_rule(spark):
    chips = spark.createDataFrame(
        [(1, 2025, 1, 5, "r1", 0, "bboost", 3), (1, 2025, 1, 5, "r1", 1, "mystery", -1),
         (1, 2025, 1, 5, "r1", 2, None, None)],
        "league_id bigint, edition bigint, gameweek_id bigint, _load_id bigint, _parent_id string, "
        "_list_idx int, chip_name string, num_played bigint")
    got = sorted((r["_list_idx"], r["violation"]) for r in quality.chip_play_violations(chips).collect())
    assert got == [(1, "chip_name_unknown"), (1, "num_played_negative"), (2, "chip_name_null"),
                   (2, "num_played_null")]


def test_staging_report_has_every_assertion(spark, sf_small):
    rows = quality_jobs.staging_quality_report(spark, sf_small).collect()
    assert len(rows) == 16
    assert all(r["failures"] >= 0 for r in rows)
    marts = quality_jobs.mart_quality_report(spark, sf_small).collect()
    assert len(marts) == 35


def test_team_of_week_shape(spark, sf_small):
    team = league_jobs.team_of_week(spark, sf_small)
    per_scope = team.groupBy("league_id", "edition").agg(
        F.count_if(F.col("pos") == "Goalkeeper").alias("gk"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["gk"] <= 1 and r["n"] <= 11 for r in per_scope)


def test_unique_players_drop_repeated_names(spark, sf_small):
    rows = league_jobs.top_unique_players(spark, sf_small).collect()
    seen = {}
    for r in rows:
        key = (r["league_id"], r["edition"], r["web_name"])
        assert key not in seen
        seen[key] = r["rank"]


def test_a_large_season_of_injury_news_is_numbered_without_gaps(spark):
    from touchline.operators.players import injury_feed

    news = spark.range(0, 200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 ELSE id % 50 END AS league_id", "2024L AS edition", "concat('p', id) AS name",
        "'Forward' AS pos", "'club' AS club", "sha2(cast(id AS string), 256) AS news",
        "date_add(DATE'2024-08-01', cast(id % 200 AS int)) AS news_dated", "if(id % 4 = 0, '2023-24', '2024-25') AS season")
    got = injury_feed(news, mode="season", season="2024-25")
    per_league = got.groupBy("league_id").agg(F.count("*").alias("n"), F.min("rank").alias("low"), F.max("rank").alias("high"),
                                              F.countDistinct("rank").alias("ranks")).collect()
    assert sum(r.n for r in per_league) == 150_000
    assert all(r.low == 1 and r.high == r.n == r.ranks for r in per_league)


def test_current_players_are_found_among_the_staged_ones(spark):
    def row(load, player, name, points, copy=""):
        return {"_row_id": f"{load}-{player}-{name}{copy}", "_load_id": load, "_list_idx": 0, "id": player, "web_name": name,
                "total_points": points, "minutes": points, "league_id": 1, "edition": 2025, "news": f"news of load {load}"}
    # Player 1 is in every load, 2 leaves after the first, 3 is renamed, 4 has no name; load 3 came twice, and one has no id.
    rows = [row(1, 1, "Ann", 0), row(1, 2, "Bo", 5), row(1, 3, "Cy", 1), row(1, 4, None, None), row(2, 1, "Ann", 0),
            row(2, 4, None, None), *2 * [row(3, 1, "Ann", 0), row(3, 3, "Cyd", 1)], row(None, 5, "Di", 2), row(1, 1, "Ann", 9, "b"),
            {**row(2, 6, "Ed", 3), "league_id": None}]
    loads = raw(spark, "player_loads", rows).repartition(3)
    staged = staging.stage_players(loads)
    want = rows_of(players.current_players(loads))
    assert len(want) == 7
    assert rows_of(players.current_of_staged(staged)) == want
    assert rows_of(players.player_names(players.current_of_staged(staged))) == rows_of(players.player_names(loads))

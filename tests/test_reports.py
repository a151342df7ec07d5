"""The rebuild job, the mart report and title case, each against an independent answer."""

from __future__ import annotations

import datetime
import os
import tempfile
import unicodedata

from pyspark.sql import functions as F

from tests.conftest import rows_of
from touchline.plans import league_jobs, load_jobs, quality_jobs, refresh
from touchline.sources.tables import read_ingested


def python_title(text: str) -> str:
    out, previous_letter = [], False
    for ch in text:
        letter = unicodedata.category(ch).startswith("L")
        out.append((ch.lower() if previous_letter else ch.upper()) if letter else ch)
        previous_letter = letter
    return "".join(out)


def test_title_case_matches_a_character_walk(spark, sf_small):
    rows = league_jobs.club_name_title_case(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert r["title"] == python_title(r["name"]), r["name"]


def test_mart_report_counts_match_direct_filters(spark, sf_small):
    report = {(r["table"], r["column"], r["check"]): r["failures"]
              for r in quality_jobs.mart_quality_report(spark, sf_small).collect()}
    assert len(report) == 35
    marts = {
        "match_results": league_jobs.match_results(spark, sf_small),
        "standings": league_jobs.standings(spark, sf_small),
        "injury_news": league_jobs.injury_news(spark, sf_small),
        "team_of_week": league_jobs.team_of_week(spark, sf_small),
        "goal_difference": league_jobs.goal_difference(spark, sf_small),
        "transfers_in": league_jobs.transfers_in(spark, sf_small),
    }
    for (table, column, check), failures in report.items():
        if table not in marts:
            continue
        df = marts[table]
        if check == "not_null":
            assert failures == df.filter(F.col(column).isNull()).count(), (table, column)
        else:
            dupes = (df.filter(F.col(column).isNotNull())
                     .groupBy("league_id", "edition", column).count().filter("count > 1").count())
            assert failures == dupes, (table, column)


def test_refresh_writes_every_layer(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    target = tempfile.mkdtemp(prefix="refresh-")
    summary = {r["table"]: r for r in refresh.refresh_marts(spark, folder, target=target).collect()}
    for name in ("stage_matches", "standings", "player_sheet", "player_fixtures", "team_of_week",
                 "staging_quality_report", "mart_quality_report"):
        assert name in summary
    written = spark.read.parquet(summary["standings"]["path"])
    assert rows_of(written) == rows_of(league_jobs.standings(spark, folder))
    assert summary["staging_quality_report"]["flagged"] >= 0
    again = {r["table"]: r for r in refresh.refresh_marts(spark, folder, target=target).collect()}
    assert spark.read.parquet(again["player_fixtures"]["path"]).count() == \
        spark.read.parquet(summary["player_fixtures"]["path"]).count()
    versions = [r for r in refresh.refresh_marts(spark, folder, target=target).collect()
                if r["layer"] == "history"]
    history = spark.read.parquet(versions[0]["path"])
    assert history.filter(F.col("valid_to").isNull()).count() == \
        spark.read.parquet(summary["team_of_week"]["path"]).count()


def test_health_view_agrees_with_the_reports(spark, sf_small):
    health = {(r["league_id"], r["edition"]): r
              for r in quality_jobs.data_quality_dashboard(spark, sf_small).collect()}
    inventory = {(r["league_id"], r["edition"]): r
                 for r in quality_jobs.load_inventory(spark, sf_small).collect()}
    assert health.keys() == inventory.keys()
    orphans, replays = {}, {}
    for r in quality_jobs.orphan_references(spark, sf_small).collect():
        orphans[(r["league_id"], r["edition"])] = orphans.get((r["league_id"], r["edition"]), 0) + r["n_rows"]
    for r in quality_jobs.replayed_batches(spark, sf_small).collect():
        replays[(r["league_id"], r["edition"])] = replays.get((r["league_id"], r["edition"]), 0) + 1
    for key, row in health.items():
        assert row["n_loads"] == inventory[key]["n_loads"]
        assert row["n_late_loads"] == inventory[key]["n_late"]
        assert row["orphan_rows"] == orphans.get(key, 0)
        assert row["replayed_batches"] == replays.get(key, 0)
        assert row["healthy"] == (row["staging_failures"] + row["mart_failures"]
                                  + row["orphan_rows"] + row["replayed_batches"] == 0)
    staging_total = sum(r["failures"] for r in quality_jobs.staging_quality_report(spark, sf_small).collect())
    assert sum(r["staging_failures"] for r in health.values()) == staging_total


def test_only_editions_with_new_loads_are_rebuilt(spark, data_dir):
    folder, as_of = os.path.join(data_dir, "sf0.001"), datetime.datetime(2025, 6, 1)
    target, new, whole = (tempfile.mkdtemp(prefix=f"refresh-{kind}-") for kind in ("changed", "loads", "whole"))
    every = refresh.refresh_changed(spark, folder, target, as_of)
    assert every.count() == spark.read.parquet(f"{folder}/feed_loads.parquet").select("league_id", "edition").distinct().count()
    assert refresh.refresh_changed(spark, folder, target, as_of).count() == 0
    load_jobs.ingest_landed_files(spark, folder, new)
    touched = {tuple(r) for t in ("feed_loads", "fixture_loads")
               for r in read_ingested(spark, new, t).select("league_id", "edition").distinct().collect()}
    changed = refresh.refresh_changed(spark, folder, target, as_of, ingested=new)
    assert {tuple(r) for r in changed.collect()} == touched and len(touched) < every.count()
    refresh.refresh_marts(spark, folder, whole, as_of, ingested=new)
    for layer, name in (("staging", "stage_players"), ("marts", "standings"), ("marts", "injury_news"), ("marts", "match_results"),
                        ("fact", "player_fixtures")):
        want = spark.read.parquet(f"{whole}/{layer}/{name}").drop("_load_id" if layer == "fact" else "")
        got = refresh.read_built(spark, target, layer, name).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty(), name
        rebuilt = spark.read.parquet(f"{target}/{layer}/{name}/run=2").select("league_id", "edition").distinct().collect()
        assert {tuple(r) for r in rebuilt} <= touched, name
    rows = refresh.read_built(spark, target, "history", "team_of_week")
    assert {tuple(r) for r in rows.select("league_id", "edition").distinct().collect()} >= {
        tuple(r) for r in refresh.read_built(spark, target, "marts", "team_of_week").select("league_id", "edition").distinct().collect()}


def test_quality_checks_stage_only_the_player_columns_they_read(spark, sf_small):
    whole = quality_jobs.LeagueData(spark, sf_small)
    narrow = quality_jobs.LeagueData(spark, sf_small, player_columns=quality_jobs.CHECKED_PLAYER_COLUMNS)
    assert len(narrow.current.columns) == len(narrow.staged_players.columns) == 13 < len(whole.current.columns)
    for mart in ("injuries", "team_of_week"):
        assert getattr(narrow, mart).exceptAll(getattr(whole, mart)).isEmpty()
        assert getattr(whole, mart).exceptAll(getattr(narrow, mart)).isEmpty()

"""Landed-file ingest: nested documents round-trip into raw tables, bad files are
quarantined, and re-running changes nothing."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

from pyspark.sql import functions as F

from touchline.plans import league_jobs, refresh
from touchline.sources import ingest, landing
from touchline.sources.tables import read_ingested

UTC = datetime.timezone.utc

# Payloads below are made up for the test.
TEAMS = [{"id": 1, "code": 101, "name": "Alder", "short_name": "ALD", "pulse_id": 7, "strength": 3},
         {"id": 2, "code": 102, "name": "Bírch-Ôak", "short_name": "BIR", "pulse_id": 8, "strength": 4}]
ELEMENTS = [{"id": 10, "team": 1, "team_code": 101, "element_type": 2, "web_name": "O'Neil",
             "second_name": "O'Neil", "news": "", "news_added": "2025-09-01T10:00:00Z",
             "now_cost": 55, "total_points": 12, "event_points": 3, "minutes": 180,
             "expected_goals": "0.41", "transfers_in_event": 9, "team_join_date": "2025-07-01"},
            {"id": 11, "team": 2, "team_code": 102, "element_type": 3, "web_name": "Zé",
             "second_name": None, "news": "Knee injury", "now_cost": 60, "total_points": 4}]
EVENTS = [{"id": 1, "name": "Gameweek 1", "deadline_time": "2025-08-15T17:30:00Z", "finished": True,
           "chip_plays": [{"chip_name": "bboost", "num_played": 5}, {"chip_name": "3xc", "num_played": 2}],
           "top_element_info": {"id": 10, "points": 3}},
          {"id": 2, "name": "Gameweek 2", "deadline_time": "2025-08-22T17:30:00Z", "finished": False,
           "chip_plays": []}]
DOC = {"game_settings": {"squad_squadsize": 15, "percentile_ranks": [1, 5],
                         "league_h2h_tiebreak_stats": ["+goals_scored"]},
       "teams": TEAMS, "elements": ELEMENTS,
       "element_types": [{"id": 2, "plural_name": "Defenders", "singular_name": "Defender"}],
       "element_stats": [{"label": "Minutes played", "name": "minutes"}],
       "events": EVENTS, "total_players": 1000}
FIXTURES = [{"code": 5001, "event": 1, "team_h": 1, "team_a": 2, "team_h_score": 2, "team_a_score": 0,
             "finished": True, "kickoff_time": "2025-08-16T14:00:00Z"},
            {"code": 5002, "event": None, "team_h": 2, "team_a": 1, "kickoff_time": None}]


def landed_rows():
    boot = json.dumps(DOC, ensure_ascii=True) + "\n" + json.dumps(DOC, ensure_ascii=False) + "\n\n"
    fixtures = json.dumps(FIXTURES)
    bad_json = json.dumps(DOC)[:200]
    bad_type = json.dumps([{**FIXTURES[0], "team_h_score": "2"}])
    base = "landing/league=9/edition=2025"
    t = datetime.datetime(2025, 9, 1, tzinfo=UTC)
    return [
        (f"{base}/fixtures/20250901T000100Z-0001.json", "fixtures", 9, t + datetime.timedelta(minutes=2),
         len(fixtures.encode()), fixtures),
        (f"{base}/bootstrap/20250901T000000Z-0000.jsonl", "bootstrap", 9, t, len(boot.encode()), boot),
        (f"{base}/bootstrap/20250901T000200Z-0002.jsonl", "bootstrap", 9, t + datetime.timedelta(minutes=3),
         len(bad_json.encode()), bad_json),
        (f"{base}/fixtures/20250901T000300Z-0003.json", "fixtures", 9, t + datetime.timedelta(minutes=4),
         len(bad_type.encode()), bad_type),
    ]


def landed_frame(spark):
    return spark.createDataFrame(
        landed_rows(), "path string, feed string, league_id bigint, landed_at timestamp, "
                       "size_bytes bigint, body string")


def test_inspect_counts_and_reasons(spark):
    rows = {r["path"].rsplit("/", 1)[1]: r for r in
            landing.inspect_payloads(landed_frame(spark)).select(
                "path", "status", "reason", "inspection.*").collect()}
    boot = rows["20250901T000000Z-0000.jsonl"]
    assert (boot["status"], boot["n_teams"], boot["n_elements"], boot["n_events"],
            boot["n_chip_plays"]) == ("loaded", 4, 4, 4, 4)
    assert rows["20250901T000200Z-0002.jsonl"]["reason"] == "invalid_json"
    assert rows["20250901T000300Z-0003.json"]["reason"] == "type_mismatch"
    assert rows["20250901T000100Z-0001.json"]["n_fixtures"] == 2


def test_drift_reports_new_fields_and_text_numbers(spark):
    drift = {(r["entity"], r["field"], r["kind"]): r["n_objects"]
             for r in landing.detect_schema_drift(landed_frame(spark)).collect()}
    assert drift[("element", "team_join_date", "new_field")] == 2
    assert drift[("fixture", "team_h_score", "type_mismatch")] == 1


def test_flatten_keeps_text_exactly(spark):
    rows = landing.flatten_landed_players(landed_frame(spark)).orderBy("line_no", "list_idx").collect()
    assert [(r["line_no"], r["list_idx"], r["id"]) for r in rows] == [(1, 0, 10), (1, 1, 11), (2, 0, 10), (2, 1, 11)]
    assert rows[1]["web_name"] == rows[3]["web_name"] == "Zé"
    assert rows[0]["news_added"] == datetime.datetime(2025, 9, 1, 10, 0)
    assert rows[0]["expected_goals"] == "0.41" and rows[0]["team_join_date"] == "2025-07-01"
    assert rows[0]["edition"] == 2025


def test_ingest_round_trip_and_rerun(spark):
    target = tempfile.mkdtemp(prefix="ingest-test-")
    landed = landed_frame(spark)
    report = {r["path"].rsplit("/", 1)[1]: r for r in
              ingest.ingest_landed_files(spark, landed, target, base_load_id=40).collect()}
    assert report["20250901T000000Z-0000.jsonl"]["load_id"] == 41
    assert report["20250901T000100Z-0001.json"]["load_id"] == 42
    assert report["20250901T000200Z-0002.jsonl"]["load_id"] is None
    assert report["20250901T000300Z-0003.json"]["n_fixtures"] is None

    clubs = spark.read.parquet(f"{target}/club_loads")
    got = sorted((r["id"], r["code"], r["name"], r["_list_idx"]) for r in clubs.collect())
    assert got == [(1, 101, "Alder", 0), (1, 101, "Alder", 0), (2, 102, "Bírch-Ôak", 1),
                   (2, 102, "Bírch-Ôak", 1)]
    roots = spark.read.parquet(f"{target}/feed_loads")
    assert roots.count() == 2
    parents = {r["_row_id"] for r in roots.collect()}
    assert {r["_parent_id"] for r in clubs.collect()} == parents
    assert roots.first()["loaded_at"] == datetime.datetime(2025, 9, 1, 0, 0)
    games = spark.read.parquet(f"{target}/gameweek_loads")
    chips = games.select(F.explode("chip_plays")).count()
    assert chips == 4
    fixtures = spark.read.parquet(f"{target}/fixture_loads").orderBy("code").collect()
    assert [(r["code"], r["event"], r["_load_id"]) for r in fixtures] == [(5001, 1, 42), (5002, None, 42)]
    assert fixtures[0]["load_date"] == datetime.datetime(2025, 9, 1, 0, 2)
    players = spark.read.parquet(f"{target}/player_loads")
    assert "team_join_date" in players.columns

    again = ingest.ingest_landed_files(spark, landed, target, base_load_id=40)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(
        map(tuple, ingest.ingest_landed_files(spark, landed, target, 40).collect()), key=str)
    assert spark.read.parquet(f"{target}/club_loads").count() == 4
    assert spark.read.parquet(f"{target}/_quarantine").count() == 2
    assert len(os.listdir(f"{target}/fixture_loads")) >= 1


def test_step_killed_before_its_manifest_is_rerun_without_duplicates(spark, monkeypatch):
    from pyspark.sql import DataFrameWriter

    target = tempfile.mkdtemp(prefix="ingest-crash-")
    landed = landed_frame(spark)
    real = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if str(path).endswith("/_manifest"):
            raise RuntimeError("executor lost")  # the failure is made up for the test
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    try:
        ingest.ingest_landed_files(spark, landed, target, base_load_id=40)
    except RuntimeError:
        pass
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    # A file with an earlier landing time arrives before the step is run again.
    path, feed, league, at, size, body = landed_rows()[1]
    early = (path.replace("0000.jsonl", "0009.jsonl"), feed, league, at - datetime.timedelta(days=1), size, body)
    landed = landed.union(spark.createDataFrame([early], landed.schema))
    report = ingest.ingest_landed_files(spark, landed, target, base_load_id=40)
    ids = {r["path"][-10:]: r["load_id"] for r in report.collect() if r["load_id"] is not None}
    assert ids == {"0000.jsonl": 41, "-0001.json": 42, "0009.jsonl": 43}
    assert spark.read.parquet(f"{target}/feed_loads").count() == 4
    assert spark.read.parquet(f"{target}/club_loads").count() == 8
    assert spark.read.parquet(f"{target}/fixture_loads").count() == 2


def test_unknown_fields_become_columns_of_every_table(spark):
    doc = {**DOC, "season_motto": "made up"}
    for array in ("teams", "elements", "element_types", "events"):
        doc[array] = [{**item, "extra": f"of {array}"} for item in DOC[array]]
    fixtures = [{**f, "extra": "of fixtures"} for f in FIXTURES]
    rows = landed_rows()
    new = [("landing/league=9/edition=2025/bootstrap/20250902T000000Z-0005.jsonl", "bootstrap", 9, rows[0][3], 1,
            json.dumps(doc) + "\r\n\r\n" + json.dumps(doc) + "\r\n"),
           ("landing/league=9/edition=2025/fixtures/20250902T000000Z-0006.json", "fixtures", 9, rows[0][3], 1, json.dumps(fixtures))]
    target = tempfile.mkdtemp(prefix="ingest-fields-")
    landed = landed_frame(spark)
    ingest.ingest_landed_files(spark, landed, target)
    ingest.ingest_landed_files(spark, landed.union(spark.createDataFrame(new, landed.schema)), target)
    for table, column, value in (("feed_loads", "season_motto", "made up"), ("club_loads", "extra", "of teams"),
                                 ("player_loads", "extra", "of elements"), ("position_loads", "extra", "of element_types"),
                                 ("gameweek_loads", "extra", "of events"), ("fixture_loads", "extra", "of fixtures")):
        got = read_ingested(spark, target, table).select("_load_id", column).distinct().collect()
        assert {r[1] for r in got if r[0] <= 2} == {None} and {r[1] for r in got if r[0] > 2} == {value}
    # Blank lines that end in a carriage return are no documents.
    assert read_ingested(spark, target, "feed_loads").where("_load_id > 2").count() == 2
    assert read_ingested(spark, target, "other_loads") is None


def test_new_fields_named_like_columns_do_not_stop_the_step(spark):
    # Field names made up to clash with columns, with each other, and with SQL.
    odd = {"Name": "upper", "league_id": 5, "Extra": None, "extra": "x", "EXTRA": "y", "a.b`c d": 1, "_ROW_ID": "r"}
    doc = {**DOC, "Teams": "text", "Edition": 3, **odd}
    for array in ("teams", "elements", "element_types", "events"):
        doc[array] = [{**odd, **item} for item in DOC[array]]
    rows = landed_rows()
    new = [("landing/league=9/edition=2025/bootstrap/20250902T000000Z-0005.jsonl", "bootstrap", 9, rows[0][3], 1, json.dumps(doc)),
           ("landing/league=9/edition=2025/fixtures/20250902T000000Z-0006.json", "fixtures", 9, rows[0][3], 1,
            json.dumps([{**f, **odd} for f in FIXTURES]))]
    target = tempfile.mkdtemp(prefix="ingest-names-")
    landed = landed_frame(spark)
    report = ingest.ingest_landed_files(spark, landed.union(spark.createDataFrame(new, landed.schema)), target)
    assert sorted(r.status for r in report.collect()) == ["loaded"] * 4 + ["rejected"] * 2
    for table in ("feed_loads", "club_loads", "player_loads", "position_loads", "gameweek_loads", "fixture_loads"):
        got = {tuple(r) for r in read_ingested(spark, target, table).select("league_id", "league_id_", "extra", "`a.b``c d`").collect()}
        assert got == {(9, None, None, None), (9, "5", "y", "1")}, table
    clubs = read_ingested(spark, target, "club_loads")
    assert {tuple(r) for r in clubs.where("league_id_ = 5").select("name", "name_").collect()} == {
        ("Alder", "upper"), ("Bírch-Ôak", "upper")}
    assert read_ingested(spark, target, "feed_loads").where("teams_ = 'text' AND edition_ = '3' AND edition = 2025").count() == 1


def test_fetch_times_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    path = spark.createDataFrame([("x/20240317T191400Z.json",)], "path string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        seconds = path.select(landing.fetched_at("path", F.lit(None)).cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == datetime.datetime(2024, 3, 17, 19, 14, tzinfo=UTC).timestamp()


def test_landed_results_reach_the_standings(spark, sf_small):
    target = tempfile.mkdtemp(prefix="landed-")
    before = {tuple(r) for r in league_jobs.standings(spark, sf_small).collect()}
    after = refresh.land_and_refresh(spark, sf_small, target)
    rows = {tuple(r) for r in after.collect()}
    loaded = read_ingested(spark, f"{target}/raw", "fixture_loads")
    touched = {tuple(r) for r in loaded.select("league_id", "edition").distinct().collect()}
    touched |= {tuple(r) for r in read_ingested(spark, f"{target}/raw", "feed_loads").select("league_id", "edition").distinct().collect()}
    assert touched and rows != before
    assert {r for r in rows if r[:2] not in touched} == {r for r in before if r[:2] not in touched}

"""The checked build and the dashboards' tables, against answers worked out from the plain marts."""

from __future__ import annotations

import os
import tempfile
import threading
from collections import Counter

import pytest

from tests.test_reports import python_title
from touchline.plans import checked_build, dashboard, league_jobs, quality_jobs, refresh
from touchline.sources.tables import RawTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir, odd_dir):
    return odd_dir if request.param == "odd" else os.path.join(data_dir, request.param)


def test_build_skips_what_reads_a_failed_table(spark, folder):
    target = tempfile.mkdtemp(prefix="build-")
    rows = {r["table"]: r for r in checked_build.build_with_assertions(spark, folder, target).collect()}
    assert len(rows) == 23
    broken = Counter()
    for r in quality_jobs.staging_quality_report(spark, folder).collect():
        broken[r["table"]] += r["failures"] > 0
    for name, row in rows.items():
        reads = checked_build.READS.get(name, ())
        assert (row["status"] == "skipped") == any(rows[t]["status"] != "passed" for t in reads)
        assert os.path.isdir(f"{target}/{name}") == (row["status"] != "skipped")
        assert (row["failed_checks"] is None) == (row["status"] == "skipped")
        if name.startswith("stage_"):
            assert row["failed_checks"] == broken[name]
        if row["status"] != "skipped":
            assert (row["status"] == "failed") == (row["failed_checks"] > 0)


def test_offending_rows_can_be_read_back(spark, folder):
    target = tempfile.mkdtemp(prefix="quarantine-")
    found = checked_build.quarantine_failures(spark, folder, target).collect()
    failures = Counter()
    for table in {r["table"] for r in found}:
        of_table = [r for r in found if r["table"] == table]
        assert sum(r["n_rows"] for r in of_table) == spark.read.parquet(f"{target}/{table}").count()
        apart = checked_build.quarantined(spark, target, table)
        assert set(spark.read.parquet(f"{target}/{table}").columns) | {"broken"} == set(apart.columns)
        got = Counter(tuple(r) for r in apart.select("league_id", "edition", "broken").collect())
        assert got == Counter({(r["league_id"], r["edition"], r["broken"]): r["n_rows"] for r in of_table if r["broken"]})
        for r in of_table:
            for label in filter(None, r["broken"].split(",")):
                failures[table, label] += r["n_rows"]
    for r in quality_jobs.staging_quality_report(spark, folder).collect():
        assert failures[r["table"], f"{r['column']}:{r['check']}"] == r["failures"]


def test_dashboard_choices_count_the_rows_shown(spark, folder):
    target = tempfile.mkdtemp(prefix="dashboard-")
    found = {tuple(r)[:5]: r["n_rows"] for r in dashboard.dashboard_tables(spark, folder, target).collect()}
    want = Counter()
    for name, job in (("player_sheet", league_jobs.player_sheet), ("injury_news", league_jobs.injury_news),
                      ("team_of_week", league_jobs.team_of_week), ("match_results", league_jobs.match_results)):
        columns = dashboard.CLUB_COLUMNS[name]
        rows = job(spark, folder).select("league_id", "edition", "season", *columns).collect()
        assert spark.read.parquet(f"{target}/{name}").count() == len(rows)
        for r in rows:
            if r["season"] is not None:
                titles = {python_title(r[c]) for c in columns if r[c] is not None}
                want.update((r["league_id"], r["edition"], name, r["season"], club) for club in titles | {"All"})
    assert found == want


def test_independent_tables_are_written_at_the_same_time():
    both = threading.Barrier(2, timeout=20)

    def put(layer, name, rows):
        both.wait()
        return f"{layer}/{name}: {rows}"
    assert refresh._put_all(put, "marts", {"b": 1, "a": 2}) == {"b": "marts/b: 1", "a": "marts/a: 2"}


def test_marts_take_players_from_the_staged_table(spark, data_dir):
    # Raw player rows are the widest and most; each table that reads them sorts them all again.
    readers = []

    def put(layer, name, rows):
        if any("player_loads" in file for file in rows.inputFiles()):
            readers.append(name)
        return spark.createDataFrame([], rows.schema)
    refresh._build(RawTables(spark, os.path.join(data_dir, "sf0.001")), None, put)
    assert readers == ["stage_players"]


def test_checked_marts_take_players_from_the_staged_table(spark, data_dir):
    d = league_jobs.LeagueData(spark, os.path.join(data_dir, "sf0.001"), materialize=True)
    built = {}
    readers = []
    for name, compute in checked_build._builders(d, built).items():
        rows = compute()
        if any("player_loads" in file for file in rows.inputFiles()):
            readers.append(name)
        built[name] = spark.createDataFrame([], rows.schema)
    assert readers == ["stage_players"]
    assert "current" not in vars(d)


def test_dashboards_sort_raw_player_rows_once(spark, data_dir, monkeypatch):
    readers = []
    stage = league_jobs.LeagueData._staged

    def noted(self, name, rows):
        if any("player_loads" in file for file in rows.inputFiles()):
            readers.append(name)
        return stage(self, name, rows)
    monkeypatch.setattr(league_jobs.LeagueData, "_staged", noted)
    dashboard.dashboard_tables(spark, os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="dashboard-"))
    assert readers == ["staged_players"]

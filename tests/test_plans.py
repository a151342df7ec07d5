"""Physical-plan checks: what the jobs must never plan, whatever the data size."""

from __future__ import annotations

import os

import pytest

from touchline.plans import league_jobs, load_jobs, quality_jobs

READ_ONLY_JOBS = {
    **{n: getattr(league_jobs, n) for n in (
        "standings", "match_results", "goal_difference", "standings_by_gameweek", "team_of_week",
        "transfers_in", "player_fixtures", "player_sheet", "top_players", "injury_feed",
        "recent_matches", "form_guide", "head_to_head", "gameweek_summary", "chip_usage",
        "player_change_history", "points_percentiles", "filter_options", "lineup",
        "player_form", "captain_returns", "league_table", "fact_leaders")},
    **{n: getattr(quality_jobs, n) for n in (
        "staging_quality_report", "orphan_references", "replayed_batches", "load_inventory")},
    **{n: getattr(load_jobs, n) for n in ("fixture_reschedules", "new_fixture_batches")},
}
LIMITED = ("team_of_week", "top_players", "recent_matches", "form_guide", "injury_feed",
           "standings", "current_players")
FORBIDDEN = ("SinglePartition", "CartesianProduct", "BroadcastNestedLoopJoin",
             "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_no_single_task_stage_cross_join_or_python(spark, folder, name):
    plan = _plan(READ_ONLY_JOBS[name](spark, folder))
    assert not [f for f in FORBIDDEN if f in plan], plan


@pytest.mark.parametrize("name", LIMITED)
def test_first_rows_are_cut_before_the_shuffle(spark, folder, name):
    job = getattr(league_jobs, name)
    assert "WindowGroupLimit" in _plan(job(spark, folder))


def test_scans_read_only_needed_columns(spark, folder):
    plan = league_jobs.standings(spark, folder)._jdf.queryExecution().executedPlan().toString()
    player_plan = league_jobs.team_of_week(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "player_loads" not in plan
    assert "first_name" not in player_plan and "news_added" not in player_plan


def test_standings_read_the_fixtures_once(spark, folder):
    scans = [line for line in _plan(league_jobs.standings(spark, folder)).splitlines()
             if "FileScan" in line and "fixture_loads" in line]
    assert len(scans) == 1


def test_python_only_validates_landed_files(spark, folder):
    assert "ArrowEvalPython" in _plan(load_jobs.reject_invalid_payloads(spark, folder))

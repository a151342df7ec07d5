"""Landed-file parsing against a plain-Python parse of the same bodies."""

from __future__ import annotations

import datetime
import json
import os
import re

import pytest

from touchline.plans import load_jobs

UTC = datetime.timezone.utc


def _ts(text):
    if text is None:
        return None
    return datetime.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)


def _loadable(spark, folder, feed):
    rejected = {r["path"] for r in load_jobs.reject_invalid_payloads(spark, folder).collect()}
    rows = spark.read.parquet(os.path.join(folder, "landed_files.parquet")).collect()
    return [r for r in rows if r["feed"] == feed and r["path"] not in rejected]


@pytest.fixture(params=["small", "odd"])
def folder(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def _naive(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def test_fixtures_match_python_parse(spark, folder):
    want = []
    for f in _loadable(spark, folder, "fixtures"):
        edition = int(re.search(r"edition=(\d+)", f["path"]).group(1))
        for i, item in enumerate(json.loads(f["body"])):
            want.append((f["path"], i, f["league_id"], edition, item.get("code"), item.get("id"),
                         item.get("event"), _ts(item.get("kickoff_time")), item.get("finished"),
                         item.get("started"), item.get("team_h"), item.get("team_a"),
                         item.get("team_h_score"), item.get("team_a_score"), _naive(f["landed_at"])))
    got = [tuple(_naive(v) for v in r) for r in load_jobs.parse_landed_fixtures(spark, folder).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_players_match_python_parse(spark, folder):
    fields = ("id", "team", "team_code", "element_type", "web_name", "second_name", "news",
              "news_added", "now_cost", "total_points", "event_points", "minutes",
              "expected_goals", "transfers_in_event", "team_join_date")
    want = []
    for f in _loadable(spark, folder, "bootstrap"):
        edition = int(re.search(r"edition=(\d+)", f["path"]).group(1))
        lines = [line for line in f["body"].split("\n") if line.strip()]
        for n, line in enumerate(lines, start=1):
            for i, p in enumerate(json.loads(line).get("elements") or []):
                values = [p.get(k) for k in fields]
                values[fields.index("news_added")] = _ts(p.get("news_added"))
                want.append((f["path"], n, i, f["league_id"], edition, *values))
    got = [tuple(_naive(v) for v in r) for r in load_jobs.flatten_landed_players(spark, folder).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)

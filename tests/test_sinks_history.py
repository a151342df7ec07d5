"""Guarded append, high-water reads, versioned merges and type-2 history."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchline.operators import history
from touchline.sources import sinks


MERGED = "league_id bigint, id bigint, v string, _load_id bigint, _list_idx int"


def _merge_rules():
    """Keys, order and parts of the merged tables."""
    return ["league_id", "id"], [F.col("_load_id").desc(), F.col("_list_idx").desc()], ["league_id"]


def test_append_checked_replaces_a_replayed_load_and_refuses_schema_change(spark):
    target = tempfile.mkdtemp(prefix="fact-test-") + "/fact"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x bigint, y string")
    assert sinks.append_checked(spark, rows, target, 7).count() == 2
    assert sinks.append_checked(spark, rows, target, 7).count() == 2
    assert sinks.append_checked(spark, rows, target, 8).count() == 4
    wider = rows.withColumn("z", F.lit(1))
    with pytest.raises(sinks.SchemaChanged):
        sinks.append_checked(spark, wider, target, 9)
    assert spark.read.parquet(target).count() == 4


def test_newer_than(spark):
    source = spark.createDataFrame([(1,), (2,), (3,)], "_load_id bigint")
    empty = spark.createDataFrame([], "_load_id bigint")
    assert sinks.newer_than(source, None).count() == 3
    assert sinks.newer_than(source, empty).count() == 3
    held = spark.createDataFrame([(2,)], "_load_id bigint")
    assert [r[0] for r in sinks.newer_than(source, held).collect()] == [3]


def test_merge_is_idempotent_and_ignores_older_loads(spark):
    root = tempfile.mkdtemp(prefix="merge-test-") + "/players"
    new = spark.createDataFrame([(1, 1, "new", 5, 0), (1, 2, "only", 5, 1)], MERGED)
    old = spark.createDataFrame([(1, 1, "old", 3, 0), (1, 3, "late", 2, 0)], MERGED)
    sinks.merge_into(spark, new, root, *_merge_rules())
    sinks.merge_into(spark, new, root, *_merge_rules())
    out = sinks.merge_into(spark, old, root, *_merge_rules())
    assert out.schema.names == new.schema.names
    assert sorted((r["id"], r["v"]) for r in out.collect()) == [(1, "new"), (2, "only"), (3, "late")]


def test_merge_rewrites_only_the_parts_it_touches(spark, monkeypatch):
    monkeypatch.setattr(sinks, "WHOLE_EVERY", 4)
    root = tempfile.mkdtemp(prefix="merge-test-") + "/players"
    want, parts = {}, []
    for load in range(1, 11):
        rows = [(load % 3, i, f"load {load}", load, 0) for i in range(load % 4, 6)]
        out = sinks.merge_into(spark, spark.createDataFrame(rows, MERGED), root, *_merge_rules())
        want |= {(league, i): v for league, i, v, _, _ in rows}
        assert {(r["league_id"], r["id"]): r["v"] for r in out.collect()} == want
        assert out.count() == len(want)
        parts.append(len([n for n in os.listdir(sinks.latest_version(spark, root)) if n.startswith("league_id=")]))
    assert parts == [1, 1, 1, 3, 1, 1, 1, 3, 1, 1]


def test_only_unseen_loads_are_merged(spark):
    root = tempfile.mkdtemp(prefix="merge-test-") + "/players"
    rows = [(league, i, f"load {load}", load, 0) for league in (1, 2) for load in (2, 4, 6) for i in range(load)]
    source = spark.createDataFrame(rows, MERGED)
    sinks.merge_new_loads(spark, source.where("_load_id != 4"), root, *_merge_rules())
    first = sinks.latest_version(spark, root)
    again = sinks.merge_new_loads(spark, source.where("_load_id != 4"), root, *_merge_rules())
    assert sinks.latest_version(spark, root) == first and again.count() == 12
    late = rows + [(2, 9, "late", 1, 0)]
    out = sinks.merge_new_loads(spark, spark.createDataFrame(late, MERGED), root, *_merge_rules())
    assert sorted((r["league_id"], r["id"], r["v"]) for r in out.collect()) == sorted(
        [(league, i, "load 6") for league in (1, 2) for i in range(6)] + [(2, 9, "late")])


def _team(spark, rows):
    return spark.createDataFrame(
        rows, "league_id bigint, edition bigint, pos string, player_name string, club string, "
              "points bigint, gameweek bigint, season string, id bigint")


def test_team_history_closes_changed_rows_and_opens_new_ones(spark):
    eleven = [(1, 2025, "Defender", f"P{i}", "Alder", 5, 3, "2025-2026", i) for i in range(11)]
    t1 = datetime.datetime(2025, 9, 1)
    t2 = datetime.datetime(2025, 9, 8)
    empty = spark.createDataFrame([], _team(spark, eleven).schema.add("valid_from", "timestamp")
                                  .add("valid_to", "timestamp"))
    first = history.team_of_week_history(empty, _team(spark, eleven), t1)
    assert first.filter(F.col("valid_to").isNull()).count() == 11
    changed = eleven[:9] + [(1, 2025, "Forward", "New", "Birch", 9, 3, "2025-2026", 99),
                            (1, 2025, "Defender", "P10", "Alder", 8, 3, "2025-2026", 10)]
    second = history.team_of_week_history(first, _team(spark, changed), t2)
    closed = second.filter(F.col("valid_to") == F.lit(t2))
    opened = second.filter(F.col("valid_from") == F.lit(t2))
    assert closed.count() == 2 and opened.count() == 2
    assert second.filter(F.col("valid_to").isNull()).count() == 11
    third = history.team_of_week_history(second, _team(spark, changed), datetime.datetime(2025, 9, 15))
    assert sorted(map(tuple, third.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)


def test_csv_export_reads_back_the_same_rows(spark, odd_dir):
    from touchline.plans import load_jobs

    target = tempfile.mkdtemp(prefix="csv-test-") + "/sheet"
    back = load_jobs.export_player_sheet_csv(spark, odd_dir, target=target)
    sheet = load_jobs.LeagueData(spark, odd_dir).sheet.select(*back.columns)
    assert back.schema == sheet.schema
    assert back.exceptAll(sheet).count() == 0 and sheet.exceptAll(back).count() == 0
    part = next(n for n in sorted(os.listdir(target)) if n.endswith(".csv"))
    with open(os.path.join(target, part), encoding="utf-8") as handle:
        assert handle.readline().rstrip("\n") == ",".join(back.columns)


def test_fact_append_replay_adds_nothing(spark, data_dir):
    from touchline.plans import load_jobs

    folder = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="fact-replay-") + "/fact"
    first = load_jobs.append_player_fixture_fact(spark, folder, target=target).count()
    again = load_jobs.append_player_fixture_fact(spark, folder, target=target)
    assert again.count() == first
    assert again.columns[-1] == "_load_id"


def test_csv_keeps_white_space_and_tells_empty_from_null(spark):
    rows = [(1, ""), (2, None), (3, "  two before"), (4, "two after  "), (5, 'a "quoted", text\nin two lines'), (6, " ")]
    df = spark.createDataFrame(rows, "id int, text string")
    target = tempfile.mkdtemp(prefix="csv-test-") + "/texts"
    sinks.export_csv(df, target)
    assert sorted(map(tuple, sinks.read_csv(spark, target, df.schema).collect())) == rows


def test_only_loads_that_are_newest_for_some_key_are_merged(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="merge-test-") + "/players"
    # Player 7 left after load 2; every other player is in all loads.
    rows = [(1, i, f"load {load}", load, 0) for load in (1, 2, 3, 4) for i in (1, 2)] + [(1, 7, "left", 2, 0)]
    merged = []
    merge = sinks.merge_into
    monkeypatch.setattr(sinks, "merge_into", lambda spark, batch, *rest: merged.append(
        {r["_load_id"] for r in batch.collect()}) or merge(spark, batch, *rest))
    out = sinks.merge_new_loads(spark, spark.createDataFrame(rows, MERGED), root, *_merge_rules())
    assert merged == [{2, 4}]
    assert sorted((r["id"], r["v"]) for r in out.collect()) == [(1, "load 4"), (2, "load 4"), (7, "left")]

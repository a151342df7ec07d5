"""Nested documents built from the raw tables come back as the same flat rows."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import clubs, fixtures, gameweeks
from tests.test_standings_example import CLUBS, FIXTURES
from touchline.operators import league, serving, staging
from touchline.sources import normalize

CLUB_FIELDS = ["id", "code", "name", "short_name", "pulse_id", "strength"]


def test_nested_clubs_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    club_rows = spark.read.parquet(f"{folder}/club_loads.parquet")
    docs = (club_rows.groupBy("_load_id", "_parent_id")
            .agg(F.array_sort(F.collect_list(F.struct("_list_idx", *CLUB_FIELDS))).alias("items"))
            .select(F.to_json(F.struct(F.col("_load_id").alias("Load ID"), F.col("_parent_id").alias("root"),
                                       F.transform("items", lambda i: i.dropFields("_list_idx"))
                                       .alias("teams"))).alias("value")))
    out = tempfile.mkdtemp(prefix="nested-")
    docs.write.mode("overwrite").text(out)
    read = normalize.normalize_names(normalize.read_json_lines(spark, out))
    assert "load_id" in read.columns
    roots = normalize.add_lineage(read.withColumnRenamed("load_id", "_load_id"), ["root"])
    tables = normalize.split_children(roots, "doc")
    assert set(tables) == {"doc", "doc__teams"}
    got = tables["doc__teams"].select("_load_id", "_list_idx", *CLUB_FIELDS)
    want = club_rows.select("_load_id", "_list_idx", *CLUB_FIELDS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    parents = {r["_row_id"] for r in tables["doc"].collect()}
    assert {r["_parent_id"] for r in tables["doc__teams"].collect()} <= parents


def test_scalar_lists_and_grandchildren(spark):
    df = spark.createDataFrame(
        [(1, [5, 7], [{"chips": ["a", "b"]}, {"chips": []}])],
        "_load_id bigint, ranks array<bigint>, events array<struct<chips: array<string>>>")
    tables = normalize.split_children(normalize.add_lineage(df, []), "root")
    assert sorted(r["value"] for r in tables["root__ranks"].collect()) == [5, 7]
    chips = tables["root__events__chips"].orderBy("value").collect()
    assert [r["value"] for r in chips] == ["a", "b"]
    events = {r["_row_id"]: r["_list_idx"] for r in tables["root__events"].collect()}
    assert {events[r["_parent_id"]] for r in chips} == {0}


def test_infer_types_and_flatten(spark):
    df = spark.createDataFrame(
        [("2025-08-16T14:00:00Z", "0.5", ("x", 1)), (None, "1", ("y", 2))],
        "kickoff string, xg string, info struct<name: string, points: bigint>")
    typed = normalize.infer_types(df)
    assert dict(typed.dtypes)["kickoff"] == "timestamp" and dict(typed.dtypes)["xg"] == "string"
    assert normalize.flatten_structs(df).columns == ["kickoff", "xg", "info__name", "info__points"]


def test_stamp_and_append_accepts_new_columns(spark):
    target = tempfile.mkdtemp(prefix="raw-") + "/t"
    first = normalize.stamp_load(spark.createDataFrame([(1,)], "a bigint"), 1,
                                 datetime.datetime(2025, 9, 1))
    normalize.append_raw(spark, first, target)
    second = normalize.stamp_load(spark.createDataFrame([(2, "x")], "a bigint, extra string"), 2,
                                  datetime.datetime(2025, 9, 2))
    table = normalize.append_raw(spark, second, target)
    assert set(table.columns) == {"a", "extra", "_load_id", "load_date"}
    assert table.filter(F.col("extra").isNull()).count() == 1


def test_finished_only_goals(spark):
    matches = staging.stage_matches(fixtures(spark, FIXTURES))
    cl = staging.latest_clubs(clubs(spark, CLUBS))
    totals = {r["club"]: (r["goals_scored"], r["goals_conceded"], r["goal_difference"])
              for r in league.goal_difference(matches, cl, finished_only=True).collect()}
    assert totals["Alder"] == (4, 1, 3) and totals["Cedar"] == (4, 1, 3)
    gw = staging.stage_gameweeks(gameweeks(spark, [1, 2, 3]))
    table = {r["team"]: r["gf"] for r in league.standings(matches, cl, gw, finished_only=True).collect()}
    assert table["Alder"] == 4


def test_filter_view_and_club_names(spark):
    df = spark.createDataFrame([("2025-2026", "o'neil AFC"), ("2024-2025", "Birch")],
                               "season string, club string")
    assert serving.filter_view(df, None, "All").count() == 2
    assert serving.filter_view(df, "2025-2026").count() == 1
    assert serving.filter_view(df.drop("season"), "2025-2026", "Birch").count() == 1
    assert serving.normalize_clubs(df, ["club"]).first()["club"] == "O'Neil Afc"

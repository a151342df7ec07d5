"""Column expressions: season labels, surrogate keys, outcomes, title case, numeric text."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import functions as F

from touchline.functions import (
    NULL_KEY_MARKER,
    numeric_text,
    outcome,
    outcome_points,
    season_label,
    surrogate_key,
    title_case,
)

UTC = datetime.timezone.utc


def test_season_label_months(spark):
    stamps = [datetime.datetime(2025, 5, 31, 23, 0, tzinfo=UTC),
              datetime.datetime(2025, 6, 1, tzinfo=UTC),
              datetime.datetime(2025, 7, 31, tzinfo=UTC),
              datetime.datetime(2025, 8, 1, tzinfo=UTC),
              None]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    got = [r[0] for r in df.select(season_label("ts")).collect()]
    assert got == ["2024-2025", None, None, "2025-2026", None]
    news = [r[0] for r in df.select(season_label("ts", start_month=7)).collect()]
    assert news == ["2024-2025", None, "2025-2026", "2025-2026", None]


def test_season_label_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(datetime.datetime(2025, 8, 1, 2, 0, tzinfo=UTC),)], "ts timestamp")
        assert df.select(season_label("ts")).first()[0] == "2025-2026"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([(3, None, "Birch")], "id bigint, code bigint, name string")
    got = df.select(surrogate_key("id", "code", "name")).first()[0]
    want = hashlib.md5(f"3-{NULL_KEY_MARKER}-Birch".encode()).hexdigest()
    assert got == want


def test_surrogate_key_timestamp_text(spark):
    ts = datetime.datetime(2025, 8, 16, 17, 30, tzinfo=UTC)
    df = spark.createDataFrame([(1, ts)], "id bigint, t timestamp")
    got = df.select(surrogate_key("id", "t", types={"t": "timestamp"})).first()[0]
    assert got == hashlib.md5(b"1-2025-08-16 17:30:00").hexdigest()


def test_outcome_and_points(spark):
    df = spark.createDataFrame([(2, 0), (1, 1), (0, 3), (None, 1)], "a bigint, b bigint")
    got = [(r[0], r[1]) for r in df.select(outcome("a", "b"), outcome_points("a", "b")).collect()]
    assert got == [("W", 3), ("D", 1), ("L", 0), (None, None)]


def test_title_case(spark):
    names = ["o'neil AFC north-end", "ñu", "ÉTOILE du sud", "", "1st team", "already Title"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    got = [r[0] for r in df.select(title_case("name")).collect()]
    assert got == ["O'Neil Afc North-End", "Ñu", "Étoile Du Sud", "", "1St Team", "Already Title", None]
    again = df.select(title_case("name").alias("t")).select(title_case("t")).collect()
    assert [r[0] for r in again] == got


def test_numeric_text(spark):
    df = spark.createDataFrame([("1.5",), ("",), (None,), ("abc",), (" 2 ",), ("1d",), ("-0.25",)],
                               "s string")
    got = [r[0] for r in df.select(numeric_text(F.col("s"))).collect()]
    assert got == [1.5, None, None, None, 2.0, None, -0.25]

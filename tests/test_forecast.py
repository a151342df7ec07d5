"""The points forecast on small leagues made up for the test."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from touchline.operators import forecast
from touchline.sources.schemas import PLAYER_LOADS

GAMEWEEKS = 6


def day(edition: int, n: float) -> datetime.datetime:
    return datetime.datetime(edition, 8, 1) + datetime.timedelta(days=n)


@pytest.fixture(scope="module")
def league(spark):
    """Points that follow the form shown one day before each deadline; a load at the deadline shows another form."""
    rng = random.Random(3)
    points, players, loads, deadlines = [], [], [], []
    for edition in (2023, 2024):
        for gameweek in range(1, GAMEWEEKS + 1):
            deadlines.append((1, edition, gameweek, day(edition, 7 * gameweek)))
            early, late = edition * 100 + gameweek * 2, edition * 100 + gameweek * 2 + 1
            loads += [(1, edition, early, day(edition, 7 * gameweek - 1)), (1, edition, late, day(edition, 7 * gameweek))]
            for player in range(40):
                form = rng.randint(0, 9)
                points.append((1, edition, player, gameweek, form + 1 if player else None))
                players += [(1, edition, early, player, str(form)), (1, edition, late, player, str(9 - form))] * 2
    points.append((1, 2024, 99, 1, 4))
    shown = spark.createDataFrame(players, "league_id long, edition long, _load_id long, id long, form string")
    others = [f for f in PLAYER_LOADS.fields if f.name not in shown.columns]
    return (spark.createDataFrame(points, "league_id long, edition long, id long, gameweek long, points long"),
            shown.select("*", *[F.lit(0 if f.name == "_list_idx" else None).cast(f.dataType).alias(f.name) for f in others]),
            spark.createDataFrame(loads, "league_id long, edition long, _load_id long, loaded_at timestamp"),
            spark.createDataFrame(deadlines, "league_id long, edition long, id long, deadline_time timestamp"))


def test_forecast_follows_what_was_known_before_the_deadline(league):
    rows = forecast.points_forecast(*league).collect()
    assert len(rows) == 39 * GAMEWEEKS + 1 and {r["edition"] for r in rows} == {2024}
    assert all(abs(r["predicted"] - r["points"]) < 0.2 for r in rows if r["id"] != 99)
    assert [abs(r["predicted"]) < 20 for r in rows if r["id"] == 99] == [True]


def test_without_earlier_editions_the_forecast_is_zero(league):
    points, *others = league
    rows = forecast.points_forecast(points.where("edition = 2023"), *others).collect()
    assert len(rows) == 39 * GAMEWEEKS and {r["predicted"] for r in rows} == {0.0}
    assert forecast.points_forecast(points.where("edition = 0"), *others).isEmpty()

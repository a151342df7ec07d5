"""Shared fixtures: one local Spark session, and the test-table folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from touchline.session import build_session

RAW = ("feed_loads", "club_loads", "position_loads", "player_loads", "gameweek_loads",
       "fixture_loads", "landed_files")


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=2)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    return odd


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=sort_key)

"""Every query with a SQL statement of its result, compared row for row with DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.conftest import duck_for, rows_of, sql_rows
from touchline.operators.sql import statements
from touchline.plans import league_jobs, load_jobs, quality_jobs

JOBS = {**{n: getattr(league_jobs, n) for n in dir(league_jobs) if not n.startswith("_")},
        **{n: getattr(quality_jobs, n) for n in dir(quality_jobs) if not n.startswith("_")},
        **{n: getattr(load_jobs, n) for n in dir(load_jobs) if not n.startswith("_")}}
SQL = statements.all_sql()
VOLATILE = {"team_of_week_history"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir, odd_dir):
    return odd_dir if request.param == "odd" else os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in VOLATILE))
def test_query_matches_sql(spark, folder, duck, name):
    df = JOBS[name](spark, folder)
    cols, want = sql_rows(duck, SQL[name])
    assert df.columns == cols
    assert rows_of(df) == want

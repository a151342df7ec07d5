"""Histories: type-2 history of the team of the week, and fixture reschedules.

Plain Parquet has no ``MERGE``, so the type-2 history is a pure function
from (previous history, current rows, as_of) to the next history, written
to a new folder by ``touchline.sources.sinks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import SCOPE

TEAM_HISTORY_KEY = ("league_id", "edition", "gameweek", "id", "player_name")
TEAM_HISTORY_COMPARED = ("pos", "club", "points", "season")
TEAM_HISTORY_COLUMNS = ("league_id", "edition", "pos", "player_name", "club", "points",
                        "gameweek", "season", "id", "valid_from", "valid_to")


def _null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how)


def scd2_snapshot(history: DataFrame, current: DataFrame, key: Sequence[str],
                  compared: Sequence[str], as_of, columns: Sequence[str]) -> DataFrame:
    """Next type-2 history: close changed or vanished open rows, open new ones.

    Open rows (``valid_to`` NULL) whose key is gone or whose compared values
    changed get ``valid_to = as_of``; current rows without an equal open row
    are added with ``valid_from = as_of``.  Closed rows never change, NULL
    equals NULL, and rerunning with the same current rows changes nothing.
    """
    stamp = F.lit(as_of).cast("timestamp")
    match = [*key, *compared]
    open_rows = history.filter(F.col("valid_to").isNull())
    closed = history.filter(F.col("valid_to").isNotNull())
    cur = current.select(*match).alias("c")
    still_open = _null_safe_match(open_rows.alias("h"), cur, match, "left_semi")
    closing = _null_safe_match(open_rows.alias("h"), cur, match, "left_anti") \
        .withColumn("valid_to", stamp)
    opened = _null_safe_match(current.alias("c"), open_rows.select(*match).alias("h"), match,
                              "left_anti").select(
        *[c for c in columns if c not in ("valid_from", "valid_to")]).withColumns(
        {"valid_from": stamp, "valid_to": F.lit(None).cast("timestamp")})
    parts = [closed, still_open, closing, opened]
    out = parts[0].select(*columns)
    for p in parts[1:]:
        out = out.unionByName(p.select(*columns))
    return out


def team_of_week_history(history: DataFrame, team: DataFrame, as_of) -> DataFrame:
    """Type-2 history of team-of-the-week rows keyed by (scope, gameweek, id, name)."""
    return scd2_snapshot(history, team, TEAM_HISTORY_KEY, TEAM_HISTORY_COMPARED, as_of,
                         TEAM_HISTORY_COLUMNS)


def fixture_reschedules(fixture_loads: DataFrame) -> DataFrame:
    """Fixtures postponed or moved to another gameweek across loads.

    Per fixture code: loads seen, loads with no gameweek, distinct gameweeks,
    the first gameweek it was given and the one in its latest load.  Copies
    of a batch are reduced to one row per (fixture, load) before the
    aggregate.
    """
    per_load = fixture_loads.select(*SCOPE, "code", "_load_id", "event").distinct()
    has_event = F.col("event").isNotNull()
    stats = per_load.groupBy(*SCOPE, "code").agg(
        F.count_distinct("_load_id").alias("n_loads"),
        F.count_distinct(F.when(~has_event, F.col("_load_id"))).alias("n_null_event_loads"),
        F.count_distinct("event").alias("n_events"),
        F.min_by("event", F.when(has_event, F.col("_load_id"))).alias("first_event"),
        F.max_by("event", "_load_id").alias("last_event"),
    )
    return stats.filter((F.col("n_events") > 1) | (F.col("n_null_event_loads") > 0))

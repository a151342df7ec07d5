"""Small raw tables built in the test from dictionaries; missing fields are NULL."""

from __future__ import annotations

import datetime

from touchline.sources.schemas import RAW_SCHEMAS

UTC = datetime.timezone.utc


def ts(text: str | None):
    if text is None:
        return None
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw(spark, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def clubs(spark, names: dict[int, str], load_id: int = 1, league_id: int = 1, edition: int = 2025):
    return raw(spark, "club_loads", [
        {"_row_id": f"c{load_id}-{i}", "id": i, "code": 100 + i, "name": n, "short_name": n[:3].upper(),
         "pulse_id": i, "_parent_id": f"r{load_id}", "_list_idx": i - 1, "_load_id": load_id,
         "league_id": league_id, "edition": edition}
        for i, n in names.items()])


def gameweeks(spark, ids, load_id: int = 1, league_id: int = 1, edition: int = 2025,
              finished=lambda i: True, deadline="2025-08-15"):
    return raw(spark, "gameweek_loads", [
        {"_row_id": f"g{load_id}-{i}", "id": i, "name": f"Gameweek {i}", "deadline_time": ts(deadline),
         "finished": finished(i), "chip_plays": [], "_parent_id": f"r{load_id}", "_list_idx": i - 1,
         "_load_id": load_id, "league_id": league_id, "edition": edition}
        for i in ids])


def fixtures(spark, rows, load_id: int = 2, league_id: int = 1, edition: int = 2025):
    """Rows of (code, event, home, away, home goals, away goals, finished, kickoff)."""
    return raw(spark, "fixture_loads", [
        {"code": c, "event": e, "team_h": h, "team_a": a, "team_h_score": hs, "team_a_score": as_,
         "finished": f, "kickoff_time": ts(k), "id": c - 100, "load_date": ts("2026-01-05"),
         "_load_id": load_id, "league_id": league_id, "edition": edition}
        for c, e, h, a, hs, as_, f, k in rows])

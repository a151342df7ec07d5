"""Stored type-2 histories against the plain function, over random changes."""

from __future__ import annotations

import datetime
import random
import tempfile

from touchline.operators import history
from touchline.plans import load_jobs
from touchline.sources import sinks, snapshots
from touchline.sources.tables import read_source

ROWS = "league_id bigint, id bigint, club string, points bigint, note string"
COLUMNS = ["league_id", "id", "club", "points", "note", "valid_from", "valid_to"]


def test_stored_history_equals_the_plain_one(spark, monkeypatch):
    monkeypatch.setattr(sinks, "WHOLE_EVERY", 3)
    rng, root = random.Random(4), tempfile.mkdtemp(prefix="history-") + "/team"
    rows = {(1, i): (1, i, f"club {i}", 0, "kept") for i in range(8)}
    plain = spark.createDataFrame([], f"{ROWS}, valid_from timestamp, valid_to timestamp")
    for day in range(1, 9):
        for key in rng.sample(sorted(rows), 2):
            rows[key] = (*key, rng.choice([None, "x", ""]), rng.choice([None, 0, 1]), "kept")
        if day % 3 == 0:
            rows.pop(rng.choice(sorted(rows)))
        rows[2, day % 3] = (2, day % 3, "back again", day % 2, None)
        current = spark.createDataFrame(list(rows.values()) + [(9, 9, "twice", 1, None)] * 2, ROWS)
        as_of = datetime.datetime(2025, 1, day)
        want = history.scd2_snapshot(plain, current, ["league_id", "id"], ["club", "points"], as_of, COLUMNS).collect()
        got = snapshots.store_snapshot(spark, current, root, ["league_id", "id"], ["club", "points"], as_of)
        assert got.columns == COLUMNS
        assert sorted(map(str, got.collect())) == sorted(map(str, want)), day
        plain = spark.createDataFrame(want, plain.schema)
    assert any(r["valid_to"] for r in want)


def test_only_changes_are_written(spark):
    root = tempfile.mkdtemp(prefix="history-") + "/team"

    def store(rows, day):
        return snapshots.store_snapshot(spark, spark.createDataFrame(rows, ROWS), root, ["league_id", "id"],
                                        ["club", "points"], datetime.datetime(2025, 1, day))

    rows = [(1, i, "a", 0, None) for i in range(100)]
    store(rows, 1)
    assert store(rows, 2).count() == 100 and sinks.complete_versions(spark, f"{root}/opened") == [1]
    assert store([(1, 0, "b", 0, None)] + rows[1:], 3).count() == 101
    for part in ("opened", "closed"):
        assert spark.read.parquet(sinks.version_path(f"{root}/{part}", 2)).count() == 1
    assert store([], 4).where("valid_to IS NULL").count() == 0
    assert snapshots.read_history(spark, f"{root}-missing", spark.createDataFrame([], ROWS).schema).count() == 0


def test_team_of_the_week_is_stored_as_it_is_returned(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="history-") + "/team"
    want = load_jobs.team_of_week_history(spark, odd_dir)
    for _ in range(2):
        got = load_jobs.team_of_week_history(spark, odd_dir, target=root)
        assert got.columns == want.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()


def test_tables_are_found_as_files_and_folders_by_any_scheme(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    spark.range(3).write.parquet(f"{root}/club_loads")
    spark.range(4).write.parquet(f"{root}/feed_loads.parquet")
    for prefix in ("", "file://"):
        assert read_source(spark, prefix + root, "club_loads").count() == 3
        assert read_source(spark, prefix + root, "feed_loads").count() == 4

"""Live fixture state from arrival files: late and replayed batches, and a restart."""

from __future__ import annotations

import os
import tempfile

from tests.builders import fixtures
from touchline.streaming import fixtures as live


def _arrive(df, folder: str, name: str, stamp: float) -> None:
    part = tempfile.mkdtemp(prefix="arrival-")
    df.coalesce(1).write.mode("overwrite").parquet(part)
    data = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name)
    os.link(os.path.join(part, data), target)
    os.utime(target, (stamp, stamp))


def test_late_and_replayed_batches_never_move_a_fixture_back(spark):
    work = tempfile.mkdtemp(prefix="live-")
    source, state, checkpoint = (os.path.join(work, n) for n in ("source", "state", "checkpoint"))
    newer = fixtures(spark, [(101, 1, 1, 2, 2, 0, True, "2025-08-16"),
                             (102, 2, 3, 4, None, None, False, "2025-08-23")], load_id=5)
    older = fixtures(spark, [(101, 1, 1, 2, 0, 0, False, "2025-08-16"),
                             (103, 3, 2, 4, None, None, False, "2025-08-30")], load_id=3)
    _arrive(newer, source, "a.parquet", 1_000_000)
    live.start_fixture_state(spark, source, state, checkpoint).awaitTermination()
    _arrive(older, source, "b.parquet", 1_000_100)
    _arrive(newer, source, "c.parquet", 1_000_200)
    live.start_fixture_state(spark, source, state, checkpoint).awaitTermination()
    rows = {r["code"]: (r["_load_id"], r["team_h_score"], r["finished"])
            for r in live.match_state(spark, state).collect()}
    assert rows == {101: (5, 2, True), 102: (5, None, False), 103: (3, None, False)}

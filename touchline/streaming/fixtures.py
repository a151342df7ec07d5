"""Live fixture state and live standings from the fixtures feed read as a stream.

Fixture batches arrive in any order, late (with a smaller ``_load_id`` than
rows already applied) and sometimes twice.  Each micro-batch is reduced to the
latest row of every fixture and merged into a versioned state table, where
the newest load wins.  So a late or replayed batch cannot move a fixture back,
and a restart from the checkpoint counts nothing twice.  A merge rewrites only
the league editions that the batch touches.

The state table is what the dashboards read and what the standings are
recomputed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import SCOPE
from touchline.operators import league, staging
from touchline.sources import sinks
from touchline.sources.schemas import FIXTURE_LOADS

STATE_KEY = (*SCOPE, "code")
STATE_COLUMNS = ("league_id", "edition", "code", "id", "event", "kickoff_time", "started",
                 "finished", "team_h", "team_a", "team_h_score", "team_a_score", "_load_id")
_FIXTURE_VALUES = [f.name for f in FIXTURE_LOADS.fields if f.name not in ("code", *SCOPE)]


def latest_per_fixture(fixture_rows: DataFrame) -> DataFrame:
    """Newest row per fixture."""
    ordered = ["_load_id", *[c for c in _FIXTURE_VALUES if c != "_load_id"]]
    latest = fixture_rows.groupBy(*STATE_KEY).agg(F.max(F.struct(*ordered)).alias("s"))
    return latest.select(*STATE_KEY, *[F.col(f"s.{c}").alias(c) for c in _FIXTURE_VALUES])


def _merge_batch(spark: SparkSession, target: str):
    order = [F.col("_load_id").desc()]

    def merge(batch: DataFrame, _epoch: int) -> None:
        sinks.merge_into(spark, latest_per_fixture(batch), target, STATE_KEY, order, SCOPE)

    return merge


def start_fixture_state(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_batch: int = 1, schema: T.StructType = FIXTURE_LOADS):
    """Start the stream from the fixture files in ``source`` into ``target``.

    Runs until every file present has been processed (``availableNow``);
    call again with the same checkpoint to pick up files that arrived since.
    """
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))
    return (rows.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(_merge_batch(spark, target))
            .trigger(availableNow=True).start())


def fixture_state(spark: SparkSession, target: str) -> DataFrame:
    """The current upserted fixture state: one row per fixture."""
    fields = {f.name: f for f in FIXTURE_LOADS.fields}
    schema = T.StructType([fields[c] for c in (*STATE_KEY, *_FIXTURE_VALUES)])
    return sinks.read_merged(spark, target, schema, SCOPE)


def match_state(spark: SparkSession, target: str) -> DataFrame:
    """The live state of every fixture, in the state table's columns."""
    return fixture_state(spark, target).select(*STATE_COLUMNS)


def live_standings(spark: SparkSession, target: str, club_loads: DataFrame,
                   gameweek_loads: DataFrame) -> DataFrame:
    """Standings over the streamed fixture state and the static club and gameweek tables."""
    matches = staging.match_columns(fixture_state(spark, target))
    return league.standings(matches, staging.latest_clubs(club_loads),
                            staging.stage_gameweeks(gameweek_loads))

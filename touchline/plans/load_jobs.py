"""Load, sink and history jobs over a folder of raw tables.

Jobs that write keep their output in a new folder under the shared folder
named by ``spark.checkpoint.dir`` (see ``touchline.session.shared_folder``);
the raw folder itself is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import SCOPE
from touchline.operators import history
from touchline.operators.staging import PLAYER_COLUMNS
from touchline.plans.league_jobs import LeagueData
from touchline.session import shared_folder
from touchline.sources import ingest, landing, shredding, sinks, snapshots
from touchline.sources.tables import RawTables


def ingest_landed_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Parse, validate and split every landed payload into raw tables; report each file.

    New loads are numbered above every load id in the folder's raw tables.
    Running again over the same files (same ``target``) changes nothing.
    """
    raw = RawTables(spark, root)
    target = target or shared_folder(spark, "ingest")
    base = ingest.existing_max_load_id([raw.feed_loads, raw.fixture_loads])
    return ingest.ingest_landed_files(spark, raw.landed_files, target, base)


def shred_landed_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed tables for everything the landed documents hold, known or not; report their columns."""
    return shredding.shred(spark, RawTables(spark, root).landed_files, target or shared_folder(spark, "shredded"))


def flatten_landed_players(spark: SparkSession, root: str) -> DataFrame:
    """Flat, typed player rows from every loadable landed bootstrap document."""
    return landing.flatten_landed_players(RawTables(spark, root).landed_files)


def parse_landed_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Typed fixture rows from every loadable landed fixtures array."""
    return landing.parse_landed_fixtures(RawTables(spark, root).landed_files)


def reject_invalid_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed files to quarantine instead of load, with the reason."""
    return landing.reject_invalid_payloads(RawTables(spark, root).landed_files)


def detect_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """New fields and text-in-number values in landed player and fixture objects."""
    return landing.detect_schema_drift(RawTables(spark, root).landed_files)


def new_fixture_batches(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Fixture rows newer than what ``target`` holds (all rows when it is absent or empty)."""
    raw = RawTables(spark, root)
    stored = None
    if target is not None:
        stored = sinks.read_or_empty(spark, target, raw.fixture_loads.select("_load_id").schema)
    return sinks.newer_than(raw.fixture_loads, stored)


def fixture_reschedules(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures postponed or moved to another gameweek across loads."""
    return history.fixture_reschedules(RawTables(spark, root).fixture_loads)


def append_player_fixture_fact(spark: SparkSession, root: str,
                               target: str | None = None) -> DataFrame:
    """Store the player-by-fixture fact under the newest fixture load id.

    Creates the target on the first run, replaces the rows of a replayed
    load, and fails without writing if the stored schema differs.
    """
    d = LeagueData(spark, root)
    target = target or shared_folder(spark, "player_fixture_fact")
    row = d.raw.fixture_loads.agg(F.max("_load_id").alias("m")).first()
    return sinks.append_checked(spark, d.fixtures_fact, target, int(row["m"] or 0))


def upsert_current_players(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the player loads into a current-state table keyed by (scope, player id).

    A stored row is replaced only by a newer load (then a later list
    position).  A run reads only loads that ``target`` hasn't merged yet and
    rewrites only the league editions they belong to.
    """
    target = target or shared_folder(spark, "current_players")
    batch = RawTables(spark, root).player_loads.select(*SCOPE, *PLAYER_COLUMNS)
    keys = ("league_id", "edition", "id")
    order = [F.col("_load_id").desc(), F.col("_list_idx").desc(), F.col("_row_id").desc()]
    return sinks.merge_new_loads(spark, batch, target, keys, order, SCOPE)


def team_of_week_history(spark: SparkSession, root: str, previous: DataFrame | None = None,
                         as_of=None, target: str | None = None) -> DataFrame:
    """Advance the type-2 history of the team of the week to ``as_of``.

    Without a previous history every current row opens.  ``as_of`` defaults
    to the newest load's fetch time, so a rerun over the same loads is a
    no-op.  The new history is written to a new folder and read back.  Where
    ``target`` is given, the history stored there is advanced instead, and only
    rows that open or close are written.
    """
    if target is not None and previous is not None:
        raise ValueError("give either the previous history or the folder it is stored in")
    d = LeagueData(spark, root)
    current = d.team_of_week
    if previous is None:
        previous = spark.createDataFrame([], _history_schema(current))
    if as_of is None:
        as_of = d.raw.feed_loads.agg(F.max("loaded_at").alias("t")).first()["t"]
    if target is not None:
        rows = current.select(*[c for c in history.TEAM_HISTORY_COLUMNS if c in current.columns])
        return snapshots.store_snapshot(spark, rows, target, history.TEAM_HISTORY_KEY, history.TEAM_HISTORY_COMPARED, as_of)
    nxt = history.team_of_week_history(previous, current, as_of)
    out = shared_folder(spark, "team_of_week_history")
    nxt.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _history_schema(current: DataFrame) -> T.StructType:
    fields = {f.name: f for f in current.schema.fields}
    return T.StructType([
        fields[c] if c in fields else T.StructField(c, T.TimestampType())
        for c in history.TEAM_HISTORY_COLUMNS])


EXPORT_COLUMNS = (
    "league_id", "edition", "web_name", "club", "season", "second_name", "goals_scored",
    "assists", "minutes", "total_points", "starts", "gameweek_points", "clean_sheets", "saves",
    "expected_goals", "expected_assists", "expected_goal_involvements", "goals_conceded",
    "expected_goals_conceded", "own_goals", "penalties_saved", "penalties_missed",
    "yellow_cards", "red_cards", "bonus", "bps", "influence", "creativity", "threat",
    "ict_index", "transfers_in_event", "transfers_out_event", "transfers_in", "transfers_out",
)


def export_player_sheet_csv(spark: SparkSession, root: str, season: str | None = None,
                            club: str = "All", target: str | None = None) -> DataFrame:
    """Write the filtered player sheet as UTF-8 CSV with a header; read it back typed."""
    sheet = LeagueData(spark, root).sheet.select(*EXPORT_COLUMNS)
    if season is not None:
        sheet = sheet.filter(F.col("season") == season)
    if club != "All":
        sheet = sheet.filter(F.col("club") == club)
    target = target or shared_folder(spark, "player_sheet_csv")
    sinks.export_csv(sheet, target)
    return sinks.read_csv(spark, target, sheet.schema)

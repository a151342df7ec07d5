"""The scheduled rebuild: staging, marts, fact, history and quality reports.

``refresh_marts`` rebuilds every table from all loads in three layers:

1. Staging tables are computed from the raw tables and written (full
   refresh).  Writing them first cuts the lineage: every mart reads the
   de-duplicated tables instead of repeating the de-duplication of the raw
   loads, and a lost executor only costs the layer it was working on.
2. Marts are computed from the written staging tables and written.
3. The player-by-fixture fact is appended under the newest fixture load
   (replacing that load's rows if it was stored before, refusing a schema
   change), the team-of-the-week history is advanced to a new version, and
   both quality reports are written.  Failing assertions are flagged in the
   returned summary.

``refresh_changed`` rebuilds all tables for league editions with new loads only.
No table mixes editions, so the others' rows stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import SCOPE
from touchline.operators import gameweeks as gw_marts
from touchline.operators import history, league, players, quality, staging
from touchline.plans import load_jobs
from touchline.session import shared_folder
from touchline.sources import sinks
from touchline.sources.tables import RAW_TABLES, RawTables

SUMMARY = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
])


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    sinks.write_table(df, path)
    return spark.read.parquet(path)


# Tables written at once: while some wait for a few last tasks, others use the free cores.
WRITES_AT_ONCE = 4


def _put_all(put: Callable[[str, str, DataFrame], DataFrame], layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``put`` tables that don't depend on each other, several at a time."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        return dict(zip(tables, pool.map(lambda name: put(layer, name, tables[name]), tables)))


def _build(raw: RawTables, as_of, put: Callable[[str, str, DataFrame], DataFrame]) -> tuple[dict, dict, DataFrame]:
    """Compute staging tables, then marts; ``put(layer, name, rows)`` writes each and returns it as written."""
    s = {
        "stage_settings": staging.stage_settings(raw.feed_loads),
        "stage_teams": staging.stage_teams(raw.club_loads, as_of),
        "latest_clubs": staging.latest_clubs(raw.club_loads),
        "stage_positions": staging.stage_positions(raw.position_loads, as_of),
        "stage_players": staging.stage_players(raw.player_loads, as_of),
        "stage_stat_labels": staging.stage_stat_labels(raw.feed_loads, as_of),
        "gameweek_rows": staging.latest_gameweek_rows(raw.gameweek_loads),
        "stage_chip_plays": staging.stage_chip_plays(raw.gameweek_loads, as_of),
        "stage_phases": staging.stage_phases(raw.feed_loads),
        "stage_percentile_ranks": staging.stage_percentile_ranks(raw.feed_loads),
        "stage_tiebreak_stats": staging.stage_tiebreak_stats(raw.feed_loads),
        "stage_matches": staging.stage_matches(raw.fixture_loads, as_of),
    }
    st = _put_all(put, "staging", s)
    st["current_players"] = put("staging", "current_players", players.current_of_staged(st["stage_players"]))
    st["player_names"] = put("staging", "player_names", players.player_names(st["current_players"]))
    gameweeks = put("staging", "stage_gameweeks", staging.flatten_gameweeks(st["gameweek_rows"]))

    # The marts read the written staging tables.
    matches, clubs = st["stage_matches"], st["latest_clubs"]
    of_scope = put("marts", "latest_gameweek", league.latest_gameweek(matches))
    teams = put("marts", "team_seasons", league.team_seasons(st["stage_teams"], gameweeks))
    marts = {
        "match_results": league.match_results(matches, clubs, gameweeks),
        "goals_scored_home": league.goals_scored_home(matches, clubs),
        "goals_scored_away": league.goals_scored_away(matches, clubs),
        "goals_conceded_home": league.goals_conceded_home(matches, clubs),
        "goals_conceded_away": league.goals_conceded_away(matches, clubs),
        "goal_difference": league.goal_difference(matches, clubs),
        "standings": league.standings(matches, clubs, gameweeks),
        "gameweek_summary": gw_marts.gameweek_summary(gameweeks, st["player_names"]),
        "chip_usage": gw_marts.chip_usage(st["gameweek_rows"], gameweeks),
        "injury_news": players.injury_news(st["stage_players"], st["stage_positions"], clubs),
        "team_of_week": players.team_of_week(st["current_players"], st["stage_positions"],
                                             clubs, of_scope),
        "transfers_in": players.transfers(st["current_players"], st["stage_positions"], clubs,
                                          of_scope, "in"),
        "transfers_out": players.transfers(st["current_players"], st["stage_positions"], clubs,
                                           of_scope, "out"),
        "player_sheet": players.player_sheet(st["stage_players"], teams),
    }
    m = _put_all(put, "marts", marts)
    return st, m, gameweeks


def refresh_marts(spark: SparkSession, root: str, target: str | None = None,
                  as_of=None, ingested: str | None = None) -> DataFrame:
    """Rebuild all staging tables and marts of ``root`` under ``target``.

    ``ingested`` names a folder of newer loads to read with those of
    ``root``.  Returns one row per written table: layer, table and path; the
    quality reports' rows carry their number of failing assertions in
    ``flagged``.
    """
    raw = RawTables(spark, root, ingested)
    target = target or shared_folder(spark, "marts")
    written: list[tuple[str, str, str]] = []

    def put(layer: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{target}/{layer}/{name}"
        written.append((layer, name, path))
        return _write(spark, df, path)

    st, m, gameweeks = _build(raw, as_of, put)
    matches, clubs = st["stage_matches"], st["latest_clubs"]

    fact = players.player_fixtures(st["current_players"], matches, clubs, gameweeks)
    newest = raw.fixture_loads.agg(F.max("_load_id").alias("m")).first()["m"]
    fact_path = f"{target}/fact/player_fixtures"
    sinks.append_checked(spark, fact, fact_path, int(newest or 0))
    written.append(("fact", "player_fixtures", fact_path))

    history_root = f"{target}/history/team_of_week"
    previous_path = sinks.latest_version(spark, history_root)
    stamp = as_of if as_of is not None else \
        raw.feed_loads.agg(F.max("loaded_at").alias("t")).first()["t"]
    team = m["team_of_week"]
    previous = (spark.read.parquet(previous_path) if previous_path else
                spark.createDataFrame([], _history_schema(team)))
    nxt_path = sinks.next_version(spark, history_root)
    history.team_of_week_history(previous, team, stamp).write.mode("overwrite").parquet(nxt_path)
    written.append(("history", "team_of_week", nxt_path))

    staging_plan = quality.staging_assertions(
        st["stage_settings"], st["stage_teams"], st["stage_positions"], st["stage_players"],
        gameweeks, st["stage_chip_plays"], st["stage_phases"], st["stage_tiebreak_stats"], matches)
    goal_marts = {k: m[k] for k in ("goals_scored_home", "goals_scored_away",
                                    "goals_conceded_home", "goals_conceded_away",
                                    "goal_difference")}
    mart_plan, unique = quality.mart_assertions(
        m["match_results"], goal_marts, m["standings"], m["injury_news"], m["team_of_week"],
        m["transfers_in"], m["transfers_out"])
    put("quality", "staging_quality_report", quality.staging_quality_report(spark, staging_plan))
    put("quality", "mart_quality_report", quality.mart_quality_report(spark, mart_plan, unique))

    flagged = F.lit(None).cast("bigint")
    for report in ("staging_quality_report", "mart_quality_report"):
        failing = (spark.read.parquet(f"{target}/quality/{report}")
                   .agg(F.count_if(F.col("failures") > 0).alias("n")).first()["n"])
        flagged = F.when(F.col("table") == report, F.lit(failing).cast("bigint")).otherwise(flagged)
    return spark.createDataFrame(written, SUMMARY).withColumn("flagged", flagged)


# Every so many runs, all editions are built again, so that readers skip what earlier runs left.
WHOLE_EVERY = 50

_EDITIONS = T.StructType([T.StructField("league_id", T.LongType()), T.StructField("edition", T.LongType()),
                          T.StructField("loads", T.LongType()), T.StructField("built", T.LongType()),
                          T.StructField("run", T.LongType())])


def _editions(spark: SparkSession, target: str) -> tuple[DataFrame, int]:
    """Which run last built each league edition and from which loads, and the last run's number (0 if none)."""
    every = sinks.read_or_empty(spark, f"{target}/_editions", _EDITIONS)
    last = every.agg(F.max("run")).first()[0] or 0
    return every.where(F.col("run") == last), last


def refresh_changed(spark: SparkSession, root: str, target: str, as_of=None, ingested: str | None = None) -> DataFrame:
    """Rebuild staging tables, marts, fact and history of the league editions whose loads changed since the last run.

    Returns these editions.  ``read_built`` reads a table with all editions;
    it equals the one that ``refresh_marts`` writes.  Only a finished run
    counts: what a run that died has written is replaced by the next.
    """
    raw = RawTables(spark, root, ingested)
    before, last = _editions(spark, target)
    run = last + 1
    loads = reduce(DataFrame.union, [getattr(raw, t).select(*SCOPE, F.lit(t).alias("source"), "_load_id").distinct()
                                     for t in RAW_TABLES if t != "landed_files"])
    # The set of loads as one number: a late load changes it as much as a new one, a replayed one doesn't.
    now = loads.groupBy(*SCOPE).agg(F.bit_xor(F.xxhash64("source", "_load_id")).alias("loads"))
    known = before.select(*SCOPE, F.col("loads").alias("known"), F.col("built").alias("old"))
    stale = ~F.col("loads").eqNullSafe(F.col("known")) | F.lit(run % WHOLE_EVERY == 0)
    state = _write(spark, now.join(known, [*SCOPE], "left").select(
        *SCOPE, "loads", F.when(stale, run).otherwise(F.col("old")).cast("long").alias("built")), shared_folder(spark, "edition-loads"))
    changed = state.where(F.col("built") == run).select(*SCOPE)
    if not changed.isEmpty():
        def put(layer: str, name: str, df: DataFrame) -> DataFrame:
            return _write(spark, df, f"{target}/{layer}/{name}/run={run}")

        st, m, gameweeks = _build(raw.of_editions(changed), as_of, put)
        put("fact", "player_fixtures", players.player_fixtures(
            st["current_players"], st["stage_matches"], st["latest_clubs"], gameweeks))
        team = m["team_of_week"]
        previous = (read_built(spark, target, "history", "team_of_week").join(changed, [*SCOPE], "left_semi") if last else
                    spark.createDataFrame([], _history_schema(team)))
        stamp = as_of or raw.feed_loads.agg(F.max("loaded_at")).first()[0]
        put("history", "team_of_week", history.team_of_week_history(previous, team, stamp))
        state.write.mode("overwrite").parquet(f"{target}/_editions/run={run}")
    return changed


def read_built(spark: SparkSession, target: str, layer: str, name: str) -> DataFrame:
    """A table that ``refresh_changed`` keeps, each league edition as last built."""
    newest = _editions(spark, target)[0].select(*SCOPE, F.col("built").alias("run"))
    oldest = newest.agg(F.min("run")).first()[0] or 0
    rows = spark.read.parquet(f"{target}/{layer}/{name}").where(F.col("run") >= oldest)
    return rows.join(newest, [*SCOPE, "run"], "left_semi").drop("run")


def land_and_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load newly landed files, rebuild the marts from old and new loads, and return the standings.

    New loads go to ``<target>/raw`` and the marts to ``<target>/marts``.
    Running again with the same ``target`` loads only files that are new and
    rebuilds only the league editions that they belong to.
    """
    target = target or shared_folder(spark, "landed")
    load_jobs.ingest_landed_files(spark, root, f"{target}/raw")
    refresh_changed(spark, root, f"{target}/marts", ingested=f"{target}/raw")
    return read_built(spark, f"{target}/marts", "marts", "standings")


def _history_schema(team: DataFrame) -> T.StructType:
    fields = {f.name: f for f in team.schema.fields}
    return T.StructType([fields[c] if c in fields else T.StructField(c, T.TimestampType())
                         for c in history.TEAM_HISTORY_COLUMNS])

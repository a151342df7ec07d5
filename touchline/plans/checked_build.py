"""Building tables and checking their assertions.

``build_with_assertions`` builds tables in order, each one checked before
anything is built on it: every table is written, then its assertions run over
what was written.  A table that reads a failed or skipped one is skipped, so
bad rows never reach the marts behind it.

``quarantine_failures`` builds all tables, good and bad, and sets the rows
that break assertions apart.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import SCOPE
from touchline.operators import gameweeks as gw_marts
from touchline.operators import league, players, quality, staging
from touchline.plans.league_jobs import LeagueData
from touchline.session import shared_folder
from touchline.sources import sinks

STATUS = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failed_checks", T.LongType()),
])

# Columns that no checked mart may hold a NULL in, and the exceptions.
REQUIRED = ("name", "player_name", "team", "home_team", "away_team", "club", "kickoff_time", "gameweek", "season")
OPTIONAL = {"match_results": ("season",), "transfers_in": ("club",), "transfers_out": ("club",)}
UNCHECKED = ("chip_usage", "gameweek_summary", "player_fixtures")

GOAL_TABLES = ("goals_scored_home", "goals_scored_away", "goals_conceded_home", "goals_conceded_away")
UNIQUE = {**dict.fromkeys((*GOAL_TABLES, "goal_difference"), "club"), "standings": "team"}

_LEAGUE = ("stage_gameweeks", "stage_teams", "stage_matches")
_SQUAD = (*_LEAGUE, "stage_players", "stage_positions")

# The tables that each mart reads.
READS = {
    "match_results": _LEAGUE,
    **dict.fromkeys(GOAL_TABLES, _LEAGUE),
    "goal_difference": (*_LEAGUE, *GOAL_TABLES),
    "standings": (*_LEAGUE, "goal_difference", "match_results"),
    "gameweek_summary": ("stage_gameweeks", "stage_matches", "stage_players"),
    "chip_usage": ("stage_gameweeks", "stage_chip_plays"),
    "injury_news": ("stage_gameweeks", "stage_teams", "stage_players", "stage_positions"),
    "team_of_week": _SQUAD,
    "transfers_in": _SQUAD,
    "transfers_out": _SQUAD,
    "player_fixtures": (*_LEAGUE, "stage_players"),
}


def _builders(d: LeagueData, built: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """How to compute each table, from the raw loads or from tables already ``built``."""
    raw = d.raw

    @cache
    def current() -> DataFrame:
        """Each player's newest row, written once for all marts that read it."""
        path = shared_folder(d.spark, "current-players")
        sinks.write_table(players.current_of_staged(built["stage_players"]), path)
        return d.spark.read.parquet(path)

    def of_matches(mart):
        return lambda: mart(built["stage_matches"], d.clubs)

    def squad(mart, *extra):
        return lambda: mart(current(), built["stage_positions"], d.clubs,
                            league.latest_gameweek(built["stage_matches"]), *extra)

    def of_results(mart):
        return lambda: mart(built["stage_matches"], d.clubs, built["stage_gameweeks"])

    return {
        "stage_settings": lambda: staging.stage_settings(raw.feed_loads),
        "stage_teams": lambda: staging.stage_teams(raw.club_loads, d.as_of),
        "stage_positions": lambda: staging.stage_positions(raw.position_loads, d.as_of),
        "stage_players": lambda: staging.stage_players(raw.player_loads, d.as_of),
        "stage_gameweeks": lambda: d.gameweeks,
        "stage_chip_plays": lambda: staging.stage_chip_plays(raw.gameweek_loads, d.as_of),
        "stage_phases": lambda: staging.stage_phases(raw.feed_loads),
        "stage_tiebreak_stats": lambda: staging.stage_tiebreak_stats(raw.feed_loads),
        "stage_matches": lambda: staging.stage_matches(raw.fixture_loads, d.as_of),
        "match_results": of_results(league.match_results),
        **{name: of_matches(getattr(league, name)) for name in (*GOAL_TABLES, "goal_difference")},
        "standings": of_results(league.standings),
        "gameweek_summary": lambda: gw_marts.gameweek_summary(
            built["stage_gameweeks"], players.player_names(current())),
        "chip_usage": lambda: gw_marts.chip_usage(d.gameweek_rows, built["stage_gameweeks"]),
        "injury_news": lambda: players.injury_news(built["stage_players"], built["stage_positions"], d.clubs),
        "team_of_week": squad(players.team_of_week),
        "transfers_in": squad(players.transfers, "in"),
        "transfers_out": squad(players.transfers, "out"),
        "player_fixtures": lambda: players.player_fixtures(
            current(), built["stage_matches"], d.clubs, built["stage_gameweeks"]),
    }


def _assertions(name: str, table: DataFrame) -> list:
    """A staging table's own assertions; a mart's required columns."""
    required = [] if name in UNCHECKED else [
        quality.not_null(c) for c in table.columns if c in REQUIRED and c not in OPTIONAL.get(name, ())]
    return quality.staging_rules().get(name, required)


def build_with_assertions(spark: SparkSession, root: str, target: str | None = None, as_of=None) -> DataFrame:
    """Build staging tables and marts under ``target``, and return each one's ``status``.

    'passed' and 'failed' tables are written to ``<target>/<table>``;
    'skipped' ones are not built, because a table they read failed or was
    skipped.  ``failed_checks`` counts the assertions a table breaks.
    """
    d = LeagueData(spark, root, as_of, materialize=True)
    target = target or shared_folder(spark, "checked-build")
    built: dict[str, DataFrame] = {}
    passed: set[str] = set()
    rows = []
    for name, compute in _builders(d, built).items():
        if not passed.issuperset(READS.get(name, ())):
            rows.append((name, "skipped", None))
            continue
        sinks.write_table(compute(), f"{target}/{name}")
        built[name] = table = spark.read.parquet(f"{target}/{name}")
        failed = quality.broken_assertions(table, _assertions(name, table), UNIQUE.get(name))
        if not failed:
            passed.add(name)
        rows.append((name, "failed" if failed else "passed", failed))
    return spark.createDataFrame(rows, STATUS)


def quarantine_failures(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Mark all rows of all checked tables with the assertions they break, and set the offending ones apart.

    Returns how many rows of each table break which assertions, per league
    edition; sound rows have '' in ``broken``.  Offending rows go, with all
    their columns and ``broken``, to ``<target>/quarantine/<table>``
    (``quarantined`` reads them back).  No table is skipped or built without
    the bad rows of another.
    """
    d = LeagueData(spark, root, materialize=True)
    target = target or shared_folder(spark, "quarantined-build")
    built: dict[str, DataFrame] = {}
    counts = []
    for name, compute in _builders(d, built).items():
        if name in UNCHECKED:
            continue
        sinks.write_table(compute(), f"{target}/{name}")
        built[name] = table = spark.read.parquet(f"{target}/{name}")
        marked = quality.mark_broken(table, _assertions(name, table), UNIQUE.get(name))
        sinks.write_table(marked.where("broken != ''"), f"{target}/quarantine/{name}")
        counts.append(marked.groupBy(*SCOPE, F.lit(name).alias("table"), "broken").agg(F.count("*").alias("n_rows")))
    return reduce(DataFrame.union, counts)


def quarantined(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Offending rows of one table that ``quarantine_failures`` set apart under ``target``."""
    return spark.read.parquet(f"{target}/quarantine/{table}")

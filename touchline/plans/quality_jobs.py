"""Quality jobs over a folder of raw tables: assertion reports, violations,
orphan ids, replayed batches, load inventory and the per-league health view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import SCOPE
from touchline.operators import league, players, quality, staging
from touchline.plans import checked_build
from touchline.plans.league_jobs import LeagueData
from touchline.sources.tables import RawTables

# What the assertions, and the marts they cover, read of the player tables.
CHECKED_PLAYER_COLUMNS = (*SCOPE, "id", "web_name", "second_name", "element_type", "team", "news", "news_added",
                          "event_points", "now_cost", "transfers_in_event", "transfers_out_event")


def _staging_plan(d: LeagueData):
    raw = d.raw
    return quality.staging_assertions(
        staging.stage_settings(raw.feed_loads), d.teams, d.positions, d.staged_players,
        d.gameweeks, staging.stage_chip_plays(raw.gameweek_loads),
        staging.stage_phases(raw.feed_loads), staging.stage_tiebreak_stats(raw.feed_loads),
        d.matches,
    )


def _goal_marts(d: LeagueData) -> dict[str, DataFrame]:
    return {
        "goals_scored_home": league.goals_scored_home(d.matches, d.clubs),
        "goals_scored_away": league.goals_scored_away(d.matches, d.clubs),
        "goals_conceded_home": league.goals_conceded_home(d.matches, d.clubs),
        "goals_conceded_away": league.goals_conceded_away(d.matches, d.clubs),
        "goal_difference": league.goal_difference(d.matches, d.clubs),
    }


def _mart_plan(d: LeagueData):
    return quality.mart_assertions(
        d.results, _goal_marts(d), d.standings, d.injuries, d.team_of_week,
        players.transfers(d.current, d.positions, d.clubs, d.gameweek_of_scope, "in"),
        players.transfers(d.current, d.positions, d.clubs, d.gameweek_of_scope, "out"),
    )


def staging_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 16 staging assertions with their failure counts."""
    return quality.staging_quality_report(spark, _staging_plan(LeagueData(spark, root)))


def mart_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 35 mart assertions with their failure counts."""
    plan, unique = _mart_plan(LeagueData(spark, root, materialize=True, player_columns=CHECKED_PLAYER_COLUMNS))
    return quality.mart_quality_report(spark, plan, unique)


def quarantine_failures(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows of every checked table by the assertions they break; offending rows are written apart."""
    return checked_build.quarantine_failures(spark, root, target)


def chip_play_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged chip plays breaking the accepted names or the non-negative rule."""
    return quality.chip_play_violations(staging.stage_chip_plays(RawTables(spark, root).gameweek_loads))


def club_uniqueness_violations(spark: SparkSession, root: str) -> DataFrame:
    """Club or team names repeated within a league edition of a goal mart or the standings."""
    d = LeagueData(spark, root, materialize=True)
    marts = {name: (df, "club") for name, df in _goal_marts(d).items()}
    marts["standings"] = (d.standings, "team")
    return quality.club_uniqueness_violations(marts)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose club, position, player or gameweek ids point at nothing."""
    raw = RawTables(spark, root)
    return quality.orphan_references(raw.club_loads, raw.position_loads, raw.player_loads,
                                     raw.gameweek_loads, raw.fixture_loads)


def _replays(raw: RawTables) -> DataFrame:
    return quality.replayed_batches({
        "player_loads": (raw.player_loads, ["_row_id"]),
        "fixture_loads": (raw.fixture_loads, ["code"]),
    })


def replayed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load batches appended more than once to the player or fixture table."""
    return _replays(RawTables(spark, root))


def load_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Loads per league edition, their time range and how many landed late."""
    raw = RawTables(spark, root)
    return quality.load_inventory(raw.feed_loads, raw.fixture_loads)


def data_quality_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One health row per league edition combining every quality signal."""
    d = LeagueData(spark, root, materialize=True, player_columns=CHECKED_PLAYER_COLUMNS)
    raw = d.raw
    plan, unique = _mart_plan(d)
    return quality.data_quality_dashboard(
        quality.scoped_counts(_staging_plan(d)),
        quality.mart_counts(plan, unique),
        quality.orphan_references(raw.club_loads, raw.position_loads, raw.player_loads,
                                  raw.gameweek_loads, raw.fixture_loads),
        _replays(raw),
        quality.load_inventory(raw.feed_loads, raw.fixture_loads),
    )

"""Jobs over a folder of raw tables: one function per named query.

Each job takes ``(spark, root)``, where ``root`` holds the raw tables (see
``touchline.sources.tables``), and returns a lazy DataFrame.  ``LeagueData``
builds the staged frames once per job, so a mart that needs the same staged
table twice shares one logical subplan and Spark reuses its exchange.

Parameters the dashboards choose interactively (season, club, gameweek,
metric, n) have defaults here that follow the dashboards' own defaults:
the latest season, the first club in sorted order, the latest finished
gameweek.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import gameweeks as gw_marts
from touchline.operators import forecast, league, outlook, players, ratings, squad, staging
from touchline.session import shared_folder
from touchline.sources.tables import RawTables


class LeagueData:
    """Raw and staged frames of one raw folder, built on first use.

    With ``materialize=True`` each staged table is written once to the
    shared folder and read back, so a job that builds many marts from the
    same staging tables de-duplicates every raw table only once (the plans
    of separate marts prune different columns, so Spark could not share the
    work otherwise), and the written tables cut the lineage.
    ``player_columns`` names what the job needs of the player tables, the
    longest and widest; other columns are then never moved or written.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None, materialize: bool = False,
                 player_columns: Sequence[str] = ("*",)):
        self.spark = spark
        self.raw = RawTables(spark, root)
        self.as_of = as_of
        self.player_columns = player_columns
        self._folder = shared_folder(spark, "staged") if materialize else None

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        if self._folder is None:
            return df
        path = f"{self._folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def matches(self) -> DataFrame:
        return self._staged("matches", staging.stage_matches(self.raw.fixture_loads, self.as_of))

    @cached_property
    def clubs(self) -> DataFrame:
        return self._staged("clubs", staging.latest_clubs(self.raw.club_loads))

    @cached_property
    def teams(self) -> DataFrame:
        return self._staged("teams", staging.stage_teams(self.raw.club_loads, self.as_of))

    @cached_property
    def gameweek_rows(self) -> DataFrame:
        return self._staged("gameweek_rows", staging.latest_gameweek_rows(self.raw.gameweek_loads))

    @cached_property
    def gameweeks(self) -> DataFrame:
        return staging.flatten_gameweeks(self.gameweek_rows)

    @cached_property
    def positions(self) -> DataFrame:
        return self._staged("positions", staging.stage_positions(self.raw.position_loads, self.as_of))

    @cached_property
    def staged_players(self) -> DataFrame:
        return self._staged("staged_players", staging.stage_players(self.raw.player_loads, self.as_of).select(*self.player_columns))

    @cached_property
    def current(self) -> DataFrame:
        return self._staged("current", players.current_players(self.raw.player_loads).select(*self.player_columns))

    @cached_property
    def results(self) -> DataFrame:
        return league.match_results(self.matches, self.clubs, self.gameweeks)

    @cached_property
    def standings(self) -> DataFrame:
        return league.standings(self.matches, self.clubs, self.gameweeks)

    @cached_property
    def gameweek_of_scope(self) -> DataFrame:
        return league.latest_gameweek(self.matches)

    @cached_property
    def team_seasons(self) -> DataFrame:
        return league.team_seasons(self.teams, self.gameweeks)

    @cached_property
    def sheet(self) -> DataFrame:
        return players.player_sheet(self.staged_players, self.team_seasons)

    @cached_property
    def team_of_week(self) -> DataFrame:
        return players.team_of_week(self.current, self.positions, self.clubs, self.gameweek_of_scope)

    @cached_property
    def fixtures_fact(self) -> DataFrame:
        return players.player_fixtures(self.current, self.matches, self.clubs, self.gameweeks)

    @cached_property
    def injuries(self) -> DataFrame:
        return players.injury_news(self.staged_players, self.positions, self.clubs)

    @cached_property
    def summary(self) -> DataFrame:
        names = self._staged("player_names", players.player_names(self.raw.player_loads))
        return gw_marts.gameweek_summary(self.gameweeks, names)

    # Dashboard defaults -------------------------------------------------
    def latest_season(self) -> str | None:
        """The greatest season label among the matches (the dashboards' default)."""
        row = self.matches.agg(F.max("season").alias("s")).first()
        return row["s"] if row else None

    def first_club(self, season: str | None) -> str | None:
        """The first home team in sorted order among the season's results."""
        row = (self.results.filter(F.col("season") == season)
               .agg(F.min("home_team").alias("t")).first())
        return row["t"] if row else None

    def latest_finished_gameweek(self) -> int | None:
        row = (self.gameweeks.filter(F.col("finished"))
               .agg(F.max("id").alias("g")).first())
        return row["g"] if row else None


# Staging -------------------------------------------------------------------

def stage_settings(spark: SparkSession, root: str) -> DataFrame:
    """Root settings of every bootstrap load, one flat row per load."""
    return staging.stage_settings(RawTables(spark, root).feed_loads)


def stage_teams(spark: SparkSession, root: str) -> DataFrame:
    """One row per club id and spelling, with a surrogate key."""
    return LeagueData(spark, root).teams


def stage_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions de-duplicated across loads and renamed for the marts."""
    return LeagueData(spark, root).positions


def stage_players(spark: SparkSession, root: str) -> DataFrame:
    """One player row per distinct points-and-minutes state."""
    return LeagueData(spark, root).staged_players


def stage_stat_labels(spark: SparkSession, root: str) -> DataFrame:
    """The distinct statistic labels the feed declares."""
    return staging.stage_stat_labels(RawTables(spark, root).feed_loads)


def stage_gameweeks(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of every gameweek, flattened, with its season."""
    return LeagueData(spark, root).gameweeks


def stage_chip_plays(spark: SparkSession, root: str) -> DataFrame:
    """Chip plays of every gameweek row of every load, as child rows."""
    return staging.stage_chip_plays(RawTables(spark, root).gameweek_loads)


def stage_phases(spark: SparkSession, root: str) -> DataFrame:
    """The named gameweek ranges the feed declares."""
    return staging.stage_phases(RawTables(spark, root).feed_loads)


def stage_percentile_ranks(spark: SparkSession, root: str) -> DataFrame:
    """The distinct percentile ranks of the game settings."""
    return staging.stage_percentile_ranks(RawTables(spark, root).feed_loads)


def stage_tiebreak_stats(spark: SparkSession, root: str) -> DataFrame:
    """The head-to-head tiebreak statistics list of every load."""
    return staging.stage_tiebreak_stats(RawTables(spark, root).feed_loads)


def stage_matches(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of every fixture, with its season."""
    return LeagueData(spark, root).matches


# League marts --------------------------------------------------------------

def match_results(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches with names, goal difference, outcomes and points."""
    return LeagueData(spark, root).results


def goals_scored_home(spark: SparkSession, root: str) -> DataFrame:
    """Goals each club scored at home per league edition, finished or not."""
    d = LeagueData(spark, root)
    return league.goals_scored_home(d.matches, d.clubs)


def goals_scored_away(spark: SparkSession, root: str) -> DataFrame:
    """Goals each club scored away per league edition, finished or not."""
    d = LeagueData(spark, root)
    return league.goals_scored_away(d.matches, d.clubs)


def goals_conceded_home(spark: SparkSession, root: str) -> DataFrame:
    """Goals each club conceded at home per league edition, finished or not."""
    d = LeagueData(spark, root)
    return league.goals_conceded_home(d.matches, d.clubs)


def goals_conceded_away(spark: SparkSession, root: str) -> DataFrame:
    """Goals each club conceded away per league edition, finished or not."""
    d = LeagueData(spark, root)
    return league.goals_conceded_away(d.matches, d.clubs)


def goal_difference(spark: SparkSession, root: str) -> DataFrame:
    """Goals scored and conceded over both venues, and their difference, per club."""
    d = LeagueData(spark, root)
    return league.goal_difference(d.matches, d.clubs)


def standings(spark: SparkSession, root: str) -> DataFrame:
    """League table per league edition, best first."""
    return LeagueData(spark, root).standings


def team_seasons(spark: SparkSession, root: str) -> DataFrame:
    """The team dimension: every staged club row with every season label of its league edition."""
    return LeagueData(spark, root).team_seasons


def latest_gameweek(spark: SparkSession, root: str) -> DataFrame:
    """The latest played gameweek and the current season of each league edition."""
    return LeagueData(spark, root).gameweek_of_scope


def last_gameweek(spark: SparkSession, root: str) -> DataFrame:
    """The highest gameweek id of each league edition, played or not."""
    return league.last_gameweek(LeagueData(spark, root).gameweeks)


def home_away_table(spark: SparkSession, root: str) -> DataFrame:
    """Home and away goals scored and conceded per club in one row."""
    d = LeagueData(spark, root)
    return league.home_away_table(d.matches, d.clubs)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Record between every pair of clubs that met: matches, wins each, draws and goals."""
    d = LeagueData(spark, root)
    return league.head_to_head(d.matches, d.clubs)


def form_guide(spark: SparkSession, root: str) -> DataFrame:
    """Each club's last five finished results as a W/D/L string, with their points."""
    d = LeagueData(spark, root)
    return league.form_guide(d.matches, d.clubs)


def standings_by_gameweek(spark: SparkSession, root: str) -> DataFrame:
    """The league table after every gameweek, with cumulative figures and positions."""
    d = LeagueData(spark, root)
    return league.standings_by_gameweek(d.matches, d.clubs, d.gameweeks)


def season_totals(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Season summary per club from the standings (default: the latest season)."""
    d = LeagueData(spark, root)
    return league.season_totals(d.standings, season or d.latest_season())


def league_table(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Ordered league table with positions, for one season or (default) every season."""
    return league.league_table(LeagueData(spark, root).standings, season)


def team_matches(spark: SparkSession, root: str, season: str | None = None,
                 team: str | None = None) -> DataFrame:
    """All results of one club in a season, newest first (defaults: latest season, first club)."""
    d = LeagueData(spark, root)
    season = season or d.latest_season()
    team = team or d.first_club(season)
    return league.team_matches(d.results, season, team)


def recent_matches(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The last ``n`` results of each league edition as score lines."""
    return league.recent_matches(LeagueData(spark, root).results, n)


# Gameweek marts ------------------------------------------------------------

def gameweek_summary(spark: SparkSession, root: str) -> DataFrame:
    """Finished gameweeks with scores, transfers and the names of four headline players."""
    return LeagueData(spark, root).summary


def chip_usage(spark: SparkSession, root: str) -> DataFrame:
    """Chip plays of each finished gameweek; a gameweek without any keeps one empty row."""
    d = LeagueData(spark, root)
    return gw_marts.chip_usage(d.gameweek_rows, d.gameweeks)


def chip_counts(spark: SparkSession, root: str, gameweek: int | None = None) -> DataFrame:
    """Plays of each of the four chips in one gameweek (default: latest finished), 0 when absent."""
    d = LeagueData(spark, root)
    g = gameweek if gameweek is not None else d.latest_finished_gameweek()
    return gw_marts.chip_counts(d.gameweek_rows, g)


def gameweek_card(spark: SparkSession, root: str, gameweek: int | None = None) -> DataFrame:
    """Headline card of one gameweek (default: the latest finished one)."""
    d = LeagueData(spark, root)
    g = gameweek if gameweek is not None else d.latest_finished_gameweek()
    return gw_marts.gameweek_card(d.gameweeks, d.summary, g)


# Player marts --------------------------------------------------------------

def current_players(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every player, one row per player id and web name."""
    return LeagueData(spark, root).current


def injury_news(spark: SparkSession, root: str) -> DataFrame:
    """Distinct player news other than transfers, with position, club and date."""
    return LeagueData(spark, root).injuries


def team_of_week(spark: SparkSession, root: str) -> DataFrame:
    """Best goalkeeper and best ten outfield players of each league edition."""
    return LeagueData(spark, root).team_of_week


def transfers_in(spark: SparkSession, root: str) -> DataFrame:
    """Most transferred-in players of the current gameweek, per position and name."""
    d = LeagueData(spark, root)
    return players.transfers(d.current, d.positions, d.clubs, d.gameweek_of_scope, "in")


def transfers_out(spark: SparkSession, root: str) -> DataFrame:
    """Most transferred-out players of the current gameweek, per position and name."""
    d = LeagueData(spark, root)
    return players.transfers(d.current, d.positions, d.clubs, d.gameweek_of_scope, "out")


def player_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """The player-by-fixture fact: each current player with every fixture of their club."""
    return LeagueData(spark, root).fixtures_fact


def player_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The dashboards' player sheet: every player version with club, season and 28 metrics."""
    return LeagueData(spark, root).sheet


def top_players(spark: SparkSession, root: str, metric: str = "total_points",
                n: int = 10) -> DataFrame:
    """Top ``n`` player-sheet rows per league edition by one metric."""
    return players.top_players(LeagueData(spark, root).sheet, metric, n)


def top_unique_players(spark: SparkSession, root: str, metric: str = "assists") -> DataFrame:
    """Top ten by assists or minutes with repeated names removed."""
    return players.top_unique_players(LeagueData(spark, root).sheet, metric)


def search_players(spark: SparkSession, root: str, pattern: str = "an",
                   metric: str = "total_points") -> DataFrame:
    """Case-insensitive regex search on player names, best first by a metric."""
    return players.search_players(LeagueData(spark, root).sheet, pattern, metric)


def transfer_leaders(spark: SparkSession, root: str, direction: str = "in",
                     n: int = 10) -> DataFrame:
    """Top 10 or 15 player-sheet rows by gameweek transfers in or out."""
    return players.transfer_leaders(LeagueData(spark, root).sheet, direction, n)


def injury_feed(spark: SparkSession, root: str, mode: str = "latest",
                season: str | None = None, club: str = "All") -> DataFrame:
    """Newest injury news: 40 for a season and club, 5 overall, or a whole season."""
    return players.injury_feed(LeagueData(spark, root).injuries, mode, season, club)


def lineup(spark: SparkSession, root: str) -> DataFrame:
    """The team of the week arranged in lines with numbered slots and labels."""
    return players.lineup(LeagueData(spark, root).team_of_week)


def fact_leaders(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Top ten players of a season for goals, assists and minutes, from the fact."""
    d = LeagueData(spark, root)
    return players.fact_leaders(d.fixtures_fact, season or d.latest_season())


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Sorted choices for the dashboard filters: seasons, clubs and gameweeks."""
    d = LeagueData(spark, root)
    return players.filter_options(d.results, d.sheet, d.gameweeks)


def club_name_title_case(spark: SparkSession, root: str) -> DataFrame:
    """Every club spelling with its title-cased form."""
    return players.club_name_title_case(RawTables(spark, root).club_loads)


def points_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate season-points thresholds at the declared percentile ranks."""
    raw = RawTables(spark, root)
    return players.points_percentiles(raw.player_loads, staging.stage_percentile_ranks(raw.feed_loads))


def player_points_by_gameweek(spark: SparkSession, root: str) -> DataFrame:
    """Each player's points per finished gameweek, rebuilt from snapshots."""
    raw = RawTables(spark, root)
    return players.player_points_by_gameweek(raw.player_loads, raw.gameweek_loads)


def player_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every price change of every player between consecutive loads."""
    raw = RawTables(spark, root)
    return players.player_price_changes(raw.player_loads, raw.feed_loads)


def player_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Version history of every player with validity intervals."""
    raw = RawTables(spark, root)
    return players.player_change_history(raw.player_loads, raw.feed_loads)


def club_membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which clubs joined or left each league between editions."""
    return players.club_membership_changes(RawTables(spark, root).club_loads)



def player_form(spark: SparkSession, root: str) -> DataFrame:
    """Each player's points over their last five finished gameweeks."""
    raw = RawTables(spark, root)
    by_gameweek = players.player_points_by_gameweek(raw.player_loads, raw.gameweek_loads)
    return players.player_form(by_gameweek, players.player_names(raw.player_loads))


def clean_sheet_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean sheets and matches without a goal per club."""
    d = LeagueData(spark, root)
    return league.clean_sheet_table(d.matches, d.clubs)


def captain_returns(spark: SparkSession, root: str) -> DataFrame:
    """The most captained player's points against the top score, per finished gameweek."""
    d = LeagueData(spark, root)
    by_gameweek = players.player_points_by_gameweek(d.raw.player_loads, d.raw.gameweek_loads)
    return gw_marts.captain_returns(d.gameweeks, by_gameweek,
                                    players.player_names(d.raw.player_loads))


def fixture_difficulty_run(spark: SparkSession, root: str) -> DataFrame:
    """Each club's next five unplayed fixtures with venue and difficulty."""
    d = LeagueData(spark, root)
    return league.fixture_difficulty_run(d.matches, d.clubs)


def season_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Each club's expected final points and chances of finishing first or last."""
    d = LeagueData(spark, root)
    return outlook.season_outlook(d.matches, d.clubs)


def points_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The newest edition's points per player and gameweek, with a forecast learned from earlier editions."""
    d = LeagueData(spark, root)
    by_gameweek = players.player_points_by_gameweek(d.raw.player_loads, d.raw.gameweek_loads)
    return forecast.points_forecast(by_gameweek, d.raw.player_loads, d.raw.feed_loads, d.gameweeks)


def best_squad(spark: SparkSession, root: str) -> DataFrame:
    """The legal fantasy squad with the most season points that the budget buys, per league edition."""
    raw = RawTables(spark, root)
    return squad.best_squad(raw.player_loads, raw.position_loads, raw.feed_loads)


def fixture_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected goals and outcome of every match still to come, from ratings of attack and defence."""
    return ratings.fixture_forecast(LeagueData(spark, root).matches)

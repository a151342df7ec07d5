"""The tables behind the dashboards, with one spelling per club."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import SCOPE
from touchline.operators import players, serving
from touchline.plans.league_jobs import LeagueData
from touchline.session import shared_folder
from touchline.sources import sinks

# Club columns of each table.
CLUB_COLUMNS = {
    "player_sheet": ["club"],
    "injury_news": ["club"],
    "team_of_week": ["club"],
    "match_results": ["home_team", "away_team"],
}


def dashboard_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the dashboards' tables with title-cased club names, and count what each filter choice shows.

    Tables go to ``<target>/<table>``.  Returns ``n_rows`` per league edition,
    table, season and club choice, ``"All"`` clubs among them.
    """
    d = LeagueData(spark, root, materialize=True)
    target = target or shared_folder(spark, "dashboard")
    current = players.current_of_staged(d.staged_players)
    tables = {"player_sheet": d.sheet, "injury_news": d.injuries,
              "team_of_week": players.team_of_week(current, d.positions, d.clubs, d.gameweek_of_scope),
              "match_results": d.results}
    choices = []
    for name, df in tables.items():
        sinks.write_table(serving.normalize_clubs(df, CLUB_COLUMNS[name]), f"{target}/{name}")
        shown = serving.filter_choices(spark.read.parquet(f"{target}/{name}"), CLUB_COLUMNS[name])
        choices.append(shown.select(*SCOPE, F.lit(name).alias("table"), "season", "club", "n_rows"))
    return reduce(DataFrame.unionByName, choices)

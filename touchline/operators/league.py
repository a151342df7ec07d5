"""League marts: results, goal totals, standings and derived tables.

Inputs are staged frames: ``matches`` from ``stage_matches``, ``clubs`` from
``latest_clubs`` (one row per club id with its newest name) and
``gameweeks`` from ``stage_gameweeks``.  All joins and groups are keyed by
the scope ``(league_id, edition)`` plus an id.

Per-team totals read each match once: the match is turned into one row per
side with ``inline`` over a two-item array, and a single aggregate adds home
and away figures.  That replaces the four scans and the join of separate
home and away subtotals, and the aggregate combines partial sums map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import SCOPE
from touchline.functions import (
    keep_first,
    number_rows,
    outcome,
    outcome_points,
    score_line,
    top_n,
)

RESULT_COLUMNS = (
    "league_id", "edition", "away_team", "name", "home_team_goals", "away_team_goals", "gd",
    "home_team", "season", "points_f_away", "result_f_away", "result_f_home", "points_f_home",
    "kickoff_time",
)

STANDINGS_COLUMNS = (
    "league_id", "edition", "team_id", "team", "played", "w", "d", "l", "gf", "gc", "gd",
    "points", "season",
)


def shared_names(names: DataFrame, name_col: str = "name", id_col: str = "id") -> DataFrame:
    """Names that two ids of one league edition share (NULL counts as a name).

    Small: at most one row per club.  Outputs that show names instead of
    ids can only repeat a row through such a name.
    """
    per_name = names.select(*SCOPE, name_col, id_col).distinct().groupBy(*SCOPE, name_col).count()
    return per_name.filter(F.col("count") > 1).select(*SCOPE, F.col(name_col).alias("_shared"))


def distinct_where_shared(rows: DataFrame, shared: DataFrame, name_cols: list[str]) -> DataFrame:
    """Whole-row distinct, applied only to rows showing a shared name.

    Callers build ``rows`` so that they are distinct per id; two rows can
    then be equal only if a name in ``name_cols`` stands for two ids.  Rows
    without such a name pass through untouched, the rest (usually none) go
    through ``distinct``.  Exact, and no action runs while planning.
    """
    flagged = rows.withColumn("_clash", F.lit(False))
    for i, col in enumerate(name_cols):
        marks = shared.select(*[F.col(c).alias(f"_s{i}_{c}") for c in SCOPE],
                              F.col("_shared").alias(f"_s{i}"), F.lit(True).alias(f"_hit{i}"))
        cond = [flagged[c] == marks[f"_s{i}_{c}"] for c in SCOPE]
        cond.append(flagged[col].eqNullSafe(marks[f"_s{i}"]))
        flagged = (flagged.join(marks, cond, "left")
                   .withColumn("_clash", F.col("_clash") | F.coalesce(f"_hit{i}", F.lit(False)))
                   .drop(f"_s{i}", f"_hit{i}", *[f"_s{i}_{c}" for c in SCOPE]))
    clean = flagged.filter(~F.col("_clash")).drop("_clash")
    clash = flagged.filter(F.col("_clash")).drop("_clash").distinct()
    return clean.unionByName(clash)


def scope_season(matches: DataFrame) -> DataFrame:
    """The greatest season label among each scope's matches (NULL if none)."""
    return matches.groupBy(*SCOPE).agg(F.max("season").alias("season"))


def match_sides(matches: DataFrame, *extra: str) -> DataFrame:
    """Two rows per match, one for each side: team_id, opp_id, side, scored, conceded."""
    home = F.struct(F.col("team_h").alias("team_id"), F.col("team_a").alias("opp_id"),
                    F.lit("h").alias("side"), F.col("team_h_score").alias("scored"),
                    F.col("team_a_score").alias("conceded"))
    away = F.struct(F.col("team_a").alias("team_id"), F.col("team_h").alias("opp_id"),
                    F.lit("a").alias("side"), F.col("team_a_score").alias("scored"),
                    F.col("team_h_score").alias("conceded"))
    return matches.select(*SCOPE, *extra, F.inline(F.array(home, away)))


def _names(clubs: DataFrame, id_col: str, name_col: str, source: str = "name") -> DataFrame:
    return clubs.select(*SCOPE, F.col("id").alias(id_col), F.col(source).alias(name_col))


def results_with_ids(matches: DataFrame, clubs: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Finished matches as distinct result rows, with the team ids beside the names."""
    return result_rows(matches, clubs, gameweeks).distinct()


def result_rows(matches: DataFrame, clubs: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Finished matches as result rows (one per fixture), with team ids and names."""
    finished = matches.filter(F.col("finished") & F.col("event").isNotNull())
    gw = gameweeks.select(*SCOPE, F.col("id").alias("event"), "name")
    joined = (
        finished.join(gw, [*SCOPE, "event"])
        .join(_names(clubs, "team_h", "home_team"), [*SCOPE, "team_h"])
        .join(_names(clubs, "team_a", "away_team"), [*SCOPE, "team_a"])
    )
    gd = F.col("team_a_score") - F.col("team_h_score")
    return joined.select(
        *SCOPE,
        F.col("team_h").alias("home_id"), F.col("team_a").alias("away_id"),
        "away_team", "name",
        F.col("team_h_score").alias("home_team_goals"),
        F.col("team_a_score").alias("away_team_goals"),
        gd.alias("gd"), "home_team", "season",
        outcome_points("team_a_score", "team_h_score").alias("points_f_away"),
        outcome("team_a_score", "team_h_score").alias("result_f_away"),
        outcome("team_h_score", "team_a_score").alias("result_f_home"),
        outcome_points("team_h_score", "team_a_score").alias("points_f_home"),
        "kickoff_time",
    )


def match_results(matches: DataFrame, clubs: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Finished matches with both team names, goal difference (away minus home),
    outcomes and points for each side; one row per distinct result.

    Rows are already distinct with the team ids; dropping the ids can only
    merge rows whose home or away name is shared by two clubs, so only
    those rows go through a second distinct.
    """
    results = results_with_ids(matches, clubs, gameweeks).select(*RESULT_COLUMNS)
    return distinct_where_shared(results, shared_names(clubs), ["home_team", "away_team"])


def _played(matches: DataFrame, finished_only: bool) -> DataFrame:
    """All matches, or only finished ones; goal totals count matches in play by default."""
    return matches.filter(F.col("finished")) if finished_only else matches


def _side_total(matches: DataFrame, clubs: DataFrame, team_col: str, score_col: str,
                out_col: str, finished_only: bool = False) -> DataFrame:
    totals = (
        _played(matches, finished_only).groupBy(*SCOPE, F.col(team_col).alias("team_id"))
        .agg(F.sum(score_col).alias(out_col))
    )
    return (
        totals.join(_names(clubs, "team_id", "club"), [*SCOPE, "team_id"])
        .join(scope_season(matches), list(SCOPE))
        .select(*SCOPE, "team_id", "club", out_col, "season")
    )


def goals_scored_home(matches: DataFrame, clubs: DataFrame, finished_only: bool = False) -> DataFrame:
    """Goals each team scored at home, finished or not (NULL when all scores are NULL)."""
    return _side_total(matches, clubs, "team_h", "team_h_score", "goals_scored", finished_only)


def goals_scored_away(matches: DataFrame, clubs: DataFrame, finished_only: bool = False) -> DataFrame:
    """Goals each team scored away, finished or not."""
    return _side_total(matches, clubs, "team_a", "team_a_score", "goals_scored", finished_only)


def goals_conceded_home(matches: DataFrame, clubs: DataFrame, finished_only: bool = False) -> DataFrame:
    """Goals each team conceded at home, finished or not."""
    return _side_total(matches, clubs, "team_h", "team_a_score", "goals_conceded", finished_only)


def goals_conceded_away(matches: DataFrame, clubs: DataFrame, finished_only: bool = False) -> DataFrame:
    """Goals each team conceded away, finished or not."""
    return _side_total(matches, clubs, "team_a", "team_h_score", "goals_conceded", finished_only)


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def goal_difference(matches: DataFrame, clubs: DataFrame, finished_only: bool = False) -> DataFrame:
    """Goals scored and conceded over home and away matches, and their difference.

    A side without scores counts 0, so a team that only played at home still
    gets a row with complete figures.
    """
    totals = (
        match_sides(_played(matches, finished_only))
        .groupBy(*SCOPE, "team_id")
        .agg(_zero_sum(F.col("scored")).alias("goals_scored"),
             _zero_sum(F.col("conceded")).alias("goals_conceded"))
    )
    return (
        totals.join(_names(clubs, "team_id", "club"), [*SCOPE, "team_id"])
        .join(scope_season(matches), list(SCOPE))
        .select(*SCOPE, "team_id", "club", "goals_scored", "goals_conceded",
                (F.col("goals_scored") - F.col("goals_conceded")).alias("goal_difference"),
                "season")
    )


def home_away_table(matches: DataFrame, clubs: DataFrame) -> DataFrame:
    """Home and away goals scored and conceded per team in one row."""
    home = F.col("side") == "h"
    away = F.col("side") == "a"
    totals = (
        match_sides(matches)
        .groupBy(*SCOPE, "team_id")
        .agg(_zero_sum(F.when(home, F.col("scored"))).alias("home_scored"),
             _zero_sum(F.when(home, F.col("conceded"))).alias("home_conceded"),
             _zero_sum(F.when(away, F.col("scored"))).alias("away_scored"),
             _zero_sum(F.when(away, F.col("conceded"))).alias("away_conceded"))
    )
    return (
        totals.join(_names(clubs, "team_id", "club"), [*SCOPE, "team_id"])
        .select(*SCOPE, "team_id", "club", "home_scored", "home_conceded",
                "away_scored", "away_conceded")
    )


def counted_results(matches: DataFrame, clubs: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """All matches, with a ``counted`` flag on the results that the table counts.

    A result is a finished match of a known gameweek between two known clubs.
    Per (scope, gameweek name, home team, away team) the earliest kickoff
    counts; equal kickoffs are settled by home, then away goals ascending.
    """
    def known(rows: DataFrame, id_col: str, *extra: str) -> DataFrame:
        return rows.select(*SCOPE, F.col("id").alias(id_col), *extra, F.lit(True).alias(f"_{id_col}"))

    marked = (
        matches.join(known(gameweeks, "event", "name"), [*SCOPE, "event"], "left")
        .join(known(clubs, "team_h"), [*SCOPE, "team_h"], "left")
        .join(known(clubs, "team_a"), [*SCOPE, "team_a"], "left")
    )
    is_result = F.coalesce(F.col("finished") & F.col("_event") & F.col("_team_h") & F.col("_team_a"), F.lit(False))
    repeats = Window.partitionBy(*SCOPE, "name", "team_h", "team_a", "_result").orderBy(
        F.col("kickoff_time").asc_nulls_last(), F.col("team_h_score").asc_nulls_last(),
        F.col("team_a_score").asc_nulls_last())
    return (marked.withColumn("_result", is_result)
            .withColumn("counted", F.col("_result") & (F.row_number().over(repeats) == 1)))


def standings(matches: DataFrame, clubs: DataFrame, gameweeks: DataFrame,
              finished_only: bool = False) -> DataFrame:
    """League table per league edition, best first.

    w, d and l count the counted results at both venues; goals are those of
    ``goal_difference`` and so include unfinished and repeated matches
    unless ``finished_only``.  Teams named '' are left out.  One aggregate
    over both sides of every match gives all figures, so the matches are read
    once; the season window holds a row per club.
    """
    scores = F.col("finished") if finished_only else F.lit(True)
    result = outcome("scored", "conceded")
    record = (
        match_sides(counted_results(matches, clubs, gameweeks), "counted", "finished", "season")
        .groupBy(*SCOPE, "team_id")
        .agg(*[F.count_if(F.col("counted") & (result == r)).alias(r.lower()) for r in "WDL"],
             F.count_if("counted").alias("_results"),
             _zero_sum(F.when(scores, F.col("scored"))).alias("gf"),
             _zero_sum(F.when(scores, F.col("conceded"))).alias("gc"),
             F.max("season").alias("season"))
        .withColumn("season", F.max("season").over(Window.partitionBy(*SCOPE)))
    )
    table = (
        record.filter(F.col("_results") > 0)
        .join(_names(clubs, "team_id", "team"), [*SCOPE, "team_id"])
        .filter(F.col("team") != "")
        .select(
            *SCOPE, "team_id", "team",
            (F.col("w") + F.col("d") + F.col("l")).alias("played"),
            "w", "d", "l", "gf", "gc", (F.col("gf") - F.col("gc")).alias("gd"),
            (F.col("w") * 3 + F.col("d")).alias("points"),
            "season",
        )
    )
    return table.orderBy(F.col("points").desc(), F.col("gd").desc(), F.col("team").asc())


def latest_gameweek(matches: DataFrame) -> DataFrame:
    """Per scope: the event of the finished match with the greatest code, and
    the greatest season label among all the scope's matches."""
    finished = F.coalesce(F.col("finished"), F.lit(False))
    return matches.groupBy(*SCOPE).agg(
        F.max_by(F.when(finished, F.col("event")), F.when(finished, F.col("code"))).alias("gameweek"),
        F.max("season").alias("season"),
    )


def last_gameweek(gameweeks: DataFrame) -> DataFrame:
    """Per scope: the highest gameweek id, played or not, with its name and flag."""
    top = gameweeks.groupBy(*SCOPE).agg(F.max(F.struct("id", "name", "finished")).alias("g"))
    return top.select(*SCOPE, F.col("g.id").alias("gameweek"), F.col("g.name").alias("name"),
                      F.col("g.finished").alias("finished"))


def team_seasons(teams: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Every staged team row paired with every season label of its scope's gameweeks.

    The seasons are made distinct per scope first (a handful of labels), so
    the join multiplies each team row by that handful only.
    """
    seasons = gameweeks.select(*SCOPE, "season").distinct()
    return (
        teams.join(seasons, list(SCOPE))
        .select(*SCOPE, "sid", "name", "short_name", "code", "id",
                "strength", "strength_overall_home", "strength_overall_away",
                "strength_attack_home", "strength_attack_away",
                "strength_defence_home", "strength_defence_away", "pulse_id", "season")
        .distinct()
    )


def _finished_sides(matches: DataFrame, *extra: str) -> DataFrame:
    done = matches.filter(F.col("finished") & F.col("team_h_score").isNotNull()
                          & F.col("team_a_score").isNotNull())
    return match_sides(done, *extra)


def head_to_head(matches: DataFrame, clubs: DataFrame) -> DataFrame:
    """Record between every pair of teams that met, lower team id first."""
    done = matches.filter(F.col("finished") & F.col("team_h_score").isNotNull()
                          & F.col("team_a_score").isNotNull())
    a_home = F.col("team_h") < F.col("team_a")
    pairs = done.select(
        *SCOPE,
        F.least("team_h", "team_a").alias("team_a_id"),
        F.greatest("team_h", "team_a").alias("team_b_id"),
        F.when(a_home, F.col("team_h_score")).otherwise(F.col("team_a_score")).alias("ga"),
        F.when(a_home, F.col("team_a_score")).otherwise(F.col("team_h_score")).alias("gb"),
    )
    record = pairs.groupBy(*SCOPE, "team_a_id", "team_b_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("ga") > F.col("gb")).alias("a_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.count_if(F.col("ga") < F.col("gb")).alias("b_wins"),
        F.sum("ga").alias("a_goals"),
        F.sum("gb").alias("b_goals"),
    )
    return (
        record.join(_names(clubs, "team_a_id", "team_a"), [*SCOPE, "team_a_id"], "left")
        .join(_names(clubs, "team_b_id", "team_b"), [*SCOPE, "team_b_id"], "left")
        .select(*SCOPE, "team_a_id", "team_b_id", "team_a", "team_b", "played", "a_wins",
                "draws", "b_wins", "a_goals", "b_goals")
    )


def form_guide(matches: DataFrame, clubs: DataFrame, last: int = 5) -> DataFrame:
    """Each team's last five finished results, newest first, as a W/D/L string."""
    sides = _finished_sides(matches, "kickoff_time", "code").withColumn(
        "result", outcome("scored", "conceded"))
    recent = top_n(sides, [*SCOPE, "team_id"],
                   [F.col("kickoff_time").desc_nulls_last(), F.col("code").desc()], last, "_rn")
    agg = recent.groupBy(*SCOPE, "team_id").agg(
        F.array_sort(F.collect_list(F.struct("_rn", "result"))).alias("games"),
        F.sum(F.when(F.col("result") == "W", 3).when(F.col("result") == "D", 1).otherwise(0))
        .cast("bigint").alias("points_last5"),
    )
    return (
        agg.join(_names(clubs, "team_id", "club"), [*SCOPE, "team_id"], "left")
        .select(*SCOPE, "team_id", "club",
                F.array_join(F.transform("games", lambda g: g["result"]), "").alias("form"),
                "points_last5")
    )


def standings_by_gameweek(matches: DataFrame, clubs: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """The league table after every gameweek, with positions.

    Each team's finished results are summed per event, then laid beside the
    (gameweek x club) grid of its scope and accumulated with a running sum
    over that team's rows in gameweek order.  Event rows sort before the
    grid row of the same number, so an event with no gameweek of its own
    still counts from the next gameweek on.  Windows are per team, so no
    window ever holds a whole league.
    """
    sides = _finished_sides(matches, "event").filter(F.col("event").isNotNull())
    per_event = sides.groupBy(*SCOPE, "team_id", F.col("event").alias("gameweek")).agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(outcome_points("scored", "conceded")).alias("points"),
        F.sum("scored").alias("gf"),
        F.sum("conceded").alias("gc"),
    ).withColumn("_grid", F.lit(0))
    zero = F.lit(0).cast("bigint")
    grid = (
        gameweeks.select(*SCOPE, F.col("id").alias("gameweek")).distinct()
        .join(clubs.select(*SCOPE, F.col("id").alias("team_id")), list(SCOPE))
        .select(*SCOPE, "team_id", "gameweek", zero.alias("played"), zero.alias("points"),
                zero.alias("gf"), zero.alias("gc"), F.lit(1).alias("_grid"))
    )
    running = Window.partitionBy(*SCOPE, "team_id").orderBy("gameweek", "_grid") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = (
        per_event.unionByName(grid)
        .select(*SCOPE, "team_id", "gameweek", "_grid",
                *[F.sum(c).over(running).alias(c) for c in ("played", "points", "gf", "gc")])
        .filter(F.col("_grid") == 1)
        .drop("_grid")
    )
    ranked = number_rows(
        cumulative, [*SCOPE, "gameweek"],
        [F.col("points").desc(), (F.col("gf") - F.col("gc")).desc(), F.col("gf").desc(),
         F.col("team_id").asc()],
        "position",
    )
    return ranked.select(*SCOPE, "gameweek", "team_id", "played", "points", "gf", "gc", "position")


def recent_matches(results: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` results of each scope as score lines, newest first."""
    ranked = top_n(results, list(SCOPE),
                   [F.col("kickoff_time").desc_nulls_last(), F.col("home_team").asc_nulls_last(),
                    F.col("away_team").asc_nulls_last()], n)
    return ranked.select(
        *SCOPE, "rank", "kickoff_time",
        score_line("home_team", "home_team_goals", "away_team_goals", "away_team").alias("line"),
    )


def team_matches(results: DataFrame, season: str, team: str) -> DataFrame:
    """All results of one team (home or away) in a season, newest first."""
    chosen = results.filter((F.col("season") == season)
                            & ((F.col("home_team") == team) | (F.col("away_team") == team)))
    return chosen.select(*RESULT_COLUMNS).orderBy(F.col("kickoff_time").desc_nulls_last())


def season_totals(table: DataFrame, season: str) -> DataFrame:
    """Season summary per team from the standings, most points first."""
    return (
        table.filter(F.col("season") == season)
        .groupBy(*SCOPE, "team")
        .agg(F.sum("points").alias("total_points"), F.sum("w").alias("wins"),
             F.sum("l").alias("losses"), F.sum("d").alias("draws"),
             F.sum("gf").alias("goals_for"), F.sum("gc").alias("goals_against"),
             F.sum("gd").alias("goals_difference"))
        .orderBy(F.col("total_points").desc(), F.col("team").asc())
    )


def league_table(table: DataFrame, season: str | None = None) -> DataFrame:
    """Ordered league table with positions for one season (None: every season)."""
    chosen = table if season is None else table.filter(F.col("season") == season)
    ranked = number_rows(
        chosen, list(SCOPE),
        [F.col("points").desc(), F.col("gd").desc(), F.col("team").asc(), F.col("team_id").asc()],
        "position",
    )
    return ranked.select(*SCOPE, "position", *STANDINGS_COLUMNS[2:])


def clean_sheet_table(matches: DataFrame, clubs: DataFrame) -> DataFrame:
    """Per club: finished matches played, clean sheets kept and matches without a goal.

    Counts finished matches with both scores; one aggregate over two rows per
    match.  Output: league_id, edition, team_id, club, played, clean_sheets,
    failed_to_score.
    """
    sides = _finished_sides(matches)
    record = sides.groupBy(*SCOPE, "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("conceded") == 0).alias("clean_sheets"),
        F.count_if(F.col("scored") == 0).alias("failed_to_score"),
    )
    return record.join(_names(clubs, "team_id", "club"), [*SCOPE, "team_id"], "left").select(
        *SCOPE, "team_id", "club", "played", "clean_sheets", "failed_to_score")


def fixture_difficulty_run(matches: DataFrame, clubs: DataFrame, upcoming: int = 5) -> DataFrame:
    """Each club's next ``upcoming`` unplayed fixtures with venue and difficulty.

    Unplayed means not finished (NULL counts as not finished) with a known
    kickoff; they are taken by kickoff, then code.  Difficulty is the
    fixture's rating for the club's own side.  The window keeps at most
    ``upcoming`` rows per club in each map task.  Output: league_id,
    edition, team_id, club, rank, code, gameweek, kickoff_time, opponent,
    venue ('H' or 'A'), difficulty.
    """
    ahead = matches.filter(~F.coalesce(F.col("finished"), F.lit(False))
                           & F.col("kickoff_time").isNotNull())
    home = F.struct(F.col("team_h").alias("team_id"), F.col("team_a").alias("opp_id"),
                    F.lit("H").alias("venue"), F.col("team_h_difficulty").alias("difficulty"))
    away = F.struct(F.col("team_a").alias("team_id"), F.col("team_h").alias("opp_id"),
                    F.lit("A").alias("venue"), F.col("team_a_difficulty").alias("difficulty"))
    sides = ahead.select(*SCOPE, "code", F.col("event").alias("gameweek"), "kickoff_time",
                         F.inline(F.array(home, away)))
    nxt = top_n(sides, [*SCOPE, "team_id"], [F.col("kickoff_time").asc(), F.col("code").asc()],
                upcoming)
    return (
        nxt.join(_names(clubs, "team_id", "club"), [*SCOPE, "team_id"], "left")
        .join(_names(clubs, "opp_id", "opponent"), [*SCOPE, "opp_id"], "left")
        .select(*SCOPE, "team_id", "club", "rank", "code", "gameweek", "kickoff_time",
                "opponent", "venue", "difficulty")
    )

"""Player marts: current players, injuries, team of the week, transfers,
the player-by-fixture fact, the player sheet and player histories.

``positions`` is ``stage_positions``, ``clubs`` is ``latest_clubs``,
``gameweek_of_scope`` is ``latest_gameweek`` (the latest played gameweek and
season of each league edition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import SCOPE
from touchline.functions import (
    keep_first,
    keep_top_ties,
    number_rows_spread,
    numeric_text,
    of_newest_loads,
    outcome,
    season_label,
    surrogate_key,
    title_case,
    top_n,
)
from touchline.operators.league import distinct_where_shared, match_sides, shared_names
from touchline.operators.staging import PLAYER_COLUMNS

# Player-sheet metrics in the sheet's column order; the numeric-text ones are
# read as double.
SHEET_METRICS = (
    "goals_scored", "assists", "minutes", "total_points", "starts", "gameweek_points",
    "clean_sheets", "saves", "expected_goals", "expected_assists",
    "expected_goal_involvements", "goals_conceded", "expected_goals_conceded", "own_goals",
    "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "bonus", "bps",
    "influence", "creativity", "threat", "ict_index", "transfers_in_event",
    "transfers_out_event", "transfers_in", "transfers_out",
)
TEXT_METRICS = (
    "expected_goals", "expected_assists", "expected_goal_involvements",
    "expected_goals_conceded", "influence", "creativity", "threat", "ict_index",
)

FACT_COLUMNS = (
    "league_id", "edition", "opp", "player_id", "name", "web_name", "second_name", "club",
    "result", "gameweek_points", "total_points", "starts", "minutes", "goals_scored", "assists",
    "expected_goals", "expected_assists", "expected_goal_involvements", "clean_sheets",
    "goals_conceded", "expected_goals_conceded", "own_goals", "penalties_saved",
    "penalties_missed", "yellow_cards", "red_cards", "saves", "bonus", "bps", "influence",
    "creativity", "threat", "ict_index", "net_transfer", "strength_bench", "cost", "season",
)

LEADER_COLUMNS = ("league_id", "edition", "rank", "web_name", "club", "season", "value")


def current_players(player_loads: DataFrame) -> DataFrame:
    """Latest version of every player, one row per (player id, web name)."""
    chosen = keep_first(
        player_loads, [*SCOPE, "id", "web_name"],
        [F.col("_load_id").desc(), F.col("_list_idx").desc(), F.col("_row_id").desc()],
    )
    return chosen.select(*SCOPE, *PLAYER_COLUMNS)


def current_of_staged(staged_players: DataFrame) -> DataFrame:
    """``current_players`` from the written staged players, which are fewer than the raw rows.

    A player's newest row is also the newest of its state, so it is among them.
    """
    return current_players(of_newest_loads(staged_players, [*SCOPE, "id", "web_name"], SCOPE))


def player_names(player_loads: DataFrame) -> DataFrame:
    """Each player id's newest web name, for resolving ids to names; current players give the same names."""
    chosen = keep_first(
        player_loads.select(*SCOPE, "id", "web_name", "_load_id", "_list_idx", "_row_id"),
        [*SCOPE, "id"],
        [F.col("_load_id").desc(), F.col("_list_idx").desc(), F.col("_row_id").desc()],
    )
    return chosen.select(*SCOPE, "id", "web_name")


def _with_position_and_club(players: DataFrame, positions: DataFrame, clubs: DataFrame,
                            club_col: str = "name") -> DataFrame:
    pos = positions.select(*SCOPE, F.col("id").alias("element_type"), "pos_name", "pos_name_short")
    club = clubs.select(*SCOPE, F.col("id").alias("team"), F.col(club_col).alias("club"))
    return players.join(pos, [*SCOPE, "element_type"]).join(club, [*SCOPE, "team"])


def injury_news(staged_players: DataFrame, positions: DataFrame, clubs: DataFrame) -> DataFrame:
    """Distinct player news other than transfers, newest first.

    The filter is case-sensitive on 'Transfer', so 'transfer agreed' stays;
    news seasons start in July.
    """
    news = staged_players.filter(
        F.col("news").isNotNull() & (F.col("news") != "") & ~F.col("news").contains("Transfer"))
    joined = _with_position_and_club(news, positions, clubs)
    return (
        joined.select(
            *SCOPE, F.col("web_name").alias("name"), F.col("pos_name_short").alias("pos"), "club",
            "news", F.col("news_added").alias("news_dated"),
            season_label("news_added", start_month=7).alias("season"),
        )
        .distinct()
        .orderBy(F.col("news_dated").desc_nulls_last())
    )


def team_of_week(current: DataFrame, positions: DataFrame, clubs: DataFrame,
                 gameweek_of_scope: DataFrame) -> DataFrame:
    """Best goalkeeper and best ten outfield players of each league edition.

    Ranked by gameweek points descending, then cost ascending, then id and
    name, so namesakes both count.  The window keeps at most ten rows per
    (scope, keeper or not) in each map task before the shuffle.
    """
    players = _with_position_and_club(current, positions, clubs).withColumn(
        "_keeper", F.col("pos_name") == "Goalkeeper").filter(F.col("_keeper").isNotNull())
    w = Window.partitionBy(*SCOPE, "_keeper").orderBy(
        F.col("event_points").desc_nulls_last(), F.col("now_cost").asc_nulls_last(),
        F.col("id").asc(), F.col("web_name").asc_nulls_last())
    ranked = players.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 10)
    chosen = ranked.filter(~F.col("_keeper") | (F.col("_rn") == 1))
    return (
        chosen.join(gameweek_of_scope, list(SCOPE), "left")
        .select(*SCOPE, F.col("pos_name").alias("pos"), F.col("web_name").alias("player_name"),
                "club", F.col("event_points").alias("points"), "gameweek", "season", "id")
    )


def transfers(current: DataFrame, positions: DataFrame, clubs: DataFrame,
              gameweek_of_scope: DataFrame, direction: str = "in") -> DataFrame:
    """Most transferred-in (or -out) players per position and name, largest first.

    Namesakes in one position collapse to the highest count; ties are kept.
    """
    metric = "transfers_in_event" if direction == "in" else "transfers_out_event"
    out_col = "transfers_in" if direction == "in" else "transfers_out_event"
    players = _with_position_and_club(current, positions, clubs, club_col="short_name")
    top = keep_top_ties(players, [*SCOPE, "pos_name_short", "web_name"],
                        [F.col(metric).desc_nulls_last()])
    return (
        top.join(gameweek_of_scope, list(SCOPE), "left")
        .select(*SCOPE, F.col("pos_name_short").alias("pos"), F.col("web_name").alias("name"),
                "club", F.col(metric).alias(out_col), "gameweek", "season")
        .distinct()
        .orderBy(F.col(out_col).desc_nulls_last())
    )


def player_fixtures(current: DataFrame, matches: DataFrame, clubs: DataFrame,
                    gameweeks: DataFrame) -> DataFrame:
    """Each current player paired with every fixture of their club (whole-row distinct).

    The fixtures become one row per club side, enriched with the gameweek
    name and both club names (small lookups); both sides are reduced to
    their distinct output values per (scope, club) before the join.  The
    pairs are then distinct already, except where two clubs of a league
    edition share a name: only rows showing such a name go through a final
    distinct.
    """
    sides = match_sides(matches, "event", "kickoff_time")
    gw = gameweeks.select(*SCOPE, F.col("id").alias("event"), "name")
    own = clubs.select(*SCOPE, F.col("id").alias("team_id"), F.col("name").alias("club"))
    opp = clubs.select(*SCOPE, F.col("id").alias("opp_id"), F.col("name").alias("opp"))
    fixtures = (
        sides.join(gw, [*SCOPE, "event"]).join(own, [*SCOPE, "team_id"]).join(opp, [*SCOPE, "opp_id"])
        .select(*SCOPE, F.col("team_id").alias("team"), "name", "club", "opp",
                outcome("scored", "conceded").alias("result"),
                season_label("kickoff_time").alias("season"))
        .distinct()
    )
    squad = current.select(
        *SCOPE, "team", "web_name", "second_name",
        F.col("event_points").alias("gameweek_points"),
        *FACT_COLUMNS[10:33],
        (F.col("transfers_in_event") - F.col("transfers_out_event")).alias("net_transfer"),
        (F.col("transfers_in") - F.col("transfers_out")).alias("strength_bench"),
        F.col("now_cost").alias("cost"),
    ).distinct()
    joined = squad.join(fixtures, [*SCOPE, "team"]).select(
        *SCOPE, "opp",
        surrogate_key("web_name", "second_name", "opp", "name").alias("player_id"),
        *FACT_COLUMNS[4:],
    )
    return distinct_where_shared(joined, shared_names(clubs), ["club"])


def player_sheet(staged_players: DataFrame, team_rows: DataFrame) -> DataFrame:
    """Every staged player version with club, season and 28 metrics.

    Joined on the stable club code to every team-season row, so a player
    keeps a row per version and per season label of the scope.  Numeric
    text is read as double; bad text gives NULL.  Both sides are reduced to
    distinct output values per (scope, code) first; the joined rows are then
    distinct, except where two codes of a league edition share a spelling:
    only rows showing such a spelling go through a final distinct.
    """
    teams = team_rows.select(*SCOPE, F.col("code").alias("team_code"),
                             F.col("name").alias("club"), "season").distinct()
    metrics = []
    for m in SHEET_METRICS:
        if m == "gameweek_points":
            metrics.append(F.col("event_points").alias(m))
        elif m in TEXT_METRICS:
            metrics.append(numeric_text(m).alias(m))
        else:
            metrics.append(F.col(m))
    versions = staged_players.select(*SCOPE, "team_code", "web_name", "second_name",
                                     *metrics).distinct()
    joined = versions.join(teams, [*SCOPE, "team_code"]).select(
        *SCOPE, "web_name", "second_name", "club", "season", *SHEET_METRICS)
    shared = shared_names(teams, name_col="club", id_col="team_code")
    return distinct_where_shared(joined, shared, ["club"])


def _leader_order(value: str = "value"):
    return [F.col(value).desc_nulls_last(), F.col("web_name").asc_nulls_last(),
            F.col("club").asc_nulls_last(), F.col("season").asc_nulls_last()]


def _ranked_sheet(sheet: DataFrame, value, n: int) -> DataFrame:
    scored = sheet.select(*SCOPE, "web_name", "club", "season", value.cast("double").alias("value"))
    w = Window.partitionBy(*SCOPE).orderBy(*_leader_order())
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(*LEADER_COLUMNS))


def top_players(sheet: DataFrame, metric: str, n: int = 10) -> DataFrame:
    """Top ``n`` player-sheet rows per league edition by any of the 28 metrics."""
    if metric not in SHEET_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    return _ranked_sheet(sheet, F.col(metric), n)


def top_unique_players(sheet: DataFrame, metric: str = "assists") -> DataFrame:
    """Top ten by assists or minutes with repeated names removed.

    Ranks keep their original positions, so fewer than ten rows can remain.
    """
    top = top_players(sheet, metric, 10)
    first = Window.partitionBy(*SCOPE, "web_name")
    return (top.withColumn("_first", F.min("rank").over(first))
            .filter(F.col("web_name").isNull() | (F.col("rank") == F.col("_first")))
            .select(*LEADER_COLUMNS))


def search_players(sheet: DataFrame, pattern: str, metric: str = "total_points",
                   n: int = 200) -> DataFrame:
    """Case-insensitive regex search on web names, best first by ``metric``.

    The pattern is a Java regular expression run with Unicode case folding,
    so 'É' matches 'é'; it matches anywhere in the name.
    """
    if metric not in SHEET_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    hits = sheet.filter(F.col("web_name").rlike("(?iu)" + pattern))
    return _ranked_sheet(hits, F.col(metric), n)


def transfer_leaders(sheet: DataFrame, direction: str = "in", n: int = 10) -> DataFrame:
    """Top 10 or 15 player-sheet rows by gameweek transfers in or out."""
    metric = "transfers_in_event" if direction == "in" else "transfers_out_event"
    return _ranked_sheet(sheet, F.col(metric), n)


def injury_feed(news: DataFrame, mode: str = "latest", season: str | None = None,
                club: str = "All") -> DataFrame:
    """Newest injury news: 40 for a season and club, 5 overall, or all of a season."""
    rows = news
    limit = None
    if mode == "filtered":
        rows = rows.filter(F.col("season") == season)
        if club != "All":
            rows = rows.filter(F.col("club") == club)
        limit = 40
    elif mode == "latest":
        limit = 5
    elif mode == "season":
        rows = rows.filter(F.col("season") == season)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    order = [F.col("news_dated").desc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("club").asc_nulls_last(), F.col("pos").asc_nulls_last(),
             F.col("news").asc_nulls_last()]
    if limit is not None:
        ranked = top_n(rows, list(SCOPE), order, limit)
    else:
        # A whole season of one league's news can be large: number it spread
        # over many tasks instead of one window per league.
        ranked = number_rows_spread(rows, list(SCOPE), order, "rank")
    return ranked.select(*SCOPE, "rank", "name", "pos", "club", "news", "news_dated", "season")


def lineup(team: DataFrame) -> DataFrame:
    """The team of the week in lines (keeper 1 to forwards 4) with numbered slots."""
    line = (F.when(F.col("pos") == "Goalkeeper", 1).when(F.col("pos") == "Defender", 2)
            .when(F.col("pos") == "Midfielder", 3).when(F.col("pos") == "Forward", 4))
    w = Window.partitionBy(*SCOPE, "line").orderBy(
        F.col("points").desc_nulls_last(), F.col("player_name").asc_nulls_last(), F.col("id").asc())
    return (
        team.withColumn("line", line.cast("int"))
        .withColumn("slot", F.row_number().over(w))
        .select(*SCOPE, "line", "slot", "id", "player_name", "club", "points",
                F.concat(F.col("player_name"), F.lit(" ("), F.col("points").cast("string"),
                         F.lit(")")).alias("label"))
    )


def fact_leaders(fact: DataFrame, season: str, n: int = 10) -> DataFrame:
    """Top ten (name, club, value) per league edition for goals, assists and
    minutes from the player-by-fixture fact, in one pass over the fact."""
    metrics = ("goals_scored", "assists", "minutes")
    triples = (
        fact.filter(F.col("season") == season)
        .select(*SCOPE, F.col("web_name").alias("name"), "club",
                F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                   for m in metrics])))
        .distinct()
    )
    w = Window.partitionBy(*SCOPE, "metric").orderBy(
        F.col("value").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("club").asc_nulls_last())
    return (triples.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(*SCOPE, "metric", "rank", "name", "club", "value"))


def filter_options(results: DataFrame, sheet: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Sorted choices for the dashboard filters per league edition.

    Each kind is made distinct first, so the numbering windows only see a
    handful of seasons, the clubs and the gameweek ids of one scope.
    """
    seasons = results.select(*SCOPE, F.lit("season").alias("kind"), F.col("season").alias("value"),
                             F.lit(None).cast("bigint").alias("_n")) \
        .filter(F.col("value").isNotNull()).distinct()
    clubs = sheet.select(*SCOPE, F.lit("club").alias("kind"), F.col("club").alias("value"),
                         F.lit(None).cast("bigint").alias("_n")) \
        .filter(F.col("value").isNotNull()).distinct()
    weeks = gameweeks.select(*SCOPE, F.lit("gameweek").alias("kind"),
                             F.col("id").cast("string").alias("value"), F.col("id").alias("_n")) \
        .filter(F.col("_n").isNotNull()).distinct()
    options = seasons.unionByName(clubs).unionByName(weeks)
    order = F.when(F.col("kind") == "season", None).otherwise(F.col("_n"))
    w = Window.partitionBy(*SCOPE, "kind").orderBy(
        F.when(F.col("kind") == "season", F.col("value")).desc_nulls_last(),
        order.asc_nulls_last(),
        F.when(F.col("kind") == "club", F.col("value")).asc_nulls_last(),
    )
    return options.withColumn("ordinal", F.row_number().over(w)).select(
        *SCOPE, "kind", "value", "ordinal")


def _player_per_load(player_loads: DataFrame, *cols: str) -> DataFrame:
    """One row per (scope, player, load); replayed copies count once."""
    return keep_first(
        player_loads.select(*SCOPE, "id", "_load_id", "_list_idx", "_row_id", *cols),
        [*SCOPE, "id", "_load_id"],
        [F.col("_list_idx").desc(), F.col("_row_id").desc()],
    )


def _load_times(feed_loads: DataFrame) -> DataFrame:
    return feed_loads.select(*SCOPE, "_load_id", "loaded_at")


def player_price_changes(player_loads: DataFrame, feed_loads: DataFrame) -> DataFrame:
    """Every price change of every player between consecutive loads."""
    per_load = _player_per_load(player_loads, "now_cost")
    w = Window.partitionBy(*SCOPE, "id").orderBy("_load_id")
    with_prev = per_load.select(
        *SCOPE, "id", "_load_id", F.col("now_cost").alias("new_cost"),
        F.lag("now_cost").over(w).alias("old_cost"),
        F.row_number().over(w).alias("_n"),
    )
    changed = with_prev.filter((F.col("_n") > 1) & ~F.col("old_cost").eqNullSafe(F.col("new_cost")))
    return (
        changed.join(_load_times(feed_loads), [*SCOPE, "_load_id"], "left")
        .select(*SCOPE, "id", "_load_id", "loaded_at", "old_cost", "new_cost",
                (F.col("new_cost") - F.col("old_cost")).alias("change"))
    )


TRACKED = ("team", "web_name", "now_cost", "status", "news")


def player_change_history(player_loads: DataFrame, feed_loads: DataFrame) -> DataFrame:
    """Version history of every player: runs of consecutive loads with equal
    club, name, price, status and news, with validity intervals."""
    per_load = _player_per_load(player_loads, *TRACKED)
    w = Window.partitionBy(*SCOPE, "id").orderBy("_load_id")
    prev_same = None
    for c in TRACKED:
        same = F.lag(c).over(w).eqNullSafe(F.col(c))
        prev_same = same if prev_same is None else (prev_same & same)
    flagged = per_load.withColumn(
        "_new", F.when(F.row_number().over(w) == 1, 1).when(prev_same, 0).otherwise(1))
    versioned = flagged.withColumn(
        "version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("int"))
    runs = versioned.groupBy(*SCOPE, "id", "version").agg(
        F.min("_load_id").alias("first_load_id"),
        F.max("_load_id").alias("last_load_id"),
        F.count(F.lit(1)).alias("n_loads"),
        *[F.min_by(c, "_load_id").alias(c) for c in TRACKED],
    )
    starts = runs.join(_load_times(feed_loads).withColumnRenamed("_load_id", "first_load_id")
                       .withColumnRenamed("loaded_at", "valid_from"),
                       [*SCOPE, "first_load_id"], "left")
    nxt = Window.partitionBy(*SCOPE, "id").orderBy("version")
    return starts.select(
        *SCOPE, "id", "version", *TRACKED, "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        "first_load_id", "last_load_id", "n_loads",
    )


def club_membership_changes(club_loads: DataFrame) -> DataFrame:
    """Which clubs joined or left each league between editions, by stable code."""
    per_edition = keep_first(
        club_loads.select("league_id", "edition", "code", "id", "name", "_load_id", "_row_id"),
        ["league_id", "code", "edition"],
        [F.col("_load_id").desc(), F.col("_row_id").asc()],
    )
    editions = club_loads.select("league_id", "edition").distinct()
    codes = club_loads.select("league_id", "edition", "code").distinct()

    def neighbour(shift: int, flag: str) -> DataFrame:
        has_edition = editions.select("league_id", (F.col("edition") + shift).alias("edition"),
                                      F.lit(True).alias("_has_edition"))
        has_code = codes.select("league_id", (F.col("edition") + shift).alias("edition"), "code",
                                F.lit(True).alias("_has_code"))
        return (per_edition.select("league_id", "edition", "code")
                .join(has_edition, ["league_id", "edition"], "left")
                .join(has_code, ["league_id", "edition", "code"], "left")
                .select("league_id", "edition", "code",
                        (F.coalesce("_has_edition", F.lit(False))
                         & ~F.coalesce("_has_code", F.lit(False))).alias(flag)))

    return (
        per_edition.join(neighbour(1, "joined"), ["league_id", "edition", "code"])
        .join(neighbour(-1, "left_after"), ["league_id", "edition", "code"])
        .select("league_id", "code", "edition", F.col("id").alias("team_id"), "name",
                "joined", "left_after")
    )


# Share grid for approximate percentiles: 0.000, 0.001, ..., 1.000.
PERCENTILE_GRID = 1000


def points_percentiles(player_loads: DataFrame, percentile_ranks: DataFrame,
                       accuracy: int = 10000) -> DataFrame:
    """Approximate season-points thresholds at the declared percentile ranks.

    Each scope's latest player totals feed one ``percentile_approx`` sketch
    over a fixed grid of 1001 shares; partial sketches merge map-side, so no
    task ever sorts a whole league.  The value at position k from the top
    (k = max(1, ceil(p n / 100))) is read from the grid point nearest to
    ascending position n - k + 1, within max(1, n / 100) positions.
    """
    latest = keep_first(
        player_loads.select(*SCOPE, "id", "total_points", "_load_id", "_list_idx", "_row_id"),
        [*SCOPE, "id"],
        [F.col("_load_id").desc(), F.col("_list_idx").desc(), F.col("_row_id").desc()],
    ).filter(F.col("total_points").isNotNull())
    shares = F.array(*[F.lit(i / PERCENTILE_GRID) for i in range(PERCENTILE_GRID + 1)])
    sketch = latest.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("n_players"),
        F.percentile_approx("total_points", shares, accuracy).alias("_q"),
    )
    k = F.greatest(F.lit(1), F.ceil(F.col("p") * F.col("n_players") / 100))
    ascending = F.col("n_players") - k + 1
    index = F.round(ascending * PERCENTILE_GRID / F.col("n_players")).cast("int")
    ranks = percentile_ranks.select(*SCOPE, F.col("value").alias("p"))
    return (
        sketch.join(ranks, list(SCOPE))
        .select(*SCOPE, "p",
                F.element_at("_q", F.least(F.greatest(index, F.lit(0)), F.lit(PERCENTILE_GRID)) + 1)
                .cast("bigint").alias("points_at_rank"),
                "n_players")
    )


def player_points_by_gameweek(player_loads: DataFrame, gameweek_loads: DataFrame) -> DataFrame:
    """Each player's points per finished gameweek, rebuilt from snapshots.

    A gameweek's points are read from the newest load taken while it was the
    current, finished gameweek.  The qualifying loads are a small list, so
    the join is a filter of the player rows by load.
    """
    loads = (gameweek_loads.filter(F.col("is_current") & F.col("finished"))
             .select(*SCOPE, "_load_id", F.col("id").alias("gameweek")).distinct())
    rows = player_loads.select(*SCOPE, "id", "_load_id", "_list_idx", "_row_id",
                               "event_points", "total_points").join(loads, [*SCOPE, "_load_id"])
    chosen = keep_first(rows, [*SCOPE, "id", "gameweek"],
                        [F.col("_load_id").desc(), F.col("_list_idx").desc(), F.col("_row_id").desc()])
    return chosen.select(*SCOPE, "id", "gameweek", F.col("event_points").alias("points"),
                         "total_points", "_load_id")


def club_name_title_case(club_loads: DataFrame) -> DataFrame:
    """Every distinct club spelling with its title-cased form."""
    names = club_loads.select("name").filter(F.col("name").isNotNull()).distinct()
    return names.select("name", title_case("name").alias("title"))


def player_form(points_by_gameweek: DataFrame, names: DataFrame, last: int = 5) -> DataFrame:
    """Each player's points over their last ``last`` finished gameweeks.

    Reads the per-gameweek points rebuilt from snapshots
    (``player_points_by_gameweek``); the window keeps at most ``last`` rows
    per player in each map task.  Output: league_id, edition, id, web_name
    (newest), n_gameweeks, points_last5, average_last5, last_gameweek.
    """
    recent = top_n(points_by_gameweek, [*SCOPE, "id"], [F.col("gameweek").desc()], last, "_rn")
    form = recent.groupBy(*SCOPE, "id").agg(
        F.count(F.lit(1)).alias("n_gameweeks"),
        F.sum("points").alias("points_last5"),
        F.avg("points").alias("average_last5"),
        F.max("gameweek").alias("last_gameweek"),
    )
    return form.join(names, [*SCOPE, "id"], "left").select(
        *SCOPE, "id", "web_name", "n_gameweeks", "points_last5", "average_last5", "last_gameweek")

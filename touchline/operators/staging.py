"""Staging tables: de-duplicated, renamed and keyed views of the raw loads.

Every load is a full snapshot, so a club, player, gameweek or fixture
appears once per load (and twice when a batch was appended twice).  Each
function keeps the rows the marts need and adds surrogate keys and audit
stamps.  The de-duplication orders by ``_load_id`` first, so a stale copy
never wins over a newer load, whatever order the files landed in.

Keys always start with the scope ``(league_id, edition)``: ids are only
unique within one league edition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import SCOPE
from touchline.functions import keep_first, season_label, surrogate_key

STRENGTH_COLUMNS = (
    "strength",
    "strength_overall_home",
    "strength_overall_away",
    "strength_attack_home",
    "strength_attack_away",
    "strength_defence_home",
    "strength_defence_away",
)

PLAYER_COLUMNS = (
    "id", "team", "team_code", "element_type", "first_name", "second_name", "web_name",
    "status", "news", "news_added", "chance_of_playing_next_round", "now_cost",
    "event_points", "total_points", "form", "points_per_game", "selected_by_percent",
    "starts", "minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded",
    "own_goals", "penalties_saved", "penalties_missed", "yellow_cards", "red_cards",
    "saves", "bonus", "bps", "influence", "creativity", "threat", "ict_index",
    "expected_goals", "expected_assists", "expected_goal_involvements",
    "expected_goals_conceded", "transfers_in", "transfers_out", "transfers_in_event",
    "transfers_out_event", "_row_id", "_parent_id", "_list_idx", "_load_id",
)

GAMEWEEK_COLUMNS = (
    "id", "name", "deadline_time", "average_entry_score", "finished", "data_checked",
    "highest_scoring_entry", "deadline_time_epoch", "deadline_time_game_offset",
    "highest_score", "is_previous", "is_current", "is_next", "cup_leagues_created",
    "h2h_ko_matches_created", "ranked_count", "most_selected", "most_transferred_in",
    "top_element", "top_element_info__id", "top_element_info__points", "transfers_made",
    "most_captained", "most_vice_captained", "_parent_id", "_list_idx", "_row_id", "_load_id",
)

MATCH_COLUMNS = (
    "code", "id", "event", "kickoff_time", "started", "finished", "finished_provisional",
    "minutes", "team_h", "team_a", "team_h_score", "team_a_score", "team_h_difficulty",
    "team_a_difficulty", "pulse_id", "load_date", "_load_id",
)


def as_of_date(as_of: date | str | None) -> Column:
    """The audit stamp: the given date, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def _is_nested(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.ArrayType, T.StructType, T.MapType))


def stage_settings(feed_loads: DataFrame) -> DataFrame:
    """Root settings of every bootstrap load, one flat row per load.

    List and struct columns are left out; they become their own staging
    tables.  New scalar settings that a later feed adds pass through.
    """
    scalars = [f.name for f in feed_loads.schema.fields if not _is_nested(f.dataType)]
    return feed_loads.select(*scalars)


def stage_teams(club_loads: DataFrame, as_of=None) -> DataFrame:
    """One row per club id and exact spelling of its name, from the newest load.

    Case or spacing variants of one club stay separate rows, as in the feed.
    """
    chosen = keep_first(
        club_loads,
        [*SCOPE, "id", "name"],
        [F.col("_load_id").desc(), F.col("pulse_id").asc_nulls_last(), F.col("_row_id").asc()],
    )
    return chosen.select(
        *SCOPE, "id", "name", "code", "short_name", "pulse_id", *STRENGTH_COLUMNS, "_load_id",
        surrogate_key("id", "code", "name", "pulse_id").alias("sid"),
        as_of_date(as_of).alias("created_at"),
    )


def latest_clubs(club_loads: DataFrame) -> DataFrame:
    """Each club's row in the newest load of its scope: the name the marts show.

    Output: league_id, edition, id, name, short_name, code.  Small: one row
    per club and league edition.
    """
    chosen = keep_first(club_loads, [*SCOPE, "id"],
                        [F.col("_load_id").desc(), F.col("_row_id").asc()])
    return chosen.select(*SCOPE, "id", "name", "short_name", "code")


def stage_positions(position_loads: DataFrame, as_of=None) -> DataFrame:
    """One row per position, renamed for the marts."""
    chosen = keep_first(
        position_loads,
        [*SCOPE, "id"],
        [F.col("_load_id").desc(), F.col("plural_name").asc_nulls_last(), F.col("_row_id").asc()],
    )
    return chosen.select(
        *SCOPE, "id", "plural_name", "plural_name_short",
        F.col("singular_name").alias("pos_name"),
        F.col("singular_name_short").alias("pos_name_short"),
        F.col("squad_select").alias("per_team_sel"),
        F.col("squad_min_play").alias("per_team_min"),
        F.col("squad_max_play").alias("per_team_max"),
        "ui_shirt_specific",
        F.col("element_count").alias("no_of_players"),
        "_load_id",
        surrogate_key("id", "plural_name", "singular_name").alias("sid"),
        as_of_date(as_of).alias("created_at"),
    )


def stage_players(player_loads: DataFrame, as_of=None) -> DataFrame:
    """One player row per distinct points-and-minutes state.

    A player keeps a row for every (web_name, total_points, minutes) state
    the season-to-date totals passed through, each copied from the newest
    load showing that state; replayed batches add nothing.
    """
    chosen = keep_first(
        player_loads,
        [*SCOPE, "id", "web_name", "total_points", "minutes"],
        [F.col("_load_id").desc(), F.col("_list_idx").desc(), F.col("_row_id").desc()],
    )
    return chosen.select(
        *SCOPE, *PLAYER_COLUMNS,
        surrogate_key("id", "team_code", "second_name", "web_name").alias("sid"),
        as_of_date(as_of).alias("created_at"),
    )


def stage_stat_labels(feed_loads: DataFrame, as_of=None) -> DataFrame:
    """The distinct statistic labels the feed declares, per league edition."""
    items = feed_loads.select(*SCOPE, F.explode("element_stats").alias("s"))
    return (
        items.select(*SCOPE, F.col("s.label").alias("label"), F.col("s.name").alias("name"))
        .distinct()
        .select(*SCOPE, "label", "name", surrogate_key("label", "name").alias("sid"),
                as_of_date(as_of).alias("created_at"))
    )


def latest_gameweek_rows(gameweek_loads: DataFrame) -> DataFrame:
    """Each gameweek's row from the newest load, nested chip list included."""
    return keep_first(gameweek_loads, [*SCOPE, "id"],
                      [F.col("_load_id").desc(), F.col("_row_id").asc()])


def flatten_gameweeks(rows: DataFrame) -> DataFrame:
    """Gameweek rows flattened to the gameweek dimension's columns."""
    flat = rows.withColumns({
        "top_element_info__id": F.col("top_element_info.id"),
        "top_element_info__points": F.col("top_element_info.points"),
    })
    return flat.select(
        *SCOPE, *GAMEWEEK_COLUMNS,
        season_label("deadline_time").alias("season"),
        surrogate_key("id", "name", "deadline_time", types={"deadline_time": "timestamp"}).alias("sid"),
    )


def stage_gameweeks(gameweek_loads: DataFrame) -> DataFrame:
    """The latest state of every gameweek, flattened, with its season label.

    This is also the gameweek dimension the marts join to.
    """
    return flatten_gameweeks(latest_gameweek_rows(gameweek_loads))


def stage_chip_plays(gameweek_loads: DataFrame, as_of=None) -> DataFrame:
    """Every chip play nested in every gameweek row of every load, as child rows."""
    items = gameweek_loads.select(
        *SCOPE, F.col("id").alias("gameweek_id"), "_load_id", F.col("_row_id").alias("_parent_id"),
        F.posexplode("chip_plays").alias("_list_idx", "c"),
    )
    return items.select(
        *SCOPE, "gameweek_id", "_load_id", "_parent_id", F.col("_list_idx").cast("int").alias("_list_idx"),
        F.col("c.chip_name").alias("chip_name"), F.col("c.num_played").alias("num_played"),
        as_of_date(as_of).alias("created_at"),
    )


def stage_phases(feed_loads: DataFrame) -> DataFrame:
    """The named gameweek ranges, one row per (id, name) from the newest load."""
    items = feed_loads.select(*SCOPE, "_load_id", F.posexplode("phases").alias("_pos", "p"))
    flat = items.select(
        *SCOPE, "_load_id", "_pos",
        *[F.col(f"p.{c}").alias(c) for c in ("id", "name", "start_event", "stop_event", "highest_score")],
    )
    chosen = keep_first(flat, [*SCOPE, "id", "name"],
                        [F.col("_load_id").desc(), F.col("_pos").asc()])
    return chosen.select(
        *SCOPE, "id", "name", "start_event", "stop_event", "highest_score",
        surrogate_key("id", "name", "start_event", "stop_event").alias("sid"),
    )


def stage_percentile_ranks(feed_loads: DataFrame) -> DataFrame:
    """The distinct percentile ranks the game settings declare (a lookup list)."""
    return (
        feed_loads.select(*SCOPE, F.explode("game_settings__percentile_ranks").alias("value"))
        .distinct()
    )


def stage_tiebreak_stats(feed_loads: DataFrame) -> DataFrame:
    """The head-to-head tiebreak statistics of every load, one row per list item."""
    items = feed_loads.select(
        *SCOPE, "_load_id",
        F.posexplode("game_settings__league_h2h_tiebreak_stats").alias("_list_idx", "value"),
    )
    return items.select(*SCOPE, "_load_id", F.col("_list_idx").cast("int").alias("_list_idx"), "value")


def stage_matches(fixture_loads: DataFrame, as_of=None) -> DataFrame:
    """The latest state of every fixture, keyed by its stable code.

    A fixture moved to another gameweek keeps only its latest event, and a
    postponed one keeps its NULL event and kickoff.
    """
    chosen = keep_first(fixture_loads, [*SCOPE, "code"], [F.col("_load_id").desc()])
    return match_columns(chosen, as_of)


def match_columns(latest_fixtures: DataFrame, as_of=None) -> DataFrame:
    """Staged match columns of one-row-per-fixture input, with season and stamp."""
    return latest_fixtures.select(
        *SCOPE, *MATCH_COLUMNS,
        season_label("kickoff_time").alias("season"),
        as_of_date(as_of).alias("created_at"),
    )

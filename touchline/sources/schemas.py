"""Schemas of the feed's objects and of the raw tables built from them.

The bootstrap document nests clubs (``teams``), players (``elements``),
positions (``element_types``), gameweeks (``events``, each with
``chip_plays``), statistic labels, phases and the game settings; the
fixtures feed is an array of fixture objects.  Giving the JSON reader these
schemas keeps types stable from load to load (an always-NULL field would
otherwise be inferred as text) and lets a changed type be detected.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, TS, I = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.IntegerType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


CLUB_FIELDS = (
    ("id", L), ("code", L), ("name", S), ("short_name", S), ("pulse_id", L), ("strength", L),
    ("strength_overall_home", L), ("strength_overall_away", L), ("strength_attack_home", L),
    ("strength_attack_away", L), ("strength_defence_home", L), ("strength_defence_away", L),
    ("unavailable", B),
)

POSITION_FIELDS = (
    ("id", L), ("plural_name", S), ("plural_name_short", S), ("singular_name", S),
    ("singular_name_short", S), ("squad_select", L), ("squad_min_play", L), ("squad_max_play", L),
    ("ui_shirt_specific", B), ("sub_positions_locked", T.ArrayType(L)), ("element_count", L),
)

PLAYER_FIELDS = (
    ("id", L), ("team", L), ("team_code", L), ("element_type", L), ("first_name", S),
    ("second_name", S), ("web_name", S), ("status", S), ("news", S), ("news_added", TS),
    ("chance_of_playing_next_round", L), ("now_cost", L), ("event_points", L), ("total_points", L),
    ("form", S), ("points_per_game", S), ("selected_by_percent", S), ("starts", L), ("minutes", L),
    ("goals_scored", L), ("assists", L), ("clean_sheets", L), ("goals_conceded", L), ("own_goals", L),
    ("penalties_saved", L), ("penalties_missed", L), ("yellow_cards", L), ("red_cards", L),
    ("saves", L), ("bonus", L), ("bps", L), ("influence", S), ("creativity", S), ("threat", S),
    ("ict_index", S), ("expected_goals", S), ("expected_assists", S),
    ("expected_goal_involvements", S), ("expected_goals_conceded", S), ("transfers_in", L),
    ("transfers_out", L), ("transfers_in_event", L), ("transfers_out_event", L),
)

CHIP_PLAY = struct(("chip_name", S), ("num_played", L))
TOP_ELEMENT_INFO = struct(("id", L), ("points", L))

GAMEWEEK_FIELDS = (
    ("id", L), ("name", S), ("deadline_time", TS), ("deadline_time_epoch", L),
    ("deadline_time_game_offset", L), ("release_time", TS), ("average_entry_score", L),
    ("finished", B), ("data_checked", B), ("highest_scoring_entry", L), ("highest_score", L),
    ("is_previous", B), ("is_current", B), ("is_next", B), ("cup_leagues_created", B),
    ("h2h_ko_matches_created", B), ("ranked_count", L), ("chip_plays", T.ArrayType(CHIP_PLAY)),
    ("most_selected", L), ("most_transferred_in", L), ("top_element", L),
    ("top_element_info", TOP_ELEMENT_INFO), ("transfers_made", L), ("most_captained", L),
    ("most_vice_captained", L),
)

STAT_LABEL = struct(("label", S), ("name", S))
PHASE = struct(("id", L), ("name", S), ("start_event", L), ("stop_event", L), ("highest_score", L))

GAME_SETTINGS = struct(
    ("squad_squadsize", L), ("squad_team_limit", L), ("timezone", S),
    ("percentile_ranks", T.ArrayType(L)), ("league_h2h_tiebreak_stats", T.ArrayType(S)),
)

BOOTSTRAP_SCHEMA = struct(
    ("game_settings", GAME_SETTINGS),
    ("teams", T.ArrayType(struct(*CLUB_FIELDS))),
    ("elements", T.ArrayType(struct(*PLAYER_FIELDS))),
    ("element_types", T.ArrayType(struct(*POSITION_FIELDS))),
    ("element_stats", T.ArrayType(STAT_LABEL)),
    ("events", T.ArrayType(struct(*GAMEWEEK_FIELDS))),
    ("phases", T.ArrayType(PHASE)),
    ("total_players", L),
)

FIXTURE_FIELDS = (
    ("code", L), ("event", L), ("finished", B), ("finished_provisional", B), ("id", L),
    ("kickoff_time", TS), ("minutes", L), ("provisional_start_time", B), ("started", B),
    ("team_a", L), ("team_a_score", L), ("team_h", L), ("team_h_score", L),
    ("team_h_difficulty", L), ("team_a_difficulty", L), ("pulse_id", L),
)
FIXTURE_SCHEMA = struct(*FIXTURE_FIELDS)

LINEAGE = (("_row_id", S), ("_parent_id", S), ("_list_idx", I), ("_load_id", L),
           ("league_id", L), ("edition", L))

FEED_LOADS = struct(
    ("_load_id", L), ("_row_id", S), ("league_id", L), ("edition", L), ("loaded_at", TS),
    ("game_settings__squad_squadsize", L), ("game_settings__squad_team_limit", L),
    ("game_settings__timezone", S), ("game_settings__percentile_ranks", T.ArrayType(L)),
    ("game_settings__league_h2h_tiebreak_stats", T.ArrayType(S)), ("total_players", L),
    ("element_stats", T.ArrayType(STAT_LABEL)), ("phases", T.ArrayType(PHASE)),
)


def child_table(fields) -> T.StructType:
    """A child table: its row id first, then the object's fields, then lineage."""
    return struct(("_row_id", S), *fields, *LINEAGE[1:])


CLUB_LOADS = child_table(CLUB_FIELDS)
POSITION_LOADS = child_table(POSITION_FIELDS)
PLAYER_LOADS = child_table(PLAYER_FIELDS)
GAMEWEEK_LOADS = child_table(GAMEWEEK_FIELDS)
FIXTURE_LOADS = struct(*FIXTURE_FIELDS, ("load_date", TS), ("_load_id", L), ("league_id", L),
                       ("edition", L))

RAW_SCHEMAS = {
    "feed_loads": FEED_LOADS,
    "club_loads": CLUB_LOADS,
    "position_loads": POSITION_LOADS,
    "player_loads": PLAYER_LOADS,
    "gameweek_loads": GAMEWEEK_LOADS,
    "fixture_loads": FIXTURE_LOADS,
}

# Raw-table columns of each array of the bootstrap document, by array name.
BOOTSTRAP_ARRAYS = {
    "teams": ("club_loads", CLUB_FIELDS),
    "elements": ("player_loads", PLAYER_FIELDS),
    "element_types": ("position_loads", POSITION_FIELDS),
    "events": ("gameweek_loads", GAMEWEEK_FIELDS),
}

"""DuckDB SQL restating what the staging tables and marts return.

Written independently of the DataFrame code, over views named like the raw
tables (``fixture_loads``, ``club_loads`` ...).  Tests run both and compare
the rows.  Each constant is named for the table it computes.  Timestamps are
read in UTC with ``AT TIME ZONE 'UTC'``.
"""

from __future__ import annotations

# Text written in place of NULL inside a surrogate key.
NULL_MARKER = "'_dbt_utils_surrogate_key_null_'"


def _season(ts: str, start: int = 8) -> str:
    m = f"month({ts} AT TIME ZONE 'UTC')"
    y = f"year({ts} AT TIME ZONE 'UTC')"
    return (f"CASE WHEN {m} BETWEEN {start} AND 12 THEN CAST({y} AS VARCHAR) || '-' || CAST({y} + 1 AS VARCHAR) "
            f"WHEN {m} BETWEEN 1 AND 5 THEN CAST({y} - 1 AS VARCHAR) || '-' || CAST({y} AS VARCHAR) END")


def _key(*parts: str) -> str:
    texts = ", ".join(f"coalesce({p}, {NULL_MARKER})" for p in parts)
    return f"md5(concat_ws('-', {texts}))"


def _txt(c: str) -> str:
    return f"CAST({c} AS VARCHAR)"


def _ts_txt(c: str) -> str:
    return f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"


def _outcome(a: str, b: str) -> str:
    return f"CASE WHEN {a} > {b} THEN 'W' WHEN {a} = {b} THEN 'D' WHEN {a} < {b} THEN 'L' END"


def _points(a: str, b: str) -> str:
    return f"CAST(CASE WHEN {a} > {b} THEN 3 WHEN {a} = {b} THEN 1 WHEN {a} < {b} THEN 0 END AS BIGINT)"


MATCHES_CTE = f"""
sm AS (
  SELECT league_id, edition, code, id, event, kickoff_time, started, finished, finished_provisional,
         minutes, team_h, team_a, team_h_score, team_a_score, team_h_difficulty, team_a_difficulty,
         pulse_id, load_date, _load_id, {_season('kickoff_time')} AS season
  FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, code ORDER BY _load_id DESC) AS rn
        FROM fixture_loads) WHERE rn = 1
)"""

CLUBS_CTE = """
cl AS (
  SELECT league_id, edition, id, name, short_name, code
  FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id ORDER BY _load_id DESC, _row_id) AS rn
        FROM club_loads) WHERE rn = 1
)"""

GAMEWEEKS_CTE = f"""
gwr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id ORDER BY _load_id DESC, _row_id) AS rn
                 FROM gameweek_loads) WHERE rn = 1
),
gw AS (
  SELECT league_id, edition, id, name, deadline_time, average_entry_score, finished, data_checked,
         highest_scoring_entry, deadline_time_epoch, deadline_time_game_offset, highest_score,
         is_previous, is_current, is_next, cup_leagues_created, h2h_ko_matches_created, ranked_count,
         most_selected, most_transferred_in, top_element, top_element_info.id AS top_element_info__id,
         top_element_info.points AS top_element_info__points, transfers_made, most_captained,
         most_vice_captained, _parent_id, _list_idx, _row_id, _load_id,
         {_season('deadline_time')} AS season,
         {_key('CAST(id AS VARCHAR)', 'name', _ts_txt('deadline_time'))} AS sid
  FROM gwr
)"""

RESULTS_CTE = f"""
res AS (
  SELECT DISTINCT m.league_id, m.edition, m.team_h AS home_id, m.team_a AS away_id,
         a.name AS away_team, g.name AS name, m.team_h_score AS home_team_goals,
         m.team_a_score AS away_team_goals, m.team_a_score - m.team_h_score AS gd,
         h.name AS home_team, m.season,
         {_points('m.team_a_score', 'm.team_h_score')} AS points_f_away,
         {_outcome('m.team_a_score', 'm.team_h_score')} AS result_f_away,
         {_outcome('m.team_h_score', 'm.team_a_score')} AS result_f_home,
         {_points('m.team_h_score', 'm.team_a_score')} AS points_f_home,
         m.kickoff_time
  FROM sm m
  JOIN gw g ON g.league_id = m.league_id AND g.edition = m.edition AND g.id = m.event
  JOIN cl h ON h.league_id = m.league_id AND h.edition = m.edition AND h.id = m.team_h
  JOIN cl a ON a.league_id = m.league_id AND a.edition = m.edition AND a.id = m.team_a
  WHERE m.finished
)"""

SCOPE_SEASON_CTE = """
ss AS (SELECT league_id, edition, max(season) AS season FROM sm GROUP BY league_id, edition)"""

GOAL_DIFFERENCE_CTE = """
gd_rows AS (
  SELECT league_id, edition, team_h AS team_id, team_h_score AS scored, team_a_score AS conceded FROM sm
  UNION ALL
  SELECT league_id, edition, team_a, team_a_score, team_h_score FROM sm
),
gdiff AS (
  SELECT r.league_id, r.edition, r.team_id, c.name AS club,
         CAST(coalesce(sum(r.scored), 0) AS BIGINT) AS goals_scored,
         CAST(coalesce(sum(r.conceded), 0) AS BIGINT) AS goals_conceded
  FROM gd_rows r JOIN cl c ON c.league_id = r.league_id AND c.edition = r.edition AND c.id = r.team_id
  GROUP BY r.league_id, r.edition, r.team_id, c.name
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


STAGE_MATCHES = _with(MATCHES_CTE) + "SELECT *, current_date AS created_at FROM sm"

STAGE_TEAMS = f"""
SELECT league_id, edition, id, name, code, short_name, pulse_id, strength, strength_overall_home,
       strength_overall_away, strength_attack_home, strength_attack_away, strength_defence_home,
       strength_defence_away, _load_id,
       {_key(_txt('id'), _txt('code'), 'name', _txt('pulse_id'))} AS sid, current_date AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id, name
                                   ORDER BY _load_id DESC, pulse_id ASC NULLS LAST, _row_id) AS rn
      FROM club_loads) WHERE rn = 1
"""

STAGE_POSITIONS = f"""
SELECT league_id, edition, id, plural_name, plural_name_short, singular_name AS pos_name,
       singular_name_short AS pos_name_short, squad_select AS per_team_sel,
       squad_min_play AS per_team_min, squad_max_play AS per_team_max, ui_shirt_specific,
       element_count AS no_of_players, _load_id,
       {_key(_txt('id'), 'plural_name', 'singular_name')} AS sid, current_date AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id
                                   ORDER BY _load_id DESC, plural_name ASC NULLS LAST, _row_id) AS rn
      FROM position_loads) WHERE rn = 1
"""

PLAYER_COLUMN_LIST = """id, team, team_code, element_type, first_name, second_name, web_name, status, news,
       news_added, chance_of_playing_next_round, now_cost, event_points, total_points, form,
       points_per_game, selected_by_percent, starts, minutes, goals_scored, assists, clean_sheets,
       goals_conceded, own_goals, penalties_saved, penalties_missed, yellow_cards, red_cards, saves,
       bonus, bps, influence, creativity, threat, ict_index, expected_goals, expected_assists,
       expected_goal_involvements, expected_goals_conceded, transfers_in, transfers_out,
       transfers_in_event, transfers_out_event, _row_id, _parent_id, _list_idx, _load_id"""

STAGE_PLAYERS = f"""
SELECT league_id, edition, {PLAYER_COLUMN_LIST},
       {_key(_txt('id'), _txt('team_code'), 'second_name', 'web_name')} AS sid, current_date AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id, web_name, total_points, minutes
                                   ORDER BY _load_id DESC, _list_idx DESC, _row_id DESC) AS rn
      FROM player_loads) WHERE rn = 1
"""

CURRENT_PLAYERS_CTE = f"""
cp AS (
  SELECT league_id, edition, {PLAYER_COLUMN_LIST}
  FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id, web_name
                                     ORDER BY _load_id DESC, _list_idx DESC, _row_id DESC) AS rn
        FROM player_loads) WHERE rn = 1
)"""

CURRENT_PLAYERS = _with(CURRENT_PLAYERS_CTE) + "SELECT * FROM cp"

STAGE_SETTINGS = """
SELECT _load_id, _row_id, league_id, edition, loaded_at, game_settings__squad_squadsize,
       game_settings__squad_team_limit, game_settings__timezone, total_players
FROM feed_loads
"""

STAGE_STAT_LABELS = f"""
SELECT league_id, edition, label, name, {_key('label', 'name')} AS sid, current_date AS created_at
FROM (SELECT DISTINCT league_id, edition, s.label AS label, s.name AS name
      FROM (SELECT league_id, edition, unnest(element_stats) AS s FROM feed_loads))
"""

STAGE_GAMEWEEKS = _with(GAMEWEEKS_CTE) + "SELECT * FROM gw"

STAGE_CHIP_PLAYS = """
SELECT league_id, edition, id AS gameweek_id, _load_id, _row_id AS _parent_id,
       CAST(i - 1 AS INTEGER) AS _list_idx, chip_plays[i].chip_name AS chip_name,
       chip_plays[i].num_played AS num_played, current_date AS created_at
FROM (SELECT *, unnest(range(1, len(chip_plays) + 1)) AS i FROM gameweek_loads WHERE len(chip_plays) > 0)
"""

STAGE_PHASES = f"""
SELECT league_id, edition, id, name, start_event, stop_event, highest_score,
       {_key(_txt('id'), 'name', _txt('start_event'), _txt('stop_event'))} AS sid
FROM (SELECT league_id, edition, p.id AS id, p.name AS name, p.start_event AS start_event,
             p.stop_event AS stop_event, p.highest_score AS highest_score,
             row_number() OVER (PARTITION BY league_id, edition, p.id, p.name ORDER BY _load_id DESC, pos) AS rn
      FROM (SELECT league_id, edition, _load_id, phases[i] AS p, i AS pos
            FROM (SELECT *, unnest(range(1, len(phases) + 1)) AS i FROM feed_loads WHERE len(phases) > 0)))
WHERE rn = 1
"""

STAGE_PERCENTILE_RANKS = """
SELECT DISTINCT league_id, edition, v AS value
FROM (SELECT league_id, edition, unnest(game_settings__percentile_ranks) AS v FROM feed_loads)
"""

STAGE_TIEBREAK_STATS = """
SELECT league_id, edition, _load_id, CAST(i - 1 AS INTEGER) AS _list_idx,
       game_settings__league_h2h_tiebreak_stats[i] AS value
FROM (SELECT *, unnest(range(1, len(game_settings__league_h2h_tiebreak_stats) + 1)) AS i
      FROM feed_loads WHERE len(game_settings__league_h2h_tiebreak_stats) > 0)
"""

MATCH_RESULTS = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, RESULTS_CTE) + """
SELECT DISTINCT league_id, edition, away_team, name, home_team_goals, away_team_goals, gd, home_team,
       season, points_f_away, result_f_away, result_f_home, points_f_home, kickoff_time
FROM res
"""


def _goal_side(team: str, score: str, out: str) -> str:
    return _with(MATCHES_CTE, CLUBS_CTE, SCOPE_SEASON_CTE) + f"""
SELECT t.league_id, t.edition, t.team_id, c.name AS club, t.{out}, ss.season
FROM (SELECT league_id, edition, {team} AS team_id, CAST(sum({score}) AS BIGINT) AS {out}
      FROM sm GROUP BY league_id, edition, {team}) t
JOIN cl c ON c.league_id = t.league_id AND c.edition = t.edition AND c.id = t.team_id
JOIN ss ON ss.league_id = t.league_id AND ss.edition = t.edition
"""


GOALS_SCORED_HOME = _goal_side("team_h", "team_h_score", "goals_scored")
GOALS_SCORED_AWAY = _goal_side("team_a", "team_a_score", "goals_scored")
GOALS_CONCEDED_HOME = _goal_side("team_h", "team_a_score", "goals_conceded")
GOALS_CONCEDED_AWAY = _goal_side("team_a", "team_h_score", "goals_conceded")

GOAL_DIFFERENCE = _with(MATCHES_CTE, CLUBS_CTE, SCOPE_SEASON_CTE, GOAL_DIFFERENCE_CTE) + """
SELECT g.league_id, g.edition, g.team_id, g.club, g.goals_scored, g.goals_conceded,
       g.goals_scored - g.goals_conceded AS goal_difference, ss.season
FROM gdiff g JOIN ss ON ss.league_id = g.league_id AND ss.edition = g.edition
"""

STANDINGS_CTE = """
counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id, edition, name, home_id, away_id
                                 ORDER BY kickoff_time ASC NULLS LAST, home_team_goals ASC NULLS LAST,
                                          away_team_goals ASC NULLS LAST) AS rn
    FROM res) WHERE rn = 1
),
sides AS (
  SELECT league_id, edition, home_id AS team_id, result_f_home AS result FROM counted
  UNION ALL
  SELECT league_id, edition, away_id, result_f_away FROM counted
),
rec AS (
  SELECT league_id, edition, team_id,
         CAST(count(*) FILTER (WHERE result = 'W') AS BIGINT) AS w,
         CAST(count(*) FILTER (WHERE result = 'D') AS BIGINT) AS d,
         CAST(count(*) FILTER (WHERE result = 'L') AS BIGINT) AS l
  FROM sides GROUP BY league_id, edition, team_id
),
st AS (
  SELECT r.league_id, r.edition, r.team_id, c.name AS team, r.w + r.d + r.l AS played, r.w, r.d, r.l,
         coalesce(g.goals_scored, 0) AS gf, coalesce(g.goals_conceded, 0) AS gc,
         coalesce(g.goals_scored - g.goals_conceded, 0) AS gd, 3 * r.w + r.d AS points, ss.season
  FROM rec r
  JOIN cl c ON c.league_id = r.league_id AND c.edition = r.edition AND c.id = r.team_id
  LEFT JOIN gdiff g ON g.league_id = r.league_id AND g.edition = r.edition AND g.team_id = r.team_id
  LEFT JOIN ss ON ss.league_id = r.league_id AND ss.edition = r.edition
  WHERE c.name <> ''
)"""

STANDINGS = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, RESULTS_CTE, SCOPE_SEASON_CTE,
                  GOAL_DIFFERENCE_CTE, STANDINGS_CTE) + """
SELECT league_id, edition, team_id, team, played, w, d, l, gf, gc, gd, points, season
FROM st ORDER BY points DESC, gd DESC, team
"""

LEAGUE_TABLE = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, RESULTS_CTE, SCOPE_SEASON_CTE,
                     GOAL_DIFFERENCE_CTE, STANDINGS_CTE) + """
SELECT league_id, edition,
       CAST(row_number() OVER (PARTITION BY league_id, edition ORDER BY points DESC, gd DESC, team, team_id) AS INTEGER) AS position,
       team_id, team, played, w, d, l, gf, gc, gd, points, season
FROM st
"""

SEASON_TOTALS = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, RESULTS_CTE, SCOPE_SEASON_CTE,
                      GOAL_DIFFERENCE_CTE, STANDINGS_CTE) + """
SELECT league_id, edition, team, CAST(sum(points) AS BIGINT) AS total_points, CAST(sum(w) AS BIGINT) AS wins,
       CAST(sum(l) AS BIGINT) AS losses, CAST(sum(d) AS BIGINT) AS draws, CAST(sum(gf) AS BIGINT) AS goals_for,
       CAST(sum(gc) AS BIGINT) AS goals_against, CAST(sum(gd) AS BIGINT) AS goals_difference
FROM st WHERE season = (SELECT max(season) FROM sm)
GROUP BY league_id, edition, team
"""

TEAM_SEASONS = _with(GAMEWEEKS_CTE) + f"""
, st AS ({STAGE_TEAMS})
SELECT DISTINCT t.league_id, t.edition, t.sid, t.name, t.short_name, t.code, t.id, t.strength,
       t.strength_overall_home, t.strength_overall_away, t.strength_attack_home, t.strength_attack_away,
       t.strength_defence_home, t.strength_defence_away, t.pulse_id, s.season
FROM st t JOIN (SELECT DISTINCT league_id, edition, season FROM gw) s
  ON s.league_id = t.league_id AND s.edition = t.edition
"""

LATEST_GAMEWEEK_CTE = """
lg AS (
  SELECT league_id, edition, arg_max(event, code) FILTER (WHERE finished) AS gameweek, max(season) AS season
  FROM sm GROUP BY league_id, edition
)"""

LATEST_GAMEWEEK = _with(MATCHES_CTE, LATEST_GAMEWEEK_CTE) + "SELECT * FROM lg"

LAST_GAMEWEEK = _with(GAMEWEEKS_CTE) + """
SELECT league_id, edition, id AS gameweek, name, finished
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition ORDER BY id DESC) AS k FROM gw)
WHERE k = 1
"""

HOME_AWAY_TABLE = _with(MATCHES_CTE, CLUBS_CTE) + """
SELECT c.league_id, c.edition, c.id AS team_id, c.name AS club,
       CAST(coalesce(sum(m.team_h_score) FILTER (WHERE m.team_h = c.id), 0) AS BIGINT) AS home_scored,
       CAST(coalesce(sum(m.team_a_score) FILTER (WHERE m.team_h = c.id), 0) AS BIGINT) AS home_conceded,
       CAST(coalesce(sum(m.team_a_score) FILTER (WHERE m.team_a = c.id), 0) AS BIGINT) AS away_scored,
       CAST(coalesce(sum(m.team_h_score) FILTER (WHERE m.team_a = c.id), 0) AS BIGINT) AS away_conceded
FROM cl c JOIN sm m ON m.league_id = c.league_id AND m.edition = c.edition
                   AND (m.team_h = c.id OR m.team_a = c.id)
GROUP BY c.league_id, c.edition, c.id, c.name
"""

HEAD_TO_HEAD = _with(MATCHES_CTE, CLUBS_CTE) + """
, p AS (
  SELECT league_id, edition, least(team_h, team_a) AS a, greatest(team_h, team_a) AS b,
         CASE WHEN team_h < team_a THEN team_h_score ELSE team_a_score END AS ga,
         CASE WHEN team_h < team_a THEN team_a_score ELSE team_h_score END AS gb
  FROM sm WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL
)
SELECT p.league_id, p.edition, p.a AS team_a_id, p.b AS team_b_id, ca.name AS team_a, cb.name AS team_b,
       CAST(count(*) AS BIGINT) AS played, CAST(count(*) FILTER (WHERE ga > gb) AS BIGINT) AS a_wins,
       CAST(count(*) FILTER (WHERE ga = gb) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE ga < gb) AS BIGINT) AS b_wins,
       CAST(sum(ga) AS BIGINT) AS a_goals, CAST(sum(gb) AS BIGINT) AS b_goals
FROM p
LEFT JOIN cl ca ON ca.league_id = p.league_id AND ca.edition = p.edition AND ca.id = p.a
LEFT JOIN cl cb ON cb.league_id = p.league_id AND cb.edition = p.edition AND cb.id = p.b
GROUP BY p.league_id, p.edition, p.a, p.b, ca.name, cb.name
"""

FORM_GUIDE = _with(MATCHES_CTE, CLUBS_CTE) + f"""
, s AS (
  SELECT league_id, edition, team_h AS team_id, kickoff_time, code, {_outcome('team_h_score', 'team_a_score')} AS r
  FROM sm WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL
  UNION ALL
  SELECT league_id, edition, team_a, kickoff_time, code, {_outcome('team_a_score', 'team_h_score')}
  FROM sm WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, edition, team_id
                               ORDER BY kickoff_time DESC NULLS LAST, code DESC) AS rn FROM s
)
SELECT k.league_id, k.edition, k.team_id, c.name AS club, string_agg(r, '' ORDER BY rn) AS form,
       CAST(sum(CASE r WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS BIGINT) AS points_last5
FROM k LEFT JOIN cl c ON c.league_id = k.league_id AND c.edition = k.edition AND c.id = k.team_id
WHERE rn <= 5
GROUP BY k.league_id, k.edition, k.team_id, c.name
"""

STANDINGS_BY_GAMEWEEK = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE) + f"""
, s AS (
  SELECT league_id, edition, team_h AS team_id, event, team_h_score AS gf, team_a_score AS ga
  FROM sm WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL AND event IS NOT NULL
  UNION ALL
  SELECT league_id, edition, team_a, event, team_a_score, team_h_score
  FROM sm WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL AND event IS NOT NULL
),
grid AS (
  SELECT g.league_id, g.edition, g.id AS gameweek, c.id AS team_id
  FROM (SELECT DISTINCT league_id, edition, id FROM gw) g
  JOIN cl c ON c.league_id = g.league_id AND c.edition = g.edition
),
t AS (
  SELECT grid.league_id, grid.edition, grid.gameweek, grid.team_id,
         CAST(count(s.event) AS BIGINT) AS played,
         CAST(coalesce(sum({_points('s.gf', 's.ga')}), 0) AS BIGINT) AS points,
         CAST(coalesce(sum(s.gf), 0) AS BIGINT) AS gf, CAST(coalesce(sum(s.ga), 0) AS BIGINT) AS gc
  FROM grid LEFT JOIN s ON s.league_id = grid.league_id AND s.edition = grid.edition
                       AND s.team_id = grid.team_id AND s.event <= grid.gameweek
  GROUP BY grid.league_id, grid.edition, grid.gameweek, grid.team_id
)
SELECT league_id, edition, gameweek, team_id, played, points, gf, gc,
       CAST(row_number() OVER (PARTITION BY league_id, edition, gameweek
                               ORDER BY points DESC, gf - gc DESC, gf DESC, team_id) AS INTEGER) AS position
FROM t
"""

RECENT_MATCHES = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, RESULTS_CTE) + """
, r AS (SELECT DISTINCT league_id, edition, away_team, name, home_team_goals, away_team_goals, gd, home_team,
               season, points_f_away, result_f_away, result_f_home, points_f_home, kickoff_time FROM res)
SELECT * FROM (
  SELECT league_id, edition,
         CAST(row_number() OVER (PARTITION BY league_id, edition
                                 ORDER BY kickoff_time DESC NULLS LAST, home_team, away_team) AS INTEGER) AS rank,
         kickoff_time,
         home_team || ' ' || CAST(home_team_goals AS VARCHAR) || ' - ' || CAST(away_team_goals AS VARCHAR)
           || ' ' || away_team AS line
  FROM r) WHERE rank <= 5
"""

PLAYER_NAMES_CTE = """
pn AS (
  SELECT league_id, edition, id, web_name
  FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id
                                     ORDER BY _load_id DESC, _list_idx DESC, _row_id DESC) AS rn
        FROM player_loads) WHERE rn = 1
)"""

GAMEWEEK_SUMMARY = _with(GAMEWEEKS_CTE, PLAYER_NAMES_CTE) + """
SELECT g.league_id, g.edition, g.id, g.name, g.average_entry_score AS average_points,
       g.highest_score AS highest_points, g.top_element_info__points AS points,
       g.transfers_made AS gameweek_transfers, a.web_name AS most_transferred_in,
       b.web_name AS most_selected, c.web_name AS most_captained, d.web_name AS most_points, g.season
FROM gw g
JOIN pn a ON a.league_id = g.league_id AND a.edition = g.edition AND a.id = g.most_transferred_in
JOIN pn b ON b.league_id = g.league_id AND b.edition = g.edition AND b.id = g.most_selected
JOIN pn c ON c.league_id = g.league_id AND c.edition = g.edition AND c.id = g.most_captained
JOIN pn d ON d.league_id = g.league_id AND d.edition = g.edition AND d.id = g.top_element
WHERE g.finished
"""

CHIP_USAGE = _with(GAMEWEEKS_CTE) + """
, seasons AS (SELECT league_id, edition, max(season) AS season FROM gw GROUP BY league_id, edition)
, items AS (
  SELECT league_id, edition, id, name, chip_plays[i].chip_name AS chip_name, chip_plays[i].num_played AS num_played
  FROM (SELECT *, unnest(range(1, len(chip_plays) + 1)) AS i FROM gwr WHERE finished AND len(chip_plays) > 0)
  UNION ALL
  SELECT league_id, edition, id, name, NULL, NULL FROM gwr
  WHERE finished AND (chip_plays IS NULL OR len(chip_plays) = 0)
)
SELECT i.league_id, i.edition, i.chip_name, i.num_played, i.id, i.name, s.season
FROM items i JOIN seasons s ON s.league_id = i.league_id AND s.edition = i.edition
"""

POSITIONS_CTE = f"""
sp AS ({STAGE_POSITIONS})"""

INJURY_NEWS = _with(CLUBS_CTE, POSITIONS_CTE) + f"""
, p AS ({STAGE_PLAYERS})
SELECT DISTINCT p.league_id, p.edition, p.web_name AS name, sp.pos_name_short AS pos, c.name AS club, p.news,
       p.news_added AS news_dated, {_season('p.news_added', 7)} AS season
FROM p
JOIN sp ON sp.league_id = p.league_id AND sp.edition = p.edition AND sp.id = p.element_type
JOIN cl c ON c.league_id = p.league_id AND c.edition = p.edition AND c.id = p.team
WHERE p.news IS NOT NULL AND p.news <> '' AND NOT contains(p.news, 'Transfer')
"""

TEAM_OF_WEEK_CTE = """
tw AS (
  SELECT r.league_id, r.edition, r.pos_name AS pos, r.web_name AS player_name, r.club,
         r.event_points AS points, lg.gameweek, lg.season, r.id
  FROM (
    SELECT cp.*, sp.pos_name, c.name AS club,
           row_number() OVER (PARTITION BY cp.league_id, cp.edition, sp.pos_name = 'Goalkeeper'
                              ORDER BY cp.event_points DESC NULLS LAST, cp.now_cost ASC NULLS LAST,
                                       cp.id, cp.web_name NULLS LAST) AS rn
    FROM cp
    JOIN sp ON sp.league_id = cp.league_id AND sp.edition = cp.edition AND sp.id = cp.element_type
    JOIN cl c ON c.league_id = cp.league_id AND c.edition = cp.edition AND c.id = cp.team
    WHERE sp.pos_name IS NOT NULL
  ) r
  LEFT JOIN lg ON lg.league_id = r.league_id AND lg.edition = r.edition
  WHERE (r.pos_name = 'Goalkeeper' AND r.rn = 1) OR (r.pos_name <> 'Goalkeeper' AND r.rn <= 10)
)"""

TEAM_OF_WEEK = _with(MATCHES_CTE, CLUBS_CTE, POSITIONS_CTE, CURRENT_PLAYERS_CTE, LATEST_GAMEWEEK_CTE,
                     TEAM_OF_WEEK_CTE) + "SELECT * FROM tw"

LINEUP = _with(MATCHES_CTE, CLUBS_CTE, POSITIONS_CTE, CURRENT_PLAYERS_CTE, LATEST_GAMEWEEK_CTE,
               TEAM_OF_WEEK_CTE) + """
, l AS (SELECT *, CAST(CASE pos WHEN 'Goalkeeper' THEN 1 WHEN 'Defender' THEN 2 WHEN 'Midfielder' THEN 3
                                WHEN 'Forward' THEN 4 END AS INTEGER) AS line FROM tw)
SELECT league_id, edition, line,
       CAST(row_number() OVER (PARTITION BY league_id, edition, line
                               ORDER BY points DESC NULLS LAST, player_name NULLS LAST, id) AS INTEGER) AS slot,
       id, player_name, club, points, player_name || ' (' || CAST(points AS VARCHAR) || ')' AS label
FROM l
"""


def _transfers(metric: str, out: str) -> str:
    return _with(MATCHES_CTE, CLUBS_CTE, POSITIONS_CTE, CURRENT_PLAYERS_CTE, LATEST_GAMEWEEK_CTE) + f"""
, r AS (
  SELECT cp.league_id, cp.edition, sp.pos_name_short AS pos, cp.web_name AS name, c.short_name AS club,
         cp.{metric} AS v,
         rank() OVER (PARTITION BY cp.league_id, cp.edition, sp.pos_name_short, cp.web_name
                      ORDER BY cp.{metric} DESC NULLS LAST) AS rk
  FROM cp
  JOIN sp ON sp.league_id = cp.league_id AND sp.edition = cp.edition AND sp.id = cp.element_type
  JOIN cl c ON c.league_id = cp.league_id AND c.edition = cp.edition AND c.id = cp.team
)
SELECT DISTINCT r.league_id, r.edition, r.pos, r.name, r.club, r.v AS {out}, lg.gameweek, lg.season
FROM r LEFT JOIN lg ON lg.league_id = r.league_id AND lg.edition = r.edition
WHERE rk = 1
"""


TRANSFERS_IN = _transfers("transfers_in_event", "transfers_in")
TRANSFERS_OUT = _transfers("transfers_out_event", "transfers_out_event")

PLAYER_FIXTURES = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, CURRENT_PLAYERS_CTE) + f"""
, sides AS (
  SELECT league_id, edition, event, kickoff_time, team_h AS team_id, team_a AS opp_id,
         team_h_score AS gf, team_a_score AS ga FROM sm
  UNION ALL
  SELECT league_id, edition, event, kickoff_time, team_a, team_h, team_a_score, team_h_score FROM sm
)
SELECT DISTINCT p.league_id, p.edition, o.name AS opp,
       {_key('p.web_name', 'p.second_name', 'o.name', 'g.name')} AS player_id,
       g.name AS name, p.web_name, p.second_name, c.name AS club, {_outcome('s.gf', 's.ga')} AS result,
       p.event_points AS gameweek_points, p.total_points, p.starts, p.minutes, p.goals_scored, p.assists,
       p.expected_goals, p.expected_assists, p.expected_goal_involvements, p.clean_sheets,
       p.goals_conceded, p.expected_goals_conceded, p.own_goals, p.penalties_saved, p.penalties_missed,
       p.yellow_cards, p.red_cards, p.saves, p.bonus, p.bps, p.influence, p.creativity, p.threat,
       p.ict_index, p.transfers_in_event - p.transfers_out_event AS net_transfer,
       p.transfers_in - p.transfers_out AS strength_bench, p.now_cost AS cost,
       {_season('s.kickoff_time')} AS season
FROM cp p
JOIN sides s ON s.league_id = p.league_id AND s.edition = p.edition AND s.team_id = p.team
JOIN gw g ON g.league_id = s.league_id AND g.edition = s.edition AND g.id = s.event
JOIN cl c ON c.league_id = s.league_id AND c.edition = s.edition AND c.id = s.team_id
JOIN cl o ON o.league_id = s.league_id AND o.edition = s.edition AND o.id = s.opp_id
"""

SHEET_CTE = f"""
sheet AS (
  SELECT DISTINCT p.league_id, p.edition, p.web_name, p.second_name, t.name AS club, t.season,
         p.goals_scored, p.assists, p.minutes, p.total_points, p.starts, p.event_points AS gameweek_points,
         p.clean_sheets, p.saves, TRY_CAST(trim(p.expected_goals) AS DOUBLE) AS expected_goals,
         TRY_CAST(trim(p.expected_assists) AS DOUBLE) AS expected_assists,
         TRY_CAST(trim(p.expected_goal_involvements) AS DOUBLE) AS expected_goal_involvements,
         p.goals_conceded, TRY_CAST(trim(p.expected_goals_conceded) AS DOUBLE) AS expected_goals_conceded,
         p.own_goals, p.penalties_saved, p.penalties_missed, p.yellow_cards, p.red_cards, p.bonus, p.bps,
         TRY_CAST(trim(p.influence) AS DOUBLE) AS influence, TRY_CAST(trim(p.creativity) AS DOUBLE) AS creativity,
         TRY_CAST(trim(p.threat) AS DOUBLE) AS threat, TRY_CAST(trim(p.ict_index) AS DOUBLE) AS ict_index,
         p.transfers_in_event, p.transfers_out_event, p.transfers_in, p.transfers_out
  FROM ({STAGE_PLAYERS}) p
  JOIN ts t ON t.league_id = p.league_id AND t.edition = p.edition AND t.code = p.team_code
)"""

def _sheet_with() -> str:
    return (_with(GAMEWEEKS_CTE) + f", st AS ({STAGE_TEAMS}), ts AS ("
            "SELECT DISTINCT t.league_id, t.edition, t.name, t.code, s.season FROM st t "
            "JOIN (SELECT DISTINCT league_id, edition, season FROM gw) s "
            "ON s.league_id = t.league_id AND s.edition = t.edition), " + SHEET_CTE + "\n")


PLAYER_SHEET = _sheet_with() + "SELECT * FROM sheet"


def _top(value: str, n: int, where: str = "TRUE") -> str:
    return _sheet_with() + f"""
SELECT * FROM (
  SELECT league_id, edition,
         CAST(row_number() OVER (PARTITION BY league_id, edition
                                 ORDER BY CAST({value} AS DOUBLE) DESC NULLS LAST, web_name NULLS LAST,
                                          club NULLS LAST, season NULLS LAST) AS INTEGER) AS rank,
         web_name, club, season, CAST({value} AS DOUBLE) AS value
  FROM sheet WHERE {where}) WHERE rank <= {n}
"""


TOP_PLAYERS = _top("total_points", 10)
TRANSFER_LEADERS = _top("transfers_in_event", 10)

CLUB_MEMBERSHIP_CHANGES = """
WITH pe AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, code, edition
                                              ORDER BY _load_id DESC, _row_id) AS rn FROM club_loads) WHERE rn = 1
),
ed AS (SELECT DISTINCT league_id, edition FROM club_loads),
cd AS (SELECT DISTINCT league_id, edition, code FROM club_loads)
SELECT pe.league_id, pe.code, pe.edition, pe.id AS team_id, pe.name,
       (EXISTS (SELECT 1 FROM ed WHERE ed.league_id = pe.league_id AND ed.edition = pe.edition - 1)
        AND NOT EXISTS (SELECT 1 FROM cd WHERE cd.league_id = pe.league_id AND cd.edition = pe.edition - 1
                        AND cd.code = pe.code)) AS joined,
       (EXISTS (SELECT 1 FROM ed WHERE ed.league_id = pe.league_id AND ed.edition = pe.edition + 1)
        AND NOT EXISTS (SELECT 1 FROM cd WHERE cd.league_id = pe.league_id AND cd.edition = pe.edition + 1
                        AND cd.code = pe.code)) AS left_after
FROM pe
"""

PER_LOAD_CTE = """
pl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id, _load_id
                                              ORDER BY _list_idx DESC, _row_id DESC) AS rn
                 FROM player_loads) WHERE rn = 1
)"""

PLAYER_PRICE_CHANGES = _with(PER_LOAD_CTE) + """
, l AS (
  SELECT league_id, edition, id, _load_id, now_cost AS new_cost,
         lag(now_cost) OVER (PARTITION BY league_id, edition, id ORDER BY _load_id) AS old_cost,
         row_number() OVER (PARTITION BY league_id, edition, id ORDER BY _load_id) AS k
  FROM pl
)
SELECT l.league_id, l.edition, l.id, l._load_id, f.loaded_at, l.old_cost, l.new_cost,
       l.new_cost - l.old_cost AS change
FROM l LEFT JOIN feed_loads f ON f.league_id = l.league_id AND f.edition = l.edition AND f._load_id = l._load_id
WHERE k > 1 AND old_cost IS DISTINCT FROM new_cost
"""

PLAYER_POINTS_BY_GAMEWEEK = """
WITH q AS (SELECT DISTINCT league_id, edition, _load_id, id AS gameweek FROM gameweek_loads
           WHERE is_current AND finished)
SELECT league_id, edition, id, gameweek, event_points AS points, total_points, _load_id
FROM (SELECT p.*, q.gameweek,
             row_number() OVER (PARTITION BY p.league_id, p.edition, p.id, q.gameweek
                                ORDER BY p._load_id DESC, p._list_idx DESC, p._row_id DESC) AS rn
      FROM player_loads p JOIN q ON q.league_id = p.league_id AND q.edition = p.edition AND q._load_id = p._load_id)
WHERE rn = 1
"""

LOAD_INVENTORY = """
WITH f AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY league_id, edition ORDER BY _load_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM feed_loads
),
fx AS (SELECT league_id, edition, count(DISTINCT _load_id) AS n FROM fixture_loads GROUP BY league_id, edition)
SELECT f.league_id, f.edition, CAST(count(*) AS BIGINT) AS n_loads, CAST(coalesce(any_value(fx.n), 0) AS BIGINT) AS n_fixture_loads,
       min(f.loaded_at) AS first_loaded_at, max(f.loaded_at) AS last_loaded_at,
       CAST(count(*) FILTER (WHERE f.prev_max > f.loaded_at) AS BIGINT) AS n_late
FROM f LEFT JOIN fx ON fx.league_id = f.league_id AND fx.edition = f.edition
GROUP BY f.league_id, f.edition
"""

CHIP_PLAY_VIOLATIONS = f"""
WITH c AS ({STAGE_CHIP_PLAYS})
SELECT league_id, edition, gameweek_id, _load_id, _parent_id, _list_idx, chip_name, num_played, 'chip_name_null' AS violation
FROM c WHERE chip_name IS NULL
UNION ALL
SELECT league_id, edition, gameweek_id, _load_id, _parent_id, _list_idx, chip_name, num_played, 'chip_name_unknown'
FROM c WHERE chip_name IS NOT NULL AND chip_name NOT IN ('bboost', 'freehit', 'wildcard', '3xc')
UNION ALL
SELECT league_id, edition, gameweek_id, _load_id, _parent_id, _list_idx, chip_name, num_played, 'num_played_null'
FROM c WHERE num_played IS NULL
UNION ALL
SELECT league_id, edition, gameweek_id, _load_id, _parent_id, _list_idx, chip_name, num_played, 'num_played_negative'
FROM c WHERE num_played < 0
"""

FIXTURE_RESCHEDULES = """
WITH d AS (SELECT DISTINCT * FROM fixture_loads)
SELECT league_id, edition, code, CAST(count(DISTINCT _load_id) AS BIGINT) AS n_loads,
       CAST(count(DISTINCT _load_id) FILTER (WHERE event IS NULL) AS BIGINT) AS n_null_event_loads,
       CAST(count(DISTINCT event) AS BIGINT) AS n_events,
       arg_min(event, _load_id) FILTER (WHERE event IS NOT NULL) AS first_event,
       arg_max_null(event, _load_id) AS last_event
FROM d GROUP BY league_id, edition, code
HAVING count(DISTINCT event) > 1 OR count(DISTINCT _load_id) FILTER (WHERE event IS NULL) > 0
"""

NEW_FIXTURE_BATCHES = "SELECT * FROM fixture_loads"

UPSERT_CURRENT_PLAYERS = f"""
SELECT league_id, edition, {PLAYER_COLUMN_LIST}
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id
                                   ORDER BY _load_id DESC, _list_idx DESC, _row_id DESC) AS rn
      FROM player_loads) WHERE rn = 1
"""

TEAM_OF_WEEK_HISTORY = _with(MATCHES_CTE, CLUBS_CTE, POSITIONS_CTE, CURRENT_PLAYERS_CTE,
                             LATEST_GAMEWEEK_CTE, TEAM_OF_WEEK_CTE) + """
SELECT league_id, edition, pos, player_name, club, points, gameweek, season, id,
       (SELECT max(loaded_at) FROM feed_loads) AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS valid_to
FROM tw
"""


LATEST_SEASON = "(SELECT max(season) FROM sm)"
LATEST_FINISHED_GAMEWEEK = "(SELECT max(id) FROM gw WHERE finished)"

CHIP_COUNTS = _with(GAMEWEEKS_CTE) + f"""
, items AS (
  SELECT league_id, edition, id, chip_plays[i].chip_name AS chip_name, chip_plays[i].num_played AS num_played, i
  FROM (SELECT *, unnest(range(1, len(chip_plays) + 1)) AS i FROM gwr
        WHERE finished AND len(chip_plays) > 0 AND id = {LATEST_FINISHED_GAMEWEEK})
),
firsts AS (
  SELECT league_id, edition, chip_name, arg_min_null(num_played, i) AS n
  FROM items GROUP BY league_id, edition, chip_name
)
SELECT g.league_id, g.edition, g.id AS gameweek,
       CASE WHEN g.finished THEN coalesce((SELECT n FROM firsts f WHERE f.league_id = g.league_id AND f.edition = g.edition AND f.chip_name = '3xc'), 0) ELSE 0 END AS chip_3xc,
       CASE WHEN g.finished THEN coalesce((SELECT n FROM firsts f WHERE f.league_id = g.league_id AND f.edition = g.edition AND f.chip_name = 'wildcard'), 0) ELSE 0 END AS wildcard,
       CASE WHEN g.finished THEN coalesce((SELECT n FROM firsts f WHERE f.league_id = g.league_id AND f.edition = g.edition AND f.chip_name = 'bboost'), 0) ELSE 0 END AS bboost,
       CASE WHEN g.finished THEN coalesce((SELECT n FROM firsts f WHERE f.league_id = g.league_id AND f.edition = g.edition AND f.chip_name = 'freehit'), 0) ELSE 0 END AS freehit
FROM gwr g WHERE g.id = {LATEST_FINISHED_GAMEWEEK}
"""

GAMEWEEK_CARD = _with(GAMEWEEKS_CTE, PLAYER_NAMES_CTE) + f"""
, summary AS (
  SELECT g.league_id, g.edition, g.id, g.average_entry_score AS average_points, g.highest_score AS highest_points,
         g.top_element_info__points AS points, a.web_name AS most_transferred_in, c.web_name AS most_captained,
         d.web_name AS top_player
  FROM gw g
  JOIN pn a ON a.league_id = g.league_id AND a.edition = g.edition AND a.id = g.most_transferred_in
  JOIN pn b ON b.league_id = g.league_id AND b.edition = g.edition AND b.id = g.most_selected
  JOIN pn c ON c.league_id = g.league_id AND c.edition = g.edition AND c.id = g.most_captained
  JOIN pn d ON d.league_id = g.league_id AND d.edition = g.edition AND d.id = g.top_element
  WHERE g.finished
)
SELECT g.league_id, g.edition, g.id AS gameweek, g.transfers_made, s.most_captained, s.most_transferred_in,
       s.top_player, s.points, s.average_points, s.highest_points
FROM gw g LEFT JOIN summary s ON s.league_id = g.league_id AND s.edition = g.edition AND s.id = g.id
WHERE g.id = {LATEST_FINISHED_GAMEWEEK}
"""

TEAM_MATCHES = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, RESULTS_CTE) + f"""
, r AS (SELECT DISTINCT league_id, edition, away_team, name, home_team_goals, away_team_goals, gd, home_team,
               season, points_f_away, result_f_away, result_f_home, points_f_home, kickoff_time FROM res),
t AS (SELECT min(home_team) AS team FROM r WHERE season = {LATEST_SEASON})
SELECT r.* FROM r, t WHERE r.season = {LATEST_SEASON} AND (r.home_team = t.team OR r.away_team = t.team)
"""

FACT_LEADERS = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, CURRENT_PLAYERS_CTE) + f"""
, sides AS (
  SELECT league_id, edition, event, kickoff_time, team_h AS team_id FROM sm
  UNION ALL
  SELECT league_id, edition, event, kickoff_time, team_a FROM sm
),
f AS (
  SELECT p.league_id, p.edition, p.web_name AS name, c.name AS club, p.goals_scored, p.assists, p.minutes
  FROM cp p
  JOIN sides s ON s.league_id = p.league_id AND s.edition = p.edition AND s.team_id = p.team
  JOIN gw g ON g.league_id = s.league_id AND g.edition = s.edition AND g.id = s.event
  JOIN cl c ON c.league_id = s.league_id AND c.edition = s.edition AND c.id = s.team_id
  WHERE {_season('s.kickoff_time')} = {LATEST_SEASON}
),
t AS (
  SELECT DISTINCT league_id, edition, 'goals_scored' AS metric, name, club, goals_scored AS value FROM f
  UNION ALL SELECT DISTINCT league_id, edition, 'assists', name, club, assists FROM f
  UNION ALL SELECT DISTINCT league_id, edition, 'minutes', name, club, minutes FROM f
)
SELECT * FROM (
  SELECT league_id, edition, metric,
         CAST(row_number() OVER (PARTITION BY league_id, edition, metric
                                 ORDER BY value DESC NULLS LAST, name NULLS LAST, club NULLS LAST) AS INTEGER) AS rank,
         name, club, value
  FROM t) WHERE rank <= 10
"""

INJURY_FEED = _with(CLUBS_CTE, POSITIONS_CTE) + f"""
, p AS ({STAGE_PLAYERS}),
n AS (
  SELECT DISTINCT p.league_id, p.edition, p.web_name AS name, sp.pos_name_short AS pos, c.name AS club, p.news,
         p.news_added AS news_dated, {_season('p.news_added', 7)} AS season
  FROM p
  JOIN sp ON sp.league_id = p.league_id AND sp.edition = p.edition AND sp.id = p.element_type
  JOIN cl c ON c.league_id = p.league_id AND c.edition = p.edition AND c.id = p.team
  WHERE p.news IS NOT NULL AND p.news <> '' AND NOT contains(p.news, 'Transfer')
)
SELECT * FROM (
  SELECT league_id, edition,
         CAST(row_number() OVER (PARTITION BY league_id, edition
                                 ORDER BY news_dated DESC NULLS LAST, name NULLS LAST, club NULLS LAST,
                                          pos NULLS LAST, news NULLS LAST) AS INTEGER) AS rank,
         name, pos, club, news, news_dated, season
  FROM n) WHERE rank <= 5
"""

TOP_UNIQUE_PLAYERS = "SELECT * EXCLUDE (first) FROM (SELECT *, min(rank) OVER (PARTITION BY league_id, edition, web_name) AS first FROM (" \
    + _top("assists", 10) + ")) WHERE web_name IS NULL OR rank = first"

SEARCH_PLAYERS = _top("total_points", 200, "regexp_matches(web_name, 'an', 'i')")

FILTER_OPTIONS = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, RESULTS_CTE) + """
, st AS (""" + STAGE_TEAMS + """),
ts AS (SELECT DISTINCT t.league_id, t.edition, t.name, t.code, s.season FROM st t
       JOIN (SELECT DISTINCT league_id, edition, season FROM gw) s ON s.league_id = t.league_id AND s.edition = t.edition),
""" + SHEET_CTE.strip() + """,
o AS (
  SELECT DISTINCT league_id, edition, 'season' AS kind, season AS value, NULL::BIGINT AS n FROM res WHERE season IS NOT NULL
  UNION ALL
  SELECT DISTINCT league_id, edition, 'club', club, NULL FROM sheet WHERE club IS NOT NULL
  UNION ALL
  SELECT DISTINCT league_id, edition, 'gameweek', CAST(id AS VARCHAR), id FROM gw WHERE id IS NOT NULL
)
SELECT league_id, edition, kind, value,
       CAST(row_number() OVER (PARTITION BY league_id, edition, kind ORDER BY
            CASE WHEN kind = 'season' THEN value END DESC NULLS LAST, n NULLS LAST,
            CASE WHEN kind = 'club' THEN value COLLATE "C" END NULLS LAST) AS INTEGER) AS ordinal
FROM o
"""

PLAYER_CHANGE_HISTORY = _with(PER_LOAD_CTE) + """
, f AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN lag(team) OVER w IS NOT DISTINCT FROM team AND lag(web_name) OVER w IS NOT DISTINCT FROM web_name
                  AND lag(now_cost) OVER w IS NOT DISTINCT FROM now_cost AND lag(status) OVER w IS NOT DISTINCT FROM status
                  AND lag(news) OVER w IS NOT DISTINCT FROM news THEN 0 ELSE 1 END AS new_run
  FROM pl WINDOW w AS (PARTITION BY league_id, edition, id ORDER BY _load_id)
),
v AS (
  SELECT *, CAST(sum(new_run) OVER (PARTITION BY league_id, edition, id ORDER BY _load_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version
  FROM f
),
runs AS (
  SELECT league_id, edition, id, version, min(_load_id) AS first_load_id, max(_load_id) AS last_load_id,
         count(*) AS n_loads, arg_min_null(team, _load_id) AS team, arg_min_null(web_name, _load_id) AS web_name,
         arg_min_null(now_cost, _load_id) AS now_cost, arg_min_null(status, _load_id) AS status,
         arg_min_null(news, _load_id) AS news
  FROM v GROUP BY league_id, edition, id, version
),
s AS (
  SELECT r.*, fl.loaded_at AS valid_from FROM runs r
  LEFT JOIN feed_loads fl ON fl.league_id = r.league_id AND fl.edition = r.edition AND fl._load_id = r.first_load_id
)
SELECT league_id, edition, id, version, team, web_name, now_cost, status, news, valid_from,
       lead(valid_from) OVER (PARTITION BY league_id, edition, id ORDER BY version) AS valid_to,
       first_load_id, last_load_id, CAST(n_loads AS BIGINT) AS n_loads
FROM s
"""

REPLAYED_BATCHES = """
WITH p AS (SELECT _load_id, league_id, edition, count(*) AS c FROM player_loads GROUP BY ALL),
pd AS (SELECT _load_id, league_id, edition, count(*) AS d FROM (SELECT DISTINCT * FROM player_loads) GROUP BY ALL),
f AS (SELECT _load_id, league_id, edition, count(*) AS c FROM fixture_loads GROUP BY ALL),
fd AS (SELECT _load_id, league_id, edition, count(*) AS d FROM (SELECT DISTINCT * FROM fixture_loads) GROUP BY ALL)
SELECT 'player_loads' AS "table", p._load_id, p.league_id, p.edition, CAST(p.c AS BIGINT) AS n_rows, CAST(pd.d AS BIGINT) AS n_distinct
FROM p JOIN pd USING (_load_id, league_id, edition) WHERE p.c > pd.d
UNION ALL
SELECT 'fixture_loads', f._load_id, f.league_id, f.edition, CAST(f.c AS BIGINT), CAST(fd.d AS BIGINT)
FROM f JOIN fd USING (_load_id, league_id, edition) WHERE f.c > fd.d
"""

ORPHAN_REFERENCES = """
WITH checks AS (
  SELECT league_id, edition, 'player_team' AS "check", count(*) AS n FROM player_loads p
  WHERE NOT EXISTS (SELECT 1 FROM club_loads c WHERE c.league_id = p.league_id AND c.edition = p.edition
                    AND c._load_id = p._load_id AND c.id = p.team) GROUP BY ALL
  UNION ALL
  SELECT league_id, edition, 'player_position', count(*) FROM player_loads p
  WHERE NOT EXISTS (SELECT 1 FROM position_loads c WHERE c.league_id = p.league_id AND c.edition = p.edition
                    AND c._load_id = p._load_id AND c.id = p.element_type) GROUP BY ALL
  UNION ALL
  SELECT league_id, edition, 'gameweek_player', count(*) FROM gameweek_loads g
  WHERE EXISTS (SELECT 1 FROM (SELECT unnest([g.most_selected, g.most_transferred_in, g.top_element,
                                              g.most_captained, g.most_vice_captained]) AS pid) r
                WHERE r.pid IS NOT NULL AND NOT EXISTS (
                  SELECT 1 FROM player_loads p WHERE p.league_id = g.league_id AND p.edition = g.edition
                  AND p._load_id = g._load_id AND p.id = r.pid)) GROUP BY ALL
  UNION ALL
  SELECT league_id, edition, 'fixture_team', count(*) FROM fixture_loads f
  WHERE NOT EXISTS (SELECT 1 FROM club_loads c WHERE c.league_id = f.league_id AND c.edition = f.edition AND c.id = f.team_h)
     OR NOT EXISTS (SELECT 1 FROM club_loads c WHERE c.league_id = f.league_id AND c.edition = f.edition AND c.id = f.team_a)
  GROUP BY ALL
  UNION ALL
  SELECT league_id, edition, 'fixture_event', count(*) FROM fixture_loads f
  WHERE f.event IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gameweek_loads g WHERE g.league_id = f.league_id
                                            AND g.edition = f.edition AND g.id = f.event) GROUP BY ALL
)
SELECT league_id, edition, "check", CAST(n AS BIGINT) AS n_rows FROM checks WHERE n > 0
"""

CLUB_UNIQUENESS_VIOLATIONS = _with(MATCHES_CTE, CLUBS_CTE, GAMEWEEKS_CTE, RESULTS_CTE, SCOPE_SEASON_CTE,
                                   GOAL_DIFFERENCE_CTE, STANDINGS_CTE) + """
, home AS (SELECT DISTINCT league_id, edition, team_h AS t FROM sm),
away AS (SELECT DISTINCT league_id, edition, team_a AS t FROM sm),
named AS (
  SELECT 'goals_scored_home' AS "table", c.league_id, c.edition, c.name FROM home h
    JOIN cl c ON c.league_id = h.league_id AND c.edition = h.edition AND c.id = h.t
  UNION ALL SELECT 'goals_conceded_home', c.league_id, c.edition, c.name FROM home h
    JOIN cl c ON c.league_id = h.league_id AND c.edition = h.edition AND c.id = h.t
  UNION ALL SELECT 'goals_scored_away', c.league_id, c.edition, c.name FROM away h
    JOIN cl c ON c.league_id = h.league_id AND c.edition = h.edition AND c.id = h.t
  UNION ALL SELECT 'goals_conceded_away', c.league_id, c.edition, c.name FROM away h
    JOIN cl c ON c.league_id = h.league_id AND c.edition = h.edition AND c.id = h.t
  UNION ALL SELECT 'goal_difference', league_id, edition, club FROM gdiff
  UNION ALL SELECT 'standings', league_id, edition, team FROM st
)
SELECT "table", league_id, edition, name AS value, CAST(count(*) AS BIGINT) AS n
FROM named WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

STAGING_QUALITY_REPORT = f"""
WITH chips AS ({STAGE_CHIP_PLAYS}),
teams AS ({STAGE_TEAMS}),
pos AS ({STAGE_POSITIONS}),
pl AS ({STAGE_PLAYERS}),
ph AS ({STAGE_PHASES}),
tb AS ({STAGE_TIEBREAK_STATS}),
{GAMEWEEKS_CTE.strip()},
{MATCHES_CTE.strip()}
SELECT * FROM (VALUES
  ('stage_settings', 'game_settings__squad_squadsize', 'not_null',
   (SELECT count(*) FROM feed_loads WHERE game_settings__squad_squadsize IS NULL)),
  ('stage_teams', 'name', 'not_null', (SELECT count(*) FROM teams WHERE name IS NULL)),
  ('stage_teams', 'id', 'not_null', (SELECT count(*) FROM teams WHERE id IS NULL)),
  ('stage_positions', 'plural_name', 'not_null', (SELECT count(*) FROM pos WHERE plural_name IS NULL)),
  ('stage_players', 'id', 'not_null', (SELECT count(*) FROM pl WHERE id IS NULL)),
  ('stage_players', 'second_name', 'not_null', (SELECT count(*) FROM pl WHERE second_name IS NULL)),
  ('stage_players', 'web_name', 'not_null', (SELECT count(*) FROM pl WHERE web_name IS NULL)),
  ('stage_gameweeks', 'id', 'not_null', (SELECT count(*) FROM gw WHERE id IS NULL)),
  ('stage_chip_plays', 'chip_name', 'not_null', (SELECT count(*) FROM chips WHERE chip_name IS NULL)),
  ('stage_chip_plays', 'num_played', 'not_null', (SELECT count(*) FROM chips WHERE num_played IS NULL)),
  ('stage_chip_plays', 'chip_name', 'accepted_values',
   (SELECT count(*) FROM chips WHERE chip_name NOT IN ('bboost', 'freehit', 'wildcard', '3xc'))),
  ('stage_chip_plays', 'num_played', 'rule', (SELECT count(*) FROM chips WHERE num_played < 0)),
  ('stage_phases', 'id', 'not_null', (SELECT count(*) FROM ph WHERE id IS NULL)),
  ('stage_phases', 'name', 'not_null', (SELECT count(*) FROM ph WHERE name IS NULL)),
  ('stage_tiebreak_stats', 'value', 'not_null', (SELECT count(*) FROM tb WHERE value IS NULL)),
  ('stage_matches', 'finished', 'accepted_values',
   (SELECT count(*) FROM sm WHERE finished IS NOT NULL AND CAST(finished AS VARCHAR) NOT IN ('true', 'false')))
) AS t("table", "column", "check", failures)
"""


PLAYER_FORM = "WITH " + PLAYER_NAMES_CTE.strip() + ", pg AS (" + PLAYER_POINTS_BY_GAMEWEEK + """)
SELECT r.league_id, r.edition, r.id, pn.web_name, CAST(count(*) AS BIGINT) AS n_gameweeks,
       CAST(sum(points) AS BIGINT) AS points_last5, avg(points) AS average_last5, max(gameweek) AS last_gameweek
FROM (SELECT *, row_number() OVER (PARTITION BY league_id, edition, id ORDER BY gameweek DESC) AS k FROM pg) r
LEFT JOIN pn ON pn.league_id = r.league_id AND pn.edition = r.edition AND pn.id = r.id
WHERE k <= 5
GROUP BY r.league_id, r.edition, r.id, pn.web_name
"""

CLEAN_SHEET_TABLE = _with(MATCHES_CTE, CLUBS_CTE) + """
, s AS (
  SELECT league_id, edition, team_h AS team_id, team_h_score AS scored, team_a_score AS conceded FROM sm
  WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL
  UNION ALL
  SELECT league_id, edition, team_a, team_a_score, team_h_score FROM sm
  WHERE finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL
)
SELECT s.league_id, s.edition, s.team_id, c.name AS club, CAST(count(*) AS BIGINT) AS played,
       CAST(count(*) FILTER (WHERE conceded = 0) AS BIGINT) AS clean_sheets,
       CAST(count(*) FILTER (WHERE scored = 0) AS BIGINT) AS failed_to_score
FROM s LEFT JOIN cl c ON c.league_id = s.league_id AND c.edition = s.edition AND c.id = s.team_id
GROUP BY s.league_id, s.edition, s.team_id, c.name
"""


CAPTAIN_RETURNS = _with(GAMEWEEKS_CTE, PLAYER_NAMES_CTE) + ", pg AS (" + PLAYER_POINTS_BY_GAMEWEEK + """)
SELECT g.league_id, g.edition, g.id AS gameweek, g.most_captained AS captain_id, pn.web_name AS captain,
       pg.points AS captain_points, g.top_element_info__points AS top_points,
       g.top_element_info__points - pg.points AS points_behind_top
FROM gw g
LEFT JOIN pg ON pg.league_id = g.league_id AND pg.edition = g.edition AND pg.id = g.most_captained
            AND pg.gameweek = g.id
LEFT JOIN pn ON pn.league_id = g.league_id AND pn.edition = g.edition AND pn.id = g.most_captained
WHERE g.finished
"""


FIXTURE_DIFFICULTY_RUN = _with(MATCHES_CTE, CLUBS_CTE) + """
, s AS (
  SELECT league_id, edition, code, event AS gameweek, kickoff_time, team_h AS team_id, team_a AS opp_id,
         'H' AS venue, team_h_difficulty AS difficulty
  FROM sm WHERE NOT coalesce(finished, false) AND kickoff_time IS NOT NULL
  UNION ALL
  SELECT league_id, edition, code, event, kickoff_time, team_a, team_h, 'A', team_a_difficulty
  FROM sm WHERE NOT coalesce(finished, false) AND kickoff_time IS NOT NULL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY league_id, edition, team_id
                                        ORDER BY kickoff_time, code) AS INTEGER) AS rank FROM s)
SELECT r.league_id, r.edition, r.team_id, c.name AS club, r.rank, r.code, r.gameweek, r.kickoff_time,
       o.name AS opponent, r.venue, r.difficulty
FROM r
LEFT JOIN cl c ON c.league_id = r.league_id AND c.edition = r.edition AND c.id = r.team_id
LEFT JOIN cl o ON o.league_id = r.league_id AND o.edition = r.edition AND o.id = r.opp_id
WHERE r.rank <= 5
"""


def _broken(table: str, sql: str, *checks: tuple[str, str]) -> str:
    flags = ", ".join(f"CASE WHEN {test} THEN '{label}' END" for test, label in checks)
    return f"""
SELECT league_id, edition, '{table}' AS "table", broken, count(*) AS n_rows
FROM (SELECT *, coalesce(array_to_string(list_sort([{flags}]), ','), '') AS broken FROM ({sql}))
GROUP BY ALL"""


def _required(*columns: str, unique: str | None = None) -> list[tuple[str, str]]:
    repeated = f"{unique} IS NOT NULL AND count(*) OVER (PARTITION BY league_id, edition, {unique}) > 1"
    return [(f"{c} IS NULL", f"{c}:not_null") for c in columns] + ([(repeated, f"{unique}:unique")] if unique else [])


QUARANTINE_FAILURES = " UNION ALL ".join([
    _broken("stage_settings", STAGE_SETTINGS, *_required("game_settings__squad_squadsize")),
    _broken("stage_teams", STAGE_TEAMS, *_required("name", "id")),
    _broken("stage_positions", STAGE_POSITIONS, *_required("plural_name")),
    _broken("stage_players", STAGE_PLAYERS, *_required("id", "second_name", "web_name")),
    _broken("stage_gameweeks", STAGE_GAMEWEEKS, *_required("id")),
    _broken("stage_chip_plays", STAGE_CHIP_PLAYS, *_required("chip_name", "num_played"),
            ("chip_name NOT IN ('bboost', 'freehit', 'wildcard', '3xc')", "chip_name:accepted_values"),
            ("num_played < 0", "num_played:rule")),
    _broken("stage_phases", STAGE_PHASES, *_required("id", "name")),
    _broken("stage_tiebreak_stats", STAGE_TIEBREAK_STATS, *_required("value")),
    _broken("stage_matches", STAGE_MATCHES, ("finished NOT IN (true, false)", "finished:accepted_values")),
    _broken("match_results", MATCH_RESULTS, *_required("name", "home_team", "away_team", "kickoff_time")),
    _broken("goals_scored_home", GOALS_SCORED_HOME, *_required("club", "season", unique="club")),
    _broken("goals_scored_away", GOALS_SCORED_AWAY, *_required("club", "season", unique="club")),
    _broken("goals_conceded_home", GOALS_CONCEDED_HOME, *_required("club", "season", unique="club")),
    _broken("goals_conceded_away", GOALS_CONCEDED_AWAY, *_required("club", "season", unique="club")),
    _broken("goal_difference", GOAL_DIFFERENCE, *_required("club", "season", unique="club")),
    _broken("standings", STANDINGS, *_required("team", "season", unique="team")),
    _broken("injury_news", INJURY_NEWS, *_required("name", "club", "season")),
    _broken("team_of_week", TEAM_OF_WEEK, *_required("player_name", "club", "gameweek", "season")),
    _broken("transfers_in", TRANSFERS_IN, *_required("name", "gameweek", "season")),
    _broken("transfers_out", TRANSFERS_OUT, *_required("name", "gameweek", "season")),
])


def all_sql() -> dict[str, str]:
    """Every query this module can state, by query name."""
    return {
        "stage_settings": STAGE_SETTINGS,
        "stage_teams": STAGE_TEAMS,
        "stage_positions": STAGE_POSITIONS,
        "stage_players": STAGE_PLAYERS,
        "stage_stat_labels": STAGE_STAT_LABELS,
        "stage_gameweeks": STAGE_GAMEWEEKS,
        "stage_chip_plays": STAGE_CHIP_PLAYS,
        "stage_phases": STAGE_PHASES,
        "stage_percentile_ranks": STAGE_PERCENTILE_RANKS,
        "stage_tiebreak_stats": STAGE_TIEBREAK_STATS,
        "stage_matches": STAGE_MATCHES,
        "match_results": MATCH_RESULTS,
        "goals_scored_home": GOALS_SCORED_HOME,
        "goals_scored_away": GOALS_SCORED_AWAY,
        "goals_conceded_home": GOALS_CONCEDED_HOME,
        "goals_conceded_away": GOALS_CONCEDED_AWAY,
        "goal_difference": GOAL_DIFFERENCE,
        "standings": STANDINGS,
        "league_table": LEAGUE_TABLE,
        "season_totals": SEASON_TOTALS,
        "team_seasons": TEAM_SEASONS,
        "latest_gameweek": LATEST_GAMEWEEK,
        "last_gameweek": LAST_GAMEWEEK,
        "home_away_table": HOME_AWAY_TABLE,
        "head_to_head": HEAD_TO_HEAD,
        "form_guide": FORM_GUIDE,
        "standings_by_gameweek": STANDINGS_BY_GAMEWEEK,
        "recent_matches": RECENT_MATCHES,
        "gameweek_summary": GAMEWEEK_SUMMARY,
        "chip_usage": CHIP_USAGE,
        "current_players": CURRENT_PLAYERS,
        "injury_news": INJURY_NEWS,
        "team_of_week": TEAM_OF_WEEK,
        "lineup": LINEUP,
        "transfers_in": TRANSFERS_IN,
        "transfers_out": TRANSFERS_OUT,
        "player_fixtures": PLAYER_FIXTURES,
        "player_sheet": PLAYER_SHEET,
        "top_players": TOP_PLAYERS,
        "transfer_leaders": TRANSFER_LEADERS,
        "club_membership_changes": CLUB_MEMBERSHIP_CHANGES,
        "player_price_changes": PLAYER_PRICE_CHANGES,
        "player_points_by_gameweek": PLAYER_POINTS_BY_GAMEWEEK,
        "load_inventory": LOAD_INVENTORY,
        "chip_play_violations": CHIP_PLAY_VIOLATIONS,
        "fixture_reschedules": FIXTURE_RESCHEDULES,
        "new_fixture_batches": NEW_FIXTURE_BATCHES,
        "upsert_current_players": UPSERT_CURRENT_PLAYERS,
        "team_of_week_history": TEAM_OF_WEEK_HISTORY,
        "head_to_head": HEAD_TO_HEAD,
        "chip_counts": CHIP_COUNTS,
        "gameweek_card": GAMEWEEK_CARD,
        "team_matches": TEAM_MATCHES,
        "fact_leaders": FACT_LEADERS,
        "injury_feed": INJURY_FEED,
        "top_unique_players": TOP_UNIQUE_PLAYERS,
        "search_players": SEARCH_PLAYERS,
        "filter_options": FILTER_OPTIONS,
        "player_change_history": PLAYER_CHANGE_HISTORY,
        "replayed_batches": REPLAYED_BATCHES,
        "orphan_references": ORPHAN_REFERENCES,
        "club_uniqueness_violations": CLUB_UNIQUENESS_VIOLATIONS,
        "staging_quality_report": STAGING_QUALITY_REPORT,
        "quarantine_failures": QUARANTINE_FAILURES,
        "player_form": PLAYER_FORM,
        "clean_sheet_table": CLEAN_SHEET_TABLE,
        "captain_returns": CAPTAIN_RETURNS,
        "fixture_difficulty_run": FIXTURE_DIFFICULTY_RUN,
    }

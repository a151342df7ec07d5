"""How a season may end: final points and chances of finishing first or last.

Remaining matches are drawn with Poisson goals whose means come from each
club's goals so far.  Expected points are exact; the chances of a rank are
shares of simulated seasons.  Spark deals out the league editions, and one
task plays the few hundred matches of one edition.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import SCOPE

SEASONS = 20_000
# Seasons played at once, to bound memory.
_BATCH = 2_000

_OUTPUT = ("league_id long, edition long, team_id long, points long, remaining long, "
           "expected_points double, p_first double, p_last double")


def _poisson(means: np.ndarray, most: int) -> np.ndarray:
    """Probabilities of 0 to ``most`` goals, a row per mean."""
    goals = np.arange(most + 1)
    log_factorials = np.concatenate([[0.0], np.cumsum(np.log(goals[1:]))])
    safe = np.maximum(means, 1e-300)[:, None]
    return np.exp(goals * np.log(safe) - safe - log_factorials)


def _expected_points(home: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean points of the home and the away club in matches with these goal means."""
    top = max(home.max(initial=0), away.max(initial=0))
    most = int(top + 12 * np.sqrt(top) + 20)
    h, a = _poisson(home, most), _poisson(away, most)
    draw = (h * a).sum(axis=1)
    home_wins = (h[:, 1:] * np.cumsum(a, axis=1)[:, :-1]).sum(axis=1)
    away_wins = (a[:, 1:] * np.cumsum(h, axis=1)[:, :-1]).sum(axis=1)
    return 3 * home_wins + draw, 3 * away_wins + draw


def _play_out(matches: pd.DataFrame, seasons: int, seed: int) -> pd.DataFrame:
    """The outlook of one league edition from its played and remaining matches."""
    teams = np.unique(matches[["team_h", "team_a"]].to_numpy())
    n = len(teams)

    def side(rows: pd.DataFrame, column: str) -> np.ndarray:
        """One row per match, with a 1 at the club's place."""
        return np.eye(n)[np.searchsorted(teams, rows[column].to_numpy())]

    played, left = matches[matches["played"]], matches[~matches["played"]]
    home, away = side(played, "team_h"), side(played, "team_a")
    home_goals, away_goals = (played[c].to_numpy(dtype=float) for c in ("team_h_score", "team_a_score"))
    points = (home.T @ (3.0 * (home_goals > away_goals) + (home_goals == away_goals))
              + away.T @ (3.0 * (away_goals > home_goals) + (home_goals == away_goals)))
    scored = home.T @ home_goals + away.T @ away_goals
    conceded = home.T @ away_goals + away.T @ home_goals
    mean_home, mean_away = home_goals.mean(), away_goals.mean()
    # Goals an average club would have after as many matches.
    usual = (home.sum(axis=0) + away.sum(axis=0)) * (mean_home + mean_away) / 2
    attack, defence = (np.divide(g, usual, out=np.ones(n), where=usual > 0) for g in (scored, conceded))

    home, away = side(left, "team_h"), side(left, "team_a")
    home_means = mean_home * (home @ attack) * (away @ defence)
    away_means = mean_away * (away @ attack) * (home @ defence)
    for_home, for_away = _expected_points(home_means, away_means)

    rng = np.random.default_rng(seed)
    first, last = np.zeros(n), np.zeros(n)
    for start in range(0, seasons, _BATCH):
        size = (min(_BATCH, seasons - start), len(left))
        h, a = rng.poisson(home_means, size), rng.poisson(away_means, size)
        draw = h == a
        final = points + (3.0 * (h > a) + draw) @ home + (3.0 * (a > h) + draw) @ away
        goals_for = scored + h @ home + a @ away
        difference = goals_for - (conceded + a @ home + h @ away)
        # One number that sorts like (points, goal difference, goals scored); clubs stand in order of id.
        rank = (final * 2**17 + difference + 2**16) * 2**16 + goals_for
        first += np.bincount(rank.argmax(axis=1), minlength=n)
        last += np.bincount(n - 1 - rank[:, ::-1].argmin(axis=1), minlength=n)
    return pd.DataFrame({
        "team_id": teams, "points": points.astype(np.int64),
        "remaining": (home.sum(axis=0) + away.sum(axis=0)).astype(np.int64),
        "expected_points": points + home.T @ for_home + away.T @ for_away,
        "p_first": first / seasons, "p_last": last / seasons})


def season_outlook(matches: DataFrame, clubs: DataFrame, seasons: int = SEASONS) -> DataFrame:
    """Per club: points so far, remaining matches, expected final points and chances of the first and last rank.

    Finished matches with both scores are played; those not finished remain,
    dated or not.  Only league editions with a played match have rows.
    Ranks go by points, goal difference, goals scored, then the smaller id.
    The same matches always give the same figures.
    """
    finished = F.coalesce("finished", F.lit(False))
    has_scores = F.col("team_h_score").isNotNull() & F.col("team_a_score").isNotNull()
    games = (matches.filter((~finished | has_scores) & F.col("team_h").isNotNull() & F.col("team_a").isNotNull())
             .select(*SCOPE, "code", "team_h", "team_a", "team_h_score", "team_a_score", finished.alias("played")))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if not rows["played"].any():
            return pd.DataFrame(columns=["league_id", "edition", "team_id", "points", "remaining",
                                         "expected_points", "p_first", "p_last"])
        out = _play_out(rows.sort_values(["code", "team_h", "team_a"]), seasons, zlib.crc32(repr(key).encode()))
        out.insert(0, "league_id", key[0])
        out.insert(1, "edition", key[1])
        return out

    names = clubs.select(*SCOPE, F.col("id").alias("team_id"), F.col("name").alias("club"))
    return (games.groupBy(*SCOPE).applyInPandas(run, _OUTPUT).join(names, [*SCOPE, "team_id"], "left")
            .select(*SCOPE, "team_id", "club", "points", "remaining", "expected_points", "p_first", "p_last"))

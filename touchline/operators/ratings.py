"""Forecasts of the matches to come from ratings of attack and defence.

A side's goals follow a Poisson law whose mean depends on its own attack, the
other side's defence and the ground.  The ratings are fitted to all played
matches of a league edition at once, so that goals against a strong defence
count for more, and are drawn towards zero, so that few matches say little.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import SCOPE

# Executors need not have this package installed: the fit travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FORECAST = ("league_id bigint, edition bigint, code bigint, event bigint, team_h bigint, team_a bigint, "
             "home_goals double, away_goals double, p_home double, p_draw double, p_away double")


def design(home: np.ndarray, away: np.ndarray, clubs: int) -> np.ndarray:
    """A row per side and match, home sides first, over base, home advantage, attacks and defences.

    A row times the ratings is the log of the side's expected goals.
    """
    n = len(home)
    rows, match = np.zeros((2 * n, 2 + 2 * clubs)), np.arange(n)
    rows[:, 0] = rows[:n, 1] = 1
    rows[match, 2 + home] = rows[n + match, 2 + away] = 1
    rows[match, 2 + clubs + away] = rows[n + match, 2 + clubs + home] = -1
    return rows


def fit(rows: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """Ratings with the greatest log likelihood less half their sum of squares, by Newton's method."""
    def worth(ratings):
        logs = rows @ ratings
        with np.errstate(over="ignore"):
            return goals @ logs - np.exp(logs).sum() - ratings @ ratings / 2

    ratings = np.zeros(rows.shape[1])
    for _ in range(200):
        means = np.exp(rows @ ratings)
        slope = rows.T @ (goals - means) - ratings
        step = np.linalg.solve(rows.T @ (rows * means[:, None]) + np.eye(len(ratings)), slope)
        # The aim is concave: a step that is short enough always gains, until rounding is all that is left.
        while worth(ratings + step) < worth(ratings) and np.abs(step).max() > 1e-12:
            step /= 2
        ratings = ratings + step
        if np.abs(step).max() < 1e-12:
            break
    return ratings


def outcomes(home: float, away: float) -> tuple[float, float, float]:
    """Chances of a home win, a draw and an away win for two independent Poisson means."""
    top = max(home, away)
    goals = np.arange(1, int(top + 12 * top**0.5) + 40)
    logs = np.concatenate([[0.0], np.cumsum(np.log(goals))])
    counts = np.concatenate([[0], goals])
    ours, theirs = (np.exp(counts * np.log(mean) - mean - logs) for mean in (home, away))
    win, draw = ours[1:] @ np.cumsum(theirs)[:-1], ours @ theirs
    loss = theirs[1:] @ np.cumsum(ours)[:-1]
    total = win + draw + loss
    return win / total, draw / total, loss / total


def _forecast_edition(matches: pd.DataFrame) -> pd.DataFrame:
    played, ahead = matches[matches["played"]], matches[~matches["played"]]
    clubs = pd.Index(np.unique(matches[["team_h", "team_a"]].to_numpy()))
    places = [[clubs.get_indexer(part[side]) for side in ("team_h", "team_a")] for part in (played, ahead)]
    out = ahead[[*SCOPE, "code", "event", "team_h", "team_a"]].copy()
    if not len(played):
        out = out.head(0)
        return out.assign(home_goals=0.0, away_goals=0.0, p_home=0.0, p_draw=0.0, p_away=0.0)
    goals = played[["team_h_score", "team_a_score"]].to_numpy(float).T.ravel()
    ratings = fit(design(*places[0], len(clubs)), goals)
    means = np.exp(design(*places[1], len(clubs)) @ ratings).reshape(2, -1)
    out["home_goals"], out["away_goals"] = means
    out[["p_home", "p_draw", "p_away"]] = np.array([outcomes(h, a) for h, a in means.T]).reshape(-1, 3)
    return out


def fixture_forecast(matches: DataFrame) -> DataFrame:
    """Expected goals and chances of every staged match that has neither started nor finished.

    Each league edition has ratings of its own, fitted in one task to its
    finished matches with both scores; an edition has some hundred matches.
    Editions without a played match are left out, and clubs without one are
    rated zero.
    """
    over = F.coalesce("finished", F.lit(False))
    played = over & F.coalesce((F.col("team_h_score") >= 0) & (F.col("team_a_score") >= 0), F.lit(False))
    chosen = matches.select(*SCOPE, "code", F.col("event").cast("double").alias("event"), "team_h", "team_a", "team_h_score",
                            "team_a_score", played.alias("played"), (~over & ~F.coalesce("started", F.lit(False))).alias("ahead"))
    return chosen.where("played OR ahead").drop("ahead").groupBy(*SCOPE).applyInPandas(
        lambda edition: _forecast_edition(edition).astype({"event": "Int64"}), _FORECAST)

"""The best fantasy squad that the rules and a budget allow.

Spark finds each league edition's players and rules; a task then solves one
edition, which has hundreds of players at most, exactly.  Squads grow player
by player, team after team.  For every number of players per position, number
from the present team and sum of prices, only the squad with the most points
is kept, so all squads are covered without being listed.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import SCOPE
from touchline.functions import keep_first

# Executors need not have this package installed: the search travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In tenths of a million, like the prices.
BUDGET = 1000

_SQUAD = T.StructType([T.StructField("player_ids", T.ArrayType(T.LongType())), T.StructField("cost", T.LongType()),
                       T.StructField("total_points", T.LongType())])


def _worth_a_look(price: np.ndarray, points: np.ndarray, position: np.ndarray, team: np.ndarray,
                  wanted: np.ndarray, team_limit: int) -> np.ndarray:
    """False for players that no best squad needs, as a better player could always take their place.

    A player is better at the same position if not dearer and not worse.  One
    of as many better team mates as the team limit is always free, and so is
    one of better players from enough other teams: some of these teams can be
    full, and some of the players in the squad already.
    """
    order = np.arange(len(price))
    not_worse = (price <= price[:, None]) & (points >= points[:, None])
    same = (price == price[:, None]) & (points == points[:, None])
    better = (position == position[:, None]) & not_worse & (~same | (order < order[:, None]))
    mates = (better & (team == team[:, None])).sum(axis=1)
    teams = sum((better[:, team == t].any(axis=1).astype(int) for t in np.unique(team)), np.zeros(len(team), int))
    others = teams - (mates > 0)
    blocked = (wanted.sum() - 1) // team_limit + wanted[position] - 1
    return (mates < team_limit) & (others <= blocked)


def best_of(players: Sequence[tuple[int, int, int, int, int]], wanted: dict[int, int], team_limit: int,
            budget: int = BUDGET) -> tuple[list[int], int, int] | None:
    """Ids, cost and points of the legal squad with the most points; None if there is none.

    ``players`` are ``(id, position, team, price, points)``, ``wanted`` is the
    number of players per position.
    """
    places = {position: i for i, position in enumerate(sorted(wanted))}
    counts = np.array([wanted[p] for p in places], np.int64)
    rows = np.array(sorted(p for p in players if p[1] in places), np.int64).reshape(-1, 5)
    size = int(counts.sum())
    if size == 0:
        return [], 0, 0
    if team_limit < 1:
        return None
    position = np.array([places[p] for p in rows[:, 1]], np.int64)
    chosen = _worth_a_look(rows[:, 3], rows[:, 4], position, rows[:, 2], counts, team_limit)
    rows, position = rows[chosen], position[chosen]
    if len(rows) < size:
        return None
    # All squads have the same size, so only what players cost above the cheapest matters.
    cheapest = int(rows[:, 3].min())
    price = rows[:, 3] - cheapest
    room = min(budget - size * cheapest, size * int(price.max()))
    if room < 0:
        return None

    # best[k, n1, n2, ..., c]: most points of n1, n2, ... players per position, k of them from this team, c above the cheapest.
    team_limit = min(team_limit, size)
    kind = np.int32 if np.abs(rows[:, 4]).sum() < 2**29 else np.int64
    none = np.iinfo(kind).min // 2
    best = np.full((team_limit + 1, *(counts + 1), room + 1), none, kind)
    best[(0,) * best.ndim] = 0
    steps = []
    for team in np.unique(rows[:, 2]):
        for nth, i in enumerate(np.flatnonzero(rows[:, 2] == team), 1):
            if price[i] > room:
                continue
            before, after = ([slice(None)] * best.ndim for _ in range(2))
            for axis, by in ((1 + position[i], 1), (best.ndim - 1, int(price[i]))):
                before[axis], after[axis] = slice(0, best.shape[axis] - by), slice(by, None)
            # No more of the team than have been looked at.
            before[0], after[0] = slice(0, min(nth, team_limit)), slice(1, min(nth, team_limit) + 1)
            added = best[tuple(before)] + kind(rows[i, 4])
            taken = added > np.maximum(best[tuple(after)], none // 2)
            np.copyto(best[tuple(after)], added, where=taken)
            steps.append((i, tuple(after), taken.shape, np.packbits(taken)))
        from_team = best.argmax(axis=0).astype(np.uint8 if team_limit < 256 else np.int32)
        best[0] = best.max(axis=0)
        best[1:] = none
        steps.append((None, None, None, from_team))

    ends = best[(0, *counts)]
    at = (*counts, int(ends.argmax()))
    if ends[at[-1]] < none // 2:
        return None
    squad, state = [], [0, *at]
    for i, after, shape, kept in reversed(steps):
        if i is None:
            state[0] = int(kept[tuple(state[1:])])
            continue
        place = [s - (a.start or 0) for s, a in zip(state, after)]
        if min(place) >= 0 and place[0] < shape[0] and np.unpackbits(kept, count=np.prod(shape)).reshape(shape)[tuple(place)]:
            squad.append(i)
            state = [s - (1 if axis in (0, 1 + position[i]) else 0) for axis, s in enumerate(state)]
            state[-1] -= int(price[i])
    return sorted(rows[squad, 0].tolist()), int(rows[squad, 3].sum()), int(rows[squad, 4].sum())


@F.pandas_udf(_SQUAD)
def _solve(players: pd.Series, wanted: pd.Series, team_limit: pd.Series) -> pd.DataFrame:
    found = [best_of([tuple(int(p[k]) for k in ("id", "element_type", "team", "now_cost", "total_points")) for p in of_edition],
                     {int(p["id"]): int(p["squad_select"]) for p in positions}, int(limit))
             for of_edition, positions, limit in zip(players, wanted, team_limit)]
    squads = pd.DataFrame([squad or (None, None, None) for squad in found], columns=_SQUAD.names)
    return squads.astype({"cost": "Int64", "total_points": "Int64"})


def best_squad(player_loads: DataFrame, position_loads: DataFrame, feed_loads: DataFrame) -> DataFrame:
    """Per league edition, the squad with the most season points that the rules and ``BUDGET`` allow.

    Players count as in their latest load, without those that lack a price or
    points.  Squad size per position and players per team follow the latest
    settings; an edition that lacks one of them, or has no legal squad, has
    no row.
    """
    newest = [F.desc("_load_id"), F.desc("_row_id")]
    columns = ("id", "element_type", "team", "now_cost", "total_points")
    players = (keep_first(player_loads.select(*SCOPE, *columns, "_load_id", "_row_id"), [*SCOPE, "id"], newest)
               .where("now_cost IS NOT NULL AND total_points IS NOT NULL AND element_type IS NOT NULL AND team IS NOT NULL")
               .groupBy(*SCOPE).agg(F.collect_list(F.struct(*columns)).alias("players")))
    wanted = (keep_first(position_loads.select(*SCOPE, "id", "squad_select", "_load_id", "_row_id"), [*SCOPE, "id"], newest)
              .groupBy(*SCOPE).agg(F.collect_list(F.struct("id", "squad_select")).alias("wanted"),
                                   F.bool_and(F.col("squad_select").isNotNull()).alias("complete")).where("complete"))
    limits = (keep_first(feed_loads.select(*SCOPE, F.col("game_settings__squad_team_limit").alias("team_limit"), "_load_id", "_row_id"),
                         SCOPE, newest).where("team_limit IS NOT NULL").select(*SCOPE, "team_limit"))
    # Editions are few rows but much work each, so they are dealt to as many tasks as there are.
    tasks = int(player_loads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    solved = (players.join(wanted, [*SCOPE]).join(limits, [*SCOPE]).repartition(tasks, *SCOPE)
              .select(*SCOPE, _solve("players", "wanted", "team_limit").alias("squad")))
    return solved.where("squad.player_ids IS NOT NULL").select(*SCOPE, "squad.*")

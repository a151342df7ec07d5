"""Gameweek marts: summaries, chip usage and the dashboard's gameweek card.

``gameweek_rows`` are the newest raw gameweek rows (``latest_gameweek_rows``,
chip list still nested); ``gameweeks`` is the flattened dimension
(``stage_gameweeks``); ``names`` maps (scope, player id) to a display name
(``player_names``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import SCOPE

# The four chips the dashboards count, in the card's column order, with the
# output column each one fills.
CHIP_COLUMNS = (("3xc", "chip_3xc"), ("wildcard", "wildcard"), ("bboost", "bboost"),
                ("freehit", "freehit"))


# Player ids a gameweek names, and the output column each one resolves to.
SUMMARY_ROLES = (("most_transferred_in", "most_transferred_in"), ("most_selected", "most_selected"),
                 ("most_captained", "most_captained"), ("top_element", "most_points"))


def gameweek_summary(gameweeks: DataFrame, names: DataFrame) -> DataFrame:
    """Finished gameweeks with scores, transfers and four players' names.

    A gameweek whose most transferred-in, most selected, most captained or
    top player is NULL or unknown is left out.  The four ids become four rows
    resolved by one join to the name lookup (instead of one join per role),
    and one aggregate folds them back, keeping gameweeks with all four found.
    """
    finished = gameweeks.filter(F.col("finished"))
    roles = F.array(*[F.struct(F.lit(out).alias("role"), F.col(src).alias("pid"))
                      for src, out in SUMMARY_ROLES])
    wanted = finished.select(*SCOPE, "id", F.inline(roles))
    resolved = wanted.join(names.select(*SCOPE, F.col("id").alias("pid"), "web_name"),
                           [*SCOPE, "pid"])
    folded = resolved.groupBy(*SCOPE, "id").agg(
        F.count(F.lit(1)).alias("_found"),
        *[F.max(F.when(F.col("role") == out, F.col("web_name"))).alias(out) for _, out in SUMMARY_ROLES],
    ).filter(F.col("_found") == len(SUMMARY_ROLES))
    fields = finished.select(*SCOPE, "id", "name", "average_entry_score", "highest_score",
                             "top_element_info__points", "transfers_made", "season")
    return fields.join(folded, [*SCOPE, "id"]).select(
        *SCOPE, "id", "name",
        F.col("average_entry_score").alias("average_points"),
        F.col("highest_score").alias("highest_points"),
        F.col("top_element_info__points").alias("points"),
        F.col("transfers_made").alias("gameweek_transfers"),
        "most_transferred_in", "most_selected", "most_captained", "most_points", "season",
    )


def chip_usage(gameweek_rows: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Chip plays of each finished gameweek; a gameweek without any keeps one
    row with NULL chip and count.  season is the scope's greatest label."""
    seasons = gameweeks.groupBy(*SCOPE).agg(F.max("season").alias("season"))
    finished = gameweek_rows.filter(F.col("finished"))
    items = finished.select(*SCOPE, "id", "name", F.explode_outer("chip_plays").alias("c"))
    return (
        items.join(seasons, list(SCOPE))
        .select(*SCOPE, F.col("c.chip_name").alias("chip_name"),
                F.col("c.num_played").alias("num_played"), "id", "name", "season")
    )


def chip_counts(gameweek_rows: DataFrame, gameweek: int) -> DataFrame:
    """Plays of each of the four chips in one gameweek, 0 when absent.

    Reads the chosen gameweek row's own chip list: the first item with each
    name counts, and an unfinished gameweek counts 0 everywhere.  No shuffle
    beyond choosing the gameweek rows.
    """
    rows = gameweek_rows.filter(F.col("id") == gameweek)
    zero = F.lit(0).cast("bigint")

    def first_count(chip: str):
        hits = F.filter("chip_plays", lambda c: c["chip_name"] == chip)
        value = F.when(F.size(hits) > 0, F.get(hits, 0)["num_played"]).otherwise(zero)
        return F.when(F.col("finished"), value).otherwise(zero)

    return rows.select(
        *SCOPE, F.col("id").alias("gameweek"),
        *[first_count(chip).alias(col) for chip, col in CHIP_COLUMNS],
    )


def gameweek_card(gameweeks: DataFrame, summary: DataFrame, gameweek: int) -> DataFrame:
    """Headline card of one gameweek; summary fields are NULL for an unfinished
    gameweek or one with an unresolved player."""
    rows = gameweeks.filter(F.col("id") == gameweek).select(
        *SCOPE, F.col("id").alias("gameweek"), "transfers_made")
    card = summary.filter(F.col("id") == gameweek).select(
        *SCOPE, "most_captained", "most_transferred_in",
        F.col("most_points").alias("top_player"), "points", "average_points", "highest_points")
    return rows.join(card, list(SCOPE), "left").select(
        *SCOPE, "gameweek", "transfers_made", "most_captained", "most_transferred_in",
        "top_player", "points", "average_points", "highest_points")


def captain_returns(gameweeks: DataFrame, points_by_gameweek: DataFrame,
                    names: DataFrame) -> DataFrame:
    """Per finished gameweek: the most captained player's points against the top score.

    The captain's points come from the snapshots taken while that gameweek
    was current and finished (``player_points_by_gameweek``); a captain with
    no such snapshot has NULL points.  Output: league_id, edition, gameweek,
    captain_id, captain, captain_points, top_points, points_behind_top.
    """
    finished = gameweeks.filter(F.col("finished")).select(
        *SCOPE, F.col("id").alias("gameweek"), F.col("most_captained").alias("captain_id"),
        F.col("top_element_info__points").alias("top_points"))
    points = points_by_gameweek.select(*SCOPE, F.col("id").alias("captain_id"), "gameweek",
                                       F.col("points").alias("captain_points"))
    named = names.select(*SCOPE, F.col("id").alias("captain_id"), F.col("web_name").alias("captain"))
    return (
        finished.join(points, [*SCOPE, "captain_id", "gameweek"], "left")
        .join(named, [*SCOPE, "captain_id"], "left")
        .select(*SCOPE, "gameweek", "captain_id", "captain", "captain_points", "top_points",
                (F.col("top_points") - F.col("captain_points")).alias("points_behind_top"))
    )

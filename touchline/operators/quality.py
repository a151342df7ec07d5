"""Data-quality checks over the staging tables, the marts and the raw loads.

Each assertion counts offending rows; zero means a pass.  A table's
assertions are evaluated together in one aggregate (``count_if`` per
assertion, grouped by scope), then turned into long rows with ``stack``, so
every table is scanned once however many assertions it carries.  The
reports are computed per league edition first and summed afterwards, which
lets the health view reuse the same counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import SCOPE
from touchline.functions import ACCEPTED_CHIPS, max_before_spread

REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("check", T.StringType()),
])


def not_null(column: str) -> tuple[str, str, Column]:
    return column, "not_null", F.col(column).isNull()


def accepted(column: str, values: Sequence[str]) -> tuple[str, str, Column]:
    text = F.col(column).cast("string")
    return column, "accepted_values", text.isNotNull() & ~text.isin(*values)


def rule(column: str, violation: Column) -> tuple[str, str, Column]:
    return column, "rule", F.coalesce(violation, F.lit(False))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``columns`` (within the scope) that occur more than once."""
    keys = [*SCOPE, *columns]
    present = df
    for c in columns:
        present = present.filter(F.col(c).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_accepted(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` is outside ``values``."""
    text = F.col(column).cast("string")
    return df.filter(text.isNotNull() & ~text.isin(*values))


def check_rule(df: DataFrame, violation: Column) -> DataFrame:
    """Rows matching a violation predicate."""
    return df.filter(violation)


def assertion_counts(table: str, df: DataFrame,
                     assertions: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Failures of every assertion on one table, per scope, from one aggregate."""
    aggs = [F.count_if(cond).alias(f"_a{i}") for i, (_, _, cond) in enumerate(assertions)]
    wide = df.groupBy(*SCOPE).agg(*aggs)
    pieces = ", ".join(
        f"'{column}', '{check}', `_a{i}`" for i, (column, check, _) in enumerate(assertions))
    return wide.select(
        *SCOPE, F.lit(table).alias("table"),
        F.expr(f"stack({len(assertions)}, {pieces}) as (`column`, `check`, failures)"),
    )


def uniqueness_counts(table: str, df: DataFrame, column: str) -> DataFrame:
    """Number of duplicated non-NULL values of ``column`` per scope."""
    dupes = check_unique(df, [column]).groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("failures"))
    return dupes.select(*SCOPE, F.lit(table).alias("table"), F.lit(column).alias("column"),
                        F.lit("unique").alias("check"), "failures")


def report(spark: SparkSession, catalogue: Sequence[tuple[str, str, str]],
           counts: DataFrame) -> DataFrame:
    """One row per catalogued assertion with its failures summed over scopes (0 if none)."""
    listed = spark.createDataFrame(list(catalogue), REPORT_SCHEMA)
    totals = counts.groupBy("table", "column", "check").agg(F.sum("failures").alias("failures"))
    return (
        listed.join(totals, ["table", "column", "check"], "left")
        .select("table", "column", "check",
                F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    )


def _catalogue(plan: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str, Column]]]]):
    return [(table, column, check) for table, _, assertions in plan
            for column, check, _ in assertions]


def staging_rules() -> dict[str, list[tuple[str, str, Column]]]:
    """The staging layer's 16 assertions by table."""
    return {
        "stage_settings": [not_null("game_settings__squad_squadsize")],
        "stage_teams": [not_null("name"), not_null("id")],
        "stage_positions": [not_null("plural_name")],
        "stage_players": [not_null("id"), not_null("second_name"), not_null("web_name")],
        "stage_gameweeks": [not_null("id")],
        "stage_chip_plays": [not_null("chip_name"), not_null("num_played"), accepted("chip_name", ACCEPTED_CHIPS),
                             rule("num_played", F.col("num_played") < 0)],
        "stage_phases": [not_null("id"), not_null("name")],
        "stage_tiebreak_stats": [not_null("value")],
        "stage_matches": [accepted("finished", ("true", "false"))],
    }


def staging_assertions(settings: DataFrame, teams: DataFrame, positions: DataFrame,
                       staged_players: DataFrame, gameweeks: DataFrame, chips: DataFrame,
                       phases: DataFrame, tiebreaks: DataFrame, matches: DataFrame):
    """The staging assertions with the tables they apply to."""
    tables = (settings, teams, positions, staged_players, gameweeks, chips, phases, tiebreaks, matches)
    return [(name, df, rules) for (name, rules), df in zip(staging_rules().items(), tables)]


def broken_assertions(df: DataFrame, assertions: Sequence[tuple[str, str, Column]],
                      unique: str | None = None) -> int:
    """How many assertions a written table breaks, the uniqueness of ``unique`` within the scope among them."""
    broken = 0
    if assertions:
        flags = df.agg(*[F.max(F.coalesce(bad, F.lit(False))).alias(f"_a{i}")
                         for i, (_, _, bad) in enumerate(assertions)]).first()
        broken = sum(bool(flag) for flag in flags)
    return broken + (unique is not None and not check_unique(df, [unique]).isEmpty())


def mark_broken(df: DataFrame, assertions: Sequence[tuple[str, str, Column]], unique: str | None = None) -> DataFrame:
    """``df`` with ``broken``: all assertions a row breaks as ``column:check``, sorted and joined by commas.

    With ``unique``, a row also breaks that column's uniqueness if another
    row of its scope has the same non-NULL value.
    """
    flags = [F.when(bad, f"{column}:{check}") for column, check, bad in assertions]
    rows = df
    if unique:
        repeated = check_unique(df, [unique]).select(*SCOPE, unique, F.lit(f"{unique}:unique").alias("_repeated"))
        rows = df.join(repeated, [*SCOPE, unique], "left")
        flags.append(F.col("_repeated"))
    return rows.select(*df.columns, F.array_join(F.array_sort(F.array_compact(F.array(*flags))), ",").alias("broken"))


def scoped_counts(plan) -> DataFrame:
    """Failures per (scope, table, column, check) of an assertion plan."""
    parts = [assertion_counts(table, df, assertions) for table, df, assertions in plan]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_quality_report(spark: SparkSession, plan) -> DataFrame:
    """Failures of every staging assertion, always one row per assertion."""
    return report(spark, _catalogue(plan), scoped_counts(plan))


def mart_assertions(results: DataFrame, goal_marts: dict[str, DataFrame], table: DataFrame,
                    injuries: DataFrame, team: DataFrame, transfers_in: DataFrame,
                    transfers_out: DataFrame):
    """The marts' not-null assertions by table, and their uniqueness checks."""
    plan = [("match_results", results,
             [not_null("away_team"), not_null("name"), not_null("kickoff_time"),
              not_null("home_team")])]
    unique = []
    for name, df in goal_marts.items():
        plan.append((name, df, [not_null("club"), not_null("season")]))
        unique.append((name, df, "club"))
    plan.append(("standings", table, [not_null("team"), not_null("season")]))
    unique.append(("standings", table, "team"))
    plan.append(("injury_news", injuries, [not_null("name"), not_null("club"), not_null("season")]))
    plan.append(("team_of_week", team, [not_null("player_name"), not_null("club"),
                                        not_null("gameweek"), not_null("season")]))
    plan.append(("transfers_in", transfers_in,
                 [not_null("name"), not_null("season"), not_null("gameweek")]))
    plan.append(("transfers_out", transfers_out,
                 [not_null("name"), not_null("season"), not_null("gameweek")]))
    return plan, unique


def mart_counts(plan, unique) -> DataFrame:
    counts = scoped_counts(plan)
    for name, df, column in unique:
        counts = counts.unionByName(uniqueness_counts(name, df, column))
    return counts


def mart_quality_report(spark: SparkSession, plan, unique) -> DataFrame:
    """Failures of the 35 mart assertions (not null, unique club or team)."""
    catalogue = _catalogue(plan)
    by_table = {}
    for table, column, check in catalogue:
        by_table.setdefault(table, []).append((table, column, check))
    for name, _, column in unique:
        by_table[name].append((name, column, "unique"))
    ordered = [row for rows in by_table.values() for row in rows]
    return report(spark, ordered, mart_counts(plan, unique))


def chip_play_violations(chips: DataFrame) -> DataFrame:
    """One row per staged chip play and broken rule (a row can break two)."""
    name, count = F.col("chip_name"), F.col("num_played")
    flags = F.array(
        F.when(name.isNull(), F.lit("chip_name_null")),
        F.when(name.isNotNull() & ~name.isin(*ACCEPTED_CHIPS), F.lit("chip_name_unknown")),
        F.when(count.isNull(), F.lit("num_played_null")),
        F.when(count < 0, F.lit("num_played_negative")),
    )
    return (
        chips.select(*SCOPE, "gameweek_id", "_load_id", "_parent_id", "_list_idx", "chip_name",
                     "num_played", F.explode(F.array_compact(flags)).alias("violation"))
    )


def club_uniqueness_violations(marts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Club or team names occurring more than once in a scope of a goal mart
    or the standings."""
    out = None
    for table, (df, column) in marts.items():
        part = check_unique(df, [column]).select(
            F.lit(table).alias("table"), *SCOPE, F.col(column).alias("value"), "n")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_references(club_loads: DataFrame, position_loads: DataFrame, player_loads: DataFrame,
                      gameweek_loads: DataFrame, fixture_loads: DataFrame) -> DataFrame:
    """Rows whose ids point at nothing, counted per scope and check.

    Every lookup side is a distinct id list (per load or per scope), far
    smaller than the rows checked, so each check is an anti-join that the
    planner can broadcast once the lookup's real size is known.
    """
    load_key = [*SCOPE, "_load_id"]
    club_ids = club_loads.select(*load_key, F.col("id").alias("team")).distinct()
    pos_ids = position_loads.select(*load_key, F.col("id").alias("element_type")).distinct()

    # Players per load, club and position: few rows to join, from one pass over the largest table.
    players = player_loads.groupBy(*load_key, "team", "element_type").agg(F.count(F.lit(1)).alias("n"))
    player_team = (players.join(club_ids, [*load_key, "team"], "left_anti")
                   .groupBy(*SCOPE).agg(F.sum("n").alias("n_rows"))
                   .withColumn("check", F.lit("player_team")))
    player_position = (players.join(pos_ids, [*load_key, "element_type"], "left_anti")
                       .groupBy(*SCOPE).agg(F.sum("n").alias("n_rows"))
                       .withColumn("check", F.lit("player_position")))

    refs = gameweek_loads.select(
        *load_key, "_row_id",
        F.explode(F.array_compact(F.array("most_selected", "most_transferred_in", "top_element",
                                          "most_captained", "most_vice_captained"))).alias("pid"))
    # The referenced ids are few next to the player rows (five per gameweek
    # row); probing the player rows against that list finds the ones that
    # exist without first de-duplicating the largest table, and adaptive
    # execution broadcasts the list when its measured size allows.
    wanted = refs.select(*load_key, "pid").distinct()
    found = (player_loads.select(*load_key, F.col("id").alias("pid"))
             .join(wanted, [*load_key, "pid"], "left_semi").distinct())
    gameweek_player = (refs.join(found, [*load_key, "pid"], "left_anti")
                       .select(*SCOPE, "_row_id").distinct()
                       .groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("n_rows"))
                       .withColumn("check", F.lit("gameweek_player")))

    scope_clubs = club_loads.select(*SCOPE, "id").distinct()
    scope_weeks = gameweek_loads.select(*SCOPE, "id").distinct()
    home = scope_clubs.select(*SCOPE, F.col("id").alias("team_h"), F.lit(True).alias("_h"))
    away = scope_clubs.select(*SCOPE, F.col("id").alias("team_a"), F.lit(True).alias("_a"))
    fixture_team = (fixture_loads.select(*SCOPE, "team_h", "team_a")
                    .join(home, [*SCOPE, "team_h"], "left").join(away, [*SCOPE, "team_a"], "left")
                    .filter(F.col("_h").isNull() | F.col("_a").isNull())
                    .groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("n_rows"))
                    .withColumn("check", F.lit("fixture_team")))
    fixture_event = (fixture_loads.select(*SCOPE, "event").filter(F.col("event").isNotNull())
                     .join(scope_weeks.withColumnRenamed("id", "event"), [*SCOPE, "event"], "left_anti")
                     .groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("n_rows"))
                     .withColumn("check", F.lit("fixture_event")))

    out = player_team
    for part in (player_position, gameweek_player, fixture_team, fixture_event):
        out = out.unionByName(part)
    return out.filter(F.col("n_rows") > 0).select(*SCOPE, "check", "n_rows")


def _row_fingerprint(df: DataFrame) -> list[Column]:
    cols = [F.col(c) for c in df.columns]
    return [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")]


def replayed_batches(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Load batches appended more than once to a raw table.

    Rows are compared through their load, scope, a hash of the copy key (the
    columns the table promises make equal rows) and a 96-bit hash of all
    columns, so the shuffle carries a few numbers instead of whole rows.
    """
    out = None
    for table, (df, copy_key) in tables.items():
        keyed = df.select("_load_id", *SCOPE, F.xxhash64(*copy_key).alias("_key"), *_row_fingerprint(df))
        copies = keyed.groupBy("_load_id", *SCOPE, "_key", "_h1", "_h2").agg(
            F.count(F.lit(1)).alias("_c"))
        batches = copies.groupBy("_load_id", *SCOPE).agg(
            F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        part = (batches.filter(F.col("n_rows") > F.col("n_distinct"))
                .select(F.lit(table).alias("table"), "_load_id", *SCOPE, "n_rows", "n_distinct"))
        out = part if out is None else out.unionByName(part)
    return out


def load_inventory(feed_loads: DataFrame, fixture_loads: DataFrame) -> DataFrame:
    """Per league edition: loads, their time range, fixture loads and late landings.

    A load is late when a load with a smaller id was fetched after it.  The
    greatest earlier fetch time is computed spread over many tasks
    (``max_before_spread``), since the most-polled league has by far the
    longest load list.
    """
    flagged = max_before_spread(
        feed_loads.select(*SCOPE, "_load_id", "loaded_at"), list(SCOPE), "_load_id",
        "loaded_at", "_earlier",
    ).withColumn("_late", F.col("_earlier") > F.col("loaded_at"))
    loads = flagged.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("n_late"),
    )
    fixtures = fixture_loads.select(*SCOPE, "_load_id").distinct().groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("n_fixture_loads"))
    return (
        loads.join(fixtures, list(SCOPE), "left")
        .select(*SCOPE, "n_loads", F.coalesce("n_fixture_loads", F.lit(0)).cast("bigint")
                .alias("n_fixture_loads"), "first_loaded_at", "last_loaded_at", "n_late")
    )


def data_quality_dashboard(staging_counts: DataFrame, mart_counts_: DataFrame,
                           orphans: DataFrame, replays: DataFrame,
                           inventory: DataFrame) -> DataFrame:
    """One health row per league edition combining every quality signal.

    Columns: league_id, edition, n_loads, n_late_loads, staging_failures,
    mart_failures, orphan_rows, replayed_batches, healthy (no failures,
    orphans or replays).
    """
    def total(df: DataFrame, value: str, alias: str) -> DataFrame:
        return df.groupBy(*SCOPE).agg(F.sum(value).cast("bigint").alias(alias))

    health = (
        inventory.select(*SCOPE, "n_loads", F.col("n_late").alias("n_late_loads"))
        .join(total(staging_counts, "failures", "staging_failures"), list(SCOPE), "left")
        .join(total(mart_counts_, "failures", "mart_failures"), list(SCOPE), "left")
        .join(total(orphans, "n_rows", "orphan_rows"), list(SCOPE), "left")
        .join(replays.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("replayed_batches")),
              list(SCOPE), "left")
    )
    zero = F.lit(0).cast("bigint")
    filled = health.select(
        *SCOPE, "n_loads", "n_late_loads",
        *[F.coalesce(c, zero).alias(c) for c in
          ("staging_failures", "mart_failures", "orphan_rows", "replayed_batches")],
    )
    return filled.withColumn(
        "healthy",
        (F.col("staging_failures") + F.col("mart_failures") + F.col("orphan_rows")
         + F.col("replayed_batches")) == 0,
    )

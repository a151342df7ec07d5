"""Laws the league marts must satisfy on the test tables, whatever the data."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.functions import title_case
from touchline.plans import league_jobs


def test_head_to_head_outcomes_add_up(spark, sf_small):
    bad = league_jobs.head_to_head(spark, sf_small).filter(
        (F.col("a_wins") + F.col("draws") + F.col("b_wins") != F.col("played"))
        | (F.col("team_a_id") >= F.col("team_b_id")))
    assert bad.count() == 0


def test_points_never_fall_across_gameweeks(spark, sf_small):
    table = league_jobs.standings_by_gameweek(spark, sf_small)
    w = Window.partitionBy("league_id", "edition", "team_id").orderBy("gameweek")
    falls = table.withColumn("prev", F.lag("points").over(w)).filter(F.col("points") < F.col("prev"))
    assert falls.count() == 0
    positions = table.groupBy("league_id", "edition", "gameweek").agg(
        F.count(F.lit(1)).alias("n"), F.max("position").alias("top"))
    assert positions.filter(F.col("n") != F.col("top")).count() == 0


def test_form_guide_points_match_form(spark, sf_small):
    rows = league_jobs.form_guide(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert 1 <= len(r["form"]) <= 5
        assert r["points_last5"] == 3 * r["form"].count("W") + r["form"].count("D")


def test_goal_difference_is_home_plus_away(spark, sf_small):
    both = league_jobs.home_away_table(spark, sf_small).join(
        league_jobs.goal_difference(spark, sf_small), ["league_id", "edition", "team_id"])
    bad = both.filter((F.col("home_scored") + F.col("away_scored") != F.col("goals_scored"))
                      | (F.col("home_conceded") + F.col("away_conceded") != F.col("goals_conceded")))
    assert bad.count() == 0


def test_title_case_is_stable_and_case_blind(spark, sf_small):
    titles = league_jobs.club_name_title_case(spark, sf_small)
    assert titles.filter(title_case("title") != F.col("title")).count() == 0
    by_lower = titles.groupBy(F.lower("name").alias("k")).agg(F.count_distinct("title").alias("n"))
    assert by_lower.filter(F.col("n") > 1).count() == 0


def test_price_changes_add_up(spark, sf_small):
    changes = league_jobs.player_price_changes(spark, sf_small)
    assert changes.filter(F.col("old_cost").eqNullSafe(F.col("new_cost"))).count() == 0
    history = league_jobs.player_change_history(spark, sf_small)
    w = Window.partitionBy("league_id", "edition", "id").orderBy("version")
    gaps = history.withColumn("prev", F.lag("version").over(w)).filter(
        F.col("prev").isNotNull() & (F.col("version") != F.col("prev") + 1))
    assert gaps.count() == 0

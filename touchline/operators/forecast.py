"""Forecasting players' gameweek points before the deadline.

A ridge regression learns from all earlier editions how points follow from
what the feed said before a gameweek's deadline: form, minutes, price, fitness
and how many managers pick or buy the player.  The newest edition is then
forecast and set against the points that came.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import SCOPE

SNAPSHOT = ("form", "points_per_game", "total_points", "event_points", "minutes", "starts", "now_cost",
            "selected_by_percent", "ict_index", "transfers_in_event", "transfers_out_event")
INPUTS = (*SNAPSHOT, "fit", "seen", "minutes_per_gameweek", "form_if_fit", "gameweek")


def loads_before_deadlines(feed_loads: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Per gameweek, the newest load fetched before its deadline; NULL if there was none.

    Deadlines and loads of a league edition are put in one order of time, so
    each deadline takes the load before it; the window holds a row per load.
    """
    deadlines = gameweeks.select(*SCOPE, F.col("id").alias("gameweek"), F.col("deadline_time").alias("at"),
                                 F.lit(None).cast("long").alias("_load_id"))
    fetched = feed_loads.select(*SCOPE, F.lit(None).cast("long").alias("gameweek"), F.col("loaded_at").alias("at"),
                                "_load_id").where("at IS NOT NULL")
    # A load fetched at the deadline itself comes too late.
    in_time = Window.partitionBy(*SCOPE).orderBy("at", F.col("gameweek").isNull(), "_load_id", "gameweek")
    return (deadlines.unionByName(fetched)
            .withColumn("known_load", F.last("_load_id", ignorenulls=True).over(in_time))
            .where(F.col("gameweek").isNotNull()).select(*SCOPE, "gameweek", F.col("known_load").alias("_load_id")))


def _number(column: str):
    """A column as a finite number; 0 for NULL and for text that is none."""
    value = F.col(column).try_cast("double")
    return F.when(F.abs(value) < 1e12, value).otherwise(0.0)


def forecast_inputs(points: DataFrame, player_loads: DataFrame, feed_loads: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """``points`` with the model's inputs, all known before the deadline; 0 for players no earlier load shows."""
    known = loads_before_deadlines(feed_loads, gameweeks)
    wanted = known.select(*SCOPE, "_load_id").where("_load_id IS NOT NULL").distinct()
    values = F.struct("_list_idx", "chance_of_playing_next_round", "status", *SNAPSHOT)
    snapshots = (player_loads.join(wanted, [*SCOPE, "_load_id"])
                 .groupBy(*SCOPE, "_load_id", "id").agg(F.max(values).alias("s")).select(*SCOPE, "_load_id", "id", "s.*"))
    fit = F.coalesce(F.col("chance_of_playing_next_round") / 100, F.when(F.col("status") == "a", 1.0), F.lit(0.0))
    return (points.select(*SCOPE, "id", "gameweek", "points").join(known, [*SCOPE, "gameweek"], "left")
            .join(snapshots, [*SCOPE, "_load_id", "id"], "left")
            .withColumns({"seen": F.col("_list_idx").isNotNull().cast("double"), "fit": fit,
                          **{c: _number(c) for c in SNAPSHOT}})
            .withColumns({"minutes_per_gameweek": F.col("minutes") / F.greatest(F.col("gameweek") - 1, F.lit(1)),
                          "form_if_fit": F.col("form") * F.col("fit")})
            .select(*SCOPE, "id", "gameweek", "points", *[c for c in INPUTS if c != "gameweek"]))


def points_forecast(points: DataFrame, player_loads: DataFrame, feed_loads: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Points and their forecast for every player and gameweek of the newest edition in ``points``.

    Rows without points are left out.  Without an earlier edition to learn
    from, every forecast is 0.
    """
    points = points.where(F.col("points").isNotNull())
    newest = points.agg(F.max("edition")).first()[0]
    inputs = forecast_inputs(points, player_loads, feed_loads, gameweeks)
    earlier, now = inputs.where(F.col("edition") < F.lit(newest)), inputs.where(F.col("edition") == F.lit(newest))
    columns = [*SCOPE, "id", "gameweek", "points"]
    if newest is None or points.where(F.col("edition") < newest).isEmpty():
        return now.select(*columns, F.lit(0.0).alias("predicted"))
    assembler = VectorAssembler(inputCols=list(INPUTS), outputCol="inputs")
    model = LinearRegression(featuresCol="inputs", labelCol="points", predictionCol="predicted", regParam=0.01,
                             elasticNetParam=0.0, solver="normal").fit(assembler.transform(earlier))
    return model.transform(assembler.transform(now)).select(*columns, "predicted")

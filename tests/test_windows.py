"""The spread window helpers give exactly what a single-task window gives."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.functions import max_before_spread, number_rows, number_rows_spread


def _skewed(spark):
    # One key holds two thirds of the rows.
    return spark.range(0, 20000).select(
        (F.col("id") % 3 == 0).cast("int").alias("g"), "id",
        (F.rand(11) * 1000).cast("int").alias("v"))


def test_number_rows_spread_matches_window(spark):
    df = _skewed(spark)
    order = [F.col("v").desc(), F.col("id")]
    got = number_rows_spread(df, ["g"], order, "r", partitions=7)
    want = number_rows(df, ["g"], order, "r")
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_columns_outside_the_sort_keys_change_nothing(spark):
    df = spark.range(0, 240_000).select(
        F.when(F.col("id") % 5 != 0, F.col("id") % 3 % 2).alias("g"), "id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    numbered = number_rows_spread(df, ["g"], [F.col("id").desc()], "r", partitions=9)
    want = Window.partitionBy("g").orderBy(F.col("id").desc())
    wrong = numbered.withColumn("w", F.row_number().over(want)).where("r != w OR text != sha2(cast(id AS string), 256)")
    assert numbered.count() == 240_000 and wrong.count() == 0
    before = max_before_spread(df, ["g"], "id", "text", "m", partitions=9)
    earlier = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    assert before.count() == 240_000
    assert before.withColumn("w", F.max("text").over(earlier)).where("NOT m <=> w").count() == 0


def test_max_before_spread_matches_window(spark):
    df = _skewed(spark)
    got = max_before_spread(df, ["g"], "id", "v", "m", partitions=7)
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))

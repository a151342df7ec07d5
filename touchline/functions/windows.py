"""Window helpers: first row per key, rows tied for first, scoped top-n.

``row_number``/``rank`` filtered by a small constant are planned by Spark as
a ``WindowGroupLimit``: each map task keeps only the leading rows of every
key before the shuffle, so a hot key (one league holding a large share of
the rows) does not ship all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import shared_folder


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def of_newest_loads(df: DataFrame, keys: Sequence[str], part_by: Sequence[str], load: str = "_load_id") -> DataFrame:
    """The rows of all loads that are the newest for at least one of ``keys``.

    Every key's newest row is among them.  The loads, told apart by
    ``part_by`` (some of ``keys``) and ``load``, are found from these narrow
    columns alone, so whole rows of the other loads are never sorted or moved.
    """
    spark = df.sparkSession
    newest = df.groupBy(*keys).agg(F.max(load).alias(load)).select(*part_by, load).distinct()
    # Written first, so that the join knows how small it is.
    path = shared_folder(spark, "newest-loads")
    newest.write.parquet(path)
    newest = spark.read.schema(newest.schema).parquet(path)
    same = reduce(and_, [F.col(f"r.{c}").eqNullSafe(F.col(f"n.{c}")) for c in newest.columns])
    return df.alias("r").join(newest.alias("n"), same, "left_semi")


def keep_top_ties(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """All rows tied for first place within ``keys`` by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per ``keys`` by ``order``, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                col: str) -> DataFrame:
    """Number the rows of each key from 1 by ``order`` (small groups only)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(col, F.row_number().over(w))


def _ranged(df: DataFrame, sort: Sequence[Column], partitions: int | None) -> DataFrame:
    """``df`` cut into sorted ranges, with the range's number in ``_part`` and the place in it in ``_seq``.

    The result is a written table: what reads it later sees the same ranges,
    whichever columns it needs.  Range partitioning itself samples its input
    anew for every plan, so two plans can cut at different points.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    path = shared_folder(spark, "ranges")
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def _null_safe(left: str, right: str, keys: Sequence[str]) -> Column:
    same = F.col(f"{left}._part") == F.col(f"{right}._part")
    for k in keys:
        same &= F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return same


def number_rows_spread(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                       col: str, partitions: int | None = None, number_type: str = "int") -> DataFrame:
    """Number the rows of each key from 1 by ``order``, however large a key is.

    A plain window sends every row of a key to one task.  Here the rows are
    written in ranges of (keys, order), so one key may span many tasks; each
    row has its position inside its range, and a small table of counts
    (ranges x keys rows) supplies how many rows of the same key sit in
    earlier ranges.  ``order`` should be a total order; rows tied on it are
    numbered in an arbitrary order.  Keys of over two billion rows need ``number_type`` 'long'.
    """
    ranged = _ranged(df, [*[F.col(k) for k in keys], *_cols(order)], partitions)
    counts = ranged.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = F.col("o._before") + F.col("r._seq") - F.col("o._first") + 1
    return ranged.alias("r").join(offsets.alias("o"), _null_safe("r", "o", keys)).select(
        *[F.col(f"r.{c}") for c in df.columns], number.cast(number_type).alias(col))


def max_before_spread(df: DataFrame, keys: Sequence[str], order: str, value: str, col: str,
                      partitions: int | None = None) -> DataFrame:
    """The greatest ``value`` among earlier rows (by ``order``) of the same key.

    NULL for a key's first row.  Like ``number_rows_spread``, rows are
    written in ranges of (keys, order) so one key may span many tasks; each
    block of a key inside one range takes its running maximum locally, and a
    small table of per-block maxima supplies the maximum of the key's rows in
    earlier ranges.  ``order`` must be unique within a key.
    """
    ranged = _ranged(df, [*[F.col(k) for k in keys], F.col(order)], partitions)
    block = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(block))
    blocks = ranged.groupBy("_part", *keys).agg(F.max(value).alias("_block"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_part", *keys, F.max("_block").over(earlier).alias("_before"))
    return local.alias("r").join(offsets.alias("o"), _null_safe("r", "o", keys)).select(
        *[F.col(f"r.{c}") for c in df.columns], F.greatest(F.col("r._local"), F.col("o._before")).alias(col))

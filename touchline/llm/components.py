"""Connected components of a graph held as an edge table.

Alternates two steps until nothing changes: every node passes its smallest
neighbour to its larger neighbours, then every node links its smaller
neighbours to the smallest of them.  The edge table never grows, and ends as
one star per component around its smallest node.  Each round is a saved
table, so no step holds a component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import remove, save_at


def _pass_minimum_up(edges: DataFrame) -> DataFrame:
    both = edges.select("high", "low").union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _link_to_minimum(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        edges.join(least, "high")
        .select(F.inline(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")),
            F.struct(F.greatest("low", "least").alias("high"), F.least("low", "least").alias("low")),
        )))
        .where("high > low")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` but the smallest of each component.

    ``edges`` holds two long columns, one row per link in either direction;
    self-links are ignored.  ``component`` is the smallest node reachable.
    Nodes missing from the result are their own component.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    table, path = save_at(pairs, "links")
    mark = None
    while True:
        now = tuple(table.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 2**31)).first())
        if now == mark or not now[0]:
            return table.select(F.col("high").alias("node"), F.col("low").alias("component"))
        mark = now
        smaller, next_path = save_at(_link_to_minimum(_pass_minimum_up(table)), "links")
        remove(spark, path)
        table, path = smaller, next_path

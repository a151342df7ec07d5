"""Mixing sources to target weights.

Every source should give a set share of all words.  Documents are dealt to
shards by a seeded hash; within a shard the words of each source, in a seeded
document order, form blocks of equal length.  Each shard hands out its blocks
to its sources by Sainte-Lague apportionment: the next block always goes to
the highest quotient target / (2 * blocks so far + 1).  A source then gives
its first blocks in the seeded order, starting over when it owes more blocks
than it has.  So nearly all documents are taken whole, some several times,
and only one document per shard and source is cut.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import id_key, id_value, save, word_count

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 16
SHARD_DOCS = 500
SEED = 17


def apportion(targets: list[float], limits: list[int], seats: int) -> list[int]:
    """Sainte-Lague: ``seats`` given one by one to the highest quotient, within each party's limit."""
    n, total = len(targets), sum(targets)
    # Rounding at this divisor never gives a party more than it ends up with.
    free = seats - n / 2
    given = [min(limit, math.floor(t * free / total + 0.5)) if free > 0 and total else 0
             for t, limit in zip(targets, limits)]
    queue = [(-t / (2 * g + 1), i) for i, (t, g) in enumerate(zip(targets, given)) if t and g < limits[i]]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < limits[i]:
            heapq.heappush(queue, (-targets[i] / (2 * given[i] + 1), i))
    return given


def _source_targets(cells: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Per source: its words and the words the mix should take, capped at ``max_repeats`` times its size.

    The window numbers the sources in order; it holds one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    sources = save(
        cells.groupBy("source").agg(F.sum("words").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.row_number().over(ordered) - 1) % len(weights) + 1)),
        "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        # Raise the words per unit of weight until it no longer takes new sources over their cap.
        cap = F.col("source_size") * max_repeats
        is_capped = cap <= F.col("weight") * F.lit(level)
        n, capped_words, free_weight = sources.agg(
            F.count_if(is_capped), F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))).first()
        if n == capped or not free_weight:
            break
        capped, level = n, (total - (capped_words or 0)) / free_weight
    return sources.select("source", "source_size",
                          F.least(F.col("weight") * F.lit(level), cap).cast("double").alias("target"))


def _quotas(max_repeats: int, block_words: int):
    def run(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("words", "descending"), ("source", "ascending")])
        targets = cells["cell_target"].to_pylist()
        limits = [math.ceil(max_repeats * w / block_words) for w in cells["words"].to_pylist()]
        blocks = apportion(targets, limits, round(sum(targets) / block_words))
        return cells.drop_columns(["cell_target"]).append_column(
            "quota", pa.array([b * block_words for b in blocks], pa.int64()))
    return run


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
        shard_docs: int = SHARD_DOCS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: ``doc, version, size, source_size, target, taken``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and
    share as many words as ``docs`` holds; a source's ``target`` stops at
    ``max_repeats`` times its size and the others share the rest.  ``taken``
    counts the words that the mix takes of a document, repeats included: the
    whole text some times over, then a run from its start.  Texts without
    words give nothing.  The same rows always give the same mix.

    ``doc`` is the id key and ``version`` the hash of the text.
    """
    sizes = save(docs.select(id_key(id_col).alias("doc"), F.xxhash64(text_col).alias("version"),
                             F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
                 "document-sizes")
    shards = max(1, sizes.count() // shard_docs)
    placed = (sizes.withColumn("place", F.xxhash64("doc", "version", F.lit(seed)))
              .withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards))))
    cells = save(placed.groupBy("shard", "source").agg(F.sum("size").alias("words")), "source-cells")
    targets = _source_targets(cells, weights, max_repeats)
    share = F.when(F.col("source_size") > 0, F.col("target") * F.col("words") / F.col("source_size")).otherwise(0.0)
    named = targets.withColumnRenamed("source", "named_source")
    source_type = docs.schema[source_col].dataType.simpleString()
    quotas = (cells.join(named, F.col("source").eqNullSafe(F.col("named_source")))
              .select("shard", "source", "words", "source_size", "target", share.alias("cell_target"))
              .groupBy("shard").applyInArrow(
                  _quotas(max_repeats, block_words),
                  f"shard long, source {source_type}, words long, source_size long, target double, quota long")
              .withColumnsRenamed({"shard": "cell_shard", "source": "cell_source"}))
    order = Window.partitionBy("shard", "source").orderBy("place", "doc", "version").rowsBetween(
        Window.unboundedPreceding, -1)
    quota = F.least("quota", F.col("words") * max_repeats)
    laps = F.when(F.col("words") > 0, F.floor(quota / F.col("words"))).otherwise(0)
    rest = quota - laps * F.col("words") - F.col("start")
    return (placed.withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0)))
            .join(quotas, (F.col("shard") == F.col("cell_shard")) & F.col("source").eqNullSafe(F.col("cell_source")))
            .select("doc", "version", "size", "source_size", "target",
                    (laps * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken")))


def mix_report(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken (see ``mix``)."""
    return mix(docs, id_col, **options).select(
        id_value("doc").alias(id_col), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    **options) -> DataFrame:
    """The mix as rows of ``docs``: each taken document once per repeat, the last one cut if taken in part.

    Rows equal in id and text share the words taken of them evenly.
    """
    taken = (mix(docs, id_col, source_col, text_col, **options)
             .groupBy("doc", "version", "size").agg(F.floor(F.avg("taken")).alias("taken"))
             .where("taken > 0"))
    rows = docs.select(id_key(id_col).alias("doc"), F.xxhash64(text_col).alias("version"),
                       F.struct(*docs.columns).alias("row"))
    # Each part is a word with the white space before it.
    parts = F.split(F.col("row")[text_col], r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(parts, 1, F.col("words")), "")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("row")[text_col])
    repeats = F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int"))
    return (rows.join(taken.hint("shuffle_hash"), ["doc", "version"])
            .withColumn("repeat", F.explode(repeats))
            .withColumn("words", F.least("size", F.col("taken") - F.col("repeat") * F.col("size")).cast("int"))
            .select(F.col("row").withField(text_col, text).alias("row")).select("row.*"))

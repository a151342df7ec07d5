"""Nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and put in the order of a Hilbert
curve, several times with other projections and shifts.  Each order is
range-partitioned; queries meet the vectors around them on each curve, and
the best of all curves are ranked by their inner product.

In many dimensions a curve's neighbourhood misses some neighbours.  The
curves' result therefore serves as a bar: queries then pass all vectors in
blocks of bounded size, which return only what reaches a query's bar, so the
final ranking is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import NO_ID, id_value, save
from touchline.llm.vectors import matrix, usable, vector_rows

NEIGHBOURS = 20
CURVES = 4
DIMENSIONS = 6
BITS = 8
# Vectors met at once on a curve; each run also meets the run before it.
RUN_ROWS = 1024
# Every vector is sent once per block of queries, and every query once per block of vectors.
QUERY_BLOCK = 32768
ROW_BLOCK = 32768
_SEED = 31
# Similarities held at once.
_BLOCK_CELLS = 2_000_000

_FOUND = "query long, vec long, score double"


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid cells (rows of coordinates below ``2 ** bits``).

    Works from the highest bit down: swaps and flips of the lower bits turn
    each sub-cube to the orientation in which the curve crosses it, and a Gray
    code orders the sub-cubes.
    """
    x = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[-1] >> level & 1, turn ^ ((1 << level) - 1), turn)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            key = key << 1 | ((column ^ turn) >> level & 1)
    return key


def _curve_keys(curves: int):
    def run(batches):
        for batch in batches:
            points = matrix(batch["vector"])
            if not len(points):
                continue
            # Curves depend on direction only; the ranking uses the vectors as they are.
            points = points / np.abs(points).max(axis=1, keepdims=True)
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            rng = np.random.default_rng(_SEED)
            for curve in range(curves):
                projected = points @ rng.standard_normal((points.shape[1], DIMENSIONS))
                shifted = (projected + 3) / 7 + rng.random(DIMENSIONS) / 7
                cells = np.clip(shifted * 2**BITS, 0, 2**BITS - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(points), curve, np.int32)), pa.array(hilbert_key(cells, BITS)),
                     *batch.columns], names=["curve", "key", *batch.schema.names])
    return run


def _best(queries: np.ndarray, query_points: np.ndarray, bars: np.ndarray, ids: np.ndarray, points: np.ndarray,
          k: int) -> list[np.ndarray]:
    """The ``k`` best rows of each query that reach its bar: queries, ids and scores."""
    out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    step = max(1, _BLOCK_CELLS // max(1, len(ids)))
    for start in range(0, len(queries), step):
        own = queries[start:start + step]
        scores = query_points[start:start + step] @ points.T
        row, column = np.nonzero((scores >= bars[start:start + step, None]) & (ids[None, :] != own[:, None]))
        score = scores[row, column]
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < k
        for part, values in zip(out, (own[row[best]], ids[column[best]], score[best])):
            part.append(values)
    return [np.concatenate(part) for part in out]


def _meet_on_curve(k: int):
    def run(batches):
        before = None
        for batch in batches:
            for start in range(0, batch.num_rows, RUN_ROWS):
                part = batch.slice(start, RUN_ROWS)
                now = (part["vec"].to_numpy(), matrix(part["vector"]), part["is_query"].to_numpy(zero_copy_only=False))
                meetings = [(now, now)] + ([(now, before), (before, now)] if before else [])
                for (ids, points, is_query), (others, other_points, _) in meetings:
                    n = int(is_query.sum())
                    if n:
                        found = _best(ids[is_query], points[is_query], np.full(n, -np.inf), others, other_points, k)
                        yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], names=["query", "vec", "score"])
                before = now
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = NEIGHBOURS, curves: int = CURVES, exact: bool = True) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query.

    ``is_query`` is a condition on the column ``vec``, the id as a long.  The
    query itself is never among its neighbours; ties go to the smaller id.
    Without ``exact`` the result is what the curves find alone.  NULL and zero
    vectors and those with NULL or non-finite components take no part.  Rows
    that repeat an id count once.  All vectors have one length.
    """
    rows = save(vector_rows(vectors, id_col, vector_col).where(usable(F.col("vector")))
                .select("vec", "vector", F.coalesce(is_query & (F.col("vec") != NO_ID), F.lit(False)).alias("is_query")),
                "vectors")
    on_curves = save(rows.mapInArrow(
        _curve_keys(curves), "curve int, key long, vec long, vector array<float>, is_query boolean"), "curves")
    order = ["curve", "key", "vec"]
    found = save(on_curves.repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInArrow(_meet_on_curve(k), _FOUND), "curve-neighbours")
    best = _ranked(found.groupBy("query", "vec").agg(F.max("score").alias("score")), k)
    if exact:
        best = _ranked(_all_that_reach(rows, best, k), k)
    return best.select(F.col("query").alias("query_id"), "rank", id_value("vec").alias(id_col), "score")


def _all_that_reach(rows: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """All vectors at least as near to a query as the last of its ``k`` best so far."""
    # A hair below the score, since sums in another order can round differently.
    bars = best.where(F.col("rank") == k).select(
        F.col("query").alias("vec"), (F.col("score") - F.abs("score") * 1e-12 - 1e-300).alias("bar"))
    queries = rows.where("is_query").join(bars, "vec", "left").select(
        "vec", "vector", F.coalesce("bar", F.lit(float("-inf"))).alias("bar"))
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_blocks, query_blocks = counts[0] // ROW_BLOCK + 1, counts[1] // QUERY_BLOCK + 1

    def block(n: int, seed: int):
        return F.pmod(F.xxhash64("vec", F.lit(seed)), F.lit(n))

    left = (queries.withColumn("query_block", block(query_blocks, 1))
            .withColumn("row_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long")))))
    right = (rows.select(F.col("vec").alias("there"), F.col("vector").alias("there_vector"),
                         block(row_blocks, 2).alias("row_block"))
             .withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))))

    def meet(asking: pa.Table, there: pa.Table) -> pa.Table:
        if not len(asking) or not len(there):
            return pa.table({"query": pa.array([], pa.int64()), "vec": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        found = _best(asking["vec"].to_numpy(), matrix(asking["vector"]), asking["bar"].to_numpy(),
                      there["there"].to_numpy(), matrix(there["there_vector"]), k)
        return pa.table(dict(zip(("query", "vec", "score"), found)))

    return (left.groupBy("query_block", "row_block").cogroup(right.groupBy("query_block", "row_block"))
            .applyInArrow(meet, _FOUND))

"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits space again and again at the median of a random projection.
Vectors close to a split go to both sides.  That band is at least as wide as
the usual projected distance of two vectors that just link, so near neighbours
seldom part, and several trees make it unlikely that a close pair shares no
leaf.  Vectors are compared exactly within leaves; verified links are joined
into components.

A leaf passes on link counts and one link per vector towards its group, never
its pairs.  A pair that shares several leaves is counted in the first one.
Where the band would hold much of a part, the part isn't split, so a large group
of near copies makes a large leaf.  Such a leaf is cut into blocks, and every
two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import id_value, save
from touchline.llm.components import connected_components
from touchline.llm.vectors import matrix, usable, vector_rows

MIN_COSINE = 0.93
TREES = 8
LEAF_ROWS = 1000
# Part of the vectors on either side of a split that goes to both sides.
SPILL = 0.1
# No split where more than this part would go to both sides: its halves would take as long to compare as the whole.
FULLEST_BAND = 0.4
# The splits are fitted on at most this many vectors, chosen by hashed id; all vectors pass through them.
SAMPLE_ROWS = 20_000
# A part of space is halved at its own sampled vectors down to this many.
FEWEST_SAMPLED = 32
# A task compares at most two blocks of about this many vectors.
BLOCK_ROWS = 8192
_SEED = 29
# Similarities held at once while a leaf is compared.
_BLOCK_CELLS = 1_000_000


class Tree:
    """Random projections with the band that belongs to both sides; leaves are numbered from ``first_leaf``.

    The band holds ``spill`` of the vectors on either side of a split, and
    reaches at least ``reach`` to either side.  Directions in which it would
    hold more than ``FULLEST_BAND`` of a part don't split that part.

    Parts with few sampled vectors go on splitting by one direction per level,
    which all parts share, at the mean of their sampled vectors.  So the depth,
    and with it the size of leaves, doesn't depend on the size of the sample.
    """

    def __init__(self, sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator, first_leaf: int,
                 reach: float = 0.0):
        self.nodes: list = []
        self.next_leaf = first_leaf
        self._shared = rng.standard_normal((sample.shape[1], depth))
        self._band = NormalDist().inv_cdf(0.5 + spill)
        self._reach = reach
        self._grow(sample, depth, spill, rng)

    def _grow(self, sample, depth, spill, rng) -> int:
        at = len(self.nodes)
        while depth > 0 and len(sample) >= FEWEST_SAMPLED:
            direction = rng.standard_normal(sample.shape[1])
            along = sample @ direction
            low, middle, high = np.quantile(along, [0.5 - spill, 0.5, 0.5 + spill])
            low, high = min(low, middle - self._reach), max(high, middle + self._reach)
            if np.mean((along >= low) & (along <= high)) <= FULLEST_BAND:
                break
            depth -= 1
        else:
            along = sample @ self._shared[:, :depth]
            middles, bands = along.mean(axis=0), np.maximum(self._band * along.std(axis=0), self._reach)
            # Everything lies below an infinite middle, so that level doesn't split.
            middles[np.mean(np.abs(along - middles) <= bands, axis=0) > FULLEST_BAND] = np.inf
            self.nodes.append((self.next_leaf, middles, bands))
            self.next_leaf += 1 << depth
            return at
        self.nodes.append(None)
        left = self._grow(sample[along <= high], depth - 1, spill, rng)
        right = self._grow(sample[along >= low], depth - 1, spill, rng)
        self.nodes[at] = (direction, low, high, left, right)
        return at

    def leaves(self, points: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Each leaf reached, with the row numbers of the points in it."""
        found, waiting = [], [(0, np.arange(len(points)))]
        while waiting:
            at, rows = waiting.pop()
            if not len(rows):
                continue
            if len(self.nodes[at]) == 3:
                found += self._split_by_level(points, rows, *self.nodes[at])
                continue
            direction, low, high, left, right = self.nodes[at]
            along = points[rows] @ direction
            waiting += [(left, rows[along <= high]), (right, rows[along >= low])]
        return found

    def _split_by_level(self, points, rows, first_leaf, middles, bands) -> list[tuple[int, np.ndarray]]:
        parts = [(first_leaf, rows)]
        for level, (middle, band) in enumerate(zip(middles, bands)):
            halves = []
            for leaf, rows in parts:
                along = points[rows] @ self._shared[:, level] - middle
                halves += [(leaf, rows[along <= band]), (leaf + (1 << len(middles) - 1 - level), rows[along >= -band])]
            parts = [half for half in halves if len(half[1])]
        return parts


def _unit(points: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def compare_leaf(leaf: int, ids: np.ndarray, points: np.ndarray, copies: np.ndarray, homes: list[list[int]],
                 blocks: np.ndarray | None, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that no earlier leaf counts, and the smallest id of its group in this leaf.

    ``homes`` lists all leaves of each vector, and ``copies`` how many vectors it stands for.
    Where ``blocks`` names each vector's block, only vectors of different blocks are compared.
    """
    n = len(ids)
    table = np.full((n, max(map(len, homes))), -1)
    for row, own in zip(table, homes):
        row[:len(own)] = own
    earlier = np.where((table >= 0) & (table < leaf), table, -1)
    links, group = np.zeros(n, np.int64), ids.copy()
    step = max(1, _BLOCK_CELLS // n)
    for start in range(0, n, step):
        close = points[start:start + step] @ points.T >= min_cosine
        close[np.arange(len(close)), np.arange(start, start + len(close))] = False
        if blocks is not None:
            close &= blocks[start:start + step, None] != blocks[None, :]
        for i in np.flatnonzero(close.any(axis=1)):
            others, own = np.flatnonzero(close[i]), earlier[start + i]
            own = own[own >= 0]
            counted = ~np.isin(earlier[others], own).any(axis=1) if len(own) else slice(None)
            links[start + i] += copies[others[counted]].sum()
            met = np.unique(np.append(group[others], group[start + i]))
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    return links, group


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str | None = "label", min_cosine: float = MIN_COSINE, trees: int = TREES,
                    leaf_rows: int = LEAF_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per id: ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not NULL (all vectors, where
    ``label_col`` is None) and their cosine is at least ``min_cosine``.
    ``n_links`` counts the vectors linked directly, ``component_id`` is the
    smallest id reachable, and ``kept`` marks the vectors that are their own
    component's smallest.  NULL and zero vectors and those with NULL or
    non-finite components link with nothing.  All vectors have one length.
    """
    rows = save(vector_rows(vectors, id_col, vector_col, label_col)
                .withColumn("usable", usable(F.col("vector")) & F.col("label").isNotNull())
                .withColumn("key_a", F.xxhash64("label", "vector")).withColumn("key_b", F.hash("vector", "label")),
                "vectors")
    # Equal vectors are compared once, by the smallest id, and link with each other.
    distinct = save(rows.where("usable").groupBy("key_a", "key_b").agg(
        F.min("vec").alias("first_vec"), F.count("*").alias("copies"),
        F.min_by(F.struct("label", "vector"), "vec").alias("row")).select("key_a", "key_b", "first_vec", "copies", "row.*"),
        "distinct-vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    # Half the distance of two unit vectors that just link; along a random direction, distances keep their size on average.
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) / 2
    half = min(0.5 + FULLEST_BAND / 2, max(0.5 + SPILL / 2, NormalDist().cdf(reach)))
    depth = max(0, math.ceil(math.log(max(1, largest / leaf_rows), 1 / half)))
    sample = distinct.orderBy(F.xxhash64("first_vec")).limit(SAMPLE_ROWS).select("vector").toArrow()
    rng, forest, leaf = np.random.default_rng(_SEED), [], 0
    if len(sample):
        points = _unit(matrix(sample["vector"]))
        for _ in range(trees):
            forest.append(Tree(points, depth, SPILL / 2, rng, leaf, reach))
            leaf = forest[-1].next_leaf

    def place(batches):
        for batch in batches:
            homes = [[] for _ in range(batch.num_rows)]
            if batch.num_rows:
                points = _unit(matrix(batch["vector"]))
                for tree in forest:
                    for number, rows_there in tree.leaves(points):
                        for row in rows_there.tolist():
                            homes[row].append(number)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(homes, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "homes"])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("first_vec")
        ids = table["first_vec"].to_numpy()
        leaf, _, low, high = (k.as_py() for k in key)
        links, group = compare_leaf(leaf, ids, _unit(matrix(table["vector"])), table["copies"].to_numpy(),
                                    table["homes"].to_pylist(), table["block"].to_numpy() if low != high else None,
                                    min_cosine)
        found = (links > 0) | (group != ids)
        return pa.table({"first_vec": ids[found], "links": links[found], "group_vec": group[found]})

    placed = save(
        distinct.select("first_vec", "copies", "label", "vector")
        .mapInArrow(place, "first_vec long, copies long, label string, vector array<float>, homes array<long>"),
        "placed-vectors")
    in_leaves = placed.select("*", F.explode("homes").alias("leaf"))
    large = save(in_leaves.groupBy("leaf", "label").count().where(F.col("count") > block_rows)
                 .select("leaf", "label", F.ceil(F.col("count") / block_rows).alias("blocks")), "large-leaves")
    last = F.coalesce("blocks", F.lit(1)) - 1
    meetings = (in_leaves.join(large, ["leaf", "label"], "left")
                .withColumn("block", F.pmod(F.xxhash64("first_vec"), last + 1))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
                .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    compared = save(
        meetings.select("leaf", "label", "low", "high", "block", "first_vec", "copies", "vector", "homes")
        .groupBy("leaf", "label", "low", "high")
        .applyInArrow(compare, "first_vec long, links long, group_vec long"), "leaf-links")
    links = compared.groupBy("first_vec").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select("first_vec", "group_vec"))
    named = (distinct.select("key_a", "key_b", "first_vec", "copies").join(links, "first_vec", "left")
             .join(components.withColumnRenamed("node", "first_vec"), "first_vec", "left")
             .select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_vec").alias("component"), F.lit(True).alias("usable")))
    component = F.coalesce("component", "vec")
    return rows.join(named, ["key_a", "key_b", "usable"], "left").select(
        id_value("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        id_value(component).alias("component_id"), (F.col("vec") == component).alias("kept"))

"""Embedding operators against brute force on made-up vectors."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import nearest_neighbours, vector_dedup
from touchline.llm.nearest_neighbours import hilbert_key, nearest

COLUMNS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((150, 24))
    points = [centres[i % 150] + rng.standard_normal(24) * rng.choice([0, 0.05, 0.3, 1.0]) for i in range(1500)]
    out = [(i * 7 % 1511, p.astype(np.float32).tolist(), i % 150 % 3 if i % 40 else None) for i, p in enumerate(points)]
    bad = [0.5] * 24
    return out + [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, bad[:23] + [None], 1), (2003, bad[:23] + [float("nan")], 1),
                  (2004, bad[:23] + [float("inf")], 1), (2005, bad, 1), (2006, bad, 1), (2006, bad, 1)]


def valid(vector):
    return vector is not None and None not in vector and np.isfinite(vector).all() and any(vector)


def test_links_and_components(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 AS links", "2 AS vec", "3 AS copies")
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(df, leaf_rows=150).collect()}
    table = {r[0]: r for r in rows}
    ids = sorted(i for i, r in table.items() if valid(r[1]) and r[2] is not None)
    unit = np.array([table[i][1] for i in ids], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([table[i][2] for i in ids])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :]) & ~np.eye(len(ids), dtype=bool)
    component = np.array(ids)
    for _ in range(50):
        component = np.array([min([component[i], *component[close[i]]]) for i in range(len(ids))])
    assert set(got) == set(table)
    links = np.array([got[i].n_links for i in ids])
    assert (links <= close.sum(axis=1)).all()
    assert links.sum() >= 0.98 * close.sum()
    assert np.mean([got[i].component_id == c for i, c in zip(ids, component)]) >= 0.99
    for i in set(table) - set(ids):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    # With one leaf for all, nothing is missed and nothing counted twice.
    whole = {r.vec_id: r for r in vector_dedup.near_duplicates(df).collect()}
    assert [whole[i].n_links for i in ids] == close.sum(axis=1).tolist()
    assert [whole[i].component_id for i in ids] == component.tolist()
    # Leaves cut into blocks give the same.
    blocks = {r.vec_id: r for r in vector_dedup.near_duplicates(df, block_rows=120).collect()}
    assert blocks == whole
    assert vector_dedup.near_duplicates(df.where("vec_id < 0")).count() == 0


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(8)
    points = rng.standard_normal((3000, 32))
    points[:1000] = points[0] + rng.standard_normal((1000, 32)) * 0.15
    df = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points.astype(np.float32))], COLUMNS)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert close[:1000].mean() > 900
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(df, leaf_rows=100).collect()}
    assert sum(r.n_links for r in got.values()) >= 0.995 * close.sum()
    assert {got[i].component_id for i in range(1000)} == {0}


def test_leaves_shrink_beyond_the_sample():
    rng = np.random.default_rng(5)
    points = rng.standard_normal((20000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = points + rng.standard_normal(points.shape) * 0.02
    shared = np.zeros(len(points), bool)
    for first_leaf in (0, 1 << 9, 1 << 10):
        tree = vector_dedup.Tree(points[:300], 9, 0.05, rng, first_leaf)
        homes = [set() for _ in points]
        leaves = tree.leaves(points)
        for leaf, rows in leaves:
            assert first_leaf <= leaf < tree.next_leaf
            for row in rows:
                homes[row].add(leaf)
        assert all(homes) and len({leaf for leaf, _ in leaves}) == len(leaves)
        assert max(len(rows) for _, rows in leaves) < len(points) / 30
        for leaf, rows in tree.leaves(near):
            shared[[row for row in rows if leaf in homes[row]]] = True
    assert shared.mean() > 0.9


def test_hilbert_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
        keys = hilbert_key(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        path = cells[np.argsort(keys)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_are_exact_and_curves_find_most(spark, rows, monkeypatch):
    df = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 AS key", "2 AS score", "3 AS query")
    table = {r[0]: np.array(r[1], dtype=np.float64) for r in rows if valid(r[1])}
    ids = np.array(sorted(table))
    points = np.array([table[i] for i in ids])
    monkeypatch.setattr(nearest_neighbours, "ROW_BLOCK", 400)
    monkeypatch.setattr(nearest_neighbours, "QUERY_BLOCK", 30)
    want = {}
    for q in ids[ids % 20 == 0]:
        scores = points @ table[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        want[q] = ([int(ids[i]) for i in order], [scores[i] for i in order])
    got = {q: ([], []) for q in want}
    for r in nearest(df, F.col("vec") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id][0].append(r.vec_id)
        got[r.query_id][1].append(r.score)
        assert r.rank == len(got[r.query_id][0])
    for q, (neighbours, scores) in want.items():
        assert np.allclose(got[q][1], scores, rtol=1e-12)
        assert set(got[q][0]) == set(neighbours)
    assert nearest(df.where("vec_id < 0"), F.col("vec") % 20 == 0).count() == 0
    few = nearest(df.where("vec_id < 5"), F.col("vec") == 0).collect()
    assert [r.rank for r in few] == [1, 2, 3, 4]

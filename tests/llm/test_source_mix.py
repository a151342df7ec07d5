"""Mixing sources: shares, limits and repeatability on made-up documents."""

import random
from collections import Counter

import pytest

from touchline.llm import source_mix


def one_by_one(targets, limits, seats):
    given = [0] * len(targets)
    for _ in range(seats):
        open_ = [i for i in range(len(targets)) if given[i] < limits[i] and targets[i]]
        if not open_:
            break
        given[max(open_, key=lambda i: (targets[i] / (2 * given[i] + 1), -i))] += 1
    return given


def test_apportionment_gives_each_block_to_the_highest_quotient():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(1, 12)
        targets = [rng.choice([0.0, rng.random() * 50, rng.random() * 3000]) for _ in range(n)]
        limits = [rng.choice([10**6, rng.randint(0, 60)]) for _ in range(n)]
        seats = rng.randint(0, 400)
        assert source_mix.apportion(targets, limits, seats) == one_by_one(targets, limits, seats)


def water_filled(sizes, max_repeats=3):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    total, target = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in target]
        level = (total - sum(target.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if weight[s] * level > max_repeats * sizes[s]]
        if not over:
            return target | {s: weight[s] * level for s in free}
        target |= {s: max_repeats * sizes[s] for s in over}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = ["a"] * 6 + ["b", "c", "Z", "é", "\U0001f600", None, "tiny"]
    rows = [(i, " ".join(["word"] * int(rng.paretovariate(1.1) * 20)), rng.choice(sources)) for i in range(3000)]
    rows = [r for r in rows if r[2] != "tiny" or r[0] % 50 == 0]
    rows += [(9000, None, "a"), (9001, "", None), (9002, " \n\t", "b"), (9003, None, "no words")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 AS words", "2 AS size", "3 AS shard")


def test_sources_reach_their_targets(spark, docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = source_mix.mix_report(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(source)
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    targets = water_filled(sizes)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
    for s, target in targets.items():
        assert abs(taken[s] - target) <= max(0.02 * target, 50)
    again = source_mix.mix_report(docs.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_mixed_texts_hold_the_words_taken(spark, docs):
    taken = {r.doc_id: r.taken for r in source_mix.mix_report(docs).collect()}
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert words == {d: n for d, n in taken.items() if n}


def test_cut_texts_keep_their_white_space(spark):
    df = spark.createDataFrame([(1, "  a\tb\n\nc d  ", "x"), (2, "e f g h", "y")], "doc_id long, text string, source string")
    texts = [r.text for r in source_mix.mixed_documents(df, block_words=1).collect()]
    assert all(t.startswith("  a") or t.startswith("e") for t in texts)
    assert source_mix.mix_report(df.where("doc_id = 0")).count() == 0
    assert source_mix.mixed_documents(df.where("doc_id = 0")).count() == 0

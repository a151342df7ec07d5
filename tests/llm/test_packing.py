"""Packing: every token placed once, no overlap, no conflict, tightest room first."""

import random
from collections import defaultdict

import corpus_pipeline
from touchline.llm import jobs, packing


def test_sequences_hold_every_token_once_without_conflicts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{i % 500}" for _ in range(rng.randint(0, 90))), rng.choice(["a", "a", "b", None]))
            for i in range(1500)]
    rows += [(5000 + i, "the same text again", "a") for i in range(120)] + [(7000, "long " * 1000, "b"), (7001, None, "b"),
                                                                           (None, "no id", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS shard", "2 AS piece")
    got = packing.pack(df, sequence_tokens=100, per_source=4, shard_docs=300).collect()
    text = {r[0]: r[1] or "" for r in rows}
    source = {r[0]: r[2] for r in rows}
    held, placed = defaultdict(list), defaultdict(list)
    for r in got:
        held[r.sequence_id].append(r)
        placed[r.doc_id].append((r.first_token, r.n_tokens))
    assert set(placed) == set(text)
    for doc, pieces in placed.items():
        at = 0
        for first, n in sorted(pieces):
            assert first == at
            at += n
        assert at == len(text[doc].split()) + 1
    for pieces in held.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.sequence_offset):
            assert r.sequence_offset == end
            end += r.n_tokens
        assert end <= 100
        texts = [text[r.doc_id] for r in pieces]
        assert len(set(texts)) == len(texts)
        assert max(sum(source[r.doc_id] == s for r in pieces) for s in ("a", "b", None)) <= 4


def test_best_fit_takes_the_tightest_compatible_sequence():
    def slow(rows, capacity, per_source):
        bins, out = [], []
        for doc, _, source, cluster, size in sorted(rows, key=lambda r: (-r[4], r[0], r[1])):
            fits = [b for b in bins if b[0] >= size and cluster not in b[1] and b[2].count(source) < per_source]
            if not fits:
                bins.append([capacity, set(), []])
                fits = bins[-1:]
            best = min(fits, key=lambda b: b[0])
            out.append(best[0] - size)
            best[0] -= size
            best[1].add(cluster)
            best[2].append(source)
        return sorted(out), len(bins)

    rng = random.Random(9)
    rows = [(i, 0, rng.choice("abc"), i, rng.randint(1, 60)) for i in range(400)]
    got = list(packing.pack_shard(rows, 97, 50))
    rooms, bins = slow(rows, 97, 50)
    assert sorted(97 - offset - n for _, offset, _, _, n in got) == rooms
    assert len({s for s, *_ in got}) == bins


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b", "s")] * 3, "doc_id long, text string, source string")
    got = packing.pack(df).collect()
    assert len(got) == 3 and len({r.sequence_id for r in got}) == 3
    assert packing.pack(df.where("doc_id = 0")).count() == 0


def test_near_copies_and_cut_repeats_are_kept_apart(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(i, text + " " * i, "s") for i in range(4)] + [(None, text + "\n", "s"), (0, "another text under a used id", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert len(got) == 6
    assert len({r.sequence_id for r in got if r.n_tokens == 51}) == 5
    repeats = spark.createDataFrame([(1, "a b c", "s"), (1, "a b", "s"), (2, "d", "s")], df.schema)
    got = corpus_pipeline.pack_sequences(spark, repeats, "").collect()
    assert len({r.sequence_id for r in got if r.doc_id == 1}) == 2
    assert len({r.sequence_id for r in got}) == 2

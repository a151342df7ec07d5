"""SimHash near-duplicates against brute force over small made-up documents."""

import random
import re

import pytest
import xxhash

from touchline.llm import simhash_dedup
from touchline.llm.components import connected_components


def slow_fingerprint(text, shingle=3):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    spans = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(500)]
    rows = []
    for base in range(40):
        text = rng.choices(words, k=rng.randint(150, 400))
        for _ in range(rng.randint(1, 6)):
            copy = list(text)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 3 % 1009, " ".join(copy)))
    return rows + [(5000, None), (5001, ""), (5002, " \t\n"), (5003, "one"), (5004, "ONE"), (5005, "one two three"),
                   (5006, "word " * 60000)]


def test_fingerprints_and_components_match_brute_force(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS bits")
    prints = {doc: slow_fingerprint(text) for doc, text in docs}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(df).collect()}
    found = components(prints, links)
    assert got == {doc: (f"{prints[doc]:016x}", found[doc]) for doc in prints}
    assert len(set(found.values())) < len(found)
    kept = simhash_dedup.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_every_close_pair_shares_a_cell(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for value in list(prints):
        for _ in range(30):
            near = value
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                near ^= 1 << bit
            prints.add(near)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    got = simhash_dedup.close_pairs(spark.createDataFrame(rows, "node long, bits long"), max_bits)
    want = {(a, b) for a, x in rows for b, y in rows if a < b and ((x ^ y) % 2**64).bit_count() <= max_bits}
    assert {(r.a, r.b) for r in got.collect()} == want


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (7, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = simhash_dedup.near_duplicates(df).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, 4), (4, 4), (4, 4), (7, 7)]
    empty = df.where("doc_id = 0")
    assert simhash_dedup.near_duplicates(empty).count() == 0
    assert simhash_dedup.drop_near_duplicates(empty).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(1, i) for i in range(200, 900)]
    df = spark.createDataFrame(chain + hub + [(7, 7), (950, 901), (901, 950)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 1 for i in range(200, 900)}, 950: 901}


def test_a_missing_id_never_names_a_group(spark):
    rows = [(None, "the same few words again"), (7, "the same few words again"), (9, "the same few words again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_duplicates(docs).collect()}
    assert found == {None: 7, 7: 7, 9: 7}
    assert [r["doc_id"] for r in simhash_dedup.drop_near_duplicates(docs).collect()] == [7]


def test_ids_that_are_missing_or_name_several_texts_link_nothing(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choices([f"word{i}" for i in range(400)], k=200)) for _ in range(5)]
    near = texts[0] + " word1"
    assert 0 < (slow_fingerprint(texts[0]) ^ slow_fingerprint(near)).bit_count() <= 2
    rows = [(10, texts[0]), (None, near), (None, texts[1]), (None, texts[2]), (None, texts[2]),
            (5, texts[3]), (5, texts[4]), (7, texts[4]), (3, texts[3])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS first_id", "2 AS doc", "3 AS version", "4 AS row", "5 AS copy", "6 AS `group`")
    found = sorted(((r.doc_id, r.component_id) for r in simhash_dedup.near_duplicates(df).collect()), key=str)
    assert found == sorted([(10, 10), (None, 10), (None, None), (None, None), (None, None), (5, 3), (5, 5), (7, 5), (3, 3)], key=str)
    kept = simhash_dedup.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(10, texts[0]), (None, texts[1]), (None, texts[2]), (3, texts[3]), (5, texts[4])], key=str)

"""Line dedup against a plain-Python pass over small made-up documents."""

import hashlib
import random

import pytest

from touchline.llm import line_dedup

SPACE = " \t\n\x0b\x0c\r"


def expected(docs):
    def key(line):
        stripped = line.strip(SPACE)
        return "".join(c.lower() if c.isascii() else c for c in stripped)

    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    lines = ["Shared licence line", "  shared LICENCE line\t", "short", "", "Été à la plage", "éééééééééé", "ééééé"]
    lines += [f"line number {i} of the pool" for i in range(40)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for i in range(300)]
    rows += [(900 + i, "one line that every document holds\n" + "x" * i) for i in range(200)]
    return rows + [(2000, None), (2001, ""), (2002, "\n\n"), (2003, "long line " * 20000 + "\nShared licence line")]


def test_report_matches_brute_force(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.line_report(df).collect()}
    assert got == expected(docs)


def test_filtered_texts_match_the_report(spark, docs):
    df = (spark.createDataFrame(docs, "doc_id long, text string")
          .selectExpr("*", "'a' AS keep", "1 AS version", "2 AS doc"))
    kept = line_dedup.drop_repeated_lines(df)
    assert kept.columns == df.columns
    digest = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in kept.collect()}
    assert digest == {doc: row[2] for doc, row in expected(docs).items()}
    assert kept.where("text IS NULL").count() == 1


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a line of text to drop"), (5, "a line of text to drop"), (5, "a line of text to drop"),
            (5, "other text\na line of text to drop"), (6, "nothing shared here")]
    got = line_dedup.line_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_lines, r.n_dropped) for r in got) == [
        (-1, 1, 1), (5, 1, 0), (5, 1, 0), (5, 2, 0), (6, 1, 0)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.line_report(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0

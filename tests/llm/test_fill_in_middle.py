"""Rearranged documents against plain slicing, and exact round trips."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from touchline.llm import fill_in_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sliced(doc, text):
    units = UNITS.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or three % 100 >= 50:
        return len(units), "plain", None, None, text or ""
    if four % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_plain_slicing_and_restore_exactly(spark, monkeypatch):
    rng = random.Random(3)
    parts = ["a", "wörter", "日本", " ", "\n", "\t\x0b", " ", "<", "P>", "S", "<M", "🎈", "\x1c", "code();"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(600)]
    rows += [(i, f"{mark} in the text") for i, mark in enumerate(["<P>", "<S>", "<M>"] * 5)]
    rows += [(None, None), (None, "no id"), (7, None), (7, "long é " * 300_000), (8, "x" * 2_000_000), (9, " " * 99)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS form", "2 AS doc", "3 AS output")
    got = fill_in_middle.restore(fill_in_middle.fill_in_middle(df)).collect()
    assert Counter(map(tuple, got)) == Counter((doc, *sliced(doc, text), text or "") for doc, text in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_report_and_empty_table(spark):
    df = spark.createDataFrame([(i, f"some words of text {i} é") for i in range(50)], "key long, body string")
    for r in fill_in_middle.rearrangement_report(df, "key", "body").collect():
        text = f"some words of text {r.key} é"
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(sliced(r.key, text)[4].encode()).hexdigest()
    assert fill_in_middle.rearrangement_report(df.where(F.lit(False)), "key", "body").count() == 0

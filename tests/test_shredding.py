"""Tables found in landed documents.  All payloads are made up for the test."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

import pytest

from touchline.plans import load_jobs
from touchline.sources import shredding
from touchline.sources.shredding import column_report, documents, read_table, shred


def landed(spark, *files):
    return spark.createDataFrame([(f"f{i}", feed, body if body is None or isinstance(body, str) else json.dumps(body))
                                  for i, feed, body in files], "path string, feed string, body string")


def columns(df, table):
    return {r.column: (r.type, r.n_rows, r.n_values) for r in df.where(f"table = '{table}'").collect()}


def test_types_widen_as_loads_arrive_and_old_loads_still_read(spark):
    target = tempfile.mkdtemp(prefix="shred-widen-")
    first = [{"price": 30000, "rate": 1, "open": True, "at": "2025-01-02T03:04:05+0100", "same": 7}]
    second = [{"price": "30k", "rate": 1.5, "open": None, "at": "2025-01-02T03:04", "later": "new"}]
    report = shred(spark, landed(spark, (1, "fixtures", first)), target)
    assert {c: t for c, (t, _, _) in columns(report, "fixtures").items()} == {
        "price": "bigint", "rate": "bigint", "open": "boolean", "at": "timestamp", "same": "bigint"}
    assert dict(read_table(spark, target, "fixtures").dtypes)["price"] == "bigint"

    both = landed(spark, (1, "fixtures", first), (2, "fixtures", second))
    report = shred(spark, both, target)
    assert columns(report, "fixtures") == {
        "price": ("string", 2, 2), "rate": ("double", 2, 2), "open": ("boolean", 2, 1), "at": ("timestamp", 2, 2),
        "same": ("bigint", 2, 1), "later": ("string", 2, 1)}
    rows = {r.price: r for r in read_table(spark, target, "fixtures").collect()}
    assert rows["30000"].rate == 1.0 and rows["30000"].open is True and rows["30000"].later is None
    assert rows["30000"].at == datetime.datetime(2025, 1, 2, 2, 4, 5) and rows["30k"].at == datetime.datetime(2025, 1, 2, 3, 4)

    # Known files count once, and a load without surprises adds a part to each table.
    again = shred(spark, both, target)
    assert sorted(again.collect()) == sorted(report.collect())
    more = shred(spark, landed(spark, (3, "fixtures", [{"price": 5}, 8])), target)
    assert columns(more, "fixtures")["price"] == ("string", 4, 3) and columns(more, "fixtures")["value"] == ("bigint", 4, 1)
    assert sorted(str(r.price) for r in read_table(spark, target, "fixtures").collect()) == ["30000", "30k", "5", "None"]
    assert len(os.listdir(f"{target}/tables/fixtures")) == 2


def test_every_array_becomes_a_linked_table(spark):
    target = tempfile.mkdtemp(prefix="shred-links-")
    doc = {"Info": {"Deep": {"x": 1}}, "rounds": [{"id": 4, "marks": [5, None, 6.5], "grid": [[1, 2], [3]]}, {"id": 5, "marks": []}],
           "Rounds": [{"ID": 6}], "odd `name`.#": "é", "_row_id": "mine", "": 0}
    body = json.dumps(doc) + "\n \r\n" + json.dumps({"info": 2, "rounds": "none"}) + "\n"
    report = shred(spark, landed(spark, (1, "bootstrap", body)), target)
    assert columns(report, "bootstrap") == {
        "info__deep__x": ("bigint", 2, 1), "info": ("bigint", 2, 1), "rounds": ("string", 2, 1), "odd `name`.#": ("string", 2, 1),
        "_row_id": ("string", 2, 1), "value": ("bigint", 2, 1)}
    assert columns(report, "bootstrap__rounds") == {"id": ("bigint", 3, 3)}
    assert columns(report, "bootstrap__rounds__marks") == {"value": ("double", 3, 2)}
    assert columns(report, "bootstrap__rounds__grid__value") == {"value": ("bigint", 3, 3)}
    root = read_table(spark, target, "bootstrap").where("_row_id_ = 'mine'").first()
    rounds = {r.id: r for r in read_table(spark, target, "bootstrap__rounds").collect()}
    marks = sorted(read_table(spark, target, "bootstrap__rounds__marks").collect(), key=lambda r: r._list_idx)
    assert [(r._parent_id, r._list_idx) for r in rounds.values()] == [(root._row_id, i) for i in range(3)]
    assert [(r.value, r._list_idx, r._parent_id) for r in marks] == [(v, i, rounds[4]._row_id) for i, v in enumerate([5.0, None, 6.5])]
    # Rows of a table without values of its own still link their items.
    grid = {r._row_id for r in read_table(spark, target, "bootstrap__rounds__grid").collect()}
    assert {r._parent_id for r in read_table(spark, target, "bootstrap__rounds__grid__value").collect()} == grid


def test_files_without_their_shape_are_set_apart(spark):
    target = tempfile.mkdtemp(prefix="shred-bad-")
    good = '[{"text": "\\ud83d half a pair", "big": 123456789012345678901, "day": "2025-01-02", "no": "2025-13-02T00:00:00Z"}]'
    bad = ['[{"a": 1}', '[1] 2', '[1, ]', '{"a": 1}', "", None, "[NaN]", "[1 2]"]
    files = [(0, "fixtures", good), (99, "other", "[1]"), (98, "bootstrap", '{"a": 1}\n[1]'), (97, "fixtures", " [ ] ")]
    report = shred(spark, landed(spark, *files, *[(i, "fixtures", b) for i, b in enumerate(bad, 1)]), target)
    assert columns(report, "fixtures") == {"text": ("string", 1, 1), "big": ("double", 1, 1), "day": ("string", 1, 1), "no": ("string", 1, 1)}
    assert report.count() == 4
    apart = {r.path for r in spark.read.parquet(f"{target}/quarantine").collect()}
    assert apart == {"f99", "f98", *[f"f{i}" for i in range(1, len(bad) + 1)]}
    empty = tempfile.mkdtemp(prefix="shred-none-")
    assert shred(spark, landed(spark, (1, "fixtures", "[]")).where("path = ''"), empty).count() == 0
    with pytest.raises(ValueError):
        read_table(spark, empty, "fixtures")


def test_a_step_that_died_is_run_again(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="shred-crash-")
    files = landed(spark, (1, "fixtures", [{"a": 1}, {"b": [2]}]))
    monkeypatch.setattr(shredding, "_table_path", lambda *_: 1 / 0)  # the failure is made up for the test
    with pytest.raises(ZeroDivisionError):
        shred(spark, files, target)
    monkeypatch.undo()
    assert columns(shred(spark, files, target), "fixtures") == {"a": ("bigint", 2, 1)}
    assert read_table(spark, target, "fixtures").count() == 2 and column_report(spark, target).count() == 2


def test_items_come_one_by_one():
    items = documents('[{"a": 1}, {"a": 2}, oops', shredding.ARRAY)
    assert next(items) == {"a": ("bigint", "1")} and next(items) == {"a": ("bigint", "2")}
    with pytest.raises(ValueError):
        next(items)


def test_columns_of_given_files_match_a_plain_parse(spark, sf_small):
    got = {(r.table, r.column): r.n_values for r in load_jobs.shred_landed_documents(spark, sf_small).collect()}
    want: dict = {}

    def count(table, value, name=""):
        if isinstance(value, dict):
            for key, inner in value.items():
                count(table, inner, f"{name}__{key}" if name else key)
        elif isinstance(value, list):
            for item in value:
                count(f"{table}__{name}", item)
        elif value is not None:
            want[table, name or "value"] = want.get((table, name or "value"), 0) + 1

    for r in spark.read.parquet(f"{sf_small}/landed_files.parquet").collect():
        try:
            docs = json.loads(r.body) if r.feed == "fixtures" else [json.loads(x) for x in r.body.split("\n") if x.strip()]
        except ValueError:
            continue
        for doc in docs:
            count(r.feed, doc)
    assert got == want

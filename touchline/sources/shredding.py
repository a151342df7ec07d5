"""Turning JSON documents of unknown shape into typed, linked tables.

Nothing about the documents is declared: every array found in them becomes a
table, every other value a column of the row it sits in.  A step over newly
landed files

1. parses each document once, and writes its rows, as texts by column name,
   under ``rows``, in one part per table; what was seen of each column's
   values is counted in the same pass;
2. adds those counts to what earlier steps saw, which gives each column its
   type.  Types only widen: a column of whole numbers takes decimals later, and
   any mix ends as text;
3. writes the new rows of every table with typed columns under ``tables``.
   Where an earlier column has widened, the whole table is written anew from
   ``rows``, so old loads read as before, with their original texts.

The catalog is written last.  A step that died before is run again and
replaces what it left.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import re
import sys
from collections import Counter
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.normalize import ISO_TIMESTAMP
from touchline.sources.sinks import read_or_empty

# Executors need not have this package installed: the parsing code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How each feed's files hold documents: one per line, or as the items of one array.
LINES, ARRAY = "lines", "array"
FEEDS = {"bootstrap": LINES, "fixtures": ARRAY}

# What links a row to its file and its parent; a document's own field of such a name gets an underscore at its end.
LINEAGE = ("_row_id", "_parent_id", "_list_idx", "_path", "run")
# Names of the parts of ``rows`` that aren't tables: what was seen of columns, and of files.
_SEEN, _FILES = "_seen", "_files"
_ROWS_AT_ONCE = 4096

_ROWS = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("_row_id", T.StringType()),
    T.StructField("_parent_id", T.StringType()), T.StructField("_list_idx", T.IntegerType()),
    T.StructField("_path", T.StringType()), T.StructField("cells", T.MapType(T.StringType(), T.StringType()))])
_CATALOG = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("column", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_values", T.LongType()),
    # The step that last wrote the whole table.
    T.StructField("since", T.LongType()), T.StructField("run", T.LongType())])

_IS_TIMESTAMP = re.compile(ISO_TIMESTAMP).match
_skip_space = json.decoder.WHITESPACE.match


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _whole(text: str) -> tuple[str, str]:
    return ("bigint" if -2**63 <= int(text) < 2**63 else "double") if len(text) > 18 else "bigint", text


def _decimal(text: str) -> tuple[str, str]:
    return "double", text


def documents(body: str, shape: str) -> Iterator:
    """The documents of a file one by one, so that a long file is never held as objects whole.

    A file that doesn't have ``shape`` raises ValueError, at the latest at its end.  Numbers come as pairs of type and original text.
    """
    decoder = json.JSONDecoder(parse_int=_whole, parse_float=_decimal, parse_constant=_reject)
    if shape == LINES:
        for line in body.split("\n"):
            if line.strip():
                document = decoder.decode(line)
                if not isinstance(document, dict):
                    raise ValueError("a line is not a JSON object")
                yield document
        return
    at = _skip_space(body, 0).end()
    following = body[at:at + 1]
    if following != "[":
        raise ValueError("the file is not a JSON array")
    at = _skip_space(body, at + 1).end()
    if body[at:at + 1] == "]":
        following, at = "]", at + 1
    while following != "]":
        item, at = decoder.raw_decode(body, at)
        yield item
        at = _skip_space(body, at).end()
        following = body[at:at + 1]
        if following not in ("]", ","):
            raise ValueError("the array does not go on")
        at = _skip_space(body, at + 1).end()
    if _skip_space(body, at).end() < len(body):
        raise ValueError("text after the array")


def _text(value: str) -> str:
    # Half of a surrogate pair can't be stored.
    return value if value.isascii() else value.encode("utf-8", "replace").decode()


def _typed(value) -> tuple[str, str]:
    if isinstance(value, tuple):
        return value
    if isinstance(value, bool):
        return "boolean", str(value).lower()
    if len(value) > 15 and _IS_TIMESTAMP(value):
        try:
            datetime.datetime.fromisoformat(value)
            return "timestamp", value
        except ValueError:
            pass
    return "string", _text(value)


def _fill(cells: dict, arrays: dict, name: str, value) -> None:
    """Put a value into its row: objects as prefixed columns, arrays aside, the first of equal names wins."""
    if isinstance(value, dict):
        for key, inner in value.items():
            key = _text(key).lower()
            _fill(cells, arrays, f"{name}__{key}" if name else key, inner)
    elif isinstance(value, list):
        arrays.setdefault(name or "value", []).extend(value)
    elif value is not None:
        cells.setdefault(name or "value", _typed(value))


def document_rows(document, table: str, parent: str | None, position: int, origin: str) -> Iterator[tuple]:
    """``(table, row id, parent id, position, {column: (type, text)})`` of a document and all arrays in it."""
    row_id = hashlib.blake2b(f"{parent or origin}|{table}|{position}".encode(), digest_size=16).hexdigest()
    cells: dict = {}
    arrays: dict = {}
    _fill(cells, arrays, "", document)
    yield table, row_id, parent, position, cells
    for name, items in arrays.items():
        for i, item in enumerate(items):
            yield from document_rows(item, f"{table}__{name}", row_id, i, origin)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_ROWS)
    kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.map_(pa.string(), pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_ROWS.names)


def _file_rows(path: str, feed: str, body: str) -> tuple[list[pa.RecordBatch], Counter]:
    """All rows of a file, and how many values of which type each column has; a table's rows count under column None."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed}")
    done, rows, seen = [], [], Counter()
    for position, document in enumerate(documents(body, FEEDS[feed])):
        for table, row_id, parent, index, cells in document_rows(document, feed, None, position, path):
            seen[table, None, None] += 1
            seen.update((table, column, kind) for column, (kind, _) in cells.items())
            rows.append((table, row_id, parent, index, path, [(column, text) for column, (_, text) in cells.items()]))
            if len(rows) == _ROWS_AT_ONCE:
                done.append(_batch(rows))
                rows = []
    return [*done, _batch(rows)], seen


def _shred_files(batches):
    """Rows of all files, then a row per file with its outcome, and at last what the task saw of each column."""
    total: Counter = Counter()
    for batch in batches:
        for path, feed, body in zip(*[batch[c].to_pylist() for c in ("path", "feed", "body")]):
            try:
                done, seen = _file_rows(path, feed, body or "")
                status = "loaded"
            except (ValueError, RecursionError):
                done, seen, status = [], {}, "rejected"
            total.update(seen)
            yield from done
            yield _batch([(_FILES, None, None, None, path, [("status", status)])])
    yield _batch([(_SEEN, None, None, None, None, [("table", table), ("column", column), ("type", kind), ("n", str(n))])
                  for (table, column, kind), n in total.items()])


def _cells(*names: str) -> list[Column]:
    return [F.col("cells")[name].alias(name) for name in names]


def _columns_seen(rows: DataFrame, before: DataFrame, run: int) -> DataFrame:
    """The catalog after step ``run``: a row per table and column, and one without a column per table."""
    seen = rows.where(F.col("table") == _SEEN).select(*_cells("table", "column", "type"), F.col("cells")["n"].cast("long").alias("n"))
    types = F.array_sort(F.collect_set("type"))
    merged = (F.when(F.size(types) == 1, types[0]).when(types == F.array(F.lit("bigint"), F.lit("double")), "double")
              .when(F.size(types) > 1, "string"))
    columns = seen.groupBy("table", "column").agg(merged.alias("type"), F.sum("n").alias("n_values"))
    sizes = columns.where(F.col("column").isNull()).select("table", F.col("n_values").alias("n_rows"))
    old = before.select("table", "column", F.col("type").alias("old_type"), F.col("since").alias("old_since"))
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("table", "column")]
    known = columns.alias("new").join(old.alias("old"), same[0] & same[1], "left")
    # A table stays where it is as long as none of its columns has another type than before.
    since = (known.groupBy("new.table").agg(
        F.when(F.bool_or(F.col("old_type") != F.col("type")), run).otherwise(F.coalesce(F.max("old_since"), F.lit(run)))
        .cast("long").alias("since")))
    return (columns.join(sizes, "table").join(since, "table")
            .select("table", "column", "type", "n_rows", "n_values", "since", F.lit(run).cast("long").alias("run")))


def _value(column: str, kind: str) -> Column:
    text = F.col("cells")[column]
    if kind == "timestamp":
        # Times need seconds, offsets their colon, and times without an offset are UTC.
        text = F.regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
        text = F.regexp_replace(text, r"([+-]\d{2})(\d{2})$", "$1:$2")
        text = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return text.try_cast(kind)


def _table_schema(columns: list[tuple[str, str]]) -> T.StructType:
    fields = [*[f for f in _ROWS.fields if f.name in LINEAGE], T.StructField("run", T.LongType())]
    return T.StructType([*[T.StructField(_column_name(c), T._parse_datatype_string(kind)) for c, kind in columns], *fields])


def _column_name(column: str) -> str:
    return f"{column}_" if column in LINEAGE else column


def _table_path(target: str, table: str, since: int) -> str:
    return f"{target}/tables/{quote(table, safe='')}/since={since}"


def _catalog(spark: SparkSession, target: str) -> DataFrame:
    every = read_or_empty(spark, f"{target}/catalog", _CATALOG)
    last = every.agg(F.max("run")).first()[0]
    return every.where(F.col("run") == (-1 if last is None else last))


def shred(spark: SparkSession, landed: DataFrame, target: str) -> DataFrame:
    """Add the documents of new landed files to the tables under ``target``; report all columns found so far.

    ``landed`` has ``path``, ``feed`` and ``body``.  A file counts once by its
    path across steps; rows that repeat within one step all count.  Files
    that aren't JSON of their feed's shape, or have no body, go to
    ``quarantine``.  The report has a row per table and column that holds a
    value: its type, the table's rows, and those with a value.  Every
    distinct field becomes a column, so feeds that use data as field names
    make wide tables.
    """
    before = _catalog(spark, target)
    row = before.agg(F.max("run")).first()
    run = 0 if row[0] is None else row[0] + 1
    every_row = T.StructType([*_ROWS.fields, T.StructField("run", T.LongType())])
    done = read_or_empty(spark, f"{target}/rows", every_row).where((F.col("table") == _FILES) & (F.col("run") < run))
    new = landed.select("path", "feed", "body").join(done.select(F.col("_path").alias("path")).distinct(), "path", "left_anti")
    new.mapInArrow(_shred_files, _ROWS).write.mode("overwrite").partitionBy("table").parquet(f"{target}/rows/run={run}")

    rows = spark.read.schema(every_row).parquet(f"{target}/rows")
    added = F.col("run") == run
    rejected = rows.where(added & (F.col("table") == _FILES) & (F.col("cells")["status"] == "rejected"))
    (landed.join(rejected.select(F.col("_path").alias("path")).distinct(), "path", "left_semi")
     .write.mode("overwrite").parquet(f"{target}/quarantine/run={run}"))

    catalog = _columns_seen(rows, before, run).collect()
    columns: dict = {}
    for r in sorted(catalog, key=lambda r: (r["table"], r["column"] or "")):
        columns.setdefault((r["table"], r["since"]), []).extend([(r["column"], r["type"])] if r["type"] else [])
    touched = {r[0] for r in rows.where(added & (F.col("table") == _SEEN)).select(F.col("cells")["table"]).distinct().collect()}
    for (table, since), found in columns.items():
        if table in touched:
            whole = since == run
            typed = rows.where((F.col("table") == table) & (F.lit(whole) | added)).select(
                *[_value(c, kind).alias(_column_name(c)) for c, kind in found], *LINEAGE)
            path = _table_path(target, table, since)
            if whole:
                typed.write.mode("overwrite").partitionBy("run").parquet(path)
            else:
                typed.drop("run").write.mode("overwrite").parquet(f"{path}/run={run}")
    spark.createDataFrame(catalog, _CATALOG).drop("run").write.mode("overwrite").parquet(f"{target}/catalog/run={run}")
    return column_report(spark, target)


def column_report(spark: SparkSession, target: str) -> DataFrame:
    """All columns found so far that hold a value, with their types and counts."""
    return _catalog(spark, target).where(F.col("column").isNotNull()).select("table", "column", "type", "n_rows", "n_values")


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """One of the tables found, all loads together, with each column's present type."""
    found = sorted(_catalog(spark, target).where(F.col("table") == table).collect(), key=lambda r: r["column"] or "")
    if not found:
        raise ValueError(f"no table {table!r} was found")
    schema = _table_schema([(r["column"], r["type"]) for r in found if r["type"]])
    return spark.read.schema(schema).parquet(_table_path(target, table, found[0]["since"]))

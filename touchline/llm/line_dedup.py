"""Removing lines that repeat across documents.

Hashes of all lines are range-partitioned and sorted by hash, document and
position.  Each task streams its range once: the first document of a hash
keeps its lines, later documents lose theirs.  Ranges are cut inside a hash
as well, so a line that occurs everywhere spreads over many tasks; the rows
of a hash that began in an earlier range are settled afterwards from one row
per range.  What comes back is a compressed bitmap per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.llm.common import SPACE, id_key, id_value, save, slices, utf8

MIN_CHARS = 10

_LINES = "hash_a long, hash_b long, doc long, version long, position int"
_MARKS = _LINES + ", state string"


def _keyed_lines(min_chars: int):
    def run(batches):
        for batch in slices(batches):
            docs, versions, positions, digests = [], [], [], []
            rows = zip(batch["doc"].to_pylist(), batch["version"].to_pylist(), utf8(batch["text"]))
            for doc, version, text in rows:
                for position, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip(SPACE)
                    # A code point takes four bytes at most.
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        docs.append(doc)
                        versions.append(version)
                        positions.append(position)
                        digests.append(xxhash.xxh3_128_digest(key))
            hashes = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(docs, pa.int64()),
                 pa.array(versions, pa.int64()), pa.array(positions, pa.int32())],
                names=["hash_a", "hash_b", "doc", "version", "position"])
    return run


def _mark_repeats(batches):
    """Stream one sorted range: rows to drop, rows to settle, and the documents that open hashes.

    'drop': a repeat of a line whose first document lies in this range.
    'open': a row of the range's first hash, which an earlier range may hold too.
    'first': the first row of the range's first and of its last hash.
    """
    opening = None          # hash the range begins with
    current = None          # (hash, its first document in this range)
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc = (batch[c].to_numpy() for c in ("hash_a", "hash_b", "doc"))
        starts = np.ones(len(a), bool)
        starts[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        if current is not None:
            starts[0] = (a[0], b[0]) != current[0]
        group = np.cumsum(starts)
        first_docs = np.concatenate([[current[1] if current else 0], doc[starts]])
        first = first_docs[group]
        if opening is None:
            opening = (a[0], b[0])
            yield _marked(batch.slice(0, 1), "first")
        is_open = (a == opening[0]) & (b == opening[1])
        repeat = doc != first
        yield _marked(batch.filter(pa.array(is_open)), "open")
        yield _marked(batch.filter(pa.array(repeat & ~is_open)), "drop")
        current = ((a[-1], b[-1]), first[-1])
        if starts.any():
            last = batch.slice(int(np.flatnonzero(starts)[-1]), 1)
    if last is not None and current[0] != opening:
        yield _marked(last, "first")


def _marked(batch: pa.RecordBatch, state: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array([state] * batch.num_rows, pa.string())],
                                      names=[*batch.schema.names, "state"])


def _pack_bitmaps(batches):
    for batch in slices(batches, 4096):
        maps = []
        for positions in batch["positions"]:
            at = positions.values.to_numpy()
            keep = np.ones(at.max() // 8 * 8 + 8, np.uint8)
            keep[at] = 0
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc"], batch["version"], pa.array(maps, pa.binary())],
                                         names=["doc", "version", "keep"])


def _versions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(id_key(id_col).alias("doc"), F.xxhash64(text_col).alias("version"),
                       F.col(text_col).alias("text"))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc, version, keep)``: which lines each document keeps.

    A line's key is the line without white space at its ends, A-Z in lower
    case.  A key of at least ``min_chars`` code points that occurs in several
    documents stays only in the document with the smallest id, with all its
    repeats there.  ``keep`` is a zlib-compressed bit per line, 1 for a line
    that stays; lines past its end stay, and documents that keep every line
    have no row.

    ``doc`` is the id (``NO_ID`` for NULL: such rows count as one document,
    after all others) and ``version`` the hash of the text, so rows that
    repeat an id with another text get their own bitmap.  NULL and empty
    texts have one empty line, which stays.
    """
    lines = save(_versions(docs, id_col, text_col).mapInArrow(_keyed_lines(min_chars), _LINES), "lines")
    order = ["hash_a", "hash_b", "doc", "version", "position"]
    marks = save(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_mark_repeats, _MARKS),
        "line-marks")
    # At most two 'first' rows come from each range, so this side is small at any size.
    firsts = marks.where("state = 'first'").groupBy("hash_a", "hash_b").agg(F.min("doc").alias("first_doc"))
    settled = (marks.where("state = 'open'").join(F.broadcast(firsts), ["hash_a", "hash_b"])
               .where("doc != first_doc").select("doc", "version", "position"))
    dropped = marks.where("state = 'drop'").select("doc", "version", "position").union(settled)
    return (dropped.groupBy("doc", "version").agg(F.collect_set("position").alias("positions"))
            .mapInArrow(_pack_bitmaps, "doc long, version long, keep binary"))


def kept_lines(text: bytes, keep: bytes | None) -> tuple[int, list[bytes]]:
    """Number of lines of a text, and those that its bitmap keeps."""
    lines = text.split(b"\n")
    if keep is None:
        return len(lines), lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return len(lines), [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    return pd.Series([t if k is None else b"\n".join(kept_lines(t.encode(), k)[1]).decode()
                      for t, k in zip(text, keep)], dtype=object)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with each text reduced to the lines it keeps (see ``keep_bitmaps``).

    Columns and rows stay as they are, NULL texts too; a document can end
    with an empty text.
    """
    keep = keep_bitmaps(docs, id_col, text_col, min_chars)
    rows = docs.select(id_key(id_col).alias("doc"), F.xxhash64(text_col).alias("version"),
                       F.struct(*docs.columns).alias("row"))
    text = _kept_text(F.col("row")[text_col], F.col("keep"))
    return (rows.join(keep.hint("shuffle_hash"), ["doc", "version"], "left")
            .select(F.col("row").withField(text_col, text).alias("row")).select("row.*"))


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document: lines before dropping, lines dropped and the SHA-256 of the kept text."""
    def run(batches):
        for batch in slices(batches):
            n_lines, n_dropped, digests = [], [], []
            for text, keep in zip(utf8(batch["text"]), batch["keep"].to_pylist()):
                n, kept = kept_lines(text, keep)
                n_lines.append(n)
                n_dropped.append(n - len(kept))
                digests.append(hashlib.sha256(b"\n".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(digests)],
                names=["doc", "n_lines", "n_dropped", "kept_sha256"])

    keep = keep_bitmaps(docs, id_col, text_col, min_chars)
    rows = _versions(docs, id_col, text_col).join(keep.hint("shuffle_hash"), ["doc", "version"], "left")
    report = rows.select("doc", "text", "keep").mapInArrow(
        run, "doc long, n_lines long, n_dropped long, kept_sha256 string")
    return report.select(id_value("doc").alias(id_col), "n_lines", "n_dropped", "kept_sha256")

"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's embedding holds the number of set bits of each two-bit
segment.  Two fingerprints differ in at least as many bits as their
embeddings do in Manhattan distance, so close fingerprints are close points
on a grid of bit counts.  To find all points within distance d, the segments
are cut into d + 4 groups: a distance of d leaves at least four groups equal
in every count, so both points share the grid cell that those four groups
span.  Points of a cell are compared by Manhattan distance first and then by
the exact number of differing bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import id_key, id_value, save, slices, utf8
from touchline.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
# Groups of segments that span a cell.  One more makes cells much emptier, but puts each point in more of them.
CELL_GROUPS = 4

_SEED = 42
_LOW_BITS = 0x5555555555555555
# Hashes turned into bits at once: 64 bytes each.
_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number.

    A bit is set if it is set in more than half of the hashes of the text's
    word shingles, repeats included.  A text with fewer words than a shingle
    is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, _SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: len(words) - shingle_words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at:at + _BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc, version, bits)``: each row's id key, a hash of its text, and its fingerprint as a signed long."""
    def run(batches):
        for batch in slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in utf8(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["version"], pa.array(values.view(np.int64))],
                                             names=["doc", "version", "bits"])

    return docs.select(id_key(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc long, version long, bits long")


def _bit_counts(bits):
    """Bit counts of all two-bit segments, written in unary: 0 as 00, 1 as 01, 2 as 11.

    The Manhattan distance of two embeddings is then the number of bits in
    which these forms differ.
    """
    shifted = F.shiftrightunsigned(bits, 1)
    one_or_more = bits.bitwiseOR(shifted).bitwiseAND(F.lit(_LOW_BITS))
    two = bits.bitwiseAND(shifted).bitwiseAND(F.lit(_LOW_BITS))
    return one_or_more.bitwiseOR(F.shiftleft(two, 1))


def _cells(max_bits: int) -> list[int]:
    """Masks of the grid's cells: every choice of ``CELL_GROUPS`` segment groups, as signed longs."""
    groups = max_bits + CELL_GROUPS
    edges = [round(i * 32 / groups) * 2 for i in range(groups + 1)]
    spans = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(spans, CELL_GROUPS)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def close_pairs(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the nodes of distinct fingerprints at most ``max_bits`` apart.

    ``points`` has columns ``node`` and ``bits``, one row per fingerprint.
    """
    counts = points.withColumn("counts", _bit_counts(F.col("bits")))
    cells = counts.select("node", "bits", "counts", F.posexplode(F.array(*[
        F.col("counts").bitwiseAND(F.lit(mask)) for mask in _cells(max_bits)])).alias("cut", "cell"))
    left, right = (cells.select("cut", "cell", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "bits", "counts")])
                   for side in "ab")
    return (left.join(right, ["cut", "cell"])
            .where("node_a < node_b")
            .where(F.bit_count(F.col("counts_a").bitwiseXOR(F.col("counts_b"))) <= max_bits)
            .where(F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= max_bits)
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows, and per distinct fingerprint its ``group`` and that group's ``first`` id and version."""
    prints = save(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # Fingerprints are linked, not ids: an id can be missing, or name several texts.
    points = save(prints.groupBy("bits").agg(F.min(F.struct("doc", "version")).alias("least")), "distinct-fingerprints")
    components = connected_components(close_pairs(points.select(F.col("bits").alias("node"), "bits"), max_bits))
    grouped = points.join(components.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min("least").alias("first"))
    return prints, grouped.join(firsts, "group").select("bits", "group", "first")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_bits`` apart, the document itself included.
    NULL and empty texts have fingerprint 0 and link like any other.  Rows
    that repeat an id or have none are judged by their own text; a group
    without any id has no ``component_id``.
    """
    prints, groups = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    return prints.join(groups, "bits").select(
        id_value("doc").alias(id_col),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        id_value(F.col("first.doc")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that with the smallest id.

    Rows without an id come after all others.  Where rows repeat an id, each
    is judged by its own text, and of equal rows one stays.
    """
    _, groups = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.select("first.doc", "first.version").distinct()
    rows = docs.select(id_key(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.struct("*").alias("row"))
    # The join leaves rows in the order that the window needs.
    copies = Window.partitionBy("doc", "version").orderBy("doc")
    return (rows.join(kept.hint("merge"), ["doc", "version"], "left_semi")
            .withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*"))

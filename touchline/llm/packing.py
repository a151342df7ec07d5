"""Best-fit packing of documents into training sequences of fixed length.

A sequence never holds two documents of one duplicate cluster, and only a few
of one source.  Each open sequence carries what it holds as bitmaps, and open
sequences are ordered by the room they have left.  A document goes to the
tightest sequence it fits; where that one conflicts, the search moves on to
the next larger room until a compatible sequence is found, or opens a new one.
Documents are dealt to shards by hash and packed largest first in each shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import id_key, id_value, save, word_count

SEQUENCE_TOKENS = 4096
PER_SOURCE = 16
SHARD_DOCS = 4000


class OpenSequences:
    """Sequences of one shard, found by the room they have left."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity = capacity
        self.per_source = per_source
        self.count = 0
        self._rooms = 0                 # bit r: some sequence has r tokens left
        self._by_room: dict[int, list[tuple[int, int, int]]] = {}   # room: (sequence, sources, clusters)

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a document of ``size`` tokens somewhere; returns the sequence and the offset in it."""
        places = ((1 << self.per_source) - 1) << (source * self.per_source)
        member = 1 << cluster
        rooms = self._rooms >> size
        room = size
        while rooms:
            step = (rooms & -rooms).bit_length() - 1
            room += step
            open_here = self._by_room[room]
            for at, (sequence, sources, clusters) in enumerate(open_here):
                free = places & ~sources
                if free and not clusters & member:
                    del open_here[at]
                    if not open_here:
                        self._rooms ^= 1 << room
                    self._keep(room - size, sequence, sources | (free & -free), clusters | member)
                    return sequence, self.capacity - room
            rooms >>= step + 1
            room += 1
        self.count += 1
        self._keep(self.capacity - size, self.count - 1, places & -places, member)
        return self.count - 1, 0

    def _keep(self, room: int, sequence: int, sources: int, clusters: int) -> None:
        if room:
            self._by_room.setdefault(room, []).append((sequence, sources, clusters))
            self._rooms |= 1 << room


def pack_shard(rows: Iterable[tuple], capacity: int, per_source: int) -> Iterator[tuple]:
    """Places of ``(doc, version, source, cluster, tokens)`` rows, largest last piece first.

    Yields ``(sequence, offset, doc, piece, tokens)``.  Documents longer than
    a sequence fill whole sequences of their own; their last piece is packed.
    """
    open_sequences = OpenSequences(capacity, per_source)
    sources: dict = {}
    clusters: dict = {}
    order = sorted(rows, key=lambda r: (-(r[4] % capacity), r[0], r[1], r[4]))
    for doc, _, source, cluster, tokens in order:
        whole, last = divmod(tokens, capacity)
        if last:
            sequence, offset = open_sequences.place(
                last, sources.setdefault(source, len(sources)), clusters.setdefault(cluster, len(clusters)))
            yield sequence, offset, doc, whole, last
        for piece in range(whole):
            yield open_sequences.count, 0, doc, piece, capacity
            open_sequences.count += 1


def pack(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
         cluster_col: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS, per_source: int = PER_SOURCE,
         shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Where each piece of each document goes.

    Tokens are the words of a text and one end mark, so NULL and empty texts
    take one token.  Returns ``sequence_id``, ``sequence_offset``, the id,
    ``piece`` (from 0), ``first_token`` (in the document) and ``n_tokens``.
    No sequence holds more than ``sequence_tokens`` tokens or ``per_source``
    last pieces of one source (NULL is a source), or two of one duplicate
    cluster: equal ``cluster_col``, or equal texts where none is named or it is NULL.
    Repeated rows are packed one by one.
    """
    cluster = F.xxhash64(text_col)
    if cluster_col is not None:
        cluster = F.when(F.col(cluster_col).isNull(), cluster).otherwise(F.xxhash64(cluster_col))
    sizes = save(docs.select(
        id_key(id_col).alias("doc"), F.xxhash64(text_col).alias("version"),
        F.col(source_col).cast("string").alias("source"), cluster.alias("cluster"),
        (word_count(F.col(text_col)) + 1).alias("tokens")), "packing-sizes")
    shards = max(1, sizes.count() // shard_docs)
    shard = F.pmod(F.xxhash64("doc", "version"), F.lit(shards))

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        columns = [table[c].to_pylist() for c in ("doc", "version", "source", "cluster", "tokens")]
        places = list(pack_shard(zip(*columns), sequence_tokens, per_source))
        sequence, offset, doc, piece, tokens = zip(*places)
        base = key[0].as_py() << 32
        return pa.table({
            "sequence_id": pa.array([base + s for s in sequence], pa.int64()),
            "sequence_offset": pa.array(offset, pa.int64()), "doc": pa.array(doc, pa.int64()),
            "piece": pa.array(piece, pa.int64()), "n_tokens": pa.array(tokens, pa.int64())})

    placed = sizes.withColumn("shard", shard).groupBy("shard").applyInArrow(
        run, "sequence_id long, sequence_offset long, doc long, piece long, n_tokens long")
    return placed.select("sequence_id", "sequence_offset", id_value("doc").alias(id_col), "piece",
                         (F.col("piece") * sequence_tokens).alias("first_token"), "n_tokens")

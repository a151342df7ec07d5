"""Drawing the documents that are most like a target corpus.

Texts become counts of hashed word runs.  Separators are collapsed to single
spaces, so that one overlapped regex scan, fenced in by lookarounds, starts a
match at every word and ends it a few words on; checksums of the matched
spans are the features.  Where a feature is more common in the target than in
the corpus, it speaks for a document.  A document's weight is the mean over
its features, and noise of a fixed kind turns the largest weights into a
random draw without replacement.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import number_rows_spread
from touchline.llm.common import save, slices, utf8

# Longest run of words that is a feature, and the number of buckets features are hashed to.
RUN_WORDS = 2
BUCKETS = 10_000
# Documents with fewer words are never drawn; of the others, so many per cent are.
MIN_WORDS = 20
DRAWN = 25
SEED = 7

# Matches of a text held at once.
_MATCHES = 1 << 16

# Upper case becomes lower case; all ASCII characters but letters and digits become spaces.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@cache
def _runs(run_words: int) -> regex.Pattern:
    """Matches a run at every word: the first word in group 1, each further word with its space in the next group."""
    further = b""
    for _ in range(run_words - 1):
        further = rb"(?:( [^ ]++)" + further + rb")?+"
    return regex.compile(rb"(?<![^ ])([^ ]++)" + further + rb"(?![^ ])")


def text_features(text: bytes, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of up to ``run_words`` words, repeats included."""
    collapsed = b" ".join(text.translate(_FOLDED).split())
    matches = _runs(run_words).finditer(collapsed, overlapped=True)
    n_words, hashes = 0, [np.zeros(0, np.uint32)]
    while found := [match.groups(b"") for match in islice(matches, _MATCHES)]:
        n_words += len(found)
        sums = [0] * len(found)
        # A checksum goes on from that of the run without its last word.  The last words of a text begin shorter runs only.
        for words in zip(*found):
            sums = list(map(crc32, words, sums))
            hashes.append(np.array(sums[:len(words) - words.count(b"")], np.uint32))
    return n_words, np.concatenate(hashes) % np.uint32(buckets)


def features(docs: DataFrame, id_col: str, text_col: str, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``(doc, n_words, n_features, buckets)`` per row; buckets are packed 16 or 32 bit numbers."""
    kind = _packed(buckets)

    def run(batches):
        for batch in slices(batches):
            counts, found = zip(*[text_features(t, run_words, buckets) for t in utf8(batch["text"])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(counts, pa.int64()), pa.array([len(f) for f in found], pa.int64()),
                 pa.array([f.astype(kind).tobytes() for f in found], pa.binary())],
                names=["doc", "n_words", "n_features", "buckets"])

    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc {docs.schema[id_col].dataType.simpleString()}, n_words long, n_features long, buckets binary")


def _packed(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket."""
    kind = _packed(buckets)

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for packed in batch["buckets"].to_pylist():
                total += np.bincount(np.frombuffer(packed, kind), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in found.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket speaks for the target: thousandths of a log ratio, one added to all counts."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weights(found: DataFrame, gain: np.ndarray) -> DataFrame:
    kind = _packed(len(gain))

    def run(batches):
        for batch in slices(batches, 4096):
            sums = [int(gain[np.frombuffer(packed, kind)].sum()) for packed in batch["buckets"].to_pylist()]
            weights = [total // max(n, 1) for total, n in zip(sums, batch["n_features"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc", "n_words", "n_features"]).columns,
                                              pa.array(weights, pa.int64())],
                                             names=["doc", "n_words", "n_features", "weight"])

    kept = found.schema["doc"].dataType.simpleString()
    return found.mapInArrow(run, f"doc {kept}, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths that only the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def importance_sample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      target_text_col: str = "text", run_words: int = RUN_WORDS, buckets: int = BUCKETS,
                      min_words: int = MIN_WORDS, drawn: int = DRAWN, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``weight`` is the mean gain of the row's features, ``score`` is it with
    noise.  Of the rows with at least ``min_words`` words, ``drawn`` per cent
    are drawn by the highest scores, ties to the smaller id; ``rank`` numbers
    them from 1 and is NULL for all others.  NULL and empty texts have no
    features and weight 0.  Rows that repeat an id are drawn one by one; rows
    without an id come last among ties.
    """
    found = save(features(docs, id_col, text_col, run_words, buckets), "text-features")
    wanted = features(target.select(F.lit(0).alias("doc"), F.col(target_text_col).alias("text")), "doc", "text",
                      run_words, buckets)
    scored = _weights(found, gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets)))
    scored = scored.withColumn("score", F.col("weight") + _noise(seed)).withColumn("fit", F.col("n_words") >= min_words)
    quota = found.where(F.col("n_words") >= min_words).count() * drawn // 100
    placed = number_rows_spread(scored, [], [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc"), "n_features"],
                                "place", number_type="long")
    return placed.select(F.col("doc").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") <= quota, F.col("place")).alias("rank"))

"""Finding secrets by how little their surroundings foretell them.

Keys and passwords are random, names and code are not.  Every string that may
be a secret is compressed after its surroundings, with a dictionary of the
corpus's own words at hand; the bytes it adds, for each of its characters, are
its novelty.  Strings of a known form (an assignment to a secret's name, an
access key id, a long hexadecimal number) are always reported, other strings
if words near them speak of secrets and they hardly compress.
"""

from __future__ import annotations

import builtins
import re
import sys

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import slices

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "novel")
BASE_KINDS = KINDS[:3]

# Words of the corpus in the dictionary: those that fill most of its text.
DICTIONARY_WORDS = 4000
# Compressed bytes for each character from which a string counts as random.
MIN_NOVELTY = 0.7
# Characters on either side of a string that are compressed before it, and before it in which a telling word makes it suspect.
AROUND = 200
NEAR = 60

# Names that code is full of, and what stands for a secret in examples.
_CODE = " ".join([*sorted(sys.stdlib_module_names), *dir(builtins), *dir(str),
                  "http://www. https://api. .com/ .org/ .html .json .yaml documentation application configuration environment",
                  "example placeholder changeme insert-your-own replace_with_your access_key secret_token password-here"])

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.~-]{16,}={0,2}")
_TELLING = re.compile(r"passw|pwd|secret|token|api[_-]?key|credential|bearer|authori[sz]ation|private.?key|access.?key|signature",
                      re.I | re.A)


def learn_dictionary(docs: DataFrame, text_col: str = "text", n_words: int = DICTIONARY_WORDS) -> bytes:
    """The words that take up most of a corpus's text, the most common ones last, where they cost least."""
    words = docs.select(F.explode(F.split(text_col, "[^A-Za-z]+")).alias("word")).where(F.length("word").between(4, 24))
    most = words.groupBy("word").count().orderBy(F.desc(F.col("count") * F.length("word")), "word").limit(n_words).collect()
    return " ".join(row["word"] for row in reversed(most)).encode()


class Novelty:
    """Measures strings against their surroundings, common names in code, and a corpus's own words."""

    def __init__(self, dictionary: bytes):
        shared = zstandard.ZstdCompressionDict(f"{_CODE} ".encode() + dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=9, dict_data=shared, write_content_size=False)

    def of(self, text: str, start: int, end: int) -> float:
        """Bytes that ``text[start:end]`` adds to its compressed surroundings, for each character."""
        around = (text[max(start - AROUND, 0):start] + "\n" + text[end:end + AROUND] + "\n").encode()
        added = len(self._compressor.compress(around + text[start:end].encode())) - len(self._compressor.compress(around))
        return max(added, 0) / (end - start)


def _known_forms(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, start of the secret itself)`` of all strings of a known form."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]


def find_secrets(text: str, novelty: Novelty, min_novelty: float = MIN_NOVELTY) -> list[tuple[int, int, int, float]]:
    """``(start, kind, end, novelty)`` of all secrets in code points, in order; kinds index ``KINDS``."""
    known = _known_forms(text)
    spans = [(start, kind, end, novelty.of(text, secret, end)) for start, kind, end, secret in known]
    taken = sorted((start, end) for start, _, end, _ in known)
    passed = 0
    for found in _CANDIDATE.finditer(text):
        start, end = found.span()
        while passed < len(taken) and taken[passed][1] <= start:
            passed += 1
        if passed < len(taken) and taken[passed][0] < end:
            continue
        if _TELLING.search(text, max(start - NEAR, 0), start):
            added = novelty.of(text, start, end)
            if added >= min_novelty:
                spans.append((start, 3, end, added))
    return sorted(spans)


def secrets(docs: DataFrame, dictionary: bytes, id_col: str = "doc_id", text_col: str = "text",
            min_novelty: float = MIN_NOVELTY) -> DataFrame:
    """One row per row of ``docs``: the id and ``spans``, an array of ``(kind, start, end, novelty)``.

    Positions count code points, ends are exclusive.  NULL and empty texts
    have no spans; rows that repeat an id or have none are searched like any.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())])

    def run(batches):
        novelty = Novelty(dictionary)
        for batch in slices(batches):
            found = [[{"kind": KINDS[k], "start": s, "end": e, "novelty": n} for s, k, e, n in find_secrets(t or "", novelty, min_novelty)]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(found, pa.list_(span))], names=["doc", "spans"])

    found = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc {docs.schema[id_col].dataType.simpleString()}, "
             "spans array<struct<kind: string, start: int, end: int, novelty: double>>")
    return found.withColumnRenamed("doc", id_col)


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of the known forms, a digest of their spans, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return secrets(docs, learn_dictionary(docs, text_col), id_col, text_col).select(
        id_col, *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

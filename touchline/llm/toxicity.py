"""Scoring texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters, so disguised spellings
match.  An Aho-Corasick automaton finds all lexicon words in one pass.  The
weights of the words found, except inside harmless phrases, are set against
the length of the text, and a logistic curve turns that into a score.

Words, weights, harmless phrases and the curve are learned from labelled
documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from touchline.llm.common import save, slices

THRESHOLD = 0.3
# Learning reads at most this many labelled documents, chosen by hashed id.
MAX_LABELLED = 50_000
MAX_WORDS = 20_000
MAX_PHRASES = 5_000
# A word or phrase counts once this many different documents of its class hold it.
MIN_DOCS = 4
# Least log ratio of a word's frequency in toxic and in other documents.
MIN_WEIGHT = 2.5

# Letters of other scripts that look like Latin ones.
_LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһӏвкмнтοαειυνρτκ", "aeopcyxijsdhlbkmhtoaeiuvptk")
_FULL_WIDTH = {0xFF01 + i: 0x21 + i for i in range(94)}
# Digits and signs that stand for letters; i, l and 1 fold together.
_STAND_INS = str.maketrans("01345789@$l", "oieastbgasi")
_FOLD = {other: chr(plain).translate(_STAND_INS) for other, plain in (_LOOK_ALIKES | _FULL_WIDTH).items()} | _STAND_INS

_LETTERS = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower case, with look-alike letters and digit substitutions undone; as long as ``text.lower()``."""
    return text.lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Weighted words and harmless phrases, all folded, and the curve from evidence to score."""

    weights: dict[str, float]
    harmless: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def _matcher(self):
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for word, weight in self.weights.items():
                self._automaton.add_word(word, (len(word), weight))
            for phrase in self.harmless:
                self._automaton.add_word(phrase, (len(phrase), 0.0))
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def hits(self, folded: str) -> list[tuple[int, int, float]]:
        """``(start, end, weight)`` of every whole lexicon word outside harmless phrases."""
        matcher = self._matcher()
        if not len(matcher):
            return []
        found = []
        for last, (size, weight) in matcher.iter(folded):
            start, end = last + 1 - size, last + 1
            if (start == 0 or not folded[start - 1].isalpha()) and (end == len(folded) or not folded[end].isalpha()):
                found.append((start, end, weight))
        words, harmless_until = [], 0
        # By start, phrases first: a word is harmless if a phrase that began before it ends after it.
        for start, end, weight in sorted(found, key=lambda h: (h[0], h[2] > 0)):
            if not weight:
                harmless_until = max(harmless_until, end)
            elif end > harmless_until:
                words.append((start, end, weight))
        return words

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Total weight of the words found, and weight per thousand words, both on a log scale."""
        folded = fold(text or "")
        total = sum(weight for _, _, weight in self.hits(folded))
        return (math.log1p(total), math.log1p(1000 * total / len(folded.split()))) if total else (0.0, 0.0)

    def score(self, text: str | None) -> float:
        """From 0 to 1; NULL and empty texts hold no evidence."""
        total, density = self.evidence(text)
        base, by_total, by_density = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, base + by_total * total + by_density * density))))


def toxicity_score(lexicon: Lexicon, text: str | Column = "text") -> Column:
    """The score of a text column."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(run, DoubleType())(text)


def _signatures(batches):
    """Add the smallest hash of a text's four-word runs; near copies mostly share it."""
    for batch in slices(batches):
        signatures = []
        for text in batch["text"].to_pylist():
            words = (text or "").lower().encode().split()
            runs = zip(words, words[1:], words[2:], words[3:])
            signatures.append(min((xxhash.xxh64_intdigest(b" ".join(r)) >> 1 for r in runs),
                                  default=xxhash.xxh64_intdigest(b" ".join(words)) >> 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signatures, pa.int64())],
                                         names=[*batch.schema.names, "signature"])


def _counted(terms_of):
    """Rows ``(term, toxic, clean)``: in how many texts of either class each term occurs."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic].update(terms_of(fold(text or "")))
            terms = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
                 pa.array([counts[0][t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])
    return run


def _class_counts(labelled: DataFrame, terms_of) -> DataFrame:
    return (labelled.select("text", "toxic")
            .mapInArrow(_counted(terms_of), "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _fit_curve(rows: np.ndarray, steps: int = 30, ridge: float = 0.05) -> tuple[float, float, float]:
    """Ridge logistic regression of the label (last column) on the evidence, by Newton steps."""
    x, y = np.c_[np.ones(len(rows)), rows[:, :2]], rows[:, 2]
    curve = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (y - p) - ridge * curve
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(3)
        curve = curve + np.linalg.solve(bend, slope)
    return tuple(float(c) for c in curve)


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Learn a lexicon from the documents that ``labels`` marks 0 or 1.

    Ids and labels that are NULL are left out; an id labelled both ways
    counts as 1.  Only ``max_labelled`` labelled documents are read, so their
    ids are small enough to broadcast.  Near copies count once, so that words
    of one copied text don't pass for toxic ones.  Without documents of both
    classes the lexicon is empty and every text scores low.
    """
    ids = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
           .groupBy(F.col(id_col).cast("long").alias("doc")).agg(F.max(label_col).cast("int").alias("toxic"))
           .orderBy(F.xxhash64("doc")).limit(max_labelled))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    labelled = save(
        texts.join(F.broadcast(ids), "doc")
        .mapInArrow(_signatures, "doc long, text string, toxic int, signature long")
        .groupBy("signature", "toxic").agg(F.min_by("text", F.struct("doc", "text")).alias("text")),
        "labelled-texts")
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    weight = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * F.lit((sizes[0] + 1) / (sizes[1] + 1)))
    words = (_class_counts(labelled, lambda text: set(_LETTERS.findall(text)))
             .where(F.col("toxic") >= MIN_DOCS).withColumn("weight", weight).where(F.col("weight") >= MIN_WEIGHT)
             .orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").limit(MAX_WORDS).collect())
    lexicon = Lexicon({r.term: r.weight for r in words})

    def phrases(text: str) -> set[str]:
        """Lexicon words with the word before or after them."""
        found = set()
        for start, end, _ in lexicon.hits(text):
            before, after = _LETTERS.findall(text[max(0, start - 40):start]), _LETTERS.findall(text[end:end + 40])
            found.update(f"{w} {text[start:end]}" for w in before[-1:])
            found.update(f"{text[start:end]} {w}" for w in after[:1])
        return found

    harmless = (_class_counts(labelled, phrases).where((F.col("clean") >= MIN_DOCS) & (weight < 0))
                .orderBy(F.desc("clean"), "term").limit(MAX_PHRASES).collect())
    lexicon = Lexicon(lexicon.weights, [r.term for r in harmless])

    def evidence(batches):
        for batch in slices(batches):
            found = [lexicon.evidence(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.float64()),
                 batch["toxic"]], names=["total", "density", "toxic"])

    rows = labelled.select("text", "toxic").mapInArrow(evidence, "total double, density double, toxic int").toPandas()
    lexicon.curve = _fit_curve(rows.to_numpy(dtype=float))
    return lexicon

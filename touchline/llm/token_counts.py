"""Counting tokens under a unigram vocabulary without building them.

An Aho-Corasick automaton reports every vocabulary piece in a stretch of
text; a Viterbi pass keeps, for each position, the best score and the number
of pieces on the best way there.  Ties go to the longer last piece, as in the
usual unigram tokenizers.  Texts are normalised first, and characters outside
the vocabulary counted, as the vocabulary's own model does.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import id_key, id_value, slices

BLANK = "▁"
# How far an unknown character lies below the worst piece.
UNKNOWN_PENALTY = 10.0
# A task remembers the counts of this many different stretches, then starts anew.
MEMORY = 300_000

_STRETCH = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_CROSSING = re.compile(f"[^{BLANK}]{BLANK}")


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces and log probabilities of a SentencePiece file.

    Files with merge ranks instead of probabilities are read by Zipf's law:
    the piece of rank r has a probability in proportion to 1 / r.  These scores
    are rounded to 1/1024, so that sums are exact and ties don't depend on order;
    probabilities from the file stay as they are.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if all(float(s).is_integer() for s in scores.values()):
        top = max(scores.values())
        scores = {piece: -math.log(top - s + 1) for piece, s in scores.items()}
        total = math.log(sum(map(math.exp, scores.values())))
        scores = {piece: round((s - total) * 1024) / 1024 for piece, s in scores.items()}
    return scores


def _mark(text: str) -> str:
    return BLANK + text.replace(" ", BLANK)


class TokenCounter:
    """Token counts of texts under the vocabulary ``pieces`` (piece: log probability).

    ``model`` holds the SentencePiece file that the pieces come from.  Its rules
    normalise texts (white space, full-width letters and so on).  An unknown
    character is one token per UTF-8 byte if the model has pieces for bytes;
    otherwise a run of unknown characters is one token.  Without a model, only
    blanks are marked, and unknown characters count by bytes.
    """

    def __init__(self, pieces: dict[str, float], model: bytes | None = None):
        self._normalize, self._by_bytes = _mark, True
        if model is not None:
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            self._normalize = processor.normalize
            self._by_bytes = any(processor.is_byte(i) for i in range(processor.get_piece_size()))
        self._letters = {p for p in pieces if len(p) == 1}
        self._unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        # Where no piece runs from a word into the next blank, words are independent of each other.
        # So that no run of unknown characters does either, the blank has to be known where runs are one token.
        self._by_word = not any(_CROSSING.search(p) for p in pieces) and (self._by_bytes or BLANK in self._letters)
        self._matcher = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._matcher.add_word(piece, (len(piece), score))
        if pieces:
            self._matcher.make_automaton()
        self._known: dict[str, int] = {}

    def _best(self, stretch: str) -> int:
        size = len(stretch)
        scores, counts = [0.0] + [-math.inf] * size, [0] * (size + 1)
        in_run = [False] * (size + 1)  # whether the best way to a position ends with an unknown character
        done = 0

        def finish(end: int) -> None:
            """Add the ways over unknown characters up to ``end``."""
            nonlocal done
            while done < end:
                letter = stretch[done]
                if letter not in self._letters:
                    score = scores[done] + self._unknown
                    if score > scores[done + 1]:
                        more = len(letter.encode()) if self._by_bytes else not in_run[done]
                        scores[done + 1], counts[done + 1], in_run[done + 1] = score, counts[done] + more, True
                done += 1

        # Matches come by end, the longest first.
        for last, (length, score) in self._matcher.iter(stretch) if len(self._matcher) else ():
            if done < last:
                finish(last)
            start = last + 1 - length
            score += scores[start]
            if score > scores[last + 1]:
                scores[last + 1], counts[last + 1] = score, counts[start] + 1
        finish(size)
        return counts[size]

    def count(self, text: str | None) -> int:
        """Tokens of a text; none for NULL and empty texts."""
        if not text:
            return 0
        marked = self._normalize(text)
        known, total = self._known, 0
        for stretch in _STRETCH.findall(marked) if self._by_word else [marked]:
            n = known.get(stretch)
            if n is None:
                n = self._best(stretch)
                if len(known) >= MEMORY:
                    known.clear()
                if len(stretch) <= 64:
                    known[stretch] = n
            total += n
        return total


def token_counts(docs: DataFrame, pieces: dict[str, float], model: bytes | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens`` and ``n_chars``.

    ``pieces`` and ``model`` are those of ``TokenCounter``.  NULL and empty texts have no tokens.
    """
    def run(batches):
        counter = TokenCounter(pieces, model)
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array([counter.count(t) for t in texts], pa.int64()),
                 pa.array([len(t or "") for t in texts], pa.int64())], names=["doc", "n_tokens", "n_chars"])

    counted = docs.select(id_key(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc long, n_tokens long, n_chars long")
    return counted.select(id_value("doc").alias(id_col), "n_tokens", "n_chars")

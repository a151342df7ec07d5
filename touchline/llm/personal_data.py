"""Finding personal data by anchors.

One Aho-Corasick pass per text reports the places where personal data can
sit: at-signs, plus signs, digits, URL schemes and words that announce an
account number.  A small parser for each kind then reads the exact boundaries
around its anchor and validates what it read.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import id_key, id_value, slices

# Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789.+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s\"'<>]+")
# What may stand between the announcing word and the number, then the number.
_ACCOUNT = re.compile(r"(?i:[\s-]?(?:number|nummer|no\.?|nr\.?|#))?(?i:\s{1,2}(?:is|ist|es|est)\b)?\s{0,2}[:=#]?\s{0,2}"
                      r"([A-Za-z0-9](?:[\x20-]?[A-Za-z0-9]){5,33})")
ACCOUNT_WORDS = ("iban", "account", "acct", "konto", "passport", "ssn")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    for sign, kind in (("@", "email"), ("+", "phone"), ("://", "url")):
        automaton.add_word(sign, kind)
    for word in ACCOUNT_WORDS:
        for spelling in (word, word.upper(), word.capitalize()):
            automaton.add_word(spelling, "account")
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _run_back(text: str, end: int, letters: frozenset, limit: int) -> int:
    """Start of the run of ``letters`` that ends before ``end``, not before ``limit``."""
    while end > limit and text[end - 1] in letters:
        end -= 1
    return end


def _is_iban(number: str) -> bool:
    moved = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _account(text: str, cue: int) -> tuple[int, int] | None:
    """The number that an announcing word ending at ``cue`` is followed by: an IBAN, or words that hold digits."""
    found = _ACCOUNT.match(text, cue)
    if not found:
        return None
    start, end = found.span(1)
    squeezed = re.sub(r"[\x20-]", "", found[1])
    if re.match(r"[A-Za-z]{2}[0-9]{2}", squeezed):
        while end > start:
            number = re.sub(r"[\x20-]", "", text[start:end])
            if 15 <= len(number) <= 34 and _is_iban(number):
                return start, end
            cut = max(text.rfind(" ", start, end), text.rfind("-", start, end))
            end = cut if cut > start else start
    digits = re.compile(r"[0-9](?:[\x20-]?[0-9]){5,}").match(text, start)
    return (start, digits.end()) if digits else None


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all personal data in code points, in order; kinds index ``KINDS``.

    Within a kind, spans are the leftmost ones that don't overlap; a span
    that fails validation is dropped and its text isn't read again.
    """
    spans = []
    after = dict.fromkeys(("email", "ip", "card", "phone", "url", "account"), 0)
    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= after["card"]:
                found = _CARD.match(text, last)
                after["card"] = found.end() if found else last + 1
                if found:
                    digits = found[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and _luhn(digits):
                        spans.append((last, 2, found.end()))
            if last >= after["ip"]:
                found = _IP.match(text, last)
                after["ip"] = (found or _DIGITS.match(text, last)).end()
                if found and all(len(p) <= 3 and int(p or 0) <= 255 for p in (g.lstrip("0") for g in found.groups())):
                    spans.append((last, 1, found.end()))
        elif anchor == "email":
            start = _run_back(text, last, _LOCAL, after["email"])
            found = _DOMAIN.match(text, last + 1) if start < last else None
            if found:
                spans.append((start, 0, found.end()))
                after["email"] = found.end()
        elif anchor == "phone":
            found = _PHONE.match(text, last) if last >= after["phone"] else None
            if found:
                after["phone"] = found.end()
                if 9 <= sum(c in "0123456789" for c in found[0]) <= 15:
                    spans.append((last, 3, found.end()))
        elif anchor == "url":
            start = _run_back(text, last - 2, _SCHEME, after["url"])
            found = _URL_REST.match(text, last + 1) if start < last - 2 else None
            if found:
                end = start + len(text[start:found.end()].rstrip(".,;:!?)"))
                spans.append((start, 4, end))
                after["url"] = found.end()
        elif last >= after["account"]:
            found = _account(text, last + 1)
            if found:
                spans.append((found[0], 5, found[1]))
                after["account"] = found[1]
    return sorted(spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``spans``, an array of ``(kind, start, end)``.

    Positions count code points, ends are exclusive.  NULL and empty texts
    have no spans.
    """
    def run(batches):
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in slices(batches):
            found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(t or "")]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(found, pa.list_(kind))], names=["doc", "spans"])

    found = docs.select(id_key(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc long, spans array<struct<kind: string, start: int, end: int>>")
    return found.select(id_value("doc").alias(id_col), "spans")


def span_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return personal_data(docs, id_col, text_col).select(
        id_col, *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

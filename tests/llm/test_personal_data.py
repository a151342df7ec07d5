"""Spans of personal data against plain regular expressions; all data here is made up for the test."""

import hashlib
import random
import re

from touchline.llm.personal_data import KINDS, find_spans, span_report


def luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def base_spans(text):
    out = [(m.start(), 0, m.end()) for m in
           re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]
    return sorted(out)


def test_base_spans_equal_the_regular_expressions():
    rng = random.Random(1)
    parts = ["a.b@c.de", "@", "+1 (555) 010-9999", "+", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1",
             "1.2.3.4.5", "256.1.1.1", " ", ".", "-", "x", "é", "٣", "7", "12", "000.1.2.3", "a@b@c.d", "%", "(", ")", "\n",
             "https://", "IBAN ", "account: "]
    for _ in range(30000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert [s for s in find_spans(text) if s[1] < 4] == base_spans(text), text


def test_added_kinds():
    text = "IBAN: DE89 3704 0044 0532 0130 00 and https://user:pw@example.org/a?b, account no. 1234-5678 x"
    found = {KINDS[k]: text[s:e] for s, k, e in find_spans(text) if k >= 4}
    assert found == {"url": "https://user:pw@example.org/a?b", "account": "1234-5678"}
    assert [text[s:e] for s, k, e in find_spans(text) if k == 5] == ["DE89 3704 0044 0532 0130 00", "1234-5678"]


def test_wordings_that_announce_an_account():
    for text, number in [("my iban is DE89 3704 0044 0532 0130 00.", "DE89 3704 0044 0532 0130 00"),
                         ("Kontonummer: 12345678", "12345678"), ("Account number is 12345678", "12345678"),
                         ("Meine Konto-Nr. ist 12345678", "12345678"), ("the account is closed", None),
                         ("ACCOUNT NO: 12-345-678 now", "12-345-678"), ("account island 12345678", None)]:
        assert [text[s:e] for s, k, e in find_spans(text) if k == 5] == ([number] if number else []), text


def test_report(spark):
    rows = [(1, "é a@b.co 10.1.1.1"), (2, None), (None, ""), (4, "word " * 50000 + "x@y.zz")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans", "2 AS doc")
    got = {r.doc_id: r for r in span_report(df).collect()}
    assert got[1].spans == "email:2:8,ip:9:17" and got[1].n_email == got[1].n_ip == 1
    assert got[1].base_sha256 == hashlib.sha256(b"email:2:8,ip:9:17").hexdigest()
    assert got[2].spans == got[None].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[4].n_email == 1
    assert span_report(df.where("doc_id = 0")).count() == 0

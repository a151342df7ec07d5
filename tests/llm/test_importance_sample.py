"""Documents drawn for their likeness to a target, against a plain version of the same rules."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from touchline.llm import importance_sample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_features(text, run_words=2):
    words = WORDS.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[i:i + k]) for k in range(1, run_words + 1) for i in range(len(words) - k + 1)]


def plain_sample(docs, target):
    corpus, wanted = Counter(), Counter()
    found = [(doc, *plain_features(text)) for doc, text in docs]
    for counts, features in [(corpus, f) for _, _, f in found] + [(wanted, plain_features(t)[1]) for t in target]:
        counts.update(crc32(f.encode()) % 10000 for f in features)
    s, t = corpus.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[i] + 1) * s / ((corpus[i] + 1) * t))) for i in range(10000)]
    rows = []
    for doc, n, features in found:
        weight = sum(gain[crc32(f.encode()) % 10000] for f in features) // max(len(features), 1)
        share = (int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([doc, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, n])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0], r[1]))
    for rank, row in enumerate(fit[:len(fit) * 25 // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_sample_matches_plain_version(spark):
    rng = random.Random(2)
    words = [f"{'Straße' if i % 5 else 'Word'}{i}" for i in range(300)] + ["É", "日本", "KK", "\x80"]
    docs = [(i, " ;- ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(400)]
    docs += [(5, "same id " * 20), (401, None), (402, ""), (403, "--- ..."), (None, "no id " * 15), (404, "copy " * 30), (405, "copy " * 30)]
    target = [" ".join(rng.choices(words[:40], k=50)) for _ in range(20)] + [None, ""]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS doc", "2 AS score", "3 AS rank", "4 AS buckets")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_sample.importance_sample(df, wanted).collect()
    assert Counter(map(tuple, got)) == plain_sample(docs, target)
    drawn = [r.doc_id for r in got if r.rank]
    assert len(drawn) == sum(plain_features(t)[0] >= 20 for _, t in docs) // 4
    empty = importance_sample.importance_sample(df.where("doc_id < 0"), wanted)
    assert empty.count() == 0


def test_longer_runs_and_texts_beyond_one_block(monkeypatch):
    monkeypatch.setattr(importance_sample, "_MATCHES", 7)
    text = "One two, three four-five six seven é eight " * 9
    n, hashes = importance_sample.text_features(text.encode(), 3, 1 << 20)
    words, features = plain_features(text, 3)
    assert n == words
    assert sorted(hashes.tolist()) == sorted(crc32(f.encode()) % (1 << 20) for f in features)

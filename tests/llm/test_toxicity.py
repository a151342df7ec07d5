"""Toxicity scoring on made-up documents with made-up insults."""

import random

import pytest

from touchline.llm import toxicity
from touchline.llm.toxicity import Lexicon, fold, learn_lexicon, toxicity_score


def test_folding_undoes_disguised_spellings():
    assert fold("L0SER") == fold("loser") == fold("1oser") == fold("lоsеr") == fold("ｌｏｓｅｒ")
    assert fold("$tup1d") == fold("STUPID")


def test_whole_words_count_outside_harmless_phrases():
    lexicon = Lexicon({fold("grub"): 3.0, fold("mudhead"): 4.0}, [fold("grub hunt")])
    hits = lexicon.hits(fold("Grub! grubs in a grub hunt, you MUDHEAD"))
    assert [(s, e, w) for s, e, w in hits] == [(0, 4, 3.0), (32, 39, 4.0)]
    assert lexicon.score("you grub") > lexicon.score("you grub " + "word " * 500) > lexicon.score("grub hunt")
    assert lexicon.score(None) == lexicon.score("") == lexicon.score("clean words")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    insults = ["grubface", "mudhead", "snotling", "wormbrain"]
    plain = [f"{a}{b}{c}" for a in ("ba", "ko", "mi") for b in ("ra", "tu", "le", "no") for c in ("s", "n", "x", "")]
    docs, labels = [], []
    for i in range(1200):
        toxic = i % 6 == 0
        words = rng.choices(plain, k=rng.randint(20, 200))
        for _ in range(rng.randint(2, 5) if toxic else 0):
            insult = rng.choice(insults)
            words.insert(rng.randrange(len(words)), insult.replace("o", "0").upper() if rng.random() < 0.3 else insult)
        if not toxic and i % 12 == 1:
            words.insert(5, "wormbrain soup")
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return docs + [(5000, None), (5001, ""), (5002, "bara " * 50000)], labels


def test_learned_lexicon_separates_held_out_documents(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string").selectExpr("*", "1 AS toxic", "2 AS signature")
    labels = spark.createDataFrame(corpus[1] + [(None, 1), (7, None), (8, 0)], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, labels.where("doc_id IS NULL OR doc_id % 4 != 2"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(lexicon).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    truth = dict(corpus[1])
    wrong = [d for d, t in truth.items() if d % 4 == 2 and (scores[d] >= toxicity.THRESHOLD) != bool(t)]
    assert len(wrong) <= 3
    assert max(scores[d] for d in (5000, 5001, 5002)) < toxicity.THRESHOLD


def test_no_labels_give_low_scores(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, labels)
    assert [r[0] < toxicity.THRESHOLD for r in docs.select(toxicity_score(lexicon)).collect()] == [True]
    assert docs.where("doc_id = 0").select(toxicity_score(lexicon)).count() == 0

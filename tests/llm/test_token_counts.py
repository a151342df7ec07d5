"""Token counts against a public unigram tokenizer with the same vocabulary."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, models

from touchline.llm import token_counts
from touchline.llm.token_counts import BLANK, TokenCounter, read_pieces, token_counts as count_tokens


def unigram(pieces):
    vocabulary = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", -1000.0) for b in range(256)] + list(pieces.items())
    return Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))


def plain_count(pieces, marked):
    """Every way to cut a short text, by recursion over starts."""
    lowest = min(pieces.values()) - token_counts.UNKNOWN_PENALTY
    best = {0: (0.0, 0)}
    for start in range(len(marked)):
        for end in range(start + 1, len(marked) + 1):
            piece = marked[start:end]
            if piece in pieces:
                way = (best[start][0] + pieces[piece], best[start][1] + 1)
            elif end == start + 1:
                way = (best[start][0] + lowest, best[start][1] + len(piece.encode()))
            else:
                continue
            if end not in best or way[0] > best[end][0]:
                best[end] = way
    return best[len(marked)][1]


def test_small_vocabularies_with_ties():
    rng = random.Random(2)
    for _ in range(300):
        letters = "abé" + BLANK
        pieces = {"".join(rng.choices(letters, k=rng.randint(1, 4))): -float(rng.randint(1, 6)) for _ in range(12)}
        counter = TokenCounter(pieces)
        for _ in range(20):
            text = "".join(rng.choices("abéx ", k=rng.randint(1, 12)))
            assert counter.count(text) == plain_count(pieces, BLANK + text.replace(" ", BLANK))


def unigram_model(pieces, by_bytes):
    """A SentencePiece file put together from given pieces, with the library's usual normalisation rules."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", escape_whitespaces=True,
                                                  remove_extra_whitespaces=True, add_dummy_prefix=True)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(rules.serialized_model_proto())
    del model.pieces[:]
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for b in range(256 if by_bytes else 0):
        model.pieces.add(piece=f"<0x{b:02X}>", score=0, type=kinds.BYTE)
    for piece, score in pieces.items():
        model.pieces.add(piece=piece, score=score)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = by_bytes
    return model.SerializeToString()


@pytest.mark.parametrize("by_bytes", [True, False])
@pytest.mark.parametrize("blank_known", [True, False])
def test_counts_equal_those_of_the_models_own_tokenizer(tmp_path, by_bytes, blank_known):
    rng = random.Random(7)
    parts = [BLANK + "ka", "ka", "lo", "mi", "tre", "sun", "ber", "no", "é", "k", "a", "l", "o", "loka", "misun"]
    vocabulary = {p: -rng.uniform(1, 9) for p in parts + [BLANK] * blank_known}
    model = unigram_model(vocabulary, by_bytes)
    (tmp_path / "small.model").write_bytes(model)
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = read_pieces(f"{tmp_path}/small.model")
    assert pieces == {p: tokenizer.get_score(tokenizer.piece_to_id(p)) for p in vocabulary}
    counter = TokenCounter(pieces, model)
    odd = ["  ", " ", "\t", "\n", "\u3000", "ｋａ", "ﬁ", "é", "e\u0301", "日本", "🙂", "x", "\x00", "\u200b", BLANK]
    for _ in range(3000):
        text = "".join(rng.choices(["ka", "lo", "mi", "tre", "sun", "ber", "no", " "] + odd, k=rng.randint(0, 15)))
        assert counter.count(text) == len(tokenizer.encode(text)), repr(text)


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_public_vocabulary_matches_the_tokenizer(spark, pieces):
    rng = random.Random(3)
    words = ["the", "Straße", "déjà", "tokenization", "x", "12345", "日本語", "\n", "", "…", "internationally", "🙂"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(200)]
    rows += [(900, None), (901, ""), (None, " "), (902, "long words " * 20000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS doc", "2 AS n_tokens")
    got = {r.doc_id: r.n_tokens for r in count_tokens(df, pieces).collect()}
    reference = unigram(pieces)
    for doc, text in rows[:200]:
        assert got[doc] == len(reference.encode(BLANK + text.replace(" ", BLANK)).ids), text
    assert got[900] == got[901] == 0 and got[None] >= 1 and got[902] >= 40000
    assert count_tokens(df.where("doc_id = -1"), pieces).count() == 0

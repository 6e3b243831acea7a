"""Token counts against the Unigram model of the tokenizers library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer, models, pre_tokenizers

from sensorcast.llm.unigram_counts import PieceCounter, count_tokens, unigram_vocabulary, vocabulary_path


def library(vocabulary: list[tuple[str, float]]) -> Tokenizer:
    tokenizer = Tokenizer(models.Unigram([("<unk>", vocabulary[-1][1]), *vocabulary], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    return tokenizer


def odd_texts() -> list[str]:
    rng = random.Random(4)
    texts = ["", " ", "a", "  a  b\n\nc ", "▁", "a▁b ▁▁ c▁", "日本語 の テキスト", "x\x1cy \x85z", "é" * 50, "🙂🙂 🙂a🙂", "a" * 3000]
    for alphabet in ("ab", "ab ", "the quick ", "añé🙂 \n▁x"):
        texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(100)]
    return texts


def test_small_vocabulary_with_ties():
    vocabulary = [("▁", -2.0), ("a", -1.0), ("aa", -2.0), ("ab", -2.0), ("b", -1.0), ("▁a", -3.0), ("ba", -2.0), ("aba", -3.0), ("c", -9.0)]
    counter, tokenizer = PieceCounter(vocabulary), library(vocabulary)
    for text in odd_texts():
        assert counter.text(text)[0] == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_public_vocabulary(spark):
    tokenizer = library(unigram_vocabulary(vocabulary_path()))
    texts = [None, *odd_texts()]
    got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)
    }


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0

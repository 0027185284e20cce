import math
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aforo.llm.lm import (
    END, ENDINGS, SMOOTHING, build_vocabulary, count_tokens, score_texts, scored_documents, token_parts, tokens, train_log_bilinear,
)

TEXTS = ["a b a", "A  c\n", None, "", "b b b d", "x y", "a b a"]


def test_base_score_equals_counting_by_hand(spark):
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") != 5).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in TEXTS]
    counts = Counter(t for n, own in enumerate(tokens) if n != 5 for t in own)
    total = sum(counts.values())
    for n, own in enumerate(tokens):
        expected = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert got[n].base_score == pytest.approx(expected)
        assert (got[n].n_tokens, got[n].n_known, got[n].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert got[n].score < 0


def test_tokens_are_lower_case_words_and_an_end():
    texts = ["", None, " ", "a", "  A\t\x0b b\r\nÉ\u00a0x ", "\x1c\x00 \x0c"]
    expected = [[word.decode() for word in [*(text or "").encode().lower().split(), END]] for text in texts]
    assert tokens(pa.array(texts)).to_pylist() == expected


def test_nothing_to_train_on(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, F.lit(False)).first()
    assert (row.n_known, row.train_tokens) == (0, 0)
    assert math.isfinite(row.score)


def test_probabilities_of_all_words_sum_to_one(spark):
    # 600 words, of which the frequent ones have vectors of their own.
    texts = [" ".join(f"w{n % (k + 1)}" for k in range(600)) for n in range(600)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    counts = count_tokens(docs)
    total = counts.agg(F.sum("n")).first()[0]
    known = {bytes(r.token): r.n for r in counts.collect()}
    assert known == Counter(chain.from_iterable([*text.encode().split(), END] for text in texts))
    vocabulary = build_vocabulary(counts, total)
    assert 0 < len(vocabulary.weights) - ENDINGS - 1 < len(known) - 1
    model = train_log_bilinear(docs, vocabulary, total)
    # Each word after the same two; then one unseen word for each group of endings.
    parts = token_parts(pa.array([part for word in known for part in (b"w1", b"w2", word, END)]), vocabulary, model)
    found = 10 ** (parts[1] + parts[2])[2::4]
    log_units = model.log_probabilities(*(np.full(ENDINGS, vocabulary.encode(pa.array([word]))[1][0]) for word in (b"w1", b"w2")), np.arange(ENDINGS) + 1)
    unseen = np.exp(log_units) * SMOOTHING / 10 ** vocabulary.log_shares[1 : ENDINGS + 1]
    assert found.sum() + unseen.sum() == pytest.approx(1, abs=1e-4)


def test_words_that_end_alike_are_told_apart(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "the king rules").otherwise("the ring shines").alias("text")
    )
    asked = ["the king rules", "the king shines", "the ring shines", "the ring rules"]
    docs = docs.union(spark.createDataFrame([(-1 - n, text) for n, text in enumerate(asked)], docs.schema))
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    assert got[-1].score > got[-2].score + 0.5
    assert got[-3].score > got[-4].score + 0.5
    assert got[-1].base_score == pytest.approx(got[-2].base_score)


def test_a_very_long_text_is_scored_whole(spark):
    docs = spark.createDataFrame([(1, "a b " * 300_000), (2, "a b")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.lit(True)).collect()}
    assert (got[1].n_tokens, got[1].n_known) == (600_001, 600_001)
    assert got[1].score > got[1].base_score


def test_no_documents(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


def test_context_helps_on_held_out_documents(spark, sf_mid):
    found = scored_documents(spark, sf_mid).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]

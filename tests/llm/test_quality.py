import random

import numpy as np
from pyspark.sql import functions as F

from aforo.llm.quality import CELLS, DIMENSIONS, ENTRIES, Network, TokenCells, add_neighbours, document_quality, pooled, score_quality
from aforo.llm.sampling import hash_sample


def test_held_out_documents_are_told_apart(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, sf_mid).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_a_word_vector_is_the_sum_of_its_neighbours_index_vectors():
    cells = TokenCells().of_text(b"one two, three")
    assert len(cells) == 4
    entries = np.arange(ENTRIES)[:, None] + np.zeros((ENTRIES, CELLS), dtype=np.int64), np.ones((ENTRIES, CELLS), dtype=np.int64)
    vectors = np.zeros(CELLS * DIMENSIONS, dtype=np.int64)
    add_neighbours(vectors, cells, entries)
    # The outer tokens have two neighbours within reach, the inner ones three.
    assert vectors.reshape(CELLS, DIMENSIONS)[cells][:, : ENTRIES + 1].tolist() == [[n] * ENTRIES + [0] for n in (2, 3, 3, 2)]


def test_long_texts_are_pooled_as_a_whole():
    draw = np.random.default_rng(1)
    vectors, cells = draw.normal(size=(CELLS, DIMENSIONS)), draw.integers(0, CELLS, 50_000)
    own = vectors[cells]
    expected = [own.mean(axis=0), own.std(axis=0), np.sqrt((np.diff(own, axis=0) ** 2).sum(axis=0) / len(cells))]
    assert np.allclose(pooled(cells, vectors), np.concatenate(expected))


def test_probabilities_are_calibrated():
    draw = np.random.default_rng(2)
    inputs = draw.normal(size=(4000, 8))
    # One label in five is wrong, so no probability should be far beyond four fifths.
    labels = ((inputs[:, 0] * inputs[:, 1] > 0) ^ (draw.random(4000) < 0.2)).astype(float)
    fresh = draw.normal(size=(4000, 8))
    chance = Network(inputs, labels).probabilities(fresh)
    right = np.where(chance > 0.5, fresh[:, 0] * fresh[:, 1] > 0, fresh[:, 0] * fresh[:, 1] <= 0)
    assert right.mean() > 0.85
    assert abs(np.maximum(chance, 1 - chance).mean() - (0.8 * right + 0.2 * ~right).mean()) < 0.06


def test_odd_rows_and_missing_labels(spark):
    words = [f"word{n}" for n in range(200)]
    rows = [(n, " ".join(random.Random(n).choices(words, k=30)) + ("" if n % 2 else " ###" * 20), 0.0) for n in range(200)]
    odd = [(900, None, 0.0), (901, "", 0.0), (902, "word1 " * 100_000, 0.0), (903, "\n", 0.0), (903, "again", 0.0), (None, "word2", 0.0)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*((n, n % 2) for n in range(200)), (900, None), (5000, 1)], "doc_id long, quality int")
    scored = score_quality(docs, labels, F.lit(True)).collect()
    assert len(scored) == 206 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score > 0.5) == r.doc_id % 2 for r in scored if (r.doc_id or 900) < 200) >= 195
    assert {r.score for r in score_quality(docs, labels.where("quality = 1"), F.lit(True)).collect()} == {1.0}
    assert {r.score for r in score_quality(docs, labels, F.lit(False)).collect()} == {0.5}
    assert score_quality(docs.where("doc_id = -1"), labels, F.lit(True)).count() == 0


def test_samples_are_the_rows_with_the_smallest_hashes(spark):
    rows = spark.range(50_000)
    expected = [r.id for r in rows.orderBy(F.xxhash64("id")).limit(100).collect()]
    assert [r.id for r in hash_sample(rows, 100, "id").collect()] == expected
    assert hash_sample(rows, 60_000, "id").count() == 50_000

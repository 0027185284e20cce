import numpy as np
from pyspark.sql import functions as F

from aforo.llm.letters import TRIPLES, letter_codes, letter_triples
from aforo.llm.toxicity import Restorer, TokenEvidence, reject_toxic, score_toxicity, toxic_documents


def test_disguises_are_undone():
    codes = letter_codes("you moron what a moron the morning more or less " * 20)
    restorer = Restorer(np.bincount(letter_triples(codes), minlength=TRIPLES).astype(float))
    assert {restorer.restore(word) for word in ("m0r0n", "mooooron", "m.o.r.o.n", "moron")} == {"moron"}


def test_disguises_reach_the_decoder_wherever_they_are():
    # Made up for the test.
    codes = letter_codes("you moron what a moron you bimbo a dumbass the morning more or less a class of you " * 20)
    restorer = Restorer(np.bincount(letter_triples(codes), minlength=TRIPLES).astype(float))
    evidence = TokenEvidence({"^moron$": 3.0, "^bimbo$": 3.0, "^dumbass$": 3.0, "^ass$": 3.0}, restorer)
    hidden = ["a m o r o n", "y o u m o r o n", "so m o r o n!", "bimb0", "(bimb0)!", "dumba$$", "dumba$$!", "m" + "o" * 60 + "ron", "m" + "." * 60 + "oron"]
    assert [text for text in hidden if evidence.of_text(text)[0] < 3] == []
    assert [text for text in ("a c l a s s", "more!", "(class)", "- - - - -", "1 2 3 4 5", "455", "x" * 50) if evidence.of_text(text)[0]] == []


def test_held_out_documents_are_told_apart(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "toxic")
    rows = toxic_documents(spark, sf_mid).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)


def test_odd_rows_and_missing_labels(spark):
    # Made up for the test.
    rows = [(n, f"plain words number {n}", "w") for n in range(100)] + [(n, f"you zorgblat {n}", "w") for n in range(100, 120)]
    docs = spark.createDataFrame([*rows, (190, None, "w"), (191, "", "w"), (192, "Z0RGBLAT!", "w"), (192, "again", "w")], "doc_id long, text string, word string")
    labels = spark.createDataFrame([(n, int(n >= 100)) for n in range(120)] + [(1000, None)], "doc_id long, toxic int")
    assert sorted(r.doc_id for r in reject_toxic(docs, labels).collect()) == [*range(100), 190, 191]
    assert score_toxicity(docs, labels, F.lit(True)).where("score >= 0.5 and doc_id = 192").count() == 1
    assert reject_toxic(docs, labels.where("toxic = 0")).count() == docs.count()
    # Mostly toxic labels that no word explains.
    assert reject_toxic(docs.where("doc_id < 100"), labels.withColumn("toxic", (F.col("doc_id") % 3 > 0).cast("int"))).count() == 100

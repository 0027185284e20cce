"""Score toxicity after undoing disguised spelling.

Writers hide words with look-alike signs (``m0r0n``), gaps (``m o r o n``) and
repeated letters (``mooooron``). A noisy channel turns a disguised token into a
lattice of the letters it may stand for, and Viterbi decoding picks the path
that a character language model finds likeliest. As the gaps of a spaced run
hide where its words end, its lattice has word breaks too. Words, plain or restored, are
then judged by the word forms that set toxic documents apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.langid import held_out_rows
from aforo.llm.letters import CODES, TRIPLES, code_table, letter_codes, letter_triples
from aforo.sources.storage import cut_lineage
from aforo.sources.tables import read_table

# Labelled documents whose words are learned from; the model's size follows from it.
LABELLED_SAMPLE = 20_000
# Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l",
}
# Log-probabilities of the channel: a sign in place of a letter, and one that only separates letters.
AS_LETTER, AS_GAP, AS_MARK = -1.0, -7.0, -1.0
# Letters by which whole words are told apart.
WHOLE = 30
# Letters of a word's beginning that stand for all its endings.
STEMS = range(5, 10)
# Toxic documents that a word form needs, beyond its share, to count half as much as it could.
PRIOR = 2.0
LEAST_EVIDENCE = 1.0
# Standard deviations by which a form's toxic documents must exceed their expected number; there
# are about a million forms, and chance favours some of them.
SIGNIFICANT = 5.0
HELD_TOKENS = 500_000
WORD = re.compile(r"[^\W\d_]+")
LETTER = re.compile(r"[^\W\d_]")
GAPPED = re.compile(r"(?<!\w)\S(?:[ .*_-]\S){3,}(?!\w)")
DISGUISED = re.compile(rf"[^\W\d_][\W\d_]+[^\W\d_]|[{re.escape(''.join(LOOKALIKES))}]|([^\W\d_])\1\1")
FOUND_SCHEMA = "form string, cell int, toxic long, clean long"


def word_forms(word: str) -> set[str]:
    """A word as a whole and by its beginnings, which endings leave alone."""
    return {f"^{word[:WHOLE]}$"} | {f"^{word[:n]}" for n in STEMS if n <= len(word)}


class Restorer:
    """Decodes disguised tokens under a letter model given by counts of letter triples."""

    def __init__(self, triples: np.ndarray):
        counts = triples.reshape(CODES, CODES, CODES) + 0.05
        self.model = np.log(counts / counts.sum(axis=2, keepdims=True))
        self.codes = code_table()

    def choices(self, token: str) -> Iterator[list[tuple[str, float]]]:
        """For each run of one sign, the letters it may stand for with their log-probabilities."""
        for run in re.finditer(r"(.)\1*", token, re.DOTALL):
            sign, length = run[1], len(run[0])
            if sign.isalpha():
                kept = [(sign * length, 0.0)] if length < 3 else [(sign, 0.0), (sign * 2, 0.0)]
            elif sign in LOOKALIKES:
                kept = [(letter * min(length, 2), AS_LETTER) for letter in LOOKALIKES[sign]] + [("", AS_GAP)]
            else:
                kept = [("", AS_MARK)]
            yield kept

    def _extend(self, paths: dict, kept: list[tuple[str, float]], join: Callable) -> dict:
        """The likeliest path to each pair of last letters, one step on."""
        ahead: dict = {}
        for (a, b), (score, word) in paths.items():
            for letters, channel in kept:
                x, y, total = a, b, score + channel
                for letter in letters:
                    code = int(self.codes[ord(letter)])
                    total += self.model[x, y, code]
                    x, y = y, code
                if (x, y) not in ahead or total > ahead[x, y][0]:
                    ahead[x, y] = total, join(word, letters)
        return ahead

    def endings(self, token: str, end: int) -> Iterator[str]:
        """The likeliest word behind a token, for each place from ``end`` on where it may stop."""

        def join(word: str, letters: str) -> str:
            return (word + letters)[:WHOLE]

        def likeliest() -> str:
            return max(self._extend(paths, [(" ", 0.0)], join).values())[1].strip()

        paths, at = {(0, 0): (0.0, "")}, 0
        for run, kept in zip(re.finditer(r"(.)\1*", token, re.DOTALL), self.choices(token)):
            if at >= end:
                yield likeliest()
            paths, at = self._extend(paths, kept, join), run.end()
            if all(len(word) == WHOLE for _, word in paths.values()):
                break
        yield likeliest()

    def restore(self, token: str) -> str:
        """The likeliest word behind a token, by its first ``WHOLE`` letters."""
        return next(self.endings(token, len(token)))

    def readings(self, token: str) -> set[str]:
        """The words behind a token, whose first and last signs may be letters or punctuation."""
        core = re.search(r"[^\W_](?:.*[^\W_])?", token, re.DOTALL)
        before = [run.start() for run in re.finditer(r"(.)\1*", token[: core.start()], re.DOTALL) if run[1] in LOOKALIKES]
        # An earlier start would make a word of more than WHOLE letters.
        starts = [*before[-WHOLE:], core.start()]
        return {word for start in starts for word in self.endings(token[start:], core.end() - start)}

    def spaced_words(self, signs: str) -> list[str]:
        """The likeliest words behind signs that stood apart, each of which may end a word."""
        paths: dict = {(0, 0): (0.0, None)}
        for run in re.finditer(r"(.)\1*", signs, re.DOTALL):
            (single,) = self.choices(run[1])
            kept = [(letters + end, channel) for letters, channel in single for end in ("", " ") if letters or not end]
            for at in range(len(run[0])):
                repeated = [("", 0.0)] if at and len(run[0]) > 2 else []
                paths = self._extend(paths, kept + repeated, lambda words, letters: (words, letters))
        # Paths are chains, so that long runs aren't copied at each step.
        chain, found = max(self._extend(paths, [(" ", 0.0)], lambda words, _: words).values(), key=lambda path: path[0])[1], []
        while chain:
            chain, letters = chain
            found.append(letters)
        return "".join(reversed(found)).split()


class TokenEvidence(dict):
    """For each token, the strongest toxic evidence in it and the word that holds it."""

    def __init__(self, weights: dict[str, float], restorer: Restorer):
        super().__init__()
        self.weights, self.restorer = weights, restorer

    def of_word(self, word: str) -> tuple[float, str]:
        return max((self.weights.get(s, 0.0) for s in word_forms(word)), default=0.0), word

    def of_hidden(self, word: str) -> tuple[float, str]:
        # Mail addresses and keys restore to some letters too, so a disguise must hide a whole known word.
        return self.weights.get(f"^{word[:WHOLE]}$", 0.0), word

    def __missing__(self, token: str) -> tuple[float, str]:
        found = [self.of_word(word) for word in WORD.findall(token)]
        if LETTER.search(token) and DISGUISED.search(token):
            found += map(self.of_hidden, self.restorer.readings(token))
        if len(self) > HELD_TOKENS:
            self.clear()
        self[token] = strongest = max(found, default=(0.0, ""))
        return strongest

    def of_text(self, text: str) -> tuple[float, str]:
        lower = text.lower()
        # Every other sign of a spaced run is a gap.
        gapped = {signs for match in GAPPED.findall(lower) if LETTER.search(signs := match[::2])}
        apart = {word for signs in gapped for word in self.restorer.spaced_words(signs)}
        found = [*map(self.__getitem__, gapped.union(lower.split())), *map(self.of_hidden, apart)]
        return max(found, default=(0.0, ""))


def _learn(docs: DataFrame, labels: dict[int, int]) -> tuple[dict[str, float], np.ndarray]:
    """Weights of word forms, from labelled documents, and counts of letter triples, from all."""
    sent = docs.sparkSession.sparkContext.broadcast(labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, triples = sent.value, np.zeros(TRIPLES, dtype=np.int64)
        forms: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes = letter_codes(text or "")
                if len(codes) > 2:
                    triples += np.bincount(letter_triples(codes), minlength=TRIPLES)
                if doc_id in known:
                    distinct = set(WORD.findall((text or "").lower()))
                    forms[known[doc_id]].update(set().union(*map(word_forms, distinct)))
        # Forms of clean documents alone can't be evidence, but another task may have them in toxic ones.
        both = list(forms[1].keys() | forms[0].keys())
        seen = np.flatnonzero(triples)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(both + [None] * len(seen), pa.string()),
                pa.array([None] * len(both) + seen.tolist(), pa.int32()),
                pa.array([forms[1][s] for s in both] + [0] * len(seen), pa.int64()),
                pa.array([forms[0][s] for s in both] + triples[seen].tolist(), pa.int64()),
            ],
            ["form", "cell", "toxic", "clean"],
        )

    toxic = sum(labels.values())
    share = toxic / max(1, len(labels) - toxic)
    evidence = F.log((F.col("toxic") + PRIOR) / (F.col("clean") * share + PRIOR))
    expected = (F.col("toxic") + F.col("clean")) * (toxic / len(labels))
    telling = (F.col("evidence") > LEAST_EVIDENCE) & (F.col("toxic") - expected > SIGNIFICANT * F.sqrt(expected))
    found = (
        docs.select("doc_id", "text")
        .mapInArrow(count, FOUND_SCHEMA)
        .groupBy("form", "cell")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("evidence", evidence)
        .where(F.col("cell").isNotNull() | telling)
        .select("form", "cell", "clean", "evidence")
        .toPandas()
    )
    cells = found[found["form"].isna()]
    triples = np.zeros(TRIPLES)
    triples[cells["cell"].to_numpy(dtype=np.int64)] = cells["clean"]
    weights = found[found["form"].notna()]
    return dict(zip(weights["form"], weights["evidence"])), triples


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and intercept of ``y`` on ``x`` with case counts ``n``, by Newton's method."""
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (n * (y - p)) - ridge * weights
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights = weights + step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, sample: int = LABELLED_SAMPLE) -> DataFrame:
    """The probability that each document is toxic.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1), and
    ``training`` says which labels may be learned from; other columns are
    ignored. Returns doc_id, score and word (the restored word with the strongest
    evidence; empty if there is none). A null text is an empty one. Without
    toxic and clean labels, all scores are 0.
    """
    known = labels.where(training & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    learned = {row.doc_id: int(row.toxic) for row in chosen.collect()}
    if len(set(learned.values())) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit("").alias("word"))
    sent = docs.sparkSession.sparkContext.broadcast(_learn(docs, learned))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, triples = sent.value
        evidence = TokenEvidence(weights, Restorer(triples))
        for batch in batches:
            found = [evidence.of_text(text or "") for text in batch.column(1).to_pylist()]
            columns = [pa.array([x for x, _ in found], pa.float64()), pa.array([word if x else "" for x, word in found], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "evidence", "word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = cut_lineage(
        docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, evidence double, word string")
    )
    cases = weighed.join(known, "doc_id").groupBy(F.round("evidence", 2).alias("x"), "toxic").count().toPandas()
    slope, intercept = fit_logistic(*(cases[c].to_numpy(dtype=float) for c in ("x", "toxic", "count")))
    score = 1 / (1 + F.exp(-(F.col("evidence") * slope + intercept)))
    return weighed.select("doc_id", score.alias("score"), "word")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder``, learning from the labels of the four fifths that aren't held out."""
    held_out = held_out_rows(5, 0)
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "word")


def reject_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without toxic ones; all labels are learned from.

    A document is toxic if its score is one half or more and a word of it says so, not just the
    share of toxic labels.
    """
    toxic = score_toxicity(docs, labels, F.lit(True)).where("score >= 0.5 and word != ''").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)

"""Tell good documents from bad ones by random-indexing word vectors and a small neural network.

Every token has a fixed random index vector with few entries that aren't zero. Its word
vector is the sum of the index vectors of its neighbours, over all documents, so
tokens used alike have vectors alike. A document is the mean and the spread of
its tokens' vectors, and how far they move from token to token, which shows repetition. A network with one hidden layer learns from labelled
documents which of them are good; labels that it hasn't seen set the temperature
at which its outputs are probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.bytetext import utf8_values
from aforo.llm.langid import held_out_rows
from aforo.llm.sampling import hash_sample
from aforo.sources.tables import read_table

# Labelled documents that the network is fitted to.
LABELLED_SAMPLE = 20_000
# Tokens are told apart by hash cell; the table of word vectors has one row for each.
CELLS = 1 << 16
DIMENSIONS = 32
# Entries of an index vector that aren't zero, and neighbours on either side that count.
ENTRIES, WINDOW = 4, 2
HELD_TOKENS = 1_000_000
HELD_VECTORS = 1 << 14
INPUTS = 3 * DIMENSIONS
HIDDEN, STEPS, DECAY = 32, 600, 1e-3
GOOD = 0.7
# Words, and runs of signs.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")


class TokenCells(dict):
    """The cell of each token. Cell 0 is kept free for the gaps between texts."""

    def __missing__(self, token: bytes) -> int:
        if len(self) > HELD_TOKENS:
            self.clear()
        self[token] = cell = crc32(token) % (CELLS - 1) + 1
        return cell

    def of_text(self, text: bytes) -> np.ndarray:
        found = TOKEN.findall(text)
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


def index_entries() -> tuple[np.ndarray, np.ndarray]:
    """For each cell, the dimensions in which its index vector isn't zero, and their signs."""
    draw = np.random.default_rng(12)
    places, signs = draw.integers(0, DIMENSIONS, (ENTRIES, CELLS)), draw.choice([-1, 1], (ENTRIES, CELLS))
    signs[:, 0] = 0
    return places, signs


def add_neighbours(vectors: np.ndarray, cells: np.ndarray, entries: tuple[np.ndarray, np.ndarray]) -> None:
    """Add to each token's vector, in the flat table ``vectors``, the index vectors of the tokens around it."""
    for apart in range(1, WINDOW + 1):
        for own, other in ((cells[:-apart], cells[apart:]), (cells[apart:], cells[:-apart])):
            for places, signs in zip(*entries):
                np.add.at(vectors, own * DIMENSIONS + places[other], signs[other])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The word vector of each cell, from the texts of all ``docs``, scaled to length 1 (0 if it never occurs)."""
    names = [f"d{at}" for at in range(DIMENSIONS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, entries, vectors = TokenCells(), index_entries(), np.zeros(CELLS * DIMENSIONS, dtype=np.int64)
        gap, held, n_held = np.zeros(WINDOW, dtype=np.int64), [], 0
        for batch in batches:
            for text in utf8_values(batch.column(0)):
                held += tokens.of_text(text), gap
                n_held += len(held[-2])
                if n_held > HELD_TOKENS:
                    add_neighbours(vectors, np.concatenate(held), entries)
                    held, n_held = [], 0
        if held:
            add_neighbours(vectors, np.concatenate(held), entries)
        table = vectors.reshape(CELLS, DIMENSIONS)
        seen = np.flatnonzero(table[1:].any(axis=1)) + 1
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *map(pa.array, table[seen].T)], ["cell", *names])

    schema = "cell int, " + ", ".join(f"{name} long" for name in names)
    totals = docs.select("text").mapInArrow(count, schema).groupBy("cell").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
    vectors = np.zeros((CELLS, DIMENSIONS), dtype=np.float32)
    found = totals[names].to_numpy(dtype=float)
    vectors[totals["cell"]] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)
    return vectors


def pooled(cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean and the spread of the vectors of a text's tokens, and the mean step from token to token; zeros if it has none."""
    total, squares, steps = np.zeros((3, DIMENSIONS))
    for first in range(0, len(cells), HELD_VECTORS):
        # The last token of the part before, if there is one, is where its first step starts.
        own = vectors[cells[max(first - 1, 0) : first + HELD_VECTORS]]
        steps += (np.diff(own, axis=0) ** 2).sum(axis=0)
        own = own[min(first, 1) :]
        total += own.sum(axis=0)
        squares += (own**2).sum(axis=0)
    n = max(len(cells), 1)
    return np.concatenate([total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0)), np.sqrt(steps / n)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """One hidden layer over scaled inputs, with a temperature for its output."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray):
        """Fit to three quarters of the rows (all, if those left over are of one kind), by Adam, and calibrate on the rest."""
        draw = np.random.default_rng(3)
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        self.weights = [
            draw.normal(0, 1 / np.sqrt(inputs.shape[1]), (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
            draw.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1),
        ]
        self.temperature = 1.0
        rest = np.arange(len(labels)) % 4 == 3
        apart = len(set(labels[rest])) == len(set(labels[~rest])) == 2
        self._fit(*(rows[~rest] if apart else rows for rows in (inputs, labels)))
        if apart:
            raw, known = self.raw(inputs[rest]), labels[rest]
            chances = [(_sigmoid(raw / t), t) for t in np.geomspace(0.25, 16, 61)]
            # The smoothed labels keep a faultless network from being infinitely sure.
            known = (known * (len(known) - 2) + 1) / len(known) if len(known) > 2 else known
            self.temperature = min((-(known * np.log(p) + (1 - known) * np.log(1 - p)).mean(), t) for p, t in chances)[1]

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = (inputs - self.mean) / self.scale
        hidden = np.maximum(scaled @ self.weights[0] + self.weights[1], 0)
        return scaled, hidden, hidden @ self.weights[2] + self.weights[3]

    def raw(self, inputs: np.ndarray) -> np.ndarray:
        return self._layers(inputs)[2]

    def _fit(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, STEPS + 1):
            scaled, hidden, raw = self._layers(inputs)
            error = (_sigmoid(raw) - labels) / len(labels)
            back = np.outer(error, self.weights[2]) * (hidden > 0)
            slopes = [scaled.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for at, (slope, (first, second)) in enumerate(zip(slopes, moments)):
                slope = slope + DECAY * self.weights[at]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                self.weights[at] = self.weights[at] - 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.raw(inputs) / self.temperature)


def _pool_texts(docs: DataFrame, vectors: np.ndarray, network: Network | None = None) -> DataFrame:
    """doc_id with score, the network's probability, or without a network with pooled, the inputs for one."""
    sent = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, (own, judge) = TokenCells(), sent.value
        for batch in batches:
            rows = np.array([pooled(tokens.of_text(text), own) for text in utf8_values(batch.column(1))])
            rows = rows.reshape(-1, INPUTS)
            result = pa.array(list(rows), pa.list_(pa.float32())) if judge is None else pa.array(judge.probabilities(rows), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), result], ["doc_id", name])

    name, type_ = ("pooled", "array<float>") if network is None else ("score", "double")
    return docs.select("doc_id", "text").mapInArrow(pool, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {name} {type_}")


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, sample: int = LABELLED_SAMPLE) -> DataFrame:
    """The probability that each document is good.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1), and
    ``training`` says which labels may be learned from; other columns are ignored.
    Returns doc_id and score for each row. A null text is an empty one, and texts without tokens are
    judged too. If all labels are equal, every score is that label; without labels it is one half.
    """
    known = labels.where(training & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = hash_sample(known.join(docs.select("doc_id"), "doc_id", "left_semi"), sample, "doc_id", "quality")
    quality = {row.doc_id: int(row.quality) for row in chosen.collect()}
    if len(set(quality.values())) < 2:
        return docs.select("doc_id", F.lit(float(next(iter(quality.values()), 0.5))).alias("score"))
    vectors = word_vectors(docs)
    ids = docs.sparkSession.createDataFrame([(doc_id,) for doc_id in quality], docs.select("doc_id").schema)
    examples = _pool_texts(docs.join(F.broadcast(ids), "doc_id", "left_semi"), vectors).toPandas()
    examples["hash"] = [crc32(str(doc_id).encode()) for doc_id in examples["doc_id"]]
    examples = examples.sort_values(["hash", "doc_id"])
    network = Network(np.stack(examples["pooled"]).astype(float), examples["doc_id"].map(quality).to_numpy(dtype=float))
    return _pool_texts(docs, vectors, network)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder``, learning from the labels of the three quarters that aren't held out."""
    held_out = held_out_rows(4, 2)
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))

"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts each word from vectors of the two before it. Words that are
common enough have vectors of their own; how many these are grows with the
corpus. The rest share ``ENDINGS`` vectors by their last two bytes, which in most
languages carry inflection; there, a word has its smoothed share of the
occurrences. Words are dealt into classes of equal size. The model predicts the
class, then the word within it, and both parts are normalised, so a text has a
probability at a cost that grows with the square root of the vocabulary.

One pass over the training texts counts all words. In a second, each task learns
from its texts by matrix products in numpy, and the tasks' models are averaged.
Scoring looks up frequent words in a broadcast table; the other words are joined
with the full counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.bytetext import utf8_values
from aforo.sources.storage import cut_lineage
from aforo.sources.tables import read_table

# A word has a vector if it makes up N**(2/3) / VECTORS of N tokens, so at most VECTORS * N**(1/3) words have one.
VECTORS = 256
# Counts are broadcast for words that make up one token in FREQUENT, so for that many words at most.
FREQUENT = 2_000_000
ENDINGS = 127
DIMENSIONS = 24
NOISE = 10
RATE = 0.1
# Tokens from which one step of training learns, and those that a task should learn from at least.
STEP, TASK_TOKENS = 16_384, 2_000_000
# Tokens whose choices are computed at a time, few enough for the processor's cache.
BLOCK = 2_048
SMOOTHING = 0.1
# Distinct words that a task holds before it hands on their counts.
HELD_WORDS = 1_000_000
# The token that ends a text; no word is empty.
END = b""


def tokens(texts: pa.Array) -> pa.ListArray:
    """For each text, its lower-case (A-Z) words between ASCII white space, then the end. A null text is an empty one."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    # What follows the last separator is empty, as the end is.
    closed = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
    return pc.ascii_split_whitespace(closed)


def token_stream(texts: pa.Array) -> pa.Array:
    """The tokens of all texts, one after the other."""
    return tokens(texts).flatten().cast(pa.binary())


def ending(word: bytes) -> int:
    """The unit, from 1, that a word without a vector of its own belongs to."""
    return 1 + zlib.crc32(word[-2:]) % ENDINGS if word else 0


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["token", "n"])

    for batch in batches:
        for text in utf8_values(batch.column(0)):
            counts.update(text.lower().split())
            counts[END] += 1
        if len(counts) > HELD_WORDS:
            yield rows()
            counts.clear()
    yield rows()


def count_tokens(texts: DataFrame) -> DataFrame:
    """(token, n): how often each token occurs in all rows of ``texts`` (text)."""
    return texts.select("text").mapInArrow(_count_batches, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Frequent words and the units that the model predicts.

    Unit 0 is the end, units 1 to ``ENDINGS`` stand for words without a vector, the others for one word each.
    """

    words: pa.Array  # frequent ones
    log_counts: np.ndarray  # log10 of the smoothed count of each of them
    units: np.ndarray  # the unit of each of them
    weights: np.ndarray  # smoothed occurrences of each unit
    log_shares: np.ndarray  # log10 of what the count of a word is divided by to get its share of its unit

    def encode(self, stream: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place in the vocabulary (-1: not frequent) and the unit of each token."""
        places = pc.index_in(stream, self.words).fill_null(-1).to_numpy().astype(np.int64)
        units = self.units[places]
        rare = np.flatnonzero(places < 0)
        # Few endings are different, so each is looked up once.
        last = pc.binary_slice(stream.take(pa.array(rare)), -2).dictionary_encode()
        units[rare] = np.array([ending(pair) for pair in last.dictionary.to_pylist()], np.int64)[last.indices.to_numpy()]
        return places, units


def build_vocabulary(counts: DataFrame, total: int) -> Vocabulary:
    """The vocabulary of ``counts`` (token, n), which add up to ``total``."""
    own = total ** (2 / 3) / VECTORS
    common = counts.where((F.col("n") >= min(own, total / FREQUENT)) | (F.col("token") == F.lit(END))).toArrow()
    n = common.column("n").to_numpy()
    # Neighbours in this order end alike and fall into one class.
    words = sorted(zip(common.column("token").to_pylist(), n.tolist()), key=lambda row: row[0][::-1])
    n = np.array([count for _, count in words], dtype=np.int64)
    single = np.array([bool(word) and count >= own for word, count in words], dtype=bool)
    units = np.array([ending(word) for word, _ in words] + [0], dtype=np.int64)
    units[:-1][single] = ENDINGS + 1 + np.arange(single.sum())
    weights = np.full(ENDINGS + 1 + single.sum(), SMOOTHING)
    weights[units[:-1][single]] += n[single]
    divisors = weights.copy()
    last = F.when(F.length("token") > 0, 1 + F.crc32(F.substring("token", -2, 2)) % ENDINGS).otherwise(0)
    shared = counts.where((F.col("n") < own) | (F.col("token") == F.lit(END))).groupBy(last.alias("unit"))
    for row in shared.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        weights[row.unit] += row.n
        divisors[row.unit] = row.n + SMOOTHING * (row.words + 1 if row.unit else 1)
    divisors[1 : ENDINGS + 1] = np.maximum(divisors[1 : ENDINGS + 1], SMOOTHING)
    return Vocabulary(pa.array([word for word, _ in words], pa.binary()), np.append(np.log10(n + SMOOTHING), 0.0), units, weights, np.log10(divisors))


class LogBilinear:
    """Predicts a unit by the product of its vector with the sum of both context vectors, each turned by the matrix of its position.

    ``state`` holds all that is learned: the vectors and biases that predict
    classes, then units; the context vectors; the two matrices.
    """

    def __init__(self, weights: np.ndarray):
        """An untrained model, which predicts units by their ``weights`` whatever the context."""
        self.size = size = int(np.ceil(np.sqrt(len(weights))))
        self.classes = -(-len(weights) // size)
        units = np.full((self.classes, size), 1e-30)
        units.ravel()[: len(weights)] = weights
        of_class = units.sum(axis=1, keepdims=True)
        # Noise is drawn by frequency: a class among all, a unit within its class.
        bias = np.log(np.concatenate([(of_class / of_class.sum()).ravel(), (units / of_class).ravel()])).astype(np.float32)
        self.log_noise = bias + np.float32(np.log(NOISE))
        self.context = len(bias)
        self.matrix = self.context + units.size
        draw = np.random.default_rng(7)
        self.state = draw.normal(0, 0.1, (self.matrix + 2 * DIMENSIONS, DIMENSIONS + 1)).astype(np.float32)
        self.state[: self.context, -1] = bias
        self.state[self.matrix :, :-1] += np.tile(np.eye(DIMENSIONS, dtype=np.float32), (2, 1))
        self.spread = np.zeros_like(self.state)

    def _history(self, earlier: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = np.ascontiguousarray(self.state[self.context : self.matrix, :-1])
        pair = np.concatenate([vectors.take(earlier, axis=0), vectors.take(before, axis=0)], axis=1)
        return pair, np.append(pair @ self.state[self.matrix :, :-1], np.ones((len(pair), 1), np.float32), axis=1)

    def _by_class(self, *stream: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The order of a stream's tokens by class, and each array of ``stream`` in it; the last one holds the tokens' units."""
        order = np.argsort((stream[-1] // self.size).astype(np.int16 if self.classes < 2**15 else np.int64), kind="stable")
        return order, [array.take(order) for array in stream]

    def _choices(self, units: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """The rows of ``state`` to choose from, the tokens that choose among them, and their choice: the class, then units by class.

        ``units`` are in the order of their classes.
        """
        classes, within = np.divmod(units, self.size)
        for first in range(0, len(units), BLOCK):
            some = slice(first, first + BLOCK)
            yield slice(0, self.classes), some, classes[some]
        bounds = np.searchsorted(classes, np.arange(self.classes + 1))
        for at in np.flatnonzero(np.diff(bounds)):
            some = slice(bounds[at], bounds[at + 1])
            first = self.classes + at * self.size
            yield slice(first, first + self.size), some, within[some]

    def log_probabilities(self, earlier: np.ndarray, before: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of each unit after the two before it."""
        order, (earlier, before, units) = self._by_class(earlier, before, units)
        _, history = self._history(earlier, before)
        found = np.zeros(len(units))
        ones = np.ones(max(self.size, self.classes), np.float32)
        for rows, some, choice in self._choices(units):
            scores = history[some] @ self.state[rows].T
            # Beyond the limit, exponentials would overflow.
            np.minimum(scores, 80, out=scores)
            chosen = scores[np.arange(len(choice)), choice]
            found[some] += chosen - np.log(np.exp(scores, out=scores) @ ones[: scores.shape[1]])
        logs = np.empty_like(found)
        logs[order] = found
        return logs

    def _move(self, rows: slice, slope: np.ndarray) -> None:
        width = slope.shape[1]
        self.spread[rows, :width] += slope**2
        self.state[rows, :width] += RATE * slope / np.sqrt(self.spread[rows, :width] + 1e-6)

    def learn(self, earlier: np.ndarray, before: np.ndarray, units: np.ndarray) -> None:
        """One step of noise-contrastive estimation: tell what was observed from ``NOISE`` times as much noise.

        As there are few choices at a time, expectations over the noise are exact.
        """
        _, (earlier, before, units) = self._by_class(earlier, before, units)
        pair, history = self._history(earlier, before)
        back = np.zeros_like(history)
        slope = np.zeros_like(self.state[: self.context])
        # Half the logarithm of the odds that a choice is real, not noise, is a product of its vector with the history.
        halves = self.state[: self.context] / 2
        halves[:, -1] -= self.log_noise / 2
        # The slope of a choice is its scale times twice its chance to be real, and what was missed if it was seen.
        scale = -np.exp(self.log_noise) / 2
        scaled = scale[:, None] * self.state[: self.context]
        for rows, some, choice in self._choices(units):
            own = history[some]
            # Twice the chance, in a form that can't overflow.
            real = own @ halves[rows].T
            np.tanh(real, out=real)
            real += 1
            seen = np.arange(len(choice)), choice
            chance = real[seen]
            real[seen] = chance + (1 - chance / 2) / scale[rows].take(choice)
            back[some] += real @ scaled[rows]
            slope[rows] += real.T @ own
        self._move(slice(0, self.context), scale[:, None] * slope)
        back = back[:, :-1]
        pull = back @ self.state[self.matrix :, :-1].T
        self._move(slice(self.matrix, None), pair.T @ back)
        words, pulls = np.concatenate([earlier, before]), np.concatenate([pull[:, :DIMENSIONS], pull[:, DIMENSIONS:]])
        n = self.matrix - self.context
        sums = [np.bincount(words, column, n) for column in np.ascontiguousarray(pulls.T, float)]
        self._move(slice(self.context, self.matrix), np.stack(sums, axis=1).astype(np.float32))


def contexts(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two units before each one in a stream of texts; ends stand before each text."""
    before = np.append(0, units[:-1])
    return np.where(before == 0, 0, np.append(0, before[:-1])), before


def train_log_bilinear(texts: DataFrame, vocabulary: Vocabulary, total: int) -> LogBilinear:
    """A model of ``texts`` (text), which hold ``total`` tokens.

    Each task starts from the same model and learns from all of its texts. What
    they have learned is averaged, weighted by tokens.
    """
    model = LogBilinear(vocabulary.weights)
    names = [f"d{at}" for at in range(DIMENSIONS + 1)]
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known, learned = LogBilinear(sent.value.weights), sent.value, 0
        for batch in batches:
            _, units = known.encode(token_stream(batch.column(0)))
            earlier, before = contexts(units)
            for first in range(0, len(units), STEP):
                step = slice(first, first + STEP)
                own.learn(earlier[step], before[step], units[step])
            learned += len(units)
        if learned:
            columns = [np.arange(len(own.state)), np.full(len(own.state), learned), *own.state.T.astype(float)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", "learned", *names])

    schema = "row long, learned long, " + ", ".join(f"{name} double" for name in names)
    learned = texts.select("text").coalesce(total // TASK_TOKENS + 1).mapInArrow(learn, schema)
    averages = (F.sum(F.col(name) * F.col("learned")) / F.sum("learned") for name in names)
    found = learned.groupBy("row").agg(*(average.alias(name) for name, average in zip(names, averages))).toPandas()
    model.state[found["row"]] = found[names]
    return model


def token_parts(stream: pa.Array, vocabulary: Vocabulary, model: LogBilinear) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a stream of texts: its place in the vocabulary, and two summands of its log10 probability.

    These are the logarithm of its smoothed count (0 if it isn't in the vocabulary), and the rest.
    """
    places, units = vocabulary.encode(stream)
    earlier, before = contexts(units)
    steps = [slice(first, first + STEP) for first in range(0, len(units), STEP)]
    logs = np.concatenate([model.log_probabilities(earlier[step], before[step], units[step]) for step in steps])
    return places, vocabulary.log_counts[places], logs / np.log(10) - vocabulary.log_shares[units]


def _score_batches(sent) -> callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            texts = tokens(batch.column(2))
            lengths = pc.list_value_length(texts).to_numpy().astype(np.int64)
            begins = np.cumsum(lengths) - lengths
            stream = texts.flatten().cast(pa.binary())
            places, log_counts, modelled = token_parts(stream, *sent.value)
            rare = np.flatnonzero(places < 0)
            owner = np.searchsorted(begins, rare, "right") - 1
            row, doc = batch.column(0).to_numpy(), batch.column(1)
            # White space is in no word, so the key of a text's own row meets no count.
            own_keys = [b" %d" % at for at in row]
            zeros = np.zeros(len(rare))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([row, row[owner]])),
                    pa.concat_arrays([doc, doc.take(pa.array(owner))]),
                    pa.concat_arrays([pa.array(own_keys, pa.binary()), stream.take(pa.array(rare))]),
                    pa.array(np.concatenate([lengths, zeros.astype(np.int64)])),
                    pa.array(np.concatenate([np.add.reduceat((places >= 0).astype(np.int64), begins), zeros.astype(np.int64)])),
                    pa.array(np.concatenate([np.add.reduceat(log_counts, begins), zeros])),
                    pa.array(np.concatenate([np.add.reduceat(modelled, begins), zeros])),
                ],
                ["row", "doc_id", "token", "n_tokens", "n_known", "log_counts", "modelled"],
            )

    return score


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which ``training`` holds.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row per
    document: doc_id, n_tokens (words and the end), n_known (tokens seen in
    training), train_tokens, base_score (smoothed word frequencies alone) and
    score (the log-bilinear model). A null text is an empty one. If nothing is
    left to train on, every token is unseen.
    """
    spark = docs.sparkSession
    counts = cut_lineage(count_tokens(docs.where(training)))
    total, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = build_vocabulary(counts, total)
    sent = spark.sparkContext.broadcast((vocabulary, train_log_bilinear(docs.where(training), vocabulary, total)))
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        _score_batches(sent),
        f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, token binary,"
        " n_tokens long, n_known long, log_counts double, modelled double",
    )
    # A text's own row has a token count; all other rows are one rare word each.
    rare = F.col("n_tokens") == 0
    summed = (
        parts.join(counts, "token", "left")
        .groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.col("n").isNotNull().cast("long")).alias("n_known"),
            F.sum(
                F.col("log_counts") + F.when(rare, F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).otherwise(F.lit(0.0))
            ).alias("log_counts"),
            F.sum("modelled").alias("modelled"),
        )
    )
    return summed.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (words + 1)))).alias("base_score"),
        (F.col("log_counts") + F.col("modelled")).alias("score"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of ``folder``; a tenth of them, by a checksum of the id, is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])

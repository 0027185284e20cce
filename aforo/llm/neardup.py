"""Group near-duplicate documents by weighted MinHash.

A document is the set of its five-word shingles, weighted by damped TF-IDF:
copies make their own shingles common, and by plain TF-IDF a large group of near
copies would look less alike than a small one. Improved consistent weighted
sampling draws ``BANDS * ROWS`` shingles such that two documents draw the same
one with their weighted Jaccard similarity as probability. Documents that agree
on a whole band are candidates, and their similarity is then computed from the
texts with the same weights.

A band shared by many documents gives no pairs among them: each is compared
with the least of them, which in a group of copies settles nearly all. Where
documents of one band are still in different groups, they are compared in
blocks of bounded size by matrix products, which return a few links that hold
each group together.

Texts are fetched last. Similar documents have similar total weights and draw
mostly the same shingles, so a short profile of each document, its weight and
a byte of each draw, rules out nearly all others first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.bytetext import utf8_values, words
from aforo.llm.components import connected_components
from aforo.llm.keyfilter import rows_with_key
from aforo.operators.joins import lookup_join_on
from aforo.sources.storage import cut_lineage
from aforo.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8, one pair in 5,000 agrees on none of 12 bands of 3.
BANDS, ROWS = 12, 3
# Document frequencies are kept by shingle hash; shingles that share a cell share their frequency.
FREQUENCY_CELLS = 1 << 18
# Two documents at a similarity of 0.8 agree on fewer of their 36 samples once in 30,000 pairs.
LEAST_AGREEING = 18
# Profiles that are compared with each other or another block at a time.
BLOCK_PROFILES = 2048
# Documents, and bytes of their texts, that are compared with each other or another block at a time.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 16_000_000
# Shingles of a block that are held as a matrix at a time.
COLUMNS = 4096
HELD_WORDS = 1_000_000


class WordNumbers(dict):
    """A checksum for each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        self[word] = number = crc32(word)
        return number


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_numbers(text: bytes, numbers: WordNumbers) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(numbers.__getitem__, found), np.uint64, len(found))


def shingles(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their counts; a text of fewer than five words is one shingle."""
    width = min(SHINGLE_WORDS, len(numbers))
    if not width:
        return numbers, np.zeros(0, dtype=np.int64)
    total = np.zeros(len(numbers) - width + 1, dtype=np.uint64)
    for at in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + numbers[at : at + len(total)] + np.uint64(1)
    return np.unique(_mixed(total), return_counts=True)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)


@cache
def _gamma_table() -> tuple[np.ndarray, np.ndarray]:
    """2^16 draws of a Gamma(2, 1) variable, and the logarithms of as many others."""
    draw = np.random.default_rng(5)
    return draw.gamma(2, 1, 1 << 16), np.log(draw.gamma(2, 1, 1 << 16))


def weighted_samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` consistent weighted samples of a weighted set, as 64-bit numbers."""
    gamma, log_gamma = _gamma_table()
    log_weights = np.log(weights)
    taken = np.empty(BANDS * ROWS, dtype=np.uint64)
    step = max(1, (1 << 18) // len(hashes))
    for first in range(0, len(taken), step):
        salts = _mixed(np.arange(first + 1, min(first + step, len(taken)) + 1, dtype=np.uint64))[:, None]
        draws = _mixed(hashes[None] ^ salts)
        r = gamma[draws & np.uint64(0xFFFF)]
        beta = (draws >> np.uint64(32)) * 2.0**-32
        level = np.floor(log_weights / r + beta)
        rank = log_gamma[(draws >> np.uint64(16)) & np.uint64(0xFFFF)] - r * (level - beta + 1)
        best = rank.argmin(axis=1)
        at = np.arange(len(best))
        taken[first : first + len(best)] = hashes[best] ^ _mixed(level[at, best].astype(np.int64).astype(np.uint64))
    return taken


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in samples.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.astype(np.int64)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], idf: np.ndarray) -> float:
    """Sum of the lesser over sum of the greater TF-IDF weights of two shingle sets."""
    both, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = (np.minimum(a[1][in_a], b[1][in_b]) * idf[_cells(both)]).sum()
    total = (a[1] * idf[_cells(a[0])]).sum() + (b[1] * idf[_cells(b[0])]).sum()
    return float(shared / (total - shared)) if total else 0.0


def spanning_links(sets: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links between similar sets, as few as connect all that links between them could.

    A shingle that occurs n times counts as n elements, so the lesser of two
    weights is the weight of the elements in both, and a product of matrices
    gives it for all sets at once.
    """
    keys, owners, weights = [], [], []
    for owner, (hashes, counts) in enumerate(sets):
        each = np.repeat(hashes, counts)
        turn = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
        keys.append(each + turn.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        owners.append(np.full(len(each), owner))
        weights.append(idf[_cells(each)])
    total = np.array([own.sum() for own in weights])
    elements, column, met = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(met[column] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    owner, root = np.concatenate(owners)[shared], np.sqrt(np.concatenate(weights)[shared]).astype(np.float32)
    column = np.cumsum(np.append(0, np.diff(column[shared]) > 0)) if len(shared) else column[shared]
    both = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        matrix = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        matrix[owner[part], column[part] - first] = root[part]
        both += matrix @ matrix.T
    similar = both >= similarity * (total[:, None] + total[None] - both)
    links, waiting = [], np.ones(len(sets), dtype=bool)
    for start in range(len(sets)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(similar[at] & waiting)
            waiting[found] = False
            links += [(at, int(other)) for other in found]
            reached += found.tolist()
    return links


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The IDF of every frequency cell, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, cells = WordNumbers(), np.zeros(FREQUENCY_CELLS + 1, dtype=np.int64)
        for batch in batches:
            found = [_cells(shingles(word_numbers(text, numbers))[0]) for text in utf8_values(batch.column(0))]
            cells[:-1] += np.bincount(np.concatenate(found), minlength=FREQUENCY_CELLS)
            cells[-1] += len(found)
        seen = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(cells[seen])], ["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = np.zeros(FREQUENCY_CELLS + 1)
    cells[found["cell"]] = found["n"]
    return np.log1p((cells[-1] + 1) / (cells[:-1] + 1))


def damped(idf: np.ndarray) -> np.ndarray:
    """Weights of shingles, for samples and comparisons: the rarest shingles count half as much again as those in every text."""
    return 1 + idf / (2 * idf.max())


def _signatures(docs: DataFrame, damped_idf: Broadcast) -> DataFrame:
    """Key, size, profile (weight and samples) and bands of every document with a word; texts of the same words share text_key."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights = WordNumbers(), damped_idf.value
        for batch in batches:
            ids, keys, sizes, totals, profiles, bands = [], [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                own = word_numbers(text, numbers)
                if not len(own):
                    continue
                hashes, counts = shingles(own)
                ids.append(doc_id)
                keys.append(blake2b(own.tobytes(), digest_size=16).digest())
                sizes.append(len(text))
                own_weights = counts * weights[_cells(hashes)]
                samples = weighted_samples(hashes, own_weights)
                totals.append(float(own_weights.sum()))
                profiles.append(_mixed(samples).astype(np.uint8).tobytes())
                bands.append(band_keys(samples))
            flat = pa.array(np.concatenate(bands) if bands else np.zeros(0, dtype=np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * BANDS), flat)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                    pa.array(totals, pa.float64()), pa.array(profiles, pa.binary()), lists,
                ],
                ["doc_id", "text_key", "size", "weight", "samples", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, text_key binary, size long, weight double, samples binary, bands array<long>"
    )


def plausible(weights: tuple[np.ndarray, np.ndarray], samples: tuple[np.ndarray, np.ndarray], similarity: float) -> np.ndarray:
    """Whether pairs of profiles, given by arrays that broadcast, may belong to texts that are similar enough.

    No similarity exceeds the ratio of the total weights; the samples' agreement estimates it.
    """
    agreeing = np.zeros(np.broadcast_shapes(*(w.shape for w in weights)), dtype=np.uint8)
    for at in range(BANDS * ROWS):
        agreeing += samples[0][..., at] == samples[1][..., at]
    return (agreeing >= LEAST_AGREEING) & (np.minimum(*weights) >= similarity * (1 - 1e-9) * np.maximum(*weights))


def _profile_columns(rows: pa.RecordBatch | pa.Table, end: str = "") -> tuple[np.ndarray, np.ndarray]:
    samples = np.frombuffer(b"".join(rows.column(f"samples{end}").to_pylist()), dtype=np.uint8)
    return rows.column(f"weight{end}").to_numpy(), samples.reshape(-1, BANDS * ROWS)


def _plausible_pairs(pairs: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """The rows (u, v) of ``pairs`` that the profiles (doc_id, weight, samples) don't rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (weight_u, samples_u), (weight_v, samples_v) = (_profile_columns(batch, end) for end in ("_u", "_v"))
            kept = plausible((weight_u, weight_v), (samples_u, samples_v), similarity)
            yield batch.select(["u", "v"]).filter(pa.array(kept))

    for end in ("u", "v"):
        own = profiles.select(F.col("doc_id").alias(end), F.col("weight").alias(f"weight_{end}"), F.col("samples").alias(f"samples_{end}"))
        pairs = pairs.join(own, end)
    return pairs.mapInArrow(compare, "u long, v long")


def _verified(pairs: DataFrame, docs: DataFrame, idf: Broadcast, similarity: float) -> DataFrame:
    """The rows (u, v) of ``pairs`` whose texts are similar enough. Only texts in pairs are shuffled."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights = WordNumbers(), idf.value
        for batch in batches:
            last, last_set, kept = None, None, []
            for v, text_u, text_v in zip(batch.column(1).to_pylist(), *(utf8_values(batch.column(c)) for c in (2, 3))):
                if v != last:
                    last, last_set = v, shingles(word_numbers(text_v, numbers))
                kept.append(weighted_jaccard(shingles(word_numbers(text_u, numbers)), last_set, weights) >= similarity)
            yield batch.select(["u", "v"]).filter(pa.array(kept, pa.bool_()))

    named = pairs.select(F.col("u").alias("id")).unionByName(pairs.select(F.col("v").alias("id"))).distinct()
    texts = rows_with_key(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id", named)
    with_u = pairs.join(texts.select(F.col("id").alias("u"), F.col("text").alias("text_u")), "u")
    with_both = with_u.join(texts.select(F.col("id").alias("v"), F.col("text").alias("text_v")), "v")
    return with_both.select("u", "v", "text_u", "text_v").mapInArrow(compare, "u long, v long")


def _open_bands(members: DataFrame, components: DataFrame) -> DataFrame:
    """(band, doc_id, size, component): the ``members`` (band, doc_id, size) of bands that hold several components.

    Of bands with the same members, one is enough.
    """
    labelled = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    several = (
        labelled.groupBy("band")
        .agg(
            F.min("component").alias("a"),
            F.max("component").alias("b"),
            F.count("*").alias("n"),
            F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"),
        )
        .where("a < b")
        .groupBy("members", "n")
        .agg(F.min("band").alias("band"))
    )
    return labelled.join(several.select("band"), "band")


def _by_block_pairs(members: DataFrame, most: Column) -> DataFrame:
    """``members`` (band, doc_id, size), once for each pair of blocks of their band that holds them.

    ``most`` says how many blocks the members of a band need. All members of a block are in
    its pairs, so any two members of a band meet.
    """
    blocks = members.groupBy("band").agg(F.ceil(most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    # Few bands need several blocks, but those may hold a third of all documents.
    placed = lookup_join_on(members, blocks.where("blocks > 1"), ["band"], "left")
    return placed.withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(*members.columns, F.explode(pairs).alias("pair"))


def _in_question(members: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """The rows (band, doc_id, size) of ``members`` whose profile is like that of a member in another component."""

    def compare(block: pa.Table) -> pa.Table:
        (weights, samples), component = _profile_columns(block), block.column("component").to_numpy()
        apart = component[:, None] != component[None]
        like = plausible((weights[:, None], weights[None]), (samples[:, None], samples[None]), similarity)
        return block.select(["band", "doc_id", "size"]).filter(pa.array((apart & like).any(axis=1)))

    placed = _by_block_pairs(members, F.count("*") / BLOCK_PROFILES)
    found = placed.join(profiles.select("doc_id", "weight", "samples"), "doc_id").groupBy("band", "pair")
    return found.applyInArrow(compare, "band long, doc_id long, size long").distinct()


def _linked_in_blocks(members: DataFrame, docs: DataFrame, idf: Broadcast, similarity: float) -> DataFrame:
    """Links (u, v) that connect the similar documents of each band, from ``members`` (band, doc_id, size)."""

    def compare(block: pa.Table) -> pa.Table:
        numbers, ids = WordNumbers(), block.column("doc_id").to_pylist()
        sets = [shingles(word_numbers(text, numbers)) for text in utf8_values(block.column("text").combine_chunks())]
        links = spanning_links(sets, idf.value, similarity)
        return pa.table({"u": pa.array([ids[a] for a, _ in links], pa.int64()), "v": pa.array([ids[b] for _, b in links], pa.int64())})

    placed = _by_block_pairs(members, F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_BYTES))
    texts = rows_with_key(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", members.select("doc_id").distinct())
    texts = texts.dropDuplicates(["doc_id"])
    return placed.select("doc_id", "band", "pair").join(texts, "doc_id").groupBy("band", "pair").applyInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose shingles have a weighted Jaccard similarity of ``similarity`` or more.

    ``docs`` has doc_id (an integer) and text; other columns are ignored. Groups
    are transitive. Returns a row per document: doc_id, class_id (the least
    doc_id of its group), class_size and kept (it is that least one). Texts
    without words, null ones too, are in a class of their own. Rows that share a
    doc_id are taken for one document. A row without a doc_id is kept, in a class
    of its own with a null class_id.
    """
    spark, named = docs.sparkSession, docs.where("doc_id is not null")
    weights = spark.sparkContext.broadcast(damped(inverse_frequencies(docs)))
    signed = cut_lineage(_signatures(named, weights))
    # Documents of the same words are one from here on.
    same = signed.groupBy("text_key").agg(F.min_by(F.struct("size", "weight", "samples", "bands"), "doc_id").alias("of"), F.min("doc_id").alias("doc_id"))
    texts = cut_lineage(same.select("text_key", "doc_id", "of.*"))
    members = texts.select(F.explode("bands").alias("band"), "doc_id", "size")
    crowded = members.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(members.join(crowded.select("band", "least"), "band"))
    stars = members.where("doc_id > least").select(F.col("doc_id").alias("u"), F.col("least").alias("v")).distinct()
    edges = cut_lineage(_verified(cut_lineage(_plausible_pairs(stars, texts, similarity)), docs, weights, similarity))
    # The least document of a band has met all others.
    rest = cut_lineage(_open_bands(members.where("doc_id > least").drop("least"), connected_components(edges)))
    rest = cut_lineage(_in_question(rest, texts, similarity))
    edges = edges.unionByName(cut_lineage(_linked_in_blocks(rest, docs, weights, similarity)))
    components = connected_components(edges)
    same_words = signed.select("doc_id", "text_key").join(texts.select("text_key", F.col("doc_id").alias("node")), "text_key")
    classes = (
        same_words.join(components, "node", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("component", "node")).alias("class_id"))
    )
    labelled = docs.select(F.col("doc_id").cast("long")).join(classes, "doc_id", "left")
    labelled = labelled.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    sizes = labelled.groupBy("class_id").agg(F.count("*").alias("class_size")).where("class_size > 1")
    # A class may hold a third of all rows, so its size is looked up in many tasks.
    return lookup_join_on(labelled, sizes, ["class_id"], "left").select(
        "doc_id",
        "class_id",
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without documents that repeat one with a smaller doc_id."""
    repeated = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of ``folder``."""
    return near_duplicates(read_table(spark, folder, "documents"))

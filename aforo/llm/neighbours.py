"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order. Vectors near each
other see the pivots in a similar order, so the footrule distance between two
orders (the sum of the pivots' rank differences) tells which rows are worth an
exact comparison. The index is sharded: each batch of rows posts its distinct
vectors in one inverted file per pivot, and a query adds up ranks over the files
of its own pivots. Copies of a vector take one place in the comparison, so a
large group of them crowds out neither its own members nor other rows. Queries reach the shards in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.sources.tables import read_table

# Pivots are a sample of the vectors; every vector is indexed by its nearest PREFIX of them.
PIVOTS = 512
PREFIX = 128
# Distinct vectors of a shard that are compared exactly: this share of its rows, or so many at least.
RERANK_SHARE = 0.05
RERANK_LEAST = 400
# Queries that are sent to every task at a time.
QUERY_BLOCK = 50_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the rows that can be compared.

    Left out are null ids, vectors that are null, empty, zero or hold null or
    non-finite components, and those of another length than most vectors have.
    """
    numbers = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and x > double('-Infinity') and x < double('Infinity'))"
    )
    lengths = numbers.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return numbers.where(F.size("embedding") == (lengths.length if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :prefix]


class Shard:
    """The inverted files of a batch of vectors, with one entry for all rows of equal vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        # Adding 0 makes -0.0 the same bytes as 0.0.
        whole = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1])))
        _, first, entry = np.unique(whole.reshape(-1), return_index=True, return_inverse=True)
        by_entry = np.lexsort((ids, entry))
        self.ids, self.starts = ids[by_entry], np.searchsorted(entry[by_entry], np.arange(len(first) + 1))
        self.vectors, self.prefix = vectors[first], prefix
        order = _nearest_pivots(self.vectors, pivots, prefix)
        posted = np.argsort(order, axis=None, kind="stable")
        self.entries, self.ranks = posted // order.shape[1], (posted % order.shape[1]).astype(np.int32)
        self.ends = np.searchsorted(order.reshape(-1)[posted], np.arange(len(pivots) + 1))

    def by_footrule(self, order: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` entries with the least footrule distance to a query's pivot order, and all that tie with the last.

        A pivot that is missing from a prefix counts as ranked right after it. With
        prefixes of one length, the distance is a constant less twice this sum over
        the shared pivots: how far the later of both ranks is from the end.
        """
        shared = np.zeros(len(self.vectors), dtype=np.int32)
        for rank, pivot in enumerate(order):
            posting = slice(self.ends[pivot], self.ends[pivot + 1])
            shared[self.entries[posting]] += self.prefix - np.maximum(self.ranks[posting], rank)
        if most >= len(shared):
            return np.arange(len(shared))
        return np.flatnonzero(shared >= np.partition(shared, -most)[-most])

    def nearest(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int, most: int) -> tuple:
        """Ids and exact distances of the ``k`` nearest rows among the best by footrule."""
        entries = self.by_footrule(order, most)
        distance = np.sqrt(((self.vectors[entries] - query) ** 2).sum(axis=1))
        if len(entries) > k + 1:
            # One entry more than asked for, as the query may be alone in its own.
            near = distance <= np.partition(distance, k)[k]
            entries, distance = entries[near], distance[near]
        rows = [self.ids[self.starts[entry] : self.starts[entry + 1]] for entry in entries]
        rows = [ids[ids != query_id][:k] for ids in rows]
        ids, distance = np.concatenate(rows), np.repeat(distance, [len(own) for own in rows])
        best = np.lexsort((ids, distance))[:k]
        return ids[best], distance[best]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    pivots: int = PIVOTS,
    prefix: int = PREFIX,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Both have vec_id and embedding; other columns are ignored. Returns query_id,
    rank (from 1), vec_id and score (the Euclidean distance in double
    precision), ties to the smaller vec_id. A row is no neighbour of the query
    with its own id. Rows that ``usable_vectors`` leaves out take no part. With
    fewer than ``k`` other rows, all are returned.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    asked = usable.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("embedding").collect()
    centres = np.array([row.embedding for row in sample])
    prefix = min(prefix, len(centres))
    blocks = 1 + asked.count() // query_block
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(
            (centres, np.array([r.vec_id for r in own], dtype=np.int64), np.array([r.embedding for r in own]))
        )

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            centres, query_ids, asked_vectors = sent.value
            orders = _nearest_pivots(asked_vectors, centres, prefix) if len(query_ids) else ()
            for batch in batches:
                if not len(query_ids) or not batch.num_rows:
                    continue
                shard = Shard(batch.column(0).to_numpy(), _matrix(batch.column(1)), centres, prefix)
                most = max(RERANK_LEAST, k + 1, int(RERANK_SHARE * batch.num_rows))
                hits = [shard.nearest(i, q, o, k, most) for i, q, o in zip(query_ids, asked_vectors, orders)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, [len(ids) for ids, _ in hits])),
                        pa.array(np.concatenate([ids for ids, _ in hits])),
                        pa.array(np.concatenate([distance for _, distance in hits])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

        rows = usable.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
            search, "query_id long, vec_id long, score double"
        )
        found = rows if found is None else found.unionByName(rows)
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors for every hundredth vector of ``embeddings``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))

"""Mix sources to target weights without sorting documents.

Each source gets a budget of words. A document's place in its source is a hash
of its id, so "take documents up to the budget" means finding one threshold in
hash order. The words of each source are summed by hash bucket, the bucket in
which the budget ends is found from the running sum, and only that bucket is
split into finer buckets, and so on. Thresholds are nested: a larger budget
takes a superset of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.sources.storage import cut_lineage
from aforo.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Bits of the hash that each histogram resolves; 2^10 buckets a source and level.
LEVEL_BITS = 10
LEVELS = 4
# One row for each of so many sources takes about a megabyte.
BROADCAST_SOURCES = 10_000


def source_targets(totals: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Word targets of sources, given one row (source, source_size) for each.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words by weight. No target exceeds ``most`` times its
    source; what that leaves over goes to the others by weight. All targets
    follow from one water level: a source gets ``weight * level`` or its limit.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    fullest = Window.orderBy("fill", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    budget = F.sum("source_size").over(everything) * F.lit(share)
    limited = (
        totals.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("budget", budget)
    )
    left = F.col("budget") - F.coalesce(F.sum("limit").over(fullest), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fullest), F.lit(0.0))
    return (
        limited.withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which its documents hold ``need`` words.

    ``sized`` has (source_key, place, size) with ``place`` a hash of
    ``LEVELS * LEVEL_BITS`` bits; ``budgets`` has (source_key, need). Returns
    (source_key, threshold). The document on the threshold is taken when that
    brings the sum nearer to the budget.
    """
    running = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut = budgets.select("source_key", "need", F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        shift = (LEVELS - level) * LEVEL_BITS
        inside = sized.join(cut, "source_key").where(F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix"))
        histogram = inside.groupBy("source_key", "need", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("size").alias("words")
        )
        before = histogram.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        cut = (
            before.where(F.col("before") <= F.col("need"))
            .groupBy("source_key")
            .agg(F.max_by(F.struct("need", "before", "bucket", "words"), "bucket").alias("end"))
            .select(
                "source_key",
                (F.col("end.need") - F.col("end.before")).alias("need"),
                F.col("end.bucket").alias("prefix"),
                F.col("end.words").alias("words"),
            )
        )
    return cut.select(
        "source_key", (F.col("prefix") + (F.col("need") * 2 >= F.col("words")).cast("long")).alias("threshold")
    )


def _source_key(source: Column) -> Column:
    """The source as a join key; a null source has one too."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _place(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - LEVELS * LEVEL_BITS)


def _size(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_shares(sized: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """What the mix takes of each source of ``sized`` (source, source_key, place, size).

    Returns source_key, source_size, target, repeats (how often all documents are
    taken) and threshold (the hash below which they are taken once more; may be null).
    """
    totals = sized.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = cut_lineage(
        source_targets(totals, weights, share, most)
        .withColumn("source_key", _source_key(F.col("source")))
        .withColumn("repeats", repeats)
        .withColumn("need", F.col("target") - F.col("repeats") * F.col("source_size"))
        .drop("source")
    )
    thresholds = hash_thresholds(sized, targets.where("need > 0").select("source_key", "need"))
    shares = cut_lineage(targets.join(thresholds, "source_key", "left").drop("need"))
    return F.broadcast(shares) if shares.count() <= BROADCAST_SOURCES else shares


def _copies(place: Column) -> Column:
    return F.col("repeats") + F.coalesce((place < F.col("threshold")).cast("long"), F.lit(0))


def _sized(docs: DataFrame) -> DataFrame:
    source = F.col("source")
    return cut_lineage(
        docs.select(
            "doc_id", source, _source_key(source).alias("source_key"), _size(F.col("text")).alias("size"),
            _place(F.col("doc_id")).alias("place"),
        )
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: int = 2
) -> DataFrame:
    """How often a mix takes each document so that sources meet their targets.

    ``docs`` needs doc_id, source and text; other columns are ignored. Returns
    doc_id, size (words; 0 for a null text), source_size, target (of the
    document's source) and taken (words taken, repeats counted). A target above
    its source's size repeats every document; the rest of the budget repeats
    (or, below the source's size, takes) those below the source's threshold.
    Rows with equal doc_id are taken alike. Null sources count as one source.
    Without rows the result is empty.
    """
    sized = _sized(docs)
    return sized.join(source_shares(sized, weights, share, most), "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("place"))).alias("taken")
    )


def take_mix(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """The rows of ``docs`` that the mix takes, all columns, with copies: how often each is to be read.

    A column of that name that ``docs`` has is replaced.
    """
    docs = docs.drop("copies")
    shares = source_shares(_sized(docs), weights, share, most)
    held = docs.select(F.struct("*").alias("doc"), _source_key(F.col("source")).alias("source_key"))
    taken = held.join(shares, "source_key").withColumn("copies", _copies(_place(F.col("doc.doc_id"))))
    return taken.where("copies > 0").select("doc.*", "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of ``folder``: sources weigh 3, 1, 2 in turn and share one and a half times all words."""
    return mix_sources(read_table(spark, folder, "documents"))

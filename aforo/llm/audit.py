"""Show how the filters of a corpus overlap, for every order in which they may run.

With n filters there are n! orders, and a document goes at the first filter of
an order that it fails. Documents that fail the same filters share their fate, so
one count for each set of failed filters is enough. Orders are ranked
alphabetically: those that begin alike are neighbours, and the orders in which a
set of documents goes at a given step are a few intervals of ranks. Their counts
are added where an interval starts and taken away where it ends; running sums
over the ranks then give the totals of all orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.sources.storage import cut_lineage
from aforo.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
MEASURES = ["n", "good", "toxic"]


@cache
def removal_intervals(failed: int, n_filters: int) -> list[tuple[int, int, int]]:
    """The (step, first rank, rank after the last) at which documents go that fail the filters set in ``failed``.

    Each choice of the filters up to a step fixes the leading digits of an order's
    rank in the factorial number system, and with them an interval of ranks.
    """
    found = []

    def extend(left: tuple[int, ...], first: int) -> None:
        width = factorial(len(left) - 1) if left else 0
        for place, at in enumerate(left):
            start = first + place * width
            if failed >> at & 1:
                found.append((n_filters - len(left), start, start + width))
            else:
                extend(left[:place] + left[place + 1 :], start)

    extend(tuple(range(n_filters)), 0)
    return found


def removed_by_order(counts: np.ndarray, n_filters: int) -> np.ndarray:
    """What each step of each order removes, by rank and step, from the counts of each set of failed filters."""
    ends = np.zeros((factorial(n_filters) + 1, n_filters, counts.shape[1]), dtype=np.int64)
    for failed in np.flatnonzero(counts.any(axis=1)):
        for step, start, stop in removal_intervals(int(failed), n_filters):
            ends[start, step] += counts[failed]
            ends[stop, step] -= counts[failed]
    return ends.cumsum(axis=0)[:-1]


def order_totals(counts: np.ndarray, n_filters: int) -> dict[str, np.ndarray]:
    """``COUNTS`` of each order and step, from (documents, good ones, toxic ones) of each set of failed filters."""
    orders = np.array(list(permutations(range(n_filters))))
    removed = removed_by_order(counts, n_filters)
    failing = np.array([counts[np.arange(len(counts)) >> at & 1 == 1, 0].sum() for at in range(n_filters)])
    alone = counts[1 << np.arange(n_filters), 0]
    gone = removed[:, :, 0]
    by_filter = np.array([gone[orders == at].sum() for at in range(n_filters)])
    return {
        "kept": counts[:, 0].sum() - gone.cumsum(axis=1),
        "removed": gone,
        "redundant": failing[orders] - gone,
        "unique_fails": alone[orders],
        "good_lost": removed[:, :, 1],
        "toxic_lost": removed[:, :, 2],
        "shapley": by_filter[orders],
    }


def audit_filters(judged: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each step of each order of ``filters`` removes from each part of a corpus.

    ``judged`` has a row per document: part, a boolean column for each filter (it
    fails it; null counts as no), good and toxic (boolean). ``filters`` are single
    letters in alphabetical order, seven at most. Returns part, filter_order, step (from 1) and, as numbers of
    documents in the part: kept after the step, removed by it, redundant (failing
    its filter but gone before), unique_fails (failing no other filter), good_lost
    and toxic_lost (good and toxic ones removed), and shapley (removed by the
    filter, summed over all orders). Steps that remove nothing have rows too; a null part is an
    empty one, and without documents there are no rows.
    """
    names = list(filters)
    if names != sorted(set(names)) or not 1 <= len(names) <= 7 or any(len(name) != 1 for name in names):
        raise ValueError("filters must be one to seven different letters in alphabetical order")
    orders = ["".join(order) for order in permutations(names)]
    failed = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << at) for at, name in enumerate(names)), F.lit(0))
    count = [F.count("*").alias("n"), *(F.count_if(F.col(kind)).alias(kind) for kind in ("good", "toxic"))]
    sets = judged.groupBy(F.coalesce("part", F.lit("")).alias("part"), failed.alias("failed")).agg(*count)

    def totals(part: pa.Table) -> pa.Table:
        counts = np.zeros((1 << len(names), len(MEASURES)), dtype=np.int64)
        counts[part["failed"].to_numpy()] = np.stack([part[kind].to_numpy() for kind in MEASURES], axis=1)
        found = order_totals(counts, len(names))
        rows = len(orders) * len(names)
        return pa.table(
            {
                "part": pa.array([part["part"][0].as_py()] * rows, pa.string()),
                "filter_order": np.repeat(orders, len(names)).tolist(),
                "step": pa.array(np.tile(np.arange(1, len(names) + 1), len(orders)), pa.int32()),
                **{name: pa.array(found[name].ravel(), pa.int64()) for name in COUNTS},
            }
        )

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return sets.groupBy("part").applyInArrow(totals, schema)


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text alone: too short (A), repetitive (B), mostly capitals (C), holding signs of markup (D)."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 2,
        "D": text.rlike("[#$%&*|]"),
    }


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Whether each document fails the filters A to D on its text, and E: a smaller doc_id has the same text.

    ``docs`` has doc_id, source and text, ``labels`` has doc_id, quality and toxic; other
    columns are ignored. Null texts are empty. Rows that share the smallest doc_id
    of a text all pass E, and so do rows without a doc_id. A document is good or toxic if any of its
    labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    read = cut_lineage(
        docs.select(
            "doc_id", F.col("source").alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
            *(failed.alias(name) for name, failed in text_failures(text).items()),
        )
    )
    # A text that many documents share has one row here, so no task gets all of its copies.
    first = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    joined = read.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    return joined.select("part", "A", "B", "C", "D", repeats.alias("E"), "good", "toxic")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters overlap on the documents of ``folder``, for each source and all 120 orders."""
    judged = judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return audit_filters(judged, "ABCDE")


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
        list_filter([
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text) THEN 'C' END,
            CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
        ], lambda f: f IS NOT NULL) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders
), fates AS (
    SELECT part, filter_order, step, filter_order[step] AS f, fails, good, toxic,
        coalesce(list_min([strpos(filter_order, letter) FOR letter IN fails]), 6) AS gone
    FROM judged, steps
), totals AS (
    SELECT part, filter_order, step, f,
        count(*) FILTER (gone > step) AS kept,
        count(*) FILTER (gone = step) AS removed,
        count(*) FILTER (gone < step AND list_contains(fails, f)) AS redundant,
        count(*) FILTER (fails = [f]) AS unique_fails,
        count(*) FILTER (gone = step AND good) AS good_lost,
        count(*) FILTER (gone = step AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (f), sum(removed) OVER (PARTITION BY part, f)::BIGINT AS shapley FROM totals
"""

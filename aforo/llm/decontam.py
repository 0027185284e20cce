"""Find benchmark passages in training documents with suffix arrays.

Each batch of documents is one shard. Its words become numbers, its suffixes
are sorted, and every suffix of the test items is looked up in it by binary
search. A match needs ``WINDOW`` consecutive words (or a whole shorter item),
so suffixes that leave the test vocabulary before that are not sorted: they
can't match. Items travel to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.bytetext import utf8_values, words
from aforo.sources.storage import cut_lineage
from aforo.sources.tables import read_table

WINDOW = 13
# Texts of a block of items that is sent to every task, in bytes.
BLOCK_BYTES = 64_000_000
MATCH_SCHEMA = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, item_ids array<long>"
MATCH_TYPES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("item_ids", pa.list_(pa.int64())),
    ]
)


class TestSuffixes:
    """The windows of a block of test items, as byte keys that sort like word numbers."""

    __test__ = False

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        for item_id, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            length = min(window, len(numbers))
            for at in range(len(numbers) - length + 1 if numbers else 0):
                found.setdefault(tuple(numbers[at : at + length]), set()).add(item_id)
        keys = sorted(found)
        self.items = [sorted(found[key]) for key in keys]
        self.lengths = np.array([len(key) for key in keys], dtype=np.int64)
        padded = np.zeros((len(keys), window), dtype=np.uint32)
        for row, key in enumerate(keys):
            padded[row, : len(key)] = key
        self.first = _byte_keys(padded)
        beyond = np.where(np.arange(window) < self.lengths[:, None], padded, np.uint32(0xFFFFFFFF))
        self.last = _byte_keys(beyond)

    def occurrences(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``numbers`` at which a window begins, and which window it is."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.lengths) or not len(numbers):
            return none, none
        foreign = np.append(np.flatnonzero(numbers == 0), len(numbers))
        known = np.flatnonzero(numbers)
        run = foreign[np.searchsorted(foreign, known)] - known
        enough = run >= self.lengths.min()
        known, run = known[enough], run[enough]
        reach = np.arange(self.window)
        padded = np.append(numbers, np.zeros(self.window, dtype=np.uint32))[known[:, None] + reach]
        padded[reach >= run[:, None]] = 0
        suffixes = _byte_keys(padded)
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.first, "left")
        count = np.searchsorted(suffixes, self.last, "right") - low
        which = np.repeat(np.arange(len(count)), count)
        rank = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return known[order[rank]], which


def _byte_keys(rows: np.ndarray) -> np.ndarray:
    wide = np.ascontiguousarray(rows.astype(">u4"))
    return wide.view(f"S{4 * rows.shape[1]}").reshape(-1)


def _covered(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Unite word ranges that touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.append(True, starts[1:] > reach[:-1])
    last = np.append(first[1:], True)
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[first], reach[last])]


def scan_shard(doc_ids: list, texts: list[bytes], suffixes: TestSuffixes) -> list[dict]:
    """For each document of a shard: its words, the word ranges it shares with items, and those items."""
    lookup = suffixes.vocabulary
    split = [words(text) for text in texts]
    counts = np.array([len(found) for found in split], dtype=np.int64)
    # A zero after each document keeps suffixes within it.
    begins = np.cumsum(counts + 1) - counts - 1
    numbers = np.fromiter(
        (lookup.get(word, 0) for found in split for word in (*found, None)), np.uint32, int((counts + 1).sum())
    )
    at, window = suffixes.occurrences(numbers)
    rows = [{"doc_id": d, "n_words": int(n), "spans": [], "item_ids": []} for d, n in zip(doc_ids, counts)]
    owner = np.searchsorted(begins, at, "right") - 1
    order = np.argsort(owner, kind="stable")
    at, window, owner = at[order], window[order], owner[order]
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(owner)) + 1) if len(at) else ():
        doc = owner[part[0]]
        start = at[part] - begins[doc]
        rows[doc]["spans"] = _covered(start, start + suffixes.lengths[window[part]])
        rows[doc]["item_ids"] = sorted({i for w in np.unique(window[part]) for i in suffixes.items[w]})
    return rows


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    """Items in blocks of about ``block_bytes``; the driver holds one block at a time."""
    texts = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(total // block_bytes)
    for block in range(blocks):
        own = texts if blocks == 1 else texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(row.item_id, row.text.encode()) for row in own.collect()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Passages that documents share with test items.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; other
    columns are ignored. Returns a row per document: doc_id, n_words, spans
    (ranges of its words inside a shared window, in order, apart from each
    other) and item_ids (the items these come from). Null texts have no words,
    and items without words or id match nothing.
    """
    spark = docs.sparkSession
    results = []
    for items in _item_blocks(benchmark, block_bytes):
        sent = spark.sparkContext.broadcast(items)

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            suffixes = TestSuffixes(sent.value)
            for batch in batches:
                rows = scan_shard(batch.column(0).to_pylist(), utf8_values(batch.column(1)), suffixes)
                yield pa.RecordBatch.from_pylist(rows, MATCH_TYPES)

        results.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, MATCH_SCHEMA))
    if len(results) == 1:
        return results[0]
    return _united(results)


def _united(results: list[DataFrame]) -> DataFrame:
    """Join the matches of several blocks; ranges are united again. Rows are taken to have a doc_id of their own."""
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    found = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    united = """aggregate(spans, cast(array() as array<struct<start:bigint,end:bigint>>), (done, s) ->
        if(size(done) > 0 and s.start <= element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                  'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))"""
    return found.withColumn("spans", F.expr(united))


def judge(matches: DataFrame, one_in: int = 20) -> DataFrame:
    """Add n_hit (words inside shared windows) and contaminated (at least one word in ``one_in`` is hit)."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return matches.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without contaminated documents."""
    judged = cut_lineage(judge(benchmark_matches(docs, benchmark)).where("contaminated").select("doc_id"))
    return docs.join(judged.distinct(), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``folder`` against all benchmark items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the matching
    item_ids, sorted as strings and joined by commas), contaminated, item_ids and spans.
    """
    matches = benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return judge(matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        "contaminated",
        "item_ids",
        "spans",
    )

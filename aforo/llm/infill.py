"""Turn documents into fill-in-the-middle examples.

A document of n units (words of Latin letters, and every other character by
itself) is cut at two units drawn from a hash of its id. The parts are put in
an order in which the middle comes last, each behind a mark, so that a model
learns to write a middle between a given beginning and end.

To find a cut, the text is divided into blocks of fixed size, and a Fenwick tree
holds how many units and characters start in them. A descent through the tree
leads to the block with the cut, and only that block is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.bytetext import utf8_values
from aforo.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Of 100 documents, those that stay plain, and of 100 others, those that start with the suffix.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20
BLOCK_BYTES = 1024
# Bytes of output that are gathered before they are handed on.
HELD_BYTES = 32_000_000
LETTERS = np.array([byte < 0x80 and chr(byte).isalpha() for byte in range(256)])
SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"


class UnitTree:
    """Where the units of a text start, and a Fenwick tree of units and characters over its blocks."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, dtype=np.uint8)
        self.characters = (data & 0xC0) != 0x80
        self.units = self.characters.copy()
        self.units[1:] &= ~(LETTERS[data[1:]] & LETTERS[data[:-1]])
        first = np.arange(0, len(data), BLOCK_BYTES)
        self.tree = np.zeros((len(first) + 1, 2), dtype=np.int64)
        for column, starts in enumerate((self.units, self.characters)):
            self.tree[1:, column] = np.add.reduceat(starts, first, dtype=np.int64) if len(first) else 0
        step = 1
        while 2 * step < len(self.tree):
            # Nodes that are multiples of 2 * step also cover the node one step before them.
            above = self.tree[2 * step :: 2 * step]
            above += self.tree[step :: 2 * step][: len(above)]
            step *= 2

    def find(self, unit: int) -> tuple[int, int]:
        """The byte at which a unit starts (the text's end for the unit after the last) and the characters before it."""
        block, before = 0, np.zeros(2, dtype=np.int64)
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            ahead = block + step
            if ahead < len(self.tree) and before[0] + self.tree[ahead, 0] <= unit:
                block, before = ahead, before + self.tree[ahead]
            step //= 2
        start = block * BLOCK_BYTES
        if start >= len(self.units):
            return len(self.units), int(before[1])
        inside = int(np.flatnonzero(self.units[start : start + BLOCK_BYTES])[unit - before[0]])
        return start + inside, int(before[1] + np.count_nonzero(self.characters[start : start + inside]))


def draws(doc_id: int | str | None, seed: int) -> list[int]:
    """Four 32-bit numbers that follow from a document's id."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def infilled(doc_id: int | str | None, text: bytes, seed: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of prefix and middle (None if plain) and output of one text."""
    tree = UnitTree(text)
    n = int(np.count_nonzero(tree.units))
    one, other, plain, order = draws(doc_id, seed)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= 100 - PLAIN_SHARE:
        return n, PLAIN, None, None, text
    (start, before), (end, until) = (tree.find(unit) for unit in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST_SHARE:
        return n, SUFFIX_FIRST, before, until - before, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, PREFIX_FIRST, before, until - before, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """An example for each row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n (units), form (``psm``: prefix, suffix, middle; ``spm``: suffix,
    prefix, middle; ``plain``: the text as it is), prefix_chars, middle_chars (null
    if plain) and output. Null texts count as empty, and empty texts and those
    that hold a mark stay plain. Rows that share a doc_id are cut by the same draws,
    rows without one as if it were empty.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(ids: list, rows: list[tuple]) -> pa.RecordBatch:
            n, form, prefix, middle, output = zip(*rows)
            columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
            columns.append(pa.array(output, pa.binary()).cast(pa.string()))
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

        for batch in batches:
            kind, ids, rows, held = batch.column(0).type, [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                ids.append(doc_id)
                rows.append(infilled(doc_id, text, seed))
                held += len(text)
                if held > HELD_BYTES:
                    yield batch_of(ids, rows)
                    ids, rows, held = [], [], 0
            if rows:
                yield batch_of(ids, rows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(transform, f"doc_id {kind}, {SCHEMA}")


def restored(output: Column, form: Column) -> Column:
    """The text behind an output; no mark can occur in the parts of one that isn't plain."""
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
        .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of the fill-in-the-middle examples of all documents of ``folder`` and of the texts restored from them."""
    examples = fill_in_middle(read_table(spark, folder, "documents"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


INFILLED_DOCUMENTS_SQL = """
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
        [('0x' || substr(sha256('1:' || doc_id), digit, 8))::BIGINT FOR digit IN [1, 9, 17, 25]] AS h
    FROM documents
), placed AS (
    SELECT *, len(units) AS n, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM cut
), parts AS (
    SELECT *, array_to_string(units[:a], '') AS prefix, array_to_string(units[a + 1:b], '') AS middle,
        array_to_string(units[b + 1:], '') AS suffix
    FROM placed
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""

"""Identify languages with hyperdimensional profiles.

Every letter of any script has a random vector of ones and minus ones. The vector of a
letter triple binds (multiplies) its letters' vectors, each permuted by its
place. A text bundles (adds up) its triples, a language bundles the texts
known to be in it, and a text belongs to the language with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.letters import letter_points
from aforo.sources.tables import read_table

DIMENSIONS = 512
UNKNOWN = "und"
# Letter triples that are held before they are bundled, and distinct ones whose vectors are held.
HELD_TRIPLES = 2_000_000
HELD_VECTORS = 4096
POINT_BITS = 21


@cache
def letter_vector(point: int) -> np.ndarray:
    """The vector of a code point, drawn from a seed of its own; 0 stands between words."""
    return np.random.default_rng((11, point)).choice(np.array([-1, 1], dtype=np.int8), DIMENSIONS)


def point_triples(text: str) -> np.ndarray:
    """Each three letters in a row as one number; word ends count as letters."""
    points = letter_points(text).astype(np.int64)
    return (points[:-2] << 2 * POINT_BITS) | (points[1:-1] << POINT_BITS) | points[2:]


def bundle(triples: np.ndarray) -> np.ndarray:
    """The sum of the vectors of letter triples."""
    distinct, counts = np.unique(triples, return_counts=True)
    points = np.stack([distinct >> 2 * POINT_BITS, distinct >> POINT_BITS, distinct]) & ((1 << POINT_BITS) - 1)
    letters, places = np.unique(points, return_inverse=True)
    vectors = np.array([letter_vector(int(point)) for point in letters])
    before, between = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    total = np.zeros(DIMENSIONS, dtype=np.float64)
    for first in range(0, len(distinct), HELD_VECTORS):
        a, b, c = places.reshape(3, -1)[:, first : first + HELD_VECTORS]
        bound = before[a] * between[b] * vectors[c]
        total += counts[first : first + HELD_VECTORS].astype(np.float32) @ bound.astype(np.float32)
    return total


def text_vector(text: str) -> np.ndarray | None:
    """The bundle of a text's letter triples; None if it has no letter."""
    triples = point_triples(text)
    return bundle(triples).astype(np.float32) if len(triples) else None


def _bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    held: dict[str, list[np.ndarray]] = {}
    n_held = 0

    def add_held() -> None:
        for language, triples in held.items():
            # Whole numbers, so that sums don't depend on the order of tasks.
            own = bundle(np.concatenate(triples)).astype(np.int64)
            totals[language] = totals.get(language, 0) + own
        held.clear()

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            triples = point_triples(text)
            if len(triples):
                held.setdefault(language, []).append(triples)
                n_held += len(triples)
            if n_held > HELD_TRIPLES:
                add_held()
                n_held = 0
    add_held()
    for language, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)],
            ["lang", "dimension", "total"],
        )


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each language of ``labelled`` (lang, text). Rows without language or text don't count."""
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    totals = (
        known.mapInArrow(_bundle_batches, "lang string, dimension int, total long")
        .groupBy("lang", "dimension")
        .agg(F.sum("total").alias("total"))
        .toPandas()
    )
    wide = totals.pivot(index="lang", columns="dimension", values="total").sort_index()
    return {lang: row / np.linalg.norm(row) for lang, row in zip(wide.index, wide.to_numpy(dtype=float)) if row.any()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` (doc_id, text; others ignored) with the nearest profile of each text.

    Returns doc_id, lang_pred and score (the cosine, at least 0). Null texts,
    texts without letters and all texts if there is no profile get ``und`` and 0. Ties
    go to the first language by name.
    """
    names = [*profiles, UNKNOWN]
    stacked = np.array([*profiles.values()], dtype=np.float32).reshape(len(profiles), DIMENSIONS)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for text in batch.column(1).to_pylist():
                vector = text_vector(text or "")
                length = 0.0 if vector is None else float(np.linalg.norm(vector))
                cosines = stacked @ vector / length if length and len(profiles) else None
                best.append(len(profiles) if cosines is None else int(cosines.argmax()))
                scores.append(0.0 if cosines is None else min(1.0, max(0.0, float(cosines.max()))))
            found = pa.array([names[at] for at in best], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), found, pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def held_out_rows(folds: int, fold: int) -> Column:
    """Whether a document's id falls into ``fold`` of ``folds`` by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``, learned from the three quarters that aren't held out."""
    docs = read_table(spark, folder, "documents")
    held_out = held_out_rows(4, 2)
    found = identify_languages(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

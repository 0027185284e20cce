"""Bounded samples of tables of any size."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """The ``size`` rows whose ``keys`` have the smallest hashes; all rows if there are no more.

    A threshold for the hash, taken from the number of rows, leaves a few more than
    ``size`` rows to be sorted, so that no task gets a share from each part of a large table.
    """
    total, place = rows.count(), F.xxhash64(*keys)
    share = (size + 8 * sqrt(size) + 30) / max(total, 1)
    if share < 1:
        rows = rows.where(place < int((share - 0.5) * 2.0**64))
    return rows.orderBy(place, *keys).limit(size)

"""Leave out rows without a partner before a join shuffles them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_A_KEY = 16
# The filter takes 16 MB at most. With more keys than that is good for, more rows pass, and the join still sorts them out.
MOST_BITS = 1 << 27


def _positions(key: Column, bits: int) -> list[Column]:
    place = F.xxhash64(key)
    return [F.shiftrightunsigned(place, shift).bitwiseAND(F.lit(bits - 1)) for shift in (0, 32)]


def rows_with_key(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in the only column of ``keys`` (nulls apart), and few others, by a Bloom filter.

    Only keys go to Python, so wide rows stay where they are.
    """
    (column,) = keys.columns
    bits = min(MOST_BITS, 1 << max(6, (BITS_A_KEY * keys.count()).bit_length()))
    at = F.explode(F.array(*_positions(F.col(column).cast("long"), bits))).alias("at")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").bitwiseAND(63).cast("int"))
    words = keys.select(at).groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(bits // 64, dtype=np.int64)
    table[words["word"]] = words["bits"]
    sent = rows.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    @F.pandas_udf("boolean")
    def held(one: pd.Series, other: pd.Series) -> pd.Series:
        found = True
        for places in (one.to_numpy(np.uint64), other.to_numpy(np.uint64)):
            found = found & (sent.value[places >> np.uint64(6)] >> (places & np.uint64(63)))
        return pd.Series(found.astype(bool))

    return rows.where(held(*_positions(F.col(key).cast("long"), bits)))

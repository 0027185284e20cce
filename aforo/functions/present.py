"""Presentation of report tables.

Floating-point sums depend on the order in which Spark combines partial
aggregates, so the last bits of a mean or z-score change with partitioning.
Report jobs therefore publish doubles at a fixed number of decimals. A tiny
nudge moves values off exact decimal ties, so a tie cannot round differently
from one run to the next; adding 0.0 turns -0.0 into 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

REPORT_DECIMALS = 4
TIE_NUDGE = 1e-8
# Computed values that are equal to so many decimals are tied when they are ranked.
TIE_DECIMALS = 9


def rounded(df: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round every double column of ``df`` to ``decimals`` places."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DoubleType):
            cols.append((F.round(F.col(f.name) + F.lit(TIE_NUDGE), decimals) + F.lit(0.0)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)

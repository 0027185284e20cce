"""Long and wide forms of monthly series tables.

Jobs work in long form (one row per series and month), so adding gauges adds
rows. The wide form (one column per series) is only for publishing a known,
short list of series; the pivot is always given that list so Spark does not
run a job to discover it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_series(long: DataFrame, series_col: str, series: Sequence, value: str, suffix: str = "") -> DataFrame:
    """One row per (year, month), one column per listed series (``{series}{suffix}``)."""
    wide = long.groupBy("year", "month").pivot(series_col, list(series)).agg(F.max(value))
    return wide.select("year", "month", *[F.col(f"`{s}`").alias(f"{s}{suffix}") for s in series])


def unpivot_series(wide: DataFrame, columns: Sequence[str], series_col: str, value: str, suffix: str = "") -> DataFrame:
    """Back to long form, dropping NULL cells and removing ``suffix`` from series names."""
    long = wide.unpivot(["year", "month"], list(columns), series_col, value).filter(F.col(value).isNotNull())
    if suffix:
        long = long.withColumn(series_col, F.regexp_replace(series_col, f"{suffix}$", ""))
    return long


def sort_periods(df: DataFrame) -> DataFrame:
    """Order by year and month, for output only (a global sort is a shuffle)."""
    return df.orderBy("year", "month")

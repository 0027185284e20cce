"""Standardized anomalies (z-scores) against calendar-month statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Values whose spread is a smaller share of the largest are equal: means of equal readings
# differ in their last digits when their numbers of readings do.
SAME_SHARE = 1e-9


def standardize(value: Column, mean: Column, std: Column) -> Column:
    """``(value - mean) / std``; NULL when std is NULL or exactly 0."""
    return F.when(std != F.lit(0.0), F.try_divide(value - mean, std))


def values_differ(low: Column, high: Column) -> Column:
    """Whether the least and greatest of some computed values differ by more than rounding."""
    return high - low > F.greatest(F.abs(low), F.abs(high)) * SAME_SHARE


def seasonal_zscore(
    monthly: DataFrame,
    by: Sequence[str],
    value: str = "monthly_value",
    out: str = "zscore",
) -> DataFrame:
    """Add ``out``: the z-score of ``value`` against its series' calendar-month
    mean and sample standard deviation over the whole record, the scored month
    included.

    The statistics come from an unordered window partitioned by series and
    calendar month, so the monthly table is shuffled once and read once (no
    aggregate-then-join). A window partition holds one row per year of record,
    which stays small however many gauges or readings there are. Rows with a
    NULL ``value`` get a NULL score and do not count in the statistics. Where all
    values of a calendar month are equal but for rounding, there is no deviation and no score.
    """
    w = Window.partitionBy(*by, "month")
    m = F.avg(value).over(w)
    s = F.when(values_differ(F.min(value).over(w), F.max(value).over(w)), F.stddev_samp(value).over(w))
    return monthly.withColumn(out, standardize(F.col(value), m, s))

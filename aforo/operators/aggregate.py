"""Monthly means, climatologies and calendar-month statistics.

Only :func:`monthly_mean` touches reading-level rows; it is a grouped average,
so Spark combines partial sums on the map side and a hot gauge contributes a
handful of rows per month to the shuffle instead of all its readings. Every
later step sees one row per series and month, and a calendar-month group
holds at most one row per year of record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_year_month(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Integer ``year`` and ``month`` of a date or timestamp column."""
    return df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def monthly_mean(
    readings: DataFrame,
    by: Sequence[str],
    ts: str | None = "ts",
    value: str = "value",
    keep_blank_months: bool = False,
) -> DataFrame:
    """Mean of non-NULL readings per series and month.

    ``readings`` holds ``by`` columns, a time column ``ts`` (or ready ``year`` and
    ``month`` when ``ts`` is None) and ``value``. Output: ``by``, year, month,
    monthly_value, n_values, n_rows. Repeated readings count each time; there
    is no minimum coverage. Months whose readings are all NULL are dropped
    unless ``keep_blank_months`` (they then carry a NULL monthly_value).
    """
    df = readings if ts is None else add_year_month(readings, ts)
    out = df.groupBy(*by, "year", "month").agg(
        F.avg(value).alias("monthly_value"),
        F.count(value).alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    if not keep_blank_months:
        out = out.filter(F.col("n_values") > 0)
    return out


def climatology(monthly: DataFrame, by: Sequence[str], value: str = "monthly_value") -> DataFrame:
    """Long-run mean per series and calendar month: the mean of monthly means.

    Each year weighs the same, however many readings its month had. Output:
    ``by``, month, clim_value, n_years. Calendar months with no value give no row.
    """
    return (
        monthly.filter(F.col(value).isNotNull())
        .groupBy(*by, "month")
        .agg(F.avg(value).alias("clim_value"), F.count(value).alias("n_years"))
    )


def seasonal_stats(monthly: DataFrame, by: Sequence[str], value: str = "monthly_value") -> DataFrame:
    """Mean and sample standard deviation of monthly values per series and calendar month.

    Output: ``by``, month, n, mean_value, std_value (NULL when n = 1).
    """
    return (
        monthly.filter(F.col(value).isNotNull())
        .groupBy(*by, "month")
        .agg(
            F.count(value).alias("n"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
        )
    )


def distinct_periods(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Series-months present in a feed, including months whose values are all blank."""
    return readings.select(*by, "year", "month").distinct()

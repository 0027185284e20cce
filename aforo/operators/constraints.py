"""Key and row checks for tables whose storage cannot enforce constraints.

Parquet tables accept duplicate keys and out-of-range values, so writers run
these checks as Spark jobs first. Each check returns the violating rows as a
DataFrame (a report); :func:`require_empty` turns a non-empty report into an
error before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when a table about to be written breaks its key or row checks."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys given more than once or holding a NULL, with ``n_rows`` per key.

    A grouped count with map-side combine: every key is shuffled at most once
    per partition, so a frequent key does not concentrate its rows in a task.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter((F.col("n_rows") > 1) | null_key)
    )


def row_violations(df: DataFrame, not_null: Sequence[str] = (), month_col: str | None = "month") -> DataFrame:
    """Rows with a NULL in a NOT NULL column or a month outside 1..12."""
    bad = F.lit(False)
    for c in not_null:
        bad = bad | F.col(c).isNull()
    if month_col is not None:
        bad = bad | ~F.coalesce(F.col(month_col).between(1, 12), F.lit(True))
    return df.filter(bad)


def require_empty(report: DataFrame, what: str, sample: int = 5) -> None:
    """Raise :class:`ConstraintViolation` when ``report`` has any row.

    Only a few offending rows travel to the driver, for the message: the first in
    order. A plain limit would look at one part of the table first, and at more of
    them only after it; ordered, all parts are checked at the same time.
    """
    rows = report.orderBy(*report.columns).limit(sample).collect()
    if rows:
        raise ConstraintViolation(f"{what}: {[r.asDict() for r in rows]}")


def check_primary_key(df: DataFrame, keys: Sequence[str], what: str) -> None:
    require_empty(key_violations(df, keys), f"duplicate or NULL key {tuple(keys)} in {what}")

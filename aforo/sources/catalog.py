"""Typed empty tables and literal period lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_table(spark: SparkSession, name: str, schema: StructType, location: str, replace: bool = True) -> DataFrame:
    """Create an empty Parquet table ``name`` with ``schema`` at ``location``.

    With ``replace`` an existing table of that name is dropped first (its files
    are replaced by the empty table); otherwise an existing table is kept.
    """
    exists = spark.catalog.tableExists(name)
    if exists and not replace:
        return spark.table(name)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def inline_periods(spark: SparkSession, periods: Iterable[tuple[int, int]]) -> DataFrame:
    """A literal list of (year, month) periods as a DataFrame."""
    return spark.createDataFrame([(int(y), int(m)) for y, m in periods], "year int, month int")

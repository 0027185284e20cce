"""The landed gauge tables.

A folder of landed data holds one Parquet dataset per table. Every job reads
through :func:`read_table`, so column pruning and filters reach the Parquet
scan (``ReadSchema`` / ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Registry of gauges with the settings of the feed that carries each one.
GAUGE_STATIONS = "gauge_stations"
# Agency export: one text row per reading and series (21 text columns).
HYDRO_EXPORT = "hydro_export"
# Raw daily files, one row per file line.
DAILY_LINES = "daily_lines"
# Fielded daily CSV (5 text columns).
DAILY_READINGS = "daily_readings"
# Raw monthly files, one row per file line.
MONTHLY_LINES = "monthly_lines"
# Months listed per gauge for the append and patch fill rules.
GAP_PERIODS = "gap_periods"

ALL_TABLES = (GAUGE_STATIONS, HYDRO_EXPORT, DAILY_LINES, DAILY_READINGS, MONTHLY_LINES, GAP_PERIODS)

# Registry layouts: which feed carries a gauge.
LAYOUT_EXPORT = "export"
LAYOUT_DAILY_RAW = "daily_raw"
LAYOUT_DAILY_FIELDED = "daily_fielded"
LAYOUT_MONTHLY_RAW = "monthly_raw"

# Registry fill rules.
FILL_NONE = "none"
FILL_APPEND_LISTED = "append_listed"
FILL_BLANK_MONTHS = "blank_months"
FILL_PATCH_LISTED = "patch_listed"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class LandedTables:
    """The six landed tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def gauge_stations(self) -> DataFrame:
        return self.read(GAUGE_STATIONS)

    @property
    def hydro_export(self) -> DataFrame:
        return self.read(HYDRO_EXPORT)

    @property
    def daily_lines(self) -> DataFrame:
        return self.read(DAILY_LINES)

    @property
    def daily_readings(self) -> DataFrame:
        return self.read(DAILY_READINGS)

    @property
    def monthly_lines(self) -> DataFrame:
        return self.read(MONTHLY_LINES)

    @property
    def gap_periods(self) -> DataFrame:
        return self.read(GAP_PERIODS)

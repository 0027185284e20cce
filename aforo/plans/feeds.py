"""Silver feed builders: one monthly series table per feed layout.

Each builder has a DataFrame-level form (used by the layered silver build)
and a job form taking ``(spark, folder)`` that reads the landed tables from
``folder`` and returns a report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.present import rounded
from aforo.operators.aggregate import monthly_mean
from aforo.operators.constraints import check_primary_key
from aforo.operators.gapfill import append_listed_gaps, fill_blank_months
from aforo.operators.parse import (
    clean_export_readings,
    monthly_lines_by_gauge,
    parse_daily_lines,
    parse_daily_readings,
)
from aforo.plans import sql_common as S
from aforo.sources.storage import cut_lineage
from aforo.sources.tables import FILL_APPEND_LISTED, FILL_BLANK_MONTHS, LandedTables

# --------------------------------------------------------------------------
# DataFrame-level builders


def raw_daily_monthly(lines: DataFrame, keep_blank_months: bool = False) -> DataFrame:
    """Monthly means per station code from raw daily lines.

    Columns: station_code, year, month, monthly_value, n_values, n_rows.
    """
    return monthly_mean(parse_daily_lines(lines), ["station_code"], keep_blank_months=keep_blank_months)


def fielded_daily_monthly(readings: DataFrame) -> DataFrame:
    """Monthly means per ``id_estacion`` from the fielded daily CSV."""
    return monthly_mean(parse_daily_readings(readings), ["station_code"])


def export_monthly(export: DataFrame, registry: DataFrame) -> DataFrame:
    """Monthly means of clean export readings per export gauge (station_id)."""
    clean = clean_export_readings(export, registry)
    return monthly_mean(clean, ["station_id"], ts="reading_date")


def export_feed(export: DataFrame, registry: DataFrame, gaps: DataFrame, check_collisions: bool = True) -> DataFrame:
    """Export monthly means plus appended climatology rows for listed months.

    Only gauges whose fill rule is ``append_listed`` append, and only their
    ``append`` rows. Raises when a listed month was also observed.
    """
    # The climatology, the collision check and the output all read the monthly means;
    # keep one copy (one row per gauge and month) instead of parsing for each.
    monthly = cut_lineage(export_monthly(export, registry).select("station_id", "year", "month", "monthly_value"))
    appenders = registry.filter(F.col("fill_rule") == FILL_APPEND_LISTED).select("station_id")
    listed = gaps.filter(F.col("action") == "append").join(appenders, "station_id", "left_semi")
    return append_listed_gaps(monthly, listed, ["station_id"], check_collisions=check_collisions)


def monthly_lines_feed(lines: DataFrame, registry: DataFrame, check_key: bool = True) -> DataFrame:
    """Monthly values per gauge from raw monthly files, blanks kept, no averaging.

    Raises when a gauge has two data lines in one month (the table key).
    """
    values = monthly_lines_by_gauge(lines, registry).select(
        "station_id", "year", "month", F.col("value").alias("monthly_value")
    )
    if check_key:
        check_primary_key(values, ["station_id", "year", "month"], "monthly line files")
    return values


def blank_month_feed(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw daily monthly means of blank-months gauges, with all-blank months filled.

    Columns: station_code, year, month, monthly_value, imputed.
    """
    fillers = registry.filter(F.col("fill_rule") == FILL_BLANK_MONTHS).select("station_code")
    monthly = raw_daily_monthly(lines, keep_blank_months=True).join(fillers, "station_code", "left_semi")
    return fill_blank_months(monthly.select("station_code", "year", "month", "monthly_value"), ["station_code"])


def listed_append_values(export: DataFrame, registry: DataFrame, gaps: DataFrame) -> DataFrame:
    """Climatology values the append rule would add, without the collision check."""
    monthly = export_monthly(export, registry).select("station_id", "year", "month", "monthly_value")
    appenders = registry.filter(F.col("fill_rule") == FILL_APPEND_LISTED).select("station_id")
    listed = gaps.filter(F.col("action") == "append").join(appenders, "station_id", "left_semi")
    out = append_listed_gaps(monthly, listed, ["station_id"], check_collisions=False)
    return out.filter("imputed").select("station_id", "year", "month", F.col("monthly_value").alias("fill_value"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables


def silver_raw_daily_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean flow per gauge code from the raw daily line files."""
    t = LandedTables(spark, folder)
    return rounded(raw_daily_monthly(t.daily_lines).select("station_code", "year", "month", "monthly_value"))


SILVER_RAW_DAILY_FEED_SQL = (
    "WITH"
    + S.RAW_DAILY_MONTHLY_CTE
    + f"\nSELECT station_code, year, month, {S.rounded('monthly_value')} AS monthly_value FROM raw_monthly"
)


def silver_fielded_daily_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean flow per gauge code from the fielded daily CSV."""
    t = LandedTables(spark, folder)
    return rounded(fielded_daily_monthly(t.daily_readings).select("station_code", "year", "month", "monthly_value"))


SILVER_FIELDED_DAILY_FEED_SQL = (
    "WITH"
    + S.FIELDED_MONTHLY_CTE
    + f"\nSELECT station_code, year, month, {S.rounded('monthly_value')} AS monthly_value FROM fielded_monthly"
)


def silver_export_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean flow per export gauge after the quality filters, plus
    climatology rows appended for listed months."""
    t = LandedTables(spark, folder)
    return rounded(export_feed(t.hydro_export, t.gauge_stations, t.gap_periods))


SILVER_EXPORT_FEED_SQL = (
    "WITH"
    + S.EXPORT_MONTHLY_CTE
    + """,
clim AS (SELECT station_id, month, avg(monthly_value) AS clim_value FROM export_monthly GROUP BY 1, 2),
appended AS (
  SELECT DISTINCT p.station_id, p.year, p.month, c.clim_value
  FROM gap_periods p
  JOIN gauge_stations g ON g.station_id = p.station_id AND g.fill_rule = 'append_listed'
  JOIN clim c ON c.station_id = p.station_id AND c.month = p.month
  WHERE p.action = 'append'
)
SELECT station_id, year, month, """
    + S.rounded("monthly_value")
    + """ AS monthly_value, false AS imputed FROM export_monthly
UNION ALL
SELECT station_id, year, month, """
    + S.rounded("clim_value")
    + " AS monthly_value, true AS imputed FROM appended"
)


def silver_monthly_lines_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly values per gauge from the raw monthly files, blank values kept."""
    t = LandedTables(spark, folder)
    return rounded(monthly_lines_feed(t.monthly_lines, t.gauge_stations))


SILVER_MONTHLY_LINES_FEED_SQL = (
    "WITH"
    + S.MONTHLY_LINES_CTE
    + f"""
SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       {S.rounded('value')} AS monthly_value
FROM monthly_values"""
)


def blank_month_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Blank-months gauges: observed monthly means plus climatology values for
    months that appear in the daily lines with only blank values."""
    t = LandedTables(spark, folder)
    return rounded(blank_month_feed(t.daily_lines, t.gauge_stations))


BLANK_MONTH_FILL_SQL = (
    "WITH"
    + S.RAW_DAILY_READINGS_CTE
    + """,
fillers AS (SELECT station_code FROM gauge_stations WHERE fill_rule = 'blank_months'),
present AS (
  SELECT station_code, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         avg(value) AS monthly_value
  FROM raw_daily WHERE station_code IN (SELECT station_code FROM fillers) GROUP BY 1, 2, 3
),
clim AS (SELECT station_code, month, avg(monthly_value) AS clim_value FROM present GROUP BY 1, 2)
SELECT p.station_code, p.year, p.month, """
    + S.rounded("coalesce(p.monthly_value, c.clim_value)")
    + """ AS monthly_value,
       p.monthly_value IS NULL AS imputed
FROM present p LEFT JOIN clim c USING (station_code, month)
WHERE coalesce(p.monthly_value, c.clim_value) IS NOT NULL"""
)


def listed_gap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Climatology values the append rule would add for listed months of export gauges."""
    t = LandedTables(spark, folder)
    return rounded(listed_append_values(t.hydro_export, t.gauge_stations, t.gap_periods))


LISTED_GAP_VALUES_SQL = (
    "WITH"
    + S.EXPORT_MONTHLY_CTE
    + """,
clim AS (SELECT station_id, month, avg(monthly_value) AS clim_value FROM export_monthly GROUP BY 1, 2)
SELECT DISTINCT p.station_id, p.year, p.month, """
    + S.rounded("c.clim_value")
    + """ AS fill_value
FROM gap_periods p
JOIN gauge_stations g ON g.station_id = p.station_id AND g.fill_rule = 'append_listed'
JOIN clim c ON c.station_id = p.station_id AND c.month = p.month
WHERE p.action = 'append'"""
)

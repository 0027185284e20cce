"""Climatologies, seasonal statistics and standardized anomalies per feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.present import TIE_DECIMALS, rounded
from aforo.operators.aggregate import climatology, monthly_mean, seasonal_stats
from aforo.operators.anomaly import seasonal_zscore
from aforo.operators.gapfill import fill_blank_months
from aforo.operators.parse import parse_daily_lines
from aforo.operators.series import extremes, period_code, period_index, runs_where
from aforo.plans import sql_common as S
from aforo.plans.feeds import (
    export_feed,
    export_monthly,
    fielded_daily_monthly,
    monthly_lines_feed,
    raw_daily_monthly,
)
from aforo.sources.tables import FILL_BLANK_MONTHS, LandedTables

CODE = ["station_code"]
GAUGE = ["station_id"]


def raw_daily_zscores(t: LandedTables) -> DataFrame:
    """Raw daily monthly means with their calendar-month z-scores."""
    monthly = raw_daily_monthly(t.daily_lines).select("station_code", "year", "month", "monthly_value")
    return seasonal_zscore(monthly, CODE)


# ---------------------------------------------------------------- periods


def daily_lines_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge-months present in the raw daily lines, with valued and blank line counts."""
    t = LandedTables(spark, folder)
    m = monthly_mean(parse_daily_lines(t.daily_lines), CODE, keep_blank_months=True)
    return m.select("station_code", "year", "month", F.col("n_rows").alias("n_lines"), F.col("n_values").alias("n_valued"))


DAILY_LINES_PERIODS_SQL = (
    "WITH"
    + S.RAW_DAILY_READINGS_CTE
    + """
SELECT station_code, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) AS n_lines, count(value) AS n_valued
FROM raw_daily GROUP BY 1, 2, 3"""
)


def station_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Long-run mean per gauge code and calendar month (mean of monthly means)."""
    t = LandedTables(spark, folder)
    return rounded(climatology(raw_daily_monthly(t.daily_lines), CODE))


STATION_CLIMATOLOGY_SQL = (
    "WITH"
    + S.RAW_DAILY_MONTHLY_CTE
    + f"""
SELECT station_code, month, {S.rounded('avg(monthly_value)')} AS clim_value, count(*) AS n_years
FROM raw_monthly GROUP BY 1, 2"""
)


def seasonal_stats_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of monthly means per gauge code and calendar month."""
    t = LandedTables(spark, folder)
    return rounded(seasonal_stats(raw_daily_monthly(t.daily_lines), CODE))


SEASONAL_STATS_DAILY_SQL = (
    "WITH"
    + S.RAW_DAILY_MONTHLY_CTE
    + f"""
SELECT station_code, month, count(*) AS n, {S.rounded('avg(monthly_value)')} AS mean_value,
       {S.rounded('stddev_samp(monthly_value)')} AS std_value
FROM raw_monthly GROUP BY 1, 2"""
)


# ---------------------------------------------------------------- z-scores


def daily_lines_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized monthly anomaly of each gauge-month of the raw daily lines."""
    return rounded(raw_daily_zscores(LandedTables(spark, folder)))


DAILY_LINES_ZSCORES_SQL = (
    "WITH"
    + S.RAW_DAILY_ZSCORES_CTE
    + f"""
SELECT station_code, year, month, {S.rounded('monthly_value')} AS monthly_value, {S.rounded('zscore')} AS zscore
FROM raw_z"""
)


def export_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean and anomaly per export gauge after the quality filters, no fills."""
    t = LandedTables(spark, folder)
    monthly = export_monthly(t.hydro_export, t.gauge_stations).select("station_id", "year", "month", "monthly_value")
    return rounded(seasonal_zscore(monthly, GAUGE))


EXPORT_ANOMALIES_SQL = (
    "WITH"
    + S.EXPORT_MONTHLY_CTE
    + f""",
st AS (SELECT station_id, month, avg(monthly_value) AS m, {S.deviation('monthly_value')} AS s FROM export_monthly GROUP BY 1, 2)
SELECT e.station_id, e.year, e.month, {S.rounded('e.monthly_value')} AS monthly_value,
       {S.rounded('CASE WHEN st.s <> 0 THEN (e.monthly_value - st.m) / st.s END')} AS zscore
FROM export_monthly e JOIN st USING (station_id, month)"""
)


def fielded_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean and anomaly per gauge code from the fielded daily CSV."""
    t = LandedTables(spark, folder)
    monthly = fielded_daily_monthly(t.daily_readings).select("station_code", "year", "month", "monthly_value")
    return rounded(seasonal_zscore(monthly, CODE))


FIELDED_ANOMALIES_SQL = (
    "WITH"
    + S.FIELDED_MONTHLY_CTE
    + f""",
st AS (SELECT station_code, month, avg(monthly_value) AS m, {S.deviation('monthly_value')} AS s FROM fielded_monthly GROUP BY 1, 2)
SELECT f.station_code, f.year, f.month, {S.rounded('f.monthly_value')} AS monthly_value,
       {S.rounded('CASE WHEN st.s <> 0 THEN (f.monthly_value - st.m) / st.s END')} AS zscore
FROM fielded_monthly f JOIN st USING (station_code, month)"""
)


def monthly_lines_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly of each monthly-file value against its gauge's calendar-month statistics."""
    t = LandedTables(spark, folder)
    values = monthly_lines_feed(t.monthly_lines, t.gauge_stations).filter(F.col("monthly_value").isNotNull())
    return rounded(seasonal_zscore(values, GAUGE))


MONTHLY_LINES_ANOMALIES_SQL = (
    "WITH"
    + S.MONTHLY_LINES_CTE
    + f""",
v AS (SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, value
      FROM monthly_values WHERE value IS NOT NULL),
st AS (SELECT station_id, month, avg(value) AS m, {S.deviation('value')} AS s FROM v GROUP BY 1, 2)
SELECT v.station_id, v.year, v.month, {S.rounded('v.value')} AS monthly_value,
       {S.rounded('CASE WHEN st.s <> 0 THEN (v.value - st.m) / st.s END')} AS zscore
FROM v JOIN st USING (station_id, month)"""
)


def export_gold_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Export gauge anomalies after appending listed months; appended values
    count in the calendar-month statistics."""
    t = LandedTables(spark, folder)
    feed = export_feed(t.hydro_export, t.gauge_stations, t.gap_periods)
    return rounded(seasonal_zscore(feed, GAUGE))


EXPORT_GOLD_ANOMALIES_SQL = (
    "WITH"
    + S.EXPORT_MONTHLY_CTE
    + f""",
clim AS (SELECT station_id, month, avg(monthly_value) AS clim_value FROM export_monthly GROUP BY 1, 2),
appended AS (
  SELECT DISTINCT p.station_id, p.year, p.month, c.clim_value AS monthly_value
  FROM gap_periods p
  JOIN gauge_stations g ON g.station_id = p.station_id AND g.fill_rule = 'append_listed'
  JOIN clim c ON c.station_id = p.station_id AND c.month = p.month
  WHERE p.action = 'append'
),
feed AS (
  SELECT station_id, year, month, monthly_value, false AS imputed FROM export_monthly
  UNION ALL SELECT station_id, year, month, monthly_value, true FROM appended
),
st AS (SELECT station_id, month, avg(monthly_value) AS m, {S.deviation('monthly_value')} AS s FROM feed GROUP BY 1, 2)
SELECT f.station_id, f.year, f.month, {S.rounded('f.monthly_value')} AS monthly_value, f.imputed,
       {S.rounded('CASE WHEN st.s <> 0 THEN (f.monthly_value - st.m) / st.s END')} AS zscore
FROM feed f JOIN st USING (station_id, month)"""
)


def raw_daily_filled(t: LandedTables) -> DataFrame:
    """Raw daily monthly means of every code, with all-blank months of
    blank-months gauges filled from their climatology.

    The daily lines are parsed and averaged once; the registry flag is joined
    to the monthly rows (one per code and month), not to the readings.
    """
    monthly = raw_daily_monthly(t.daily_lines, keep_blank_months=True).select(
        "station_code", "year", "month", "monthly_value"
    )
    fillers = (
        t.gauge_stations.filter(F.col("fill_rule") == FILL_BLANK_MONTHS)
        .select("station_code", F.lit(True).alias("_fills"))
        .distinct()
    )
    flagged = monthly.join(fillers, "station_code", "left")
    return fill_blank_months(flagged, CODE, applies=F.col("_fills"))


def raw_daily_gold_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily gauge anomalies after the blank-months fill, fills counted in the statistics."""
    return rounded(seasonal_zscore(raw_daily_filled(LandedTables(spark, folder)), CODE))


RAW_DAILY_GOLD_ANOMALIES_SQL = (
    "WITH"
    + S.RAW_DAILY_READINGS_CTE
    + f""",
present AS (
  SELECT station_code, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         avg(value) AS monthly_value
  FROM raw_daily GROUP BY 1, 2, 3
),
clim AS (SELECT station_code, month, avg(monthly_value) AS clim_value FROM present GROUP BY 1, 2),
feed AS (
  SELECT p.station_code, p.year, p.month,
         CASE WHEN p.monthly_value IS NULL AND p.station_code IN
                   (SELECT station_code FROM gauge_stations WHERE fill_rule = 'blank_months')
              THEN c.clim_value ELSE p.monthly_value END AS monthly_value,
         p.monthly_value IS NULL AS imputed
  FROM present p LEFT JOIN clim c USING (station_code, month)
),
kept AS (SELECT * FROM feed WHERE monthly_value IS NOT NULL),
st AS (SELECT station_code, month, avg(monthly_value) AS m, {S.deviation('monthly_value')} AS s FROM kept GROUP BY 1, 2)
SELECT k.station_code, k.year, k.month, {S.rounded('k.monthly_value')} AS monthly_value, k.imputed,
       {S.rounded('CASE WHEN st.s <> 0 THEN (k.monthly_value - st.m) / st.s END')} AS zscore
FROM kept k JOIN st USING (station_code, month)"""
)


# ---------------------------------------------------------------- regional and extremes


def basin_anomaly_index(spark: SparkSession, folder: str) -> DataFrame:
    """Mean z-score of the registered raw daily gauges per basin and month."""
    t = LandedTables(spark, folder)
    z = raw_daily_zscores(t).join(t.gauge_stations.select("station_code", "basin"), "station_code", "inner")
    out = (
        z.groupBy("basin", "year", "month")
        .agg(F.count("zscore").alias("n_gauges"), F.avg("zscore").alias("anomaly_index"))
        .filter(F.col("n_gauges") >= 1)
    )
    return rounded(out)


BASIN_ANOMALY_INDEX_SQL = (
    "WITH"
    + S.RAW_DAILY_ZSCORES_CTE
    + f"""
SELECT g.basin, z.year, z.month, count(z.zscore) AS n_gauges, {S.rounded('avg(z.zscore)')} AS anomaly_index
FROM raw_z z JOIN gauge_stations g ON g.station_code = z.station_code
GROUP BY 1, 2, 3 HAVING count(z.zscore) >= 1"""
)


def extreme_months(spark: SparkSession, folder: str) -> DataFrame:
    """The five lowest and five highest anomalies of each raw daily gauge."""
    z = raw_daily_zscores(LandedTables(spark, folder))
    return rounded(extremes(z, CODE, "zscore", 5))


EXTREME_MONTHS_SQL = (
    "WITH"
    + S.RAW_DAILY_ZSCORES_CTE
    + f""",
r AS (
  SELECT station_code, year, month, zscore,
         row_number() OVER (PARTITION BY station_code ORDER BY round(zscore, 9) ASC, year, month) AS lo,
         row_number() OVER (PARTITION BY station_code ORDER BY round(zscore, 9) DESC, year, month) AS hi
  FROM raw_z WHERE zscore IS NOT NULL
)
SELECT station_code, 'low' AS kind, CAST(lo AS INTEGER) AS rank_no, year, month, {S.rounded('zscore')} AS zscore FROM r WHERE lo <= 5
UNION ALL
SELECT station_code, 'high', CAST(hi AS INTEGER), year, month, {S.rounded('zscore')} FROM r WHERE hi <= 5"""
)


def in_drought() -> Column:
    """A score below -1; one that is -1 but for rounding is not."""
    return F.round("zscore", TIE_DECIMALS) < -1


def drought_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive months with anomaly below -1 per raw daily gauge."""
    z = raw_daily_zscores(LandedTables(spark, folder))
    return rounded(runs_where(z, CODE, in_drought(), "zscore"))


DROUGHT_RUNS_SQL = (
    "WITH"
    + S.RAW_DAILY_ZSCORES_CTE
    + f""",
d AS (
  SELECT station_code, year * 12 + month - 1 AS idx, zscore,
         year * 12 + month - 1 - row_number() OVER (PARTITION BY station_code ORDER BY year, month) AS grp
  FROM raw_z WHERE round(zscore, 9) < -1
)
SELECT station_code,
       CAST((min(idx) // 12) * 100 + min(idx) % 12 + 1 AS INTEGER) AS start_period,
       CAST((max(idx) // 12) * 100 + max(idx) % 12 + 1 AS INTEGER) AS end_period,
       CAST(count(*) AS INTEGER) AS n_months, {S.rounded('sum(zscore)')} AS severity
FROM d GROUP BY station_code, grp"""
)


def drought_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scored raw daily gauges with anomaly below -1, per month."""
    z = raw_daily_zscores(LandedTables(spark, folder))
    out = (
        z.groupBy("year", "month")
        .agg(
            F.count("zscore").alias("n_scored"),
            F.count(F.when(in_drought(), 1)).alias("n_drought"),
        )
        .filter(F.col("n_scored") > 0)
        .withColumn("share", F.col("n_drought") / F.col("n_scored"))
    )
    return rounded(out)


DROUGHT_EXTENT_SQL = (
    "WITH"
    + S.RAW_DAILY_ZSCORES_CTE
    + f"""
SELECT year, month, count(zscore) AS n_scored, count(CASE WHEN round(zscore, 9) < -1 THEN 1 END) AS n_drought,
       {S.rounded('count(CASE WHEN round(zscore, 9) < -1 THEN 1 END) / count(zscore)')} AS share
FROM raw_z GROUP BY 1, 2 HAVING count(zscore) > 0"""
)


def seasonal_amplitude(spark: SparkSession, folder: str) -> DataFrame:
    """Wettest and driest calendar month of each raw daily gauge and their difference."""
    t = LandedTables(spark, folder)
    clim = climatology(raw_daily_monthly(t.daily_lines), CODE)
    clim = clim.withColumn("clim_value", F.round("clim_value", TIE_DECIMALS))
    out = clim.groupBy("station_code").agg(
        F.max(F.struct(F.col("clim_value"), (-F.col("month")).alias("neg_month"))).alias("_wet"),
        F.min(F.struct(F.col("clim_value"), F.col("month"))).alias("_dry"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
    )
    return rounded(
        out.select(
            "station_code",
            (-F.col("_wet.neg_month")).cast("int").alias("wet_month"),
            F.col("_dry.month").cast("int").alias("dry_month"),
            (F.col("_wet.clim_value") - F.col("_dry.clim_value")).alias("amplitude"),
            "n_months",
        )
    )


SEASONAL_AMPLITUDE_SQL = (
    "WITH"
    + S.RAW_DAILY_MONTHLY_CTE
    + f""",
clim AS (SELECT station_code, month, round(avg(monthly_value), 9) AS c FROM raw_monthly GROUP BY 1, 2),
r AS (
  SELECT station_code, month, c,
         row_number() OVER (PARTITION BY station_code ORDER BY c DESC, month) AS wet,
         row_number() OVER (PARTITION BY station_code ORDER BY c ASC, month) AS dry
  FROM clim
)
SELECT station_code,
       CAST(max(CASE WHEN wet = 1 THEN month END) AS INTEGER) AS wet_month,
       CAST(max(CASE WHEN dry = 1 THEN month END) AS INTEGER) AS dry_month,
       {S.rounded('max(c) - min(c)')} AS amplitude,
       CAST(count(*) AS INTEGER) AS n_months
FROM r GROUP BY 1"""
)


def data_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Record span and share of valued months per raw daily gauge code."""
    t = LandedTables(spark, folder)
    monthly = raw_daily_monthly(t.daily_lines).withColumn("_idx", period_index())
    out = monthly.groupBy("station_code").agg(
        F.min("_idx").alias("_first"), F.max("_idx").alias("_last"), F.count(F.lit(1)).alias("n_months")
    )
    span = (F.col("_last") - F.col("_first") + 1).cast("int")
    return rounded(
        out.select(
            "station_code",
            period_code(F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1).alias("first_period"),
            period_code(F.floor(F.col("_last") / 12), F.col("_last") % 12 + 1).alias("last_period"),
            span.alias("span_months"),
            "n_months",
            (F.col("n_months") / span).alias("completeness"),
        )
    )


DATA_COMPLETENESS_SQL = (
    "WITH"
    + S.RAW_DAILY_MONTHLY_CTE
    + f""",
p AS (SELECT station_code, year * 12 + month - 1 AS idx FROM raw_monthly)
SELECT station_code,
       CAST((min(idx) // 12) * 100 + min(idx) % 12 + 1 AS INTEGER) AS first_period,
       CAST((max(idx) // 12) * 100 + max(idx) % 12 + 1 AS INTEGER) AS last_period,
       CAST(max(idx) - min(idx) + 1 AS INTEGER) AS span_months,
       count(*) AS n_months,
       {S.rounded('count(*) / (max(idx) - min(idx) + 1)')} AS completeness
FROM p GROUP BY 1"""
)


# ---------------------------------------------------------------- record gaps


def missing_month_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive months without a monthly mean inside each raw daily
    gauge's record (between its first and last valued month): station_code,
    start_period, end_period (year*100+month), n_months.

    The calendar of each gauge is generated from its own record span (bounded by
    the record's length), the valued months are removed with an anti join, and
    the remaining months are grouped into runs.
    """
    t = LandedTables(spark, folder)
    valued = raw_daily_monthly(t.daily_lines).select("station_code", period_index().alias("_idx"))
    spans = valued.groupBy("station_code").agg(F.min("_idx").alias("_first"), F.max("_idx").alias("_last"))
    calendar = spans.select("station_code", F.explode(F.sequence("_first", "_last")).alias("_idx"))
    missing = calendar.join(valued, ["station_code", "_idx"], "left_anti").select(
        "station_code",
        F.floor(F.col("_idx") / 12).cast("int").alias("year"),
        (F.col("_idx") % 12 + 1).cast("int").alias("month"),
        F.lit(1.0).alias("_one"),
    )
    runs = runs_where(missing, CODE, F.lit(True), "_one")
    return runs.select("station_code", "start_period", "end_period", "n_months")


MISSING_MONTH_RUNS_SQL = (
    "WITH"
    + S.RAW_DAILY_MONTHLY_CTE
    + """,
v AS (SELECT station_code, year * 12 + month - 1 AS idx FROM raw_monthly),
spans AS (SELECT station_code, min(idx) AS f, max(idx) AS l FROM v GROUP BY 1),
cal AS (SELECT station_code, unnest(generate_series(f, l)) AS idx FROM spans),
miss AS (SELECT c.station_code, c.idx FROM cal c ANTI JOIN v ON v.station_code = c.station_code AND v.idx = c.idx),
g AS (SELECT station_code, idx, idx - row_number() OVER (PARTITION BY station_code ORDER BY idx) AS grp FROM miss)
SELECT station_code,
       CAST((min(idx) // 12) * 100 + min(idx) % 12 + 1 AS INTEGER) AS start_period,
       CAST((max(idx) // 12) * 100 + max(idx) % 12 + 1 AS INTEGER) AS end_period,
       CAST(count(*) AS INTEGER) AS n_months
FROM g GROUP BY station_code, grp"""
)

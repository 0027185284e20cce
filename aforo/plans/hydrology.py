"""Hydrological indices: rolling means, annual extremes, low flows, flow
duration percentiles, trends, coverage and sub-daily profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions import text as T
from aforo.functions.present import TIE_DECIMALS, rounded
from aforo.functions.text import MISSING_FLAG
from aforo.operators.parse import clean_export_readings, parse_daily_lines, parse_daily_readings
from aforo.operators.quantiles import exact_quantiles
from aforo.operators.screening import screen_outliers
from aforo.operators.series import lag_by_months, running_records, trailing_mean
from aforo.plans import sql_common as S
from aforo.plans.feeds import fielded_daily_monthly, monthly_lines_feed
from aforo.sources.tables import LandedTables

# Flag value that marks a missing reading in the day-first feeds.

# The export series of daily mean discharge, and the sub-daily frequency label.
FLOW_SERIES = "Caudal medio diario"
HOURLY = "Horaria"

# Flow-duration percentiles: Q10 is the flow exceeded 10% of the time, i.e.
# the 0.9-quantile; Q50 the median; Q90 the 0.1-quantile.
FLOW_DURATION = {"q10": 0.9, "q50": 0.5, "q90": 0.1}


def _epoch_day(d):
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def _from_epoch_day(n):
    return F.date_add(F.lit("1970-01-01").cast("date"), n.cast("int"))


# ---------------------------------------------------------------- fielded feed


def rolling_12m_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-month mean of monthly flow per fielded-feed gauge."""
    monthly = fielded_daily_monthly(LandedTables(spark, folder).daily_readings).select(
        "station_code", "year", "month", "monthly_value"
    )
    out = trailing_mean(monthly, ["station_code"], "monthly_value", 12)
    return rounded(out.select("station_code", "year", "month", "n_months", "rolling_mean"))


ROLLING_12M_MEAN_SQL = (
    "WITH"
    + S.FIELDED_MONTHLY_CTE
    + f""",
p AS (SELECT station_code, year, month, year * 12 + month AS idx, monthly_value FROM fielded_monthly)
SELECT a.station_code, a.year, a.month, CAST(count(*) AS INTEGER) AS n_months,
       {S.rounded('avg(b.monthly_value)')} AS rolling_mean
FROM p a JOIN p b ON a.station_code = b.station_code AND b.idx BETWEEN a.idx - 11 AND a.idx
GROUP BY 1, 2, 3"""
)


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each gauge's monthly mean against the same month a year earlier."""
    monthly = fielded_daily_monthly(LandedTables(spark, folder).daily_readings).select(
        "station_code", "year", "month", F.col("monthly_value").alias("value")
    )
    out = lag_by_months(monthly, ["station_code"], "value", 12, "prev_value").filter(F.col("prev_value").isNotNull())
    return rounded(
        out.select(
            "station_code",
            "year",
            "month",
            "value",
            "prev_value",
            (F.col("value") - F.col("prev_value")).alias("change"),
            F.when(F.col("prev_value") != 0, F.try_divide(F.col("value"), F.col("prev_value"))).alias("ratio"),
        )
    )


YEAR_OVER_YEAR_CHANGE_SQL = (
    "WITH"
    + S.FIELDED_MONTHLY_CTE
    + f"""
SELECT a.station_code, a.year, a.month, {S.rounded('a.monthly_value')} AS value,
       {S.rounded('b.monthly_value')} AS prev_value,
       {S.rounded('a.monthly_value - b.monthly_value')} AS change,
       {S.rounded('CASE WHEN b.monthly_value <> 0 THEN a.monthly_value / b.monthly_value END')} AS ratio
FROM fielded_monthly a JOIN fielded_monthly b
  ON a.station_code = b.station_code AND b.year = a.year - 1 AND b.month = a.month"""
)


def annual_max_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Annual maximum daily reading and its first date per fielded-feed gauge."""
    r = parse_daily_readings(LandedTables(spark, folder).daily_readings).filter(F.col("value") != MISSING_FLAG)
    day = F.to_date("ts")
    agg = r.groupBy("station_code", F.year("ts").alias("year")).agg(
        F.max(F.struct(F.col("value"), (-_epoch_day(day)).alias("neg_day"))).alias("_top"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return rounded(
        agg.select(
            "station_code",
            "year",
            F.col("_top.value").alias("max_value"),
            _from_epoch_day(-F.col("_top.neg_day")).alias("max_date"),
            "n_readings",
        )
    )


ANNUAL_MAX_FLOW_SQL = (
    "WITH"
    + S.FIELDED_READINGS_CTE
    + f""",
r AS (SELECT station_code, CAST(year(ts) AS INTEGER) AS year, CAST(ts AS DATE) AS d, value FROM fielded WHERE value <> -999)
SELECT station_code, year, {S.rounded('max(value)')} AS max_value,
       min(d) FILTER (WHERE value = (SELECT max(value) FROM r r2 WHERE r2.station_code = r.station_code AND r2.year = r.year)) AS max_date,
       count(*) AS n_readings
FROM r GROUP BY 1, 2"""
)


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Days and months with a usable reading per fielded-feed gauge and year."""
    r = LandedTables(spark, folder).daily_readings
    ts = T.day_first_timestamp_or_null("fecha")
    rows = r.select("id_estacion", ts.alias("ts"), T.blank_to_null("valor").isNotNull().alias("usable")).filter(
        F.col("ts").isNotNull()
    )
    return rows.groupBy(F.col("id_estacion").alias("station_code"), F.year("ts").alias("year")).agg(
        F.countDistinct(F.when(F.col("usable"), F.to_date("ts"))).alias("n_days"),
        F.countDistinct(F.when(F.col("usable"), F.month("ts"))).alias("n_months"),
        F.count(F.lit(1)).alias("n_rows"),
    )


STATION_COVERAGE_SQL = """
WITH r AS (
  SELECT id_estacion, try_strptime(fecha, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']) AS ts,
         valor IS NOT NULL AND valor <> '' AS usable
  FROM daily_readings
)
SELECT id_estacion AS station_code, CAST(year(ts) AS INTEGER) AS year,
       count(DISTINCT CASE WHEN usable THEN CAST(ts AS DATE) END) AS n_days,
       count(DISTINCT CASE WHEN usable THEN month(ts) END) AS n_months,
       count(*) AS n_rows
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2"""


def regional_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of registered gauges' monthly means per river and month (fielded feed)."""
    t = LandedTables(spark, folder)
    monthly = fielded_daily_monthly(t.daily_readings).join(
        t.gauge_stations.select("station_code", "river"), "station_code", "inner"
    )
    return rounded(
        monthly.groupBy("river", "year", "month").agg(
            F.count(F.lit(1)).alias("n_gauges"), F.avg("monthly_value").alias("mean_value")
        )
    )


REGIONAL_MONTHLY_MEAN_SQL = (
    "WITH"
    + S.FIELDED_MONTHLY_CTE
    + f"""
SELECT g.river, f.year, f.month, count(*) AS n_gauges, {S.rounded('avg(f.monthly_value)')} AS mean_value
FROM fielded_monthly f JOIN gauge_stations g ON g.station_code = f.station_code
GROUP BY 1, 2, 3"""
)


# ---------------------------------------------------------------- raw daily feed


def low_flow_7day(spark: SparkSession, folder: str) -> DataFrame:
    """Annual minimum of the seven-day mean daily flow per raw daily gauge code.

    The seven-day window is a range frame over the calendar day, so a window
    only counts when all seven days have a daily flow. A window partition holds
    one gauge's days, bounded by the record's time span.
    """
    r = parse_daily_lines(LandedTables(spark, folder).daily_lines)
    r = r.filter(F.col("value").isNotNull() & (F.col("value") != MISSING_FLAG))
    daily = r.groupBy("station_code", _epoch_day(F.to_date("ts")).alias("_day")).agg(F.avg("value").alias("_flow"))
    w = Window.partitionBy("station_code").orderBy("_day").rangeBetween(-6, 0)
    seven = daily.select(
        "station_code", "_day", F.count("_flow").over(w).alias("_n"), F.round(F.avg("_flow").over(w), TIE_DECIMALS).alias("_mean7")
    ).filter(F.col("_n") == 7)
    agg = seven.groupBy("station_code", F.year(_from_epoch_day(F.col("_day"))).alias("year")).agg(
        F.min(F.struct(F.col("_mean7"), F.col("_day"))).alias("_low")
    )
    return rounded(
        agg.select(
            "station_code",
            "year",
            F.col("_low._mean7").alias("min_7day"),
            _from_epoch_day(F.col("_low._day")).alias("end_date"),
        )
    )


LOW_FLOW_7DAY_SQL = (
    "WITH"
    + S.RAW_DAILY_READINGS_CTE
    + f""",
daily AS (
  SELECT station_code, CAST(ts AS DATE) AS d, avg(value) AS flow
  FROM raw_daily WHERE value IS NOT NULL AND value <> -999 GROUP BY 1, 2
),
w AS (
  SELECT station_code, d,
         count(flow) OVER (PARTITION BY station_code ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS n,
         round(avg(flow) OVER (PARTITION BY station_code ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW), 9) AS m7
  FROM daily
),
c AS (SELECT station_code, CAST(year(d) AS INTEGER) AS year, d, m7 FROM w WHERE n = 7),
best AS (SELECT station_code, year, min(m7) AS mn FROM c GROUP BY 1, 2)
SELECT c.station_code, c.year, {S.rounded('b.mn')} AS min_7day, min(c.d) AS end_date
FROM c JOIN best b ON b.station_code = c.station_code AND b.year = c.year AND c.m7 = b.mn
GROUP BY c.station_code, c.year, b.mn"""
)


# ---------------------------------------------------------------- export feed


def flow_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact flow-duration percentiles (Q10, Q50, Q90) of clean export readings per gauge."""
    t = LandedTables(spark, folder)
    clean = clean_export_readings(t.hydro_export, t.gauge_stations).select("station_id", "value")
    return rounded(exact_quantiles(clean, ["station_id"], "value", FLOW_DURATION))


FLOW_PERCENTILES_SQL = (
    "WITH"
    + S.EXPORT_CANDIDATES_CTE
    + f"""
SELECT station_id, count(*) AS n,
       {S.rounded('quantile_cont(value, 0.9)')} AS q10,
       {S.rounded('quantile_cont(value, 0.5)')} AS q50,
       {S.rounded('quantile_cont(value, 0.1)')} AS q90
FROM export_clean GROUP BY 1"""
)


def approx_flow_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate flow-duration percentiles per export gauge (rank error about 1/accuracy)."""
    t = LandedTables(spark, folder)
    clean = clean_export_readings(t.hydro_export, t.gauge_stations)
    probs = list(FLOW_DURATION.values())
    agg = clean.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", probs, accuracy).alias("_q")
    )
    return agg.select("station_id", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(FLOW_DURATION)])


def annual_mean_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of complete-year annual mean flow per monthly-file gauge."""
    t = LandedTables(spark, folder)
    values = monthly_lines_feed(t.monthly_lines, t.gauge_stations).filter(F.col("monthly_value").isNotNull())
    annual = (
        values.groupBy("station_id", "year")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("monthly_value").alias("_annual"))
        .filter(F.col("_n") == 12)
    )
    x = F.col("year").cast("double")
    agg = annual.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope(F.col("_annual"), x).alias("_slope"),
        F.regr_intercept(F.col("_annual"), x).alias("_intercept"),
    )
    enough = F.col("n_years") >= 2
    return rounded(
        agg.select(
            "station_id",
            "n_years",
            F.when(enough, F.col("_slope")).alias("slope"),
            F.when(enough, F.col("_intercept")).alias("intercept"),
        )
    )


ANNUAL_MEAN_TREND_SQL = (
    "WITH"
    + S.MONTHLY_LINES_CTE
    + f""",
a AS (
  SELECT station_id, year(d) AS year, avg(value) AS annual
  FROM monthly_values WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 12
)
SELECT station_id, count(*) AS n_years,
       {S.rounded('CASE WHEN count(*) >= 2 THEN regr_slope(annual, year) END')} AS slope,
       {S.rounded('CASE WHEN count(*) >= 2 THEN regr_intercept(annual, year) END')} AS intercept
FROM a GROUP BY 1"""
)


def running_record_highs(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a monthly-file gauge set a new record high."""
    t = LandedTables(spark, folder)
    values = monthly_lines_feed(t.monthly_lines, t.gauge_stations).withColumnRenamed("monthly_value", "value")
    return rounded(running_records(values, ["station_id"], "value").select(
        "station_id", "year", "month", "value", "previous_max"
    ))


RUNNING_RECORD_HIGHS_SQL = (
    "WITH"
    + S.MONTHLY_LINES_CTE
    + f""",
v AS (SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, value
      FROM monthly_values WHERE value IS NOT NULL),
r AS (SELECT *, max(value) OVER (PARTITION BY station_id ORDER BY year, month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max FROM v)
SELECT station_id, year, month, {S.rounded('value')} AS value, {S.rounded('previous_max')} AS previous_max
FROM r WHERE previous_max IS NULL OR value > previous_max"""
)


def _hourly_flow_rows(export: DataFrame) -> DataFrame:
    return export.filter(
        (F.col("frecuencia") == HOURLY) & (F.col("descripcion_serie") == FLOW_SERIES) & T.is_plain_decimal("valor")
    ).select("codigo_estacion", "fecha", F.col("valor").cast("double").alias("value"))


def hot_gauge_diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean flow by hour of day of automatic export gauges."""
    rows = _hourly_flow_rows(LandedTables(spark, folder).hydro_export).filter(
        F.col("fecha").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
    )
    return rounded(
        rows.groupBy("codigo_estacion", F.substring("fecha", 12, 2).cast("int").alias("hour")).agg(
            F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_value")
        )
    )


HOT_GAUGE_DIURNAL_PROFILE_SQL = f"""
SELECT codigo_estacion, CAST(substr(fecha, 12, 2) AS INTEGER) AS hour, count(*) AS n_readings,
       {S.rounded('avg(TRY_CAST(valor AS DOUBLE))')} AS mean_value
FROM hydro_export
WHERE frecuencia = 'Horaria' AND descripcion_serie = 'Caudal medio diario'
  AND regexp_full_match(valor, '[0-9]+(\\.[0-9]+)?')
  AND regexp_matches(fecha, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
GROUP BY 1, 2"""


def subdaily_to_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean, minimum and maximum flow of automatic export gauges."""
    rows = _hourly_flow_rows(LandedTables(spark, folder).hydro_export)
    return rounded(
        rows.groupBy("codigo_estacion", T.leading_iso_date_or_null("fecha").alias("reading_date")).agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


SUBDAILY_TO_DAILY_SQL = f"""
SELECT codigo_estacion, TRY_CAST(substr(fecha, 1, 10) AS DATE) AS reading_date, count(*) AS n_readings,
       {S.rounded('avg(TRY_CAST(valor AS DOUBLE))')} AS mean_value,
       {S.rounded('min(TRY_CAST(valor AS DOUBLE))')} AS min_value,
       {S.rounded('max(TRY_CAST(valor AS DOUBLE))')} AS max_value
FROM hydro_export
WHERE frecuencia = 'Horaria' AND descripcion_serie = 'Caudal medio diario'
  AND regexp_full_match(valor, '[0-9]+(\\.[0-9]+)?')
GROUP BY 1, 2"""


def approx_distinct_days(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Rows and approximate distinct reading dates per export gauge code (HyperLogLog++)."""
    e = LandedTables(spark, folder).hydro_export
    return e.groupBy("codigo_estacion").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.substring("fecha", 1, 10), rsd).alias("n_days"),
    )


def approx_top_codes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` gauge codes with the most export rows.

    Counting rows per code is a grouped count combined on the map side, so the
    shuffle carries one row per code and partition; the counts returned are
    exact, which is within any approximation bound. The top ``k`` is taken by
    Spark's distributed take-ordered.
    """
    e = LandedTables(spark, folder).hydro_export
    counts = e.groupBy("codigo_estacion").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("codigo_estacion").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("codigo_estacion").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "codigo_estacion", "n_rows")


def outlier_screening_iterative(spark: SparkSession, folder: str) -> DataFrame:
    """Per export gauge, iteratively drop clean readings beyond 4 standard
    deviations of the remaining mean; report what remains."""
    t = LandedTables(spark, folder)
    clean = clean_export_readings(t.hydro_export, t.gauge_stations).select("station_id", "value")
    return rounded(screen_outliers(clean, ["station_id"], "value", k=4.0, min_kept=3))


# ---------------------------------------------------------------- three reference gauges

# The long-running reference gauges: one export gauge, one raw daily gauge
# and one fielded daily gauge.
REFERENCE_EXPORT_CODE = "15017010"
REFERENCE_RAW_DAILY_CODE = "15023040"
REFERENCE_FIELDED_CODE = "15031120"


def wide_reference_gauges(
    t: LandedTables,
    export_code: str = REFERENCE_EXPORT_CODE,
    raw_code: str = REFERENCE_RAW_DAILY_CODE,
    fielded_code: str = REFERENCE_FIELDED_CODE,
) -> DataFrame:
    """Monthly means of three gauges side by side: year, month, g1, g2, g3.

    The three monthly series are unioned in long form and pivoted with an
    explicit column list, which costs one shuffle of at most one row per gauge
    and month.
    """
    e = t.hydro_export.filter(
        (F.col("codigo_estacion") == export_code) & (F.col("descripcion_serie") == FLOW_SERIES) & T.is_plain_decimal("valor")
    )
    d = T.leading_iso_date_or_null("fecha")
    g1 = e.select(F.lit("g1").alias("g"), F.year(d).alias("year"), F.month(d).alias("month"), F.col("valor").cast("double").alias("v"))
    raw = parse_daily_lines(t.daily_lines.filter(F.col("raw_line").startswith(raw_code + ";"))).filter(
        F.col("station_code") == raw_code
    )
    g2 = raw.select(F.lit("g2").alias("g"), F.year("ts").alias("year"), F.month("ts").alias("month"), F.col("value").alias("v"))
    fielded = parse_daily_readings(t.daily_readings.filter(F.col("id_estacion") == fielded_code))
    g3 = fielded.select(F.lit("g3").alias("g"), F.year("ts").alias("year"), F.month("ts").alias("month"), F.col("value").alias("v"))
    long = g1.unionByName(g2).unionByName(g3).filter(F.col("v").isNotNull())
    return long.groupBy("year", "month").pivot("g", ["g1", "g2", "g3"]).agg(F.avg("v"))


def hot_gauges_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide monthly table of the three reference gauges."""
    return rounded(wide_reference_gauges(LandedTables(spark, folder)))


HOT_GAUGES_WIDE_SQL = (
    "WITH"
    + S.RAW_DAILY_READINGS_CTE
    + ","
    + S.FIELDED_READINGS_CTE
    + f""",
g AS (
  SELECT 'g1' AS g, TRY_CAST(substr(fecha, 1, 10) AS DATE) AS d, TRY_CAST(valor AS DOUBLE) AS v
  FROM hydro_export WHERE codigo_estacion = '15017010' AND descripcion_serie = 'Caudal medio diario'
    AND regexp_full_match(valor, '[0-9]+(\\.[0-9]+)?')
  UNION ALL SELECT 'g2', CAST(ts AS DATE), value FROM raw_daily WHERE station_code = '15023040'
  UNION ALL SELECT 'g3', CAST(ts AS DATE), value FROM fielded WHERE station_code = '15031120'
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       {S.rounded("avg(v) FILTER (WHERE g = 'g1')")} AS g1,
       {S.rounded("avg(v) FILTER (WHERE g = 'g2')")} AS g2,
       {S.rounded("avg(v) FILTER (WHERE g = 'g3')")} AS g3
FROM g WHERE v IS NOT NULL GROUP BY 1, 2"""
)


# ---------------------------------------------------------------- flow-duration curve

# Exceedance probabilities of the flow-duration curve, in percent.
FDC_EXCEEDANCE = (1, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99)


def flow_duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Flow-duration curve of clean export readings per gauge: the flow exceeded
    p% of the time for the standard exceedance steps, one row per gauge and step.

    Uses the same exact, distributed quantiles as :func:`flow_percentiles`
    (the flow exceeded p% of the time is the (1 - p/100)-quantile).
    """
    t = LandedTables(spark, folder)
    clean = clean_export_readings(t.hydro_export, t.gauge_stations).select("station_id", "value")
    probs = {f"e{p}": 1.0 - p / 100.0 for p in FDC_EXCEEDANCE}
    wide = exact_quantiles(clean, ["station_id"], "value", probs)
    steps = F.array(*[F.struct(F.lit(p).alias("exceedance_pct"), F.col(f"e{p}").alias("flow")) for p in FDC_EXCEEDANCE])
    return rounded(wide.select("station_id", "n", F.explode(steps).alias("_s")).select(
        "station_id", "n", F.col("_s.exceedance_pct").cast("int").alias("exceedance_pct"), F.col("_s.flow").alias("flow")
    ))


FLOW_DURATION_CURVE_SQL = (
    "WITH"
    + S.EXPORT_CANDIDATES_CTE
    + """,
q AS (
  SELECT station_id, count(*) AS n,
         quantile_cont(value, [0.99, 0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05, 0.01]) AS qs
  FROM export_clean GROUP BY 1
),
u AS (
  SELECT station_id, n, unnest([1, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99]) AS exceedance_pct, unnest(qs) AS flow
  FROM q
)
SELECT station_id, n, CAST(exceedance_pct AS INTEGER) AS exceedance_pct, """
    + S.rounded("flow")
    + " AS flow FROM u"
)

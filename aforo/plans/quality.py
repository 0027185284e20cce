"""Data-quality reports over the landed feeds and the gauge registry.

Reports that compare feed rows with the registry first count rows per code
(a grouped count, combined on the map side) and join the registry to those
counts, so the join sees one row per code and month instead of every reading
and a busy gauge cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions import text as T
from aforo.operators.parse import daily_line_fields, export_candidates, parse_monthly_lines
from aforo.sources.storage import Warehouse, new_work_dir
from aforo.sources.tables import (
    FILL_APPEND_LISTED,
    FILL_BLANK_MONTHS,
    FILL_NONE,
    FILL_PATCH_LISTED,
    LAYOUT_DAILY_FIELDED,
    LAYOUT_DAILY_RAW,
    LAYOUT_EXPORT,
    LAYOUT_MONTHLY_RAW,
    LandedTables,
)

# ---------------------------------------------------------------- export rows

# Quarantine reasons, in the order the export rules are checked.
QUARANTINE_RULES = ("wrong_name", "after_cutoff", "null_value", "not_numeric", "above_limit")


def export_rejections(export: DataFrame, registry: DataFrame) -> DataFrame:
    """Export rows of a registered export gauge's flow series that fail a quality
    rule, with the first failed rule as ``reason``: station_id, fecha, valor, reason."""
    c = export_candidates(export, registry).filter(F.coalesce(F.col("series_ok"), F.lit(False)))

    def failed(rule: str) -> Column:
        return ~F.coalesce(F.col(rule), F.lit(False))

    reason = (
        F.when(failed("name_ok"), "wrong_name")
        .when(failed("before_cutoff"), "after_cutoff")
        .when(F.col("valor").isNull(), "null_value")
        .when(failed("numeric"), "not_numeric")
        .when(failed("within_limit"), "above_limit")
    )
    return c.select("station_id", "fecha", "valor", reason.alias("reason")).filter(F.col("reason").isNotNull())


def export_quarantine(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write every rejected export row of a registered gauge's flow series, with
    the first failed rule, to the quarantine table and return that table."""
    t = LandedTables(spark, folder)
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "warehouse"))
    return wh.write(export_rejections(t.hydro_export, t.gauge_stations), "quality", "export_quarantine")


EXPORT_QUARANTINE_SQL = r"""
WITH c AS (
  SELECT g.station_id, e.fecha, e.valor,
         regexp_replace(e.nombre_estacion, '\s*\[.*\]', '') = g.station_name AS name_ok,
         (g.cutoff IS NULL OR TRY_CAST(substr(e.fecha, 1, 10) AS DATE) < g.cutoff) AS before_cutoff,
         regexp_full_match(e.valor, '[0-9]+(\.[0-9]+)?') AS numeric_ok,
         (g.upper_limit IS NULL OR TRY_CAST(e.valor AS DOUBLE) <= g.upper_limit) AS within_limit
  FROM hydro_export e JOIN gauge_stations g
    ON e.codigo_estacion = g.station_code AND g.layout = 'export' AND e.descripcion_serie = g.series_label
), r AS (
  SELECT station_id, fecha, valor,
         CASE WHEN NOT coalesce(name_ok, false) THEN 'wrong_name'
              WHEN NOT coalesce(before_cutoff, false) THEN 'after_cutoff'
              WHEN valor IS NULL THEN 'null_value'
              WHEN NOT coalesce(numeric_ok, false) THEN 'not_numeric'
              WHEN NOT coalesce(within_limit, false) THEN 'above_limit' END AS reason
  FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL"""


def station_name_counts(export: DataFrame) -> DataFrame:
    """Rows per (codigo_estacion, cleaned name), NULL names grouped together."""
    return (
        export.select("codigo_estacion", T.strip_bracket_tag("nombre_estacion").alias("clean_name"))
        .groupBy("codigo_estacion", "clean_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def export_station_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct gauge code and cleaned name pairs of the export, with row counts."""
    return station_name_counts(LandedTables(spark, folder).hydro_export)


EXPORT_STATION_NAMES_SQL = r"""
SELECT codigo_estacion, regexp_replace(nombre_estacion, '\s*\[.*\]', '') AS clean_name, count(*) AS n_rows
FROM hydro_export GROUP BY 1, 2"""


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows of registered codes whose cleaned name differs from the registry name."""
    t = LandedTables(spark, folder)
    names = station_name_counts(t.hydro_export)
    reg = t.gauge_stations.select("station_id", "station_code", "station_name")
    j = names.join(reg, names.codigo_estacion == reg.station_code, "inner")
    conflict = F.col("clean_name").isNull() | (F.col("clean_name") != F.col("station_name"))
    return (
        j.filter(conflict)
        .groupBy("station_id", "station_name", F.col("clean_name").alias("seen_name"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )


REGISTRY_CONFLICTS_SQL = r"""
SELECT g.station_id, g.station_name, regexp_replace(e.nombre_estacion, '\s*\[.*\]', '') AS seen_name,
       count(*) AS n_rows
FROM hydro_export e JOIN gauge_stations g ON e.codigo_estacion = g.station_code
WHERE regexp_replace(e.nombre_estacion, '\s*\[.*\]', '') IS NULL
   OR regexp_replace(e.nombre_estacion, '\s*\[.*\]', '') <> g.station_name
GROUP BY 1, 2, 3"""


def export_series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per export code and series label as written: rows, valued rows and date range."""
    e = LandedTables(spark, folder).hydro_export
    d = T.leading_iso_date_or_null("fecha")
    return e.groupBy("codigo_estacion", "descripcion_serie").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("valor").alias("n_valued"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


EXPORT_SERIES_CATALOG_SQL = """
SELECT codigo_estacion, descripcion_serie, count(*) AS n_rows, count(valor) AS n_valued,
       min(TRY_CAST(substr(fecha, 1, 10) AS DATE)) AS first_date,
       max(TRY_CAST(substr(fecha, 1, 10) AS DATE)) AS last_date
FROM hydro_export GROUP BY 1, 2"""


# ---------------------------------------------------------------- codes and coverage


def code_counts(t: LandedTables) -> DataFrame:
    """Rows per feed and gauge code across the three code-carrying feeds:
    feed ('export', 'daily_fielded', 'daily_raw'), code, n_rows."""
    export = t.hydro_export.groupBy(F.col("codigo_estacion").alias("code")).agg(F.count(F.lit(1)).alias("n_rows"))
    fielded = t.daily_readings.groupBy(F.col("id_estacion").alias("code")).agg(F.count(F.lit(1)).alias("n_rows"))
    raw = (
        t.daily_lines.filter(T.is_data_line("raw_line"))
        .groupBy(T.field("raw_line", 1).alias("code"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return (
        export.select(F.lit(LAYOUT_EXPORT).alias("feed"), "code", "n_rows")
        .unionByName(fielded.select(F.lit(LAYOUT_DAILY_FIELDED).alias("feed"), "code", "n_rows"))
        .unionByName(raw.select(F.lit(LAYOUT_DAILY_RAW).alias("feed"), "code", "n_rows"))
    )


def unknown_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge codes found in a feed but not in the registry, with row counts."""
    t = LandedTables(spark, folder)
    known = t.gauge_stations.select(F.col("station_code").alias("code"))
    return code_counts(t).filter(F.col("code").isNotNull()).join(known, "code", "left_anti").select("feed", "code", "n_rows")


UNKNOWN_GAUGES_SQL = """
WITH c AS (
  SELECT 'export' AS feed, codigo_estacion AS code FROM hydro_export
  UNION ALL SELECT 'daily_fielded', id_estacion FROM daily_readings
  UNION ALL SELECT 'daily_raw', split_part(raw_line, ';', 1) FROM daily_lines WHERE regexp_matches(raw_line, '^[0-9]')
)
SELECT feed, code, count(*) AS n_rows FROM c
WHERE code IS NOT NULL AND code NOT IN (SELECT station_code FROM gauge_stations)
GROUP BY 1, 2"""


def feed_layout_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each registry gauge has in the feed its layout names (0 when none)."""
    t = LandedTables(spark, folder)
    counts = code_counts(t)
    monthly = (
        t.monthly_lines.filter(T.is_data_line("raw_line"))
        .groupBy(F.col("source_file").alias("code"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(LAYOUT_MONTHLY_RAW).alias("feed"), "code", "n_rows")
    )
    counts = counts.unionByName(monthly)
    reg = t.gauge_stations.select(
        "station_id",
        "layout",
        F.when(F.col("layout") == LAYOUT_MONTHLY_RAW, F.col("feed_file")).otherwise(F.col("station_code")).alias("code"),
    )
    j = reg.join(counts, (reg.layout == counts.feed) & (reg.code == counts.code), "left")
    return j.select("station_id", "layout", F.coalesce(counts.n_rows, F.lit(0)).cast("bigint").alias("n_rows"))


FEED_LAYOUT_COVERAGE_SQL = """
SELECT g.station_id, g.layout,
  CASE g.layout
    WHEN 'export' THEN (SELECT count(*) FROM hydro_export e WHERE e.codigo_estacion = g.station_code)
    WHEN 'daily_fielded' THEN (SELECT count(*) FROM daily_readings r WHERE r.id_estacion = g.station_code)
    WHEN 'daily_raw' THEN (SELECT count(*) FROM daily_lines d
                           WHERE regexp_matches(d.raw_line, '^[0-9]') AND split_part(d.raw_line, ';', 1) = g.station_code)
    WHEN 'monthly_raw' THEN (SELECT count(*) FROM monthly_lines m
                             WHERE regexp_matches(m.raw_line, '^[0-9]') AND m.source_file = g.feed_file)
    ELSE 0 END AS n_rows
FROM gauge_stations g"""


# ---------------------------------------------------------------- raw files


def raw_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: lines, skipped (non-data) lines and the first skipped line."""
    t = LandedTables(spark, folder)
    lines = t.daily_lines.select(F.lit("daily").alias("feed"), "source_file", "line_no", "raw_line").unionByName(
        t.monthly_lines.select(F.lit("monthly").alias("feed"), "source_file", "line_no", "raw_line")
    )
    skipped = ~T.is_data_line("raw_line")
    return lines.groupBy("feed", "source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(skipped, 1)).alias("n_skipped"),
        F.min(F.when(skipped, F.col("line_no"))).alias("first_skipped"),
    )


RAW_LINE_REJECTS_SQL = """
WITH l AS (
  SELECT 'daily' AS feed, source_file, line_no, raw_line FROM daily_lines
  UNION ALL SELECT 'monthly', source_file, line_no, raw_line FROM monthly_lines
)
SELECT feed, source_file, count(*) AS n_lines,
       count(CASE WHEN NOT regexp_matches(raw_line, '^[0-9]') THEN 1 END) AS n_skipped,
       min(CASE WHEN NOT regexp_matches(raw_line, '^[0-9]') THEN line_no END) AS first_skipped
FROM l GROUP BY 1, 2"""


def daily_line_problems(lines: DataFrame) -> DataFrame:
    """Raw daily data lines whose timestamp or value is malformed:
    source_file, line_no, raw_line, problem ('timestamp' is checked first).

    Problems are exploded, not filtered: a filter would be moved below the
    split into fields, and split the line again for each use of a field."""
    f = daily_line_fields(lines)
    bad_ts = T.day_first_timestamp_or_null("ts_text").isNull()
    bad_value = (F.col("value_text") != "") & ~T.is_comma_decimal("value_text")
    problem = F.when(bad_ts, "timestamp").when(bad_value, "value")
    return f.select("source_file", "line_no", "raw_line", F.explode(F.array_compact(F.array(problem))).alias("problem"))


def daily_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily data lines with a malformed timestamp or value (they would stop the feed)."""
    return daily_line_problems(LandedTables(spark, folder).daily_lines)


DAILY_PARSE_ERRORS_SQL = r"""
WITH f AS (
  SELECT source_file, line_no, raw_line, split_part(raw_line, ';', 3) AS t, split_part(raw_line, ';', 4) AS v
  FROM daily_lines WHERE regexp_matches(raw_line, '^[0-9]')
), p AS (
  SELECT *,
    CASE WHEN NOT regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
           OR try_strptime(t, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']) IS NULL THEN 'timestamp'
         WHEN v <> '' AND NOT regexp_full_match(v, '-?[0-9]+(,[0-9]+)?') THEN 'value' END AS problem
  FROM f
)
SELECT source_file, line_no, raw_line, problem FROM p WHERE problem IS NOT NULL"""


def monthly_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge-months given by two or more data lines of the monthly files."""
    t = LandedTables(spark, folder)
    files = t.gauge_stations.filter(F.col("feed_file").isNotNull()).select(
        "station_id", F.col("feed_file").alias("source_file")
    )
    values = parse_monthly_lines(t.monthly_lines, strict=False).join(files, "source_file", "inner")
    return (
        values.filter(F.col("year").isNotNull())
        .groupBy("station_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .filter(F.col("n_lines") >= 2)
    )


MONTHLY_KEY_VIOLATIONS_SQL = """
WITH v AS (
  SELECT g.station_id, try_strptime(split_part(m.raw_line, ';', 1), '%d/%m/%Y') AS d
  FROM monthly_lines m JOIN gauge_stations g ON g.feed_file = m.source_file
  WHERE regexp_matches(m.raw_line, '^[0-9]')
)
SELECT station_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS n_lines
FROM v WHERE d IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2"""


def duplicate_daily_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Fielded readings delivered more than once for one gauge and timestamp."""
    r = LandedTables(spark, folder).daily_readings
    ts = T.day_first_timestamp_or_null("fecha")
    return (
        r.select("id_estacion", ts.alias("ts"), "valor")
        .filter(F.col("ts").isNotNull())
        .groupBy("id_estacion", "ts")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("valor").alias("n_values"))
        .filter(F.col("n_rows") >= 2)
    )


DUPLICATE_DAILY_READINGS_SQL = """
WITH r AS (
  SELECT id_estacion, try_strptime(fecha, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M'])::TIMESTAMP AS ts, valor
  FROM daily_readings
)
SELECT id_estacion, ts, count(*) AS n_rows, count(DISTINCT valor) AS n_values
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""


# ---------------------------------------------------------------- gap lists and registry


def feed_month_counts(t: LandedTables, codes: DataFrame | None = None) -> DataFrame:
    """Rows and valued rows per layout, gauge code, year and month of the three
    code-carrying feeds: layout, code, year, month, n_rows, n_valued.

    With ``codes`` (layout, code) only those gauges' rows are parsed: each feed
    is semi-joined to its layout's codes before any date is read.

    Rows without a real date are left out by counting dates, not by a filter:
    Spark would move a filter on the parsed date to the scan and so parse the
    dates of all gauges, and those of the wanted ones again for the grouping.
    """

    def only(df: DataFrame, layout: str, code: Column) -> DataFrame:
        if codes is None:
            return df
        wanted = codes.filter(F.col("layout") == layout).select(F.col("code").alias("_code"))
        return df.join(wanted, code == F.col("_code"), "left_semi")

    def by_month(df: DataFrame, layout: str, code: str, day: Column, value: str) -> DataFrame:
        return df.select(
            F.lit(layout).alias("layout"),
            F.col(code).alias("code"),
            F.trunc(day, "month").alias("month_start"),
            (F.col(value).isNotNull() & (F.col(value) != "")).alias("valued"),
        )

    e = only(t.hydro_export, LAYOUT_EXPORT, F.col("codigo_estacion"))
    export = by_month(e, LAYOUT_EXPORT, "codigo_estacion", T.leading_iso_date_or_null("fecha"), "valor")
    r = only(t.daily_readings, LAYOUT_DAILY_FIELDED, F.col("id_estacion"))
    fielded = by_month(r, LAYOUT_DAILY_FIELDED, "id_estacion", T.day_first_timestamp_or_null("fecha"), "valor")
    # The text before the first ';' is the gauge code: lines of other gauges need no splitting.
    d = daily_line_fields(only(t.daily_lines, LAYOUT_DAILY_RAW, F.substring_index("raw_line", ";", 1)))
    raw = by_month(d, LAYOUT_DAILY_RAW, "station_code", T.day_first_timestamp_or_null("ts_text"), "value_text")
    # Undated rows may share a group with dated ones, since only dates are counted.
    group_month = F.coalesce("month_start", F.lit("1970-01-01").cast("date"))
    return (
        export.unionByName(fielded)
        .unionByName(raw)
        .groupBy("layout", "code", group_month.alias("group_month"))
        .agg(
            F.count("month_start").alias("n_rows"),
            F.count(F.when(F.col("valued"), F.col("month_start"))).alias("n_valued"),
        )
        .filter(F.col("n_rows") > 0)
        .select(
            "layout", "code", F.year("group_month").alias("year"), F.month("group_month").alias("month"), "n_rows", "n_valued"
        )
    )


def listed_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each listed gap month, rows and valued rows the gauge's own feed has in it."""
    t = LandedTables(spark, folder)
    gaps = t.gap_periods.join(t.gauge_stations.select("station_id", "station_code", "layout"), "station_id", "left")
    # Taken from the registry, which bounds their number: Spark then knows that they are few enough to broadcast.
    listed_codes = t.gauge_stations.join(t.gap_periods, "station_id", "left_semi").select(
        "layout", F.col("station_code").alias("code")
    )
    counts = feed_month_counts(t, listed_codes)
    j = gaps.join(
        counts,
        (gaps.layout == counts.layout)
        & (gaps.station_code == counts.code)
        & (gaps.year == counts.year)
        & (gaps.month == counts.month),
        "left",
    )
    return j.select(
        gaps.station_id,
        gaps.year,
        gaps.month,
        gaps.action,
        F.coalesce(counts.n_rows, F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(counts.n_valued, F.lit(0)).cast("bigint").alias("n_valued"),
    )


LISTED_GAP_AUDIT_SQL = """
WITH rows_ AS (
  SELECT 'export' AS layout, codigo_estacion AS code, TRY_CAST(substr(fecha, 1, 10) AS DATE) AS d,
         valor IS NOT NULL AND valor <> '' AS valued FROM hydro_export
  UNION ALL
  SELECT 'daily_fielded', id_estacion, CAST(try_strptime(fecha, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']) AS DATE),
         valor IS NOT NULL AND valor <> '' FROM daily_readings
  UNION ALL
  SELECT 'daily_raw', split_part(raw_line, ';', 1),
         CAST(try_strptime(split_part(raw_line, ';', 3), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']) AS DATE),
         split_part(raw_line, ';', 4) <> '' FROM daily_lines WHERE regexp_matches(raw_line, '^[0-9]')
), c AS (
  SELECT layout, code, year(d) AS y, month(d) AS m, count(*) AS n_rows, count(CASE WHEN valued THEN 1 END) AS n_valued
  FROM rows_ WHERE d IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT p.station_id, p.year, p.month, p.action, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_valued, 0) AS n_valued
FROM gap_periods p LEFT JOIN gauge_stations g ON g.station_id = p.station_id
LEFT JOIN c ON c.layout = g.layout AND c.code = g.station_code AND c.y = p.year AND c.m = p.month"""


def registry_problems(registry: DataFrame, gaps: DataFrame) -> DataFrame:
    """Registry gauges whose feed settings contradict their layout or fill rule:
    station_id, failed_rule."""
    listed = gaps.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n_listed"))
    r = registry.join(listed, "station_id", "left")
    has_list = F.coalesce(F.col("_n_listed"), F.lit(0)) > 0
    layout, rule = F.col("layout"), F.col("fill_rule")
    checks: list[tuple[str, Column]] = [
        ("export_settings", (layout == LAYOUT_EXPORT) & F.col("series_label").isNull()),
        ("monthly_file", (layout == LAYOUT_MONTHLY_RAW) & F.col("feed_file").isNull()),
        (
            "rule_layout",
            ((rule == FILL_APPEND_LISTED) & (layout != LAYOUT_EXPORT))
            | ((rule == FILL_BLANK_MONTHS) & (layout != LAYOUT_DAILY_RAW))
            | ((rule == FILL_PATCH_LISTED) & (layout != LAYOUT_DAILY_FIELDED)),
        ),
        ("no_list", rule.isin(FILL_APPEND_LISTED, FILL_PATCH_LISTED) & ~has_list),
        ("stray_list", has_list & (rule == FILL_NONE)),
        ("dates", F.col("suspended").isNotNull() & (F.col("suspended") <= F.col("installed"))),
    ]
    failed = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return r.select("station_id", F.explode(F.array_compact(failed)).alias("failed_rule"))


def registry_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Registry gauges with inconsistent feed settings, one row per failed rule."""
    t = LandedTables(spark, folder)
    return registry_problems(t.gauge_stations, t.gap_periods)


REGISTRY_VALIDATION_SQL = """
WITH g AS (
  SELECT r.*, (SELECT count(*) FROM gap_periods p WHERE p.station_id = r.station_id) > 0 AS has_list
  FROM gauge_stations r
)
SELECT station_id, 'export_settings' AS failed_rule FROM g WHERE layout = 'export' AND series_label IS NULL
UNION ALL SELECT station_id, 'monthly_file' FROM g WHERE layout = 'monthly_raw' AND feed_file IS NULL
UNION ALL SELECT station_id, 'rule_layout' FROM g
  WHERE (fill_rule = 'append_listed' AND layout <> 'export') OR (fill_rule = 'blank_months' AND layout <> 'daily_raw')
     OR (fill_rule = 'patch_listed' AND layout <> 'daily_fielded')
UNION ALL SELECT station_id, 'no_list' FROM g WHERE fill_rule IN ('append_listed', 'patch_listed') AND NOT has_list
UNION ALL SELECT station_id, 'stray_list' FROM g WHERE has_list AND fill_rule = 'none'
UNION ALL SELECT station_id, 'dates' FROM g WHERE suspended IS NOT NULL AND suspended <= installed"""

"""Reference SQL fragments (DuckDB dialect) shared by the jobs' reference queries.

Each job that has an exactly stated result carries a reference query beside
its code; the test suite runs it in DuckDB over the same Parquet tables
(registered as views under their table names) and compares results. These
fragments restate the parsing rules independently of the Spark expressions.
"""


def deviation(expr: str) -> str:
    """The sample standard deviation, null where all values are equal but for rounding."""
    return (
        f"CASE WHEN max({expr}) - min({expr}) > 1e-9 * greatest(abs(max({expr})), abs(min({expr}))) THEN stddev_samp({expr}) END"
    )


# Typed readings of raw daily data lines (field 1 code, field 3 day-first
# timestamp, field 4 decimal-comma value, empty -> NULL).
RAW_DAILY_READINGS_CTE = """
raw_daily AS (
  SELECT source_file, line_no, loaded_at, raw_line,
         split_part(raw_line, ';', 1) AS station_code,
         try_strptime(split_part(raw_line, ';', 3), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M'])::TIMESTAMP AS ts,
         TRY_CAST(replace(NULLIF(split_part(raw_line, ';', 4), ''), ',', '.') AS DOUBLE) AS value
  FROM daily_lines
  WHERE regexp_matches(raw_line, '^[0-9]')
)"""

# Monthly means of raw daily readings, months with a value only.
RAW_DAILY_MONTHLY_CTE = RAW_DAILY_READINGS_CTE + """,
raw_monthly AS (
  SELECT station_code, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         avg(value) AS monthly_value, count(value) AS n_values
  FROM raw_daily GROUP BY 1, 2, 3 HAVING count(value) > 0
)"""

# Z-scores of raw daily monthly means against calendar-month statistics.
RAW_DAILY_ZSCORES_CTE = RAW_DAILY_MONTHLY_CTE + f""",
raw_stats AS (
  SELECT station_code, month, avg(monthly_value) AS m, {deviation('monthly_value')} AS s
  FROM raw_monthly GROUP BY 1, 2
),
raw_z AS (
  SELECT r.station_code, r.year, r.month, r.monthly_value,
         CASE WHEN s.s <> 0 THEN (r.monthly_value - s.m) / s.s END AS zscore
  FROM raw_monthly r JOIN raw_stats s USING (station_code, month)
)"""

# Typed fielded daily readings, rows with a value only.
FIELDED_READINGS_CTE = """
fielded AS (
  SELECT id_estacion AS station_code,
         try_strptime(fecha, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M'])::TIMESTAMP AS ts,
         TRY_CAST(replace(valor, ',', '.') AS DOUBLE) AS value
  FROM daily_readings
  WHERE valor IS NOT NULL AND valor <> ''
)"""

FIELDED_MONTHLY_CTE = FIELDED_READINGS_CTE + """,
fielded_monthly AS (
  SELECT station_code, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         avg(value) AS monthly_value, count(*) AS n_values
  FROM fielded GROUP BY 1, 2, 3
)"""

# Export rows of registered export gauges with the quality rules evaluated.
EXPORT_CANDIDATES_CTE = """
export_candidates AS (
  SELECT g.station_id, g.fill_rule, e.fecha, e.valor, e.frecuencia,
         TRY_CAST(substr(e.fecha, 1, 10) AS DATE) AS reading_date,
         CASE WHEN regexp_full_match(e.valor, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(e.valor AS DOUBLE) END AS value,
         regexp_replace(e.nombre_estacion, '\\s*\\[.*\\]', '') = g.station_name AS name_ok,
         e.descripcion_serie = g.series_label AS series_ok,
         (g.cutoff IS NULL OR TRY_CAST(substr(e.fecha, 1, 10) AS DATE) < g.cutoff) AS before_cutoff,
         coalesce(regexp_full_match(e.valor, '[0-9]+(\\.[0-9]+)?'), false) AS numeric_ok,
         g.upper_limit
  FROM hydro_export e JOIN gauge_stations g
    ON e.codigo_estacion = g.station_code AND g.layout = 'export'
),
export_clean AS (
  SELECT station_id, fill_rule, fecha, frecuencia, reading_date, value
  FROM export_candidates
  WHERE coalesce(name_ok, false) AND coalesce(series_ok, false) AND coalesce(before_cutoff, false)
    AND numeric_ok AND (upper_limit IS NULL OR value <= upper_limit)
)"""

EXPORT_MONTHLY_CTE = EXPORT_CANDIDATES_CTE + """,
export_monthly AS (
  SELECT station_id, CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
         avg(value) AS monthly_value
  FROM export_clean GROUP BY 1, 2, 3
)"""

# Typed monthly-file values tagged with the gauge whose feed_file names the file.
MONTHLY_LINES_CTE = """
monthly_values AS (
  SELECT g.station_id, m.source_file, m.line_no,
         try_strptime(split_part(m.raw_line, ';', 1), '%d/%m/%Y')::DATE AS d,
         TRY_CAST(replace(NULLIF(split_part(m.raw_line, ';', 2), ''), ',', '.') AS DOUBLE) AS value
  FROM monthly_lines m JOIN gauge_stations g ON g.feed_file = m.source_file
  WHERE regexp_matches(m.raw_line, '^[0-9]')
)"""


def rounded(expr: str) -> str:
    """The presentation rounding of report doubles, as SQL."""
    return f"(round(({expr}) + 1e-8, 4) + 0.0)"

"""Typed readings from the four feed layouts.

Each parser is a narrow projection over its landed table: a filter on the
data-line pattern, field extraction and typed casts. They add no shuffle, so
the scan, the parse and the partial monthly average of a caller share one
stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aforo.functions import text as T
from aforo.operators.joins import lookup_join
from aforo.sources.tables import LAYOUT_EXPORT


def daily_line_fields(lines: DataFrame) -> DataFrame:
    """Data lines of raw daily files split into their text fields.

    Keeps ``source_file``, ``line_no``, ``raw_line`` and ``loaded_at`` and adds
    ``station_code`` (field 1), ``ts_text`` (field 3) and ``value_text`` (field 4).
    """
    return lines.filter(T.is_data_line("raw_line")).select(
        "source_file",
        "line_no",
        "raw_line",
        "loaded_at",
        T.field("raw_line", 1).alias("station_code"),
        T.field("raw_line", 3).alias("ts_text"),
        T.field("raw_line", 4).alias("value_text"),
    )


def parse_daily_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Typed readings from raw daily lines: one row per data line.

    Columns: source_file, line_no, loaded_at, station_code, ts (timestamp_ntz),
    value (double, NULL for an empty field 4; -999 stays -999). With
    ``strict`` a malformed timestamp or value fails the job.
    """
    f = daily_line_fields(lines)
    ts = T.day_first_timestamp_or_null("ts_text")
    value = T.comma_decimal_or_null("value_text")
    value_given = T.blank_to_null("value_text")
    if strict:
        ts = T.required(ts, F.col("raw_line"), "daily line timestamp")
        value = T.required(value, F.when(value_given.isNotNull(), F.col("raw_line")), "daily line value")
    return f.select("source_file", "line_no", "loaded_at", "station_code", ts.alias("ts"), value.alias("value"))


def parse_daily_readings(readings: DataFrame, strict: bool = True) -> DataFrame:
    """Typed readings from the fielded daily CSV, rows with a value only.

    Columns: station_code (``id_estacion`` as is), ts, value. ``valor`` NULL or
    '' gives no row; a row whose fecha or valor does not parse fails the job.
    """
    given = readings.filter(T.blank_to_null("valor").isNotNull())
    ts = T.day_first_timestamp_or_null("fecha")
    value = T.decimal_or_null("valor")
    if strict:
        ts = T.required(ts, F.concat_ws(";", "id_estacion", "fecha", "valor"), "fielded reading timestamp")
        value = T.required(value, F.concat_ws(";", "id_estacion", "fecha", "valor"), "fielded reading value")
    return given.select(F.col("id_estacion").alias("station_code"), ts.alias("ts"), value.alias("value"))


def parse_monthly_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Typed values from raw monthly files, one row per data line, blanks kept.

    Columns: source_file, line_no, year, month, value (NULL when field 2 is empty).
    """
    f = lines.filter(T.is_data_line("raw_line")).select(
        "source_file", "line_no", "raw_line", T.field("raw_line", 1).alias("d"), T.field("raw_line", 2).alias("v")
    )
    day = T.day_first_date_or_null("d")
    value = T.comma_decimal_or_null("v")
    if strict:
        day = T.required(day, F.col("raw_line"), "monthly line date")
        value = T.required(value, F.when(T.blank_to_null("v").isNotNull(), F.col("raw_line")), "monthly line value")
    return f.select(
        "source_file",
        "line_no",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        value.alias("value"),
    )


def monthly_lines_by_gauge(lines: DataFrame, registry: DataFrame, strict: bool = True) -> DataFrame:
    """Monthly line values tagged with the gauge whose ``feed_file`` names the file.

    Lines of files no gauge names are dropped. Columns: station_id, source_file,
    line_no, year, month, value.
    """
    files = registry.filter(F.col("feed_file").isNotNull()).select("station_id", F.col("feed_file").alias("source_file"))
    return parse_monthly_lines(lines, strict).join(files, "source_file", "inner").select(
        "station_id", "source_file", "line_no", "year", "month", "value"
    )


def export_gauges(registry: DataFrame) -> DataFrame:
    """Registry rows of export gauges with the settings their filters use."""
    return registry.filter(F.col("layout") == LAYOUT_EXPORT).select(
        "station_id", "station_code", "station_name", "series_label", "cutoff", "upper_limit", "fill_rule", "load_order"
    )


def export_candidates(export: DataFrame, registry: DataFrame) -> DataFrame:
    """Export rows of registered export gauges, with every quality test evaluated.

    Adds station_id, reading_date, value and one boolean column per rule
    (``name_ok``, ``series_ok``, ``before_cutoff``, ``numeric``, ``within_limit``).
    The registry is attached with a salted lookup join, so the readings of one
    busy gauge are spread over several tasks even when the registry is too
    large to broadcast; adaptive execution still broadcasts it when it is small.
    """
    gauges = export_gauges(registry)
    rows = export.select(
        "codigo_estacion",
        "nombre_estacion",
        "descripcion_serie",
        "fecha",
        "valor",
    )
    j = lookup_join(rows, gauges, "codigo_estacion", "station_code", salt_cols=["fecha", "valor"])
    reading_date = T.leading_iso_date_or_null("fecha")
    value = T.plain_decimal_or_null("valor")
    return j.select(
        "station_id",
        "station_code",
        "fill_rule",
        "load_order",
        "fecha",
        "valor",
        reading_date.alias("reading_date"),
        value.alias("value"),
        (T.strip_bracket_tag("nombre_estacion") == F.col("station_name")).alias("name_ok"),
        (F.col("descripcion_serie") == F.col("series_label")).alias("series_ok"),
        (F.col("cutoff").isNull() | (reading_date < F.col("cutoff"))).alias("before_cutoff"),
        T.is_plain_decimal("valor").alias("numeric"),
        (F.col("upper_limit").isNull() | (value <= F.col("upper_limit"))).alias("within_limit"),
    )


def export_keeps() -> Column:
    """The conjunction of the export quality rules, NULL-safe (NULL counts as failed)."""
    rules = ["name_ok", "series_ok", "before_cutoff", "numeric", "within_limit"]
    cond = F.lit(True)
    for r in rules:
        cond = cond & F.coalesce(F.col(r), F.lit(False))
    return cond


def clean_export_readings(export: DataFrame, registry: DataFrame) -> DataFrame:
    """Export flow readings of registered export gauges that pass every quality rule.

    Columns: station_id, station_code, fill_rule, load_order, fecha,
    reading_date, value. Repeated rows stay repeated.
    """
    return export_candidates(export, registry).filter(export_keeps()).select(
        "station_id", "station_code", "fill_rule", "load_order", "fecha", "reading_date", "value"
    )

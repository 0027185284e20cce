"""Physical plans keep filters and column pruning at the Parquet scan."""

import contextlib
import io
import re

from aforo.plans import feeds, quality
from aforo.sources.tables import LandedTables


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_export_scan_reads_only_the_used_columns(spark, sf_small):
    t = LandedTables(spark, sf_small)
    plan = formatted(feeds.export_monthly(t.hydro_export, t.gauge_stations))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    export_schema = next(s for s in schemas if "codigo_estacion" in s)
    cols = {c.split(":")[0] for c in export_schema.split(",")}
    assert cols == {"codigo_estacion", "nombre_estacion", "descripcion_serie", "fecha", "valor"}
    assert "calificador" not in plan
    assert "IsNotNull(codigo_estacion)" in plan
    registry_schema = next(s for s in schemas if "station_code" in s)
    assert "EqualTo(layout,export)" in plan and "altitude_m" not in registry_schema


def test_monthly_mean_combines_before_the_shuffle(spark, sf_small):
    t = LandedTables(spark, sf_small)
    plan = formatted(feeds.raw_daily_monthly(t.daily_lines))
    assert "partial_avg" in plan
    assert "ReadSchema: struct<raw_line:string>" in plan


def test_gap_audit_parses_dates_of_listed_gauges_only_and_shuffles_no_reading(spark, sf_small):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "100k")
    try:
        plan = formatted(quality.listed_gap_audit(spark, sf_small))
    finally:
        spark.conf.set(threshold, before)
    conditions = re.findall(r"Condition : (.*)", plan)
    assert conditions and not any("fecha" in c or "{4}" in c for c in conditions)
    shuffled = re.findall(r"hashpartitioning\((\w+)", plan)
    assert set(shuffled) == {"layout"}

"""A small six-gauge landing folder with hand-computed silver and gold results.

All rows are made up for the test. Gauge 1 is an export gauge with one listed
append month; gauge 2 a raw daily gauge; gauge 3 a raw daily gauge with the
blank-months rule and two listed patch months; gauge 4 a fielded gauge with
one listed patch month; gauge 5 a raw daily gauge loaded late; gauge 6 a
monthly-file gauge with a blank month.
"""

import datetime as dt

from pyspark.sql import SparkSession

REGISTRY_SCHEMA = (
    "station_id long, station_code string, station_name string, river string, basin string, agency string, "
    "latitude double, longitude double, altitude_m double, installed date, suspended date, layout string, "
    "feed_file string, series_label string, cutoff date, upper_limit double, fill_rule string, load_order int"
)
EXPORT_COLUMNS = [
    "codigo_estacion", "nombre_estacion", "latitud", "longitud", "altitud", "categoria", "entidad",
    "area_operativa", "departamento", "municipio", "fecha_instalacion", "fecha_suspension", "id_parametro",
    "etiqueta", "descripcion_serie", "frecuencia", "fecha", "valor", "grado", "calificador", "nivel_aprobacion",
]
FLOW = "Caudal medio diario"
LANDED = dt.datetime(2024, 1, 1, 9, 0, 0)


def _gauge(sid, code, name, layout, fill_rule, order, feed_file=None, series=None, cutoff=None, limit=None, basin="B"):
    return (sid, code, name, "R", basin, "A", 0.0, 0.0, None, dt.date(1900, 1, 1), None, layout, feed_file,
            series, cutoff, limit, fill_rule, order)


def _export(code, name, series, fecha, valor):
    row = dict.fromkeys(EXPORT_COLUMNS)
    row.update(codigo_estacion=code, nombre_estacion=name, descripcion_serie=series, fecha=fecha, valor=valor,
               frecuencia="Diaria")
    return tuple(row[c] for c in EXPORT_COLUMNS)


def write_worked_example(spark: SparkSession, folder: str) -> None:
    registry = [
        _gauge(1, "1", "CALAMAR", "export", "append_listed", 1, series=FLOW, cutoff=dt.date(2017, 1, 1), limit=16000.0),
        _gauge(2, "2", "BOLIVAR", "daily_raw", "none", 2),
        _gauge(3, "3", "MANAOS", "daily_raw", "blank_months", 3),
        _gauge(4, "4", "OBIDOS", "daily_fielded", "patch_listed", 4),
        _gauge(5, "5", "TABATINGA", "daily_raw", "none", 5),
        _gauge(6, "6", "TIMBUES", "monthly_raw", "none", 6, feed_file="timbues.csv"),
    ]
    export = [
        _export("1", "CALAMAR [1]", FLOW, "2000-01-01", "5"),
        _export("1", "CALAMAR [1]", FLOW, "2000-01-02", "15.0"),
        _export("1", "CALAMAR", FLOW, "2001-01-01", "30"),
        _export("1", "CALAMAR [1]", FLOW, "2001-01-02", "16000.1"),
        _export("1", "CALAMAR [1]", FLOW, "2001-01-03", "-4"),
        _export("1", "CALAMAR [1]", FLOW, "2017-01-01", "8"),
        _export("1", "CALAMAR [1]", "Nivel medio diario", "2001-01-04", "8"),
        _export("1", "OTRA [2]", FLOW, "2001-01-05", "8"),
    ]
    daily = {
        "bolivar_2000.csv": ["id;nombre;fecha;valor", "2;B;01/01/2000 00:00;7,5", "2;B;1/01/2003 0:00;7,5"],
        "manaos_2000.csv": ["3;M;01/01/2000 00:00;100", "3;M;01/01/2001 00:00;300", "3;M;01/01/2002 00:00;"],
        "tabatinga_2004.csv": ["5;T;01/01/2004 00:00;9"],
    }
    daily_rows = [(f, i + 1, line, LANDED) for f, lines in daily.items() for i, line in enumerate(lines)]
    readings = [("4", "Óbidos", "01/01/2000 00:00", "1,0", "x"), ("4", "Óbidos", "01/01/2001 00:00", "3", "x")]
    monthly = ["1/01/2000;1;", "1/01/2001;2,0;", "1/01/2002;3;", "1/01/2005;;"]
    monthly_rows = [("timbues.csv", i + 1, line, LANDED) for i, line in enumerate(monthly)]
    gaps = [(1, 2002, 1, "append"), (3, 2003, 1, "patch"), (3, 2004, 1, "patch"), (4, 2002, 1, "patch")]

    line_schema = "source_file string, line_no long, raw_line string, loaded_at timestamp_ntz"
    tables = {
        "gauge_stations": spark.createDataFrame(registry, REGISTRY_SCHEMA),
        "hydro_export": spark.createDataFrame(export, ", ".join(f"{c} string" for c in EXPORT_COLUMNS)),
        "daily_lines": spark.createDataFrame(daily_rows, line_schema),
        "daily_readings": spark.createDataFrame(
            readings, "id_estacion string, nombre string, fecha string, valor string, origen string"
        ),
        "monthly_lines": spark.createDataFrame(monthly_rows, line_schema),
        "gap_periods": spark.createDataFrame(gaps, "station_id long, year int, month int, action string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


# station_id -> {year: value} for January; None marks a stored empty cell.
EXPECTED_SILVER = {
    1: {2000: 10.0, 2001: 30.0, 2002: 20.0},
    2: {2000: 7.5, 2003: 7.5},
    3: {2000: 100.0, 2001: 300.0, 2002: 200.0, 2003: 200.0},
    4: {2000: 1.0, 2001: 3.0, 2002: 2.0},
    5: {2004: 9.0},
    6: {2000: 1.0, 2001: 2.0, 2002: 3.0, 2005: None},
}
EXPECTED_IMPUTED = {(1, 2002), (3, 2002), (3, 2003), (4, 2002)}
Z = 1.224744871391589
EXPECTED_GOLD = {
    1: {2000: -1.0, 2001: 1.0, 2002: 0.0},
    2: {2000: None, 2003: None},
    3: {2000: -Z, 2001: Z, 2002: 0.0, 2003: 0.0},
    4: {2000: -1.0, 2001: 1.0, 2002: 0.0},
    5: {2004: None},
    6: {2000: -1.0, 2001: 0.0, 2002: 1.0},
}

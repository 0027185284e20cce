"""The gap audit over rows with missing, malformed and repeated parts."""

from aforo.plans import quality

REGISTRY = [
    (1, "100", "export"),
    (2, "200", "daily_fielded"),
    (3, "300", "daily_raw"),
    (4, "300", "daily_raw"),  # a code that two gauges share
    (5, None, "export"),
    (6, "100", "monthly_raw"),
    (7, "700", "export"),  # not listed
]
GAPS = [
    (1, 2000, 1, "append"), (1, 1970, 1, "append"), (1, 2000, 13, "append"), (1, None, 1, "append"),
    (2, 2000, 1, "patch"), (2, 1970, 1, "patch"),
    (3, 2000, 1, "patch"), (4, 2000, 1, "patch"), (4, 2000, 1, "patch"),
    (5, 2000, 1, "append"), (6, 2000, 1, "patch"), (99, 2000, 1, "append"), (None, 2000, 1, "append"),
]
# Made-up feed rows, some malformed on purpose.
EXPORT = [
    ("100", "2000-01-05", "1"), ("100", "2000-01-05", "1"), ("100", "2000-01-31 08:00:00", ""), ("100", "2000-01-06", None),
    ("100", "2000-01-32", "1"), ("100", None, "1"), ("100", "", "1"), ("100", "1970-01-02", "1"),
    (None, "2000-01-05", "1"), ("700", "2000-01-05", "1"), ("200", "2000-01-05", "1"),
]
FIELDED = [
    ("200", "5/1/2000 0:00", "1,5"), ("200", "05/01/2000 00:00:00", ""), ("200", "31/01/2000 23:59", None),
    ("200", "31/02/2000 00:00", "1"), ("200", "2000-01-05", "1"), ("200", None, "1"), (None, "5/1/2000 0:00", "1"),
]
LINES = [
    "300;G;01/01/2000 00:00;1", "300;G;01/01/2000 00:00;1", "300;G;2/1/2000 0:00;", "300;G;2/1/2000 0:00",
    "300;G;01/01/2000 00:60;1", "300;G", "300", "", " 300;G;01/01/2000 00:00;1", "3001;G;01/01/2000 00:00;1", None,
]


def test_counts_only_dated_rows_of_the_gauges_own_feed(spark, tmp_path):
    tables = {
        "gauge_stations": (REGISTRY, "station_id long, station_code string, layout string"),
        "gap_periods": (GAPS, "station_id long, year int, month int, action string"),
        "hydro_export": (EXPORT, "codigo_estacion string, fecha string, valor string"),
        "daily_readings": (FIELDED, "id_estacion string, fecha string, valor string"),
        "daily_lines": (
            [("f.csv", n, line, None) for n, line in enumerate(LINES)],
            "source_file string, line_no long, raw_line string, loaded_at timestamp_ntz",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    got = sorted((tuple(r) for r in quality.listed_gap_audit(spark, str(tmp_path)).collect()), key=str)

    counted = {(1, 2000, 1): (4, 2), (1, 1970, 1): (1, 1), (2, 2000, 1): (3, 1), (3, 2000, 1): (4, 2), (4, 2000, 1): (4, 2)}
    assert got == sorted(((*gap, *counted.get(gap[:3], (0, 0))) for gap in GAPS), key=str)

"""Operators on small rows built by the tests, including odd and malformed rows.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aforo.functions import text as T
from aforo.operators import aggregate, anomaly, constraints, reshape
from aforo.operators.parse import parse_daily_lines, parse_daily_readings, parse_monthly_lines
from aforo.sources import catalog

LANDED = dt.datetime(2024, 1, 1)


def lines_df(spark, lines, name="f.csv"):
    return spark.createDataFrame(
        [(name, i + 1, l, LANDED) for i, l in enumerate(lines)],
        "source_file string, line_no long, raw_line string, loaded_at timestamp_ntz",
    )


def test_text_parsers_accept_and_reject(spark):
    rows = [
        ("5", True), ("16000", True), ("0", True), ("15.0", True),
        ("1,5", False), ("1e3", False), (".5", False), ("5.", False), ("-4", False), (" 5", False), ("n/d", False),
    ]
    df = spark.createDataFrame(rows, "v string, ok boolean")
    got = df.select("ok", T.is_plain_decimal("v").alias("g")).collect()
    assert all(r.ok == r.g for r in got)
    ts = spark.createDataFrame(
        [("5/01/1981 0:00",), ("05/01/1981 00:00:30",), ("31/02/2001 00:00",), ("1/1/81 0:00",), ("01/01/2000 24:00",)],
        "t string",
    )
    parsed = [r.p for r in ts.select(T.day_first_timestamp_or_null("t").alias("p")).collect()]
    assert parsed[0] == dt.datetime(1981, 1, 5)
    assert parsed[1] == dt.datetime(1981, 1, 5, 0, 0, 30)
    assert parsed[2:] == [None, None, None]
    names = spark.createDataFrame(
        [("PUERTO ÁLAMO [15017010]",), ("PUERTO ÁLAMO  [15017010] [X]",), ("PUERTO ÁLAMO",), (None,), ("A [x",)], "n string"
    )
    assert [r.c for r in names.select(T.strip_bracket_tag("n").alias("c")).collect()] == [
        "PUERTO ÁLAMO", "PUERTO ÁLAMO", "PUERTO ÁLAMO", None, "A [x",
    ]


def test_daily_lines_skip_non_data_and_keep_flags_and_repeats(spark):
    lines = [
        "id;nombre;fecha;valor", "", " 7;X;01/01/2000 00:00;1", '"7;X;01/01/2000 00:00;1"', "# comment",
        "7;X;01/01/2000 00:00;-999", "7;X;02/01/2000 0:00;1,5", "7;X;02/01/2000 0:00;1,5", "7;X;03/01/2000 00:00;",
    ]
    got = parse_daily_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [r.line_no for r in got] == [6, 7, 8, 9]
    assert [r.value for r in got] == [-999.0, 1.5, 1.5, None]
    m = aggregate.monthly_mean(parse_daily_lines(lines_df(spark, lines)), ["station_code"]).collect()[0]
    assert m.monthly_value == pytest.approx((-999 + 1.5 + 1.5) / 3)
    assert (m.n_values, m.n_rows) == (3, 4)


@pytest.mark.parametrize("bad", ["7;X;31/02/2001 00:00;1", "7;X;01/01/2001 00:00;n/d", "7;X;01/01/2001 00:00;1.234,5"])
def test_malformed_daily_line_fails_the_job(spark, bad):
    with pytest.raises(PySparkException):
        parse_daily_lines(lines_df(spark, ["7;X;01/01/2000 00:00;1", bad])).collect()


def test_fielded_rows_without_value_are_skipped_and_bad_rows_fail(spark):
    ok = spark.createDataFrame(
        [("4", "n", "01/01/2000 00:00", "1,0", "x"), ("4", "n", "02/01/2000 00:00", "", "x"),
         ("4", "n", "03/01/2000 00:00", None, "x"), ("4", "n", "bad", None, "x")],
        "id_estacion string, nombre string, fecha string, valor string, origen string",
    )
    assert [r.value for r in parse_daily_readings(ok).collect()] == [1.0]
    bad = spark.createDataFrame([("4", "n", "32/01/2000 00:00", "1", "x")], ok.schema)
    with pytest.raises(PySparkException):
        parse_daily_readings(bad).collect()


def test_monthly_lines_keep_blank_values(spark):
    got = parse_monthly_lines(lines_df(spark, ["fecha;valor;", "1/01/2000;1;", "1/02/2000;;", ""])).collect()
    assert [(r.year, r.month, r.value) for r in got] == [(2000, 1, 1.0), (2000, 2, None)]


def test_key_and_row_checks(spark):
    df = spark.createDataFrame(
        [(1, 2000, 1, 1.0), (1, 2000, 1, 2.0), (1, None, 2, 1.0), (1, 2000, 13, 1.0)],
        "station_id long, year int, month int, v double",
    )
    kv = constraints.key_violations(df, ["station_id", "year", "month"]).collect()
    assert {(r.year, r.month) for r in kv} == {(2000, 1), (None, 2)}
    rv = constraints.row_violations(df, not_null=["year"]).collect()
    assert {(r.year, r.month) for r in rv} == {(None, 2), (2000, 13)}
    with pytest.raises(constraints.ConstraintViolation):
        constraints.check_primary_key(df, ["station_id", "year", "month"], "t")


def test_report_is_checked_in_one_job_and_shows_its_first_rows(spark):
    rows = spark.range(0, 1600, 1, 16)
    spark.sparkContext.setJobGroup("empty-report", "a report without rows")
    constraints.require_empty(rows.filter("id < 0"), "numbers")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("empty-report")) == 1
    with pytest.raises(constraints.ConstraintViolation, match=r"\[\{'id': 3\}, \{'id': 4\}\]"):
        constraints.require_empty(rows.select((1602 - F.col("id")).alias("id")), "numbers", sample=2)


def test_zscore_window_equals_aggregate_join(spark):
    monthly = spark.createDataFrame(
        [(1, y, m, float(v)) for y, m, v in [(2000, 1, 5), (2001, 1, 7), (2002, 1, 12), (2000, 2, 3), (2001, 2, 3), (2000, 3, 1)]],
        "station_id long, year int, month int, monthly_value double",
    )
    windowed = {(r.year, r.month): r.zscore for r in anomaly.seasonal_zscore(monthly, ["station_id"]).collect()}
    stats = aggregate.seasonal_stats(monthly, ["station_id"])
    joined = monthly.join(stats, ["station_id", "month"]).select(
        "year", "month", anomaly.standardize(F.col("monthly_value"), F.col("mean_value"), F.col("std_value")).alias("z")
    )
    for r in joined.collect():
        a, b = windowed[(r.year, r.month)], r.z
        assert (a is None and b is None) or a == pytest.approx(b)
    assert windowed[(2000, 2)] is None and windowed[(2000, 3)] is None


def test_pivot_and_unpivot_round_trip(spark):
    long = spark.createDataFrame(
        [(2000, 1, "a", 1.0), (2000, 1, "b", 2.0), (2001, 1, "a", 3.0)], "year int, month int, station string, value double"
    )
    wide = reshape.pivot_series(long, "station", ["a", "b"], "value", suffix="_monthly")
    assert wide.columns == ["year", "month", "a_monthly", "b_monthly"]
    back = reshape.unpivot_series(wide, ["a_monthly", "b_monthly"], "station", "value", suffix="_monthly")
    assert sorted(map(tuple, back.select("year", "month", "station", "value").collect())) == sorted(map(tuple, long.collect()))


def test_catalog_helpers(spark, tmp_path):
    from pyspark.sql.types import IntegerType, StructField, StructType

    schema = StructType([StructField("year", IntegerType()), StructField("month", IntegerType())])
    t = catalog.create_table(spark, "scratch_periods", schema, str(tmp_path / "t"))
    assert t.count() == 0 and t.columns == ["year", "month"]
    assert catalog.inline_periods(spark, [(2003, 11), (2004, 1)]).count() == 2


def test_salted_lookup_join_equals_plain_join(spark):
    from aforo.operators.joins import lookup_join

    # Made-up facts with one hot key, a NULL key and an unknown key.
    facts = spark.createDataFrame(
        [("a", i) for i in range(200)] + [("b", 1), (None, 2), ("zz", 3)], "code string, v long"
    )
    dim = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "key string, sid long")
    plain = sorted(map(tuple, facts.join(dim, facts.code == dim.key, "left").select("code", "v", "sid").collect()), key=str)
    salted = sorted(map(tuple, lookup_join(facts, dim, "code", "key", how="left", salts=7).select("code", "v", "sid").collect()), key=str)
    assert plain == salted
    inner = lookup_join(facts, dim, "code", "key", salts=7)
    assert inner.count() == 201

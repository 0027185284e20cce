"""Scores of flows that are equal, or exactly one deviation low, but for rounding."""

import pytest

from aforo.operators.parse import parse_daily_readings
from aforo.plans import climate


def write_lines(spark, folder, readings):
    """Daily lines of (code, year, day, value), all in June."""
    rows = [("f.txt", n, f"{code};N;{day}/6/{year} 0:00;{str(value).replace('.', ',')}") for n, (code, year, day, value) in enumerate(readings, 1)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, raw_line string")
    lines.selectExpr("*", "timestamp_ntz'2020-01-01 00:00:00' AS loaded_at").write.parquet(f"{folder}/daily_lines.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Gauge 1 has the same flow every June, from different numbers of readings.
    constant = [("1", 2000 + n, day, 0.7) for n, days in enumerate((3, 7, 10, 30)) for day in range(1, days + 1)]
    steps = [("2", 2000 + n, 1, value) for n, value in enumerate((0.1, 0.2, 0.3))]
    return write_lines(spark, str(tmp_path_factory.mktemp("june")), constant + steps)


def test_constant_flow_has_no_score(spark, folder):
    scores = {(r.station_code, r.year): r.zscore for r in climate.daily_lines_zscores(spark, folder).collect()}
    assert [scores["1", year] for year in range(2000, 2004)] == [None] * 4
    assert [scores["2", year] for year in range(2000, 2003)] == [-1, 0, 1]


def test_one_deviation_below_the_mean_is_no_drought(spark, folder):
    assert climate.drought_runs(spark, folder).count() == 0
    assert {(r.year, r.n_drought, r.share) for r in climate.drought_extent(spark, folder).collect()} == {(y, 0, 0) for y in (2000, 2001, 2002)}


@pytest.mark.parametrize("text, value", [("12,5", 12.5), (" -999 ", -999.0), ("1e3", 1000.0), ("12d", None), ("NaN", None), ("Infinity", None), ("1,2,3", None)])
def test_only_numbers_are_read_as_numbers(spark, text, value):
    readings = spark.createDataFrame([("1", "N", "1/6/2000 0:00", text, "x")], "id_estacion string, nombre string, fecha string, valor string, origen string")
    if value is not None:
        assert parse_daily_readings(readings).first().value == value
    else:
        with pytest.raises(Exception, match="malformed fielded reading value"):
            parse_daily_readings(readings).collect()

"""Jobs on small tables whose results were worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from aforo.operators.constraints import ConstraintViolation
from aforo.operators.reshape import sort_periods
from aforo.plans import climate, hydrology, layers

LINES = "source_file string, line_no long, raw_line string, loaded_at timestamp_ntz"


def daily_lines(spark, folder, values, code="7", landed=dt.datetime(2024, 1, 1)):
    """A table with one line for each day and value."""
    rows = [
        ("f.csv", n, f"{code};G;{day.day}/{day.month:02}/{day.year} 0:00;{value}".replace(".", ","), landed)
        for n, (day, value) in enumerate(values, 1)
    ]
    table = spark.createDataFrame(rows, LINES)
    table.write.parquet(f"{folder}/daily_lines.parquet")
    return table


def days(first, values):
    return [(first + dt.timedelta(days=n), value) for n, value in enumerate(values)]


def test_tied_anomalies_rank_by_year_and_month(spark, scratch_dir):
    # With two years of record, one of each calendar month's scores is 0.7071 and the other its negative.
    months = [(dt.date(year, month, 1), f"{month * 0.1 + year % 10 * 0.3:.1f}") for year in (2000, 2001) for month in (3, 6, 9)]
    daily_lines(spark, scratch_dir, months)
    got = {(r.kind, r.rank_no): (r.year, r.month) for r in climate.extreme_months(spark, scratch_dir).collect()}
    assert [got["low", n] for n in (1, 2, 3)] == [(2000, 3), (2000, 6), (2000, 9)]
    assert [got["high", n] for n in (1, 2, 3)] == [(2001, 3), (2001, 6), (2001, 9)]


def test_low_flow_ends_on_the_first_of_tied_days(spark, scratch_dir):
    flows = ["0.2"] * 31
    flows[14] = "0.1"
    daily_lines(spark, scratch_dir, days(dt.date(2001, 1, 1), flows))
    row = hydrology.low_flow_7day(spark, scratch_dir).first()
    assert row.end_date == dt.date(2001, 1, 15)
    assert row.min_7day == pytest.approx(1.3 / 7, abs=1e-4)


def test_tied_calendar_months_give_the_earlier_one(spark, scratch_dir):
    values = [(dt.date(year, month, 1), v) for month, pair in ((2, ("0.1", "0.5")), (5, ("0.4", "0.2")), (8, ("0.3", "0.3")))
              for year, v in zip((2000, 2001), pair)]
    daily_lines(spark, scratch_dir, values)
    row = climate.seasonal_amplitude(spark, scratch_dir).first()
    assert (row.wet_month, row.dry_month, row.amplitude) == (2, 2, 0.0)


def test_drought_run_ends_at_a_missing_month(spark, scratch_dir):
    # Five years of 10 and one of 1 put the dry year at -2.04 deviations; April of that year is missing.
    values = [(dt.date(year, month, 1), 1 if year == 2005 else 10) for year in range(2000, 2006) for month in range(1, 7)
              if (year, month) != (2005, 4)]
    daily_lines(spark, scratch_dir, values)
    runs = sorted((r.start_period, r.end_period, r.n_months) for r in climate.drought_runs(spark, scratch_dir).collect())
    assert runs == [(200501, 200503, 3), (200505, 200506, 2)]


def fielded(spark, folder, rows):
    schema = "id_estacion string, nombre string, fecha string, valor string, origen string"
    spark.createDataFrame([("7", "G", fecha, valor, "x") for fecha, valor in rows], schema).write.parquet(
        f"{folder}/daily_readings.parquet"
    )


def test_annual_maximum_and_coverage_with_a_tie_a_flag_and_a_repeat(spark, scratch_dir):
    fielded(spark, scratch_dir, [
        ("5/03/2000 0:00", "9"), ("2/02/2000 0:00", "9"), ("2/02/2000 0:00", "9"), ("3/02/2000 0:00", "-999"), ("1/01/2001 0:00", "4"),
    ])
    top = {r.year: r for r in hydrology.annual_max_flow(spark, scratch_dir).collect()}
    assert (top[2000].max_value, top[2000].max_date, top[2000].n_readings) == (9.0, dt.date(2000, 2, 2), 3)
    assert (top[2001].max_value, top[2001].max_date) == (4.0, dt.date(2001, 1, 1))


def test_rolling_mean_counts_calendar_months(spark, scratch_dir):
    fielded(spark, scratch_dir, [("1/01/2000 0:00", "2"), ("1/12/2000 0:00", "4"), ("1/01/2001 0:00", "9")])
    got = {(r.year, r.month): (r.n_months, r.rolling_mean) for r in hydrology.rolling_12m_mean(spark, scratch_dir).collect()}
    assert got == {(2000, 1): (1, 2.0), (2000, 12): (2, 3.0), (2001, 1): (2, 6.5)}


def test_a_malformed_line_leaves_earlier_layers_intact(spark, scratch_dir):
    daily_lines(spark, scratch_dir, [(dt.date(2000, 1, 1), "n/d")])
    with pytest.raises(ConstraintViolation):
        layers.run_all_layers(spark, scratch_dir, f"{scratch_dir}/warehouse")
    assert not layers.Warehouse(spark, f"{scratch_dir}/warehouse").exists(layers.BRONZE, "daily_lines")


def test_periods_sort_by_year_then_month(spark):
    rows = spark.createDataFrame([(2001, 1), (2000, 12), (2000, 2)], "year int, month int")
    assert [tuple(r) for r in sort_periods(rows).collect()] == [(2000, 2), (2000, 12), (2001, 1)]

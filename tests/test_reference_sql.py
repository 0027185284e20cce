"""Every job with an exactly stated result agrees with its reference SQL (DuckDB)."""

import pytest
from tests.oracle import assert_same_rows


from aforo.plans import quality

QUALITY_CASES = [
    (quality.export_quarantine, quality.EXPORT_QUARANTINE_SQL),
    (quality.export_station_names, quality.EXPORT_STATION_NAMES_SQL),
    (quality.registry_conflicts, quality.REGISTRY_CONFLICTS_SQL),
    (quality.export_series_catalog, quality.EXPORT_SERIES_CATALOG_SQL),
    (quality.unknown_gauges, quality.UNKNOWN_GAUGES_SQL),
    (quality.feed_layout_coverage, quality.FEED_LAYOUT_COVERAGE_SQL),
    (quality.raw_line_rejects, quality.RAW_LINE_REJECTS_SQL),
    (quality.daily_parse_errors, quality.DAILY_PARSE_ERRORS_SQL),
    (quality.monthly_key_violations, quality.MONTHLY_KEY_VIOLATIONS_SQL),
    (quality.duplicate_daily_readings, quality.DUPLICATE_DAILY_READINGS_SQL),
    (quality.listed_gap_audit, quality.LISTED_GAP_AUDIT_SQL),
    (quality.registry_validation, quality.REGISTRY_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", QUALITY_CASES, ids=[c[0].__name__ for c in QUALITY_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_quality_report_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


from aforo.plans import hydrology

HYDROLOGY_CASES = [
    (hydrology.rolling_12m_mean, hydrology.ROLLING_12M_MEAN_SQL),
    (hydrology.year_over_year_change, hydrology.YEAR_OVER_YEAR_CHANGE_SQL),
    (hydrology.annual_max_flow, hydrology.ANNUAL_MAX_FLOW_SQL),
    (hydrology.station_coverage, hydrology.STATION_COVERAGE_SQL),
    (hydrology.regional_monthly_mean, hydrology.REGIONAL_MONTHLY_MEAN_SQL),
    (hydrology.low_flow_7day, hydrology.LOW_FLOW_7DAY_SQL),
    (hydrology.flow_percentiles, hydrology.FLOW_PERCENTILES_SQL),
    (hydrology.annual_mean_trend, hydrology.ANNUAL_MEAN_TREND_SQL),
    (hydrology.running_record_highs, hydrology.RUNNING_RECORD_HIGHS_SQL),
    (hydrology.hot_gauge_diurnal_profile, hydrology.HOT_GAUGE_DIURNAL_PROFILE_SQL),
    (hydrology.subdaily_to_daily, hydrology.SUBDAILY_TO_DAILY_SQL),
    (hydrology.hot_gauges_wide, hydrology.HOT_GAUGES_WIDE_SQL),
]


@pytest.mark.parametrize("job,sql", HYDROLOGY_CASES, ids=[c[0].__name__ for c in HYDROLOGY_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_hydrology_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)

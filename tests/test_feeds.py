import pytest

from aforo.plans import feeds
from tests.oracle import assert_same_rows

CASES = [
    (feeds.silver_raw_daily_feed, feeds.SILVER_RAW_DAILY_FEED_SQL),
    (feeds.silver_fielded_daily_feed, feeds.SILVER_FIELDED_DAILY_FEED_SQL),
    (feeds.silver_export_feed, feeds.SILVER_EXPORT_FEED_SQL),
    (feeds.silver_monthly_lines_feed, feeds.SILVER_MONTHLY_LINES_FEED_SQL),
    (feeds.blank_month_fill, feeds.BLANK_MONTH_FILL_SQL),
    (feeds.listed_gap_values, feeds.LISTED_GAP_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)

import pytest

from daybook.plans import analytics_jobs, history_jobs
from tests.oracle import assert_same

CASES = [
    (history_jobs.station_rebrand_events, history_jobs.STATION_REBRAND_EVENTS_SQL),
    (analytics_jobs.province_price_dispersion, analytics_jobs.PROVINCE_PRICE_DISPERSION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)

import pytest

from daybook.plans import core_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.stage_gas_prices, J.STAGE_GAS_PRICES_SQL),
    (J.stage_gas_prices_timestamped, J.STAGE_GAS_PRICES_TIMESTAMPED_SQL),
    (J.stage_regions, J.STAGE_REGIONS_SQL),
    (J.stage_provinces, J.STAGE_PROVINCES_SQL),
    (J.stage_municipalities, J.STAGE_MUNICIPALITIES_SQL),
    (J.prices_full_build, J.PRICES_FULL_BUILD_SQL),
    (J.stations_full_build, J.STATIONS_FULL_BUILD_SQL),
    (J.prices_deduped, J.PRICES_DEDUPED_SQL),
    (J.prices_export, J.PRICES_EXPORT_SQL),
    (J.stations_export, J.STATIONS_EXPORT_SQL),
    (J.bounded_price_scan, J.BOUNDED_PRICE_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)

import pytest

from daybook.plans import history_jobs as J
from tests.oracle import assert_same

CASES = [
    (J.price_change_points, J.PRICE_CHANGE_POINTS_SQL),
    (J.daily_prices_from_changes, J.DAILY_PRICES_FROM_CHANGES_SQL),
    (J.day_snapshot_rebuild, J.DAY_SNAPSHOT_REBUILD_SQL),
    (J.prices_as_of_date, J.PRICES_AS_OF_DATE_SQL),
    (J.change_points_roundtrip_check, J.CHANGE_POINTS_ROUNDTRIP_CHECK_SQL),
    (J.global_price_row_number, J.GLOBAL_PRICE_ROW_NUMBER_SQL),
    (J.price_occurrence_number, J.PRICE_OCCURRENCE_NUMBER_SQL),
    (J.station_observed_range, J.STATION_OBSERVED_RANGE_SQL),
    (J.station_observation_gaps, J.STATION_OBSERVATION_GAPS_SQL),
    (J.stale_price_stations, J.STALE_PRICE_STATIONS_SQL),
    (J.station_attribute_versions, J.STATION_ATTRIBUTE_VERSIONS_SQL),
    (J.price_change_frequency, J.PRICE_CHANGE_FREQUENCY_SQL),
    (J.station_openings_closings, J.STATION_OPENINGS_CLOSINGS_SQL),
    (J.daily_snapshot_completeness, J.DAILY_SNAPSHOT_COMPLETENESS_SQL),
    (J.price_jump_events, J.PRICE_JUMP_EVENTS_SQL),
    (J.price_volatility_per_station, J.PRICE_VOLATILITY_PER_STATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)

import pytest

from daybook.plans import analytics_jobs as J
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (J.province_daily_price_summary, J.PROVINCE_DAILY_PRICE_SUMMARY_SQL),
    (J.national_daily_average, J.NATIONAL_DAILY_AVERAGE_SQL),
    (J.region_monthly_average, J.REGION_MONTHLY_AVERAGE_SQL),
    (J.cheapest_stations_per_province_day, J.CHEAPEST_STATIONS_PER_PROVINCE_DAY_SQL),
    (J.station_price_premium, J.STATION_PRICE_PREMIUM_SQL),
    (J.brand_station_counts, J.BRAND_STATION_COUNTS_SQL),
    (J.fuel_availability_by_region, J.FUEL_AVAILABILITY_BY_REGION_SQL),
    (J.weekday_price_pattern, J.WEEKDAY_PRICE_PATTERN_SQL),
    (J.diesel_gasoline_spread, J.DIESEL_GASOLINE_SPREAD_SQL),
    (J.municipality_price_ranking, J.MUNICIPALITY_PRICE_RANKING_SQL),
    (J.brand_price_index, J.BRAND_PRICE_INDEX_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_distinct_estimates_within_five_percent(spark, request, where):
    base = request.getfixturevalue(where)
    got = {r["month"]: r["stations_estimate"] for r in J.approx_distinct_stations_per_month(spark, base).collect()}
    exact = duckdb_frame(
        "SELECT date_trunc('month', date)::DATE AS month, count(DISTINCT station_id) AS n FROM raw_gas_prices GROUP BY 1",
        base,
    )
    assert len(got) == len(exact)
    for month, n in zip(exact["month"], exact["n"]):
        assert abs(got[month.date()] - n) <= 0.05 * n


def _exact_quantile(values, q):
    q = min(max(q, 0.0), 1.0)
    n = len(values)
    for i, v in enumerate(values):
        if i + 1 >= q * n:
            return v
    return values[-1]


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_tolerance(spark, request, where):
    small_dir = request.getfixturevalue(where)
    got = J.approx_price_quantiles_by_province(spark, small_dir).toPandas()
    values = duckdb_frame(
        J.CORE_WITH + J._LOC + "SELECT province_id, date_trunc('month', date)::DATE AS month, diesel_A FROM loc "
        "WHERE province_id IS NOT NULL AND diesel_A IS NOT NULL",
        small_dir,
    )
    groups = {(int(k[0]), k[1].date()): sorted(float(x) for x in g["diesel_A"]) for k, g in values.groupby(["province_id", "month"])}
    assert len(got) == len(groups)
    for _, row in got.iterrows():
        vals = groups[(int(row["province_id"]), row["month"])]
        assert row["rows"] == len(vals)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            v = float(row[col])
            assert v in vals
            # Sorted values: the smallest v with at least q*n values <= v.
            assert _exact_quantile(vals, q - 0.01) <= v <= _exact_quantile(vals, q + 0.01)


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_top_brands_cover_every_heavy_brand(spark, request, where):
    small_dir = request.getfixturevalue(where)
    from daybook.plans.sql_common import WS

    got = {r["brand"]: r["rows_estimate"] for r in J.approx_top_brands(spark, small_dir).collect()}
    exact = duckdb_frame(
        f"SELECT upper(trim(name, {WS})) AS brand, count(*) AS n, (SELECT count(*) FROM raw_gas_prices) AS total "
        "FROM raw_gas_prices WHERE name IS NOT NULL GROUP BY 1",
        small_dir,
    )
    for brand, n, total in zip(exact["brand"], exact["n"], exact["total"]):
        if n >= 0.01 * total:
            assert brand in got and abs(got[brand] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert brand not in got

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans import history_jobs
from daybook.plans import stored_reports as J
from daybook.plans.fuel import PRICE_MEASURES
from tests.oracle import assert_same

CASES = [
    (J.regional_price_index, J.REGIONAL_PRICE_INDEX_SQL),
    (J.station_table_drift, J.STATION_TABLE_DRIFT_SQL),
    (history_jobs.station_timetable, history_jobs.STATION_TIMETABLE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_same(job(spark, base), sql, base)


def test_index_ignores_openings_and_restarts_after_a_gap(spark):
    # Made-up prices: station 2 opens dear in February; nobody reports in April.
    rows = [(1, 1, 1.0), (1, 2, 1.1), (2, 2, 9.0), (1, 3, 2.2), (2, 3, 9.0), (1, 5, 3.0), (3, 1, 5.0)]
    prices = spark.createDataFrame([(s, dt.date(2024, m, 5), p) for s, m, p in rows], "station_id long, date date, diesel_A double")
    prices = prices.withColumns({m: F.lit(None).cast("double") for m in PRICE_MEASURES if m != "diesel_A"})
    stations = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, None)], "station_id long, region_id long")
    got = {r.month.month: r for r in J.chained_price_index(prices, stations).collect()}
    assert {m: (r.stations, r.matched) for m, r in got.items()} == {1: (1, 0), 2: (2, 1), 3: (2, 2), 5: (1, 0)}
    assert got[1].relative is None and got[5]["index"] == 100
    assert got[2]["index"] == pytest.approx(110) and got[3]["index"] == pytest.approx(110 * 2**0.5)


def test_drift_names_columns_and_missing_keys(spark):
    kind = "station_id long, name string, town string"
    kept = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", "x"), (3, "c", "y"), (None, "n", "z")], kind)
    full = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "d", "y"), (None, "n", "z")], kind)
    got = sorted(tuple(r) for r in J.table_drift(kept, full).fillna("-").collect())
    assert got == [(2, "name", "value"), (2, "town", "value"), (3, "-", "missing_in_rebuild"), (4, "-", "missing_in_maintained")]
    assert J.table_drift(kept, kept).count() == 0


@pytest.mark.parametrize(
    "schedule,hours",
    [
        ("S-L: 24h", [(1, "00:00", "24:00"), (6, "00:00", "24:00"), (7, "00:00", "24:00")]),
        ("x:\u00a0", None),
        ("M:22:00-06:00 ; m:22:00-06:00", [(2, "22:00", "06:00")]),
        ("D:08:00-14:00;D:16:00-24:00", [(7, "08:00", "14:00"), (7, "16:00", "24:00")]),
        ("L-V:08:00-24:30", None), ("L:24H;", None), ("", None), (None, None),
    ],
)
def test_opening_hours(spark, schedule, hours):
    row = spark.createDataFrame([(schedule,)], "schedule string").select(history_jobs.opening_hours("schedule").alias("h")).first()
    assert (None if row.h is None else sorted(tuple(h) for h in row.h)) == hours

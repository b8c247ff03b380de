"""Jobs over two time axes, identities, sketches, fields and opening hours."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from daybook.plans import belief_jobs, drift_jobs, identity_jobs, opening_jobs, sketch_jobs
from daybook.plans.analytics_jobs import PROVINCE_DAILY_PRICE_SUMMARY_SQL
from daybook.plans.core_jobs import prices_full_build, stations_full_build
from daybook.plans.fuel import PRICE_MEASURES, STATION_COLUMNS
from daybook.plans.inputs import raw_prices
from tests.oracle import assert_same

CASES = [
    (belief_jobs.prices_as_known_on, belief_jobs.PRICES_AS_KNOWN_ON_SQL),
    (opening_jobs.open_stations_by_hour, opening_jobs.OPEN_STATIONS_BY_HOUR_SQL),
    (drift_jobs.document_field_drift, drift_jobs.DOCUMENT_FIELD_DRIFT_SQL),
]


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("moment", [dt.datetime(2024, 12, 25, 18, 10), dt.datetime(2025, 1, 20)])
def test_what_was_known_equals_a_rebuild_from_the_documents_landed_by_then(spark, small_dir, moment):
    documents = spark.read.parquet(f"{small_dir}/snapshot_documents.parquet")
    known = belief_jobs.known_at(belief_jobs.belief_periods(documents), moment)
    landed = documents.where(F.col("landed_at") <= F.lit(moment).cast("timestamp_ntz"))
    rebuilt = belief_jobs.known_at(belief_jobs.belief_periods(landed), dt.datetime(9999, 1, 1))
    assert known.count() > 0
    assert known.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(known).count() == 0


def _staged(spark, rows):
    """Made-up stations: id, first and last day of 2024 by number, sign, address, latitude."""
    kind = "station_id long, a int, b int, name string, address string, latitude double"
    made = spark.createDataFrame(rows, kind).select("*", F.explode(F.sequence("a", "b")).alias("n"))
    made = made.withColumn("date", F.date_add(F.lit(dt.date(2024, 1, 1)), "n"))
    made = made.withColumn("longitude", F.lit(-3.7))
    return made.withColumns({c: F.lit(None).cast("string") for c in STATION_COLUMNS if c not in made.columns})


def test_renumbered_stations_are_linked_and_neighbours_are_not(spark):
    rows = [
        (1, 0, 40, "REPSOL", "CALLE MAYOR, 12", 40.0), (101, 43, 90, "Repsol", "Calle Mayor 12", 40.0005),
        # The next site of the same brand opens just then, and one far away has the same words.
        (2, 0, 90, "REPSOL", "CALLE MAYOR, 90", 40.002), (102, 42, 90, "REPSOL", "AVENIDA DEL SUR, 3", 40.001),
        (103, 43, 90, "REPSOL", "CALLE MAYOR, 12", 41.0),
        # Two closed stations match one new one: the one that closed last is its best.
        (3, 0, 10, "BP", "PLAZA 1", 42.0), (4, 0, 20, "BP", "PLAZA 1", 42.0), (104, 30, 90, "BP", "PLAZA 1", 42.0),
        # On the day of closing, after 91 days, without words and without a place nothing is linked.
        (5, 0, 10, "Q8", "VIA 5", 43.0), (105, 10, 20, "Q8", "VIA 5", 43.0), (6, 0, 10, "Q9", "VIA 5", 44.0), (106, 101, 120, "Q9", "VIA 5", 44.0),
        (7, 0, 10, None, None, 45.0), (107, 12, 20, "-", None, 45.0), (8, 0, 10, "X Y", "Z", None), (108, 12, 20, "X Y", "Z", None),
    ]
    got = {(r.old_id, r.new_id, r.similarity) for r in identity_jobs.identity_links(_staged(spark, rows)).collect()}
    assert got == {(1, 101, 1.0), (4, 104, 1.0)}


def test_sketches_stay_within_their_errors(spark, small_dir):
    got = sketch_jobs.price_sketches(spark, small_dir).toPandas()
    items = F.inline(F.array(*[F.struct(F.lit(m).alias("fuel"), F.col(m).cast("double").alias("v")) for m in PRICE_MEASURES]))
    places = stations_full_build(spark, small_dir).select("station_id", "province_id").distinct().where("province_id is not null")
    values = prices_full_build(spark, small_dir).join(places, "station_id").select("province_id", "station_id", "date", items).where("v is not null")
    values = values.toPandas()
    duckdb.register("sketched", got)
    duckdb.register("daily", values)
    wrong = " OR ".join(
        f"count(*) FILTER (WHERE v = p{q}) = 0 OR any_value(p{q}) < quantile_disc(v, {q / 100 - 0.01}) OR any_value(p{q}) > quantile_disc(v, {q / 100 + 0.01})"
        for q in (10, 50, 90)
    )
    bad = duckdb.sql(f"""SELECT s.province_id, s.fuel, period, period_start FROM sketched s JOIN daily d ON d.province_id = s.province_id AND d.fuel = s.fuel
      AND date_trunc(period, d.date) = s.period_start GROUP BY ALL
      HAVING {wrong} OR count(*) <> any_value(price_count) OR abs(any_value(stations_estimate) / count(DISTINCT station_id) - 1) > 0.05""").fetchall()
    assert bad == []
    groups = "SELECT count(*) FROM (SELECT DISTINCT province_id, fuel, date_trunc('{}', date) FROM daily)"
    assert len(got) == sum(duckdb.sql(groups.format(p)).fetchall()[0][0] for p in sketch_jobs.PERIODS)


def test_fields_come_go_and_change_type(spark):
    """Made-up documents, listed out of order; the broken third one changes nothing."""
    bodies = [
        {"Fecha": "x", "ListaEESSPrecio": [{"IDEESS": "1", "new ": None}, {}]},
        {"Fecha": 3, "ListaEESSPrecio": [{"IDEESS": 1}, {"IDEESS": "2"}]}, None, {"ListaEESSPrecio": [{"IDEESS": "1", "Margen": {"a": 1}}]},
    ]
    rows = [(9 - i, dt.datetime(2025, 1, 1 + i), json.dumps(b) if b else '{"Fecha": 1, "ListaEE') for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(rows[::-1], "landing_id long, landed_at timestamp_ntz, body string")
    assert {tuple(r) for r in drift_jobs.field_drift(frame).collect()} == {
        ("document", "Fecha", "string", 1, 9, 8, False), ("document", "Fecha", "number", 1, 8, 6, False),
        ("document", "ListaEESSPrecio", "array", 3, 9, None, False), ("record", "IDEESS", "string", 3, 9, None, True),
        ("record", "IDEESS", "number", 1, 8, 6, True), ("record", "new ", "null", 1, 9, 8, False), ("record", "Margen", "object", 1, 6, None, True),
    }


def test_open_counts_past_midnight_and_past_sunday(spark):
    rows = [(1, 7, "D: 22:00-06:00"), (2, 7, "L: 05:00-08:00; L: 07:00-09:00"), (3, 7, None), (4, None, "x"), (5, 8, "L-D: 24H")]
    got = sorted(map(tuple, opening_jobs.open_counts(spark.createDataFrame(rows, "station_id long, province_id long, schedule string")).fillna(-1).collect()))
    assert got == [(-1, 0, 10080, 0), (7, 0, 300, 1), (7, 300, 360, 2), (7, 360, 540, 1), (7, 540, 9960, 0), (7, 9960, 10080, 1), (8, 0, 10080, 1)]

"""Stations take the attributes of their first day. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions import strict_integer
from daybook.plans.fuel import STATION_COLUMNS
from daybook.plans.marts import first_seen_stations


def staged(spark, rows):
    frame = spark.createDataFrame(rows, "date date, station_id long, name string, region string")
    known = {"station_id": F.col("station_id"), "name": F.col("name"), "region_id": strict_integer("region", "region_id")}
    return frame.select("date", *[known.get(c, F.lit(None).cast("string")).alias(c) for c in STATION_COLUMNS])


def test_only_rows_of_first_days_are_sorted(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(day(2), 1, "late", "1"), (day(1), 1, "b", "1"), (day(1), 1, "a", "1"), (day(1), 2, "dated", "1"),
            (None, 2, "undated", "1"), (day(4), None, "no id, late", "1"), (day(3), None, "no id", None)]
    found = first_seen_stations(staged(spark, rows))
    assert {r.station_id: r.name for r in found.collect()} == {1: "a", 2: "undated", None: "no id"}
    below_the_sorts = found._jdf.queryExecution().executedPlan().toString().split("WindowGroupLimit")[-1]
    assert "Join" in below_the_sorts


def test_an_unreadable_id_of_a_later_day_stops_the_build(spark):
    rows = [(dt.date(2024, 1, 1), 1, "a", "1"), (dt.date(2024, 1, 2), 1, "a", "one")]
    with pytest.raises(Exception, match="not an integer region_id"):
        first_seen_stations(staged(spark, rows)).collect()

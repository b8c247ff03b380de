"""How many stations are open at any time of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.dedup import ascending_nulls_last, first_row_per_key
from daybook.plans import inputs
from daybook.plans.fuel import STATION_COLUMNS
from daybook.plans.history_jobs import STATION_TIMETABLE_SQL, opening_hours
from daybook.plans.sql_common import staged_select

DAY, WEEK = 1440, 10080


def _minutes(time: Column) -> Column:
    return F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int")


def open_hours(stations: DataFrame) -> DataFrame:
    """``station_id, opens, closes`` in minutes of the week for stations with a
    ``schedule``: the separate times in which each is open, none of them crossing the
    week's end.

    Hours that do not end after they begin last past midnight, on Sunday into Monday.
    """
    hours = stations.select("station_id", F.explode(opening_hours("schedule")).alias("h"))
    opens, closes = _minutes(F.col("h.opens")), _minutes(F.col("h.closes"))
    start = (F.col("h.weekday") - 1) * DAY + opens
    end = start + closes - opens + F.when(closes > opens, 0).otherwise(DAY)
    spans = hours.select("station_id", start.alias("a"), end.alias("b")).select("station_id", F.inline(F.array(
        F.struct(F.col("a").alias("opens"), F.least("b", F.lit(WEEK)).alias("closes")),
        F.struct(F.lit(0).alias("opens"), (F.col("b") - WEEK).alias("closes")),
    ))).where("closes > opens")
    # Hours that overlap or touch are one time: a new one begins after all before have ended.
    order = Window.partitionBy("station_id").orderBy("opens", "closes")
    ended = F.max("closes").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("new", F.coalesce(F.col("opens") > ended, F.lit(True))).withColumn("time", F.count_if("new").over(order))
    return apart.groupBy("station_id", "time").agg(F.min("opens").alias("opens"), F.max("closes").alias("closes")).drop("time")


def open_counts(stations: DataFrame) -> DataFrame:
    """``province_id, from_minute, to_minute, open_stations`` for stations with a
    ``province_id`` and ``schedule``: the longest runs of minutes of the week with one
    number of open stations.

    Openings and closings are added up per province and minute before they are put in
    order, so what is ordered never exceeds the minutes of a week.
    """
    times = open_hours(stations).join(stations.select("station_id", "province_id"), "station_id")
    turns = times.select("province_id", F.inline(F.array(
        F.struct(F.col("opens").alias("from_minute"), F.lit(1).alias("change")), F.struct(F.col("closes").alias("from_minute"), F.lit(-1).alias("change")),
    )))
    begin = stations.select("province_id", F.lit(0).alias("from_minute"), F.lit(0).alias("change"))
    changes = turns.unionByName(begin).where(F.col("from_minute") < WEEK).groupBy("province_id", "from_minute").agg(F.sum("change").alias("change"))
    week = Window.partitionBy("province_id").orderBy("from_minute")
    return changes.where("change != 0 or from_minute = 0").select(
        "province_id", "from_minute", F.coalesce(F.lead("from_minute").over(week), F.lit(WEEK)).alias("to_minute"),
        F.sum("change").over(week).alias("open_stations"),
    )


def open_stations_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """How many stations of each province are open at any time of the week, by their
    current opening hours."""
    staged = inputs.staged_prices(spark, base).select("date", *STATION_COLUMNS).where("station_id is not null")
    tie = ascending_nulls_last([c for c in STATION_COLUMNS if c != "station_id"])
    latest = first_row_per_key(staged, ["station_id"], [F.col("date").desc(), *tie])
    return open_counts(latest.select("station_id", "province_id", "schedule"))


_TIE = ", ".join(f"{c} NULLS LAST" for c in STATION_COLUMNS if c != "station_id")
_CLOCK = "(CAST(left({0}, 2) AS INTEGER) * 60 + CAST(right({0}, 2) AS INTEGER))"
_O, _C = _CLOCK.format("opens"), _CLOCK.format("closes")
# Counted minute by minute.
OPEN_STATIONS_BY_HOUR_SQL = f"""WITH t AS ({STATION_TIMETABLE_SQL}),
h AS (SELECT station_id, (weekday - 1) * 1440 + {_O} AS a, CASE WHEN {_C} > {_O} THEN {_C} - {_O} ELSE {_C} - {_O} + 1440 END AS n FROM t WHERE opens IS NOT NULL),
m AS (SELECT DISTINCT station_id, (a + unnest(range(0, n))) % 10080 AS minute FROM h),
s AS (SELECT station_id, CAST(province_id AS BIGINT) AS province_id FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date DESC, {_TIE}) AS k
  FROM (SELECT * FROM ({staged_select()}) WHERE station_id IS NOT NULL)) WHERE k = 1),
c AS (SELECT province_id, minute, count(*) AS n FROM m JOIN s USING (station_id) GROUP BY ALL),
g AS (SELECT p.province_id, w.minute, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT province_id FROM s) p CROSS JOIN (SELECT unnest(range(0, 10080)) AS minute) w
  LEFT JOIN c ON c.province_id IS NOT DISTINCT FROM p.province_id AND c.minute = w.minute),
r AS (SELECT province_id, minute, n FROM (SELECT *, lag(n) OVER (PARTITION BY province_id ORDER BY minute) AS b FROM g) WHERE b IS NULL OR b <> n)
SELECT province_id, CAST(minute AS INTEGER) AS from_minute, CAST(coalesce(lead(minute) OVER (PARTITION BY province_id ORDER BY minute), 10080) AS INTEGER) AS to_minute, n AS open_stations FROM r"""

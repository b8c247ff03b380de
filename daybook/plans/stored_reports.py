"""Reports over the maintained price and station tables alone: a chained regional
price index, and where the station table has drifted from a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import month_start
from daybook.plans import inputs
from daybook.plans.fuel import PRICE_MEASURES, STATIONS_COLUMNS
from daybook.plans.sql_common import CORE_WITH
from daybook.plans.table_jobs import PRICES_MONTH_REFRESH_SQL, STATIONS_WINDOW_UPSERT_SQL, merged_station_table, refreshed_price_table
from daybook.sources.tables import raw_scan
from daybook.sources.versions import read_version


def chained_price_index(prices: DataFrame, stations: DataFrame) -> DataFrame:
    """A monthly price index per region and fuel that only compares stations priced in
    both of two neighbouring months, so openings and closings do not move it.

    A station's monthly price is the mean of its positive prices. ``relative`` is
    the geometric mean of the matched stations' price ratios; ``index`` multiplies
    them up from 100, and starts again where no station is matched. Prices of
    stations without a row or region in ``stations`` are left out. Daily rows are
    averaged per station and month before anything else is shuffled.
    """
    monthly = (
        prices.where(F.col("station_id").isNotNull())
        .groupBy("station_id", month_start("date").alias("month"))
        .agg(*[F.avg(F.when(F.col(m) > 0, F.col(m).cast("double"))).alias(m) for m in PRICE_MEASURES])
    )
    regions = stations.where(F.col("region_id").isNotNull()).select("station_id", "region_id").distinct()
    items = F.array(*[F.when(F.col(m).isNotNull(), F.struct(F.lit(m).alias("fuel"), F.col(m).alias("price"))) for m in PRICE_MEASURES])
    priced = monthly.join(regions, "station_id").select(
        "region_id", "station_id", "month", F.explode(F.filter(items, lambda x: x.isNotNull())).alias("p")
    ).select("region_id", "station_id", "month", "p.*")
    history = Window.partitionBy("station_id", "region_id", "fuel").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    ratio = F.when(follows, F.ln(F.col("price") / F.lag("price").over(history)))
    table = priced.withColumn("ratio", ratio).groupBy("region_id", "fuel", "month").agg(
        F.count(F.lit(1)).alias("stations"), F.count("ratio").alias("matched"), F.avg("ratio").alias("step")
    )
    # One row per region, fuel and month from here on: windows as long as the calendar.
    months = Window.partitionBy("region_id", "fuel").orderBy("month")
    series = table.withColumn("series", F.count_if(F.col("matched") == 0).over(months))
    chained = Window.partitionBy("region_id", "fuel", "series").orderBy("month")
    level = 100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(chained))
    return series.select(
        "region_id", "fuel", "month", "stations", "matched", F.exp("step").alias("relative"), level.alias("index")
    )


def regional_price_index(spark: SparkSession, base: str) -> DataFrame:
    """The chained index from the price table kept by monthly refreshes and the station
    table kept by upserts, without reading raw rows again."""
    prices = raw_scan(spark, refreshed_price_table(spark, base))
    return chained_price_index(prices, read_version(spark, merged_station_table(spark, base)))


def table_drift(maintained: DataFrame, rebuilt: DataFrame, key: str = "station_id") -> DataFrame:
    """Where two versions of a keyed table disagree: ``key, column, problem``.

    A key that only one side holds gives one row; for others, each column whose
    set of distinct values differs gives one. NULL is a value and a key like any
    other; how often a value repeats does not matter.
    """
    columns = [c for c in maintained.columns if c != key]

    def values(df: DataFrame, side: str) -> DataFrame:
        sets = [F.sort_array(F.collect_set(F.struct(F.col(c).alias("v")))).alias(c) for c in columns]
        return df.groupBy(F.col(key).alias(f"{side}_key")).agg(*sets).select(f"{side}_key", F.struct(*columns).alias(side))

    both = values(maintained, "m").join(values(rebuilt, "r"), F.col("m_key").eqNullSafe(F.col("r_key")), "full_outer")
    row = lambda column, problem: F.struct(F.lit(column).cast("string").alias("column"), F.lit(problem).alias("problem"))
    differing = F.array(*[F.when(F.col("m")[c] != F.col("r")[c], row(c, "value")) for c in columns])
    found = (
        F.when(F.col("m").isNull(), F.array(row(None, "missing_in_maintained")))
        .when(F.col("r").isNull(), F.array(row(None, "missing_in_rebuild")))
        .otherwise(F.filter(differing, lambda x: x.isNotNull()))
    )
    return both.select(F.coalesce("m_key", "r_key").alias(key), F.explode(found).alias("d")).select(key, "d.*")


def station_table_drift(spark: SparkSession, base: str) -> DataFrame:
    """Where the station table kept by upserts disagrees with a full rebuild."""
    maintained = read_version(spark, merged_station_table(spark, base)).select(*STATIONS_COLUMNS)
    return table_drift(maintained, inputs.stations(spark, base).select(*STATIONS_COLUMNS))


REGIONAL_PRICE_INDEX_SQL = f"""WITH p AS ({PRICES_MONTH_REFRESH_SQL}), s AS ({STATIONS_WINDOW_UPSERT_SQL}),
regions AS (SELECT DISTINCT station_id, region_id FROM s WHERE region_id IS NOT NULL AND station_id IS NOT NULL),
long AS (UNPIVOT (SELECT station_id, date, {', '.join(PRICE_MEASURES)} FROM p) ON {', '.join(PRICE_MEASURES)} INTO NAME fuel VALUE price),
monthly AS (SELECT region_id, station_id, fuel, date_trunc('month', date)::DATE AS month, avg(CAST(price AS DOUBLE)) AS price
  FROM long JOIN regions USING (station_id) WHERE price > 0 GROUP BY ALL),
t AS (SELECT a.region_id, a.fuel, a.month, count(*) AS stations, count(b.price) AS matched, avg(ln(a.price / b.price)) AS step
  FROM monthly a LEFT JOIN monthly b ON b.station_id = a.station_id AND b.region_id = a.region_id AND b.fuel = a.fuel
    AND b.month = a.month - INTERVAL 1 MONTH GROUP BY ALL),
g AS (SELECT *, count(*) FILTER (matched = 0) OVER (PARTITION BY region_id, fuel ORDER BY month) AS series FROM t)
SELECT region_id, fuel, month, stations, matched, exp(step) AS relative,
  100 * exp(sum(coalesce(step, 0)) OVER (PARTITION BY region_id, fuel, series ORDER BY month)) AS index FROM g"""
_COMPARED = [c for c in STATIONS_COLUMNS if c != "station_id"]
_VALUES = " UNION ".join(f"SELECT station_id, '{c}' AS col, CAST({c} AS VARCHAR) AS v FROM {{0}}" for c in _COMPARED)
STATION_TABLE_DRIFT_SQL = f"""WITH m AS ({STATIONS_WINDOW_UPSERT_SQL}), f AS ({CORE_WITH}SELECT * FROM stations),
mv AS ({_VALUES.format('m')}), fv AS ({_VALUES.format('f')}),
d AS (SELECT DISTINCT station_id, col FROM ((SELECT * FROM mv EXCEPT SELECT * FROM fv) UNION ALL (SELECT * FROM fv EXCEPT SELECT * FROM mv))),
k AS (SELECT station_id, bool_or(here) AS in_m, bool_or(NOT here) AS in_f FROM (
  SELECT station_id, true AS here FROM m UNION ALL SELECT station_id, false FROM f) GROUP BY station_id)
SELECT station_id, NULL AS column, CASE WHEN in_m THEN 'missing_in_rebuild' ELSE 'missing_in_maintained' END AS problem FROM k WHERE NOT (in_m AND in_f)
UNION ALL SELECT d.station_id, d.col, 'value' FROM d JOIN k ON k.station_id IS NOT DISTINCT FROM d.station_id WHERE in_m AND in_f"""

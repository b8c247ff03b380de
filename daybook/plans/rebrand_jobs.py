"""What a new brand sign does to a station's diesel price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.plans.analytics_jobs import _WSRUN, STATION_PRICE_PREMIUM_SQL, brand_of, station_price_premium
from daybook.plans.history_jobs import STATION_ATTRIBUTE_VERSIONS_SQL, station_attribute_versions
from daybook.session import through_parquet

DAYS = 28


def rebrandings(versions: DataFrame) -> DataFrame:
    """``station_id, day, new_brand`` for each version of a station's attributes whose brand
    is not that of the version before. Versions without a brand are passed over."""
    named = versions.select("station_id", "valid_from", brand_of("name").alias("new_brand")).where("new_brand != ''")
    before = F.lag("new_brand").over(Window.partitionBy("station_id").orderBy("valid_from"))
    return named.withColumn("before", before).where("new_brand != before").select("station_id", F.col("valid_from").alias("day"), "new_brand")


def price_effect(changes: DataFrame, premiums: DataFrame) -> DataFrame:
    """``new_brand, relative_day, rebrandings, avg_relative`` for the four weeks before and
    after the day of a change.

    A station's level is its price as a share of the province's average that day, so
    what moves all prices of a province moves no level. Levels are compared with the
    station's own mean level before the change; changes without one are left out.
    """
    # Few stations change: only their prices are looked at further.
    near = premiums.where("diesel_A > 0 and province_avg > 0").join(changes, "station_id")
    near = near.withColumn("n", F.datediff("date", "day")).where(F.col("n").between(-DAYS, DAYS - 1))
    levels = near.groupBy("station_id", "day", "new_brand", "n").agg(F.avg(F.col("diesel_A").cast("double") / F.col("province_avg")).alias("level"))
    usual = F.avg(F.when(F.col("n") < 0, F.col("level"))).over(Window.partitionBy("station_id", "day"))
    relative = levels.withColumn("relative", F.col("level") / usual).where("relative is not null")
    return relative.groupBy("new_brand", F.col("n").alias("relative_day")).agg(
        F.count(F.lit(1)).alias("rebrandings"), F.avg("relative").alias("avg_relative")
    )


def rebrand_price_effect(spark: SparkSession, base: str) -> DataFrame:
    """How diesel prices move against the province around the day a station changes its sign."""
    changes = through_parquet(rebrandings(station_attribute_versions(spark, base)), "rebrandings")
    return price_effect(changes, station_price_premium(spark, base))


REBRAND_PRICE_EFFECT_SQL = f"""WITH v AS (SELECT station_id, valid_from, upper(regexp_replace(name, '{_WSRUN}', ' ', 'g')) AS b FROM ({STATION_ATTRIBUTE_VERSIONS_SQL})),
c AS (SELECT * FROM (SELECT *, lag(b) OVER (PARTITION BY station_id ORDER BY valid_from) AS p FROM v WHERE b <> '') WHERE b <> p),
l AS (SELECT c.station_id, c.valid_from, b, date - valid_from AS n, avg(CAST(diesel_A AS DOUBLE) / province_avg) AS level
  FROM c JOIN ({STATION_PRICE_PREMIUM_SQL}) p ON p.station_id = c.station_id AND p.date - c.valid_from BETWEEN -28 AND 27
  WHERE diesel_A > 0 AND province_avg > 0 GROUP BY ALL),
r AS (SELECT *, level / avg(CASE WHEN n < 0 THEN level END) OVER (PARTITION BY station_id, valid_from) AS r FROM l)
SELECT b AS new_brand, CAST(n AS INTEGER) AS relative_day, count(*) AS rebrandings, avg(r) AS avg_relative FROM r WHERE r IS NOT NULL GROUP BY ALL"""

"""Which prices were believed when.

Day documents land late and repeatedly, so a report made on one day can differ from
the same report made later. The table kept here has two time axes: the day a price is
for, and the time during which it was the one to believe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import comma_decimal, strict_integer
from daybook.operators.history import change_points
from daybook.plans.fuel import MEASURES
from daybook.plans.ingest_jobs import DOCUMENTS
from daybook.plans.sql_common import decimal_sql
from daybook.plans.stream_jobs import _records_sql
from daybook.session import run_folder
from daybook.sources.tables import MONTH, read_table, write_by_month
from daybook.streaming.snapshots import one_per_landing, snapshot_records

BELIEF_COLUMNS = ["date", "station_code", "station_id", "known_from", "known_to", *MEASURES]


def belief_periods(documents: DataFrame) -> DataFrame:
    """For every day and station, which prices counted from when to when.

    A station's record for a day is that of the latest file that holds one; of files landed
    at one moment, the one with the greatest id. A file that repeats the prices
    starts no period, and prices that return after others do. ``known_to`` is the
    moment from which other prices count, NULL while none do.
    """
    records = one_per_landing(snapshot_records(documents)).select(
        "date", F.col("station_id").alias("station_code"), strict_integer("station_id", "station_id").alias("station_id"),
        F.col("landed_at").cast("timestamp_ntz").alias("known_from"), "landing_id", *[comma_decimal(m).alias(m) for m in MEASURES],
    )
    key = ["date", "station_code"]
    moment = Window.partitionBy(*key, "known_from").orderBy(F.col("landing_id").desc())
    counting = records.withColumn("k", F.row_number().over(moment)).where("k = 1").drop("k", "landing_id")
    periods = change_points(counting, key, "known_from", MEASURES)
    until = F.lead("known_from").over(Window.partitionBy(*key).orderBy("known_from"))
    return periods.withColumn("known_to", until).select(*BELIEF_COLUMNS)


def known_at(periods: DataFrame, moment: dt.datetime) -> DataFrame:
    """The prices that were believed at a moment: what the files landed by then give."""
    at = F.lit(moment).cast("timestamp_ntz")
    known = periods.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
    return known.drop("known_from", "known_to", MONTH)


def prices_as_known_on(spark: SparkSession, base: str) -> DataFrame:
    """Store, by month, which prices were believed from when to when for every station
    and day, so that past reports can be reproduced."""
    table = run_folder(spark, "price_beliefs")
    write_by_month(belief_periods(read_table(spark, base, DOCUMENTS, spread=True)), table)
    return spark.read.parquet(table).select(*BELIEF_COLUMNS)


_TYPED = ", ".join(f"{decimal_sql(m)} AS {m}" for m in MEASURES)
_VALUES = ", ".join(MEASURES)
_LEAST = ", ".join(f"{decimal_sql(m)} NULLS LAST" for m in MEASURES)
PRICES_AS_KNOWN_ON_SQL = "WITH " + _records_sql() + f""",
c AS (SELECT date, station_id AS station_code, CAST(station_id AS BIGINT) AS station_id, landed_at AS known_from, {_TYPED} FROM (
  SELECT *, row_number() OVER (PARTITION BY date, station_id, landed_at ORDER BY landing_id DESC, {_LEAST}) AS k FROM recs) WHERE k = 1),
s AS (SELECT *, row_number() OVER w AS rn, ROW({_VALUES}) IS NOT DISTINCT FROM lag(ROW({_VALUES})) OVER w AS same
  FROM c WINDOW w AS (PARTITION BY date, station_code ORDER BY known_from))
SELECT date, station_code, station_id, known_from, lead(known_from) OVER (PARTITION BY date, station_code ORDER BY known_from) AS known_to, {_VALUES}
FROM s WHERE rn = 1 OR NOT same"""

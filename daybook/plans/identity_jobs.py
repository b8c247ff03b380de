"""Stations that closed and came back under another id.

A register gives a site a new id when its operator or address changes, which cuts its
price history in two. Closed and opened stations are compared where they lie close in
place and time, by the words of their signs and addresses, and linked when each is the
other's best match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.dedup import ascending_nulls_last, first_row_per_key
from daybook.operators.spatial import pairs_within
from daybook.plans.fuel import STATION_COLUMNS
from daybook.session import through_parquet

MOST_DAYS_BETWEEN = 90
MOST_KM_APART = 1.0
LEAST_SIMILARITY = 0.6
WORD = r"[\p{L}\p{Nd}]+"


def distinct_words(*texts: str) -> Column:
    """The distinct runs of letters or digits of several texts together, case ignored;
    NULL has none."""
    joined = F.lower(F.concat_ws(" ", *texts))
    return F.array_distinct(F.regexp_extract_all(joined, F.lit(WORD), F.lit(0)))


def station_ends(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every station's last day and every station's first day, each with the attributes
    it had then: ``station_id, day, latitude, longitude, words``."""
    rows = staged.where(F.col("station_id").isNotNull()).select("date", *STATION_COLUMNS)
    tie = ascending_nulls_last([c for c in STATION_COLUMNS if c != "station_id"])
    kept = ["station_id", F.col("date").alias("day"), "latitude", "longitude", distinct_words("name", "address").alias("words")]
    last = first_row_per_key(rows, ["station_id"], [F.col("date").desc(), *tie]).select(*kept)
    first = first_row_per_key(rows, ["station_id"], [F.col("date").asc(), *tie]).select(*kept)
    return last, first


def identity_links(staged: DataFrame) -> DataFrame:
    """``old_id, new_id, closed_on, opened_on, similarity`` of stations that are each
    other's best match.

    The new station opens 1 to 90 days after the old one's last day and within 1 km,
    and more than 0.6 of all words in either's sign and address are in both. The
    best match has the most words in common, then the fewest days between, then
    the least id. Stations without coordinates or words match none. Only stations
    that closed and opened within neighbouring periods of 90 days meet, so
    the stations that stay open are never compared with each other.
    """
    last, first = (through_parquet(df, "station_ends") for df in station_ends(staged))
    period = lambda day: F.floor(F.unix_date(day) / MOST_DAYS_BETWEEN)
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    soon = F.array_distinct(F.array(period(F.date_add("day", 1)), period(F.date_add("day", MOST_DAYS_BETWEEN))))
    closed = last.where(placed).select("station_id", "latitude", "longitude", F.explode(soon).alias("period"))
    opened = first.where(placed).select("station_id", "latitude", "longitude", period("day").alias("period"))
    near = pairs_within(closed, opened, "station_id", "latitude", "longitude", MOST_KM_APART, same=["period"])
    pairs = (
        near.select(F.col("station_id").alias("old_id"), F.col("other").alias("new_id"))
        .join(last.select(F.col("station_id").alias("old_id"), F.col("day").alias("closed_on"), F.col("words").alias("a")), "old_id")
        .join(first.select(F.col("station_id").alias("new_id"), F.col("day").alias("opened_on"), F.col("words").alias("b")), "new_id")
        .withColumn("days", F.datediff("opened_on", "closed_on"))
        .where(F.col("days").between(1, MOST_DAYS_BETWEEN) & (F.size(F.array_union("a", "b")) > 0))
        .withColumn("similarity", F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b")))
        .where(F.col("similarity") > LEAST_SIMILARITY)
    )
    order = [F.col("similarity").desc(), F.col("days").asc()]
    of_old = F.row_number().over(Window.partitionBy("old_id").orderBy(*order, "new_id"))
    of_new = F.row_number().over(Window.partitionBy("new_id").orderBy(*order, "old_id"))
    return (
        pairs.withColumn("of_old", of_old).withColumn("of_new", of_new).where("of_old = 1 and of_new = 1")
        .select("old_id", "new_id", "closed_on", "opened_on", "similarity")
    )

"""Stations that stopped reporting, watched on the stream of day documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import strict_integer
from daybook.streaming.snapshots import BATCH, snapshot_records


def report_batch(target: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that keeps which stations reported for which days.

    Each batch has a folder of its own, which a retry overwrites, and a day counts
    once however many files report it, so nothing is lost or repeated.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        records = snapshot_records(batch, keep=()).select(strict_integer("station_id", "station_id").alias("station_id"), "date")
        seen = records.where("station_id is not null").distinct().withColumn(BATCH, F.lit(epoch).cast("bigint"))
        seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(target)
    return write


def silence_periods(reports: DataFrame) -> DataFrame:
    """``station_id, silent_from, silent_to, days, back_on`` for every run of days without a
    report of a station after its first one, up to the latest day that any station
    reported; ``back_on`` is NULL while it is still silent.

    Late reports shorten, split or remove a silence the next time it is read. A
    station's window holds one row for each day it reported.
    """
    days = reports.select("station_id", "date").distinct()
    latest = days.agg(F.max("date")).first()[0]
    back = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    until = F.date_sub(F.coalesce("back_on", F.date_add(F.lit(latest).cast("date"), 1)), 1)
    return days.withColumn("back_on", back).select(
        "station_id", F.date_add("date", 1).alias("silent_from"), until.alias("silent_to"), F.datediff(until, "date").alias("days"), "back_on"
    ).where("days > 0")


def read_silences(spark: SparkSession, target: str) -> DataFrame:
    return silence_periods(spark.read.parquet(target))

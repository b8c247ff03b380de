"""Tables that are merged, clustered or kept from a stream."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.plans import cluster_jobs
from daybook.session import run_folder
from daybook.streaming.silence import read_silences, report_batch


def _files_read(frame) -> int:
    frame._jdf.queryExecution().executedPlan().executeCollect()
    return frame._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numFiles").value()


def test_a_read_of_one_area_and_month_opens_few_files(spark):
    # Made-up stations on a grid of 40 by 40, and some without a place or a station.
    stations = spark.range(1600).selectExpr("id as station_id", "double(36 + int(id / 40) * 0.2) as latitude", "double(-9 + (id % 40) * 0.3) as longitude")
    stations = stations.union(spark.createDataFrame([(5000, None, 1.0)], stations.schema))
    days = spark.range(60).select(F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("date"))
    ids = stations.select("station_id").union(spark.createDataFrame([(None,), (6000,)], "station_id long"))
    prices = days.join(ids).select("date", "station_id", *[F.lit(1).alias(c) for c in cluster_jobs.PRICES_COLUMNS[2:]])
    table = run_folder(spark, "clustered")
    cluster_jobs.write_clustered(prices, stations, table)
    january, box = (dt.date(2024, 1, 3), dt.date(2024, 1, 20)), cluster_jobs.Box(39.9, 40.5, -4.0, -3.0)
    whole, month = cluster_jobs.read_clustered(spark, table), cluster_jobs.read_clustered(spark, table, *january)
    found = cluster_jobs.read_clustered(spark, table, *january, box)
    inside = F.col("latitude").between(box.south, box.north) & F.col("longitude").between(box.west, box.east)
    expected = whole.where(inside & F.col("date").between(*january))
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0
    assert whole.count() == 60 * 1603
    assert 0 < _files_read(found) <= _files_read(month) / 8


def _documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/snapshot_documents.parquet").withColumn("batch", F.pmod("landing_id", F.lit(5)).cast("int"))


def test_silences_do_not_depend_on_order_or_retries(spark, small_dir):
    documents, found = _documents(spark, small_dir), []
    for order in ([0, 1, 2, 3, 4], [4, 2, 2, 0, 3, 1, 4]):
        target = run_folder(spark, "reports")
        for n in order:
            report_batch(target)(documents.where(F.col("batch") == n), n)
        found.append(sorted(map(str, read_silences(spark, target).collect())))
    assert found[0] == found[1] != []

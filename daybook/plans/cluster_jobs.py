"""The price history stored by month and by area.

Stations are put in order along a curve that keeps neighbours together, and cut into
areas with about equally many of them. Prices lie in one folder per month and area, and
a small table beside them holds each area's bounds, so a read within a box of
coordinates and a period of days opens the folders it needs and no others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans import inputs
from daybook.plans.fuel import PRICES_COLUMNS
from daybook.plans.sql_common import CORE_WITH
from daybook.session import run_folder, through_parquet
from daybook.sources.tables import MONTH, bounded_scan, with_month

#: Areas that the stations are cut into; a month has at most as many folders and one more.
AREAS = 64
AREA, NOWHERE = "area", -1


@dataclass(frozen=True)
class Box:
    """Bounds in degrees, inclusive."""

    south: float
    north: float
    west: float
    east: float


def curve_place(latitude: str, longitude: str) -> Column:
    """Where a point lies on a Z-shaped curve over the Earth: the bits of both its
    coordinates, of 16 each, in turn."""

    def spread(degrees: str, reach: int) -> Column:
        x = F.least(F.greatest(F.floor((F.col(degrees) + reach) / (2 * reach) * 65536), F.lit(0)), F.lit(65535)).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask).cast("long"))
        return x

    return F.shiftleft(spread(latitude, 90), 1).bitwiseOR(spread(longitude, 180))


def write_clustered(prices: DataFrame, stations: DataFrame, table: str, areas: int = AREAS) -> None:
    """Store daily prices with the ``latitude`` and ``longitude`` of their station.

    ``stations`` has one row a station. Prices of stations without coordinates, or of no
    station, lie in a folder of their own; their coordinates are as in ``stations``, or NULL.
    """
    points = stations.select("station_id", "latitude", "longitude").where("station_id is not null")
    points = points.withColumn("place", F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), curve_place("latitude", "longitude")))
    # At most as many numbers as there are areas reach the driver.
    cuts = sorted(set(points.where("place is not null").approxQuantile("place", [n / areas for n in range(1, areas)], 0.1 / areas)))
    area = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("place"))) if cuts else F.lit(0)
    points = points.withColumn(AREA, F.when(F.col("place").isNull(), NOWHERE).otherwise(area)).drop("place")
    points = through_parquet(points, "station_areas")
    rows = with_month(prices.join(points, "station_id", "left").fillna(NOWHERE, [AREA]))
    rows.hint("rebalance", MONTH, AREA).write.partitionBy(MONTH, AREA).parquet(f"{table}/prices")
    bounds = [f(c).alias(f"{n}_{c}") for c in ("latitude", "longitude") for n, f in (("min", F.min), ("max", F.max))]
    points.where(F.col(AREA) != NOWHERE).groupBy(AREA).agg(*bounds).write.parquet(f"{table}/areas")


def read_clustered(spark: SparkSession, table: str, start: dt.date | None = None, end: dt.date | None = None, box: Box | None = None) -> DataFrame:
    """The stored rows between two days and within a box; without days, or without a box,
    those of all. Rows without coordinates lie in no box."""
    rows = spark.read.parquet(f"{table}/prices")
    if box:
        meets = (F.col("max_latitude") >= box.south) & (F.col("min_latitude") <= box.north) & (F.col("max_longitude") >= box.west) & (F.col("min_longitude") <= box.east)
        areas = [r[0] for r in spark.read.parquet(f"{table}/areas").where(meets).select(AREA).collect()]
        inside = F.col("latitude").between(box.south, box.north) & F.col("longitude").between(box.west, box.east)
        rows = rows.where(F.col(AREA).isin(areas) & inside)
    rows = bounded_scan(rows, start, end, full_read=start is None and end is None)
    return rows.select(*PRICES_COLUMNS, "latitude", "longitude")


def clustered_price_table(spark: SparkSession, base: str) -> DataFrame:
    """Store all daily prices by month and area, and read them back."""
    table = run_folder(spark, "clustered_prices")
    stations = inputs.stations(spark, base).select("station_id", "latitude", "longitude").distinct()
    write_clustered(inputs.built_prices(spark, base), stations, table)
    return read_clustered(spark, table)


CLUSTERED_PRICE_TABLE_SQL = CORE_WITH + """SELECT p.*, s.latitude, s.longitude FROM prices p
LEFT JOIN (SELECT DISTINCT station_id, latitude, longitude FROM stations) s ON s.station_id = p.station_id"""

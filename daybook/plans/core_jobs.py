"""Core jobs: staging, the price and station tables, compression, exports.

Each job takes ``(spark, base)``, ``base`` being the folder of the landed
tables. Jobs whose product is a stored table write it under a fresh folder
of the session's shared workspace and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daybook.plans import inputs, marts
from daybook.plans.fuel import PRICES_COLUMNS, STATIONS_COLUMNS
from daybook.plans.sql_common import CORE_WITH, LISTS_CTE, MEASURE_LIST, staged_select
from daybook.session import run_folder
from daybook.sources.tables import bounded_scan, raw_scan, table_export, write_by_month
from daybook.sources.versions import read_version


def stage_gas_prices(spark: SparkSession, base: str) -> DataFrame:
    """Every raw price row typed, cleaned and keyed; no row removed."""
    return inputs.staged_prices(spark, base)


def stage_gas_prices_timestamped(spark: SparkSession, base: str) -> DataFrame:
    """Staged price rows with the day as its midnight UTC timestamp."""
    return inputs.staged_prices(spark, base, timestamped=True)


def stage_regions(spark: SparkSession, base: str) -> DataFrame:
    return inputs.staged_regions(spark, base)


def stage_provinces(spark: SparkSession, base: str) -> DataFrame:
    return inputs.staged_provinces(spark, base)


def stage_municipalities(spark: SparkSession, base: str) -> DataFrame:
    return inputs.staged_municipalities(spark, base)


def build_prices_table(spark: SparkSession, base: str) -> str:
    """Write the daily price table by month under a fresh folder; its path."""
    out = run_folder(spark, "prices")
    write_by_month(inputs.built_prices(spark, base), out)
    return out


def prices_full_build(spark: SparkSession, base: str) -> DataFrame:
    """Build the daily price table from all raw rows and store it by month.

    It always starts from the raw rows, landed or stored, whatever price table there is.
    """
    return raw_scan(spark, build_prices_table(spark, base)).select(*PRICES_COLUMNS)


def stations_full_build(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the station table (first-seen attributes with names)."""
    out = run_folder(spark, "stations")
    inputs.stations_from(spark, base, inputs.staged_prices(spark, base)).write.parquet(out)
    return spark.read.parquet(out).select(*STATIONS_COLUMNS)


def prices_deduped(spark: SparkSession, base: str) -> DataFrame:
    """One row per station and distinct price vector, at its first date."""
    return marts.prices_deduped(inputs.prices(spark, base)).select("station_id", *PRICES_COLUMNS[2:], "date")


def prices_export(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices with station attributes, exported as zstd Parquet."""
    out = run_folder(spark, "prices_export")
    table_export(marts.prices_export(inputs.prices(spark, base), inputs.materialized_stations(spark, base)), out)
    return read_version(spark, out)


def stations_export(spark: SparkSession, base: str) -> DataFrame:
    """Stations with first/last new-price dates, exported as zstd Parquet."""
    prices = inputs.prices(spark, base)
    out = run_folder(spark, "stations_export")
    table_export(marts.stations_export(inputs.stations(spark, base), marts.prices_deduped(prices)), out, single_file=True)
    return read_version(spark, out)


BOUNDED_SCAN_START = dt.date(2024, 2, 10)
BOUNDED_SCAN_END = dt.date(2024, 3, 5)


def bounded_price_scan(spark: SparkSession, base: str) -> DataFrame:
    """Read the stored price table only through a required date range.

    The table is built and stored by month, then scanned with both bounds:
    the ``month`` filter prunes partition folders and the ``date`` filter
    is pushed into the Parquet reader.
    """
    table = spark.read.parquet(build_prices_table(spark, base))
    return bounded_scan(table, BOUNDED_SCAN_START, BOUNDED_SCAN_END).select(*PRICES_COLUMNS)


STAGE_GAS_PRICES_SQL = staged_select()
STAGE_GAS_PRICES_TIMESTAMPED_SQL = staged_select("CAST(date AS TIMESTAMP)")
STAGE_REGIONS_SQL = f"WITH {LISTS_CTE} SELECT * FROM stg_regions"
STAGE_PROVINCES_SQL = f"WITH {LISTS_CTE} SELECT * FROM stg_provinces"
STAGE_MUNICIPALITIES_SQL = f"WITH {LISTS_CTE} SELECT * FROM stg_municipalities"
PRICES_FULL_BUILD_SQL = CORE_WITH + "SELECT * FROM prices"
STATIONS_FULL_BUILD_SQL = CORE_WITH + "SELECT * FROM stations"
PRICES_DEDUPED_SQL = CORE_WITH + f"SELECT station_id, {MEASURE_LIST}, min(date) AS date FROM prices GROUP BY ALL"
PRICES_EXPORT_SQL = CORE_WITH + """SELECT p.date, p.station_id, p.biodiesel, p.bioetanol, p.cng, p.diesel_A, p.diesel_B,
  p.diesel_premium, p.gasoline_95E10, p.gasoline_95E5_premium, p.gasoline_95E5, p.gasoline_98E10,
  p.gasoline_98E5, p.hydrogen, p.lng, p.lpg, s.address, s.latitude, s.longitude, s.municipality_id,
  s.name, s.province_id, s.region_id, s.restriction, s.road_side, s.schedule, s.sender, s.town,
  s.zip_code, s.municipality_name, s.province_name, s.region_name
FROM prices p LEFT JOIN stations s ON s.station_id = p.station_id"""
STATIONS_EXPORT_SQL = CORE_WITH + f""", ded AS (SELECT station_id, {MEASURE_LIST}, min(date) AS date FROM prices GROUP BY ALL),
rng AS (SELECT station_id, min(date) AS min_date, max(date) AS max_date FROM ded GROUP BY station_id)
SELECT s.*, r.min_date, r.max_date FROM stations s LEFT JOIN rng r ON r.station_id = s.station_id"""
BOUNDED_PRICE_SCAN_SQL = CORE_WITH + "SELECT * FROM prices WHERE date BETWEEN DATE '2024-02-10' AND DATE '2024-03-05'"


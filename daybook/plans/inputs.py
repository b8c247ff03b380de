"""Lazy readers of the raw tables and the core tables derived from them.

Every function takes a folder of tables and returns an unexecuted DataFrame;
Catalyst prunes columns and pushes filters into the Parquet scans of whatever
job consumes them. The folder holds landed tables or is a maintained warehouse:
raw rows and lists are read from its stored tables where it has them, and daily
prices and stations from theirs (``prices`` and ``stations``) or else built from
raw rows. So every report runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.joins import bounded_broadcast
from daybook.plans import marts, staging
from daybook.plans.fuel import PRICES_COLUMNS, RAW_COLUMNS, RAW_PRICES_SCHEMA, STATIONS_COLUMNS
from daybook.session import cut_lineage, path_exists
from daybook.sources.tables import raw_scan, read_table
from daybook.sources.versions import has_version, read_version


def raw_prices(spark: SparkSession, base: str) -> DataFrame:
    stored = f"{base.rstrip('/')}/raw_gas_prices"
    if path_exists(spark, stored):
        return raw_scan(spark, stored).select(*RAW_COLUMNS)
    return read_table(spark, base, "raw_gas_prices", RAW_PRICES_SCHEMA, spread=True)


def raw_list(spark: SparkSession, base: str, name: str) -> DataFrame:
    stored = f"{base.rstrip('/')}/{name}"
    return read_version(spark, stored) if has_version(spark, stored) else read_table(spark, base, name)


def staged_prices(spark: SparkSession, base: str, timestamped: bool = False) -> DataFrame:
    return staging.stage_prices(raw_prices(spark, base), timestamped)


def staged_regions(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_regions(raw_list(spark, base, "raw_regions"))


def staged_provinces(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_provinces(raw_list(spark, base, "raw_provinces"))


def staged_municipalities(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_municipalities(raw_list(spark, base, "raw_municipalities"))


def built_prices(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices built from all raw rows."""
    return marts.daily_prices(staged_prices(spark, base))


def prices(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices: the stored table, or the full build over all raw rows."""
    stored = f"{base.rstrip('/')}/prices"
    if path_exists(spark, stored):
        return raw_scan(spark, stored).select(*PRICES_COLUMNS)
    return built_prices(spark, base)


def stations_from(spark: SparkSession, base: str, staged: DataFrame) -> DataFrame:
    return marts.stations(
        staged,
        staged_regions(spark, base),
        staged_provinces(spark, base),
        staged_municipalities(spark, base),
    )


def stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations: the stored table, or the full build over all raw rows."""
    stored = f"{base.rstrip('/')}/stations"
    if has_version(spark, stored):
        return read_version(spark, stored).select(*STATIONS_COLUMNS)
    return stations_from(spark, base, staged_prices(spark, base))


# A station table holds one row per fuel station of a country (about 12,000
# in Spain); five million rows is far above any real register.
STATION_BROADCAST_ROWS = 5_000_000


def station_lookup(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Distinct station attributes, materialized once in the shared folder
    and marked for broadcast when its row count is within the bound."""
    table = cut_lineage(stations(spark, base).select(*columns).distinct())
    return bounded_broadcast(table, STATION_BROADCAST_ROWS)


def materialized_stations(spark: SparkSession, base: str) -> DataFrame:
    """The station table materialized once (reused and size-checked)."""
    return cut_lineage(stations(spark, base))

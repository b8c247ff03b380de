"""Table maintenance jobs: month-window refresh of the price table, a
time-range replace in a timestamp-keyed price table, a windowed station
upsert, and an export of a caller's SQL result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import incremental as I
from daybook.plans import inputs, marts
from daybook.plans.fuel import PRICES_COLUMNS, STATIONS_COLUMNS
from daybook.plans.sql_common import CORE_WITH, core_with_where
from daybook.session import run_folder
from daybook.sources.tables import query_export, raw_scan, write_by_month
from daybook.sources.versions import read_version, write_version

# The stand-in targets are built from the raw rows before this day, as if
# the tables had been last built then.
TARGET_BUILT_BEFORE = dt.date(2024, 7, 1)
REFRESH_START = dt.date(2024, 5, 15)
REFRESH_END = dt.date(2024, 12, 31)


def refresh_price_months(spark: SparkSession, base: str, target: str, start, end) -> list[dt.date]:
    """Rebuild the months of the price table whose first day lies in the
    window, from the raw rows of those months only."""
    window_rows = I.month_window_filter(inputs.raw_prices(spark, base), "date", start, end)
    new = marts.daily_prices(inputs.staging.stage_prices(window_rows))
    return I.month_insert_overwrite(new, target, start, end)


def refreshed_price_table(spark: SparkSession, base: str) -> str:
    """Where a price table lies that was last built in mid-2024 and then refreshed for
    June-December 2024."""
    target = run_folder(spark, "prices")
    early = inputs.raw_prices(spark, base).where(F.col("date") < F.lit(TARGET_BUILT_BEFORE))
    write_by_month(marts.daily_prices(inputs.staging.stage_prices(early)), target)
    refresh_price_months(spark, base, target, REFRESH_START, REFRESH_END)
    return target


def prices_month_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh June-December 2024 of a price table last built in mid-2024."""
    return raw_scan(spark, refreshed_price_table(spark, base)).select(*PRICES_COLUMNS)


REPLACE_START = dt.date(2024, 6, 10)
REPLACE_END = dt.date(2024, 8, 20)


def prices_range_replace(spark: SparkSession, base: str) -> DataFrame:
    """Replace 2024-06-10..2024-08-20 in a timestamp-keyed price table."""
    target = run_folder(spark, "prices_ts")
    raw = inputs.raw_prices(spark, base)
    early = inputs.staging.stage_prices(raw.where(F.col("date") < F.lit(TARGET_BUILT_BEFORE)), timestamped=True)
    write_by_month(marts.daily_prices(early), target)
    in_range = raw.where(F.col("date").between(F.lit(REPLACE_START), F.lit(REPLACE_END)))
    new = marts.daily_prices(inputs.staging.stage_prices(in_range, timestamped=True))
    I.time_range_replace(spark, new, target, REPLACE_START, REPLACE_END)
    return raw_scan(spark, target).select(*PRICES_COLUMNS)


UPSERT_BUILT_BEFORE = dt.date(2024, 1, 1)
UPSERT_START = dt.date(2024, 6, 1)
UPSERT_END = dt.date(2024, 12, 31)


def merged_station_table(spark: SparkSession, base: str) -> str:
    """Where a station table lies that was built from 2023 rows and then took in the
    stations seen in a later month window."""
    target = run_folder(spark, "stations")
    raw = inputs.raw_prices(spark, base)
    early = inputs.staging.stage_prices(raw.where(F.col("date") < F.lit(UPSERT_BUILT_BEFORE)))
    write_version(inputs.stations_from(spark, base, early), target)
    window = inputs.staging.stage_prices(I.month_window_filter(raw, "date", UPSERT_START, UPSERT_END))
    I.upsert_by_key(spark, inputs.stations_from(spark, base, window), target, ["station_id"])
    return target


def stations_window_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the stations seen in a month window into a station table built
    from 2023 rows: matched stations take their in-window first-seen rows,
    new stations are added, nothing is deleted."""
    return read_version(spark, merged_station_table(spark, base)).select(*STATIONS_COLUMNS)


def register_views(spark: SparkSession, base: str) -> None:
    """Expose the raw, staged and core tables to SQL under their names."""
    views = {
        "raw_gas_prices": inputs.raw_prices(spark, base),
        "stg__gas_prices": inputs.staged_prices(spark, base),
        "prices": inputs.prices(spark, base),
        "stations": inputs.stations(spark, base),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


# A caller's query: monthly national diesel average and reporting stations.
EXAMPLE_EXPORT_QUERY = """SELECT trunc(date, 'MM') AS month, count(DISTINCT station_id) AS stations,
  CAST(avg(CAST(diesel_A AS DOUBLE)) AS DOUBLE) AS avg_diesel
FROM prices WHERE diesel_A IS NOT NULL GROUP BY trunc(date, 'MM')"""


def sql_result_export(spark: SparkSession, base: str) -> DataFrame:
    """Run a caller's SQL text over the tables and export its result as one
    zstd Parquet file."""
    register_views(spark, base)
    return query_export(spark, EXAMPLE_EXPORT_QUERY, run_folder(spark, "sql_export"), single_file=True)


_P = ", ".join(PRICES_COLUMNS)
# Every dedup key holds its day, so a month rebuilt from its own raw rows
# equals the full build's rows of that month: the refreshed table is the
# full build over the old months plus the refreshed ones.
PRICES_MONTH_REFRESH_SQL = CORE_WITH + """SELECT * FROM prices
WHERE date < DATE '2024-06-01' OR (date >= DATE '2024-06-01' AND date < DATE '2025-01-01')"""
PRICES_RANGE_REPLACE_SQL = CORE_WITH + f"""SELECT CAST(date AS TIMESTAMP) AS date, {_P.split(', ', 1)[1]} FROM prices
WHERE date < DATE '2024-06-10' OR date BETWEEN DATE '2024-06-10' AND DATE '2024-08-20'"""
_STATIONS_BEFORE = "(" + core_with_where("date < DATE '2024-01-01'") + "SELECT * FROM stations)"
_STATIONS_WINDOW = "(" + core_with_where("date >= DATE '2024-06-01' AND date < DATE '2025-01-01'") + "SELECT * FROM stations)"
STATIONS_WINDOW_UPSERT_SQL = f"""WITH c AS (SELECT * FROM {_STATIONS_BEFORE}), n AS (SELECT * FROM {_STATIONS_WINDOW})
SELECT * FROM n
UNION ALL
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.station_id IS NOT DISTINCT FROM c.station_id)"""
SQL_RESULT_EXPORT_SQL = CORE_WITH + """SELECT date_trunc('month', date)::DATE AS month, count(DISTINCT station_id) AS stations,
  avg(CAST(diesel_A AS DOUBLE)) AS avg_diesel
FROM prices WHERE diesel_A IS NOT NULL GROUP BY 1"""

"""Staging: type, clean and key the raw tables without removing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import (
    comma_decimal,
    comma_double,
    date_to_timestamp,
    normalize_code,
    strict_integer,
    surrogate_key,
    trim_text,
)
from daybook.plans.fuel import STAGED_MEASURES


def staged_price_columns(timestamped: bool = False) -> list[Column]:
    """The 32 typed column expressions of a staged price row, over raw columns."""
    day = date_to_timestamp("date") if timestamped else F.col("date")
    return [
        day.alias("date"),
        strict_integer("station_id", "station_id").alias("station_id"),
        surrogate_key(F.col("date").cast("string"), F.col("station_id")).alias("price_id"),
        trim_text("name").alias("name"),
        trim_text("address").alias("address"),
        trim_text("town").alias("town"),
        trim_text("zip_code").alias("zip_code"),
        comma_double("longitude").alias("longitude"),
        comma_double("latitude").alias("latitude"),
        normalize_code("road_side").alias("road_side"),
        normalize_code("restriction").alias("restriction"),
        normalize_code("sender").alias("sender"),
        trim_text("schedule").alias("schedule"),
        strict_integer("region_id", "region_id").alias("region_id"),
        strict_integer("province_id", "province_id").alias("province_id"),
        strict_integer("municipality_id", "municipality_id").alias("municipality_id"),
        *[comma_decimal(m).alias(m) for m in STAGED_MEASURES],
    ]


def stage_prices(raw: DataFrame, timestamped: bool = False) -> DataFrame:
    """Raw price rows (33 strings) -> 32 typed columns, one row per raw row.

    ``price_id`` hashes the raw date text and the raw station id text, so two
    spellings of one id (``04375``, ``4375``) give two keys. The station and
    location names are dropped. With ``timestamped`` the day becomes its
    midnight UTC timestamp (for time-range loads); everything else is equal.
    """
    return raw.select(*staged_price_columns(timestamped))


def stage_regions(raw: DataFrame) -> DataFrame:
    """Regions list: integer ``id``, trimmed ``name``; every row kept."""
    return raw.select(strict_integer("id", "region id").alias("id"), trim_text("name").alias("name"))


def stage_provinces(raw: DataFrame) -> DataFrame:
    """Provinces list: integer ``id`` and ``region_id``, trimmed ``name``."""
    return raw.select(
        strict_integer("id", "province id").alias("id"),
        strict_integer("region_id", "region id").alias("region_id"),
        trim_text("name").alias("name"),
    )


def stage_municipalities(raw: DataFrame) -> DataFrame:
    """Municipalities list: integer ``id`` and ``province_id``, trimmed ``name``."""
    return raw.select(
        strict_integer("id", "municipality id").alias("id"),
        strict_integer("province_id", "province id").alias("province_id"),
        trim_text("name").alias("name"),
    )

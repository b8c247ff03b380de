"""Core tables: daily prices, stations, compressed prices and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.columns import star_except
from daybook.operators.dedup import ascending_nulls_last, first_row_per_key
from daybook.operators.joins import bounded_broadcast
from daybook.plans.fuel import BLEND_MEASURES, MEASURES, PRICES_COLUMNS, STATION_COLUMNS, STATIONS_COLUMNS
from daybook.session import cut_lineage

# Dimension lists hold one row per region, province or municipality of a
# country; a million rows is far above any real list.
DIMENSION_BROADCAST_ROWS = 1_000_000
STATION_BROADCAST_ROWS = 5_000_000


def daily_prices(staged: DataFrame) -> DataFrame:
    """One row per ``price_id`` (station-day key), then the key is dropped.

    Repeated loads of a day collapse to one row. Conflicting re-fetches keep
    the row that is smallest by date, station id and the 16 measures in
    output order, each ascending with NULLs last, so the result does not
    depend on load order.
    """
    order = [F.col("date").asc(), *ascending_nulls_last(["station_id", *MEASURES])]
    return first_row_per_key(staged.select("price_id", *PRICES_COLUMNS), ["price_id"], order).select(
        *PRICES_COLUMNS
    )


def first_seen_stations(staged: DataFrame) -> DataFrame:
    """Each station's earliest staged row of attributes (the date dropped).

    Ties on the earliest date are broken on the station columns in table
    order, ascending with NULLs last. Later renames are ignored by design.

    First days are found in a pass over the ids and dates alone, so the wide
    rows are sorted only for those days and not for the whole history.
    """
    tie = [c for c in STATION_COLUMNS if c != "station_id"]
    order = [F.col("date").asc(), *ascending_nulls_last(tie)]
    rows = staged.select("date", *STATION_COLUMNS)
    # A row without a date sorts first. The other ids are counted so that each is
    # read on every row: one that is no integer stops the build whatever its day.
    first_day = F.when(F.count("date") == F.count(F.lit(1)), F.min("date"))
    ids = [F.count(c).alias(c) for c in ("region_id", "province_id", "municipality_id")]
    firsts = cut_lineage(rows.groupBy(F.col("station_id").alias("__station")).agg(first_day.alias("__day"), *ids))
    firsts = bounded_broadcast(firsts.select("__station", "__day"), STATION_BROADCAST_ROWS)
    on_first_day = F.col("station_id").eqNullSafe(F.col("__station")) & F.col("date").eqNullSafe(F.col("__day"))
    return first_row_per_key(rows.join(firsts, on_first_day, "left_semi"), ["station_id"], order).select(
        *STATION_COLUMNS
    )


def stations(staged: DataFrame, regions: DataFrame, provinces: DataFrame, municipalities: DataFrame) -> DataFrame:
    """First-seen stations with their region, province and municipality names.

    Each name is looked up alone on the station's own id (the hierarchy is
    not walked); an unknown id gives NULL and an id listed k times gives k
    rows. The lists are broadcast after a row-count check.
    """
    def names(dim: DataFrame, key: str, name: str) -> DataFrame:
        return bounded_broadcast(
            dim.select(F.col("id").alias(key), F.col("name").alias(name)), DIMENSION_BROADCAST_ROWS
        )

    out = (
        first_seen_stations(staged)
        .join(names(regions, "region_id", "region_name"), "region_id", "left")
        .join(names(provinces, "province_id", "province_name"), "province_id", "left")
        .join(names(municipalities, "municipality_id", "municipality_name"), "municipality_id", "left")
    )
    return out.select(*STATIONS_COLUMNS)


def prices_deduped(prices: DataFrame) -> DataFrame:
    """One row per station and distinct 16-measure vector, dated at its first
    appearance. NULLs group together; a vector that comes back after a
    change adds no row (the lossless form is the change-point history)."""
    return prices.groupBy("station_id", *MEASURES).agg(F.min("date").alias("date"))


def station_date_range(df: DataFrame, keys: list[str], date_col: str = "date") -> DataFrame:
    """Least and greatest date per key, as ``min_date`` and ``max_date``."""
    return df.groupBy(*keys).agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def prices_export(prices: DataFrame, stations_table: DataFrame) -> DataFrame:
    """Daily prices (blend percentages dropped) with the station's stored
    attributes, whatever the price's date; a price without a station keeps
    NULL attributes."""
    st = bounded_broadcast(stations_table.select(*STATIONS_COLUMNS), STATION_BROADCAST_ROWS)
    shown = star_except(prices.select(*PRICES_COLUMNS), BLEND_MEASURES)
    return shown.join(st, "station_id", "left").select(*shown.columns, *star_except(st, ["station_id"]).columns)


def stations_export(stations_table: DataFrame, deduped: DataFrame) -> DataFrame:
    """Stations with the first and last day a new price vector appeared."""
    ranges = station_date_range(deduped, ["station_id"])
    return stations_table.join(ranges, "station_id", "left").select(*STATIONS_COLUMNS, "min_date", "max_date")

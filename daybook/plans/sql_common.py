"""DuckDB reference SQL shared by the jobs' own tests.

Each job module states what its job returns as a SQL text over the landed
tables (registered as views under their names). These fragments are the
common CTEs: staging, the daily price table and the station table. They are
test oracles only; the jobs themselves run on Spark DataFrames.
"""

from __future__ import annotations

from daybook.functions.parse import PLAIN_DECIMAL, WHITESPACE
from daybook.plans.fuel import MEASURES, STAGED_MEASURES, STATION_COLUMNS

WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
NULL_PART = "'_dbt_utils_surrogate_key_null_'"


def _trim(c: str) -> str:
    return f"trim({c}, {WS})"


def decimal_sql(c: str) -> str:
    dotted = f"replace({c}, ',', '.')"
    return f"CASE WHEN regexp_matches({dotted}, '{PLAIN_DECIMAL}') THEN TRY_CAST({dotted} AS DECIMAL(38,9)) END"


def staged_select(date_expr: str = "date") -> str:
    cols = [
        f"{date_expr} AS date",
        "CAST(station_id AS BIGINT) AS station_id",
        f"md5(coalesce(CAST(date AS VARCHAR), {NULL_PART}) || '-' || coalesce(station_id, {NULL_PART})) AS price_id",
        f"{_trim('name')} AS name",
        f"{_trim('address')} AS address",
        f"{_trim('town')} AS town",
        f"{_trim('zip_code')} AS zip_code",
        "TRY_CAST(replace(longitude, ',', '.') AS DOUBLE) AS longitude",
        "TRY_CAST(replace(latitude, ',', '.') AS DOUBLE) AS latitude",
        f"upper({_trim('road_side')}) AS road_side",
        f"upper({_trim('restriction')}) AS restriction",
        f"upper({_trim('sender')}) AS sender",
        f"{_trim('schedule')} AS schedule",
        "CAST(region_id AS BIGINT) AS region_id",
        "CAST(province_id AS BIGINT) AS province_id",
        "CAST(municipality_id AS BIGINT) AS municipality_id",
        *[f"{decimal_sql(m)} AS {m}" for m in STAGED_MEASURES],
    ]
    return "SELECT " + ",\n  ".join(cols) + "\nFROM raw_gas_prices"


_M = ", ".join(MEASURES)
_M_ORDER = ", ".join(f"{m} ASC NULLS LAST" for m in MEASURES)
_ST_TIE = ", ".join(f"{c} ASC NULLS LAST" for c in STATION_COLUMNS if c != "station_id")
_ST = ", ".join(STATION_COLUMNS)

STAGED_CTE = f"stg AS (\n{staged_select()}\n)"

LISTS_CTE = f"""stg_regions AS (SELECT CAST(id AS BIGINT) AS id, {_trim('name')} AS name FROM raw_regions),
stg_provinces AS (SELECT CAST(id AS BIGINT) AS id, CAST(region_id AS BIGINT) AS region_id, {_trim('name')} AS name FROM raw_provinces),
stg_municipalities AS (SELECT CAST(id AS BIGINT) AS id, CAST(province_id AS BIGINT) AS province_id, {_trim('name')} AS name FROM raw_municipalities)"""

PRICES_CTE = f"""prices AS (
  SELECT date, station_id, {_M} FROM (
    SELECT *, row_number() OVER (PARTITION BY price_id ORDER BY date ASC, station_id ASC NULLS LAST, {_M_ORDER}) AS rn
    FROM stg) WHERE rn = 1
)"""

STATIONS_CTE = f"""first_seen AS (
  SELECT {_ST} FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date ASC, {_ST_TIE}) AS rn
    FROM stg) WHERE rn = 1
),
stations AS (
  SELECT {', '.join('f.' + c for c in STATION_COLUMNS)},
         m.name AS municipality_name, p.name AS province_name, r.name AS region_name
  FROM first_seen f
  LEFT JOIN stg_regions r ON r.id = f.region_id
  LEFT JOIN stg_provinces p ON p.id = f.province_id
  LEFT JOIN stg_municipalities m ON m.id = f.municipality_id
)"""

# WITH clause holding stg, the staged lists, prices and stations.
CORE_WITH = f"WITH {STAGED_CTE},\n{LISTS_CTE},\n{PRICES_CTE},\n{STATIONS_CTE}\n"

MEASURE_LIST = _M


def core_with_where(condition: str) -> str:
    """CORE_WITH over the raw rows that satisfy ``condition`` only."""
    return CORE_WITH.replace("\nFROM raw_gas_prices\n", f"\nFROM raw_gas_prices WHERE {condition}\n", 1)

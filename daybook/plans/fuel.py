"""Schemas, field maps and column orders of the fuel-price snapshots."""

from __future__ import annotations

from pyspark.sql import types as T

# Spanish payload fields of one station record -> raw column names.
PRICE_FIELDS: dict[str, str] = {
    "Municipio": "municipality",
    "IDMunicipio": "municipality_id",
    "Provincia": "province",
    "IDProvincia": "province_id",
    "IDCCAA": "region_id",
    "Localidad": "town",
    "Dirección": "address",
    "Longitud (WGS84)": "longitude",
    "Latitud": "latitude",
    "Margen": "road_side",
    "Rótulo": "name",
    "Tipo Venta": "restriction",
    "Remisión": "sender",
    "Horario": "schedule",
    "C.P.": "zip_code",
    "IDEESS": "station_id",
    "Precio Gasolina 95 E5": "gasoline_95E5",
    "Precio Gasolina 95 E10": "gasoline_95E10",
    "Precio Gasolina 95 E5 Premium": "gasoline_95E5_premium",
    "Precio Gasolina 98 E5": "gasoline_98E5",
    "Precio Gasolina 98 E10": "gasoline_98E10",
    "Precio Gasoleo A": "diesel_A",
    "Precio Gasoleo B": "diesel_B",
    "Precio Gasoleo Premium": "diesel_premium",
    "Precio Bioetanol": "bioetanol",
    "Precio Biodiesel": "biodiesel",
    "Precio Gases licuados del petróleo": "lpg",
    "Precio Gas Natural Comprimido": "cng",
    "Precio Gas Natural Licuado": "lng",
    "Precio Hidrogeno": "hydrogen",
    "% BioEtanol": "perc_bioetanol",
    "% Éster metílico": "perc_methyl_ester",
}

# Spanish payload fields of the three location lists -> raw column names.
# The province id field is spelled IDPovincia by the publisher.
REGION_FIELDS = {"IDCCAA": "id", "CCAA": "name"}
PROVINCE_FIELDS = {"IDPovincia": "id", "IDCCAA": "region_id", "Provincia": "name"}
MUNICIPALITY_FIELDS = {"IDMunicipio": "id", "IDProvincia": "province_id", "Municipio": "name"}

# Landing endpoints of the location lists and the list each one refreshes.
DIMENSION_ENDPOINTS = {
    "regiones": ("regions", REGION_FIELDS, "raw_regions"),
    "provincias": ("provinces", PROVINCE_FIELDS, "raw_provinces"),
    "municipios": ("municipalities", MUNICIPALITY_FIELDS, "raw_municipalities"),
}

# The 16 measures in raw (load) order.
RAW_MEASURES = [
    "gasoline_95E5", "gasoline_95E10", "gasoline_95E5_premium", "gasoline_98E5",
    "gasoline_98E10", "diesel_A", "diesel_B", "diesel_premium", "bioetanol",
    "biodiesel", "perc_bioetanol", "perc_methyl_ester", "lpg", "cng", "lng", "hydrogen",
]

# The 16 measures in staged order (premium 95 before E10).
STAGED_MEASURES = [
    "gasoline_95E5", "gasoline_95E5_premium", "gasoline_95E10", "gasoline_98E5",
    "gasoline_98E10", "diesel_A", "diesel_B", "diesel_premium", "bioetanol",
    "biodiesel", "perc_bioetanol", "perc_methyl_ester", "lpg", "cng", "lng", "hydrogen",
]

# The 16 measures in mart order (alphabetical by name, case-insensitive).
MEASURES = [
    "biodiesel", "bioetanol", "cng", "diesel_A", "diesel_B", "diesel_premium",
    "gasoline_95E10", "gasoline_95E5_premium", "gasoline_95E5", "gasoline_98E10",
    "gasoline_98E5", "hydrogen", "lng", "lpg", "perc_bioetanol", "perc_methyl_ester",
]

# Blend percentages are measures but not prices.
BLEND_MEASURES = ["perc_bioetanol", "perc_methyl_ester"]
PRICE_MEASURES = [m for m in MEASURES if m not in BLEND_MEASURES]

# Raw price table columns, in load order; all strings but ``date``.
RAW_COLUMNS = [
    "municipality", "municipality_id", "province", "province_id", "region_id",
    "town", "address", "longitude", "latitude", "road_side", "name",
    "restriction", "sender", "schedule", "zip_code", "station_id", "date",
    *RAW_MEASURES,
]

RAW_PRICES_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "date" else T.StringType()) for c in RAW_COLUMNS]
)

STATION_ATTRIBUTES = [
    "name", "address", "town", "zip_code", "longitude", "latitude", "road_side",
    "restriction", "sender", "schedule", "region_id", "province_id", "municipality_id",
]

STAGED_COLUMNS = [
    "date", "station_id", "price_id", "name", "address", "town", "zip_code",
    "longitude", "latitude", "road_side", "restriction", "sender", "schedule",
    "region_id", "province_id", "municipality_id", *STAGED_MEASURES,
]

PRICES_COLUMNS = ["date", "station_id", *MEASURES]

# Station table column order; also the tie-break order of the first-seen row.
STATION_COLUMNS = [
    "address", "latitude", "longitude", "municipality_id", "name", "province_id",
    "region_id", "restriction", "road_side", "schedule", "sender", "station_id",
    "town", "zip_code",
]
STATIONS_COLUMNS = [*STATION_COLUMNS, "municipality_name", "province_name", "region_name"]

# Accepted code values of the staged station codes.
ACCEPTED_CODES = {
    "road_side": ["D", "I", "N"],
    "restriction": ["P", "A", "R"],
    "sender": ["DM", "OM"],
}

# Staged price columns that must never be NULL.
NOT_NULL_PRICE_COLUMNS = [
    "station_id", "date", "price_id", "restriction", "sender",
    "region_id", "province_id", "municipality_id",
]

RAW_TABLES = ["raw_gas_prices", "raw_regions", "raw_provinces", "raw_municipalities"]

"""Price reports: daily and monthly averages by place and fuel, rankings,
premiums, brands, availability, weekday patterns and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import month_start, trim_text
from daybook.functions.parse import WHITESPACE
from daybook.operators.dedup import ascending_nulls_last
from daybook.operators.joins import bounded_broadcast
from daybook.operators.measures import mean, measure_presence, measure_stats, unpivot
from daybook.plans import inputs
from daybook.plans.fuel import MEASURES, PRICE_MEASURES
from daybook.plans.sql_common import CORE_WITH
from daybook.session import cut_lineage

# A run of Unicode white space inside a name.
WHITESPACE_RUN = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE) + "]+"


def brand_of(name: str) -> F.Column:
    """A station sign as a brand: upper-cased, inner white-space runs made one space."""
    return F.upper(F.regexp_replace(F.col(name), WHITESPACE_RUN, " "))


def located_prices(spark: SparkSession, base: str, level: str) -> DataFrame:
    """Daily prices with the station's ``level`` id; stations without it dropped."""
    geo = inputs.station_lookup(spark, base, ["station_id", level]).where(F.col(level).isNotNull())
    return inputs.prices(spark, base).join(geo, "station_id")


def province_summary(located: DataFrame) -> DataFrame:
    """Stations pricing each fuel, cheapest, average and dearest price per province and
    day, of daily prices with a ``province_id``."""
    stats = measure_stats(located, ["province_id", "date"], PRICE_MEASURES)
    return stats.where(F.col("n") > 0).select(
        "province_id", "date", "fuel", F.col("n").alias("stations"), F.col("low").alias("min_price"),
        mean("total", "n").alias("avg_price"), F.col("high").alias("max_price"),
    )


def province_daily_price_summary(spark: SparkSession, base: str) -> DataFrame:
    """The daily price summary of every province over all stored or landed prices."""
    return province_summary(located_prices(spark, base, "province_id"))


def national_daily_average(spark: SparkSession, base: str) -> DataFrame:
    """National average price per fuel and day with its station count."""
    stats = measure_stats(inputs.prices(spark, base), ["date"], PRICE_MEASURES)
    return stats.where(F.col("n") > 0).select(
        "date", "fuel", F.col("n").alias("stations"), mean("total", "n").alias("avg_price"),
        F.col("low").alias("min_price"), F.col("high").alias("max_price"),
    )


def region_monthly_average(spark: SparkSession, base: str) -> DataFrame:
    """Monthly average price per region and fuel over all station-days,
    with the station-days and distinct stations behind it."""
    located = located_prices(spark, base, "region_id").withColumn("month", month_start("date"))
    # Two-level aggregation: per station first (map-side combined), then per
    # region and month, so distinct stations need no distinct aggregate.
    aggs = []
    for i, m in enumerate(PRICE_MEASURES):
        aggs += [F.count(m).alias(f"n__{i}"), F.sum(m).alias(f"total__{i}")]
    per_station = located.groupBy("region_id", "month", "station_id").agg(*aggs)
    aggs2 = []
    for i, _ in enumerate(PRICE_MEASURES):
        aggs2 += [
            F.sum(f"n__{i}").alias(f"days__{i}"),
            F.count_if(F.col(f"n__{i}") > 0).alias(f"st__{i}"),
            F.sum(f"total__{i}").alias(f"total__{i}"),
        ]
    wide = per_station.groupBy("region_id", "month").agg(*aggs2)
    items = F.array(*[
        F.struct(F.lit(m).alias("fuel"), F.col(f"days__{i}").alias("station_days"),
                 F.col(f"st__{i}").alias("stations"), F.col(f"total__{i}").alias("total"))
        for i, m in enumerate(PRICE_MEASURES)
    ])
    return (
        wide.select("region_id", "month", F.explode(items).alias("s"))
        .select("region_id", "month", "s.*")
        .where(F.col("station_days") > 0)
        .select("region_id", "month", "fuel", F.col("station_days").cast("bigint").alias("station_days"),
                F.col("stations").cast("bigint").alias("stations"), mean("total", "station_days").alias("avg_price"))
    )


CHEAPEST_PER_DAY = 3


def cheapest_stations_per_province_day(spark: SparkSession, base: str) -> DataFrame:
    """The three cheapest diesel stations per province and day."""
    located = located_prices(spark, base, "province_id").where(F.col("diesel_A") > 0)
    others = [m for m in MEASURES if m != "diesel_A"]
    w = Window.partitionBy("province_id", "date").orderBy(
        F.col("diesel_A").asc(), F.col("station_id").asc(), *ascending_nulls_last(others)
    )
    return (
        located.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= CHEAPEST_PER_DAY)
        .select("province_id", "date", F.col("rank").cast("int"), "station_id", "diesel_A")
    )


def station_price_premium(spark: SparkSession, base: str) -> DataFrame:
    """Each station's diesel price against its province's average that day."""
    located = located_prices(spark, base, "province_id").where(F.col("diesel_A").isNotNull())
    avg = F.avg(F.col("diesel_A").cast("double")).over(Window.partitionBy("province_id", "date"))
    return located.select(
        "station_id", "date", "province_id", "diesel_A", avg.alias("province_avg")
    ).withColumn("premium", F.col("diesel_A").cast("double") - F.col("province_avg"))


def brand_station_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stations and share of stations per brand sign in each province."""
    st = (
        inputs.stations(spark, base)
        .select("station_id", "name", "province_id")
        .where(F.col("province_id").isNotNull())
        .distinct()
        .withColumn("brand", brand_of("name"))
    )
    per_brand = st.groupBy("province_id", "brand").agg(F.countDistinct("station_id").alias("stations"))
    per_province = st.groupBy("province_id").agg(F.countDistinct("station_id").alias("__total"))
    return per_brand.join(per_province, "province_id").select(
        "province_id", "brand", "stations", (F.col("stations") / F.col("__total")).alias("share")
    )


def fuel_availability_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Share of each region's stations that ever offered each fuel."""
    regions = (
        inputs.stations(spark, base).select("station_id", "region_id")
        .where(F.col("region_id").isNotNull() & F.col("station_id").isNotNull()).distinct()
    )
    offered = measure_presence(inputs.prices(spark, base), ["station_id"], PRICE_MEASURES)
    # One row per (station, region) pair and one presence row per station:
    # plain counts per region are distinct-station counts.
    joined = regions.join(offered, "station_id", "left")
    wide = joined.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("stations"),
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in PRICE_MEASURES],
    )
    return unpivot(wide, ["region_id", "stations"], PRICE_MEASURES, "fuel", "offering").select(
        "region_id", "fuel", "stations", F.col("offering").cast("bigint").alias("offering"),
        (F.col("offering") / F.col("stations")).alias("share"),
    )


WEEKDAY_FUELS = ["diesel_A", "gasoline_95E5"]


def weekday_price_pattern(spark: SparkSession, base: str) -> DataFrame:
    """Average diesel and petrol price by ISO day of the week."""
    prices = inputs.prices(spark, base).withColumn("weekday", (F.weekday("date") + 1).cast("int"))
    stats = measure_stats(prices, ["weekday"], WEEKDAY_FUELS)
    return stats.where(F.col("n") > 0).select(
        "fuel", "weekday", F.col("n").alias("station_days"), mean("total", "n").alias("avg_price")
    )


def diesel_gasoline_spread(spark: SparkSession, base: str) -> DataFrame:
    """Daily national gap between average petrol and average diesel."""
    daily = inputs.prices(spark, base).groupBy("date").agg(
        F.count("gasoline_95E5").alias("ng"), F.sum("gasoline_95E5").alias("tg"),
        F.count("diesel_A").alias("nd"), F.sum("diesel_A").alias("td"),
    )
    return (
        daily.where((F.col("ng") > 0) & (F.col("nd") > 0))
        .select("date", mean("tg", "ng").alias("avg_gasoline"), mean("td", "nd").alias("avg_diesel"))
        .withColumn("spread", F.col("avg_gasoline") - F.col("avg_diesel"))
    )


MIN_RANKED_STATIONS = 3


def municipality_price_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Municipalities ranked by monthly average diesel price (at least three
    stations), equal averages sharing a rank."""
    located = located_prices(spark, base, "municipality_id").where(F.col("diesel_A").isNotNull())
    per_station = located.groupBy("municipality_id", month_start("date").alias("month"), "station_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("diesel_A").alias("t")
    )
    monthly = (
        per_station.groupBy("month", "municipality_id")
        .agg(F.count(F.lit(1)).alias("stations"), F.sum("n").alias("n"), F.sum("t").alias("t"))
        .where(F.col("stations") >= MIN_RANKED_STATIONS)
        .withColumn("exact_avg", F.col("t").cast("decimal(22,9)") / F.col("n").cast("decimal(10,0)"))
    )
    w = Window.partitionBy("month").orderBy(F.col("exact_avg").asc())
    return monthly.select(
        "month", "municipality_id", "stations", mean("t", "n").alias("avg_diesel"),
        F.dense_rank().over(w).cast("int").alias("rank"),
    )


def brand_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Each brand's monthly average petrol price over the national monthly average."""
    brands = (
        inputs.stations(spark, base).select("station_id", brand_of("name").alias("brand"))
        .groupBy("station_id").agg(F.min("brand").alias("brand"))
    )
    brands = bounded_broadcast(cut_lineage(brands), inputs.STATION_BROADCAST_ROWS)
    rows = (
        inputs.prices(spark, base).where(F.col("gasoline_95E5").isNotNull())
        .select("station_id", month_start("date").alias("month"), "gasoline_95E5")
        .join(brands, "station_id", "left")
    )
    per_brand = rows.groupBy("brand", "month").agg(
        F.count(F.lit(1)).alias("station_days"), F.sum("gasoline_95E5").alias("t")
    )
    # The national figures per month from the (small) per-brand table.
    month = Window.partitionBy("month")
    national = per_brand.withColumn("nn", F.sum("station_days").over(month)).withColumn("nt", F.sum("t").over(month))
    return national.select(
        "brand", "month", "station_days", mean("t", "station_days").alias("avg_price"),
        (mean("t", "station_days") / mean("nt", "nn")).alias("index"),
    )


# Relative standard deviation of the distinct-count sketch; 1% keeps every
# monthly estimate well inside a 5% error.
DISTINCT_RSD = 0.01


def approx_distinct_stations_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct raw station ids reporting per month (HyperLogLog++)."""
    raw = inputs.raw_prices(spark, base)
    return raw.groupBy(month_start("date").alias("month")).agg(
        F.approx_count_distinct("station_id", DISTINCT_RSD).alias("stations_estimate")
    )


# Rank accuracy of the quantile sketch: error at most 1/10,000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_price_quantiles_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile diesel price per province
    and month (Greenwald-Khanna sketches merged across tasks)."""
    located = located_prices(spark, base, "province_id").where(F.col("diesel_A").isNotNull())
    q = F.percentile_approx("diesel_A", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        located.groupBy("province_id", month_start("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("province_id", "month", "rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p90"))
    )


TOP_BRAND_SHARE = 0.01


def approx_top_brands(spark: SparkSession, base: str) -> DataFrame:
    """Brand signs carrying at least 1% of all loaded price rows.

    Counts are exact partial aggregates (one row per brand and task crosses
    the shuffle), which is within any estimate's tolerance and cheaper than
    a sketch when brands follow a steep power law.
    """
    raw = inputs.raw_prices(spark, base)
    total = raw.count()
    brand = F.upper(trim_text("name"))
    return (
        raw.where(F.col("name").isNotNull())
        .groupBy(brand.alias("brand"))
        .agg(F.count(F.lit(1)).alias("rows_estimate"))
        .where(F.col("rows_estimate") >= F.lit(TOP_BRAND_SHARE * total))
    )


_PM = PRICE_MEASURES
_WSRUN = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE) + "]+"


def _stats_sql(keys: str, source: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {keys}, '{m}' AS fuel, count({m}) AS n, min({m}) AS lo, avg({m}) AS av, max({m}) AS hi FROM {source} GROUP BY {keys}"
        for m in _PM
    )


_LOC = ", loc AS (SELECT p.*, s.province_id, s.region_id, s.municipality_id FROM prices p JOIN (SELECT DISTINCT station_id, province_id, region_id, municipality_id FROM stations) s ON s.station_id = p.station_id)\n"
PROVINCE_DAILY_PRICE_SUMMARY_SQL = CORE_WITH + _LOC + f"""SELECT province_id, date, fuel, n AS stations, lo AS min_price, av AS avg_price, hi AS max_price
FROM ({_stats_sql('province_id, date', '(SELECT * FROM loc WHERE province_id IS NOT NULL)')}) WHERE n > 0"""
NATIONAL_DAILY_AVERAGE_SQL = CORE_WITH + f"""SELECT date, fuel, n AS stations, av AS avg_price, lo AS min_price, hi AS max_price
FROM ({_stats_sql('date', 'prices')}) WHERE n > 0"""
REGION_MONTHLY_AVERAGE_SQL = CORE_WITH + _LOC + "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT region_id, date_trunc('month', date)::DATE AS month, '{m}' AS fuel, count({m}) AS station_days, count(DISTINCT CASE WHEN {m} IS NOT NULL THEN station_id END) AS stations, avg({m}) AS avg_price FROM loc WHERE region_id IS NOT NULL GROUP BY ALL"
    for m in _PM
) + ") WHERE station_days > 0"
CHEAPEST_STATIONS_PER_PROVINCE_DAY_SQL = CORE_WITH + _LOC + f"""SELECT province_id, date, CAST(rank AS INTEGER) AS rank, station_id, diesel_A FROM (
  SELECT *, row_number() OVER (PARTITION BY province_id, date ORDER BY diesel_A, station_id,
    {', '.join(m + ' NULLS LAST' for m in MEASURES if m != 'diesel_A')}) AS rank
  FROM loc WHERE province_id IS NOT NULL AND diesel_A > 0) WHERE rank <= 3"""
STATION_PRICE_PREMIUM_SQL = CORE_WITH + _LOC + """SELECT station_id, date, province_id, diesel_A, province_avg, CAST(diesel_A AS DOUBLE) - province_avg AS premium FROM (
  SELECT *, avg(CAST(diesel_A AS DOUBLE)) OVER (PARTITION BY province_id, date) AS province_avg FROM loc WHERE province_id IS NOT NULL AND diesel_A IS NOT NULL)"""
BRAND_STATION_COUNTS_SQL = CORE_WITH + f""", st AS (SELECT DISTINCT station_id, name, province_id, upper(regexp_replace(name, '{_WSRUN}', ' ', 'g')) AS brand FROM stations WHERE province_id IS NOT NULL),
tot AS (SELECT province_id, count(DISTINCT station_id) AS t FROM st GROUP BY province_id)
SELECT st.province_id, brand, count(DISTINCT station_id) AS stations, count(DISTINCT station_id) / any_value(tot.t) AS share
FROM st JOIN tot USING (province_id) GROUP BY st.province_id, brand"""
FUEL_AVAILABILITY_BY_REGION_SQL = CORE_WITH + """, st AS (SELECT DISTINCT station_id, region_id FROM stations WHERE region_id IS NOT NULL),
tot AS (SELECT region_id, count(DISTINCT station_id) AS stations FROM st GROUP BY region_id),
per AS (""" + "\nUNION ALL ".join(
    f"SELECT t.region_id, '{m}' AS fuel, t.stations, (SELECT count(DISTINCT st.station_id) FROM st WHERE st.region_id = t.region_id AND st.station_id IN (SELECT station_id FROM prices WHERE {m} IS NOT NULL)) AS offering FROM tot t"
    for m in _PM
) + ")\nSELECT region_id, fuel, stations, offering, offering / stations AS share FROM per"
WEEKDAY_PRICE_PATTERN_SQL = CORE_WITH + """SELECT 'diesel_A' AS fuel, CAST(isodow(date) AS INTEGER) AS weekday, count(diesel_A) AS station_days, avg(diesel_A) AS avg_price FROM prices WHERE diesel_A IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'gasoline_95E5', CAST(isodow(date) AS INTEGER), count(gasoline_95E5), avg(gasoline_95E5) FROM prices WHERE gasoline_95E5 IS NOT NULL GROUP BY ALL"""
DIESEL_GASOLINE_SPREAD_SQL = CORE_WITH + """SELECT date, avg(gasoline_95E5) AS avg_gasoline, avg(diesel_A) AS avg_diesel, avg(gasoline_95E5) - avg(diesel_A) AS spread
FROM prices GROUP BY date HAVING count(gasoline_95E5) > 0 AND count(diesel_A) > 0"""
MUNICIPALITY_PRICE_RANKING_SQL = CORE_WITH + _LOC + """, m AS (SELECT date_trunc('month', date)::DATE AS month, municipality_id, count(DISTINCT station_id) AS stations, avg(diesel_A) AS avg_diesel
  FROM loc WHERE municipality_id IS NOT NULL AND diesel_A IS NOT NULL GROUP BY ALL HAVING count(DISTINCT station_id) >= 3)
SELECT month, municipality_id, stations, avg_diesel, CAST(dense_rank() OVER (PARTITION BY month ORDER BY avg_diesel) AS INTEGER) AS rank FROM m"""
BRAND_PRICE_INDEX_SQL = CORE_WITH + f""", b AS (SELECT station_id, min(upper(regexp_replace(name, '{_WSRUN}', ' ', 'g'))) AS brand FROM stations GROUP BY station_id),
r AS (SELECT b.brand, date_trunc('month', p.date)::DATE AS month, p.gasoline_95E5 FROM prices p LEFT JOIN b ON b.station_id = p.station_id WHERE p.gasoline_95E5 IS NOT NULL),
nat AS (SELECT month, avg(gasoline_95E5) AS na FROM r GROUP BY month)
SELECT brand, r.month, count(*) AS station_days, avg(gasoline_95E5) AS avg_price, avg(gasoline_95E5) / any_value(na) AS "index"
FROM r JOIN nat USING (month) GROUP BY brand, r.month"""


def province_price_dispersion(spark: SparkSession, base: str) -> DataFrame:
    """Daily spread of diesel prices per province: range and interquartile
    range (linear interpolation between ranks), with the station-days
    behind them. Exact percentiles keep one count per distinct price of a
    province-day, a set bounded by the stations of the province."""
    located = located_prices(spark, base, "province_id").where(F.col("diesel_A").isNotNull())
    d = F.col("diesel_A").cast("double")
    q = F.percentile(d, F.array(F.lit(0.25), F.lit(0.75)))
    return (
        located.groupBy("province_id", "date")
        .agg(F.count(F.lit(1)).alias("stations"), F.min(d).alias("min_price"), F.max(d).alias("max_price"), q.alias("q"))
        .select(
            "province_id", "date", "stations", "min_price", "max_price",
            (F.col("max_price") - F.col("min_price")).alias("price_range"),
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p75"),
            (F.col("q")[1] - F.col("q")[0]).alias("iqr"),
        )
    )


PROVINCE_PRICE_DISPERSION_SQL = CORE_WITH + _LOC + """SELECT province_id, date, count(*) AS stations,
  min(CAST(diesel_A AS DOUBLE)) AS min_price, max(CAST(diesel_A AS DOUBLE)) AS max_price,
  max(CAST(diesel_A AS DOUBLE)) - min(CAST(diesel_A AS DOUBLE)) AS price_range,
  quantile_cont(CAST(diesel_A AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(diesel_A AS DOUBLE), 0.75) AS p75,
  quantile_cont(CAST(diesel_A AS DOUBLE), 0.75) - quantile_cont(CAST(diesel_A AS DOUBLE), 0.25) AS iqr
FROM loc WHERE province_id IS NOT NULL AND diesel_A IS NOT NULL GROUP BY province_id, date"""

"""Small monthly summaries of prices that answer any longer period.

Each province, fuel and month keeps three numbers' worth of state: how many prices there
were, a sketch of their distribution and a sketch of the stations behind them. Sketches
merge, so a quarter, a year or any other run of months is answered from the stored
summaries alone, with the same error as a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import month_start
from daybook.plans.analytics_jobs import located_prices
from daybook.plans.fuel import PRICE_MEASURES
from daybook.session import run_folder

#: Size of a quantile sketch: ranks are off by less than 0.3 percent, merged or not.
QUANTILE_SIZE = 1024
#: Size of a station sketch, as a power of two: counts are off by about 0.6 percent.
STATION_SIZE = 15
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
PERIODS = ("month", "quarter", "year")


def monthly_sketches(located: DataFrame) -> DataFrame:
    """One summary per province, fuel and month with a price: ``prices`` (their number),
    ``distribution`` and ``stations`` (sketches). All fuels are summarised side by side."""
    of = {}
    for i, m in enumerate(PRICE_MEASURES):
        of[f"n{i}"] = F.count(m)
        of[f"d{i}"] = F.kll_sketch_agg_double(F.col(m).cast("double"), QUANTILE_SIZE)
        of[f"s{i}"] = F.hll_sketch_agg(F.when(F.col(m).isNotNull(), F.col("station_id")), STATION_SIZE)
    wide = located.groupBy("province_id", month_start("date").alias("month")).agg(*(c.alias(n) for n, c in of.items()))
    each = F.array(*[
        F.struct(F.lit(m).alias("fuel"), F.col(f"n{i}").alias("prices"), F.col(f"d{i}").alias("distribution"), F.col(f"s{i}").alias("stations"))
        for i, m in enumerate(PRICE_MEASURES)
    ])
    return wide.select("province_id", "month", F.explode(each).alias("of")).select("province_id", "month", "of.*").where("prices > 0")


def summarise(sketches: DataFrame, *period: str | F.Column) -> DataFrame:
    """Prices, stations and quantiles per province, fuel and ``period``, columns over the
    summaries' months (none: over all of them)."""
    merged = sketches.groupBy("province_id", "fuel", *period).agg(
        F.sum("prices").alias("price_count"), F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations_estimate"),
        F.kll_merge_agg_double("distribution", QUANTILE_SIZE).alias("distribution"),
    )
    found = {name: F.kll_sketch_get_quantile_double("distribution", F.lit(rank)) for name, rank in QUANTILES.items()}
    return merged.withColumns(found).drop("distribution")


def price_sketches(spark: SparkSession, base: str) -> DataFrame:
    """Store monthly summaries, and answer months, quarters and years from them."""
    table = run_folder(spark, "price_sketches")
    monthly_sketches(located_prices(spark, base, "province_id")).write.parquet(table)
    stored = spark.read.parquet(table)
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in PERIODS]))
    answered = summarise(stored.withColumn("of", periods).select("*", "of.*"), "period", "period_start")
    return answered.select("province_id", "fuel", "period", "period_start", "price_count", "stations_estimate", *QUANTILES)

"""Properties over random small histories (hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.operators import history as H
from daybook.plans import marts

PRICES = st.sampled_from([None, 1.459, 1.479, 1.5])
HISTORY = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 20), PRICES, PRICES), min_size=1, max_size=40
)


def _frame(spark, rows):
    # Made-up histories: station, day offset and two prices (NULL allowed).
    data = [(s, dt.date(2025, 1, 1) + dt.timedelta(days=d), a, b) for s, d, a, b in rows]
    return spark.createDataFrame(data, "s int, date date, a double, b double").dropDuplicates(["s", "date"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=HISTORY)
def test_change_points_round_trip(spark, rows):
    df = _frame(spark, rows)
    cps = H.change_points(df, ["s"], "date", ["a", "b"], last_date="last")
    daily = H.forward_fill_daily(cps, ["s"], "date", "last")
    # Every observed day comes back with its exact vector...
    missing = df.join(daily, [df.s == daily.s, df.date == daily.date,
                              df.a.eqNullSafe(daily.a), df.b.eqNullSafe(daily.b)], "left_anti")
    assert missing.count() == 0
    # ...and each station spans exactly its first to last observed day.
    span = df.groupBy("s").agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("n"))
    got = daily.groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, span.collect())) == sorted(map(tuple, got.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=HISTORY)
def test_loading_twice_does_not_change_daily_prices(spark, rows):
    from daybook.plans.fuel import MEASURES

    base = _frame(spark, rows).select(
        "date", F.col("s").cast("bigint").alias("station_id"),
        F.md5(F.concat_ws("-", F.col("date").cast("string"), F.col("s").cast("string"))).alias("price_id"),
        *[(F.col("a") if m == "diesel_A" else F.col("b") if m == "gasoline_95E5" else F.lit(None)).cast("decimal(38,9)").alias(m)
          for m in MEASURES],
    )
    once = marts.daily_prices(base)
    twice = marts.daily_prices(base.unionByName(base))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0

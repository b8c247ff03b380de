import datetime as dt

from pyspark.sql import functions as F

from daybook import functions as fn
from daybook.operators import history as H


def test_hand_cases_of_the_column_functions(spark):
    # Made-up values covering decimal commas, garbage and padded text.
    df = spark.createDataFrame(
        [("1,459", "\t a ", "01"), (",5", " ", None), ("1,2345678905", " d ", "7"),
         ("1.234,5", None, None), ("n/d", "x", None), ("NaN", "x", None), ("   ", "x", None), ("1e5", "x", None)],
        "m string, t string, i string",
    )
    got = df.select(fn.comma_decimal("m").alias("d"), fn.trim_text("t").alias("t"), fn.strict_integer("i").alias("i")).collect()
    assert [None if r.d is None else float(r.d) for r in got] == [1.459, 0.5, 1.234567891, None, None, None, None, None]
    assert [r.t for r in got[:3]] == ["a", "", "d"]
    assert [r.i for r in got[:3]] == [1, None, 7]


def test_surrogate_keys_are_stable(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), "4375"), (dt.date(2025, 1, 1), "04375"), (dt.date(2025, 1, 1), None)], "d date, s string")
    keys = [r[0] for r in df.select(fn.surrogate_key(F.col("d").cast("string"), "s")).collect()]
    assert keys == ["f642990a430d226ab8188efcfca2d3c8", "fc456c604cd0f318d32755308b466159", "3e5f46dc7cd30461ca4676113660ea7c"]


def test_strict_integer_fails_the_job(spark):
    import pytest

    df = spark.createDataFrame([("x",)], "i string")
    with pytest.raises(Exception):
        df.select(fn.strict_integer("i")).collect()


def test_history_hand_case(spark):
    # Made-up history of two stations over five days.
    rows = [(1, d, v) for d, v in zip(range(1, 6), [1.459, 1.459, 1.479, 1.459, 1.459])]
    rows += [(2, 1, None), (2, 2, None), (2, 4, 1.5), (2, 5, None)]
    df = spark.createDataFrame([(s, dt.date(2025, 1, d), v) for s, d, v in rows], "s int, date date, v double")
    cps = H.change_points(df, ["s"], "date", ["v"], last_date="last")
    kept = sorted((r.s, r.date.day) for r in cps.collect())
    assert kept == [(1, 1), (1, 3), (1, 4), (2, 1), (2, 4), (2, 5)]
    daily = H.forward_fill_daily(cps, ["s"], "date", "last")
    assert sorted((r.s, r.date.day, r.v) for r in daily.collect() if r.s == 2) == [
        (2, 1, None), (2, 2, None), (2, 3, None), (2, 4, 1.5), (2, 5, None)]
    probes = spark.createDataFrame([(1, dt.date(2025, 1, 5)), (2, dt.date(2025, 1, 5)), (1, dt.date(2024, 12, 1))], "s int, day date")
    got = {(r.s, r.day.day): r.v for r in H.as_of(probes, cps.drop("last"), ["s"], "day", "date", ["v"]).collect()}
    assert got == {(1, 5): 1.459, (2, 5): None, (1, 1): None}


def test_gaps_and_versions(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 1, d), n) for d, n in [(1, "A"), (2, "A"), (5, "B"), (6, "A")]], "s int, date date, n string")
    gaps = [(r.gap_start.day, r.gap_end.day, r.days) for r in H.observation_gaps(df, ["s"], "date").collect()]
    assert gaps == [(3, 4, 2)]
    versions = sorted((r.valid_from.day, None if r.valid_to is None else r.valid_to.day, r.n) for r in H.attribute_versions(df, ["s"], "date", ["n"]).collect())
    assert versions == [(1, 4, "A"), (5, 5, "B"), (6, None, "A")]


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = H.global_row_number(df, [F.col("k").asc()]).collect()
    assert sorted((r.row_number, r.k) for r in got) == [(i + 1, i) for i in range(5000)]

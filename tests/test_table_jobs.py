import datetime as dt

import pytest
from pyspark.sql import functions as F
from daybook.plans import table_jobs as J
from daybook.session import run_folder
from daybook.sources.tables import raw_scan, table_export, truncate_load, write_by_month
from daybook.sources.versions import read_version
from tests.oracle import assert_same

CASES = [
    (J.prices_month_refresh, J.PRICES_MONTH_REFRESH_SQL),
    (J.prices_range_replace, J.PRICES_RANGE_REPLACE_SQL),
    (J.stations_window_upsert, J.STATIONS_WINDOW_UPSERT_SQL),
    (J.sql_result_export, J.SQL_RESULT_EXPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=IDS[:3])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _table(spark, rows):
    return spark.createDataFrame(rows, "date date, k int, v int")


def test_bounded_scan_requires_both_bounds(spark):
    from daybook.sources.tables import bounded_scan

    df = _table(spark, [(dt.date(2025, 1, 5), 1, 1)])
    with pytest.raises(ValueError):
        bounded_scan(df, None, dt.date(2025, 1, 5))
    with pytest.raises(ValueError):
        bounded_scan(df, dt.date(2025, 2, 1), dt.date(2025, 1, 5))
    assert bounded_scan(df, None, None, full_read=True).count() == 1


def test_bounded_scan_prunes_month_partitions(spark, small_dir):
    from daybook.plans.core_jobs import BOUNDED_SCAN_END, BOUNDED_SCAN_START, build_prices_table
    from daybook.sources.tables import bounded_scan

    table = spark.read.parquet(build_prices_table(spark, small_dir))
    plan = bounded_scan(table, BOUNDED_SCAN_START, BOUNDED_SCAN_END)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "PushedFilters" in plan


def test_month_layout_without_adaptive_execution(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        target = run_folder(spark, "t")
        rows = [(dt.date(2025, 1 + i % 3, 1 + i % 28), i, i) for i in range(300)]
        write_by_month(_table(spark, rows), target)
        assert sorted(tuple(r) for r in raw_scan(spark, target).collect()) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _broken(rows):
    """The same rows, but their computation fails on the one with k = 3."""
    fail = F.raise_error(F.lit("made to fail")).cast("int")
    return rows.withColumn("k", F.when(F.col("k") == 3, fail).otherwise(F.col("k")))


def test_a_failed_list_load_or_export_leaves_the_previous_one(spark):
    rows = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, name string")
    new = spark.createDataFrame([(3, "new")], "k int, name string")
    for write in (truncate_load, table_export):
        target = run_folder(spark, "t")
        write(rows, target)
        with pytest.raises(Exception, match="made to fail"):
            write(_broken(rows.union(new)), target)
        assert sorted(tuple(r) for r in read_version(spark, target).collect()) == [(1, "old"), (2, "keep")]
        write(new, target)
        assert [tuple(r) for r in read_version(spark, target).collect()] == [(3, "new")]
    assert not truncate_load(rows.limit(0), target)

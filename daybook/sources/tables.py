"""Table reads and writes on plain Parquet folders.

Only this module and :mod:`daybook.sources.snapshots` touch storage. Fact
tables are laid out by calendar month (a ``month`` DATE partition column)
so that date-bounded reads prune whole folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dates import check_range, month_start
from daybook.session import remove_run_folder, run_folder
from daybook.sources.versions import read_version, write_version

MONTH = "month"


def table_path(base: str, name: str) -> str:
    """Location of a landed table: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A landed table stored as a few large row groups is read by a few tasks,
    and everything up to the first shuffle (parsing, staging) would run on
    them alone. Such a scan is redistributed round-robin over all cores; a
    scan that already has enough splits (any large table) is left as it is,
    so at scale this adds no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the scan as it is
        return df
    return df.repartition(cores) if splits < cores else df


def read_table(
    spark: SparkSession, base: str, name: str, schema: T.StructType | None = None, spread: bool = False
) -> DataFrame:
    """Scan a landed table, under its declared schema when one is given.

    With ``spread``, an under-partitioned scan is spread over all cores
    (see :func:`spread_scan`).
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(base, name))
    return spread_scan(df) if spread else df


def raw_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a table folder or file, under a declared schema when given.

    The ``month`` partition column of tables written by
    :func:`write_by_month` is dropped, so "all other columns" logic never
    picks it up.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df.drop(MONTH) if schema is None or MONTH not in schema.fieldNames() else df


def month_of(df: DataFrame, date_col: str):
    """``trunc(date, month)``; for a timestamp, the month of its UTC day, so
    the layout does not depend on the session time zone."""
    c = F.col(date_col)
    if isinstance(df.schema[date_col].dataType, (T.TimestampType, T.TimestampNTZType)):
        c = F.date_from_unix_date(F.floor(F.unix_micros(c.cast("timestamp")) / 86_400_000_000).cast("int"))
    return month_start(c)


def with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn(MONTH, month_of(df, date_col))


# Without adaptive execution a month cannot be split at run time; it is then
# hashed over this many tasks instead.
STATIC_BUCKETS_PER_MONTH = 32


def _month_layout(df: DataFrame, date_col: str) -> DataFrame:
    # Rebalance on the month: rows of a month meet in one task, so each task
    # writes about one month folder; adaptive execution splits a month
    # larger than the advisory partition size over several tasks and merges
    # small ones, without a sampling pass over the input.
    keyed = with_month(df, date_col)
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return keyed.hint("rebalance", MONTH)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(STATIC_BUCKETS_PER_MONTH))
    return keyed.repartition(F.col(MONTH), bucket)


def write_by_month(df: DataFrame, path: str, date_col: str = "date", mode: str = "overwrite") -> None:
    """Write ``df`` under ``path`` partitioned by ``month = trunc(date)``.

    ``mode="overwrite"`` replaces every month (a full build);
    ``mode="append"`` adds rows to the months they fall in.
    """
    (
        _month_layout(df, date_col)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(MONTH)
        .parquet(path)
    )


def append_load(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Append rows to a month-laid-out table. Re-running a load duplicates its
    rows; the daily dedup removes such copies downstream."""
    write_by_month(df, path, date_col, mode="append")


def overwrite_months(df: DataFrame, path: str, months: list[dt.date], date_col: str = "date") -> None:
    """Replace exactly the listed months of a month-laid-out table.

    Months holding rows of ``df`` are replaced through dynamic partition
    overwrite; listed months without rows in ``df`` are emptied by an empty
    overwrite of their partition; months not listed stay untouched. Rows of
    ``df`` outside the listed months are ignored. Re-running with the same
    input gives the same table. The new rows are computed once, into a scratch
    folder, before anything is replaced, so ``df`` may read the table itself.
    """
    if not months:
        return
    spark, scratch = df.sparkSession, run_folder(df.sparkSession, "new_months")
    df.where(month_of(df, date_col).isin(list(months))).write.parquet(scratch)
    rows = spark.read.schema(df.schema).parquet(scratch)
    # Which listed months receive rows: one small distinct over the new rows
    # (at most one value per listed month reaches the Spark driver).
    written = {r[0] for r in rows.select(month_of(df, date_col).alias(MONTH)).distinct().collect()}
    if written:
        (
            _month_layout(rows, date_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(path)
        )
    empty = rows.limit(0)
    for m in months:
        if m not in written:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{MONTH}={m.isoformat()}")
    remove_run_folder(spark, scratch)


def truncate_load(df: DataFrame, path: str) -> bool:
    """Replace a small list table whole by a new version; neither an empty payload nor
    a failed write truncates it.

    Returns False (and leaves the table as it was) when ``df`` has no rows. Read
    the list with :func:`daybook.sources.versions.read_version`.
    """
    if df.limit(1).count() == 0:
        return False
    write_version(df, path)
    return True


def table_export(
    df: DataFrame,
    path: str,
    columns: list[str] | None = None,
    where: str | None = None,
    single_file: bool = False,
) -> None:
    """Export a table as zstd-compressed Parquet: the next version at ``path``, beside
    the previous export, which stays the current one if the write fails.

    Optional column and row restrictions are applied before the write, so
    they reach the scan. ``single_file`` funnels the result through one task
    and is meant for small results only; big exports stay parallel.
    """
    out = df
    if where:
        out = out.where(where)
    if columns:
        out = out.select(*columns)
    if single_file:
        out = out.repartition(1)  # only the write runs in one task
    write_version(out, path, compression="zstd")


def query_export(spark: SparkSession, sql: str, path: str, single_file: bool = True) -> DataFrame:
    """Run a SQL text over the registered views and export its result."""
    result = spark.sql(sql)
    table_export(result, path, single_file=single_file)
    return read_version(spark, path)


def bounded_scan(
    table: DataFrame,
    start: dt.date | str | None,
    end: dt.date | str | None,
    date_col: str = "date",
    full_read: bool = False,
) -> DataFrame:
    """Rows with ``start <= date <= end``; both bounds are required.

    A missing bound or ``start > end`` raises unless ``full_read=True`` is
    asked for explicitly. On month-laid-out tables the filter on ``month``
    prunes partitions at the scan, and the filter on ``date`` is pushed to
    the Parquet reader.
    """
    if full_read:
        return table.drop(MONTH) if MONTH in table.columns else table
    if start is None or end is None:
        raise ValueError("bounded_scan needs both start and end (or full_read=True)")
    s, e = check_range(start, end)
    out = table
    if MONTH in table.columns:
        out = out.where(F.col(MONTH).between(F.lit(dt.date(s.year, s.month, 1)), F.lit(e)))
        out = out.drop(MONTH)
    return out.where(F.col(date_col).between(F.lit(s), F.lit(e)))

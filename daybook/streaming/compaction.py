"""Merging the small files that a stream leaves in its table.

A stream writes one folder per month and batch. Merging a month writes the rows of all its
batches so far as a new folder beside the table, under the number of the last batch
it holds. Readers take a month's newest finished merge and only the batches after it, so
they see each row once before, during and after a merge, and a merge that fails is as
if it had never begun. A batch replayed after it was merged changes nothing, since
its number is among those that readers pass over. Small files that a merge has replaced
stay until the table's owner removes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.fuel import RAW_COLUMNS, RAW_PRICES_SCHEMA
from daybook.session import folder_names
from daybook.sources.tables import MONTH
from daybook.sources.versions import current_version, write_version
from daybook.streaming.snapshots import BATCH

UPTO = "upto"


def _numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    return sorted(int(n.split("=")[1]) for n in folder_names(spark, folder) if n.startswith(f"{name}="))


def month_parts(spark: SparkSession, table: str, month: str) -> tuple[list[str], list[int]]:
    """The folders that hold a month's rows now, and the batches not yet merged."""
    merged, last = f"{table}_merged/{month}", None
    for upto in reversed(_numbers(spark, merged, UPTO)):
        last = current_version(spark, f"{merged}/{UPTO}={upto}")
        if last:
            break
    after = upto if last else -1
    fresh = [n for n in _numbers(spark, f"{table}/{month}", BATCH) if n > after]
    return [*([last] if last else []), *(f"{table}/{month}/{BATCH}={n}" for n in fresh)], fresh


def _months(spark: SparkSession, table: str) -> list[str]:
    return [n for n in folder_names(spark, table) if n.startswith(f"{MONTH}=")]


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(RAW_PRICES_SCHEMA).parquet(*folders).select(*RAW_COLUMNS)


def merge_batches(spark: SparkSession, table: str, last_batch: int | None = None) -> list[dt.date]:
    """Merge the files of every month that has batches since its last merge; returns the
    months merged, none for a table that is merged already.

    While the stream is running, ``last_batch`` is the last one it has finished.
    """
    table, done = table.rstrip("/"), []
    for month in _months(spark, table):
        folders, fresh = month_parts(spark, table, month)
        late = [n for n in fresh if last_batch is not None and n > last_batch]
        fresh = fresh[: len(fresh) - len(late)]
        if fresh:
            # Rows are spread anew, so that files get the size that is asked for.
            rows = _read(spark, folders[: len(folders) - len(late)]).hint("rebalance")
            write_version(rows, f"{table}_merged/{month}/{UPTO}={fresh[-1]}")
            done.append(dt.date.fromisoformat(month.split("=")[1]))
    return done


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a stream's table, each once, from as few files as there are."""
    table = table.rstrip("/")
    folders = [f for month in _months(spark, table) for f in month_parts(spark, table, month)[0]]
    return _read(spark, folders) if folders else spark.createDataFrame([], RAW_PRICES_SCHEMA)

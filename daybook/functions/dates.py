"""Calendar helpers: month truncation, day and month spines, document names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions._col import as_col


def month_start(col: str | Column) -> Column:
    """First day of the month as a DATE (``trunc``, not ``date_trunc``)."""
    return F.trunc(as_col(col), "month")


def date_to_timestamp(col: str | Column) -> Column:
    """Midnight UTC of a DATE, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(as_col(col)).cast("bigint") * 86400)


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def check_range(start: dt.date | str, end: dt.date | str) -> tuple[dt.date, dt.date]:
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def day_range(
    start: dt.date | str | None = None, end: dt.date | str | None = None, today: dt.date | str | None = None
) -> tuple[dt.date, dt.date]:
    """The inclusive range of days to work on; a bound that is not given is today."""
    now = dt.date.today() if today is None else today
    return check_range(now if start is None else start, now if end is None else end)


def day_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "day") -> DataFrame:
    """One row per day of the inclusive range ``[start, end]``.

    ``start > end`` is an error (``sequence`` would silently count down).
    Generated on the executors with ``range``, so it stays cheap for any span.
    """
    s, e = check_range(start, end)
    n = (e - s).days + 1
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def month_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "month") -> DataFrame:
    """First-of-month days that lie inside the inclusive range.

    A range holding no first day of a month gives no rows, by design: a
    month is selected only when its first day is in the window.
    """
    s, e = check_range(start, end)
    return day_spine(spark, s, e, name).where(F.dayofmonth(name) == 1)


def months_in_window(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """Driver-side list of the first-of-month days inside ``[start, end]``.

    Used to name partitions to overwrite; at most 12 per year of window.
    """
    s, e = check_range(start, end)
    out = []
    y, m = s.year, s.month
    cur = dt.date(y, m, 1)
    if cur < s:
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        cur = dt.date(y, m, 1)
    while cur <= e:
        out.append(cur)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        cur = dt.date(y, m, 1)
    return out


# Names of the day documents of the national price register: the current
# list, and the dated history list.
CURRENT_DOCUMENT = "EstacionesTerrestres"
HISTORY_DOCUMENT = "EstacionesTerrestresHist/"


def snapshot_address(day: str | Column, today: dt.date | str) -> Column:
    """The document that holds a day's list: the current one for ``today``,
    else the history document named by the day as ``dd-MM-yyyy``."""
    d = as_col(day)
    return F.when(d == F.lit(_as_date(today)), F.lit(CURRENT_DOCUMENT)).otherwise(
        F.concat(F.lit(HISTORY_DOCUMENT), F.date_format(d, "dd-MM-yyyy"))
    )

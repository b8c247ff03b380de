"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(sql).df()


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return _canon(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, digits: int) -> Counter:
    pdf = pdf.astype(object).where(pd.notna(pdf), None) if len(pdf) else pdf
    return Counter(tuple(_canon(v, digits) for v in rec) for rec in pdf.itertuples(index=False, name=None))


def assert_same(spark_df, sql: str, base: str, digits: int = 6) -> None:
    got_pdf = spark_df.toPandas()
    want_pdf = duckdb_frame(sql, base)
    assert [c.lower() for c in got_pdf.columns] == [c.lower() for c in want_pdf.columns], (
        list(got_pdf.columns),
        list(want_pdf.columns),
    )
    got, want = rows(got_pdf, digits), rows(want_pdf, digits)
    if got != want and _close(got_pdf, want_pdf):
        return
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: got {sum(got.values())}, want {sum(want.values())}\n"
            f"missing (first 5): {missing}\nextra (first 5): {extra}"
        )


def _coarse(v):
    if isinstance(v, float):
        return ("f", round(v, 3))
    return ("v", repr(v))


def _close(got_pdf: pd.DataFrame, want_pdf: pd.DataFrame, tol: float = 1e-7) -> bool:
    """Equal up to ``tol`` on numbers: rows are paired after sorting on a
    coarse key, which only a last-digit rounding difference leaves equal."""
    a = sorted(rows(got_pdf, 12).elements(), key=lambda r: tuple(_coarse(v) for v in r))
    b = sorted(rows(want_pdf, 12).elements(), key=lambda r: tuple(_coarse(v) for v in r))
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                    return False
            elif x != y:
                return False
    return True

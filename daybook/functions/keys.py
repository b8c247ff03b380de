"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions._col import as_col

# Text written in place of a NULL part; it keeps keys compatible with tables
# keyed by the common warehouse surrogate-key convention.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts cast to text and joined by ``-``.

    A NULL part is written as :data:`SURROGATE_NULL`, so the key is never
    NULL. Parts are hashed as given: cast ids before calling only if
    different spellings of one id should share a key.

    The parts go through an array function. Spark then compiles a keyed row's columns
    in pieces instead of one method, which for rows as wide as the staged prices is
    too long for the JVM to optimize and takes about twice the time.
    """
    parts = F.array(*[as_col(c).cast("string") for c in cols])
    named = F.transform(parts, lambda part: F.coalesce(part, F.lit(SURROGATE_NULL)))
    return F.md5(F.array_join(named, "-"))

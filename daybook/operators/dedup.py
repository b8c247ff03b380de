"""Keep one whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first whole row of each key group under ``order_by``.

    Planned as ``row_number() == 1``, which Spark turns into a
    ``WindowGroupLimit`` on both sides of the shuffle: every map task keeps
    only its best row per key before anything is exchanged, so a key with
    many repeated rows costs one row of shuffle per task, not all of them.
    Give a total order (tie-break on every remaining column) for a
    repeatable result.
    """
    rn = "__first_row_rank"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)

"""Histories of keyed daily observations.

The input of these operators holds at most a few rows per key and day (one
per key spelling after the daily dedup), so a key's window partition is
bounded by the number of days in the history, whatever the table size.
Windows partition by the entity key only; nothing is ordered globally
except through :func:`global_row_number`, which avoids a single-partition
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.dedup import ascending_nulls_last
from daybook.session import through_parquet


def sequence_order(date_col: str, values: Sequence[str]) -> list[Column]:
    """Order of one key's rows: by date, then same-date rows by their values
    ascending with NULLs last (a total order up to identical rows)."""
    return [F.col(date_col).asc(), *ascending_nulls_last(values)]


def change_points(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    values: Sequence[str],
    first_flag: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Rows whose value vector differs from the key's previous row.

    The vector is compared as a whole with NULL equal to NULL, whatever the
    gap in days, so a value that returns after a change gives a new row and
    a withdrawn value (NULL) is a state of its own. The key's first row is
    always kept. Optional columns: ``first_flag`` marks the key's very first
    row, ``last_date`` carries the key's last observed date (used to expand
    the history again).
    """
    w = Window.partitionBy(*keys).orderBy(*sequence_order(date_col, values))
    vec = F.struct(*[F.col(v) for v in values])
    prev = F.lag(vec).over(w)
    rn = F.row_number().over(w)
    out = df.withColumn("__rn", rn).withColumn("__same", vec.eqNullSafe(prev))
    if last_date:
        out = out.withColumn(last_date, F.max(date_col).over(Window.partitionBy(*keys)))
    out = out.where((F.col("__rn") == 1) | ~F.col("__same"))
    if first_flag:
        out = out.withColumn(first_flag, F.col("__rn") == 1)
    return out.drop("__rn", "__same")


def change_intervals(
    changes: DataFrame, keys: Sequence[str], date_col: str, until_col: str, to_col: str = "valid_to"
) -> DataFrame:
    """Add the last day each change point is in force.

    A change point holds until the day before the key's next change point
    with a later date; the key's last change points hold until ``until_col``
    (its last observation).
    """
    day = F.unix_date(F.col(date_col))
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    next_later = F.min(F.col(date_col)).over(w)
    return changes.withColumn(to_col, F.coalesce(F.date_sub(next_later, 1), F.col(until_col)))


def _last_of_day(changes: DataFrame, keys: Sequence[str], date_col: str, until_col: str) -> DataFrame:
    """Of several change points of a key on one day, the last in sequence order: the
    one in force from that day on."""
    values = [c for c in changes.columns if c not in (*keys, date_col, until_col)]
    w = Window.partitionBy(*keys).orderBy(*sequence_order(date_col, values))
    later = changes.withColumn("__next", F.lead(date_col).over(w))
    return later.where(F.col("__next").isNull() | (F.col("__next") != F.col(date_col))).drop("__next")


def forward_fill_daily(
    changes: DataFrame, keys: Sequence[str], date_col: str, until_col: str
) -> DataFrame:
    """Expand change points back to one row per key and covered day.

    Days between observations take the vector in force; nothing is produced
    before a key's first or after its last observation.
    """
    iv = change_intervals(_last_of_day(changes, keys, date_col, until_col), keys, date_col, until_col, "__to")
    days = F.explode(F.sequence(F.col(date_col), F.col("__to")))
    cols = [c for c in changes.columns if c not in (date_col, until_col)]
    return iv.select(days.alias(date_col), *cols)


def in_force_on(changes: DataFrame, keys: Sequence[str], date_col: str, until_col: str, day) -> DataFrame:
    """The change points in force on one day, without expanding histories."""
    iv = change_intervals(_last_of_day(changes, keys, date_col, until_col), keys, date_col, until_col, "__to")
    d = F.lit(day)
    return iv.where((F.col(date_col) <= d) & (F.col("__to") >= d)).drop("__to", until_col)


def as_of(
    probes: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    probe_col: str,
    date_col: str,
    values: Sequence[str],
) -> DataFrame:
    """The value vector in force for each probe ``(keys, probe_col)``.

    Takes the change point with the greatest date on or before the probe's
    day (the last one in sequence order among equal dates); NULLs when the
    probe precedes the first change point; the last vector stays in force
    after the last observation.

    No range join and no wide window state: change points are numbered per
    key in sequence order; probes and change-point dates are merged into one
    narrow stream per key, where a running count of change points gives each
    probe the ordinal of the one in force; a 1:1 equi-join on (key, ordinal)
    then fetches its values. A NULL key is a key like any other.
    """
    numbered = changes.withColumn(
        "__k", F.row_number().over(Window.partitionBy(*keys).orderBy(*sequence_order(date_col, values)))
    )
    events = numbered.select(
        *keys, F.col(date_col).alias("__d"), F.lit(0).alias("__kind"),
        F.lit(None).cast(probes.schema[probe_col].dataType).alias(probe_col),
    ).unionByName(probes.select(*keys, F.col(probe_col).alias("__d"), F.lit(1).alias("__kind"), probe_col))
    running = Window.partitionBy(*keys).orderBy("__d", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    located = events.withColumn("__k", F.sum(1 - F.col("__kind")).over(running)).where(F.col("__kind") == 1)
    found = numbered.select(*[F.col(k).alias(f"__{i}") for i, k in enumerate(keys)], F.col("__k").alias("__found"), *values)
    same = [F.col(k).eqNullSafe(F.col(f"__{i}")) for i, k in enumerate(keys)]
    return located.join(found, [*same, F.col("__k") == F.col("__found")], "left").select(*keys, probe_col, *values)


def occurrence_number(df: DataFrame, keys: Sequence[str], date_col: str, name: str = "occurrence") -> DataFrame:
    """Number each key's rows 1..k by date (keys may include value columns;
    grouping treats NULL as equal to NULL)."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).asc())
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number all rows 1..n in one global order without a one-task window.

    Rows are range-partitioned on the order (balanced by sampling, so a hot
    value is spread over tasks) and sorted within each partition; each row
    gets its position inside its partition, the sorted frame is materialized
    in the shared folder, and a per-partition count (one row per partition)
    gives every partition its starting offset.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    ordered = through_parquet(ordered, "ordered_rows")
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = counts.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__pid", F.coalesce(F.col("__offset"), F.lit(0)).alias("__offset"), "__first")
    numbered = ordered.join(F.broadcast(offsets), "__pid")
    return numbered.withColumn(name, (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("bigint")).drop(
        "__pid", "__mid", "__offset", "__first"
    )


def observation_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Runs of consecutive days without a row strictly between a key's first
    and last day: ``gap_start``, ``gap_end`` (inclusive) and ``days``."""
    pairs = df.select(*keys, date_col).where(F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    return (
        pairs.withColumn("__next", nxt)
        .where(F.datediff(F.col("__next"), F.col(date_col)) > 1)
        .select(
            *keys,
            F.date_add(F.col(date_col), 1).alias("gap_start"),
            F.date_sub(F.col("__next"), 1).alias("gap_end"),
            (F.datediff(F.col("__next"), F.col(date_col)) - 1).cast("int").alias("days"),
        )
    )


def attribute_versions(
    df: DataFrame, keys: Sequence[str], date_col: str, attrs: Sequence[str]
) -> DataFrame:
    """Slowly-changing history: one row per run of equal attributes.

    ``df`` holds one row per key and date. A version starts at the key's
    first row and whenever any attribute differs from the previous row (NULL
    equal to NULL); ``valid_to`` is the day before the next version starts,
    NULL for the current one. A value that changes and returns opens a new
    version.
    """
    starts = change_points(df, keys, date_col, attrs)
    w = Window.partitionBy(*keys).orderBy(date_col)
    return starts.select(
        *keys,
        F.col(date_col).alias("valid_from"),
        F.date_sub(F.lead(date_col).over(w), 1).alias("valid_to"),
        *attrs,
    )


def previous_row(df: DataFrame, keys: Sequence[str], date_col: str, order_values: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<col>`` (and ``prev_<date_col>``) from the key's previous row
    in sequence order."""
    w = Window.partitionBy(*keys).orderBy(*sequence_order(date_col, order_values))
    out = df.withColumn(f"prev_{date_col}", F.lag(date_col).over(w))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out

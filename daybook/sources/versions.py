"""Tables and exports that are replaced whole without ever being half written.

Such a table is a folder of numbered versions. Replacing it writes the next
version beside the current one, and readers take the newest version whose write
was completed, which Spark marks with a ``_SUCCESS`` file as its last step. A
write that fails midway leaves the table as it was; the next attempt writes a
version of its own. Older versions stay until the table's owner removes them.
One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="


def _versions(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    """Numbers of all versions, with whether their write was completed."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(table)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(
        (int(name[len(PREFIX):]), bool(fs.exists(path(f"{table}/{name}/_SUCCESS"))))
        for name in names if name.startswith(PREFIX)
    )


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the table's newest completed version, None if there is none."""
    table = table.rstrip("/")
    complete = [number for number, done in _versions(spark, table) if done]
    return f"{table}/{PREFIX}{complete[-1]}" if complete else None


def has_version(spark: SparkSession, table: str) -> bool:
    """Whether the table has been written at least once."""
    return current_version(spark, table) is not None


def read_version(spark: SparkSession, table: str) -> DataFrame:
    """The table's newest completed version."""
    current = current_version(spark, table)
    if current is None:
        raise FileNotFoundError(f"no completed version of {table}")
    return spark.read.parquet(current)


def write_version(df: DataFrame, table: str, **options: str) -> None:
    """Replace the table by ``df``, which may itself read the current version.
    Options are those of Spark's Parquet writer."""
    table = table.rstrip("/")
    known = _versions(df.sparkSession, table)
    df.write.options(**options).parquet(f"{table}/{PREFIX}{known[-1][0] + 1 if known else 1}")

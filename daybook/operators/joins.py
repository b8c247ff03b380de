"""Join helpers that keep broadcast decisions behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default bound for broadcasting a list or entity table: a few million short
# rows stay well below executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


# And in bytes: what one executor and the Spark driver can hold beside their work.
MAX_BROADCAST_BYTES = 256 << 20


def _row_bytes(df: DataFrame) -> int:
    """A generous size of one row: 8 bytes a column, 48 for anything longer than a number."""
    short = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)
    return 16 + sum(8 if isinstance(f.dataType, short) else 48 for f in df.schema)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows and
    about ``MAX_BROADCAST_BYTES`` bytes.

    Rows are counted in parallel. Beyond the bounds the frame is returned
    unmarked and Spark plans a shuffle join (AQE may still pick a broadcast
    from runtime sizes).
    """
    n = df.count()
    return F.broadcast(df) if n <= min(max_rows, MAX_BROADCAST_BYTES // _row_bytes(df)) else df

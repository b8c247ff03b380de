"""daybook: Spark-native processing of daily entity snapshots.

A daily snapshot is one document per day listing every entity (here: fuel
stations) with its current attributes and measures (prices). The library
turns landed documents into typed, deduplicated, month-partitioned tables,
compresses measure histories to their change points and rebuilds any day
from them, validates the staged data and exports the results.

Subpackages
-----------
functions  column-level parsers, keys, dates and distances (return ``Column``)
sources    landed JSON snapshots and table reads/writes
operators  generic DataFrame operators (dedup, history, quality, spatial, ...)
plans      the fuel-price pipeline and its report jobs, composed from the above
streaming  incremental ingestion and stream-maintained tables
"""

__version__ = "0.1.0"

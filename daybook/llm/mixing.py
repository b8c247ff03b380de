"""Interleaving sources so that every stretch of the corpus has the target mix.

Proportionate-fair scheduling: the k-th block of a source with share w may not
come before slot (k - 1) / w and must come by slot k / w. Taking, in each slot,
the released block with the earliest deadline meets all of them, so at any
point every source is less than one block away from its exact share.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.session import through_parquet
from daybook.sources.tables import read_table

#: Rows that are numbered together within one source.
CHUNK_ROWS = 4096


def block_slots(weights: Sequence[float], blocks: Sequence[int]) -> list[np.ndarray]:
    """The slots in which each source's ``blocks`` stand, for shares in proportion
    to ``weights``.

    Releases and deadlines are exact whole numbers, so nothing drifts however long
    the schedule is. Sources without a positive weight, and those with one so small
    that their last block would stand beyond slot 2^50, take equal turns after all others.
    """
    ratios = [max(w, 0.0).as_integer_ratio() for w in weights]
    unit = max((d for _, d in ratios), default=1)
    parts = [n * (unit // d) for n, d in ratios]
    total = sum(parts)
    timely = [p > 0 and n * total // p < 1 << 50 for p, n in zip(parts, blocks)]
    slots, t = [np.zeros(n, np.int64) for n in blocks], 0
    for group in (True, False):
        share = {i: parts[i] if group else 1 for i, on in enumerate(timely) if on == group and blocks[i]}
        total, begin = sum(share.values()), t
        waiting, ready = [(begin, i, 0) for i in share], []
        while waiting or ready:
            if not ready:  # the places of sources that have run out stay free
                t = max(t, waiting[0][0])
            while waiting and waiting[0][0] <= t:
                _, i, k = heappop(waiting)
                heappush(ready, (-(-(k + 1) * total // share[i]), i, k))
            _, i, k = heappop(ready)
            slots[i][k] = t
            t += 1
            if k + 1 < blocks[i]:
                heappush(waiting, (begin + (k + 1) * total // share[i], i, k + 1))
    return slots


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = 16,
    evenness: float = 0.5,
    into: str = "mix_position",
) -> DataFrame:
    """Add ``into``, a place in the interleaved corpus, to every row.

    ``weights`` maps sources to target shares; without it a source's share is
    its row count to the power ``evenness``. No row is dropped or repeated:
    when a source runs out, its later places stay free and the others keep
    their proportions. Positions are unique. NULL is a source of its own, and
    so is the empty text; rows with equal keys take neighbouring places.

    A source may hold any share of the rows: rows are numbered within hashed
    chunks of about 4,096 and the chunks' counts are added up. Spark's driver
    lays out the schedule, one number for every ``block_rows`` rows.
    """
    sized = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("rows"))
    if weights is None:
        target = F.pow(F.col("rows"), F.lit(float(evenness)))
    else:
        given = F.from_json(F.lit(_as_json(weights)), "map<string,double>")
        target = F.when(F.col("source").isNotNull(), F.element_at(given, F.col("source")))
    sized = sized.withColumn("weight", F.coalesce(target.cast("double"), F.lit(0.0))).orderBy("source").toArrow()
    rows = sized.column("rows").to_numpy()
    slots = block_slots(sized.column("weight").to_pylist(), (-(-rows // block_rows)).tolist())
    numbers = pa.table({"__mix_source": sized.column("source"), "__mix_no": np.arange(len(rows)), "__mix_chunks": -(-rows // CHUNK_ROWS)})
    spread = docs.join(F.broadcast(docs.sparkSession.createDataFrame(numbers)), F.col(source).eqNullSafe(F.col("__mix_source")))
    spread = spread.withColumn("__mix_chunk", F.pmod(F.xxhash64(key), F.col("__mix_chunks")))
    counts = spread.groupBy("__mix_no", "__mix_chunk").agg(F.count("*").alias("n")).orderBy("__mix_no", "__mix_chunk").toArrow()
    # Where each chunk begins within its source, and the slots of the blocks that it has a part in.
    no, n = counts.column("__mix_no").to_numpy(), counts.column("n").to_numpy()
    first = np.cumsum(n) - n - (np.cumsum(rows) - rows)[no]
    held = [slots[i][a // block_rows : -(-b // block_rows)] for i, a, b in zip(no.tolist(), first.tolist(), (first + n).tolist())]
    chunks = pa.table({
        "__mix_no": no, "__mix_chunk": counts.column("__mix_chunk"), "__mix_first": first, "__mix_slots": pa.array(held, pa.list_(pa.int64())),
    })
    chunks = through_parquet(docs.sparkSession.createDataFrame(chunks), "mix-plan")
    within = Window.partitionBy("__mix_no", "__mix_chunk").orderBy(F.xxhash64(key, F.lit(1)), key)
    numbered = spread.withColumn("__mix_row", F.row_number().over(within) - 1)
    placed = numbered.join(chunks, ["__mix_no", "__mix_chunk"])
    row = F.col("__mix_row") + F.col("__mix_first")
    block = F.floor(row / block_rows) - F.floor(F.col("__mix_first") / block_rows)
    position = (F.get("__mix_slots", block.cast("int")) * block_rows + F.pmod(row, F.lit(block_rows))).cast("long").alias(into)
    return placed.select(*(docs[c] for c in docs.columns if c != into), position)


def _as_json(weights: Mapping[str, float]) -> str:
    return json.dumps({str(k): float(v) for k, v in weights.items()})


def in_mixed_order(docs: DataFrame, stretch: int = 16384, **settings) -> DataFrame:
    """The same rows and columns, laid out so that each stretch of ``stretch``
    places lies together, in order, in one partition (and one file, if written)."""
    placed = mix_sources(docs, **settings, into="__mix_position")
    whole = placed.withColumn("__mix_stretch", F.floor(F.col("__mix_position") / stretch))
    return whole.repartition("__mix_stretch").sortWithinPartitions("__mix_position").select(*docs.columns)


def source_mix_positions(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in the corpus mixed to tempered source shares."""
    return mix_sources(read_table(spark, base, "documents").select("doc_id", "source"))

"""Finding near copies among vectors with a subspace pigeonhole join.

Unit vectors with a cosine of c are sqrt(2 - 2c) apart. After a rotation they
are cut into blocks of eight coordinates, each with its share of that squared
distance: two near vectors stay within the share in at least one block. Each
block is joined by range, and what any of them finds is checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.near_copies import chain
from daybook.llm.vectors import as_matrix, usable
from daybook.operators.components import connected_components
from daybook.session import through_parquet
from daybook.sources.tables import read_table

BLOCK_SIZE = 8
#: Numbers in the vectors on each side of one task's comparison (8 MB of them)...
CHUNK_NUMBERS = 1 << 20
#: ...and vectors on each side of one step of it.
TILE_ROWS = 2048


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that every block holds its part of the distance."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def unit(matrix: np.ndarray) -> np.ndarray:
    """Every row brought to length one; scaled first, so that no square over- or underflows."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def shares(size: int, cosine: float) -> list[tuple[slice, float]]:
    """The blocks of coordinates with their shares of the squared distance."""
    budget = (2 - 2 * cosine) * (1 + 1e-9) + 1e-12
    blocks = [slice(i, min(i + BLOCK_SIZE, size)) for i in range(0, size, BLOCK_SIZE)]
    return [(b, budget * (b.stop - b.start) / size) for b in blocks]


def within(x: np.ndarray, y: np.ndarray, block: slice, share: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` are within a block's share of the squared distance."""
    x, y = x[:, block], y[:, block]
    return (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T <= share


def near_vectors(
    vectors: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``id, n_links, component_id`` for every row: with how many other vectors of
    the same label it has at least this cosine, and the least id reachable over
    such links.

    NULL labels and vectors that are NULL, empty, zero or hold NULL or non-finite
    numbers link with nothing, nor do vectors of different length. Equal vectors
    are joined first and counted by their number. The others are dealt to ranges
    of each block's first coordinate; ranges with many vectors are compared in
    parts of bounded size, which return counts and as few links as connect them.
    Ids must be unique and not NULL.
    """
    source = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    whole = source.select("id", "label", F.xxhash64("vector").alias("h1"), F.hash("vector").alias("h2"), "vector").where("label is not null")
    same = whole.groupBy("label", "h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    same = through_parquet(same, "vector-groups")
    distinct = whole.select("id", "label", "vector").join(same.select(F.col("first").alias("id"), "copies"), "id")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in usable(batch, "vector"):
                rows, matrix = rows[matrix.any(axis=1)], matrix[matrix.any(axis=1)]
                turned = unit(matrix) @ rotation(matrix.shape[1])
                for b, (part, share) in enumerate(shares(matrix.shape[1], cosine)):
                    reach, first = np.sqrt(share), turned[:, part.start]
                    home = np.floor(first / (2 * reach)).astype(np.int64)
                    for step in (-1, 0, 1):  # guests stand within reach of a neighbouring range
                        near = np.floor((first + step * reach) / (2 * reach)).astype(np.int64)
                        take = np.flatnonzero(near != home) if step else np.arange(len(rows))
                        if len(take):
                            names = batch.schema.names
                            kept = batch.select([n for n in names if n != "vector"]).take(pa.array(rows[take]))
                            yield pa.RecordBatch.from_arrays(
                                [*kept.columns, batch.column("vector").take(pa.array(rows[take])), pa.array(np.full(len(take), b, np.int32)), pa.array(near[take]), pa.array(np.full(len(take), step == 0))],
                                [*kept.schema.names, "vector", "part", "range", "home"],
                            )

    kind, held = dict(distinct.dtypes)["label"], dict(distinct.dtypes)["vector"]
    dealt = distinct.mapInArrow(deal, f"id long, label {kind}, copies long, vector {held}, part int, range long, home boolean")
    dealt = through_parquet(dealt.withColumn("size", F.size("vector")), "vector-ranges")
    place = ["label", "size", "part", "range"]
    parts = dealt.groupBy(*place).agg(F.ceil(F.count("*") * F.col("size") / CHUNK_NUMBERS).cast("int").alias("parts"))
    dealt = dealt.join(parts, place).withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asking = dealt.where("home").select("*", every.alias("other")).select(*place, F.col("own").alias("i"), F.col("other").alias("j"), "id", "vector", "copies")
    asked = dealt.select("*", every.alias("other")).select(*place, F.col("other").alias("i"), F.col("own").alias("j"), "id", "vector", "copies")

    asked = asked.toDF(*asked.columns)  # columns of its own, to meet ``asking``

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        found = {"id": [], "links": [], "other": []}
        if a.num_rows and b.num_rows:
            x, y = (unit(as_matrix(t.column("vector")).astype(np.float64)) for t in (a, b))
            ids, others = a.column("id").to_numpy(), b.column("id").to_numpy()
            copies, counts = b.column("copies").to_numpy(), np.zeros(len(ids), np.int64)
            turn, part = rotation(x.shape[1]), a.column("part")[0].as_py()
            tx, ty, blocks = x @ turn, y @ turn, shares(x.shape[1], cosine)[: part + 1]
            for i in range(0, len(ids), TILE_ROWS):
                for j in range(0, len(others), TILE_ROWS):
                    rows, columns = np.arange(i, min(i + TILE_ROWS, len(ids))), np.arange(j, min(j + TILE_ROWS, len(others)))
                    close = within(tx[rows], ty[columns], *blocks[part])
                    rows, columns = rows[close.any(axis=1)], columns[close.any(axis=0)]
                    near = (x[rows] @ y[columns].T >= cosine) & (ids[rows, None] != others[columns])
                    r, c = near.any(axis=1), near.any(axis=0)
                    if not r.any():
                        continue
                    linked, rows, columns = near[r][:, c], rows[r], columns[c]
                    for k, block in enumerate(blocks):  # a pair counts in the first block that finds it
                        linked &= within(tx[rows], ty[columns], *block) == (k == part)
                    counts[rows] += linked @ copies[columns]
                    links = chain(linked, ids[rows], others[columns])
                    found["id"] += [p[0] for p in links]
                    found["other"] += [p[1] for p in links]
            rows = np.flatnonzero(counts)
            found["links"] = [*([0] * len(found["id"])), *counts[rows].tolist()]
            found["id"] += ids[rows].tolist()
            found["other"] += [None] * len(rows)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in found.items()})

    keys = [*place, "i", "j"]
    links = asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "id long, links long, other long")
    links = through_parquet(links, "vector-links")
    counts = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    reached = connected_components(links.where("other is not null"), "id", "other").withColumnRenamed("node", "first")
    usable_first = dealt.select(F.col("id").alias("first")).distinct().withColumn("usable", F.lit(True))
    groups = same.join(usable_first, "first").join(counts, "first", "left").join(reached, "first", "left")
    groups = groups.select(
        F.col("label").alias("l"), F.col("h1").alias("a"), F.col("h2").alias("b"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"),
    )
    rows = source.select("id", "label", F.xxhash64("vector").alias("h1"), F.hash("vector").alias("h2"))
    out = rows.join(groups, (F.col("label") == F.col("l")) & (F.col("h1") == F.col("a")) & (F.col("h2") == F.col("b")), "left")
    return out.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all embeddings of one label."""
    found = near_vectors(read_table(spark, base, "embeddings"))
    return found.selectExpr("id as vec_id", "n_links", "component_id", "id = component_id as kept")

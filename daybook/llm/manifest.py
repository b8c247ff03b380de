"""A Merkle manifest of a dataset: one root for all rows, and a witness for each.

Rows are the leaves of one tree per source, and the sources' roots those of one
more. Nodes are appended from left to right: a node joins the open run on its
level and brings a partial witness, the siblings before it, to all leaves below
it; each later sibling of the run extends that witness. Three siblings complete a
run, whose digest is appended one level up. Aligned blocks of leaves grow so in
tasks of their own, and their roots are appended in turn as leaves of the rest.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import bounded_broadcast
from daybook.session import through_parquet

RUN = 3
#: Levels that one task grows: blocks of 3**8 = 6,561 nodes.
BLOCK_LEVELS = 8
#: Sources whose witnesses, of a few kilobytes each, are broadcast.
BROADCAST_SOURCES = 10_000


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and the
    value, so that no two rows run together; NULL is a dash."""

    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return F.sha2(F.concat(*map(part, columns)), 256)


def grow(digests: list[str], levels: int) -> tuple[str, list[list[list[str]]]]:
    """The root over these leaves after ``levels`` levels, and each leaf's witness: the
    siblings before and after it on each level, joined."""
    witnesses: list[list[list[str]]] = [[] for _ in digests]
    runs: list[list[tuple[str, int, int, list[str]]]] = [[] for _ in range(levels + 1)]

    def append(level: int, digest: str, first: int, last: int) -> None:
        if level == levels:
            runs[level].append((digest, first, last, []))
            return
        step = ["".join(node[0] for node in runs[level]), ""]
        for node in runs[level]:
            node[3][1] += digest
        for witness in witnesses[first:last]:
            witness.append(step)
        runs[level].append((digest, first, last, step))
        if len(runs[level]) == RUN:
            complete(level)

    def complete(level: int) -> None:
        run, runs[level] = runs[level], []
        append(level + 1, sha256("".join(node[0] for node in run).encode()).hexdigest(), run[0][1], run[-1][2])

    for i, digest in enumerate(digests):
        append(0, digest, i, i + 1)
    for level in range(levels):
        if runs[level]:
            complete(level)
    return runs[levels][0][0], witnesses


def height(nodes: int) -> int:
    """Levels from this many nodes up to one."""
    levels = 0
    while RUN**levels < nodes:
        levels += 1
    return levels


def _grow_block(block: pa.Table, most: int) -> pa.Table:
    block = block.take(pa.array(np.argsort(block.column("place").to_numpy())))
    levels = min(height(block.column("n")[0].as_py()), most)
    top, witnesses = grow(block.column("digest").to_pylist(), levels)
    ends = pa.array(np.arange(len(witnesses) + 1, dtype=np.int32) * levels)
    sides = [pa.ListArray.from_arrays(ends, pa.array([step[k] for w in witnesses for step in w], pa.string())) for k in (0, 1)]
    block = block.drop_columns(["digest", "block"])
    for name, column in (("before", sides[0]), ("after", sides[1]), ("top", pa.array([top] * len(witnesses)))):
        block = block.append_column(name, column)
    return block


def trees(nodes: DataFrame) -> DataFrame:
    """Grow one tree from the ``n`` nodes of each ``tree``, given by ``place`` and
    ``digest``: other columns stay, and ``before``, ``after`` (a node's witness) and
    ``top`` (its tree's root) are added."""
    levels = BLOCK_LEVELS
    size = RUN**levels
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "digest"]
    blocks = nodes.withColumn("block", F.expr(f"place div {size}")).groupBy("tree", "block")
    grown = blocks.applyInArrow(lambda block: _grow_block(block, levels), ", ".join([*kept, "before array<string>", "after array<string>", "top string"]))
    grown = through_parquet(grown, "manifest-blocks")
    if grown.where(F.col("n") > size).isEmpty():
        return grown
    place = F.expr(f"place div {size}")
    roots = grown.groupBy("tree", place.alias("place")).agg(F.ceil(F.first("n") / size).alias("n"), F.first("top").alias("digest"))
    above = trees(roots).select("tree", F.col("place").alias("__block"), *(F.col(c).alias(f"__{c}") for c in ("before", "after", "top")))
    both = grown.withColumn("__block", place).join(above, ["tree", "__block"])
    return both.select(
        *(c for c in grown.columns if c not in ("before", "after", "top")),
        *(F.concat(c, f"__{c}").alias(c) for c in ("before", "after")), F.col("__top").alias("top"),
    )


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` within its ``tree`` in this order, from 0, and the number
    ``n`` of the tree's rows. A large tree is spread over many sorted partitions."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = nodes.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    laid = through_parquet(
        laid.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}), "manifest-order"
    )
    runs = laid.groupBy("tree", "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy("tree")
    earlier = F.sum("__rows").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        "tree", "__part", (F.coalesce(earlier, F.lit(0)) - F.col("__first")).alias("__shift"), F.sum("__rows").over(whole).alias("n")
    )
    numbered = laid.join(runs, ["tree", "__part"]).withColumn("place", F.col("__row") + F.col("__shift"))
    return numbered.drop("__part", "__row", "__shift")


def dataset_manifest(leaves: DataFrame, key: str = "doc_id", source: str = "source", leaf: str = "leaf") -> DataFrame:
    """Each row with ``subroot`` (its source's root), ``root`` (that of all rows) and its
    witness ``before`` and ``after``: per level up to the root, the digests of its
    siblings on either side, joined.

    A source's leaves are in the order of their keys, NULL first, and rows with one key
    in that of their digests; sources are ordered bytewise, NULL first. Other columns
    pass through, but for any named as one of these or ``tree``, ``n``, ``place``, ``top``. No
    rows give no rows.
    """
    made = ("tree", "n", "place", "top", "before", "after", "subroot", "root")
    kept = [c for c in leaves.columns if c not in made]
    named = F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("+"), source))
    rows = through_parquet(leaves.select(*kept, named.alias("tree")), "manifest-leaves")
    nodes = placed(rows, [key, leaf]).withColumn("digest", F.col(leaf))
    grown = trees(nodes)
    subroots = grown.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    subroots = subroots.withColumn("subroot", F.col("digest"))
    above = trees(placed(subroots, ["name"])).select(
        F.col("name").alias("tree"), "subroot", F.col("top").alias("root"), F.col("before").alias("__before"), F.col("after").alias("__after")
    )
    both = grown.join(bounded_broadcast(above, BROADCAST_SOURCES), "tree")
    return both.select(*kept, F.concat("before", "__before").alias("before"), F.concat("after", "__after").alias("after"), "subroot", "root")


def folded_root(leaf: str | Column) -> Column:
    """The root that a leaf leads to with the row's witness; it is the manifest's root
    if the row is as it was."""
    steps = F.zip_with("before", "after", lambda b, a: F.struct(b.alias("before"), a.alias("after")))
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def proof_digest() -> Column:
    """One digest of a row's whole witness, from the leaf's siblings up."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), ""), 256)

"""Exact search for the highest inner products with metric trees.

Vectors are bulk-loaded into M-trees: pages of entries with a routing object,
a covering radius and each entry's distance to its parent. One more coordinate
makes all vectors equally long, so the nearest vector is the one with the
highest inner product. A query follows the page with the least possible
distance first and stops when no page can hold a better result; distances to
the parent spare most computations.

The level above the trees works alike: drawn vectors are routing objects, each row
belongs to the region of the nearest one, and trees hold rows of one region. A query
first searches its own region, then only those that can still hold a better result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.vectors import as_lists, as_matrix, usable
from daybook.session import through_parquet
from daybook.sources.tables import read_table

TREE_ROWS, PAGE_ENTRIES, QUERY_ROWS = 16384, 64, 2048
#: The routing objects above the trees hold about this many numbers at most, so that every
#: task can have them; 4,096 regions of 64 dimensions. Regions beyond that grow and
#: consist of several trees.
ROUTING_NUMBERS = 1 << 18


def quantised(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, size, v, norm``: every usable vector in steps of 1/256, rounded down,
    its length and its squared norm."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in usable(batch, "vector"):
                v = np.floor(256 * matrix).astype(np.int64)
                size = pa.array(np.full(len(rows), v.shape[1], np.int32))
                norm = pa.array((v.astype(np.float64) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), size, as_lists(v), norm], ["id", "size", "v", "norm"])

    source = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    return source.mapInArrow(steps, "id long, size int, v array<long>, norm double")


def build_pages(ids: np.ndarray, points: np.ndarray) -> Iterator[tuple]:
    """Pages of an M-tree over ``points``, root first: page number, routing object,
    covering radius, numbers of the entries (rows of leaves, pages of inner pages,
    counted below zero from -1) and their distances to the routing object."""
    pages: list[list] = []

    def add(rows: np.ndarray, center: int) -> int:
        number = len(pages)
        away = np.linalg.norm(points[rows] - points[center], axis=1)
        pages.append([number, center, float(away.max()), None, None])
        if len(rows) <= PAGE_ENTRIES:
            pages[number][3:] = rows, away
            return number
        # Routing objects far from each other; every row joins the nearest.
        chosen, gap = [int(rows[away.argmax()])], np.full(len(rows), np.inf)
        while len(chosen) < min(PAGE_ENTRIES, 1 + len(rows) // (PAGE_ENTRIES // 2)):
            gap = np.minimum(gap, np.linalg.norm(points[rows] - points[chosen[-1]], axis=1))
            if gap.max() == 0:
                break
            chosen.append(int(rows[gap.argmax()]))
        if len(chosen) == 1:  # equal vectors only: split evenly
            parts = [(rows[i : i + PAGE_ENTRIES], chosen[0]) for i in range(0, len(rows), PAGE_ENTRIES)]
        else:
            square = (points[rows] ** 2).sum(axis=1)[:, None] + (points[chosen] ** 2).sum(axis=1) - 2 * points[rows] @ points[chosen].T
            nearest = square.argmin(axis=1)
            nearest[np.isin(rows, chosen)] = [chosen.index(r) for r in rows[np.isin(rows, chosen)]]
            parts = [(rows[nearest == k], c) for k, c in enumerate(chosen)]
        children = [add(part, c) for part, c in parts]
        between = [float(np.linalg.norm(points[pages[c][1]] - points[center])) for c in children]
        pages[number][3:] = -1 - np.array(children), np.array(between)
        return number

    add(np.arange(len(ids)), int(np.linalg.norm(points - points.mean(axis=0), axis=1).argmin()))
    yield from pages


def search_tree(pages: dict[int, tuple], points: np.ndarray, ids: np.ndarray, whole: np.ndarray, query: np.ndarray, own: int, k: int, least: int | None = None) -> list[tuple[int, int]]:
    """The ``k`` best ``(-score, id)`` for one query, best first, of those that score
    ``least`` or more. ``pages`` holds each page's radius, its entries, their distances to
    its routing object and their own radii. ``points`` has the added coordinate, ``whole``
    the vectors as integers, both with the pages' routing objects first."""
    target = np.append(query, 0.0)
    size = float((target**2).sum()) + float((points[0] ** 2).sum())
    slack, rounding = 1e-7 * (1 + np.sqrt(size)), 1e-7 * (1 + size)
    best: list[tuple[int, int]] = []
    limit = np.inf if least is None else np.sqrt(max(size - 2.0 * least, 0.0))
    start = float(np.linalg.norm(points[0] - target))
    queue = [(max(start - pages[0][0], 0.0), 0, start)]
    while queue:
        nearest, page, away = heapq.heappop(queue)
        if nearest > limit + slack:
            break
        _, entries, between, radii = pages[page]
        near = np.abs(away - between) <= limit + slack + radii
        entries = entries[near]
        if not len(entries):
            continue
        if entries[0] < 0:
            children = -1 - entries
            distances = np.linalg.norm(points[children] - target, axis=1)
            bounds = distances - radii[near]
            for c in np.flatnonzero(bounds <= limit + slack).tolist():
                heapq.heappush(queue, (max(float(bounds[c]), 0.0), int(children[c]), float(distances[c])))
            continue
        if least is not None:  # products in floating point leave few to compute exactly
            block = points[entries[0] : entries[-1] + 1] if near.all() else points[entries]
            entries = entries[block @ target >= least - rounding]
            if not len(entries):
                continue
        scores = whole[entries] @ query
        found = [(-s, i) for s, i in zip(scores.tolist(), ids[entries].tolist()) if i != own]
        if found:
            best = heapq.nsmallest(k, best + found)
            if len(best) == k:
                least = -best[-1][0]
                limit = min(limit, np.sqrt(max(size - 2.0 * least, 0.0)))
    return best


@dataclass
class Regions:
    """The level above the trees: routing objects for vectors of each length, with the
    added coordinate, and the covering radius of every region that holds rows."""

    reach: float
    objects: dict[int, np.ndarray]
    radii: dict[int, dict[int, float]] = field(default_factory=dict)

    def of(self, size: int) -> np.ndarray:
        """Routing objects for one length; the origin where none was drawn."""
        return self.objects.get(size, np.zeros((1, size + 1)))

    def home(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The region of each row and the row's distance to its routing object."""
        points, objects = with_height(matrix, self.reach), self.of(matrix.shape[1])
        nearest = ((objects**2).sum(axis=1) - 2 * points @ objects.T).argmin(axis=1)
        return nearest, np.linalg.norm(points - objects[nearest], axis=1)

    def to_visit(self, queries: np.ndarray, least: np.ndarray | None) -> list[np.ndarray]:
        """The nearest region of each query, or, given the score that a result must
        reach (NaN: any), all others that can hold one."""
        radii = self.radii.get(queries.shape[1])
        if not radii:
            return [np.zeros(0, np.int64)] * len(queries)
        held = np.array(sorted(radii))
        objects = self.of(queries.shape[1])[held]
        size = (queries**2).sum(axis=1)[:, None] + (objects**2).sum(axis=1)
        # Rounding may only make a region seem nearer than it is.
        away = np.sqrt(np.maximum(size - 2 * queries @ objects[:, :-1].T - 1e-12 * size, 0))
        nearest = away.argmin(axis=1)
        if least is None:
            return list(held[nearest][:, None])
        limit = np.sqrt(np.maximum((queries**2).sum(axis=1) + self.reach - 2 * least, 0))
        limit = np.where(np.isnan(limit), np.inf, limit)
        reached = away - np.array([radii[r] for r in held.tolist()]) <= (limit + 1e-6 * (1 + np.sqrt(self.reach)))[:, None]
        reached[np.arange(len(queries)), nearest] = False
        return [held[row] for row in reached]


def draw_regions(items: DataFrame) -> Regions:
    """Routing objects drawn from ``items`` by a hash, one for every 4,096 rows."""
    rows, reach, size = items.agg(F.count("*"), F.max("norm"), F.max("size")).first()
    share = min(4 * rows // TREE_ROWS, ROUTING_NUMBERS // (size or 1)) / max(rows, 1)
    drawn = items.where(F.pmod(F.xxhash64("id", "v"), F.lit(1 << 40)) < int(share * (1 << 40))).select("size", "v").toArrow()
    objects = {}
    for n in set(drawn.column("size").to_pylist()):
        same = drawn.filter(pc.equal(drawn.column("size"), n))
        objects[n] = with_height(np.unique(as_matrix(same.column("v")), axis=0), reach)
    return Regions(reach or 0.0, objects)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: for each row of ``queries`` the ``k`` rows of
    ``vectors`` with the highest inner product of their quantised vectors, ties
    to the smaller id; fewer if there are fewer.

    A vector is not compared with its own id nor with vectors of another
    length. NULL, empty and non-finite vectors take no part, nor do rows of ``vectors``
    without an id. Rows of ``vectors`` with one id count each, and each row of
    ``queries`` gets its own results. Every vector is in one tree of about 16,384 at
    most; a tree meets up to 2,048 of the queries that need it at a time.
    """
    # Of equal vectors only the k + 1 least ids can be among the best of any query.
    equal = Window.partitionBy("size", "v").orderBy("id")
    items = quantised(vectors, key, vector).where("id is not null").withColumn("nth", F.dense_rank().over(equal))
    items = through_parquet(items.where(F.col("nth") <= k + 1).drop("nth"), "vector-steps")
    asked = through_parquet(quantised(queries, key, vector).withColumn("row", F.monotonically_increasing_id()), "vector-queries")
    regions = draw_regions(items)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            for at, matrix in usable(part, "v"):
                region, away = regions.home(matrix)
                columns = part.take(pa.array(at)).columns
                yield pa.RecordBatch.from_arrays([*columns, pa.array(region, pa.int32()), pa.array(away)], ["id", "size", "v", "region", "away"])

    dealt = items.select("id", "size", "v").mapInArrow(deal, "id long, size int, v array<long>, region int, away double")
    dealt = through_parquet(dealt, "vector-regions")
    held = dealt.groupBy("size", "region").agg(F.ceil(F.count("*") / TREE_ROWS).cast("int").alias("trees"), F.max("away").alias("radius"))
    held = through_parquet(held, "vector-radii")
    for r in held.collect():
        regions.radii.setdefault(r["size"], {})[r.region] = r.radius
    held = held.select("size", "region", "trees")

    def load(group: pa.Table) -> pa.Table:
        whole, ids = as_matrix(group.column("v")), group.column("id").to_numpy()
        points = with_height(whole, regions.reach)
        columns = list(zip(*build_pages(ids, points)))
        same = {n: pa.array([group.column(n)[0].as_py()] * len(columns[0]), pa.int32()) for n in ("size", "region", "tree")}
        return pa.table(same | {
            "page": pa.array(columns[0], pa.int32()),
            "routing": as_lists(whole[list(columns[1])]),
            "radius": pa.array(columns[2], pa.float64()),
            "children": pa.array([(-1 - e).tolist() if e[0] < 0 else [] for e in columns[3]], pa.list_(pa.int32())),
            "ids": pa.array([ids[e].tolist() if e[0] >= 0 else [] for e in columns[3]], pa.list_(pa.int64())),
            "vectors": pa.array([whole[e].reshape(-1) if e[0] >= 0 else np.zeros(0, np.int64) for e in columns[3]], pa.list_(pa.int64())),
            "between": pa.array(columns[4], pa.list_(pa.float64())),
        })

    schema = (
        "size int, region int, tree int, page int, routing array<long>, radius double, children array<int>, "
        "ids array<long>, vectors array<long>, between array<double>"
    )
    tree = F.pmod(F.xxhash64("id", "v"), F.col("trees")).cast("int").alias("tree")
    rows = dealt.join(held, ["size", "region"]).select("id", "size", "v", "region", tree)
    index = through_parquet(rows.groupBy("size", "region", "tree").applyInArrow(load, schema), "vector-tree")

    def search(nodes: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int]] = []
        if nodes.num_rows and wanted.num_rows:
            nodes = nodes.sort_by("page")
            routing, ids = as_matrix(nodes.column("routing")), nodes.column("ids").combine_chunks()
            members = nodes.column("vectors").combine_chunks().flatten().to_numpy().reshape(-1, routing.shape[1])
            whole = np.concatenate((routing, members))  # routing objects first, by page
            at, pages, covering = len(routing), {}, nodes.column("radius").to_numpy()
            for page, (count, children, between) in enumerate(
                zip(ids.value_lengths().to_pylist(), nodes.column("children").to_pylist(), nodes.column("between"))
            ):
                entries = -1 - np.array(children) if children else np.arange(at, at + count)
                pages[page] = (covering[page], entries, between.values.to_numpy(), covering[children] if children else np.zeros(count))
                at += count
            names = np.concatenate((np.zeros(len(routing), np.int64), ids.flatten().to_numpy()))
            points = with_height(whole, regions.reach)
            about = zip(*(wanted.column(n).to_pylist() for n in ("row", "id", "least")), as_matrix(wanted.column("v")))
            for row, own, least, query in about:
                out += [(row, own, i, -s) for s, i in search_tree(pages, points, names, whole, query, own, k, least)]
        columns = list(zip(*out)) or [()] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("row", "query_id", "id", "score"), columns)})

    def visit(wanted: DataFrame, first: bool) -> DataFrame:
        """Search the trees of each query's own region, or of all others that it needs."""

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in small_parts(batches):
                for at, matrix in usable(part, "v"):
                    own = part.take(pa.array(at))
                    least = None if first else own.column("least").cast(pa.float64()).to_numpy(zero_copy_only=False)
                    visits = pa.array(regions.to_visit(matrix, least), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*own.columns, visits], [*own.schema.names, "regions"])

        routed = wanted.select("row", "id", "size", "v", "least")
        routed = through_parquet(routed.mapInArrow(route, "row long, id long, size int, v array<long>, least long, regions array<int>"), "vector-visits")
        met = routed.select("*", F.explode("regions").alias("region")).drop("regions")
        needed = met.groupBy("size", "region").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks")).join(held, ["size", "region"])
        needed = through_parquet(needed, "vector-needed")
        nodes = index.join(needed.drop("trees"), ["size", "region"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        met = met.join(needed, ["size", "region"]).withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        met = met.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")).drop("trees", "blocks")
        keys = ("size", "region", "tree", "block")
        found = nodes.drop("blocks").groupBy(*keys).cogroup(met.groupBy(*keys))
        return found.applyInArrow(search, "row long, query_id long, id long, score long")

    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    own = through_parquet(visit(asked.withColumn("least", F.lit(None).cast("long")), True), "vector-own-region")
    last = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select("row", F.col("score").alias("least"))
    found = own.unionByName(visit(asked.join(last, "row", "left"), False))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def small_parts(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Batches of few enough rows to hold their distances to all routing objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_height(whole: np.ndarray, reach: float) -> np.ndarray:
    """Add the coordinate that brings every vector to the squared length ``reach``."""
    points = whole.astype(np.float64)
    return np.column_stack((points, np.sqrt(np.maximum(reach - (points**2).sum(axis=1), 0))))


def embedding_matches(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth of them."""
    vectors = read_table(spark, base, "embeddings")
    found = highest_products(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")

"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from daybook.session import remove_run_folder, run_folder


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list; the
    component is its least node. Edges with a NULL end are ignored; an edge
    from a node to itself makes a component of one.

    Alternates two steps until every node hangs on its component's least node:
    each node hands its larger neighbours to the least node it knows, then its
    smaller ones. The number of edges never grows and paths shorten by a
    constant factor each time, so even a chain needs few rounds, whatever its
    numbering. Minima are aggregated before they are shuffled. Each round is
    written to the shared folder and read back, and the nodes' minima, which it
    needs anyway, tell whether it was the last.
    """
    spark = edges.sparkSession
    path = run_folder(spark, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{path}/{name}")

    current = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    current, n = written(current, "given"), 0
    while True:
        both = current.select(F.inline(F.expr("array(struct(a, b), struct(b as a, a as b))")))
        known = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.expr("max(b) filter (where b != a)").alias("top"))
        # A node is settled when it is the least of its neighbours or hangs on one node only.
        state = Observation()
        least = known.observe(state, F.max((F.col("m") < F.col("a")) & (F.col("m") < F.col("top"))).alias("unsettled")).select("a", "m")
        out = run_folder(spark, "component-labels")
        least.select(F.col("a").alias("node"), F.col("m").alias("component")).write.parquet(out)
        labels = spark.read.parquet(out)
        if not state.get["unsettled"]:
            break
        least = labels.select(F.col("node").alias("a"), F.col("component").alias("m"))
        larger = written(both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")), f"larger-{n}")
        roots = larger.groupBy("a").agg(F.min("b").alias("m"))
        # The least neighbour's own row becomes the node's link to it.
        smaller = larger.join(roots, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        current = written(smaller.distinct(), f"smaller-{n}")
        remove_run_folder(spark, out)
        n += 1
    remove_run_folder(spark, path)
    return labels

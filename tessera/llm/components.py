"""Connected components of large graphs, by rounds of stars that stay linear in the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: A node with more rows than this, and more than one in ``HUBS`` of all, is looked up by broadcast.
HUB_ROWS = 256
HUBS = 10_000


def _with_least(rows: DataFrame, neighbours: DataFrame, total: int) -> DataFrame:
    """``rows`` (a, b) with ``m``, the smallest neighbour of ``a`` in ``neighbours`` or ``a`` itself.

    A hub's rows stay where they are and its one label is sent to them; there are at most ``HUBS`` hubs.  So no task
    gathers the rows of a hub.
    """
    least = neighbours.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).withColumn("m", F.least("a", "m"))
    hub = F.col("n") > max(HUB_ROWS, total // HUBS)
    marked = rows.join(F.broadcast(least.where(hub).select("a", "m")), "a", "left")
    return (marked.where("m is not null")
            .unionByName(marked.where("m is null").drop("m").join(least.where(~hub).select("a", "m"), "a")))


def _unfinished(edges: DataFrame) -> tuple[int, bool]:
    """The number of edges (larger node a, smaller node b), and whether they are more than stars around smallest nodes."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    total, more = nodes.agg(F.sum("up"), F.max((F.col("up") > 0) & (F.col("n") > 1))).first()
    return total or 0, bool(more)


def connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``edges`` (columns a, b).

    Steps link smaller neighbours and larger ones in turn to the smallest neighbour seen, until each component is a
    star around its smallest node.  Every step is written out, and no node's neighbours are ever gathered.
    """
    edges = stored(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    total, more = _unfinished(edges)
    smaller = True
    while more:
        if smaller:
            # a node's smallest neighbour keeps the node, and takes over its other neighbours
            step = (_with_least(edges, edges, total)
                    .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")))
        else:
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            step = _with_least(both.where("b > a"), both, 2 * total).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(spark, step.distinct(), "components")
        total, more = _unfinished(edges)
        smaller = not smaller
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

"""Graph jobs expressed as iterated joins: reachability and connected components.

Each round is a few joins plus one aggregation; the driver only loops over
rounds, never over data.  Every round is written as a Parquet table in a new
folder under the session's shared checkpoint root and read back.  That cuts
both the lineage (a lost executor recomputes one round, not the whole history)
and the logical plan: a ``checkpoint()``-ed frame keeps its original plan for
statistics, which grows without bound when a round joins the previous round's
table with itself.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsmith.session import run_folder


class _Rounds:
    """Writes each round's table to its own folder of one run and reads it back."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)
        self.seq = itertools.count()

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{next(self.seq)}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def reachable(spark: SparkSession, start: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first search: (url, hops) for every node reachable from ``start``.

    ``start`` has a ``url`` column; ``edges`` has ``src`` and ``dst``.
    """
    keep = _Rounds(spark, "reachable")
    edges = keep(edges.select("src", "dst"))  # read once per hop, so never derived anew
    reached = keep(start.select("url").distinct().withColumn("hops", F.lit(0)))
    frontier = reached
    hops = 0
    while True:
        hops += 1
        step = frontier.join(edges, frontier["url"] == edges["src"]).select(F.col("dst").alias("url")).distinct()
        fresh = step.join(reached, "url", "left_anti").withColumn("hops", F.lit(hops))
        fresh = keep(fresh)
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh)
        frontier = fresh
    return reached


def _large_star(sym: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    least = sym.groupBy("a").agg(F.min("b").alias("_m"))
    return (
        sym.filter(F.col("b") > F.col("a"))
        .join(least, "a")
        .select(F.col("b").alias("hi"), F.least(F.col("a"), F.col("_m")).alias("lo"))
        .distinct()
    )


def _small_star(sym: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    lower = sym.filter(F.col("b") < F.col("a"))
    least = lower.groupBy("a").agg(F.min("b").alias("_m"))
    spokes = lower.join(least, "a").filter(F.col("b") != F.col("_m")).select(F.col("b").alias("hi"), F.col("_m").alias("lo"))
    hubs = least.select(F.col("a").alias("hi"), F.col("_m").alias("lo"))
    return spokes.unionByName(hubs).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        edges.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no id is both a leaf (hi) and a centre (lo) and every leaf has one centre.

    Then every component is a star around its least id and the labels are final.
    """
    centres = edges.select(F.col("lo").alias("hi")).distinct()
    if not edges.join(centres, "hi", "left_semi").isEmpty():
        return False
    return edges.groupBy("hi").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).isEmpty()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Least node id of each node's component, by alternating large-star and small-star steps.

    ``nodes`` has ``id``; ``edges`` has ``a`` and ``b`` (undirected).  Ids may
    be any orderable type (structs included).  Edges are kept as (hi, lo)
    pairs.  A large-star step links every node to the least id around each of
    its smaller neighbours; a small-star step links each node and its smaller
    neighbours to the least of them.  Both keep components intact, and
    alternating them turns every component into a star around its least id in
    O(log^2 n) rounds, usually about log n (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), instead of one round per link
    of the longest path.

    Each step is a grouped minimum (combined map-side) and a join on node id
    whose other side has one row per id, so a hub holding a large share of the
    edges is split by adaptive skew-join handling.
    """
    keep = _Rounds(spark, "components")
    pairs = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    )
    current = keep(pairs.distinct())
    while not _is_star_forest(current):
        large = keep(_large_star(_both_ways(current)))
        current = keep(_small_star(_both_ways(large)))
    # Every component is now a star around its least id: a node's label is its
    # least neighbour, or itself when it has none or is the centre.
    centre = current.groupBy("hi").agg(F.min("lo").alias("_c"))
    labelled = nodes.select("id").join(centre, nodes["id"] == centre["hi"], "left")
    return labelled.select("id", F.coalesce(F.col("_c"), F.col("id")).alias("label"))

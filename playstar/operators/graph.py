"""Graph algorithms as iterated DataFrame joins: PageRank and connected components.

Each iteration is a join of the edge list with the current vertex values plus an
aggregation; lineage is cut every few iterations with a reliable checkpoint so a lost
executor recomputes from files, never from the first iteration.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.operators.keys import assign_identity
from playstar.session import new_run_dir

EDGES_PER_TASK = 50_000


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, weight); returns (node, score).

    Nodes are every endpoint of an edge. Mass from nodes without out-edges is spread evenly,
    so scores always sum to 1. Iterates until the L1 change falls below ``tol``.

    Edges are stored once and their nodes numbered. They stay partitioned by their source, so an
    iteration moves only numbers and scores.
    """
    spark = edges.sparkSession
    table = new_run_dir(spark, "edges")
    edges.select("src", "dst", "weight").write.parquet(table)
    edges = spark.read.parquet(table)
    nodes = assign_identity(edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct(), "_id")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    sources, targets = nodes.toDF("_src", "src"), nodes.toDF("_dst", "dst")
    links = edges.join(sources, "src").join(targets, "dst", "left").select("_src", "_dst", "weight")
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + edges.count() // EDGES_PER_TASK)
    total = F.sum("weight").over(Window.partitionBy("_src"))
    share = links.repartition(parts, "_src").select("_src", "_dst", (F.col("weight") / total).alias("share")).persist(StorageLevel.DISK_ONLY)
    share.count()  # once it is there, joins see how it is partitioned; a checkpoint would lose that
    has_out = share.select(F.col("_src").alias("_id"), F.lit(True).alias("_has_out")).distinct()
    ranks = nodes.join(has_out, "_id", "left").select(
        "_id", F.lit(1.0 / n).alias("score"), F.coalesce("_has_out", F.lit(False)).alias("_has_out")
    ).checkpoint(eager=True)
    dangling = ranks.where(~F.col("_has_out")).agg(F.sum("score")).first()[0] or 0.0
    while True:
        base = (1 - damping) / n + damping * dangling / n
        contrib = share.join(ranks.select(F.col("_id").alias("_src"), "score"), "_src").groupBy(
            F.col("_dst").alias("_id")
        ).agg(F.sum(F.col("score") * F.col("share")).alias("_in"))
        new = ranks.join(contrib, "_id", "left").select(
            "_id",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"),
            "_has_out",
            F.abs(F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)) - F.col("score")).alias("_d"),
        ).checkpoint(eager=True)
        stats = new.agg(F.sum("_d"), F.sum(F.when(~F.col("_has_out"), F.col("score")))).first()
        ranks = new.drop("_d")
        dangling = stats[1] or 0.0
        if stats[0] < tol:
            break
    share.unpersist()
    return nodes.join(ranks, "_id").select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b) between vertices of any sortable type.

    Returns (vertex, component) where component is the smallest vertex reachable. Every round
    links the neighbours of each vertex to the smallest one among them, first the larger
    neighbours and then the smaller ones, which halves long paths and leaves a star around each
    smallest vertex; rounds repeat until nothing changes, about log(vertices) times.
    """
    edges = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint(eager=True)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("_m"))
        small = large.join(lowest, "a").where("b != _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        links = small.union(lowest.withColumnRenamed("_m", "b")).distinct().checkpoint(eager=True)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    vertices = edges.select(F.col("a").alias("vertex")).union(edges.select("b")).distinct()
    roots = links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return vertices.join(roots, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))

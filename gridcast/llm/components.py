"""Connected components of a link table, by alternating star operations.

Each round joins every node to its smallest neighbour, first from the larger
side and then from the smaller one, until each component is a star around its
smallest node.  The number of rounds grows with the logarithm of the longest
path.  Rounds are written to the shared folder, which cuts the lineage and
survives lost executors; a node with very many links meets them in joins
only, whose large partitions Spark can split, and in minima, which are
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import run_dir, write_and_reload


def _stars(edges: DataFrame) -> DataFrame:
    """Link each neighbour ``b`` of ``a`` to the smallest of them, given rows with a > b or both directions."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of each node in ``links`` (a, b: two longs).

    Returns node and component for every node of a link, itself included in
    what it reaches.  Links may repeat, run in either direction or join a node
    to itself; links with a NULL end are ignored, and an empty table gives no
    rows.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    ends = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = write_and_reload(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    alone = edges.where("a = b").select("a", "b")
    edges, before, number = edges.where("a <> b"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, number = state, number + 1
        both = edges.union(edges.select("b", "a"))
        large = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _stars(large)
        moved = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = write_and_reload(moved.union(small.select("a", "least")).distinct(), f"{folder}/{number}")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = nodes.select("component", "component").union(alone.select("a", "b")).toDF("node", "component")
    return nodes.union(roots).groupBy("node").agg(F.min("component").alias("component"))

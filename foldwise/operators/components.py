"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.sources.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links -> (node, component): the smallest node that each linked node reaches.

    Each step hangs a node's neighbours on the smallest of them.  The number
    of links never grows, and the steps needed grow with the logarithm of the
    nodes.  A node's smallest neighbour comes from a map-side combined ``min``
    that is joined back, so no task gathers the neighbours of a popular node.
    Links with a null end and links of a node with itself are left out; an
    empty table gives an empty result.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "components",
    )
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        edges = stored(_small_star(_large_star(edges)), "components")
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour (or on itself)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links: equal when a step changed nothing."""
    low = F.xxhash64("a", "b").bitwiseAND(F.lit((1 << 31) - 1))
    return tuple(edges.agg(F.count("*"), F.sum(low)).first())

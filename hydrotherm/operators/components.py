"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.intermediate import discard, save


def _nearest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest neighbour of u. Both sides grow with the graph, so neither is broadcast."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")).hint("merge"), "u")


def _star_step(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour, then every smaller one, below the smallest node seen from it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
    near = _nearest(large)
    small = near.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(near.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that a link names; root is the component's smallest node.

    `links` has two columns of the same type, in any order and with repeats.
    Links are re-hung until each component is a star around its smallest node,
    which takes a number of steps that grows with the logarithm of a
    component's size. Every step is a grouped minimum and a join, so no
    component is ever gathered in one place.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    path, state = save(edges, "links"), None
    while True:
        edges = spark.read.schema(edges.schema).parquet(path)
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == state or size[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        after = save(_star_step(edges), "links")
        discard(spark, path)
        path, state = after, size

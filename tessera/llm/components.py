"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir, remove_dir, store


def _relink(edges: DataFrame) -> DataFrame:
    """Every (node, neighbour) of ``edges`` with the smallest id among the node and its neighbours.

    The smallest id is a combined aggregate joined back, so a node with many
    neighbours never gathers them in one row, and its join partition can be split.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _relink(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _relink(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    return (linked.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
                                            F.struct("u", F.col("least").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node linked by the two columns of ``edges``; the component is its smallest node.

    Links count in both directions; repeated links, self-links and rows with a
    null end change nothing. No links give no rows. Each round is written to
    shared storage, and rounds end when a pair of steps changes no link.
    """
    spark = edges.sparkSession
    path, state = None, None
    current = edges.toDF("u", "v").where("u <> v")
    while True:
        following = fresh_dir(spark, "stars")
        links = store(_small_star(_large_star(current)), following)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if path:
            remove_dir(spark, path)
        path, current = following, links
        if state == tuple(now):
            break
        state = tuple(now)
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

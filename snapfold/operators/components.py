"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type.  Links with a null end and
    links from a node to itself say nothing and are ignored.  Returns ``node`` and
    ``root``, one row for every node that is not itself the root of its component.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are.  Each keeps the
    components and the number of links stays within that of nodes and links, so
    the graph collapses into stars in a few rounds.  All steps are joins and
    grouped minima, which also hold for a node with very many neighbours.
    """
    a, b = links.columns
    stars = written(links.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return stars
        before = now
        stars = written(_join_smaller(_join_larger(stars)), "links")


def _join_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (links.select(F.col("root").alias("node"), F.col("node").alias("larger"))
            .join(least, "node")
            .select(F.col("larger").alias("node"), F.least("node", "least").alias("root"))
            .distinct())


def _join_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = (links.join(least, "node").where(F.col("root") != F.col("least"))
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()

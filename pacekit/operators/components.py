"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.operators.lookup import stage


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has a single neighbour or is smaller than all of its neighbours."""
    both = links.select("u", "v").union(links.select("v", "u"))
    nodes = both.groupBy("u").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("least"))
    return not nodes.agg(F.bool_or((F.col("n") > 1) & (F.col("least") < F.col("u")))).first()[0]


def components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it is connected with, for nodes with edges.

    ``edges`` has columns ``u`` and ``v``. In turns, every node links its larger
    neighbours, then its smaller ones, to the smallest node it sees. That keeps
    the components, and the edges become stars around their smallest nodes.
    A node's neighbours are never gathered, only their minimum. Each turn
    is a written table, so the plan stays short and a lost executor costs one turn.
    """
    links = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links = stage(links.distinct(), "edges")
    while not _are_stars(links):
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = stage(large.where("u <> v").distinct(), "edges")
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        links = stage(small.where("u <> v").distinct(), "edges")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v"), F.col("v")).distinct())

"""Connected components of a graph held as an edge table.

Every round links each node to the smallest node it has met (large star),
then flattens the resulting trees (small star), so long chains shrink by a
constant factor. Minima are aggregated before they are joined back, so a node
with very many neighbours costs one row per map task, and Spark can split the
join that follows. Edges stay in the cluster; the driver sees one checksum
per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.session import stage


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the smallest of u and its neighbours."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(smallest, "u")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``component``) per node of an edge, with the smallest
    node of its component. Self-links and repeated links are allowed; nodes
    that only link to themselves are left out."""
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = stage(pairs.where("u > v").distinct(), "components")
    before = None
    while True:
        size = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        before = size
        both = pairs.union(pairs.select("v", "u"))
        large = (_with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u > v").distinct())
        stars = _with_smallest(large)
        pairs = stage(stars.select("v", "m").union(stars.select("u", "m")).toDF("u", "v")
                      .where("u > v").distinct(), "components")

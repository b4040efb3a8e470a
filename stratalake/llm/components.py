"""Connected components of a graph kept in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node (``node``, ``component``) over ``edges``
    (long columns ``a``, ``b``; order, repeats and loops don't matter).

    Each pass hangs every node's larger neighbours on its smallest one, then does the same
    among its smaller neighbours. All components end as stars, in a number of passes that
    grows with the logarithm of the longest path. Nodes without an edge are not returned."""
    star = saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).unionByName(
            both.join(least, "a").where("b < a").select("a", "b")).where("a <> b").distinct()
        large = saved(large, "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        star = saved(small, "small-star")
        new = star.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if new == state:
            return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = new

"""Connected components of a graph of links, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.shared import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, component), from links (a, b).

    Each round moves links towards smaller nodes: a node's neighbours are tied to the smallest
    of them instead. The number of rounds grows with the logarithm of the longest chain, no task
    holds a component, and each round is written before the next reads it.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        # Larger neighbours of each node go to its smallest neighbour, or to the node itself.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Then a node and its smaller neighbours go to the smallest of these.
        large = saved(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = saved(small.where("a != b").distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

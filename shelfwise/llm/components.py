"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.saved import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (a, b: bigint): columns id and component, its smallest node.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours and itself.
    Each step only joins and aggregates by node, and the number of rounds grows with the
    logarithm of the graph's size.  Nulls and loops are ignored.
    """
    spark = edges.sparkSession
    links = saved(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component_links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(spark, inward.unionAll(least.select("a", F.col("least").alias("b"))).distinct(), "component_links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return links.unionAll(links.select(F.col("b").alias("a"), "b")).distinct().select(F.col("a").alias("id"), F.col("b").alias("component"))

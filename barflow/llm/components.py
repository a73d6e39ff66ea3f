"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import materialize


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``, where ``root`` is the smallest
    node reachable from it.

    Alternating star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond"): every node hands its larger, then its smaller neighbours to the smallest
    node it knows, until nothing changes.  The number of steps grows with the logarithm of
    the longest chain; each step is written to the shared folder, which cuts the lineage."""
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = materialize(
            links.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(least.withColumnRenamed("root", "b")).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct())

"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricepoint.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``: long).

    ``root`` is the smallest node that can be reached.  Each pass hangs the
    larger neighbours of a node below its smallest one, then does the same for
    the smaller neighbours, until every component is a star; the number of
    passes grows with the logarithm of the longest chain.  Only the aggregated
    count and checksum of the edges reach the driver.  Self-links, repeated
    links and nulls are ignored; an empty table gives an empty result.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(low.select("a", F.col("low").alias("b")).union(smaller).distinct(), "links")

"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import saved


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node ties its larger
    neighbours to the smallest node it knows, then itself and its smaller ones.
    The links end as stars around each component's smallest node, after a number
    of turns that grows with the logarithm of the component's size.
    """
    ends = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(ends(links), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = ends(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(ends(smaller.unionByName(low.select("a", F.col("low").alias("b")))), "links")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

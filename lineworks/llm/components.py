"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node with a link.

    ``links`` has two columns of node ids.  Each round ties larger neighbours, then smaller
    ones, to the smallest node in sight (large-star and small-star), until nothing changes:
    every component is then a star around its smallest node.  Rounds grow with the logarithm
    of the longest path; each is written to the shared folder, so a lost executor costs one
    round at most.  Links with a null end and links of a node to itself are ignored.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b))
    links, before = staged(links.distinct()), None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or size[0] == 0:
            break
        before = size
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(low.select("a", F.col("low").alias("b")))
        links = staged(small.where("a != b").distinct())
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

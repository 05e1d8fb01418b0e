"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node but the smallest of each component.

    ``links`` has two columns of one orderable type; nulls and self-links are ignored.
    ``component`` is the smallest node that can be reached.  Alternating large-star and small-star
    steps hang every node under smaller ones until each component is a star; each step is a join
    and an aggregate over the links, never over a component, and is written out.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b)
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select("node", F.col("near").alias("component"))
        before = now
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = stored(both.join(least, "node").where("near > node")
                       .select(F.col("near").alias("node"), F.least("node", "least").alias("near"))
                       .distinct())
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        joined = large.join(least, "node")
        edges = stored(joined.where("near > least").select(F.col("near").alias("node"), "least")
                       .union(least.select("node", "least"))
                       .toDF("node", "near").distinct())

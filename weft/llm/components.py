"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``(id, component_id)``.

    ``links`` has columns ``a, b`` in any order and with repeats.  In turns, every id
    hands its larger and then its smaller neighbours to the smallest one it knows, until
    nothing changes; this takes a number of turns that grows with the logarithm of
    the longest path.  Each turn is stored, so a lost executor costs one turn.
    """
    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        moved = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = saved(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)

"""Connected components of links between ids, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.storage import stored


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every id to the smallest id among them and itself.

    ``links`` has a > b. With ``only_larger`` just the neighbours above the id move;
    otherwise just those below it, and the id itself.
    """
    if only_larger:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least)
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """id and component (smallest id reachable) of every id in ``links``, pairs of two ids.

    Alternates two rewritings that keep the components and turn each into a star around
    its smallest id; the number of rounds grows with the logarithm of the longest chain.
    Each round is a written table. Pairs with a null or of one id are left out.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    links, before = stored(links, "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        roots.select("id", F.col("id").alias("component")))

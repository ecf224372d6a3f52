"""Connected components of a graph of links, as joins and grouped minima.

Each round links every node to the smallest node it can see, first around
larger neighbours, then around smaller ones, until only stars are left. Minima
are taken before the shuffle, so a node with very many links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import write_version


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Relink the neighbours of each node to the smallest node among them and itself."""
    seen = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = seen.join(least, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of all nodes that aren't the smallest themselves.

    ``links`` has columns ``a`` and ``b``; links of a node to itself don't count.
    """
    links = write_version(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
        links = write_version(_star(_star(links, large=True), large=False), "links")

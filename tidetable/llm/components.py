"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidetable.llm.support import materialize


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (a, b) of linked ids in; (id, component) out, one row for each
    id that has a link to another one. The component is named by its
    smallest id. Links to nulls or to oneself tell nothing and are ignored.

    A round points every larger neighbour of a node at the smallest one it
    knows, then does the same among the smaller neighbours. The number of
    rounds grows with the logarithm of the longest chain. Smallest
    neighbours are aggregates that combine before the shuffle, so a node
    with very many links burdens no single task.
    """
    links = materialize(_downward(links.select("a", "b")), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(smallest, "a")
        links = _downward(larger.select(F.col("v").alias("a"), F.col("m").alias("b")))
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        hop = links.join(smallest, "a")
        links = _downward(
            hop.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        )
        links = materialize(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now

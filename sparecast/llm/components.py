"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every node to the smallest node among itself and its neighbours.

    ``links`` has columns ``node`` and ``other``.  The minimum is aggregated first
    and joined back, so a node with very many neighbours is never one group.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
    return links.join(smallest, "node")


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Alternates between linking larger neighbours and linking smaller neighbours to
    the local minimum, which ends in stars around each component's smallest node.
    Every round is written to the shared checkpoint folder.  Links of a node to
    itself and repeated links are allowed; rows with a null are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links = stored(links.where("node > other").distinct(), job)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _to_smallest(large.distinct())
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        links = stored(small.where("node > other").distinct(), job)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select("node", F.col("other").alias("root")).unionByName(
        links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    )

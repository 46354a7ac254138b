"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.llm.hot_keys import joined_to_groups
from studyflow.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(neighbours: DataFrame, keep: Column) -> DataFrame:
    """Point the kept neighbours of every node at the smallest member of its neighbourhood."""
    # Written first, as the join reads both sides more than once.
    neighbours = stored(neighbours, "neighbours")
    lowest = neighbours.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("links"))
    lowest = stored(lowest.select("a", F.least("a", "low").alias("low"), "links"), "lowest")
    return (
        joined_to_groups(neighbours.where(keep), lowest, "a", "links")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .where("a <> b")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node they reach.

    ``links`` has columns ``a`` and ``b`` (long).  The result has one row per linked node: ``node``
    and ``root``.  Each pass first hangs the larger neighbours of every node on the neighbourhood's
    minimum, then the smaller ones, so a chain's length shrinks by a constant factor per pass and a
    node with very many neighbours is broadcast to its links, not joined in one task.  An empty link table gives
    an empty result.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        tally = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tally == state or tally[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = tally
        larger = _star(_both_ways(links), F.col("b") > F.col("a"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        # The node itself also moves to the minimum of its smaller neighbours.
        itself = down.select("a", F.col("a").alias("b")).distinct()
        links = stored(_star(down.union(itself), F.lit(True)), "links")

"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around each centre: its larger neighbours, or the smaller ones and itself."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Stored, so that Spark can split a centre with very many neighbours when it joins them.
    centres = stored(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "centres")
    joined = around.join(centres, "a")
    moved = joined.filter("b > a") if larger else joined.filter("b != low").unionByName(
        centres.select("a", F.col("a").alias("b"), "low"))
    return moved.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: node and component, its smallest reachable node.

    ``links`` has columns a and b. Repeated links and links in both directions are welcome; a node linked only to
    itself is left out. Each turn is written to the shared folder, and turns end when the links no longer change.
    """
    mark = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = mark(links)
    while before[0]:
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
        now = mark(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

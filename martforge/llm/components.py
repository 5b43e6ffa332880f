"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.lookups import lookup_key
from martforge.session import checkpoint


def _stars(links: DataFrame, larger: bool, most: int) -> DataFrame:
    """Hangs each node's larger (or smaller) neighbours onto its smallest one.

    ``most`` bounds the number of links; nodes with a large share of them are
    looked up apart, so that no task gets all links of one node.
    """
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hubs = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("hub"), F.count("*").alias("n"))
    moved = lookup_key(links, hubs, ["a"], "hub", "n", total_rows=most)
    moved = moved.where("b > a").select("b", "hub") if larger else moved.select("b", "hub").unionByName(
        hubs.select(F.col("a").alias("b"), "hub"))
    return moved.where("b != hub").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in the links ``a``, ``b``.

    Each pass hangs neighbours onto smaller nodes until every component is a
    star around its smallest node; the number of passes grows with the
    logarithm of the graph's size.  Each pass is written to the shared folder.
    """
    links = checkpoint(links.where("a != b").select("a", "b"), "links")
    state, size = None, links.count()
    while True:
        # Both directions of every link are looked up first, and a link to the hub may come with each.
        links = checkpoint(_stars(_stars(links, True, 2 * size), False, 2 * size), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state, size = now, now[0]

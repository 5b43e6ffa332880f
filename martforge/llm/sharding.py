"""Training shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import checkpoint

#: Groups are ordered by a hash of their text; so many ranges of that order are counted.
BINS = 1 << 14
#: A range with more than this share of all rows is numbered in parts.
PARTS = 1 << 12


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of ``shards`` runs of ``sizes`` whose largest sum is as small as can be.

    A binary search finds the smallest capacity that a greedy filling can do
    with.  Among the cuts that keep to it, each is set closest to an even share
    of what is left.
    """
    sums = [0, *accumulate(sizes)]
    total, count = sums[-1], len(sizes)

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(sums, sums[at] + capacity) - 1
        return at == count

    low, high = max([0, -(-total // shards), *sizes]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    # From where on the last 1, 2, ... shards have room for the rest.
    earliest = [count]
    for _ in range(shards - 1):
        earliest.append(bisect_left(sums, sums[earliest[-1]] - low))
    cuts, at = [], 0
    for left in range(shards, 0, -1):
        even = sums[at] + (total - sums[at]) / left
        best = bisect_left(sums, even)
        if best > at and even - sums[best - 1] < sums[min(best, count)] - even:
            best -= 1
        at = max(at, earliest[left - 1], min(best, bisect_right(sums, sums[at] + low) - 1))
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assigns each document a shard and a place in it, by the size law ``bytes``.

    The size of a document is its UTF-8 length plus 1.  Returns per row
    ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` (from 0,
    without gaps) and ``grown_shard`` (always NULL under this law).

    * A NULL text counts as empty and shares its group.
    * Repeated rows have equal texts, so they share a shard.
    * An empty table gives an empty result; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpoint(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BINS)).cast("int").alias("bin")), "sizes")
    spark = docs.sparkSession
    # At most BINS rows, whatever the number of documents.
    counted = {r["bin"]: r for r in rows.groupBy("bin").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    total = sum(r["n"] for r in counted.values())
    cuts = contiguous_cuts([counted[b]["size"] if b in counted else 0 for b in range(BINS)], shards)
    layout = [(b, bisect_right(cuts, b), -(-r["n"] * PARTS // total)) for b, r in sorted(counted.items())]
    bins = spark.createDataFrame(layout, "bin int, shard int, parts long")
    placed = rows.join(F.broadcast(bins), "bin").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    # At most BINS + PARTS rows, again.
    parts = placed.groupBy("shard", "bin", "part").count().orderBy("shard", "bin", "part").collect()
    firsts, taken = [], dict.fromkeys(range(shards), 0)
    for r in parts:
        firsts.append((r["bin"], r["part"], taken[r["shard"]]))
        taken[r["shard"]] += r["count"]
    firsts = spark.createDataFrame(firsts, "bin int, part long, first long")
    place = F.expr("row_number() OVER (PARTITION BY bin, part ORDER BY doc_id, text_crc32, size)") - 1
    return placed.withColumn("place", place).join(F.broadcast(firsts), ["bin", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("first") + F.col("place")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))

"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source has a budget of words.  Whole passes over a source come first; the
rest of its budget goes to documents in the order of exponential keys divided
by the documents' quality, so that better documents come earlier, up to the
word where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import words
from martforge.session import checkpoint

WEIGHTS = (3, 1, 2)
#: Parts of a source's key range that are summed before single documents are.
BINS = 4096


def quality(found: Column) -> Column:
    """The share of different words, never 0: texts that repeat themselves come later."""
    return F.lit(0.1) + F.size(F.array_distinct(found)) / F.greatest(F.size(found), F.lit(1))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """``target`` words for each row ``source``, ``source_size``.

    Sources in code-point order, NULL last, have the ``weights`` in turn and
    share ``share`` times all words.  None gets more than ``most`` times its own
    words; what is above goes to the others by weight.  That is one common fill
    level for all sources below their limit, found from running sums.
    """
    turn = F.expr("row_number() OVER (ORDER BY source ASC NULLS LAST)") - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * most
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("fills_at", limit / F.col("weight"))
    order = "OVER (ORDER BY fills_at, source NULLS LAST ROWS BETWEEN"
    level = (F.expr("sum(source_size) OVER ()") * share - F.coalesce(
        F.expr(f"sum(limit) {order} UNBOUNDED PRECEDING AND 1 PRECEDING)"), F.lit(0.0))) / F.expr(
        f"sum(weight) {order} CURRENT ROW AND UNBOUNDED FOLLOWING)")
    # The first source that doesn't fill up at the level reached before it settles the level for all after it.
    final = F.expr("max(CASE WHEN level <= fills_at THEN level END) OVER ()")
    return ranked.withColumn("level", level).withColumn("level", final).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns per row all input columns in the struct ``document``, and ``size``
    (words), ``source_size``, ``target`` (of its source) and ``taken``.

    * A NULL text has no words and is taken 0 times; a NULL source is a source.
    * Repeated rows have equal keys and share alike where the budget ends.
    * An empty table gives an empty result.
    """
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document")).withColumn(
        "words", words(F.col("document.text")))
    # A uniform number in (0, 1) that is the same in each run.
    chance = (F.pmod(F.xxhash64("document.doc_id", "document.text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    measured = found.select("document", F.col("document.source").alias("source"), F.size("words").cast("long").alias("size"),
                            (-F.log(chance) / quality(F.col("words"))).alias("key"))
    keys = checkpoint(measured.groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")), "keys")
    part = F.least(F.floor((1 - F.exp(-F.col("key"))) * BINS), F.lit(BINS - 1))
    keys = keys.withColumn("part", part)
    parts = keys.groupBy("source", "part").agg(F.sum("size").alias("size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), share, most, weights)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = checkpoint(targets.withColumn("passes", passes).withColumn(
        "rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size")), "targets")
    before = F.expr("sum(size) OVER (PARTITION BY source ORDER BY part) - size")
    rest = targets.select(F.col("source").alias("own_source"), "rest")
    same = F.col("source").eqNullSafe(F.col("own_source"))
    last_part = parts.withColumn("before", before).join(rest, same).where(
        "before < rest AND rest <= before + size").select("own_source", F.col("part").alias("last_part"), "before", "rest")
    # Single documents matter only in the part of each source where its budget ends.
    line = "OVER (PARTITION BY source ORDER BY key)"
    ends = keys.join(last_part, same & (F.col("part") == F.col("last_part"))).withColumn(
        "left", F.expr(f"rest - before - (sum(size) {line} - size)")).where("left > 0 AND left <= size").select(
        "own_source", F.col("key").alias("last_key"), F.floor(F.col("left") / F.col("copies")).alias("left"))
    cuts = checkpoint(targets.join(ends, same, "left").drop("own_source").withColumnRenamed("source", "own_source"), "cuts")
    extra = F.when(F.col("key") < F.col("last_key"), F.col("size")).when(
        F.col("key") == F.col("last_key"), F.col("left")).otherwise(0)
    return measured.join(cuts, same, "left").select(
        "document", "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.when(F.col("size") == 0, 0).otherwise(F.col("passes") * F.col("size") + extra).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, rounded to whole texts."""
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    repeated = mix_sources(docs).withColumn("times", times).where("times > 0")
    return repeated.withColumn("turn", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")

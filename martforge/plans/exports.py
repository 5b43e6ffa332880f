"""Analyses of the raw feed exports, before anything is loaded.

Each export is the source's cumulative file: it repeats lines that staging
already holds and may carry exact copies, reused line keys and rows
corrected after they were staged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.operators.keys import content_digest
from martforge.schemas import DISCOUNT_TYPE, FEED_COLUMNS, MONEY_TYPES, feed_columns


def with_feed_shape(df: DataFrame, feed: str, extra: list[str] | None = None) -> DataFrame:
    """feed + the 41 feed columns (NULL where the feed lacks one) + extras."""
    own = set(df.columns)
    cols = [F.col(c) if c in own else F.lit(None).cast("string").alias(c) for c in FEED_COLUMNS]
    return df.select(F.lit(feed).alias("feed"), *cols, *(extra or []))


def distinct_rows(export: DataFrame, feed: str, values: Callable[..., DataFrame] | None = None) -> DataFrame:
    """Distinct rows of one export with their number of copies.

    ``values`` computes what is returned of each row in place of its columns, and
    keeps the columns named to it.  Rows are then told apart by a digest, so that
    only this and the values are shuffled.
    """
    cols = feed_columns(feed)
    if values is not None:
        told = ["feed", "content"]
        rows = values(with_feed_shape(export, feed, [content_digest(cols).alias("content")]), *told)
        return rows.groupBy(*told).agg(*[F.first(c).alias(c) for c in rows.columns if c not in told],
                                       F.count(F.lit(1)).alias("copies")).drop("content")
    counted = export.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return with_feed_shape(counted, feed, ["copies"])


def duplicate_keys(export: DataFrame, feed: str) -> DataFrame:
    """row_id values that are NULL or shared, with rows and distinct contents.

    The rows are first reduced to distinct contents with their copies, so a
    key shared by many copies is combined before it is shuffled.
    """
    cols = feed_columns(feed)
    contents = export.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = contents.groupBy("row_id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("contents"))
    return (per_key.where(F.col("row_id").isNull() | (F.col("rows") > 1))
            .select(F.lit(feed).alias("feed"), "row_id", F.col("rows").cast("bigint").alias("rows"),
                    F.col("contents").cast("bigint").alias("contents")))


def _invalid(column: str, value: F.Column) -> F.Column:
    if column in ("order_date", "ship_date"):
        return C.parse_date(value).isNull()
    if column in MONEY_TYPES:
        return C.parse_money(value, MONEY_TYPES[column])[1]
    if column == "discount":
        return C.parse_discount(value, DISCOUNT_TYPE)[0].isNull()
    if column == "quantity":
        return C.parse_quantity(value)[0].isNull()
    return F.lit(False)


def profile(export: DataFrame, feed: str) -> DataFrame:
    """Rows, NULLs, empties, unreadable and distinct values per column.

    Values are first counted per (column, value), so each distinct value is
    parsed once and heavy values are combined map-side.
    """
    cols = feed_columns(feed)
    melted = export.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("m"))
    per_value = melted.groupBy("m.column_name", "m.value").agg(F.count(F.lit(1)).alias("n"))
    invalid = None
    for c in cols:
        rule = _invalid(c, F.col("value"))
        if c in ("order_date", "ship_date", "sales", "profit", "shipping_cost", "discount", "quantity"):
            term = F.when(F.col("column_name") == c, rule)
            invalid = term if invalid is None else F.coalesce(invalid, term)
    flagged = per_value.withColumn("bad", F.col("value").isNotNull() & F.coalesce(invalid, F.lit(False)))
    stats = flagged.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empties"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("invalid"),
        F.count("value").alias("distinct_values"))
    grid = export.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = grid.join(stats, "column_name", "left").fillna(0, subset=["rows", "nulls", "empties", "invalid",
                                                                     "distinct_values"])
    return out.select(F.lit(feed).alias("feed"), "column_name",
                      *[F.col(c).cast("bigint").alias(c) for c in ["rows", "nulls", "empties", "invalid",
                                                                   "distinct_values"]])


def new_rows(export: DataFrame, staged: DataFrame, distinct: bool = False) -> DataFrame:
    """Export rows whose row_id is not staged yet; NULL row_ids always pass.

    Rows without a row_id never match, so they bypass the join instead of
    all hashing to one task.  With ``distinct`` copies are removed; rows that
    the join has shuffled by row_id aren't shuffled again for it.
    """
    staged_ids = staged.where(F.col("row_id").isNotNull()).select("row_id").distinct()
    keyed = export.where(F.col("row_id").isNotNull()).join(staged_ids, "row_id", "left_anti")
    parts = export.where(F.col("row_id").isNull()), keyed.select(*export.columns)
    unkeyed, keyed = (part.distinct() for part in parts) if distinct else parts
    return unkeyed.unionByName(keyed)


def changed_rows(export: DataFrame, staged: DataFrame, feed: str) -> DataFrame:
    """Export rows corrected after staging, with the columns that changed.

    The baseline version of a row_id is its first staged row in source
    order: earliest load, then the feed columns in order.
    """
    cols = feed_columns(feed)
    order_cols = [c for c in FEED_COLUMNS if c in cols and c != "row_id"]
    exported = export.select(*cols, F.lit(True).alias("_exported"), F.lit(None).cast("timestamp_ntz").alias("ta_insert_dt"))
    loaded = staged.select(*cols, F.lit(False).alias("_exported"), "ta_insert_dt")
    # Whole rows are shuffled once, by row_id; the steps after it keep to that partitioning.
    rows = exported.unionByName(loaded).where(F.col("row_id").isNotNull()).repartition("row_id")
    versions = rows.groupBy(*cols).agg(
        F.max("_exported").alias("_exported"),
        F.min(F.when(~F.col("_exported"), F.struct("ta_insert_dt"))).alias("_staged"))
    baseline = F.when(F.col("_staged").isNotNull(), F.struct(F.col("_staged.ta_insert_dt").alias("ta_insert_dt"), *order_cols))
    joined = versions.withColumn("ref", F.min(baseline).over(Window.partitionBy("row_id"))).where(
        "_exported AND _staged IS NULL AND ref IS NOT NULL")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"ref.{c}")), F.lit(c)) for c in cols if c != "row_id"]))
    return joined.select(F.lit(feed).alias("feed"), "row_id", F.col("ref.ta_insert_dt").alias("staged_at"),
                         changed.alias("changed_columns"))

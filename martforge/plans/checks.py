"""Integrity checks that the warehouse runs before it publishes.

Parquet tables accept NOT NULL without enforcing it and refuse key
constraints, so every rule becomes a job that returns the rows breaking it.
An empty result means the rule holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.plans.prepare import text_checks
from martforge.schemas import FEED_NAMES, MONEY_TYPES, PARTITION_HI, PARTITION_LO

REQUIRED_COLUMNS = ["order_id", "order_date", "customer_id", "product_id", "quantity", "sales", "channel"]


def _pairs_frame(spark: SparkSession, left_name: str, left: Sequence[str], right_name: str,
                 right: Sequence[str]) -> DataFrame:
    rows = [(a, b) for a in left for b in right]
    return spark.createDataFrame(rows, f"{left_name} string, {right_name} string")


def check_not_null(conformed: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows per feed lacking each required value, in one pass over the rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in columns]
    per_feed = conformed.groupBy("feed").agg(*aggs)
    melted = per_feed.select(
        "feed", "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_rows"))
                            for c in columns])).alias("m"))
    melted = melted.select("feed", "m.column_name", "m.null_rows", "rows")
    grid = _pairs_frame(conformed.sparkSession, "feed", FEED_NAMES, "column_name", columns)
    return (grid.join(melted, ["feed", "column_name"], "left")
            .select("feed", "column_name", F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def quantity_overflow(text: str) -> F.Column:
    t = F.col(text)
    number = F.coalesce(C.is_number(t), F.lit(False))
    exact = t.try_cast("decimal(38,18)")
    whole = exact.isNull() | (exact == F.floor(exact))
    outside = exact.isNull() | (exact < F.lit(-(2 ** 31))) | (exact > F.lit(2 ** 31 - 1))
    return number & whole & outside


def check_storage_types(cleansed: DataFrame) -> DataFrame:
    """One row per (row, column) whose staged value does not fit its column."""
    problems = [F.when(test, F.struct(F.lit(name).alias("column_name"), F.lit("too_long").alias("problem")))
                for name, test in text_checks().items()]
    for name, dtype in MONEY_TYPES.items():
        problems.append(F.when(C.money_overflow(name, dtype),
                               F.struct(F.lit(name).alias("column_name"), F.lit("overflow").alias("problem"))))
    problems.append(F.when(F.col("discount_overflow"),
                           F.struct(F.lit("discount").alias("column_name"), F.lit("overflow").alias("problem"))))
    problems.append(F.when(quantity_overflow("quantity"),
                           F.struct(F.lit("quantity").alias("column_name"), F.lit("overflow").alias("problem"))))
    found = cleansed.select("src_no", F.explode(F.array_compact(F.array(*problems))).alias("p"))
    return found.select("src_no", "p.column_name", "p.problem")


def check_partition_range(cleansed: DataFrame, lo: int = PARTITION_LO, hi: int = PARTITION_HI) -> DataFrame:
    """Rows with no other reject reason whose order date lies outside [lo, hi)."""
    other = F.col("reject_reason").isNotNull() & (F.col("reject_reason") != "date_out_of_range")
    key = C.date_key("v_order_date")
    return (cleansed.where(~other & F.col("v_order_date").isNotNull() & ((key < lo) | (key >= hi)))
            .select("src_no", "feed", "row_id", key.alias("date_id")))


def drop_unresolved(cleansed: DataFrame) -> DataFrame:
    """Valid rows that cannot become facts: their order date is missing or bad."""
    return (cleansed.where(F.col("reject_reason").isNull() & F.col("v_order_date").isNull())
            .select("src_no", "feed", "row_id", F.col("order_date").alias("order_date_text")))


def check_primary_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row."""
    cond = None
    for k in keys:
        term = F.col(k).isNull()
        cond = term if cond is None else cond | term
    counted = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(cond | (F.col("rows") > 1))


def check_foreign_key(fact: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact key values with no parent row; a NULL reference passes.

    ``references`` holds (fact column, parent table, parent key).  The fact
    is first reduced to its distinct values per column, so the anti joins
    see one row per value.
    """
    out = None
    for column, parent, parent_key in references:
        values = (fact.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("rows")))
        keys = parent.select(F.col(parent_key).alias("_v")).distinct()
        orphans = values.join(keys, "_v", "left_anti").select(
            F.lit(column).alias("column_name"), F.col("_v").cast("string").alias("key_value"), "rows")
        out = orphans if out is None else out.unionByName(orphans)
    return out


def reconcile_counts(cleansed: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows per feed against facts, dropped rows and rejects."""
    staged = cleansed.groupBy("feed").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("reject_reason").isNull() & F.col("v_order_date").isNull()).alias("dropped_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"))
    facts = fact.groupBy(F.lower("channel").alias("feed")).agg(F.count(F.lit(1)).alias("fact_rows"))
    grid = cleansed.sparkSession.createDataFrame([(f,) for f in FEED_NAMES], "feed string")
    out = grid.join(staged, "feed", "left").join(facts, "feed", "left").fillna(
        0, subset=["staged_rows", "dropped_rows", "rejected_rows", "fact_rows"])
    return out.select(
        "feed", F.col("staged_rows").cast("bigint").alias("staged_rows"),
        F.col("fact_rows").cast("bigint").alias("fact_rows"),
        F.col("dropped_rows").cast("bigint").alias("dropped_rows"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        (F.col("staged_rows") == F.col("fact_rows") + F.col("dropped_rows") + F.col("rejected_rows")).alias("balanced"))


def key_violations(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Keys that are NULL or repeated, for many tables in one aggregation.

    ``tables`` maps a table name to (table, key columns).  Returns
    table_name, key (as JSON text) and rows.
    """
    parts = []
    for name, (df, keys) in tables.items():
        has_null = None
        for k in keys:
            term = F.col(k).isNull()
            has_null = term if has_null is None else has_null | term
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.to_json(F.struct(*[F.col(k) for k in keys])).alias("key"),
                               has_null.alias("has_null")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counted = union.groupBy("table_name", "key").agg(F.count(F.lit(1)).alias("rows"),
                                                      F.max("has_null").alias("has_null"))
    return counted.where(F.col("has_null") | (F.col("rows") > 1)).select("table_name", "key", "rows")


def orphan_references(references: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Non-NULL references without a parent, for many references in one join.

    ``references`` holds (label, child table, column, parent table, key).
    Returns label, key_value and rows.
    """
    children, parents = [], []
    for label, child, column, parent, key in references:
        children.append(child.where(F.col(column).isNotNull()).select(
            F.lit(label).alias("label"), F.col(column).cast("string").alias("key_value")))
        parents.append(parent.select(F.lit(label).alias("label"), F.col(key).cast("string").alias("key_value")))
    child_union, parent_union = children[0], parents[0]
    for c, p in zip(children[1:], parents[1:]):
        child_union = child_union.unionByName(c)
        parent_union = parent_union.unionByName(p)
    values = child_union.groupBy("label", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    return values.join(parent_union.distinct(), ["label", "key_value"], "left_anti")


def reject_summary(cleansed: DataFrame) -> DataFrame:
    """Rows set aside per feed and reason, and their share of the feed's staged rows.

    A daily look at this table shows which source breaks which rule, and
    whether a change at a source raised a reason's share.
    """
    per_feed = cleansed.groupBy("feed").agg(F.count(F.lit(1)).alias("_staged"))
    per_reason = (cleansed.where(F.col("reject_reason").isNotNull())
                  .groupBy("feed", F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("rows")))
    return (per_reason.join(per_feed, "feed")
            .select("feed", "reason", "rows", (F.col("rows") / F.col("_staged")).alias("share")))


def reject_trend(cleansed: DataFrame) -> DataFrame:
    """Rejected rows per feed, load and reason, with 0 where a known reason doesn't occur.

    The first load in which a reason's share rises is when the source started
    to break that rule.
    """
    counted = cleansed.groupBy("feed", "ta_insert_dt", F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"))
    loads = counted.groupBy("feed", "ta_insert_dt").agg(F.sum("rows").alias("load_rows"))
    found = counted.where(F.col("reason").isNotNull())
    grid = loads.join(found.select("feed", "reason").distinct(), "feed")
    return grid.join(found, ["feed", "ta_insert_dt", "reason"], "left").select(
        "feed", "ta_insert_dt", "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rejects"), "load_rows",
        (F.coalesce("rows", F.lit(0)) / F.col("load_rows")).alias("rejected_share"))

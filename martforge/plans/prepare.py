"""From staging to the rows every builder reads.

The staged rows of both feeds are stacked and numbered once in a fixed
source order (``src_no``); that number is what "first" means everywhere
after.  Cleansing is a projection on top: typed values, flags that tell a
missing value from a bad one, and at most one reject reason per row.  Valid
rows are those without a reason; the check is row-local, so no join is
needed to separate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.operators.keys import assign_dense_keys, packed_texts, tasks_for, unpacked_texts
from martforge.schemas import (DISCOUNT_TYPE, FEED_CHANNEL, FEED_COLUMNS, MONEY_TYPES, PARTITION_HI,
                               PARTITION_LO, TEXT_LIMITS)
from martforge.sources.tables import scan_staging

ROW_ID_WIDTH = 20
POSITION = "src_pos"  # stored position of a numbered row, for numbering subsets in order

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["missing_key", "bad_money", "missing_sales", "bad_quantity", "bad_discount",
                  "too_long", "date_out_of_range"]


def padded_row_id(row_id: Column) -> Column:
    """row_id left-padded with '0' to 20 characters (longer ids unchanged)."""
    return F.when(F.length(row_id) >= ROW_ID_WIDTH, row_id).otherwise(F.lpad(row_id, ROW_ID_WIDTH, "0"))


def source_order(with_feed: bool = True) -> list[Column]:
    """Online before offline, then load time, padded row_id, other columns.

    Ascending with NULLs first; strings compare by code point.
    """
    order = []
    if with_feed:
        order.append(F.when(F.col("feed") == "online", 0).otherwise(1))
    order += [F.col("ta_insert_dt"), padded_row_id(F.col("row_id"))]
    order += [F.col(c) for c in FEED_COLUMNS if c != "row_id"]
    return order


def number_rows(stacked: DataFrame, cleansed: bool = False, start: int = 1) -> DataFrame:
    """Add ``src_no``, from ``start`` without gaps, in source order (checkpointed).

    With ``cleansed`` the typed values, flags and reject reason are computed
    once, after the sort, and stored in the same checkpoint.
    """
    # The parts of the order are computed before the sort, which then compares
    # stored values.  All texts travel as one, since this moves whole rows.
    texts = [c for c in FEED_COLUMNS if c != "row_id"] + ["row_id"]
    order = ["_feed_ord", "ta_insert_dt", "_row_key", "_texts"]
    base = stacked.select("feed", F.when(F.col("feed") == "online", 0).otherwise(1).alias("_feed_ord"), "ta_insert_dt",
                          padded_row_id(F.col("row_id")).alias("_row_key"), packed_texts(texts).alias("_texts"))

    def finish(sorted_rows: DataFrame) -> DataFrame:
        rows = sorted_rows.select("feed", *unpacked_texts("_texts", texts), "ta_insert_dt").select(
            "feed", *FEED_COLUMNS, "ta_insert_dt")
        return cleanse(rows) if cleansed else rows

    numbered = assign_dense_keys(base, order, "src_no", start, tasks_for(stacked), then=finish, keep_position=POSITION)
    return numbered.select("src_no", *[c for c in numbered.columns if c != "src_no"])


def text_checks() -> dict[str, Column]:
    """Column name -> 'too long' test, for every column with a text limit."""
    checks = {}
    for name, limit in TEXT_LIMITS.items():
        value = (C.display_name("customer_first_name", "customer_last_name")
                 if name == "customer_name" else F.col(name))
        checks[name] = C.text_too_long(value, limit)
    return checks


def cleanse(rows: DataFrame) -> DataFrame:
    """Numbered raw rows plus typed values (``v_*``), flags and reason."""
    sales, sales_bad = C.parse_money("sales", MONEY_TYPES["sales"])
    profit, profit_bad = C.parse_money("profit", MONEY_TYPES["profit"])
    ship, ship_bad = C.parse_money("shipping_cost", MONEY_TYPES["shipping_cost"])
    discount, discount_overflow = C.parse_discount("discount", DISCOUNT_TYPE)
    quantity, quantity_bad = C.parse_quantity("quantity")
    channel = F.when(F.col("feed") == "online", F.lit(FEED_CHANNEL["online"])).otherwise(
        F.lit(FEED_CHANNEL["offline"]))
    too_long = None
    for test in text_checks().values():
        too_long = test if too_long is None else (too_long | test)
    # With a higher-order function among its columns, Spark generates this wide projection
    # in parts.  As a single method it would be too long for the JVM to compile.
    dates = F.transform(F.array("order_date", "ship_date"), C.parse_date)
    typed = rows.select(
        "*",
        dates[0].alias("v_order_date"),
        dates[1].alias("v_ship_date"),
        sales.alias("v_sales"), sales_bad.alias("sales_bad"),
        profit.alias("v_profit"), profit_bad.alias("profit_bad"),
        ship.alias("v_shipping_cost"), ship_bad.alias("shipping_cost_bad"),
        discount.alias("v_discount"), discount_overflow.alias("discount_overflow"),
        quantity.alias("v_quantity"), quantity_bad.alias("quantity_bad"),
        channel.alias("v_channel"),
        too_long.alias("too_long"),
    )
    d = F.col("v_order_date")
    reason = (
        F.when(F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull(),
               F.lit("missing_key"))
        .when(F.col("sales_bad") | F.col("profit_bad") | F.col("shipping_cost_bad"), F.lit("bad_money"))
        .when(F.col("v_sales").isNull(), F.lit("missing_sales"))
        .when(F.col("v_quantity").isNull(), F.lit("bad_quantity"))
        .when(F.col("discount_overflow"), F.lit("bad_discount"))
        .when(F.col("too_long"), F.lit("too_long"))
        .when(d.isNotNull() & ((C.date_key(d) < PARTITION_LO) | (C.date_key(d) >= PARTITION_HI)),
              F.lit("date_out_of_range"))
    )
    return typed.withColumn("reject_reason", reason)


def sale_values(rows: DataFrame, *kept: str) -> DataFrame:
    """What sums of valid sales need of raw rows: order date and amounts, besides the columns ``kept``.

    ``sold_on`` is NULL for rows that are rejected or have no order date.
    """
    typed = cleanse(rows.withColumn("ta_insert_dt", F.lit(None).cast("timestamp_ntz")))
    return typed.select(*kept, F.when(F.col("reject_reason").isNull(), F.col("v_order_date")).alias("sold_on"),
                        "v_sales", "v_profit", "v_shipping_cost")


TYPED = {"order_date": "v_order_date", "ship_date": "v_ship_date", "sales": "v_sales",
         "quantity": "v_quantity", "discount": "v_discount", "profit": "v_profit",
         "shipping_cost": "v_shipping_cost", "channel": "v_channel"}


def conformed_columns() -> list[Column]:
    """The 41 feed columns with cleansed values under their own names."""
    return [F.col(TYPED[c]).alias(c) if c in TYPED else F.col(c) for c in FEED_COLUMNS]


class StagedRows:
    """The numbered rows of both staging tables and their cleansed views."""

    def __init__(self, cleansed_rows: DataFrame):
        self._cleansed = cleansed_rows
        self.rows = cleansed_rows.select("src_no", "feed", *FEED_COLUMNS, "ta_insert_dt")
        self._total: int | None = None

    @property
    def total_rows(self) -> int:
        """Number of staged rows (counted once)."""
        if self._total is None:
            self._total = self.rows.count()
        return self._total

    @classmethod
    def from_staging(cls, spark: SparkSession, online_path, offline_path) -> "StagedRows":
        return cls(number_rows(scan_staging(spark, online_path, offline_path), cleansed=True))

    @classmethod
    def from_frames(cls, online: DataFrame, offline: DataFrame) -> "StagedRows":
        from martforge.sources.tables import stack_feeds
        return cls(number_rows(stack_feeds(online, offline), cleansed=True))

    def cleansed(self) -> DataFrame:
        """Numbered rows with typed values (``v_*``), flags and reject_reason."""
        return self._cleansed

    def conformed(self) -> DataFrame:
        """src_no, feed, 41 typed feed columns, ta_insert_dt."""
        return self.cleansed().select("src_no", "feed", *conformed_columns(), "ta_insert_dt")

    def rejects(self) -> DataFrame:
        """Rows the warehouse cannot store, with one reason each."""
        return (self.cleansed().where(F.col("reject_reason").isNotNull())
                .select("src_no", "feed", "row_id", "ta_insert_dt", F.col("reject_reason").alias("reason")))

    def valid(self) -> DataFrame:
        """Conformed rows without a reject reason (with their stored position)."""
        return (self.cleansed().where(F.col("reject_reason").isNull())
                .select("src_no", "feed", *conformed_columns(), "ta_insert_dt", POSITION))

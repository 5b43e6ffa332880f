"""Reads the star schema is built for.

Facts are aggregated on their own keys before they meet a dimension, so
the joins see one row per (key, group) instead of one per sale, and hot
keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.operators.lookups import lookup_key
from martforge.session import checkpoint


def star_summary(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales, profit and total cost by year, channel and product category."""
    partial = fact.groupBy("date_id", "channel", "product_surr_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sales_amount").alias("sales_amount"),
        F.sum("profit").alias("profit"), F.sum("total_cost").alias("total_cost"))
    joined = (partial.join(dim_date.select("date_id", "year"), "date_id")
              .join(dim_product.select("product_surr_id", "category_name"), "product_surr_id"))
    return joined.groupBy("year", "channel", "category_name").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("sales_amount").cast("decimal(22,2)").alias("sales_amount"),
        F.sum("profit").cast("decimal(22,2)").alias("profit"),
        F.sum("total_cost").cast("decimal(22,2)").alias("total_cost"))


def customer_totals(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lifetime orders, lines, sales, profit and first/last order per customer."""
    per = fact.groupBy("customer_surr_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("sales_amount"), F.sum("profit").alias("profit"),
        F.min("date_id").alias("first_id"), F.max("date_id").alias("last_id"))
    dates = dim_date.select("date_id", "full_date")
    out = (per.join(dim_customer.select("customer_surr_id", "customer_id"), "customer_surr_id")
           .join(dates.withColumnRenamed("date_id", "first_id").withColumnRenamed("full_date", "first_order"),
                 "first_id")
           .join(dates.withColumnRenamed("date_id", "last_id").withColumnRenamed("full_date", "last_order"),
                 "last_id"))
    return out.select("customer_surr_id", "customer_id", "orders", "lines",
                      F.col("sales_amount").cast("decimal(22,2)").alias("sales_amount"),
                      F.col("profit").cast("decimal(22,2)").alias("profit"), "first_order", "last_order")


def top_products_by_category(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products of each (year, category) by sales amount."""
    per_day = fact.groupBy("date_id", "product_surr_id").agg(F.sum("sales_amount").alias("s"))
    per_year = (per_day.join(dim_date.select("date_id", "year"), "date_id")
                .groupBy("year", "product_surr_id").agg(F.sum("s").alias("sales_amount")))
    ranked_in = (per_year.join(dim_product.select("product_surr_id", "product_id", "category_name"),
                               "product_surr_id")
                 .groupBy("year", "category_name", "product_id").agg(F.sum("sales_amount").alias("sales_amount"))
                 .where(F.col("sales_amount").isNotNull()))
    w = Window.partitionBy("year", "category_name").orderBy(F.col("sales_amount").desc(), F.col("product_id").asc())
    ranked = ranked_in.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "category_name", F.col("rank").cast("int").alias("rank"), "product_id",
                         F.col("sales_amount").cast("decimal(22,2)").alias("sales_amount"))


def monthly_channel_trend(fact: DataFrame) -> DataFrame:
    """Monthly sales per channel against the previous calendar month."""
    monthly = fact.groupBy("channel", C.month_start("date_id").alias("month")).agg(
        F.sum("sales_amount").cast("decimal(22,2)").alias("sales_amount"))
    prev = monthly.select("channel", F.add_months("month", 1).alias("month"),
                          F.col("sales_amount").alias("prev_sales_amount"))
    out = monthly.join(prev, ["channel", "month"], "left")
    change = F.when(F.col("prev_sales_amount").isNotNull() & (F.col("prev_sales_amount") != 0)
                    & F.col("sales_amount").isNotNull(),
                    (F.col("sales_amount") - F.col("prev_sales_amount")).cast("double")
                    / F.col("prev_sales_amount").cast("double"))
    return out.select("channel", "month", "sales_amount", "prev_sales_amount", change.alias("change"))


def order_totals(fact: DataFrame) -> DataFrame:
    """Lines, quantity, sales, total cost, channels and date spread per order."""
    return fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_amount").cast("decimal(22,2)").alias("sales_amount"),
        F.sum("total_cost").cast("decimal(22,2)").alias("total_cost"),
        F.count_distinct("channel").alias("channels"),
        F.min("date_id").alias("first_date_id"), F.max("date_id").alias("last_date_id"))


def sales_by_store_month(fact: DataFrame) -> DataFrame:
    """Monthly in-store lines, quantity, sales and profit per store."""
    return (fact.where(F.col("channel") == "Offline")
            .groupBy("store_id", C.month_start("date_id").alias("month")).agg(
                F.count(F.lit(1)).alias("fact_rows"), F.sum("quantity").cast("bigint").alias("quantity"),
                F.sum("sales_amount").cast("decimal(22,2)").alias("sales_amount"),
                F.sum("profit").cast("decimal(22,2)").alias("profit")))


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per channel and month (HyperLogLog++)."""
    return fact.groupBy("channel", C.month_start("date_id").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.approx_count_distinct("customer_surr_id", rsd).cast("double").alias("customers_est"))


def approx_sales_quantiles_by_category(fact: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of line sales per category.

    ``products`` carries a row count per member so that the lookup splits
    hot products from the rest.
    """
    with_cat = lookup_key(fact.select("product_surr_id", "sales_amount"), products,
                          ["product_surr_id"], "category_name",
                          count_col="rows" if "rows" in products.columns else None)
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    return with_cat.groupBy("category_name").agg(F.count("sales_amount").alias("facts"), q.alias("q")).select(
        "category_name", "facts", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def sales_by_geography_levels(fact: DataFrame, dim_geography: DataFrame, levels: list[str]) -> DataFrame:
    """Sales at every level of the geography, from the first of ``levels`` down.

    A level's row has NULL for the names below it; ``level`` tells that from a
    name that is missing.  Facts are reduced to one row per order and place
    before they are copied to the levels.
    """
    per_order = fact.groupBy("geography_id", "order_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sales_amount").alias("sales_amount"), F.sum("profit").alias("profit"))
    placed = per_order.join(dim_geography, "geography_id")
    depth = F.explode(F.sequence(F.lit(1), F.lit(len(levels)))).alias("depth")
    rows = placed.select("*", depth).select(
        F.element_at(F.array(*map(F.lit, levels)), F.col("depth")).alias("level"),
        *[F.when(F.col("depth") > k, F.col(name)).alias(name) for k, name in enumerate(levels)],
        "order_id", "fact_rows", "sales_amount", "profit")
    orders = rows.groupBy("level", *levels, "order_id").agg(
        *[F.sum(c).alias(c) for c in ("fact_rows", "sales_amount", "profit")])
    return orders.groupBy("level", *levels).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("fact_rows").alias("fact_rows"),
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("sales_amount", "profit")])


def products_bought_together(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    ``products`` carries a row count per member, for the lookup of best sellers.
    """
    lines = fact.select("order_id", "product_surr_id").distinct()
    named = lookup_key(lines, products, ["product_surr_id"], "product_id", count_col="rows")
    baskets = checkpoint(named.select("order_id", "product_id"), "baskets")
    total = baskets.select("order_id").distinct().count()
    side = lambda name: baskets.select("order_id", F.col("product_id").alias(name))
    pairs = side("product_a").join(side("product_b"), "order_id").where("product_a < product_b")
    pairs = checkpoint(pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both")), "pairs")
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    found, rows = pairs, pairs.count()
    for end in "ab":
        name = f"product_{end}"
        members = pairs.groupBy(name).agg(F.count(F.lit(1)).alias("partners")).join(
            sizes.select(F.col("product_id").alias(name), F.col("baskets").alias(f"baskets_{end}")), name)
        found = lookup_key(found, members, [name], f"baskets_{end}", "partners", total_rows=rows)
    lift = F.col("baskets_both") * F.lit(total).cast("double") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return found.select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def reconcile_export_to_mart(exported: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines, sales and cost per feed and month: what the exports say against what the mart holds.

    ``exported`` holds the sale values of the exports' distinct rows.  A difference shows
    corrections that were missed, lines removed at the source or rows not loaded.
    """
    def monthly(rows: DataFrame, month, lines: str, prefix: str, sales: str, cost) -> DataFrame:
        return rows.groupBy("feed", month.alias("month")).agg(
            F.count(F.lit(1)).alias(lines), F.sum(sales).cast("decimal(22,2)").alias(f"{prefix}_sales"),
            F.sum(cost).cast("decimal(22,2)").alias(f"{prefix}_cost"))

    ours = monthly(exported.where("sold_on IS NOT NULL"), F.trunc("sold_on", "month"), "export_lines", "export", "v_sales",
                   C.total_cost("v_sales", "v_profit", "v_shipping_cost"))
    held = monthly(fact.withColumn("feed", F.lower("channel")), C.month_start("date_id"), "fact_rows", "fact",
                   "sales_amount", F.col("total_cost"))
    return ours.join(held, ["feed", "month"], "full").fillna(0, ["export_lines", "fact_rows"]).select(
        "feed", "month", "export_lines", "fact_rows", "export_sales", "fact_sales", "export_cost", "fact_cost")


def customer_retention_by_cohort(fact: DataFrame) -> DataFrame:
    """Activity and sales by the month of a customer's first purchase and the months since."""
    month = F.trunc(F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"), "month")
    active = fact.groupBy("customer_surr_id", month.alias("month")).agg(F.sum("sales_amount").alias("sales_amount"))
    first = Window.partitionBy("customer_surr_id")
    # A customer has at most one row a month here, so the window stays small.
    cohorts = active.withColumn("cohort", F.min("month").over(first)).groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales_amount").cast("decimal(22,2)").alias("sales_amount"))
    sizes = cohorts.where("months_since = 0").select("cohort", F.col("active_customers").alias("cohort_customers"))
    return cohorts.join(sizes, "cohort").select(
        "cohort", "months_since", "active_customers", "cohort_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "sales_amount")

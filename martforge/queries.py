"""Jobs runnable over a data folder holding the warehouse's input tables.

Each function takes a session and the folder that holds ``online_feed``,
``offline_feed``, ``online_staged``, ``offline_staged`` and ``feed_lines``
as Parquet, and returns the job's result as a DataFrame.  Jobs that write
tables write them under the session's shared folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.plans import checks, exports, reports
from martforge.plans.mart import GEO_DIM, GEO_SOURCE, Mart
from martforge.plans.prepare import StagedRows, padded_row_id, source_order
from martforge.operators.keys import distinct_members as number_members, first_per_key
from martforge.schemas import FEED_COLUMNS, FEED_NAMES, ONLINE_COLUMNS
from martforge.sources.tables import read_feed, read_staged, scan_staging, table_path


# -- shared inputs -----------------------------------------------------------

def _staging_paths(folder: str) -> list[str]:
    return [table_path(folder, "online_staged"), table_path(folder, "offline_staged")]


def staged_rows(spark: SparkSession, folder: str) -> StagedRows:
    """The numbered, cleansed staging snapshot, shared by jobs of the session."""
    from martforge.snapshots import shared
    paths = _staging_paths(folder)
    return shared(spark, "staged_rows", paths, lambda: StagedRows.from_staging(spark, *paths))


def mart(spark: SparkSession, folder: str) -> Mart:
    """The star schema of the staging snapshot, shared by jobs of the session."""
    from martforge.snapshots import shared
    return shared(spark, "mart", _staging_paths(folder), lambda: Mart(staged_rows(spark, folder)))


def _export(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return read_feed(spark, table_path(folder, f"{feed}_feed"), feed)


def _staged(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return read_staged(spark, table_path(folder, f"{feed}_staged"), feed)


# -- staging reads and the numbered union -----------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both staging tables whole, as the mart job's extract."""
    return scan_staging(spark, table_path(folder, "online_staged"), table_path(folder, "offline_staged"))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows read per feed and combined."""
    per = scan_table(spark, folder).groupBy("feed").agg(F.count(F.lit(1)).alias("row_count"))
    grid = spark.createDataFrame([("online",), ("offline",)], "feed string")
    per = grid.join(per, "feed", "left").fillna(0, subset=["row_count"])
    combined = per.agg(F.sum("row_count").alias("row_count")).select(F.lit("combined").alias("feed"), "row_count")
    return per.unionByName(combined).select(F.col("feed").alias("table_name"),
                                           F.col("row_count").cast("bigint").alias("row_count"))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both staging tables stacked by name and numbered in source order."""
    return staged_rows(spark, folder).rows


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free positions 1..N of all staged rows in source order."""
    return staged_rows(spark, folder).rows.select("src_no", "feed", "row_id", "ta_insert_dt")


def preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first n staged online rows in source order."""
    staged = _staged(spark, folder, "online")
    for c in FEED_COLUMNS:
        if c not in staged.columns:
            staged = staged.withColumn(c, F.lit(None).cast("string"))
    top = staged.orderBy(*source_order(with_feed=False)).limit(n)
    w = Window.orderBy(*source_order(with_feed=False))
    return top.select(F.row_number().over(w).cast("bigint").alias("row_pos"), *ONLINE_COLUMNS, "ta_insert_dt")


# -- cleansing views --------------------------------------------------------

def tag_channel(spark: SparkSession, folder: str) -> DataFrame:
    c = staged_rows(spark, folder).cleansed()
    return c.select("src_no", "feed", F.col("channel").alias("channel_text"), F.col("v_channel").alias("channel"))


def cleanse_dates(spark: SparkSession, folder: str) -> DataFrame:
    c = staged_rows(spark, folder).cleansed()
    return c.select("src_no", F.col("order_date").alias("order_date_text"), F.col("v_order_date").alias("order_date"),
                    F.col("ship_date").alias("ship_date_text"), F.col("v_ship_date").alias("ship_date"))


def cleanse_money(spark: SparkSession, folder: str) -> DataFrame:
    c = staged_rows(spark, folder).cleansed()
    cols = ["src_no"]
    for m in ("sales", "profit", "shipping_cost"):
        cols += [F.col(m).alias(f"{m}_text"), F.col(f"v_{m}").alias(m), F.col(f"{m}_bad")]
    return c.select(*cols)


def cleanse_discount(spark: SparkSession, folder: str) -> DataFrame:
    c = staged_rows(spark, folder).cleansed()
    return c.select("src_no", F.col("discount").alias("discount_text"), F.col("v_discount").alias("discount"),
                    "discount_overflow")


def cleanse_quantity(spark: SparkSession, folder: str) -> DataFrame:
    c = staged_rows(spark, folder).cleansed()
    return c.select("src_no", F.col("quantity").alias("quantity_text"), F.col("v_quantity").alias("quantity"),
                    "quantity_bad")


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    return staged_rows(spark, folder).conformed()


def derive_total_cost(spark: SparkSession, folder: str) -> DataFrame:
    c = staged_rows(spark, folder).conformed()
    return c.select("src_no", "sales", "profit", "shipping_cost",
                    C.total_cost("sales", "profit", "shipping_cost").alias("total_cost"))


def apply_defaults(spark: SparkSession, folder: str, load_ts: str = "2026-11-09 02:15:00",
                   omit: frozenset[str] = frozenset({"discount", "ta_insert_dt"})) -> DataFrame:
    """Order-item writes where omitted columns take their declared defaults."""
    from martforge.plans.storage import fill_defaults
    valid = staged_rows(spark, folder).valid()
    written = valid.select("src_no", *[c for c in ("discount", "ta_insert_dt") if c not in omit])
    return fill_defaults(written, {"discount": F.lit(0).cast("decimal(5,2)"),
                                   "ta_insert_dt": F.lit(load_ts).cast("timestamp_ntz")}
                         ).select("src_no", "discount", "ta_insert_dt")


# -- quality ----------------------------------------------------------------

def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the rows that the warehouse can't store, with their reason, to a table of rejects."""
    return checkpoint_frame(staged_rows(spark, folder).rejects(), "rejects")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(staged_rows(spark, folder).conformed())


def check_storage_types(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_storage_types(staged_rows(spark, folder).cleansed())


def check_partition_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_partition_range(staged_rows(spark, folder).cleansed())


def drop_unresolved(spark: SparkSession, folder: str) -> DataFrame:
    return checks.drop_unresolved(staged_rows(spark, folder).cleansed())


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    return checks.reconcile_counts(m.staged.cleansed(), m.fct_sales())


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    return checks.check_foreign_key(m.fct_sales(), fact_references(m))


def fact_references(m: Mart) -> list:
    return [("date_id", m.dim_date(), "date_id"),
            ("customer_surr_id", m.dim_customer(), "customer_surr_id"),
            ("product_surr_id", m.dim_product(), "product_surr_id"),
            ("geography_id", m.dim_geography(), "geography_id"),
            ("store_id", m.dim_store(), "store_id"),
            ("cashier_id", m.dim_cashier(), "cashier_id")]


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return exports.duplicate_keys(_export(spark, folder, "online"), "online").unionByName(
        exports.duplicate_keys(_export(spark, folder, "offline"), "offline"))


# -- exports ----------------------------------------------------------------

def distinct_rows(spark: SparkSession, folder: str, values=None) -> DataFrame:
    return exports.distinct_rows(_export(spark, folder, "online"), "online", values).unionByName(
        exports.distinct_rows(_export(spark, folder, "offline"), "offline", values))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return exports.profile(_export(spark, folder, "online"), "online").unionByName(
        exports.profile(_export(spark, folder, "offline"), "offline"))


def load_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    parts = [exports.with_feed_shape(exports.new_rows(_export(spark, folder, f), _staged(spark, folder, f)), f)
             for f in ("online", "offline")]
    return parts[0].unionByName(parts[1])


def detect_changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    parts = [exports.changed_rows(_export(spark, folder, f), _staged(spark, folder, f), f)
             for f in ("online", "offline")]
    return parts[0].unionByName(parts[1])


# -- keys, members and lookups ------------------------------------------------

def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    valid = staged_rows(spark, folder).valid()
    return number_members(valid, ["category", "sub_category"], "src_no", "member_no")


def keep_first(spark: SparkSession, folder: str) -> DataFrame:
    valid = staged_rows(spark, folder).valid()
    return first_per_key(valid, ["product_id"], "src_no",
                         ["feed", "product_name", "category", "sub_category", "product_supplier"])


def lookup_geography(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    from martforge.operators.lookups import lookup_key
    geo = m.geography.select(*[F.col(t).alias(s) for s, t in zip(GEO_SOURCE, GEO_DIM)], "geography_id", "rows")
    rows = m.valid.select("src_no", *GEO_SOURCE)
    return lookup_key(rows, geo, GEO_SOURCE, "geography_id", count_col="rows", null_safe=True).select(
        "src_no", "geography_id")


def lookup_product(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    from martforge.operators.lookups import lookup_key
    return lookup_key(m.valid.select("src_no", "product_id"), m.products, ["product_id"], "product_surr_id",
                      count_col="rows").select("src_no", "product_id", "product_surr_id")


def lookup_customer(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    from martforge.operators.lookups import lookup_key
    return lookup_key(m.valid.select("src_no", "customer_id"), m.customers, ["customer_id"], "customer_surr_id",
                      count_col="rows").select("src_no", "customer_id", "customer_surr_id")


# -- the star -----------------------------------------------------------------

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return mart(spark, folder).dim_date()


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return mart(spark, folder).dim_product()


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return mart(spark, folder).dim_customer()


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return mart(spark, folder).dim_geography()


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return mart(spark, folder).dim_store()


def dim_cashier(spark: SparkSession, folder: str) -> DataFrame:
    return mart(spark, folder).dim_cashier()


def fct_sales(spark: SparkSession, folder: str) -> DataFrame:
    return mart(spark, folder).fct_sales()


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension in ascending date_id order with its position.

    The dimension has one row per calendar day observed, so the ordered
    window below sees a table bounded by the calendar, not by the sales.
    """
    d = mart(spark, folder).dim_date()
    return d.select("*", F.row_number().over(Window.orderBy("date_id")).cast("bigint").alias("row_pos")
                    ).orderBy("date_id")


# -- reads of the star ----------------------------------------------------------

def star_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    return reports.star_summary(m.fct_sales(), m.dim_date(), m.dim_product())


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    return reports.customer_totals(m.fct_sales(), m.dim_customer(), m.dim_date())


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    return reports.top_products_by_category(m.fct_sales(), m.dim_date(), m.dim_product(), k=10)


def monthly_channel_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_channel_trend(mart(spark, folder).fct_sales())


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_totals(mart(spark, folder).fct_sales())


def sales_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_store_month(mart(spark, folder).fct_sales())


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(mart(spark, folder).fct_sales())


def approx_sales_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = mart(spark, folder)
    return reports.approx_sales_quantiles_by_category(m.fct_sales(), m.products)


# -- storage and publishing ---------------------------------------------------

def _fact_root(spark: SparkSession, purpose: str) -> str:
    from martforge.session import work_dir
    return work_dir(spark, purpose)


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact split by year and report rows per yearly partition."""
    from martforge.plans import storage
    path = _fact_root(spark, "fct_sales_by_year")
    storage.write_fact(mart(spark, folder).fct_sales(), path, clustered=False)
    return storage.partition_counts(spark, path).select(
        "sales_year", F.col("row_count").cast("bigint").alias("row_count"))


def write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact laid out for lookups and read it back whole."""
    from martforge.plans import storage
    path = _fact_root(spark, "fct_sales_clustered")
    storage.write_fact(mart(spark, folder).fct_sales(), path, clustered=True)
    return storage.read_fact(spark, path).select(*storage.FACT_COLUMNS)


def _laid_out_fact(spark: SparkSession, folder: str) -> list[str]:
    """Where the published fact lies, laid out for lookups; jobs of the session that read it share one."""
    from martforge.snapshots import shared

    def publish_once():
        from martforge.plans import publish
        catalog = _catalog(spark, "mart_reads")
        publish.build_mart(mart(spark, folder), catalog)
        return catalog.paths("fct_sales")
    return shared(spark, "laid_out_fact", _staging_paths(folder), publish_once)


def scan_date_range(spark: SparkSession, folder: str, lo: int = 20240101, hi: int = 20250701) -> DataFrame:
    """Facts of [lo, hi) read from the year-partitioned fact table."""
    from martforge.plans import storage
    return storage.scan_date_range(spark, _laid_out_fact(spark, folder), lo, hi)


def scan_by_key(spark: SparkSession, folder: str, column: str = "customer_surr_id", value=1) -> DataFrame:
    """Facts of one customer, product, geography or channel from the laid-out table."""
    from martforge.plans import storage
    return storage.scan_by_key(spark, _laid_out_fact(spark, folder), column, value)


def write_clustered_pruning(spark: SparkSession, folder: str, files_per_year: int = 112) -> DataFrame:
    """How many files of the laid-out fact a lookup reads, against how many hold what it looks for."""
    from martforge.plans import storage
    path = _fact_root(spark, "fct_sales_files")
    storage.write_fact(mart(spark, folder).fct_sales(), path, files_per_year=files_per_year)
    return storage.lookup_costs(spark, path)


def append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the fact by column name to a target whose columns are in another order."""
    from martforge.plans import storage
    fact = mart(spark, folder).fct_sales()
    target = _fact_root(spark, "append_target")
    fact.select(*reversed(fact.columns)).limit(0).write.mode("overwrite").parquet(target)
    storage.append_by_name(fact, target)
    return spark.read.parquet(target).select(*storage.FACT_COLUMNS)


# -- the normalized layer -------------------------------------------------------

DEFAULT_LOAD_TS = "2026-11-09 02:15:00"


def core_geo_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    from martforge.plans import core
    return core.hierarchy_output(core.geo_hierarchy(staged_rows(spark, folder).valid()))


def core_product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    from martforge.plans import core
    return core.hierarchy_output(core.product_hierarchy(staged_rows(spark, folder).valid()))


def core_stores(spark: SparkSession, folder: str) -> DataFrame:
    from martforge.plans import core
    valid = staged_rows(spark, folder).valid()
    stores, _ = core.core_stores(valid, core.geo_hierarchy(valid))
    return stores.drop(*core.STORE_PLACE)


def core_cashiers(spark: SparkSession, folder: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    from martforge.plans import core
    return core.core_cashiers(staged_rows(spark, folder).valid(), load_ts)


def core_products(spark: SparkSession, folder: str, ts1: str = "2025-01-01 00:00:00",
                  ts2: str = DEFAULT_LOAD_TS) -> DataFrame:
    """The products table, updated from two batches split at order date 2025-01-01."""
    from martforge.plans import core
    valid = staged_rows(spark, folder).valid()
    subs = core.subcategory_members(core.product_hierarchy(valid))
    dated = valid.where(F.col("order_date").isNotNull())
    first = core.merge_products(None, core.product_batch(dated.where(F.col("order_date") < core.BATCH_SPLIT), subs),
                                ts1)
    later = core.product_batch(dated.where(F.col("order_date") >= core.BATCH_SPLIT), subs)
    return checkpoint_frame(core.merge_products(checkpoint_frame(first, "products"), later, ts2), "products")


def core_customers_scd2(spark: SparkSession, folder: str) -> DataFrame:
    from martforge.plans import core
    history, _ = core.build_history(staged_rows(spark, folder).valid())
    return history.all()


def core_customers_scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """History of the sales before 2025, then the later sales applied to it."""
    from martforge.plans import core
    valid = staged_rows(spark, folder).valid()
    days = core.customer_days(valid)
    numbers = core.customer_numbers(days)
    first, _ = core.apply_days(core.empty_history(spark), days.where(F.col("day") < core.BATCH_SPLIT), numbers, 1)
    merged, _ = core.apply_days(first, days.where(F.col("day") >= core.BATCH_SPLIT), numbers,
                                core.max_key(first) + 1)
    return merged.all()


def checkpoint_frame(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    from martforge.session import checkpoint
    return checkpoint(df, purpose)


def replay_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """History rebuilt by applying each calendar month's sales in turn.

    One pass per month present, in month order.  Only the active versions
    are carried from pass to pass; the versions a pass closes are kept as
    they are.  Each month's keys come from a block above all earlier ones.
    """
    import calendar
    from martforge.plans import core
    valid = staged_rows(spark, folder).valid()
    days = checkpoint_frame(core.customer_days(valid).withColumn("_month", F.trunc("day", "month")))
    numbers = core.customer_numbers(days)
    customers = numbers.count()
    # Joined once here, not in every pass.
    days = checkpoint_frame(days.join(numbers, "customer_id", "left"))
    months = [r["_month"] for r in days.select("_month").distinct().orderBy("_month").collect()]
    history = core.empty_history(spark)
    closed_parts = []
    next_key = 1
    for month in months:
        span = calendar.monthrange(month.year, month.month)[1]
        batch = days.where(F.col("_month") == F.lit(month)).drop("_month")
        history, _ = core.apply_days(core.History(history.active, history.closed.limit(0)), batch, None,
                                     next_key, day_range=(month, span), with_day_map=False)
        closed_parts.append(history.closed)
        next_key = core.key_block_end(next_key, customers, span)
    out = history.active
    for part in closed_parts:
        out = out.unionByName(part)
    return out.select(*core.HISTORY_COLUMNS)


def core_orders(spark: SparkSession, folder: str) -> DataFrame:
    from martforge.plans import core
    valid = staged_rows(spark, folder).valid()
    history, day_map = core.build_history(valid)
    return core.bind_orders(core.order_headers(valid), core.geo_hierarchy(valid), day_map, history.all())


def core_order_items(spark: SparkSession, folder: str) -> DataFrame:
    from martforge.plans import core
    valid = staged_rows(spark, folder).valid()
    products = core_products(spark, folder)
    return core.order_items(valid, products)


def sales_by_segment_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by year and by the customer segment in force on each order date."""
    from martforge.plans import core
    valid = staged_rows(spark, folder).valid()
    history, day_map = core.build_history(valid)
    hist = history.all()
    orders = core.bind_orders(core.order_headers(valid), core.geo_hierarchy(valid), day_map, hist)
    products = core_products(spark, folder)
    items = core.order_items(valid, products)
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"),
                                              F.sum("sales_amount").alias("sales_amount"))
    # Orders are reduced to one row per (year, version) before they meet the
    # versions, so a version holding many orders is combined map-side.
    per_version = (per_order.join(orders.select("order_id", "order_date", "customer_surr_id"), "order_id")
                   .groupBy(F.year("order_date").alias("year"), "customer_surr_id")
                   .agg(F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"),
                        F.sum("sales_amount").alias("sales_amount")))
    seg = hist.select("customer_surr_id", "segment")
    return per_version.join(seg, "customer_surr_id").groupBy("year", "segment").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("items").cast("bigint").alias("items"),
        F.sum("sales_amount").cast("decimal(22,2)").alias("sales_amount"))


def shipping_delay_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per channel and order year."""
    orders = core_orders(spark, folder).where(F.col("ship_date").isNotNull())
    delay = F.datediff("ship_date", "order_date")
    return orders.groupBy("channel", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(delay).cast("double").alias("avg_days"),
        F.max(delay).cast("int").alias("max_days"),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("early_orders"))


# -- staging loads ----------------------------------------------------------------

def _staging_store(spark: SparkSession, folder: str, purpose: str):
    """A catalog for a run, with the folder's staged rows adopted as they are."""
    from martforge.sources.staging_store import adopt_staging
    store = _catalog(spark, purpose)
    adopt_staging(store, {feed: table_path(folder, f"{feed}_staged") for feed in FEED_NAMES})
    return store


def stage_online_feed(spark: SparkSession, folder: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Append the new rows of the web-store export to its staging table."""
    from martforge.plans.staging import stage_feeds
    store = _staging_store(spark, folder, "stage_online")
    return stage_feeds({"online": _export(spark, folder, "online")}, store, load_ts)["online"]


def stage_offline_feed(spark: SparkSession, folder: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Append the new rows of the store-system export to its staging table."""
    from martforge.plans.staging import stage_feeds
    store = _staging_store(spark, folder, "stage_offline")
    return stage_feeds({"offline": _export(spark, folder, "offline")}, store, load_ts)["offline"]


def stage_append(spark: SparkSession, folder: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """online_staged after appending the batch of new export rows."""
    from martforge.plans.staging import stage_feeds
    from martforge.sources.staging_store import read_staging
    store = _staging_store(spark, folder, "stage_append")
    stage_feeds({"online": _export(spark, folder, "online")}, store, load_ts)
    return read_staging(store, "online")


def resume_staging_load(spark: SparkSession, folder: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """A load of both feeds stopped after writing the store-system rows, then restarted."""
    from martforge.plans.staging import LoadInterrupted, resume

    def stop_after_offline_write(step: str) -> None:
        if step == "offline:written":
            raise LoadInterrupted(step)

    store = _staging_store(spark, folder, "resume_load")
    exports_ = {f: _export(spark, folder, f) for f in FEED_NAMES}
    added = resume(exports_, store, load_ts, [stop_after_offline_write])
    return spark.createDataFrame([(f, added[f]) for f in FEED_NAMES], "feed string, rows_added bigint")


# -- raw delta files -----------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "feed_lines"))


def scan_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records parsed from the raw delta files; malformed ones go to a quarantine table."""
    from martforge.sources.feed_files import scan_feed_lines
    records, bad = scan_feed_lines(_lines(spark, folder))
    checkpoint_frame(bad, "quarantine")
    return records


def quarantine_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lists what a delivery folder holds that can't be loaded, in a quarantine table."""
    from martforge.sources.feed_files import unloadable_records
    lines = spark.read.parquet(table_path(folder, "delivery_lines"))
    return checkpoint_frame(unloadable_records(lines), "file_quarantine")


def stage_feed_files(spark: SparkSession, folder: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Load the delta files into both staging tables and list the appended records."""
    from martforge.plans.file_loads import load_files
    return load_files(_lines(spark, folder), _staging_store(spark, folder, "stage_files"), load_ts)


# -- whole-layer jobs -----------------------------------------------------------------

def _catalog(spark: SparkSession, purpose: str):
    from martforge.plans.storage import Catalog
    from martforge.session import work_dir
    return Catalog(spark, work_dir(spark, purpose))


def build_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish the star schema; row counts of the published tables."""
    from martforge.plans import publish
    catalog = _catalog(spark, "mart")
    publish.build_mart(mart(spark, folder), catalog)
    return publish.published_counts(catalog, ["dim_date", "dim_product", "dim_customer", "dim_geography",
                                              "dim_store", "dim_cashier", "fct_sales", "rejects"])


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the whole mart at once and read the fact as readers then see it."""
    from martforge.plans import publish
    from martforge.plans.storage import FACT_COLUMNS
    catalog = _catalog(spark, "mart_refresh")
    publish.build_mart(mart(spark, folder), catalog)
    return catalog.read("fct_sales").select(*FACT_COLUMNS)


def refresh_mart_incremental(spark: SparkSession, folder: str, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """The fact after the loads from ``since`` on were added to the mart of the earlier ones."""
    from martforge.plans import publish
    from martforge.plans.prepare import number_rows
    from martforge.plans.storage import FACT_COLUMNS
    staged = scan_table(spark, folder)
    catalog = _catalog(spark, "mart_incremental")
    earlier = staged.where(F.col("ta_insert_dt") < F.lit(since).cast("timestamp_ntz"))
    publish.build_mart(Mart(StagedRows(number_rows(earlier, cleansed=True))), catalog)
    publish.refresh_mart(catalog, staged)
    return catalog.read("fct_sales").select(*FACT_COLUMNS)


def run_warehouse_load(spark: SparkSession, folder: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Load both exports into staging, rebuild the mart from it, publish all at once; rows of every table."""
    from martforge.plans import publish
    store = _staging_store(spark, folder, "warehouse")
    publish.run_load(store, {f: _export(spark, folder, f) for f in FEED_NAMES}, load_ts)
    return publish.published_counts(store, ["online_staged", "offline_staged", "dim_date", "dim_product", "dim_customer",
                                            "dim_geography", "dim_store", "dim_cashier", "fct_sales", "rejects"])


def apply_source_corrections(spark: SparkSession, folder: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Staged lines replaced by what the exports say about them now: every row retired or added."""
    from martforge.plans.corrections import apply_corrections
    store = _staging_store(spark, folder, "corrections")
    return apply_corrections(store, {f: _export(spark, folder, f) for f in FEED_NAMES}, load_ts)


def build_core_layer(spark: SparkSession, folder: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Build, check and publish the fourteen core tables; their row counts."""
    from martforge.plans import publish
    from martforge.schemas import CORE_TABLES
    catalog = _catalog(spark, "core")
    publish.build_core_layer(staged_rows(spark, folder).valid(), catalog, load_ts)
    return publish.published_counts(catalog, CORE_TABLES)


def refresh_core_incremental(spark: SparkSession, folder: str, ts1: str = "2025-01-01 00:00:00",
                             ts2: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Core layer built from sales before 2025, then refreshed with the later ones."""
    from martforge.plans import publish
    from martforge.plans.core import BATCH_SPLIT
    from martforge.schemas import CORE_TABLES
    valid = staged_rows(spark, folder).valid()
    dated = valid.where(F.col("order_date").isNotNull())
    catalog = _catalog(spark, "core_incremental")
    publish.build_core_layer(dated.where(F.col("order_date") < BATCH_SPLIT), catalog, ts1)
    publish.refresh_core_layer(dated.where(F.col("order_date") >= BATCH_SPLIT), catalog, ts2)
    return publish.published_counts(catalog, CORE_TABLES)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected staged rows per feed and reason, with their share of the feed's rows."""
    return checks.reject_summary(staged_rows(spark, folder).cleansed())


def reject_trend_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per staging load and reason, to see when a source started to break a rule."""
    return checks.reject_trend(staged_rows(spark, folder).cleansed())


def sales_by_geography_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Sales at every level from market down to postal code, for drill-down reports."""
    from martforge.plans.mart import GEO_DIM
    m = mart(spark, folder)
    return reports.sales_by_geography_levels(m.fct_sales(), m.dim_geography(), GEO_DIM)


def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back, by month of first purchase and months since."""
    return reports.customer_retention_by_cohort(mart(spark, folder).fct_sales())


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than by chance."""
    m = mart(spark, folder)
    return reports.products_bought_together(m.fct_sales(), m.products)


def reconcile_export_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """What the source exports say was sold against what the mart holds, by feed and month."""
    from martforge.plans.prepare import sale_values
    exported = distinct_rows(spark, folder, sale_values)
    return reports.reconcile_export_to_mart(exported, mart(spark, folder).fct_sales())

"""The normalized layer: hierarchies, products, customer history, orders.

All builders read valid rows (rows without a reject reason) of the numbered
staging union, so "first" always means the smallest ``src_no``.

* Hierarchies: a member is (parent member, name); equal names under other
  parents are other members.  Members of every level are numbered in one
  pass by their first row.
* Customer history (SCD type 2): each order day of a customer carries the
  values of its last row; a day whose values differ from the previous day's
  opens a version.  Windows run per customer over days, so their size is
  bounded by the calendar, not by the number of sales.
* Orders bind to the version in force on the order date by an equi-join on
  (customer_id, day): every order date is one of its customer's days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.keys import assign_dense_keys, first_per_key, last_per_key
from martforge.operators.lookups import lookup_key
from martforge.session import checkpoint

GEO_LEVELS = [("market", "geo_market"), ("region", "geo_region"), ("country", "geo_country"),
              ("state", "geo_state"), ("city", "geo_city"), ("address", "geo_postalcode")]
PRODUCT_LEVELS = [("category", "category"), ("subcategory", "sub_category")]
CUSTOMER_VALUES = ["first_name", "last_name", "phone", "segment"]
HISTORY_COLUMNS = ["customer_surr_id", "customer_id", "first_name", "last_name", "phone", "segment",
                   "start_dt", "end_dt", "is_active", "source_system"]
BATCH_SPLIT = "2025-01-01"


# -- hierarchies ---------------------------------------------------------------

def hierarchy_members(valid: DataFrame, levels: Sequence[tuple[str, str]], nullable_last: bool) -> DataFrame:
    """Members of every level with their path, first row and parent path.

    Returns level, level_no, path columns (source names; NULL below the
    member's level), name, first_src, first_feed.  A row yields members down
    to the level before its first NULL name; with ``nullable_last`` the last
    level accepts a NULL name once all levels above are present.  Each
    distinct path is expanded into its level prefixes and all levels are
    aggregated in one shuffle.
    """
    cols = [src for _, src in levels]
    tuples = valid.groupBy(*cols).agg(F.min("src_no").alias("first_src"),
                                      F.min_by("feed", F.col("src_no")).alias("first_feed"))
    prefixes = []
    for i, (level, src) in enumerate(levels):
        prefix = cols[: i + 1]
        required = prefix if not (nullable_last and i == len(levels) - 1) else prefix[:-1]
        present = F.lit(True)
        for c in required:
            present = present & F.col(c).isNotNull()
        filled = [F.col(c) if c in prefix else F.lit(None).cast("string") for c in cols]
        member = F.struct(F.lit(level).alias("level"), F.lit(i).alias("level_no"),
                          *[v.alias(c) for v, c in zip(filled, cols)], F.col(src).alias("name"))
        prefixes.append(F.when(present, member))
    expanded = tuples.select(F.explode(F.array_compact(F.array(*prefixes))).alias("m"), "first_src", "first_feed")
    flat = expanded.select("m.*", "first_src", "first_feed")
    return flat.groupBy("level", "level_no", *cols, "name").agg(
        F.min("first_src").alias("first_src"), F.min_by("first_feed", F.col("first_src")).alias("first_feed"))


def number_hierarchy(members: DataFrame, levels: Sequence[tuple[str, str]],
                     existing: DataFrame | None = None) -> DataFrame:
    """member_id 1..N per level by first row, and parent_id from the level above.

    All levels are numbered in one ordered pass and rebased per level.  With
    ``existing`` (an earlier numbered hierarchy) only members not there yet
    are numbered, after the level's largest id; the result holds both.
    """
    cols = [src for _, src in levels]
    if existing is not None:
        # Renamed so that the condition cannot resolve both sides to the
        # same columns when both come from one source.
        known = existing.select(F.col("level_no").alias("_k_level_no"), *[F.col(c).alias(f"_k_{c}") for c in cols])
        cond = F.col("level_no") == F.col("_k_level_no")
        for c in cols:
            cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        members = members.join(known, cond, "left_anti")
    keyed = assign_dense_keys(members, ["level_no", "first_src"], "_g")
    # Per-level bases and tops: one value per level, a table bounded by the
    # number of levels.
    counts = {r["level_no"]: r["n"] for r in keyed.groupBy("level_no").agg(F.count(F.lit(1)).alias("n")).collect()}
    tops = ({r["level_no"]: r["m"] for r in existing.groupBy("level_no").agg(F.max("member_id").alias("m")).collect()}
            if existing is not None else {})
    bases, running = [], 0
    for i in range(len(levels)):
        bases.append(running)
        running += counts.get(i, 0)
    shift = F.element_at(F.array(*[F.lit(tops.get(i, 0) - bases[i]).cast("long") for i in range(len(levels))]),
                         (F.col("level_no") + 1).cast("int"))
    keyed = keyed.withColumn("member_id", F.col("_g") + shift)
    keyed = keyed.select("level", "level_no", *cols, "name", "first_src", "first_feed", "member_id")
    if existing is not None:
        keyed = existing.select(*keyed.columns).unionByName(keyed)
    parent_path = [F.col(c).alias(f"_p{i}") for i, c in enumerate(cols[:-1])]
    parents = keyed.select((F.col("level_no") + 1).alias("_pl"), *parent_path,
                           F.col("member_id").alias("parent_id"))
    # A child's parent path is its own path with its own level blanked out;
    # matching it null-safely to the parents' paths keeps the join an equi
    # join on the full path.
    child_path = [F.when(F.col("level_no") > i, F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols[:-1])]
    children = keyed.select("*", *child_path)
    cond = children["level_no"] == parents["_pl"]
    for i in range(len(cols) - 1):
        cond = cond & children[f"_c{i}"].eqNullSafe(parents[f"_p{i}"])
    joined = children.join(parents, cond, "left")
    return joined.select(*keyed.columns, "parent_id")


def hierarchy(valid: DataFrame, levels, nullable_last: bool, existing: DataFrame | None = None) -> DataFrame:
    """Numbered members with path columns kept for lookups (checkpointed)."""
    return checkpoint(number_hierarchy(hierarchy_members(valid, levels, nullable_last), levels, existing))


def hierarchy_output(numbered: DataFrame) -> DataFrame:
    return numbered.select("level", F.col("member_id").cast("bigint").alias("member_id"), "name",
                           F.col("parent_id").cast("bigint").alias("parent_id"))


def geo_hierarchy(valid: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return hierarchy(valid, GEO_LEVELS, nullable_last=True, existing=existing)


def product_hierarchy(valid: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    return hierarchy(valid, PRODUCT_LEVELS, nullable_last=False, existing=existing)


def address_members(geo: DataFrame) -> DataFrame:
    """Address members with their full six-value path."""
    return geo.where(F.col("level") == "address").select(*[src for _, src in GEO_LEVELS],
                                                           F.col("member_id").alias("address_id"))


def subcategory_members(products: DataFrame) -> DataFrame:
    return products.where(F.col("level") == "subcategory").select(
        "category", "sub_category", F.col("member_id").alias("subcategory_id"))


# -- stores and cashiers -----------------------------------------------------------

STORE_PLACE = ["store_city", "store_state", "store_country"]


def core_stores(valid: DataFrame, geo: DataFrame, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Stores bound to their city and that city's NULL-postal address.

    Returns (stores, added addresses).  A city matches when its name, its
    state's name and its country's name equal the store's; with no match or
    several, city and address are NULL.  Missing NULL-postal addresses are
    added after the existing address members.  ``known`` holds stores of
    earlier batches; they keep their values and are bound anew.
    """
    rows = valid.where((F.col("feed") == "offline") & F.col("store_id").isNotNull())
    stores = first_per_key(rows, ["store_id"], "src_no",
                           ["store_type", "store_phone", *STORE_PLACE])
    if known is not None:
        columns = ["store_id", "store_type", "store_phone", *STORE_PLACE]
        stores = known.select(*columns).unionByName(
            stores.select(*columns).join(known.select("store_id"), "store_id", "left_anti"))
    cities = (geo.where(F.col("level") == "city")
              .select(F.col("geo_city").alias("store_city"), F.col("geo_state").alias("store_state"),
                      F.col("geo_country").alias("store_country"), *[F.col(c) for c in ("geo_market", "geo_region")],
                      F.col("member_id").alias("city_id")))
    unique = (cities.groupBy("store_city", "store_state", "store_country")
              .agg(F.count(F.lit(1)).alias("n"), F.min("city_id").alias("city_id"))
              .where(F.col("n") == 1).drop("n"))
    bound = stores.join(unique, ["store_city", "store_state", "store_country"], "left")
    city_paths = geo.where(F.col("level") == "city").select(
        F.col("member_id").alias("city_id"), "geo_market", "geo_region", "geo_country", "geo_state", "geo_city")
    null_addr = (geo.where((F.col("level") == "address") & F.col("geo_postalcode").isNull())
                 .select("geo_market", "geo_region", "geo_country", "geo_state", "geo_city",
                         F.col("member_id").alias("address_id")))
    needed = (bound.where(F.col("city_id").isNotNull()).select("city_id").distinct()
              .join(city_paths, "city_id"))
    have = needed.join(null_addr, ["geo_market", "geo_region", "geo_country", "geo_state", "geo_city"], "left")
    max_addr = geo.where(F.col("level") == "address").agg(F.max("member_id").alias("m")).first()["m"] or 0
    missing = have.where(F.col("address_id").isNull()).drop("address_id")
    added = assign_dense_keys(missing, ["city_id"], "address_id", start=max_addr + 1)
    addr_by_city = have.where(F.col("address_id").isNotNull()).select("city_id", "address_id").unionByName(
        added.select("city_id", "address_id"))
    out = bound.join(addr_by_city, "city_id", "left").select(
        "store_id", "store_type", "store_phone", F.col("city_id").cast("bigint").alias("city_id"),
        F.col("address_id").cast("bigint").alias("address_id"), F.lit("offline").alias("source_system"), *STORE_PLACE)
    added_members = added.select(
        F.lit("address").alias("level"), F.lit(len(GEO_LEVELS) - 1).alias("level_no"),
        "geo_market", "geo_region", "geo_country", "geo_state", "geo_city",
        F.lit(None).cast("string").alias("geo_postalcode"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("long").alias("first_src"), F.lit("offline").alias("first_feed"),
        F.col("address_id").cast("long").alias("member_id"), F.col("city_id").cast("long").alias("parent_id"))
    return out, added_members


def core_cashiers(valid: DataFrame, load_ts: str) -> DataFrame:
    rows = valid.where((F.col("feed") == "offline") & F.col("cashier_id").isNotNull())
    cols = ["cashier_first_name", "cashier_last_name", "cashier_email", "cashier_phone"]
    first = first_per_key(rows, ["cashier_id"], "src_no", cols)
    return first.select("cashier_id", *[F.col(c).alias(c.replace("cashier_", "")) for c in cols],
                        F.lit("offline").alias("source_system"),
                        F.lit(load_ts).cast("timestamp_ntz").alias("ta_insert_dt"))


# -- products ----------------------------------------------------------------

PRODUCT_COLUMNS = ["product_id", "product_name", "product_supplier", "subcategory_id", "source_system",
                   "ta_insert_dt", "ta_update_dt"]


def product_batch(rows: DataFrame, subcategories: DataFrame) -> DataFrame:
    """The winning (first) row per product of a batch, with its subcategory.

    Products whose winning row lacks a name, category or subcategory cannot
    be stored and are left out.
    """
    first = first_per_key(rows, ["product_id"], "src_no",
                          ["product_name", "product_supplier", "category", "sub_category", "feed"])
    first = first.where(F.col("product_name").isNotNull() & F.col("category").isNotNull()
                        & F.col("sub_category").isNotNull())
    return (first.join(subcategories, ["category", "sub_category"], "left")
            .select("product_id", "product_name", "product_supplier", "subcategory_id",
                    F.col("feed").alias("source_system")))


def merge_products(current: DataFrame | None, batch: DataFrame, ts: str) -> DataFrame:
    """Type 1 merge: overwrite attributes, keep ta_insert_dt, stamp real changes."""
    stamp = F.lit(ts).cast("timestamp_ntz")
    if current is None:
        return batch.select(*batch.columns, stamp.alias("ta_insert_dt"), stamp.alias("ta_update_dt")
                            ).select(*PRODUCT_COLUMNS)
    b = batch.alias("b")
    c = current.alias("c")
    joined = c.join(b, F.col("c.product_id") == F.col("b.product_id"), "full_outer")
    in_b = F.col("b.product_id").isNotNull()
    in_c = F.col("c.product_id").isNotNull()
    changed = ~(F.col("c.product_name").eqNullSafe(F.col("b.product_name"))
                & F.col("c.product_supplier").eqNullSafe(F.col("b.product_supplier"))
                & F.col("c.subcategory_id").eqNullSafe(F.col("b.subcategory_id")))

    def pick(name: str) -> Column:
        return F.when(in_b, F.col(f"b.{name}")).otherwise(F.col(f"c.{name}")).alias(name)

    return joined.select(
        pick("product_id"), pick("product_name"), pick("product_supplier"), pick("subcategory_id"),
        pick("source_system"),
        F.when(in_c, F.col("c.ta_insert_dt")).otherwise(stamp).alias("ta_insert_dt"),
        F.when(~in_c, stamp).when(in_b & changed, stamp).otherwise(F.col("c.ta_update_dt")).alias("ta_update_dt"))


# -- customer history ------------------------------------------------------------

def customer_days(valid: DataFrame) -> DataFrame:
    """One row per (customer, order day): the values of the day's last row."""
    dated = valid.where(F.col("order_date").isNotNull()).select(
        "src_no", "customer_id", F.col("order_date").alias("day"), F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"), F.col("customer_phone").alias("phone"),
        F.col("customer_segment").alias("segment"), "feed")
    return last_per_key(dated, ["customer_id", "day"], "src_no", CUSTOMER_VALUES + ["feed"]).drop("src_no")


def customer_numbers(days: DataFrame) -> DataFrame:
    """A dense number per customer, used to allocate history keys in blocks."""
    customers = days.select("customer_id").distinct()
    return assign_dense_keys(customers, ["customer_id"], "cust_no")


@dataclass
class History:
    """Customer history split into closed versions and one active per customer."""

    active: DataFrame
    closed: DataFrame

    def all(self) -> DataFrame:
        return self.closed.unionByName(self.active).select(*HISTORY_COLUMNS)


def empty_history(spark) -> History:
    schema = ("customer_surr_id bigint, customer_id string, first_name string, last_name string, phone string, "
              "segment string, start_dt date, end_dt date, is_active boolean, source_system string")
    e = spark.createDataFrame([], schema)
    return History(e, e)


def apply_days(history: History, days: DataFrame, numbers: DataFrame | None, next_key: int,
               day_range: tuple | None = None, with_day_map: bool = True) -> tuple[History, DataFrame | None]:
    """Apply a batch of customer days to the history.

    The batch continues each customer's active version: a day whose values
    differ from the previous day's closes the current version and opens a
    new one.  Days on or before the active version's start are rejected.
    Active versions and the batch's days are stacked and pass through one
    set of windows per customer, so a single shuffle serves the whole pass;
    customers without new days come out unchanged.

    New versions take keys from a block per customer above ``next_key``:
    ``next_key + (cust_no - 1) * span + (day - first day)``.  ``day_range``
    (first day, number of days) fixes the block size without a pass over the
    batch.  Without ``numbers`` the days hold their customer's ``cust_no``, which
    saves a caller with many batches a join for each.

    Returns the new history and the day map (customer_id, day, start_dt) of
    the batch, which binds any date of the batch to its version (None
    without ``with_day_map``).
    """
    numbered = ["cust_no"] if numbers is None else []
    current = history.active.select(
        "customer_id", F.col("start_dt").alias("day"), *CUSTOMER_VALUES, F.col("source_system").alias("feed"),
        F.col("customer_surr_id").alias("key"), *[F.lit(None).cast("bigint").alias(c) for c in numbered])
    seq = current.unionByName(days.select("customer_id", "day", *CUSTOMER_VALUES, "feed",
                                          F.lit(None).cast("bigint").alias("key"), *numbered))
    per_customer = Window.partitionBy("customer_id")
    seq = seq.withColumn("_a_start", F.max(F.when(F.col("key").isNotNull(), F.col("day"))).over(per_customer))
    seq = seq.where(F.col("key").isNotNull() | F.col("_a_start").isNull() | (F.col("day") > F.col("_a_start")))
    w = per_customer.orderBy("day")
    values = F.struct(*CUSTOMER_VALUES)
    seq = seq.withColumn("_prev", F.lag(values).over(w)).withColumn("_pos", F.row_number().over(w))
    seq = seq.withColumn("_start", (F.col("_pos") == 1) | (values != F.col("_prev")))
    seq = seq.withColumn("start_dt", F.max(F.when(F.col("_start"), F.col("day"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    day_map = (seq.where(F.col("key").isNull()).select("customer_id", "day", "start_dt")
               if with_day_map else None)
    versions = seq.where(F.col("_start")).withColumn("end_dt", F.lead("day").over(w))
    if day_range is None:
        bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
        lo = bounds["lo"]
        span = ((bounds["hi"] - lo).days + 1) if lo is not None else 1
    else:
        lo, span = day_range
    new_key = (F.lit(next_key) + (F.col("cust_no") - 1) * F.lit(span)
               + F.datediff(F.col("day"), F.lit(lo).cast("date"))) if lo is not None else F.lit(None)
    keyed = versions if numbers is None else versions.join(numbers, "customer_id", "left")
    keyed = keyed.withColumn("customer_surr_id", F.coalesce(F.col("key"), new_key))
    shaped = checkpoint(keyed.select(
        F.col("customer_surr_id").cast("bigint").alias("customer_surr_id"), "customer_id", *CUSTOMER_VALUES,
        F.col("day").alias("start_dt"), "end_dt", F.col("end_dt").isNull().alias("is_active"),
        F.col("feed").alias("source_system")))
    new_active = shaped.where(F.col("is_active"))
    new_closed = history.closed.unionByName(shaped.where(~F.col("is_active")))
    return History(new_active.select(*HISTORY_COLUMNS), new_closed.select(*HISTORY_COLUMNS)), day_map


def key_block_end(next_key: int, customers: int, span: int) -> int:
    """First key above every key that a batch starting at ``next_key`` can take."""
    return next_key + customers * span


def max_key(history: History) -> int:
    row = history.all().agg(F.max("customer_surr_id").alias("m")).first()
    return int(row["m"] or 0)


def build_history(valid: DataFrame) -> tuple[History, DataFrame]:
    """Customer history over all validly dated rows, and its day map."""
    days = checkpoint(customer_days(valid), "core-days")
    return apply_days(empty_history(valid.sparkSession), days, customer_numbers(days), 1)


# -- orders and items ------------------------------------------------------------

ORDER_VALUES = ["customer_id", "order_date", "ship_date", "channel", "store_id", "cashier_id", "device_type",
                "payment_method", "feed", *[src for _, src in GEO_LEVELS]]


def order_headers(valid: DataFrame) -> DataFrame:
    """The first validly dated row of each order, across feeds."""
    dated = valid.where(F.col("order_date").isNotNull())
    return first_per_key(dated, ["order_id"], "src_no", ORDER_VALUES)


def versions_in_force(days: DataFrame, history: DataFrame) -> DataFrame:
    """``start_dt`` of the version that holds on each customer's ``day``, early or late in the history.

    Days and versions are stacked, and one ordered pass per customer carries the
    last version forward, so the work is that of their sum, not their product.
    """
    version = F.struct("start_dt", "end_dt")
    asked = days.select("customer_id", "day").distinct().withColumn("version", F.lit(None).cast("struct<start_dt:date,end_dt:date>"))
    line = asked.unionByName(history.select("customer_id", F.col("start_dt").alias("day"), version.alias("version")))
    # A version holds from its first day on.
    before = Window.partitionBy("customer_id").orderBy("day", F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    held = line.withColumn("held", F.last("version", ignorenulls=True).over(before)).where("version IS NULL")
    return held.where("held IS NOT NULL AND (held.end_dt IS NULL OR day < held.end_dt)").select(
        "customer_id", "day", "held.start_dt")


def bind_orders(headers: DataFrame, geo: DataFrame, day_map: DataFrame, history: DataFrame) -> DataFrame:
    """Orders with their address and the customer version in force.

    The version key is first attached to the day map (one row per customer
    and day), and orders then join it on (customer_id, order_date).  A
    customer whose details never change has one version but many days, so
    no join key gathers all of that customer's orders.
    """
    addresses = address_members(geo)
    cols = [src for _, src in GEO_LEVELS]
    with_addr = lookup_key(headers, addresses, cols, "address_id", null_safe=True)
    keys = history.select("customer_id", "start_dt", "customer_surr_id")
    keyed_days = day_map.join(keys, ["customer_id", "start_dt"]).select(
        "customer_id", F.col("day").alias("order_date"), F.col("start_dt").alias("customer_start_dt"),
        "customer_surr_id")
    bound = with_addr.join(keyed_days, ["customer_id", "order_date"], "left")
    return bound.select("order_id", "customer_id", "customer_start_dt",
                        F.col("customer_surr_id").cast("bigint").alias("customer_surr_id"), "order_date",
                        "ship_date", "channel", "store_id", "cashier_id", "device_type", "payment_method",
                        F.col("address_id").cast("bigint").alias("address_id"),
                        F.col("feed").alias("source_system"))


def item_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with ``_stored``: true where their product is stored, else NULL."""
    # Best sellers carry large shares of the lines, so the lookup splits hot
    # products from the rest.
    stored = (products.select("product_id", F.lit(True).alias("_stored"))
              .join(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_rows")), "product_id"))
    return lookup_key(lines, stored, ["product_id"], "_stored", count_col="_rows")


def dated_lines(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("order_date").isNotNull()).select(
        "src_no", "order_id", "product_id", "quantity", F.col("sales").alias("sales_amount"), "discount", "profit",
        "shipping_cost")


def number_items(found: DataFrame, start: int = 1) -> DataFrame:
    """Items from the lines whose product is stored, numbered by source order."""
    numbered = assign_dense_keys(found.where(F.col("_stored")).drop("_stored"), ["src_no"], "order_item_id", start=start)
    return numbered.select("order_item_id", "order_id", "product_id", "quantity", "sales_amount", "discount",
                           "profit", "shipping_cost")


def order_items(valid: DataFrame, products: DataFrame) -> DataFrame:
    """One item per validly dated line whose product is stored, numbered by source order."""
    return number_items(item_lines(dated_lines(valid), products))


# -- the whole layer -----------------------------------------------------------------

@dataclass
class CoreLayer:
    """What one batch writes of the normalized layer.

    A first batch writes all of it.  A later one writes the new members, cashiers,
    orders and items, all stores, and the products and customer versions of
    the key buckets that it touches.
    """

    geo: DataFrame
    products_h: DataFrame
    store_addresses: DataFrame
    stores: DataFrame
    cashiers: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    waiting: DataFrame

    def working_tables(self) -> dict[str, DataFrame]:
        """What later batches need besides the published tables.

        These are the members with their paths, the stores with the places they
        name, and the lines whose product is not stored yet.
        """
        return {"core_places": self.geo.unionByName(self.store_addresses.select(*self.geo.columns)),
                "core_product_members": self.products_h, "core_store_places": self.stores,
                "core_waiting_lines": self.waiting}

    def tables(self, load_ts: str) -> dict[str, DataFrame]:
        ts = F.lit(load_ts).cast("timestamp_ntz")
        out = {}
        names = {"market": ("ce_geo_markets", "market_id", "market_name", None),
                 "region": ("ce_geo_regions", "region_id", "region_name", "market_id"),
                 "country": ("ce_geo_countries", "country_id", "country_name", "region_id"),
                 "state": ("ce_geo_states", "state_id", "state_name", "country_id"),
                 "city": ("ce_geo_cities", "city_id", "city_name", "state_id")}
        for level, (table, key, name, parent) in names.items():
            rows = self.geo.where(F.col("level") == level)
            cols = [F.col("member_id").alias(key), F.col("name").alias(name)]
            cols += [F.col("parent_id").alias(parent)] if parent else [F.col("first_feed").alias("source_system")]
            out[table] = rows.select(*cols, ts.alias("ta_insert_dt"))
        addresses = self.geo.where(F.col("level") == "address").select(
            F.col("member_id").alias("address_id"), F.col("name").alias("postal_code"),
            F.col("parent_id").alias("city_id"))
        extra = self.store_addresses.select(F.col("member_id").alias("address_id"),
                                            F.col("name").alias("postal_code"), F.col("parent_id").alias("city_id"))
        out["ce_geo_addresses"] = addresses.unionByName(extra).withColumn("ta_insert_dt", ts)
        cats = self.products_h.where(F.col("level") == "category")
        subs = self.products_h.where(F.col("level") == "subcategory")
        out["ce_product_categories"] = cats.select(F.col("member_id").alias("category_id"),
                                                   F.col("name").alias("category_name"),
                                                   F.col("first_feed").alias("source_system"), ts.alias("ta_insert_dt"))
        out["ce_product_subcategories"] = subs.select(F.col("member_id").alias("subcategory_id"),
                                                      F.col("name").alias("subcategory_name"),
                                                      F.col("parent_id").alias("category_id"), ts.alias("ta_insert_dt"))
        out["ce_products"] = self.products
        out["ce_customers_scd"] = self.customers
        out["ce_stores"] = self.stores.select("store_id", "store_type", "address_id", "store_phone", "source_system",
                                              "ta_insert_dt")
        out["ce_cashiers"] = self.cashiers
        out["ce_orders"] = self.orders.select(
            "order_id", "customer_surr_id", "order_date", "ship_date", "channel", "store_id", "cashier_id",
            "device_type", "payment_method", "address_id", "source_system", ts.alias("ta_insert_dt"))
        out["ce_order_items"] = self.items.withColumn("ta_insert_dt", ts)
        return out


def build_core(valid: DataFrame, load_ts: str) -> CoreLayer:
    """Every core table from one snapshot of valid rows (a single batch)."""
    stamp = F.lit(load_ts).cast("timestamp_ntz")
    geo = geo_hierarchy(valid)
    products_h = product_hierarchy(valid)
    stores, added = core_stores(valid, geo)
    dated = valid.where(F.col("order_date").isNotNull())
    products = checkpoint(merge_products(None, product_batch(dated, subcategory_members(products_h)), load_ts))
    history, day_map = build_history(valid)
    orders = bind_orders(order_headers(valid), geo, day_map, history.all())
    lines = checkpoint(item_lines(dated_lines(valid), products), "core-lines")
    return CoreLayer(geo, products_h, added, checkpoint(stores.withColumn("ta_insert_dt", stamp), "core-stores"),
                     core_cashiers(valid, load_ts), products, history.all().withColumn("ta_insert_dt", stamp), orders,
                     number_items(lines), lines.where("_stored IS NULL").drop("_stored"))


def refresh_core(read: Callable[[str], DataFrame], products: DataFrame, customers: DataFrame, batch: DataFrame,
                 load_ts: str) -> CoreLayer:
    """What a new batch of valid rows changes in the layer that ``read`` reads.

    ``products`` and ``customers`` are the stored rows of at least those products and
    customers that the batch names; they come back merged.  Existing keys never
    change; new ones continue above the largest.  Of the orders and items stored
    so far only the key columns are read.
    """
    stamp = F.lit(load_ts).cast("timestamp_ntz")
    known_places, known_members, known_stores = map(read, ("core_places", "core_product_members", "core_store_places"))
    member = ["level", "member_id"]
    places = geo_hierarchy(batch, existing=known_places)
    members = product_hierarchy(batch, existing=known_members)
    # New places can settle or unsettle which city a known store lies in.
    found, added = core_stores(batch, places, known_stores)
    stores = checkpoint(found.join(known_stores.select("store_id", "ta_insert_dt"), "store_id", "left").withColumn(
        "ta_insert_dt", F.coalesce("ta_insert_dt", stamp)), "core-stores")
    cashiers = core_cashiers(batch, load_ts).join(read("ce_cashiers").select("cashier_id"), "cashier_id", "left_anti")
    dated = batch.where(F.col("order_date").isNotNull())
    merged = checkpoint(merge_products(products, product_batch(dated, subcategory_members(members)), load_ts))

    days = checkpoint(customer_days(batch), "core-days")
    top = read("ce_customers_scd").agg(F.max("customer_surr_id")).first()[0] or 0
    before = History(customers.where("is_active").select(*HISTORY_COLUMNS), customers.where("NOT is_active").select(*HISTORY_COLUMNS))
    history, _ = apply_days(before, days, customer_numbers(days), top + 1)
    versions = checkpoint(history.all().join(customers.select("customer_surr_id", "ta_insert_dt"), "customer_surr_id", "left").withColumn(
        "ta_insert_dt", F.coalesce("ta_insert_dt", stamp)), "core-customers")

    headers = checkpoint(order_headers(batch), "core-headers")
    # The stored orders meet the batch first, which Spark broadcasts while it is small.
    seen = read("ce_orders").select("order_id").join(headers.select("order_id"), "order_id", "left_semi")
    orders = bind_orders(headers.join(seen, "order_id", "left_anti"), places, versions_in_force(days, versions), versions)
    waiting = read("core_waiting_lines")
    lines = checkpoint(item_lines(waiting.unionByName(dated_lines(batch)), merged), "core-lines")
    top_item = read("ce_order_items").agg(F.max("order_item_id")).first()[0] or 0
    return CoreLayer(places.join(known_places.select(*member), member, "left_anti").select(*places.columns),
                     members.join(known_members.select(*member), member, "left_anti").select(*members.columns),
                     added, stores, cashiers, merged, versions, orders, number_items(lines, top_item + 1),
                     lines.where("_stored IS NULL").drop("_stored"))

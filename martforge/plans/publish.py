"""Whole-layer jobs: build, check and publish the mart or the core layer.

A build writes every table under a build directory of its own, runs the
integrity checks on what it wrote, and commits only if they pass.  Readers
of the catalog see the previous build or the new one, never a mix, and a
failed build leaves the previous one current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.plans import checks
from martforge.plans.core import CoreLayer, build_core, refresh_core
from martforge.plans.mart import Mart
from martforge.plans.prepare import StagedRows, number_rows
from martforge.plans.staging import load_writers
from martforge.plans.storage import (ROWS_PER_FILE, Catalog, PublishError, bucket_of, by_bucket, read_paths, write_buckets,
                                     write_fact)
from martforge.schemas import CORE_TABLES, FEED_NAMES, MART_TABLES, staged_schema
from martforge.session import new_run_id
from martforge.sources.staging_store import load_id_for, staged_name

MART_KEYS = {"dim_date": ["date_id"], "dim_product": ["product_surr_id"], "dim_customer": ["customer_surr_id"],
             "dim_geography": ["geography_id"], "dim_store": ["store_id"], "dim_cashier": ["cashier_id"],
             "fct_sales": ["sales_id"]}

FACT_REFERENCES = [("date_id", "dim_date", "date_id"), ("customer_surr_id", "dim_customer", "customer_surr_id"),
                   ("product_surr_id", "dim_product", "product_surr_id"),
                   ("geography_id", "dim_geography", "geography_id"), ("store_id", "dim_store", "store_id"),
                   ("cashier_id", "dim_cashier", "cashier_id")]


def _writer(df: DataFrame):
    return lambda path: df.write.mode("overwrite").parquet(path)


def _first_problem(frames: dict[str, DataFrame]) -> str | None:
    """The label of the first check that returned rows, all checks in one job."""
    probes = [df.limit(1).select(F.lit(i).alias("i")) for i, df in enumerate(frames.values())]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    found = sorted(r["i"] for r in union.collect())
    return list(frames)[found[0]] if found else None


def validate_mart(catalog: Catalog, build: str, staged_rows: int) -> None:
    """Raise PublishError if keys repeat, references dangle or rows are lost.

    Facts, dropped rows and rejects are checked as far as this build wrote them,
    against whole dimensions.
    """
    read = {name: catalog.read(name, build) for name in MART_TABLES if name != "fct_sales"}
    own = {name: read_paths(catalog.spark, [catalog.data_path(name, build)]) for name in ("fct_sales", "dropped", "rejects")}
    read["fct_sales"] = own["fct_sales"]
    problems = {
        "duplicate or missing key": checks.key_violations({n: (read[n], k) for n, k in MART_KEYS.items()}),
        "orphan fact reference": checks.orphan_references(
            [(col, read["fct_sales"], col, read[parent], key) for col, parent, key in FACT_REFERENCES]),
    }
    bad = _first_problem(problems)
    if bad:
        raise PublishError(f"build {build} refused: {bad}")
    found = sum(df.count() for df in own.values())
    if found != staged_rows:
        raise PublishError(f"build {build} refused: {staged_rows} staged rows, {found} accounted for")


def build_mart(mart: Mart, catalog: Catalog, strict: bool = False, build_id: str | None = None,
               staging: dict[str, list[str]] | None = None) -> str:
    """Write the six dimensions, the partitioned fact and the rejects; publish.

    In ``strict`` mode any reject refuses the build.  A mart that adds to the
    current one leaves the files of that one as they are.  ``staging`` gives the
    paths of staging tables to commit in the same entry.
    """
    tables = mart.tables()
    rejects = mart.staged.rejects()
    if strict and rejects.limit(1).count() > 0:
        raise PublishError("rejected rows found in strict mode")
    staged_rows = mart.staged.cleansed().count()
    writers = {name: _writer(df) for name, df in tables.items() if name != "fct_sales"}
    writers["fct_sales"] = lambda path: write_fact(tables["fct_sales"], path, clustered=True)
    writers["rejects"] = _writer(rejects)
    writers["dropped"] = _writer(checks.drop_unresolved(mart.staged.cleansed()))
    writers["staged_loads"] = _writer(mart.loads())
    return catalog.publish(writers, lambda build: validate_mart(catalog, build, staged_rows), build_id,
                           added=writers.keys() if mart.known else (), paths=staging)


def refresh_mart(catalog: Catalog, staged: DataFrame) -> str:
    """Bring staged rows that the live mart doesn't hold yet into it, without rebuilding it.

    ``staged`` holds both staging tables, stacked.  The mart records the loads it
    consists of, so the work is that of the new loads' rows, and a repeated
    refresh publishes nothing.  Existing members and facts keep keys and values.
    Loads that were changed since can't be added to: they need a new build.
    """
    read = catalog.pinned()
    known = read("staged_loads")
    same = lambda other: staged["feed"].eqNullSafe(other["feed"]) & staged["ta_insert_dt"].eqNullSafe(other["ta_insert_dt"])
    found = staged.groupBy("feed", "ta_insert_dt").agg(F.count("*").alias("found"))
    changed = known.join(found, known["feed"].eqNullSafe(found["feed"]) & known["ta_insert_dt"].eqNullSafe(found["ta_insert_dt"]),
                         "left").where("found IS NULL OR found != rows")
    if changed.limit(1).count():
        raise PublishError("staged rows of the live mart were changed or removed: build the mart anew")
    fresh = staged.join(known, same(known), "left_anti")
    if not fresh.limit(1).count():
        return catalog.current_build()
    before = known.agg(F.sum("rows").alias("rows"), F.sum("facts").alias("facts")).first()
    rows = StagedRows(number_rows(fresh, cleansed=True, start=(before["rows"] or 0) + 1))
    return build_mart(Mart(rows, known=read, facts=before["facts"] or 0), catalog)


def run_load(catalog: Catalog, exports: dict[str, DataFrame], load_ts: str,
             interrupt: Callable[[str], None] | None = None) -> str:
    """The whole run: stage the exports' new rows, rebuild the mart from staging, publish both at once.

    A run that stops leaves staging and mart as they were.  Repeated with the
    same load time it ends like an uninterrupted one; once committed, it isn't
    run again.
    """
    build = f"{load_id_for(load_ts)}-mart"
    if catalog.has(build):
        return build
    staging = {}
    for name, write in load_writers(exports, catalog, load_ts, interrupt).items():
        write(catalog.data_path(name, build))
        staging[name] = [*catalog.tables().get(name, []), catalog.data_path(name, build)]
    frames = [catalog.spark.read.schema(staged_schema(feed)).parquet(*staging[staged_name(feed)]) for feed in FEED_NAMES]
    return build_mart(Mart(StagedRows.from_frames(*frames)), catalog, build_id=build, staging=staging)


def published_counts(catalog: Catalog, names: list[str]) -> DataFrame:
    spark = catalog.spark
    read = catalog.pinned()
    parts = [read(name).select(F.lit(name).alias("table_name")).groupBy("table_name").count()
             for name in names]
    grid = spark.createDataFrame([(n,) for n in names], "table_name string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return grid.join(out, "table_name", "left").select(
        "table_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("row_count"))


CORE_REFERENCES = [
    ("ce_geo_regions", "market_id", "ce_geo_markets", "market_id"),
    ("ce_geo_countries", "region_id", "ce_geo_regions", "region_id"),
    ("ce_geo_states", "country_id", "ce_geo_countries", "country_id"),
    ("ce_geo_cities", "state_id", "ce_geo_states", "state_id"),
    ("ce_geo_addresses", "city_id", "ce_geo_cities", "city_id"),
    ("ce_product_subcategories", "category_id", "ce_product_categories", "category_id"),
    ("ce_products", "subcategory_id", "ce_product_subcategories", "subcategory_id"),
    ("ce_stores", "address_id", "ce_geo_addresses", "address_id"),
    ("ce_orders", "customer_surr_id", "ce_customers_scd", "customer_surr_id"),
    ("ce_orders", "store_id", "ce_stores", "store_id"),
    ("ce_orders", "cashier_id", "ce_cashiers", "cashier_id"),
    ("ce_orders", "address_id", "ce_geo_addresses", "address_id"),
    ("ce_order_items", "order_id", "ce_orders", "order_id"),
    ("ce_order_items", "product_id", "ce_products", "product_id"),
]

CORE_KEYS = {"ce_geo_markets": ["market_id"], "ce_geo_regions": ["region_id"], "ce_geo_countries": ["country_id"],
             "ce_geo_states": ["state_id"], "ce_geo_cities": ["city_id"], "ce_geo_addresses": ["address_id"],
             "ce_product_categories": ["category_id"], "ce_product_subcategories": ["subcategory_id"],
             "ce_products": ["product_id"], "ce_customers_scd": ["customer_surr_id"], "ce_stores": ["store_id"],
             "ce_cashiers": ["cashier_id"], "ce_orders": ["order_id"], "ce_order_items": ["order_item_id"]}


def history_overlaps(history: DataFrame) -> DataFrame:
    """Customers whose versions overlap or who do not have exactly one active version."""
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id").orderBy("start_dt")
    seq = history.select("customer_id", "start_dt", "end_dt", "is_active",
                         F.lead("start_dt").over(w).alias("_next"))
    overlap = seq.where(F.col("_next").isNotNull() & (F.col("end_dt").isNull() | (F.col("end_dt") > F.col("_next"))))
    active = history.groupBy("customer_id").agg(F.count_if("is_active").alias("n")).where(F.col("n") != 1)
    return overlap.select("customer_id").unionByName(active.select("customer_id"))


def validate_core(catalog: Catalog, build: str) -> None:
    """Raise PublishError if keys repeat, references dangle or customer versions overlap.

    Rows are checked as far as this build wrote them, against whole tables.
    """
    read = {name: catalog.read(name, build) for name in CORE_TABLES}
    own = {}
    for name in CORE_TABLES:
        written = [path for path in catalog.paths(name, build) if f"/build={build}" in path]
        own[name] = read_paths(catalog.spark, written) if written else read[name].limit(0)
    problems = {
        "duplicate or missing key": checks.key_violations({n: (own[n], k) for n, k in CORE_KEYS.items()}),
        "orphan reference": checks.orphan_references(
            [(f"{child}.{col}", own[child], col, read[parent], key) for child, col, parent, key in CORE_REFERENCES]),
        "overlapping customer versions": history_overlaps(own["ce_customers_scd"]),
    }
    bad = _first_problem(problems)
    if bad:
        raise PublishError(f"build {build} refused: {bad}")


#: Tables whose rows change with later batches, and the key that deals them into buckets.
CORE_BUCKETS = {"ce_products": "product_id", "ce_customers_scd": "customer_id"}
#: Small tables that every batch writes anew: all stores, and lines that wait for their product.
CORE_REPLACED = ["ce_stores", "core_store_places", "core_waiting_lines"]


def _publish_core(layer: CoreLayer, catalog: Catalog, load_ts: str, build: str, buckets: dict[str, int],
                  kept: dict[str, dict[int, str]] | None = None) -> str:
    """Commit what a batch changes; ``kept`` holds the bucket folders of the layer that it adds to, if any."""
    tables = layer.tables(load_ts) | layer.working_tables()
    layout = catalog.spark.createDataFrame(list(buckets.items()), "table_name string, buckets int")
    paths = {name: [*((kept or {}).get(name, {}) | write_buckets(
        tables.pop(name), key, buckets[name], catalog.data_path(name, build))).values()] for name, key in CORE_BUCKETS.items()}
    writers = {name: _writer(df) for name, df in tables.items()}
    added = [name for name in writers if name not in CORE_REPLACED] if kept is not None else []
    if kept is None:
        writers["core_buckets"] = _writer(layout.coalesce(1))
    return catalog.publish(writers, lambda b: validate_core(catalog, b), build, added=added, paths=paths)


def build_core_layer(valid: DataFrame, catalog: Catalog, load_ts: str, rows_per_bucket: int = ROWS_PER_FILE) -> str:
    """Build the normalized layer from all valid rows, in place of what the catalog holds.

    Products and customer versions are dealt into buckets of about ``rows_per_bucket``
    rows by their key, so that later batches can rewrite some of them.
    """
    layer = build_core(valid, load_ts)
    buckets = {"ce_products": layer.products, "ce_customers_scd": layer.customers}
    return _publish_core(layer, catalog, load_ts, new_run_id(),
                         {name: max(1, -(-df.count() // rows_per_bucket)) for name, df in buckets.items()})


def refresh_core_layer(valid: DataFrame, catalog: Catalog, load_ts: str) -> str:
    """Bring a new batch of valid rows into the published layer without rebuilding it.

    New members, cashiers, orders and items are added in files of their own.  Of
    products and customer versions only the buckets that the batch touches are
    written anew.  All other files stay as they are.  A batch is known by its
    load time and applied once; a stopped refresh leaves the layer as it was.
    """
    build = f"{load_id_for(load_ts)}-core"
    if catalog.has(build):
        return build
    spark, stored = catalog.spark, catalog.tables()
    buckets = {r["table_name"]: r["buckets"] for r in catalog.read("core_buckets").collect()}
    folders = {name: by_bucket(stored[name]) for name in CORE_BUCKETS}
    dated = valid.where("order_date IS NOT NULL")
    touched = {}
    for name, key in CORE_BUCKETS.items():
        # At most one row for each bucket.
        hit = {r["bucket"] for r in dated.select(bucket_of(key, buckets[name]).alias("bucket")).distinct().collect()}
        paths = [path for bucket, path in folders[name].items() if bucket in hit]
        touched[name] = read_paths(spark, paths) if paths else catalog.read(name).limit(0)
    layer = refresh_core(catalog.pinned(), touched["ce_products"], touched["ce_customers_scd"], valid, load_ts)
    return _publish_core(layer, catalog, load_ts, build, buckets, folders)

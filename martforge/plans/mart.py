"""The star schema: six dimensions and the sales fact.

Dimensions are built from valid rows (rows with a bad order date included)
and take their attributes from each member's first row in source order.
Surrogate keys number the members 1..N by that first row.  The fact keeps
valid rows with an order date, resolves three surrogate keys and is
numbered after the drop.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import cleanse as C
from martforge.operators.keys import assign_dense_keys, first_per_key, number_subset
from martforge.operators.lookups import lookup_key
from martforge.plans.prepare import POSITION, StagedRows
from martforge.schemas import FACT_COLUMNS
from martforge.session import checkpoint

GEO_SOURCE = ["geo_market", "geo_region", "geo_country", "geo_state", "geo_city", "geo_postalcode"]
GEO_DIM = ["market", "region", "country", "state", "city", "postal_code"]


def build_dim_date(valid: DataFrame) -> DataFrame:
    """One row per observed order date with its calendar parts."""
    d = F.col("full_date")
    dates = valid.where(F.col("order_date").isNotNull()).select(F.col("order_date").alias("full_date")).distinct()
    return dates.select(
        C.date_key(d).alias("date_id"), d,
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"),
    )


def keyed_members(first: DataFrame, natural: list[str], key: str, known: DataFrame | None) -> DataFrame:
    """Adds the members' surrogate key, by first appearance.

    Members that ``known`` holds keep their key; the others follow above the
    largest one.
    """
    if known is None:
        return assign_dense_keys(first, ["src_no"], key)
    old = known.select(*[F.col(c).alias(f"_known_{c}") for c in natural], key)
    same = reduce(and_, [first[c].eqNullSafe(old[f"_known_{c}"]) for c in natural])
    found = checkpoint(first.join(old, same, "left").select(first["*"], key), "members")
    top = known.agg(F.max(key)).first()[0] or 0
    fresh = assign_dense_keys(found.where(F.col(key).isNull()).drop(key), ["src_no"], key, top + 1)
    return found.where(F.col(key).isNotNull()).unionByName(fresh)


def product_members(valid: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """First row per product_id, with its row count and key."""
    first = first_per_key(valid, ["product_id"], "src_no",
                          ["product_name", "sub_category", "category", "product_supplier"], count_col="rows")
    keyed = keyed_members(first, ["product_id"], "product_surr_id", known)
    return keyed.select("product_surr_id", "product_id", "product_name",
                        F.col("sub_category").alias("subcategory_name"),
                        F.col("category").alias("category_name"), "product_supplier", "rows", "src_no")


def customer_members(valid: DataFrame, known: DataFrame | None = None) -> DataFrame:
    first = first_per_key(valid, ["customer_id"], "src_no",
                          ["customer_first_name", "customer_last_name", "customer_segment"], count_col="rows")
    keyed = keyed_members(first, ["customer_id"], "customer_surr_id", known)
    return keyed.select("customer_surr_id", "customer_id",
                        C.display_name("customer_first_name", "customer_last_name").alias("customer_name"),
                        F.col("customer_segment").alias("segment"), "rows", "src_no")


def geography_members(valid: DataFrame, known: DataFrame | None = None) -> DataFrame:
    members = valid.groupBy(*GEO_SOURCE).agg(F.min("src_no").alias("src_no"), F.count(F.lit(1)).alias("rows"))
    if known is not None:
        known = known.select("geography_id", *[F.col(t).alias(s) for s, t in zip(GEO_SOURCE, GEO_DIM)])
    keyed = keyed_members(members, GEO_SOURCE, "geography_id", known)
    return keyed.select("geography_id", *[F.col(s).alias(t) for s, t in zip(GEO_SOURCE, GEO_DIM)], "rows", "src_no")


def build_dim_store(valid: DataFrame) -> DataFrame:
    rows = valid.where((F.col("feed") == "offline") & F.col("store_id").isNotNull())
    first = first_per_key(rows, ["store_id"], "src_no", ["store_address", "store_type", "store_phone"])
    return first.select("store_id", "store_address", "store_type", "store_phone")


def build_dim_cashier(valid: DataFrame) -> DataFrame:
    rows = valid.where((F.col("feed") == "offline") & F.col("cashier_id").isNotNull())
    cols = ["cashier_first_name", "cashier_last_name", "cashier_email", "cashier_phone"]
    first = first_per_key(rows, ["cashier_id"], "src_no", cols)
    return first.select("cashier_id", *[F.col(c).alias(c.replace("cashier_", "")) for c in cols])


def resolve_keys(rows: DataFrame, products: DataFrame, customers: DataFrame, geography: DataFrame,
                 total_rows: int | None = None) -> DataFrame:
    """product_surr_id, customer_surr_id and geography_id of valid rows, by ``src_no``.

    Each lookup moves only row numbers and the natural key that it needs, so a
    sale's other values aren't shuffled once for every large dimension.
    """
    geo = geography.select(*[F.col(t).alias(s) for s, t in zip(GEO_SOURCE, GEO_DIM)], "geography_id", "rows")
    product, customer, place = (
        lookup_key(rows.select("src_no", *on), members, on, key, count_col="rows", null_safe=null_safe,
                   total_rows=total_rows).select("src_no", key)
        for members, on, key, null_safe in ((products, ["product_id"], "product_surr_id", False),
                                            (customers, ["customer_id"], "customer_surr_id", False),
                                            (geo, GEO_SOURCE, "geography_id", True)))
    return product.join(customer, "src_no").join(place, "src_no")


def build_fact(valid: DataFrame, products: DataFrame, customers: DataFrame, geography: DataFrame,
               total_rows: int | None = None, start: int = 1) -> DataFrame:
    """One row per valid row with an order date, numbered from ``start`` by source order.

    Every valid row resolves all three keys, so a fact is known before the
    lookups: ``sales_id`` is assigned from the rows' stored positions, ranking
    rows only inside each range partition of the numbering.  Numbers and keys
    then meet the sales' values by ``src_no``, in one shuffle of each.
    """
    dated = valid.where(F.col("order_date").isNotNull())
    numbers = number_subset(dated.select("src_no", POSITION), POSITION, "sales_id", start).drop(POSITION)
    facts = dated.select(
        "src_no", "order_id", C.date_key("order_date").alias("date_id"), "store_id", "cashier_id", "channel",
        "quantity", F.col("sales").alias("sales_amount"), "discount", "profit", "shipping_cost",
        C.total_cost("sales", "profit", "shipping_cost").alias("total_cost"))
    keys = resolve_keys(dated, products, customers, geography, total_rows)
    return facts.join(numbers, "src_no").join(keys, "src_no").select(*FACT_COLUMNS, "src_no")


class Mart:
    """All star tables built from one snapshot of staging.

    Each table is built once on first use; members keep their row counts
    for the heat-split lookups.  With ``known``, a reader of the tables of an
    earlier mart that holds ``facts`` facts, they are what the snapshot adds to it:
    new members and facts, with keys above the largest ones there.
    """

    def __init__(self, staged: StagedRows, known: Callable[[str], DataFrame] | None = None, facts: int = 0):
        self.staged, self.known, self.facts = staged, known, facts

    def _known(self, name: str) -> DataFrame | None:
        return self.known(name) if self.known else None

    def _added(self, members: DataFrame, name: str, key: str) -> DataFrame:
        """The members that the earlier mart doesn't hold."""
        return members.join(self.known(name).select(key), key, "left_anti").select(members.columns) if self.known else members

    @cached_property
    def valid(self) -> DataFrame:
        return self.staged.valid()

    @cached_property
    def products(self) -> DataFrame:
        return product_members(self.valid, self._known("dim_product"))

    @cached_property
    def customers(self) -> DataFrame:
        return customer_members(self.valid, self._known("dim_customer"))

    @cached_property
    def geography(self) -> DataFrame:
        return geography_members(self.valid, self._known("dim_geography"))

    @cached_property
    def fact_with_src(self) -> DataFrame:
        """The fact with its rows' src_no, materialized once for all readers."""
        return checkpoint(build_fact(self.valid, self.products, self.customers, self.geography,
                                     self.staged.total_rows, self.facts + 1))

    def dim_date(self) -> DataFrame:
        return self._added(build_dim_date(self.valid), "dim_date", "date_id")

    def dim_product(self) -> DataFrame:
        return self._added(self.products, "dim_product", "product_surr_id").select(
            "product_surr_id", "product_id", "product_name", "subcategory_name", "category_name", "product_supplier")

    def dim_customer(self) -> DataFrame:
        return self._added(self.customers, "dim_customer", "customer_surr_id").select(
            "customer_surr_id", "customer_id", "customer_name", "segment")

    def dim_geography(self) -> DataFrame:
        return self._added(self.geography, "dim_geography", "geography_id").select("geography_id", *GEO_DIM)

    def dim_store(self) -> DataFrame:
        return self._added(build_dim_store(self.valid), "dim_store", "store_id")

    def dim_cashier(self) -> DataFrame:
        return self._added(build_dim_cashier(self.valid), "dim_cashier", "cashier_id")

    def fct_sales(self) -> DataFrame:
        return self.fact_with_src.select(*FACT_COLUMNS)

    def loads(self) -> DataFrame:
        """The staging loads that the snapshot consists of, with their rows and facts."""
        fact = F.col("reject_reason").isNull() & F.col("v_order_date").isNotNull()
        return self.staged.cleansed().groupBy("feed", "ta_insert_dt").agg(
            F.count("*").alias("rows"), F.count_if(fact).alias("facts"))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date(), "dim_product": self.dim_product(),
            "dim_customer": self.dim_customer(), "dim_geography": self.dim_geography(),
            "dim_store": self.dim_store(), "dim_cashier": self.dim_cashier(),
            "fct_sales": self.fct_sales(),
        }

"""Table specifications of the warehouse.

Every feed column is text as delivered; typing happens in the cleansing
jobs.  The lists below fix column names and their order for each table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Web-store export, in file order (29 columns).
ONLINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date",
    "customer_id", "customer_first_name", "customer_last_name", "customer_phone", "customer_segment",
    "geo_postalcode", "geo_city", "geo_state", "geo_country", "geo_region", "geo_market",
    "product_id", "category", "sub_category", "product_name", "product_supplier",
    "sales", "quantity", "discount", "profit", "shipping_cost",
    "channel", "device_type", "payment_method", "session_id",
]

# Store-system export, in file order (38 columns).
OFFLINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date",
    "customer_id", "customer_first_name", "customer_last_name", "customer_phone", "customer_segment",
    "geo_postalcode", "geo_city", "geo_state", "geo_country", "geo_region", "geo_market",
    "store_type", "store_id", "store_address", "store_phone", "store_city", "store_state", "store_country",
    "product_id", "category", "sub_category", "product_name", "product_supplier",
    "sales", "quantity", "discount", "profit", "shipping_cost",
    "cashier_id", "cashier_first_name", "cashier_last_name", "cashier_email", "cashier_phone",
    "channel",
]

# Both feeds stacked by name: the online columns, then what only the
# store system delivers (41 columns).
FEED_COLUMNS = ONLINE_COLUMNS + [
    "store_type", "store_id", "store_address", "store_phone", "store_city", "store_state", "store_country",
    "cashier_id", "cashier_first_name", "cashier_last_name", "cashier_email", "cashier_phone",
]

FEED_NAMES = ("online", "offline")
FEED_CHANNEL = {"online": "Online", "offline": "Offline"}


def feed_columns(feed: str) -> list[str]:
    return ONLINE_COLUMNS if feed == "online" else OFFLINE_COLUMNS


def feed_schema(feed: str) -> T.StructType:
    """All-text schema of a feed export, never inferred."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in feed_columns(feed)])


def staged_schema(feed: str) -> T.StructType:
    """A staging table: the feed's text columns plus the load timestamp."""
    return T.StructType(
        feed_schema(feed).fields + [T.StructField("ta_insert_dt", T.TimestampNTZType(), True)]
    )


# Declared text limits of the warehouse columns (characters, trailing
# spaces ignored).  customer_name is first name + ' ' + last name.
TEXT_LIMITS = {
    "product_name": 255,
    "customer_name": 200,
    "store_address": 200,
    "product_supplier": 150,
    "cashier_email": 150,
    "geo_market": 100, "geo_region": 100, "geo_country": 100, "geo_state": 100, "geo_city": 100,
    "category": 100, "sub_category": 100,
    "customer_first_name": 100, "customer_last_name": 100,
    "cashier_first_name": 100, "cashier_last_name": 100,
    "order_id": 50, "customer_id": 50, "product_id": 50, "store_id": 50, "cashier_id": 50,
    "customer_segment": 50, "customer_phone": 50, "store_type": 50, "store_phone": 50, "cashier_phone": 50,
    "device_type": 30, "payment_method": 30,
    "geo_postalcode": 20,
}

# Declared numeric types of the measures.
MONEY_TYPES = {
    "sales": T.DecimalType(12, 2),
    "profit": T.DecimalType(12, 2),
    "shipping_cost": T.DecimalType(10, 2),
}
DISCOUNT_TYPE = T.DecimalType(5, 2)

FACT_COLUMNS = [
    "sales_id", "order_id", "date_id", "customer_surr_id", "product_surr_id", "geography_id",
    "store_id", "cashier_id", "channel", "quantity", "sales_amount", "discount", "profit",
    "shipping_cost", "total_cost",
]

MART_TABLES = ["dim_date", "dim_product", "dim_customer", "dim_geography", "dim_store", "dim_cashier", "fct_sales"]

CORE_TABLES = [
    "ce_geo_markets", "ce_geo_regions", "ce_geo_countries", "ce_geo_states", "ce_geo_cities",
    "ce_geo_addresses", "ce_product_categories", "ce_product_subcategories", "ce_products",
    "ce_customers_scd", "ce_stores", "ce_cashiers", "ce_orders", "ce_order_items",
]

# Yearly partitions of the fact table: date_id in [lo, hi).
PARTITION_LO = 20220101
PARTITION_HI = 20280101

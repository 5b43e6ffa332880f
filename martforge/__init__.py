"""martforge: a Spark-native retail sales warehouse.

It turns a web-store feed and an in-store feed into an analytics-ready
warehouse: incremental staging loads, cleansing of dates and amounts,
deterministic surrogate keys, a year-partitioned star schema, a normalized
layer with customer history, and integrity checks before publishing.

Every job is a DataFrame transformation built from Spark's own expressions,
joins, aggregations and windows, so Catalyst and the cluster do the work.
"""

__version__ = "0.1.0"

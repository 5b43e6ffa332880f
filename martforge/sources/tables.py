"""Readers of the feed exports and staging tables, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.schemas import FEED_COLUMNS, feed_schema, staged_schema


def table_path(folder: str, name: str) -> str:
    """Where a named table of a data folder lives."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str | list[str], feed: str) -> DataFrame:
    """A feed export as all-text columns, in the feed's own column order."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(feed_schema(feed)).parquet(*paths)


def read_staged(spark: SparkSession, path: str | list[str], feed: str) -> DataFrame:
    """A staging table: the feed's text columns plus ``ta_insert_dt``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(staged_schema(feed)).parquet(*paths)


def stack_feeds(online: DataFrame, offline: DataFrame, with_load_ts: bool = True) -> DataFrame:
    """Both feeds by column name under a ``feed`` column, online first.

    Columns a feed lacks are NULL.  Nothing is deduplicated.
    """
    tail = ["ta_insert_dt"] if with_load_ts else []
    on = online.withColumn("feed", F.lit("online"))
    off = offline.withColumn("feed", F.lit("offline"))
    stacked = on.unionByName(off, allowMissingColumns=True)
    return stacked.select("feed", *FEED_COLUMNS, *tail)


def scan_staging(spark: SparkSession, online_path, offline_path) -> DataFrame:
    """Both staging tables whole: feed, the 41 feed columns and ta_insert_dt."""
    return stack_feeds(read_staged(spark, online_path, "online"), read_staged(spark, offline_path, "offline"))

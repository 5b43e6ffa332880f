"""The staging tables of both feeds, which grow by committed loads.

They are tables of a catalog.  A load writes the new rows of every feed and then
adds one commit entry, so readers see all of a load or nothing of it.  A stopped
load is invisible; restarting it with the same load time writes its files anew
and commits, and a load that is already committed is not run again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.plans.storage import Catalog
from martforge.schemas import FEED_NAMES, feed_columns, staged_schema


def load_id_for(load_ts: str | datetime) -> str:
    """A directory-safe id derived from the load time."""
    text = str(load_ts).replace(" ", "T")
    return "".join(ch if ch.isalnum() else "_" for ch in text)


def staged_name(feed: str) -> str:
    return f"{feed}_staged"


def adopt_staging(store: Catalog, paths: dict[str, str]) -> None:
    """Takes over existing staging tables, given by feed, without copying them."""
    if store.current_build() is None:
        store.publish({}, build_id="base", paths={staged_name(feed): [path] for feed, path in paths.items()})


def read_staging(store: Catalog, feed: str) -> DataFrame:
    """One feed's staging table as committed."""
    paths = store.tables().get(staged_name(feed))
    schema = staged_schema(feed)
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def read_load(store: Catalog, feed: str, load_id: str) -> DataFrame:
    """What one load added to a feed's staging table."""
    return store.spark.read.schema(staged_schema(feed)).parquet(store.data_path(staged_name(feed), load_id))


def load_writer(rows: DataFrame, feed: str, load_ts: str | datetime, keep: tuple[str, ...] = ()) -> Callable[[str], None]:
    """Writes a load's rows, stamped with ``load_ts``.

    ``keep`` names extra columns stored with the load (such as where a record
    came from); readers of the table do not see them.
    """
    stamped = rows.select(*feed_columns(feed), F.lit(str(load_ts)).cast("timestamp_ntz").alias("ta_insert_dt"), *keep)
    return lambda path: stamped.write.mode("overwrite").parquet(path)


def both_feeds(store: Catalog) -> tuple[DataFrame, DataFrame]:
    online, offline = (read_staging(store, feed) for feed in FEED_NAMES)
    return online, offline

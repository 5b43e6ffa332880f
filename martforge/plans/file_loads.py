"""Loading raw delta files into the staging tables.

Records are parsed from the files' lines; per feed, a record is new when its
row_id is NULL or not yet staged for that feed.  Identical new records load
once, as the one that comes first by (file_name, record_no).  Malformed
records are quarantined with their reason next to the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.keys import first_per_key
from martforge.plans.exports import new_rows
from martforge.plans.storage import Catalog
from martforge.schemas import FEED_NAMES, feed_columns
from martforge.sources.feed_files import scan_feed_lines
from martforge.sources.staging_store import load_id_for, load_writer, read_staging, staged_name

MANIFEST_COLUMNS = ["feed", "file_name", "record_no", "row_id"]


def new_records(records: DataFrame, staged: DataFrame, feed: str) -> DataFrame:
    """The feed's new records, identical ones reduced to their first copy."""
    cols = feed_columns(feed)
    mine = records.where(F.col("feed") == feed).withColumn("_pos", F.struct("file_name", "record_no"))
    fresh = new_rows(mine.select(*cols, "_pos"), staged)
    first = first_per_key(fresh, cols, "_pos", [])
    return first.select(*cols, F.col("_pos.file_name").alias("file_name"),
                        F.col("_pos.record_no").alias("record_no"))


def load_records(records: DataFrame, bad: DataFrame, store: Catalog, load_ts: str, load_id: str | None = None) -> DataFrame:
    """Append new records of both feeds under one load; return the manifest.

    Each record keeps its file_name and record_no in the load's files, so
    the manifest is read back from what was written.
    """
    load_id = load_id or load_id_for(load_ts)
    if not store.has(load_id):
        place = ("file_name", "record_no")
        writers = {staged_name(feed): load_writer(new_records(records, read_staging(store, feed), feed), feed, load_ts, place)
                   for feed in FEED_NAMES}
        writers["quarantine"] = lambda path: bad.write.mode("overwrite").parquet(path)
        store.publish(writers, build_id=load_id, added=writers.keys())
    return loaded_records(store, [load_id])


def loaded_records(store: Catalog, load_ids: list[str]) -> DataFrame:
    """Every record that these file loads appended: feed, file_name, record_no, row_id."""
    schema = "file_name string, record_no bigint, row_id string"
    parts = []
    for feed in FEED_NAMES:
        paths = [store.data_path(staged_name(feed), load_id) for load_id in load_ids]
        found = store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)
        parts.append(found.withColumn("feed", F.lit(feed)))
    return parts[0].unionByName(parts[1]).select(*MANIFEST_COLUMNS)


def load_files(lines: DataFrame, store: Catalog, load_ts: str) -> DataFrame:
    records, bad = scan_feed_lines(lines)
    return load_records(records, bad, store, load_ts)

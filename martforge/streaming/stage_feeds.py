"""Continuous staging of delta files as they arrive.

Each micro-batch of arriving files is parsed and loaded like a batch file
load, against staging as it stands (including rows that earlier
micro-batches appended), with a load time of its own.  The load id is the
batch id, and a committed load is never repeated, so a batch replayed after
a restart loads nothing twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.file_loads import load_records, loaded_records
from martforge.plans.storage import Catalog
from martforge.session import join_path
from martforge.sources.feed_files import scan_feed_lines
from martforge.streaming.records import line_stream


def batch_load_ts(base_ts: str, batch_id: int) -> str:
    """Load time of a micro-batch: the base time plus one minute per batch."""
    base = datetime.fromisoformat(base_ts)
    return (base + timedelta(minutes=batch_id)).isoformat(sep=" ")


def start(spark: SparkSession, landing_dir: str, store: Catalog, work_root: str,
          base_ts: str, available_now: bool = True):
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        records, bad = scan_feed_lines(batch)
        load_records(records, bad, store, batch_load_ts(base_ts, batch_id), load_id=f"stream_{batch_id:08d}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (line_stream(spark, landing_dir).writeStream
            .foreachBatch(load_batch)
            .option("checkpointLocation", join_path(work_root, "_stage_checkpoint"))
            .trigger(**trigger).start())


def appended_records(store: Catalog) -> DataFrame:
    """Every record the stream appended: feed, file_name, record_no, row_id."""
    return loaded_records(store, [build for build in store.builds() if build.startswith("stream_")])


def run_until_caught_up(spark: SparkSession, landing_dir: str, store: Catalog, work_root: str,
                        base_ts: str) -> DataFrame:
    query = start(spark, landing_dir, store, work_root, base_ts, available_now=True)
    query.awaitTermination()
    return appended_records(store)

"""Daily sales per feed, maintained from delta files as they arrive.

Two streaming queries:

1. ``parse``: each micro-batch of arriving files is parsed into records and
   appended to a records folder (a replayed batch may append twice; the
   next step removes copies).
2. ``aggregate``: records stream in, identical records of a feed are kept
   once (state without a watermark, because late records must still count;
   it holds a digest of each record), cleansed records that would be rejected
   or have no order date are dropped, and lines and sales are summed per (feed, order_date).  The
   complete result is rewritten to the output folder after every batch.

Both keep their progress in checkpoint folders, so a restart counts no file
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators.keys import content_digest
from martforge.plans.prepare import sale_values
from martforge.schemas import FEED_COLUMNS
from martforge.session import join_path
from martforge.sources.feed_files import scan_feed_lines
from martforge.streaming.records import line_stream

RECORD_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("file_name", T.StringType()),
     T.StructField("record_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS])


def daily_totals(records: DataFrame) -> DataFrame:
    """(feed, order_date, lines, sales_amount) over valid, dated, distinct records."""
    # Only digests and values are shuffled and kept as state, not whole records.
    values = sale_values(records.withColumn("content", content_digest(FEED_COLUMNS)), "feed", "content")
    distinct = values.dropDuplicates(["feed", "content"])
    return distinct.where("sold_on IS NOT NULL").groupBy("feed", F.col("sold_on").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("v_sales").cast("decimal(22,2)").alias("sales_amount"))


def start(spark: SparkSession, landing_dir: str, work_root: str, available_now: bool = True):
    """Start both queries; returns (parse query, aggregate query, output folder)."""
    records_dir = join_path(work_root, "records")
    quarantine_dir = join_path(work_root, "quarantine")
    output_dir = join_path(work_root, "daily_sales")

    def parse_batch(batch: DataFrame, batch_id: int) -> None:
        records, bad = scan_feed_lines(batch)
        records.write.mode("append").parquet(records_dir)
        bad.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(quarantine_dir)

    # The second query can only start on a folder that exists.
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(records_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    parse = (line_stream(spark, landing_dir).writeStream
             .foreachBatch(parse_batch)
             .option("checkpointLocation", join_path(work_root, "_parse_checkpoint"))
             .trigger(**trigger).start())
    parse.awaitTermination() if available_now else None

    def write_snapshot(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").parquet(output_dir)

    aggregate = (daily_totals(spark.readStream.schema(RECORD_SCHEMA).parquet(records_dir))
                 .writeStream.outputMode("complete")
                 .foreachBatch(write_snapshot)
                 .option("checkpointLocation", join_path(work_root, "_aggregate_checkpoint"))
                 .trigger(**trigger).start())
    return parse, aggregate, output_dir


def run_until_caught_up(spark: SparkSession, landing_dir: str, work_root: str) -> DataFrame:
    """Process every file that has arrived, then return the daily totals."""
    _, aggregate, output_dir = start(spark, landing_dir, work_root, available_now=True)
    aggregate.awaitTermination()
    return spark.read.parquet(output_dir)

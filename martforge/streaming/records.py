"""Turning arriving delta files into parsed feed records.

Files arrive in a landing folder as Parquet files of numbered lines
(file_name, line_no, line), one file per delivery.  Rebuilding records
needs windows over a file's lines, which streaming DataFrames do not
support, so each micro-batch is parsed as a batch DataFrame inside
``foreachBatch``.  The micro-batch holds whole files, so records never span
two batches.

A micro-batch takes files up to a total size, not a number of files.  Every
batch has fixed costs (its jobs, its commit, the read of what is staged), so
their number must follow the amount of data, however many small files it
comes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


BYTES_PER_BATCH = 256 << 20


def line_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Arriving line files, oldest first, about ``bytes_per_batch`` of them (one file at least) per micro-batch."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .option("latestFirst", "false")
            .parquet(landing_dir))

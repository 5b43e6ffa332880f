"""Reading delivered feed files directly as CSV with Spark's CSV source.

Options that keep the files' meaning: ';' separates fields, '"' quotes and a
doubled quote escapes, a quoted field may hold line breaks, the header is
skipped, and the schema is the feed's fixed all-text schema.  The null
marker is set to a character that never occurs, so an unquoted empty field
is NULL while a quoted empty field stays ''.  Records with another field
count are kept aside in a corrupt-record column instead of failing the read.

``multi_line`` is needed when quoted fields hold line breaks; it makes each
file one task, so very large deliveries are better read as numbered lines
(see ``feed_files``), which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.schemas import feed_schema
from martforge.session import checkpoint

_CORRUPT = "_corrupt_record"
_NEVER = "\u0001"


def read_feed_csv(spark: SparkSession, paths: str | list[str], feed: str,
                  multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """(records, malformed) of delivered CSV files of one feed.

    records: the feed's columns plus file_name; malformed: file_name and the
    raw record text.
    """
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    schema = T.StructType(feed_schema(feed).fields + [T.StructField(_CORRUPT, T.StringType())])
    raw = (spark.read.schema(schema)
           .option("sep", ";").option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", multi_line).option("nullValue", _NEVER)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
           .csv([paths] if isinstance(paths, str) else list(paths))
           .withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)))
    # Parsed once and stored: records and malformed rows are both read from
    # the stored table (Spark also refuses queries on the corrupt-record
    # column of a raw read alone).
    raw = checkpoint(raw, "csv-read")
    columns = [f.name for f in feed_schema(feed).fields]
    # A carriage return ending a file's last line (no line feed after it)
    # belongs to the line end, not to the last field.
    last = columns[-1]
    cleaned = [F.regexp_replace(F.col(c), "\r$", "").alias(c) if c == last else F.col(c) for c in columns]
    records = raw.where(F.col(_CORRUPT).isNull()).select(*cleaned, "file_name")
    malformed = raw.where(F.col(_CORRUPT).isNotNull()).select("file_name", F.col(_CORRUPT).alias("text"))
    return records, malformed

"""Parsing raw delta CSV files delivered as numbered lines.

A file arrives as rows (file_name, line_no, line).  Records are rebuilt from
lines and split into fields with Spark's own string functions:

* A trailing carriage return belongs to the line end and is dropped.
* A line starts a new record unless an odd number of quotes precedes it in
  its file (it then continues a quoted field).  The quote counts are summed
  with a blocked running sum, so no file is handled by a single task.
* A record whose quotes never close, or with a wrong number of fields, is set
  aside by its line range.  The lines of the others are joined with line feeds.
* Fields split on ';' outside quotes.  A quoted field loses its quotes and a
  doubled quote becomes one; an unquoted empty field is NULL and a quoted
  empty one is ''.  Nothing is trimmed.

Records whose quoting is broken otherwise are set aside, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.prefix import running_sum
from martforge.schemas import FEED_COLUMNS, OFFLINE_COLUMNS, ONLINE_COLUMNS
from martforge.session import checkpoint

# File name prefixes of the two feeds and their field counts.
FILE_PREFIXES = {"online": "online_web_store_", "offline": "offline_legacy_erp_"}

_FIELD = r'(?:"(?:[^"]|"")*+"|[^;"]*+)'
_RECORD = rf"^(?:;{_FIELD})*+$"
_EXTRACT = rf';({_FIELD})'


FAULT_COLUMNS = ["file_name", "record_no", "first_line", "last_line", "reason"]


def file_feed(file_name: F.Column) -> F.Column:
    expr = None
    for feed, prefix in FILE_PREFIXES.items():
        test = file_name.startswith(prefix)
        expr = F.when(test, F.lit(feed)) if expr is None else expr.when(test, F.lit(feed))
    return expr


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines of known files with the record they belong to, their quotes, and their separators outside quotes.

    Every quote opens or closes quoting, wherever it stands.  Copies of a line
    (same file and number) count once; line 1 is the header.
    """
    ln = lines.dropDuplicates(["file_name", "line_no"]).withColumn("_feed", file_feed(F.col("file_name")))
    count = lambda text, mark: F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))
    known = ln.where(F.col("_feed").isNotNull()).withColumn("_quotes", count(F.col("line"), '"'))
    known = running_sum(known, "file_name", "line_no", "_quotes", "_before", inclusive=False)
    quoted = F.col("_before") % 2 == 1
    # A line that starts inside quotes gets its opening quote back, then all quoted parts go.
    bare = F.regexp_replace(F.concat(F.when(quoted, '"').otherwise(""), F.col("line")), r'"[^"]*+(?:"|\z)', "")
    known = known.select("file_name", "line_no", "line", "_feed", "_quotes", count(bare, ";").alias("_separators"),
                         (~quoted & (F.col("line_no") > 1)).cast("int").alias("_start"))
    known = running_sum(known, "file_name", "line_no", "_start", "record_no", inclusive=True)
    return known.where("record_no > 0").withColumn("record_no", F.col("record_no").cast("bigint"))


def record_faults(numbered: DataFrame) -> DataFrame:
    """Records that can't be loaded, by their lines: unclosed_quote or field_count.

    Quotes and separators are summed over a record's lines, so one that runs to
    the end of its file costs no more memory than a short one.
    """
    records = numbered.groupBy("file_name", "_feed", "record_no").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
        F.sum("_quotes").alias("_quotes"), (F.sum("_separators") + 1).alias("_fields"))
    expected = F.when(F.col("_feed") == "online", len(ONLINE_COLUMNS)).otherwise(len(OFFLINE_COLUMNS))
    reason = F.when(F.col("_quotes") % 2 == 1, "unclosed_quote").when(F.col("_fields") != expected, "field_count")
    return records.withColumn("reason", reason).where("reason IS NOT NULL").select(*FAULT_COLUMNS)


def assemble_records(numbered: DataFrame, faults: DataFrame) -> DataFrame:
    """The text of each record without a fault: file_name, record_no, first_line, last_line, text."""
    sound = numbered.join(faults, ["file_name", "record_no"], "left_anti")
    grouped = sound.groupBy("file_name", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", F.regexp_replace("line", "\r$", "").alias("text")))).alias("_parts"))
    return grouped.select("file_name", "record_no", F.col("_parts")[0]["line_no"].alias("first_line"),
                          F.element_at("_parts", -1)["line_no"].alias("last_line"),
                          F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"))


def split_fields(records: DataFrame) -> DataFrame:
    """Add ``feed``, ``fields`` (array of values) and ``reason`` (NULL if well-formed)."""
    padded = F.concat(F.lit(";"), F.col("text"))
    raw = F.regexp_extract_all(padded, F.lit(_EXTRACT), 1)
    values = F.transform(raw, lambda f: F.when(f == "", F.lit(None).cast("string"))
                         .when(f.startswith('"'),
                               F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'))
                         .otherwise(f))
    feed = file_feed(F.col("file_name"))
    expected = F.when(feed == "online", F.lit(len(ONLINE_COLUMNS))).when(feed == "offline",
                                                                         F.lit(len(OFFLINE_COLUMNS)))
    well_quoted = padded.rlike(_RECORD)
    out = records.select("*", feed.alias("feed"), F.when(well_quoted, values).alias("fields"))
    reason = (F.when(F.col("feed").isNull(), F.lit("unknown_file"))
              .when(F.col("fields").isNull(), F.lit("bad_quoting"))
              .when(F.size("fields") != expected, F.lit("field_count")))
    return out.withColumn("reason", reason)


def bind_fields(parsed: DataFrame) -> DataFrame:
    """Well-formed records as feed, file_name, record_no and the 41 columns."""
    good = parsed.where(F.col("reason").isNull())
    cols = []
    for c in FEED_COLUMNS:
        on = F.col("fields")[ONLINE_COLUMNS.index(c)] if c in ONLINE_COLUMNS else F.lit(None).cast("string")
        off = F.col("fields")[OFFLINE_COLUMNS.index(c)] if c in OFFLINE_COLUMNS else F.lit(None).cast("string")
        cols.append(F.when(F.col("feed") == "online", on).otherwise(off).alias(c))
    return good.select("feed", "file_name", "record_no", *cols)


def unloadable_records(lines: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Where a delivery folder's files hold what can't be loaded, and why.

    A record whose quotes stay open until its file ends is an ``unclosed_quote``,
    one with too many or too few fields a ``field_count``; a file of unknown name
    is one ``unknown_file`` without ``record_no``.
    """
    unknown = lines.where(file_feed(F.col("file_name")).isNull()).groupBy("file_name").agg(
        F.lit(None).cast("bigint").alias("record_no"), F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"), F.lit("unknown_file").alias("reason"))
    return record_faults(numbered if numbered is not None else numbered_lines(lines)).unionByName(unknown)


def scan_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, malformed) from the lines of delta files.

    Malformed records are given by their place: file_name, record_no, first_line,
    last_line and reason.  Only the text of the others is ever put together.
    Lines and parsed records are stored once for all that read them.
    """
    numbered = checkpoint(numbered_lines(lines), "numbered-lines")
    faults = checkpoint(unloadable_records(lines, numbered), "record-faults")
    parsed = checkpoint(split_fields(assemble_records(numbered, faults)), "parsed-records")
    return bind_fields(parsed), faults.unionByName(parsed.where("reason IS NOT NULL").select(*FAULT_COLUMNS))

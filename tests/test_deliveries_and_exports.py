"""Quarantine of delivered files, and exports against the mart built from them."""

import os
import tempfile

from pyspark.sql import functions as F

from martforge import queries as q
from martforge.schemas import OFFLINE_COLUMNS, ONLINE_COLUMNS
from martforge.sources.feed_files import unloadable_records

WIDTHS = {"online_web_store_": len(ONLINE_COLUMNS), "offline_legacy_erp_": len(OFFLINE_COLUMNS)}


def character_by_character(name, lines):
    """A plain reading of one file: (record_no, first_line, last_line, reason) of what can't be loaded."""
    width = next((w for prefix, w in WIDTHS.items() if name.startswith(prefix)), None)
    if width is None:
        return [(None, min(lines), max(lines), "unknown_file")]
    out, inside, record, first, fields = [], False, -1, None, 1
    for number in sorted(lines):
        if not inside:
            record, first, fields = record + 1, number, 1
        for mark in lines[number]:
            inside ^= mark == '"'
            fields += mark == ";" and not inside
        if not inside and fields != width and record:
            out.append((record, first, number, "field_count"))
    return out + ([(record, first, max(lines), "unclosed_quote")] if inside and record else [])


def test_unloadable_records_equal_a_plain_reading(spark, small, odd):
    for folder in (small, odd):
        table = spark.read.parquet(os.path.join(folder, "delivery_lines.parquet"))
        files = {}
        for row in table.collect():
            files.setdefault(row.file_name, {})[row.line_no] = row.line
        expected = [(name, *bad) for name, lines in files.items() for bad in character_by_character(name, lines)]
        found = [tuple(row) for row in unloadable_records(table).collect()]
        assert expected and sorted(found, key=str) == sorted(expected, key=str)


def test_mart_of_all_exported_lines_agrees_with_the_exports(spark, small):
    folder = tempfile.mkdtemp(prefix="exports-")
    for feed in ("online", "offline"):
        rows = q._export(spark, small, feed)
        rows.write.parquet(os.path.join(folder, f"{feed}_feed.parquet"))
        staged = rows.distinct().withColumn("ta_insert_dt", F.lit("2026-01-05").cast("timestamp_ntz"))
        staged.write.parquet(os.path.join(folder, f"{feed}_staged.parquet"))
    months = q.reconcile_export_to_mart(spark, folder).collect()
    assert months
    for m in months:
        assert (m.export_lines, m.export_sales, m.export_cost) == (m.fact_rows, m.fact_sales, m.fact_cost)

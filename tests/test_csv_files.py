import os

from pyspark.sql import functions as F

from martforge.schemas import ONLINE_COLUMNS, OFFLINE_COLUMNS
from martforge.sources.csv_files import read_feed_csv
from martforge.sources.feed_files import scan_feed_lines
from martforge.sources.tables import table_path


# The delivered file below is made up for the test.
def test_csv_reader_keeps_nulls_empties_and_line_breaks(spark, tmp_path):
    header = ";".join(ONLINE_COLUMNS)
    values = [f"v{i}" for i in range(len(ONLINE_COLUMNS))]
    row1 = list(values)
    row1[ONLINE_COLUMNS.index("product_name")] = '"two\r\nlines; and ""quotes"""'
    row1[ONLINE_COLUMNS.index("sales")] = ""
    row1[ONLINE_COLUMNS.index("discount")] = '""'
    ragged = ";".join(values[:5])
    text = "\r\n".join([header, ";".join(row1), ragged, ";".join(values)]) + "\r\n"
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "online_web_store_1.csv").write_bytes(text.encode("utf-8"))
    records, bad = read_feed_csv(spark, str(folder), "online")
    rows = records.orderBy(F.col("sales").isNull().desc()).collect()
    assert len(rows) == 2 and bad.count() == 1
    first = rows[0]
    assert first["product_name"] == 'two\nlines; and "quotes"'
    assert first["sales"] is None and first["discount"] == ""
    assert first["file_name"] == "online_web_store_1.csv"


def test_csv_reader_agrees_with_line_parser(spark, small, tmp_path):
    lines = spark.read.parquet(table_path(small, "feed_lines"))
    parsed, _ = scan_feed_lines(lines)
    for name in [r[0] for r in lines.select("file_name").distinct().collect()]:
        feed = "online" if name.startswith("online") else "offline"
        cols = ONLINE_COLUMNS if feed == "online" else OFFLINE_COLUMNS
        text = "\n".join(r["line"] for r in lines.where(F.col("file_name") == name).orderBy("line_no")
                         .dropDuplicates(["line_no"]).orderBy("line_no").collect())
        folder = tmp_path / name.replace(".", "_")
        os.makedirs(folder)
        (folder / name).write_bytes(text.encode("utf-8"))
        records, _ = read_feed_csv(spark, str(folder), feed)
        expected = sorted(tuple("" if v is None else "N" + v for v in r)
                          for r in parsed.where(F.col("file_name") == name).select(*cols).collect())
        got = sorted(tuple("" if v is None else "N" + v for v in r) for r in records.select(*cols).collect())
        assert got == expected

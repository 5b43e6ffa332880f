from martforge.schemas import OFFLINE_COLUMNS, ONLINE_COLUMNS
from martforge.sources.feed_files import assemble_records, numbered_lines, record_faults, scan_feed_lines

ONLINE = "online_web_store_test.csv"
OFFLINE = "offline_legacy_erp_test.csv"


# Feed lines below are made up for the test.
def _online_line(row_id, product_name='Chair', extra=None):
    fields = [f"{c}-{row_id}" for c in ONLINE_COLUMNS]
    fields[0] = row_id
    fields[ONLINE_COLUMNS.index("product_name")] = product_name
    for name, value in (extra or {}).items():
        fields[ONLINE_COLUMNS.index(name)] = value
    return ";".join(fields)


def _lines(spark, file_name, lines):
    rows = [(file_name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_quoting_nulls_and_empties(spark):
    header = ";".join(ONLINE_COLUMNS)
    spanning = _online_line("2", '"Line one\nline two"', {"sales": ""}).split("\n")
    lines = [header, _online_line("1", '"A ""big"" chair; red"'), *spanning, _online_line("3", '""'),
             _online_line("4", "Table") + ";extra"]
    records, bad = scan_feed_lines(_lines(spark, ONLINE, lines))
    got = {r["record_no"]: r for r in records.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["product_name"] == 'A "big" chair; red'
    assert got[2]["product_name"] == "Line one\nline two"
    assert got[2]["sales"] is None
    assert got[3]["product_name"] == ""
    assert got[1]["store_id"] is None and got[1]["feed"] == "online"
    reasons = {r["record_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {4: "field_count"}


def test_carriage_returns_belong_to_line_ends(spark):
    header = ";".join(OFFLINE_COLUMNS) + "\r"
    fields = [f"v{i}" for i in range(len(OFFLINE_COLUMNS))]
    fields[OFFLINE_COLUMNS.index("store_address")] = '"12 Main St\r'
    first = ";".join(fields[: OFFLINE_COLUMNS.index("store_address") + 1])
    second = 'Unit 4";' + ";".join(fields[OFFLINE_COLUMNS.index("store_address") + 1:]) + "\r"
    records, bad = scan_feed_lines(_lines(spark, OFFLINE, [header, first, second]))
    rows = records.collect()
    assert len(rows) == 1 and bad.count() == 0
    assert rows[0]["store_address"] == "12 Main St\nUnit 4"
    assert rows[0]["channel"] == f"v{len(OFFLINE_COLUMNS) - 1}"
    assert rows[0]["device_type"] is None


def test_copies_of_a_line_count_once_and_bad_quotes_are_set_aside(spark):
    header = ";".join(ONLINE_COLUMNS)
    good = _online_line("7")
    broken, unclosed = _online_line("8", 'a"b"c'), _online_line("9", 'ab"c')
    df = _lines(spark, ONLINE, [header, good, broken, unclosed]).unionByName(_lines(spark, ONLINE, [header, good]))
    records, bad = scan_feed_lines(df)
    assert [r["row_id"] for r in records.collect()] == ["7"]
    assert sorted((r["record_no"], r["reason"]) for r in bad.collect()) == [(2, "bad_quoting"), (3, "unclosed_quote")]


def test_real_delta_files(spark, small):
    from martforge.sources.tables import table_path
    lines = spark.read.parquet(table_path(small, "feed_lines"))
    records, bad = scan_feed_lines(lines)
    n_records, n_bad = records.count(), bad.count()
    assert n_records > 0
    per_file = records.groupBy("file_name").agg({"record_no": "max"}).collect()
    for row in per_file:
        total = records.where(records.file_name == row[0]).count() + bad.where(bad.file_name == row[0]).count()
        assert row[1] <= total


def test_an_unclosed_quote_costs_no_long_text(spark):
    header = ";".join(ONLINE_COLUMNS)
    lines = [header, _online_line("1"), _online_line("2", '12" shelf'), *[_online_line(str(k)) for k in range(3, 20_000)]]
    table = _lines(spark, ONLINE, lines).unionByName(_lines(spark, "other.csv", lines[:5]))
    records, bad = scan_feed_lines(table)
    assert [r["row_id"] for r in records.collect()] == ["1"]
    assert {tuple(r) for r in bad.collect()} == {(ONLINE, 2, 3, len(lines), "unclosed_quote"), ("other.csv", None, 1, 5, "unknown_file")}
    numbered = numbered_lines(table)
    assert assemble_records(numbered, record_faults(numbered)).agg({"last_line": "max"}).first()[0] == 2

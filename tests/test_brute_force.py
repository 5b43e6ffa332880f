"""Jobs without a SQL statement, checked against plain-Python versions on small data."""

import csv
import io
import math
from collections import defaultdict

from pyspark.sql import functions as F

from martforge import queries as q
from martforge.schemas import OFFLINE_COLUMNS, ONLINE_COLUMNS
from martforge.sources.tables import table_path


def test_distinct_customer_estimates_within_bound(spark, small):
    est = {(r["channel"], r["month"]): (r["fact_rows"], r["customers_est"])
           for r in q.approx_distinct_customers_by_month(spark, small).collect()}
    fact = q.fct_sales(spark, small).collect()
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in fact:
        month = (r["date_id"] // 10000, (r["date_id"] // 100) % 100)
        exact[(r["channel"], month)].add(r["customer_surr_id"])
        rows[(r["channel"], month)] += 1
    assert len(est) == len(exact)
    for (channel, month), (n, e) in est.items():
        m = (month.year, month.month)
        assert n == rows[(channel, m)]
        assert abs(e - len(exact[(channel, m)])) <= 0.05 * len(exact[(channel, m)])


def test_sales_quantiles_within_rank_bound(spark, small):
    got = {r["category_name"]: r for r in q.approx_sales_quantiles_by_category(spark, small).collect()}
    products = {r["product_surr_id"]: r["category_name"] for r in q.dim_product(spark, small).collect()}
    values = defaultdict(list)
    for r in q.fct_sales(spark, small).collect():
        values[products[r["product_surr_id"]]].append(float(r["sales_amount"]))
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["facts"] == n
        for qq, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[cat][col]]
            assert ranks, f"{col} of {cat} is not a value of the group"
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_customer_history_equals_plain_rebuild(spark, odd):
    valid = q.staged_rows(spark, odd).valid().where(F.col("order_date").isNotNull()).select(
        "src_no", "customer_id", "order_date", "customer_first_name", "customer_last_name", "customer_phone",
        "customer_segment", "feed").collect()
    last = {}
    for r in sorted(valid, key=lambda r: r["src_no"]):
        last[(r["customer_id"], r["order_date"])] = r
    by_customer = defaultdict(list)
    for (cust, day), r in last.items():
        by_customer[cust].append((day, (r["customer_first_name"], r["customer_last_name"], r["customer_phone"],
                                        r["customer_segment"]), r["feed"]))
    expected = set()
    for cust, days in by_customer.items():
        days.sort()
        starts = [i for i, d in enumerate(days) if i == 0 or d[1] != days[i - 1][1]]
        for j, i in enumerate(starts):
            day, values, feed = days[i]
            end = days[starts[j + 1]][0] if j + 1 < len(starts) else None
            expected.add((cust, *values, day, end, end is None, feed))
    got = {(r["customer_id"], r["first_name"], r["last_name"], r["phone"], r["segment"], r["start_dt"], r["end_dt"],
            r["is_active"], r["source_system"]) for r in q.core_customers_scd2(spark, odd).collect()}
    assert got == expected


def test_line_parser_equals_python_csv(spark, small):
    lines = spark.read.parquet(table_path(small, "feed_lines")).dropDuplicates(["file_name", "line_no"]).collect()
    files = defaultdict(list)
    for r in lines:
        files[r["file_name"]].append((r["line_no"], r["line"][:-1] if r["line"].endswith("\r") else r["line"]))
    expected = set()
    for name, numbered in files.items():
        text = "\n".join(t for _, t in sorted(numbered))
        cols = ONLINE_COLUMNS if name.startswith("online") else OFFLINE_COLUMNS
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"', doublequote=True)
        next(reader)
        for no, fields in enumerate(reader, start=1):
            if len(fields) == len(cols):
                expected.add((name, no, fields[cols.index("row_id")], fields[cols.index("product_name")]))
    got = set()
    for r in q.scan_feed_files(spark, small).collect():
        got.add((r["file_name"], r["record_no"], r["row_id"] or "", r["product_name"] or ""))
    assert got == expected

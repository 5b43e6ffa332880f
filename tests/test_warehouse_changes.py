"""Changes of a live warehouse: new loads, corrections at the source, and stopped runs."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martforge import queries as q
from martforge.plans import checks, publish
from martforge.plans.corrections import _correct_feed, apply_corrections
from martforge.plans.mart import Mart
from martforge.plans.prepare import StagedRows, number_rows
from martforge.plans.staging import LoadInterrupted
from martforge.plans.storage import Catalog, PublishError
from martforge.schemas import FEED_NAMES, MART_TABLES, feed_columns
from martforge.sources.staging_store import adopt_staging, read_staging

SINCE = "2026-01-01 00:00:00"
KEYS = ["sales_id", "customer_surr_id", "product_surr_id", "geography_id"]


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def exports(spark, folder):
    return {feed: q._export(spark, folder, feed) for feed in FEED_NAMES}


def test_refresh_adds_to_the_live_mart(spark, folder, tmp_path):
    staged = q.scan_table(spark, folder)
    catalog = Catalog(spark, str(tmp_path / "mart"))
    earlier = staged.where(F.col("ta_insert_dt") < F.lit(SINCE).cast("timestamp_ntz"))
    first = publish.build_mart(Mart(StagedRows(number_rows(earlier, cleansed=True))), catalog)
    old = {name: (catalog.paths(name), rows_of(catalog.read(name))) for name in MART_TABLES}
    second = publish.refresh_mart(catalog, staged)
    assert second != first and publish.refresh_mart(catalog, staged) == second
    for name, (paths, rows) in old.items():
        assert catalog.paths(name)[:-1] == paths
        assert not rows - rows_of(catalog.read(name)), name
    fact, whole = catalog.read("fct_sales"), q.mart(spark, folder)
    others = [c for c in whole.fct_sales().columns if c not in KEYS]
    assert rows_of(fact.select(others)) == rows_of(whole.fct_sales().select(others))
    references = [(column, catalog.read(name), key) for column, name, key in publish.FACT_REFERENCES]
    assert checks.check_foreign_key(fact, references).count() == 0
    for name, key in [("fct_sales", "sales_id"), ("dim_product", "product_surr_id"), ("dim_customer", "customer_surr_id"),
                      ("dim_geography", "geography_id"), ("rejects", None)]:
        table = catalog.read(name)
        assert table.count() == (whole.tables()[name] if key else whole.staged.rejects()).count()
        assert not key or sorted(r[0] for r in table.select(key).collect()) == list(range(1, table.count() + 1))
    with pytest.raises(PublishError, match="changed or removed"):
        publish.refresh_mart(catalog, staged.where("row_id != '1' OR row_id IS NULL").limit(50))


def expected_corrections(export, staged, feed, load_ts):
    """Plain version: (action, row_id, order_id, load time) of every change."""
    columns = feed_columns(feed)
    sent, held = defaultdict(set), defaultdict(list)
    for r in export.select(columns).collect():
        sent[r["row_id"]].add(tuple(r))
    for r in staged.select(*columns, "ta_insert_dt").collect():
        held[r["row_id"]].append((r["ta_insert_dt"], tuple(r)[:-1]))
    at = columns.index("order_id")
    out = Counter()
    for row_id in (sent.keys() & held.keys()) - {None}:
        seen = set()
        for when, row in sorted(held[row_id], key=lambda x: x[0]):
            if row not in sent[row_id] or row in seen:
                out[feed, "retired", row_id, row[at], when] += 1
            seen.add(row)
        for row in sent[row_id] - seen:
            out[feed, "added", row_id, row[at], load_ts] += 1
    return out


def test_corrections_replace_single_rows(spark, folder, tmp_path):
    base = {}
    for feed in FEED_NAMES:
        base[feed] = str(tmp_path / feed)
        staged = q._staged(spark, folder, feed)
        # Some rows are staged a second time, so that copies have to go too.
        again = staged.where("row_id LIKE '%7'").withColumn("ta_insert_dt", F.lit("2026-11-05 00:00:00").cast("timestamp_ntz"))
        staged.unionByName(again).repartitionByRange(40, "row_id").write.parquet(base[feed])
    store = Catalog(spark, str(tmp_path / "tables"))
    adopt_staging(store, base)
    before = {feed: read_staging(store, feed) for feed in FEED_NAMES}
    expected = Counter()
    for feed in FEED_NAMES:
        expected += expected_corrections(exports(spark, folder)[feed], before[feed], feed, datetime(2026, 11, 9, 2, 15))
    rows = {feed: rows_of(before[feed]) for feed in FEED_NAMES}
    changes = rows_of(apply_corrections(store, exports(spark, folder), q.DEFAULT_LOAD_TS))
    assert changes == expected and any(action == "added" for _, action, *_ in changes)
    for feed in FEED_NAMES:
        after, retired = rows_of(read_staging(store, feed)), rows_of(store.read(f"{feed}_history").drop("retired_at"))
        added = after - rows[feed]
        assert rows[feed] + added == after + retired
        assert sum(added.values()) == sum(n for (f, action, *_), n in changes.items() if (f, action) == (feed, "added"))
    assert apply_corrections(store, exports(spark, folder), q.DEFAULT_LOAD_TS).count() == 0


def test_a_correction_rewrites_only_its_file(spark, small, tmp_path):
    staged = q._staged(spark, small, "online").where("row_id IS NOT NULL").dropDuplicates(["row_id"])
    path = str(tmp_path / "online")
    staged.repartitionByRange(8, "row_id").write.parquet(path)
    store = Catalog(spark, str(tmp_path / "tables"))
    adopt_staging(store, {"online": path})
    one = staged.agg(F.min("row_id")).first()[0]
    export = staged.withColumn("product_name", F.when(F.col("row_id") == one, "made up").otherwise(F.col("product_name")))
    files = set(read_staging(store, "online").inputFiles())
    changes = apply_corrections(store, {"online": export.drop("ta_insert_dt")}, q.DEFAULT_LOAD_TS)
    assert sorted(r["action"] for r in changes.collect()) == ["added", "retired"]
    assert len(files - set(read_staging(store, "online").inputFiles())) == 1


def test_the_report_of_corrections_does_not_search_the_export_again(spark, tmp_path):
    """The line and its correction are made up for the test."""
    export, staged = str(tmp_path / "export"), str(tmp_path / "staged")
    line = lambda phone: spark.range(1).select(*[F.lit({"row_id": "1", "customer_phone": phone}.get(c)).cast("string").alias(c)
                                                 for c in feed_columns("online")])
    line("2").write.parquet(export)
    line("1").withColumn("ta_insert_dt", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")).write.parquet(staged)
    store = Catalog(spark, str(tmp_path / "store"))
    adopt_staging(store, {"online": staged})
    _, _, report = _correct_feed(store, spark.read.parquet(export), "online", q.DEFAULT_LOAD_TS)
    assert sorted(r["action"] for r in report.collect()) == ["added", "retired"]
    assert not any("/export/" in path for path in report.inputFiles())


def test_a_stopped_run_ends_like_an_uninterrupted_one(spark, small):
    whole = dict(q.run_warehouse_load(spark, small).collect())
    store = q._staging_store(spark, small, "stopped_run")
    publish.build_mart(q.mart(spark, small), store)
    live = rows_of(store.read("fct_sales"))

    def stop(step):
        if step == "offline:written":
            raise LoadInterrupted(step)

    with pytest.raises(LoadInterrupted):
        publish.run_load(store, exports(spark, small), q.DEFAULT_LOAD_TS, stop)
    assert rows_of(store.read("fct_sales")) == live
    assert read_staging(store, "online").count() == q._staged(spark, small, "online").count()
    for _ in range(2):
        publish.run_load(store, exports(spark, small), q.DEFAULT_LOAD_TS)
        assert dict(publish.published_counts(store, list(whole)).collect()) == whole
    assert whole["online_staged"] + whole["offline_staged"] == (
        whole["fct_sales"] + whole["rejects"] + store.read("dropped").count())
    # A later run finds only rows without row_id to be new.
    publish.run_load(store, exports(spark, small), "2026-11-16 02:15:00")
    again = sum(e.where("row_id IS NULL").distinct().count() for e in exports(spark, small).values())
    assert sum(read_staging(store, f).count() for f in FEED_NAMES) == whole["online_staged"] + whole["offline_staged"] + again

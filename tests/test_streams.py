import os

from martforge.plans.storage import Catalog
from martforge.schemas import FEED_COLUMNS, ONLINE_COLUMNS
from martforge.session import join_path, local_path, work_dir
from martforge.streaming import daily_sales, stage_feeds
from martforge.streaming.records import LINE_SCHEMA

FILES = 5


def _land(spark, landing):
    """Delta files of two sales each; the values are made up for the test."""
    known = {"order_id": "WEB-1", "customer_id": "CU-1", "product_id": "FUR-CH-1", "order_date": "1.2.2025",
             "sales": "$2,50", "quantity": "1"}
    rows = []
    for k in range(FILES):
        lines = [";".join(ONLINE_COLUMNS)]
        lines += [";".join((known | {"row_id": str(row_id)}).get(c, "") for c in ONLINE_COLUMNS) for row_id in (k, k + 1)]
        rows += [(f"online_web_store_{k}.csv", i + 1, text) for i, text in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).repartitionByRange(FILES, "file_name").write.parquet(landing)
    assert len(spark.read.parquet(landing).inputFiles()) == FILES


def test_small_files_share_a_micro_batch(spark):
    root = work_dir(spark, "test-streams")
    landing = join_path(root, "landing")
    _land(spark, landing)
    store = Catalog(spark, join_path(root, "store"))
    loaded = stage_feeds.run_until_caught_up(spark, landing, store, join_path(root, "stage"), "2026-01-01 00:00:00")
    # Each file repeats the last sale of the one before.
    assert sorted(r["row_id"] for r in loaded.collect()) == [str(k) for k in range(FILES + 1)]
    assert len(store.builds()) == 1


def test_daily_sales_read_small_files_together(spark):
    root = work_dir(spark, "test-daily-sales")
    landing = join_path(root, "landing")
    _land(spark, landing)
    [day] = daily_sales.run_until_caught_up(spark, landing, join_path(root, "job")).collect()
    assert (day["feed"], str(day["order_date"]), day["lines"], str(day["sales_amount"])) == ("online", "2025-02-01", FILES + 1, "15.00")
    batches = os.listdir(local_path(join_path(root, "job", "_parse_checkpoint", "commits")))
    assert [name for name in batches if name.isdigit()] == ["0"]


def test_daily_sales_keep_digests_of_records_only(spark):
    """The records are made up for the test."""
    sale = {"feed": "online", "order_id": "WEB-1", "customer_id": "CU-1", "product_id": "FUR-CH-1", "order_date": "1.2.2025",
            "sales": "$2,50", "quantity": "1"}
    sales = [sale, sale, sale | {"customer_phone": ""}, sale | {"order_date": None}, sale | {"sales": "much"}]
    records = spark.createDataFrame([tuple(s.get(c) for c in ["feed", *FEED_COLUMNS]) for s in sales],
                                    ", ".join(f"{c} string" for c in ["feed", *FEED_COLUMNS]))
    totals = daily_sales.daily_totals(records)
    assert [(r["lines"], str(r["sales_amount"])) for r in totals.collect()] == [(2, "5.00")]
    shuffles = [line for line in totals._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert shuffles and not any("customer_phone" in line for line in shuffles)

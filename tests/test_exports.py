from pyspark.sql import functions as F

from martforge.plans.exports import changed_rows, distinct_rows
from martforge.plans.staging import new_batch
from martforge.schemas import OFFLINE_COLUMNS, feed_schema, staged_schema


def _rows(spark, rows, load=False):
    """Rows from (row_id, phone, load time); the values are made up for the test."""
    from datetime import datetime
    filled = []
    for row_id, phone, *day in rows:
        values = {"row_id": row_id, "customer_phone": phone, "store_id": "ST-1"}
        filled.append(tuple(values.get(c) for c in OFFLINE_COLUMNS) + tuple(datetime(2026, 1, d) for d in day))
    return spark.createDataFrame(filled, staged_schema("offline") if load else feed_schema("offline"))


def test_changed_rows_shuffle_whole_rows_once(spark):
    staged = _rows(spark, [("1", "a", 1), ("2", "a", 1), ("3", "c", 2), ("3", "b", 1), ("3", None, 3), (None, "a", 1), ("5", None, 4)], load=True)
    export = _rows(spark, [("1", "a"), ("2", "b"), ("2", "b"), ("2", None), ("3", None), ("3", "d"), ("4", "a"), (None, "b"), ("5", None)])
    found = changed_rows(export, staged, "offline")
    assert sorted((r["feed"], r["row_id"], r["staged_at"].day, r["changed_columns"]) for r in found.collect()) == [
        ("offline", "2", 1, ["customer_phone"]), ("offline", "2", 1, ["customer_phone"]), ("offline", "3", 1, ["customer_phone"])]
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_copies_in_a_load_are_removed_without_another_shuffle(spark):
    staged = _rows(spark, [("1", "a", 1), (None, "a", 1)], load=True)
    export = _rows(spark, [("1", "b"), ("2", "a"), ("2", "a"), ("2", "b"), (None, "a"), (None, "a")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large staging tables
    try:
        found = new_batch(export, staged, "offline")
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = sorted((str(r["row_id"]), r["customer_phone"]) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [("2", "a"), ("2", "b"), ("None", "a")]
    assert "Exchange" not in plan.split("Union")[0]


def test_values_of_distinct_rows_are_shuffled_without_the_rows(spark):
    export = _rows(spark, [("1", "a"), ("1", "a"), ("1", None), ("1", ""), (None, "a")])
    found = distinct_rows(export, "offline", lambda rows, *kept: rows.select(*kept, F.length("customer_phone").alias("digits")))
    assert sorted((r["feed"], str(r["digits"]), r["copies"]) for r in found.collect()) == [
        ("offline", "0", 1), ("offline", "1", 1), ("offline", "1", 2), ("offline", "None", 1)]
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert shuffles and not any("customer_phone" in line for line in shuffles)

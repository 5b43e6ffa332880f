from datetime import date

import pytest
from pyspark.sql import functions as F

from martforge import queries as q
from martforge.plans import core, publish


# Customer rows below are made up for the test.
def _valid_rows(spark, rows):
    """Valid rows in conformed shape: (src_no, customer_id, order_date, first, last, phone, segment, feed)."""
    schema = ("src_no long, customer_id string, order_date date, customer_first_name string, "
              "customer_last_name string, customer_phone string, customer_segment string, feed string")
    return spark.createDataFrame(rows, schema)


def test_history_a_b_a_gives_three_versions(spark):
    rows = [(1, "c", date(2023, 1, 1), "A", "B", "1", "Consumer", "online"),
            (2, "c", date(2023, 2, 1), "A", "B", "1", "Corporate", "online"),
            (3, "c", date(2023, 2, 1), "A", "B", "1", "Corporate", "offline"),
            (4, "c", date(2023, 3, 1), "A", "B", "1", "Consumer", "online"),
            (5, "d", date(2023, 3, 1), None, "X", None, "Consumer", "online"),
            (6, "d", date(2023, 4, 1), None, "X", None, "Consumer", "online")]
    history, day_map = core.build_history(_valid_rows(spark, rows))
    got = sorted((r["customer_id"], r["start_dt"], r["end_dt"], r["segment"], r["is_active"], r["source_system"])
                 for r in history.all().collect())
    assert got == [("c", date(2023, 1, 1), date(2023, 2, 1), "Consumer", False, "online"),
                   ("c", date(2023, 2, 1), date(2023, 3, 1), "Corporate", False, "offline"),
                   ("c", date(2023, 3, 1), None, "Consumer", True, "online"),
                   ("d", date(2023, 3, 1), None, "Consumer", True, "online")]
    bound = {(r["customer_id"], r["day"]): r["start_dt"] for r in day_map.collect()}
    assert bound[("c", date(2023, 2, 1))] == date(2023, 2, 1)
    assert bound[("d", date(2023, 4, 1))] == date(2023, 3, 1)


def test_merge_equals_full_build_and_keeps_keys(spark, small):
    full = q.core_customers_scd2(spark, small)
    merged = q.core_customers_scd2_merge(spark, small)
    cols = ["customer_id", "first_name", "last_name", "phone", "segment", "start_dt", "end_dt", "is_active",
            "source_system"]
    def norm(df):
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())
    assert norm(full) == norm(merged)
    keys = [r[0] for r in merged.select("customer_surr_id").collect()]
    assert len(keys) == len(set(keys))
    days = core.customer_days(q.staged_rows(spark, small).valid())
    first, _ = core.apply_days(core.empty_history(spark), days.where(F.col("day") < core.BATCH_SPLIT), core.customer_numbers(days), 1)
    key_of = lambda df: {(r["customer_id"], r["start_dt"]): r["customer_surr_id"] for r in df.collect()}
    old, new = key_of(first.all()), key_of(merged)
    assert old.items() <= new.items()
    assert min(new[k] for k in new.keys() - old.keys()) > max(old.values())


def test_numbered_days_are_applied_without_a_join(spark):
    """The customers are made up for the test."""
    days = spark.sql("""SELECT customer_id, DATE(day) AS day, first_name, 'B' AS last_name, '1' AS phone, 'Consumer' AS segment, 'online' AS feed
                        FROM VALUES ('c1', '2025-01-01', 'A'), ('c1', '2025-01-03', 'C'), ('c2', '2025-01-02', 'A') AS t(customer_id, day, first_name)""")
    numbers = core.customer_numbers(days)
    plain, _ = core.apply_days(core.empty_history(spark), days, numbers, 1)
    numbered, _ = core.apply_days(core.empty_history(spark), days.join(numbers, "customer_id"), None, 1)
    assert sorted(map(str, numbered.all().collect())) == sorted(map(str, plain.all().collect()))
    assert len({r["customer_surr_id"] for r in numbered.all().collect()}) == 3


def test_monthly_replay_gives_the_full_history(spark, small):
    cols = [c for c in core.HISTORY_COLUMNS if c != "customer_surr_id"]
    replayed, full = q.replay_customer_history(spark, small).select(cols), q.core_customers_scd2(spark, small).select(cols)
    assert sorted(map(str, replayed.collect())) == sorted(map(str, full.collect()))


def test_history_laws(spark, odd):
    history = q.core_customers_scd2(spark, odd)
    assert publish.history_overlaps(history).count() == 0
    assert history.where(F.col("is_active") != F.col("end_dt").isNull()).count() == 0


def test_orders_bind_to_version_in_force(spark, small):
    orders = q.core_orders(spark, small)
    history = q.core_customers_scd2(spark, small)
    joined = orders.join(history.select("customer_surr_id", "customer_id", "start_dt", "end_dt"),
                         ["customer_surr_id", "customer_id"])
    assert joined.count() == orders.count()
    wrong = joined.where((F.col("start_dt") > F.col("order_date"))
                         | (F.col("end_dt").isNotNull() & (F.col("order_date") >= F.col("end_dt"))))
    assert wrong.count() == 0


def test_hierarchy_members_are_names_under_parents(spark, small):
    geo = q.core_geo_hierarchy(spark, small)
    levels = ["market", "region", "country", "state", "city", "address"]
    for level in levels:
        ids = sorted(r[0] for r in geo.where(F.col("level") == level).select("member_id").collect())
        assert ids == list(range(1, len(ids) + 1))
    for child, parent in zip(levels[1:], levels[:-1]):
        c = geo.where(F.col("level") == child)
        p = geo.where(F.col("level") == parent).select(F.col("member_id").alias("parent_id"))
        assert c.join(p, "parent_id", "left_anti").count() == 0
    dup = geo.groupBy("level", "name", "parent_id").count().where("count > 1")
    assert dup.count() == 0


def test_core_layer_publishes_without_orphans(spark, small):
    counts = {r["table_name"]: r["row_count"] for r in q.build_core_layer(spark, small).collect()}
    assert counts["ce_order_items"] == q.fct_sales(spark, small).count()
    assert counts["ce_customers_scd"] == q.core_customers_scd2(spark, small).count()


def test_versions_in_force_on_any_day(spark):
    """Made-up histories, one of them of an account with many versions."""
    from datetime import timedelta
    first = date(2022, 1, 1)
    day = lambda n: first + timedelta(days=n)
    history = [("guest", day(n), day(n + 2) if n < 3998 else None) for n in range(0, 4000, 2)] + [("c", day(5), None)]
    days = [("guest", day(n)) for n in range(4010)] * 2 + [("c", day(4)), ("c", day(5)), ("c", day(900)), ("unknown", day(1))]
    held = core.versions_in_force(spark.createDataFrame(days, "customer_id string, day date"),
                                  spark.createDataFrame(history, "customer_id string, start_dt date, end_dt date"))
    assert "BroadcastNestedLoopJoin" not in held._jdf.queryExecution().executedPlan().toString()
    expected = {("guest", day(n), day(min(n - n % 2, 3998))) for n in range(4010)} | {("c", day(5), day(5)), ("c", day(900), day(5))}
    assert sorted(map(tuple, held.collect())) == sorted(expected)


def test_customer_days_are_gathered_once(spark, small):
    _, day_map = core.build_history(q.staged_rows(spark, small).valid())
    assert day_map.count() > 0
    assert all("core-days" in path for path in day_map.inputFiles())

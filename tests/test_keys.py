import random

from pyspark.sql import functions as F

from martforge.operators import keys
from martforge.operators.keys import (assign_dense_keys, distinct_members, first_per_key, number_subset, packed_texts,
                                      unpacked_texts)
from martforge.operators.lookups import lookup_key
from martforge.operators.prefix import running_sum
from martforge.plans.prepare import POSITION, number_rows
from martforge.schemas import FEED_COLUMNS


def test_dense_keys_are_gap_free_and_follow_order(spark):
    rows = [(i, f"k{random.Random(i).randint(0, 50)}") for i in range(500)]
    df = spark.createDataFrame(rows, "v long, k string").repartition(7)
    out = assign_dense_keys(df, ["k", "v"], "n", num_partitions=5).collect()
    got = sorted((r["n"], r["k"], r["v"]) for r in out)
    assert [g[0] for g in got] == list(range(1, 501))
    assert [(g[1], g[2]) for g in got] == sorted((k, v) for v, k in rows)


def test_dense_keys_do_not_depend_on_input_partitioning(spark):
    df = spark.range(0, 300).select((F.col("id") * 7 % 300).alias("v"))
    a = {r["v"]: r["n"] for r in assign_dense_keys(df.repartition(3), ["v"], "n").collect()}
    b = {r["v"]: r["n"] for r in assign_dense_keys(df.repartition(11), ["v"], "n", start=1).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 301))


def test_subset_keys_follow_parent_order(spark):
    base = assign_dense_keys(spark.range(0, 100).select((99 - F.col("id")).alias("v")), ["v"], "n",
                             num_partitions=6, keep_position="pos")
    sub = number_subset(base.where(F.col("v") % 3 == 0).repartition(5), "pos", "m", start=10)
    got = sorted((r["v"], r["m"]) for r in sub.collect())
    assert got == [(v, 10 + i) for i, v in enumerate(range(0, 100, 3))]


def test_tasks_that_number_a_subset_follow_its_rows(spark, monkeypatch):
    base = assign_dense_keys(spark.range(400).select((399 - F.col("id")).alias("v")), ["v"], "n",
                             num_partitions=20, keep_position="pos")
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 20)
    got = number_subset(base, "pos", "m").select("v", "m", F.spark_partition_id().alias("task")).collect()
    assert sorted((r["v"], r["m"]) for r in got) == [(v, v + 1) for v in range(400)]
    assert len({r["task"] for r in got}) > 4


def test_tasks_that_number_staged_rows_follow_their_number(spark, monkeypatch):
    total = 1000
    staged = spark.range(total).select(F.lit("online").alias("feed"), *[F.col("id").cast("string").alias(c) for c in FEED_COLUMNS],
                                       F.lit("2026-01-01").cast("timestamp_ntz").alias("ta_insert_dt"))
    monkeypatch.setattr(keys, "ROWS_PER_TASK", total // 20)
    numbered = number_rows(staged).select("src_no", F.shiftright(POSITION, 33).alias("task")).collect()
    assert sorted(r["src_no"] for r in numbered) == list(range(1, total + 1))
    assert len({r["task"] for r in numbered}) >= 15


def test_first_per_key_keeps_nulls_of_first_row(spark):
    df = spark.createDataFrame([("p", 3, "late", "s2"), ("p", 1, None, None), ("q", 2, "x", "y"),
                                (None, 5, "n", None)], "k string, o long, a string, b string")
    got = {r["k"]: (r["o"], r["a"], r["b"], r["c"]) for r in first_per_key(df, ["k"], "o", ["a", "b"], "c").collect()}
    assert got == {"p": (1, None, None, 2), "q": (2, "x", "y", 1), None: (5, "n", None, 1)}


def test_distinct_members_null_equal_and_ordered(spark):
    df = spark.createDataFrame([("A", None, 3), ("A", None, 1), ("B", "x", 2), ("a", "x", 4)],
                               "c string, s string, o long")
    got = sorted((r["member_no"], r["c"], r["s"]) for r in distinct_members(df, ["c", "s"], "o", "member_no").collect())
    assert got == [(1, "A", None), (2, "B", "x"), (3, "a", "x")]


def test_lookup_with_hot_key_equals_plain_join(spark):
    # One key holds most rows so that it is looked up through the broadcast side.
    rows = [(i, "hot" if i % 10 else f"k{i % 37}", None if i % 7 == 0 else "z") for i in range(2000)]
    facts = spark.createDataFrame(rows, "id long, k string, z string")
    members = facts.groupBy("k", "z").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("first"))
    members = assign_dense_keys(members, ["first"], "key")
    split = lookup_key(facts, members, ["k", "z"], "key", count_col="rows", null_safe=True, hot_share=0.1)
    plain = lookup_key(facts, members, ["k", "z"], "key", null_safe=True)
    a = sorted((r["id"], r["key"]) for r in split.collect())
    b = sorted((r["id"], r["key"]) for r in plain.collect())
    assert a == b and len(a) == 2000 and all(k is not None for _, k in a)


def test_running_sum_across_blocks(spark):
    rows = [("f", i, i % 3) for i in range(1, 40)] + [("g", i, 1) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "g string, n long, v long")
    out = running_sum(df, "g", "n", "v", "s", inclusive=False, block=4)
    got = {(r["g"], r["n"]): r["s"] for r in out.collect()}
    expect, acc = {}, {}
    for g, n, v in sorted(rows):
        expect[(g, n)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + v
    assert got == expect


def test_packed_texts_sort_like_their_columns_and_come_back_whole(spark):
    texts = [None, "", "\x00", "\x00\x01", "\x01", "\x01\x01", "\x01\x02", "\x02", " ", "a", "a\x00", "a\x01b", "ab", "é", "\U0001f600"]
    rows = [(a, b) for a in texts for b in texts]
    packed = spark.createDataFrame(rows, "a string, b string").repartition(3).select(packed_texts(["a", "b"]).alias("p"))
    got = [tuple(r) for r in packed.orderBy("p").select(*unpacked_texts("p", ["a", "b"])).collect()]
    assert got == sorted(rows, key=lambda r: [(t is not None, (t or "").encode()) for t in r])

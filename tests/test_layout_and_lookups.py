"""Layout, lookups and publishing on small rows made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge import queries as q
from martforge.functions import cleanse
from martforge.operators.lookups import lookup_key
from martforge.plans import publish, storage
from martforge.plans.mart import Mart
from martforge.plans.storage import Catalog, PublishError


def test_hot_keys_are_split_by_the_shuffle(spark):
    rows = spark.range(1000).select(F.col("id"), F.when(F.col("id") < 900, "hot").otherwise(
        F.concat(F.lit("k"), F.col("id") % 50)).alias("k"))
    members = rows.groupBy("k").agg(F.count("*").alias("n")).withColumn("key", F.length("k"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup_key(rows, members, ["k"], "key", count_col="n")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert any("hashpartitioning(k" in line and "_salt" in line for line in plan.splitlines())
        assert found.where("key = length(k)").count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("text,money,quantity,fractional", [
    ("12\n", None, None, False), ("12\r", None, None, False), ("12", Decimal("12.00"), 12, False),
    ("0.0049999999999999999999", Decimal("0.00"), None, True), ("0.005", Decimal("0.01"), None, True),
    ("3.0000000000000000000001", Decimal("3.00"), None, True), ("3.0000000000000000000000", Decimal("3.00"), 3, False),
])
def test_numbers_are_read_whole(spark, text, money, quantity, fractional):
    row = spark.createDataFrame([(text,)], "t string").select(
        cleanse.parse_money("t", T.DecimalType(12, 2))[0], *cleanse.parse_quantity("t")).first()
    assert tuple(row) == (money, quantity, fractional)


def test_a_pinned_reader_never_mixes_builds(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "tables"))
    write = lambda n: {t: (lambda path: spark.range(n).write.parquet(path)) for t in ("a", "b")}
    catalog.publish(write(1))
    read = catalog.pinned()
    first = read("a").count()
    catalog.publish(write(2))
    assert (first, read("b").count(), catalog.read("b").count()) == (1, 1, 2)


def test_a_fact_without_rows_can_be_read(spark, small, tmp_path):
    fact = Mart(q.staged_rows(spark, small)).fct_sales()
    path = str(tmp_path / "fact")
    storage.write_fact(fact.where("false"), path)
    assert storage.read_fact(spark, path).count() == 0
    assert storage.scan_date_range(spark, path, 20240101, 20250101).columns == storage.FACT_COLUMNS


def test_lost_rows_refuse_a_build(spark, small, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "mart"))
    mart = Mart(q.staged_rows(spark, small))
    build = publish.build_mart(mart, catalog)
    staged = mart.staged.cleansed().count()
    publish.validate_mart(catalog, build, staged)
    with pytest.raises(PublishError, match="accounted for"):
        publish.validate_mart(catalog, build, staged + 1)


def test_items_reference_the_products_table(spark, odd):
    products = q.core_products(spark, odd).select("product_id")
    dated = q.staged_rows(spark, odd).valid().where("order_date IS NOT NULL")
    assert q.core_order_items(spark, odd).count() == dated.join(products, "product_id", "left_semi").count()


@pytest.mark.parametrize("stretch", [1, 10**12])
def test_lookups_read_few_files_however_large_the_keys_are(spark, small, tmp_path, stretch):
    fact = q.mart(spark, small).fct_sales()
    for c in storage.LOOKUP_COLUMNS:
        fact = fact.withColumn(c, F.col(c) * F.lit(stretch) + F.col(c) * F.col(c))
    path = str(tmp_path / "fact")
    storage.write_fact(fact, path, files_per_year=12)
    written = storage.read_fact(spark, path).withColumn("file", F.col("_metadata.file_path")).toPandas()
    assert set(written.groupby("sales_year")["file"].nunique()) == {12}
    costs = {r["column_name"]: r for r in storage.lookup_costs(spark, path).collect()}
    bounds = written.groupby("file")
    for c in storage.LOOKUP_COLUMNS:
        values = written[c].unique()
        low, high = bounds[c].min().to_numpy(), bounds[c].max().to_numpy()
        reads = sum(((low <= v) & (v <= high)).sum() for v in values) / len(values)
        needs = written.groupby(c)["file"].nunique().mean()
        assert tuple(costs[c])[1:] == pytest.approx((len(values), len(low), needs, reads))
        assert costs[c]["files_read"] - costs[c]["files_needed"] <= costs[c]["files"] / 2
        found = storage.scan_by_key(spark, path, c, int(values[0]))
        assert found.count() == (written[c] == values[0]).sum() and len(found.inputFiles()) < len(low)
    assert storage.scan_by_key(spark, path, "product_surr_id", -1).count() == 0


def test_lookups_share_one_published_fact(spark, small):
    first = q.scan_by_key(spark, small, "channel", "Offline").inputFiles()
    assert set(first) <= set(q.scan_date_range(spark, small, 20220101, 20280101).inputFiles())

import pytest
from pyspark.sql import functions as F

from martforge import queries as q
from martforge.plans import checks, publish
from martforge.plans.mart import Mart
from martforge.plans.storage import Catalog, PublishError


@pytest.fixture(scope="module", params=["small", "odd"])
def built(request, spark):
    folder = request.getfixturevalue(request.param)
    m = q.mart(spark, folder)
    return folder, m


def _keys(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_union_numbering(spark, built):
    folder, m = built
    rows = m.staged.rows
    n = rows.count()
    assert _keys(rows, "src_no") == list(range(1, n + 1))
    online = rows.where(F.col("feed") == "online")
    assert online.agg(F.max("src_no")).first()[0] == online.count()


def test_staged_rows_balance(spark, built):
    _, m = built
    rec = {r["feed"]: r for r in checks.reconcile_counts(m.staged.cleansed(), m.fct_sales()).collect()}
    assert rec["online"]["balanced"] and rec["offline"]["balanced"]


def test_dense_surrogate_keys(spark, built):
    _, m = built
    for df, col in [(m.dim_product(), "product_surr_id"), (m.dim_customer(), "customer_surr_id"),
                    (m.dim_geography(), "geography_id"), (m.fct_sales(), "sales_id")]:
        keys = _keys(df, col)
        assert keys == list(range(1, len(keys) + 1))


def test_keys_follow_first_appearance(spark, built):
    _, m = built
    firsts = [r["src_no"] for r in m.products.orderBy("product_surr_id").select("src_no").collect()]
    assert firsts == sorted(firsts)
    facts = [r["src_no"] for r in m.fact_with_src.orderBy("sales_id").select("src_no").collect()]
    assert facts == sorted(facts)


def test_integrity_of_the_star(spark, built):
    _, m = built
    assert checks.check_foreign_key(m.fct_sales(), q.fact_references(m)).count() == 0
    for df, col in [(m.dim_date(), "date_id"), (m.dim_store(), "store_id"), (m.dim_cashier(), "cashier_id")]:
        assert checks.check_primary_key(df, [col]).count() == 0
    bad = m.fct_sales().where((F.col("date_id") < 20220101) | (F.col("date_id") >= 20280101))
    assert bad.count() == 0


def test_summary_totals_match_the_fact(spark, built):
    folder, m = built
    from martforge.plans import reports
    summary = reports.star_summary(m.fct_sales(), m.dim_date(), m.dim_product())
    a = summary.agg(F.sum("fact_rows"), F.sum("sales_amount"), F.sum("total_cost")).first()
    b = m.fct_sales().agg(F.count(F.lit(1)), F.sum("sales_amount"), F.sum("total_cost")).first()
    assert tuple(a) == tuple(b)


def test_null_postal_codes_keep_their_facts(spark, built):
    _, m = built
    valid_dated = m.valid.where(F.col("order_date").isNotNull())
    assert m.fct_sales().count() == valid_dated.count()
    assert m.fct_sales().where(F.col("geography_id").isNull()).count() == 0


def test_failed_build_keeps_previous_mart(spark, small, tmp_path):
    m = Mart(q.staged_rows(spark, small))
    catalog = Catalog(spark, str(tmp_path / "mart"))
    first = publish.build_mart(m, catalog)
    before = catalog.read("fct_sales").count()
    with pytest.raises(PublishError):
        publish.build_mart(m, catalog, strict=True)

    def refuse(build):
        raise PublishError("refused by test")
    with pytest.raises(PublishError):
        catalog.publish({"fct_sales": lambda p: m.fct_sales().limit(3).write.parquet(p)}, validate=refuse)
    assert catalog.current_build() == first
    assert catalog.read("fct_sales").count() == before
    second = publish.build_mart(m, catalog)
    assert second > first and catalog.read("dim_product").count() == m.dim_product().count()


def test_partitioned_fact_prunes_years(spark, small, tmp_path):
    from martforge.plans import storage
    m = Mart(q.staged_rows(spark, small))
    path = str(tmp_path / "fact")
    storage.write_fact(m.fct_sales(), path)
    one_year = storage.read_fact(spark, path).where(F.col("sales_year") == 2024)
    assert one_year.count() == m.fct_sales().where((F.col("date_id") >= 20240101) & (F.col("date_id") < 20250101)).count()
    scan = storage.scan_date_range(spark, path, 20240301, 20240401)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sales_year" in plan
    assert scan.count() == m.fct_sales().where((F.col("date_id") >= 20240301) & (F.col("date_id") < 20240401)).count()
    assert storage.scan_date_range(spark, path, 20240301, 20240301).count() == 0
    key = storage.scan_by_key(spark, path, "channel", "Offline")
    assert key.count() == m.fct_sales().where(F.col("channel") == "Offline").count()


def test_combined_checks_find_injected_violations(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    child = spark.createDataFrame([(1,), (3,), (None,), (3,)], "r long")
    keys = {(r["table_name"], r["key"], r["rows"]) for r in
            checks.key_violations({"parent": (parent, ["k"]), "child": (child, ["r"])}).collect()}
    assert ("parent", '{"k":2}', 2) in keys and ("parent", "{}", 1) in keys
    assert ("child", '{"r":3}', 2) in keys and ("child", "{}", 1) in keys
    orphans = [tuple(r) for r in checks.orphan_references([("child.r", child, "r", parent, "k")]).collect()]
    assert orphans == [("child.r", "3", 2)]


def test_lookups_move_row_numbers_and_one_natural_key(spark, built):
    from martforge.plans.mart import resolve_keys
    _, m = built
    keys = resolve_keys(m.valid, m.products, m.customers, m.geography)
    assert keys.columns == ["src_no", "product_surr_id", "customer_surr_id", "geography_id"]
    plain = m.valid.join(m.products.select("product_id", "product_surr_id"), "product_id").join(
        m.customers.select("customer_id", "customer_surr_id"), "customer_id").select("src_no", "product_surr_id", "customer_surr_id")
    assert keys.count() == m.valid.count()
    assert keys.select(plain.columns).exceptAll(plain).count() == 0

"""A published core layer that later batches are brought into."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from martforge import queries as q
from martforge.plans import core, publish
from martforge.plans.storage import Catalog
from martforge.schemas import CORE_TABLES


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_refresh_counts_equal_a_full_build(spark, folder):
    dated = q.staged_rows(spark, folder).valid().where(F.col("order_date").isNotNull())
    full = {name: table.count() for name, table in core.build_core(dated, q.DEFAULT_LOAD_TS).tables(q.DEFAULT_LOAD_TS).items()}
    # A product whose first row in a batch is incomplete is merged batch by batch.
    full["ce_products"] = q.core_products(spark, folder).count()
    full["ce_order_items"] = q.core_order_items(spark, folder).count()
    assert dict(q.refresh_core_incremental(spark, folder).collect()) == full


def test_small_batch_leaves_most_files(spark, small, tmp_path):
    dated = q.staged_rows(spark, small).valid().where(F.col("order_date").isNotNull())
    last = dated.agg(F.max_by("order_id", F.struct("order_date", "order_id"))).first()[0]
    late = F.col("order_id") == last
    lines = dated.where(late).count()
    catalog = Catalog(spark, str(tmp_path / "core"))
    publish.build_core_layer(dated.where(~late), catalog, "2026-01-01 00:00:00", rows_per_bucket=5)
    paths = catalog.tables()
    before = {name: catalog.read(name) for name in CORE_TABLES}
    build = publish.refresh_core_layer(dated.where(late), catalog, "2026-01-02 00:00:00")
    after = catalog.tables()
    for name in CORE_TABLES:
        kept = set(paths[name]) & set(after[name])
        if name in publish.CORE_BUCKETS:
            assert len(paths[name]) > lines >= len(paths[name]) - len(kept) > 0, name
        elif name != "ce_stores":
            assert kept == set(paths[name]), name
    # Known versions keep their key and first load time, also when the batch ends them.
    identity = ["customer_surr_id", "customer_id", "start_dt", "ta_insert_dt"]
    assert not rows_of(before["ce_customers_scd"].select(identity)) - rows_of(catalog.read("ce_customers_scd").select(identity))
    assert catalog.read("ce_orders").count() == dated.select("order_id").distinct().count()
    assert publish.history_overlaps(catalog.read("ce_customers_scd")).count() == 0
    # The same batch isn't applied twice.
    assert publish.refresh_core_layer(dated.where(late), catalog, "2026-01-02 00:00:00") == build
    assert catalog.tables() == after

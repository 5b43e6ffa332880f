import os
import tempfile

from pyspark.sql import functions as F

from martforge.plans.staging import LoadInterrupted, resume, stage_feeds
from martforge.plans.storage import Catalog
from martforge.schemas import ONLINE_COLUMNS, staged_schema
from martforge.sources.staging_store import adopt_staging, read_staging


# Export and staged rows below are made up for the test.
def _row(row_id, name="x"):
    values = {c: f"{c}" for c in ONLINE_COLUMNS}
    values["row_id"] = row_id
    values["product_name"] = name
    return tuple(values[c] for c in ONLINE_COLUMNS)


def _export(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ONLINE_COLUMNS))


def _store(spark, staged_rows):
    root = tempfile.mkdtemp(prefix="staging-")
    base = os.path.join(root, "base")
    spark.createDataFrame(staged_rows, staged_schema("online")).write.parquet(base)
    store = Catalog(spark, os.path.join(root, "tables"))
    adopt_staging(store, {"online": base})
    return store


def test_incremental_rules(spark):
    from datetime import datetime
    staged = [_row("1") + (datetime(2026, 1, 5),)]
    store = _store(spark, staged)
    export = _export(spark, [_row("1", "changed"), _row("2"), _row("2"), _row("3", "a"), _row("3", "b"),
                             _row(None), _row(None)])
    added = stage_feeds({"online": export}, store, "2026-02-01 00:00:00")["online"]
    got = sorted((r["row_id"] or "", r["product_name"]) for r in added.collect())
    # known row_id ignored, identical rows once, different contents both, NULL row_id loads
    assert got == [("", "x"), ("2", "x"), ("3", "a"), ("3", "b")]
    assert {r["ta_insert_dt"] for r in added.collect()} == {datetime(2026, 2, 1)}
    # Running the same load again changes nothing; a new load adds only NULL row_ids.
    stage_feeds({"online": export}, store, "2026-02-01 00:00:00")["online"]
    assert read_staging(store, "online").count() == 5
    again = stage_feeds({"online": export}, store, "2026-02-08 00:00:00")["online"]
    assert [r["row_id"] for r in again.collect()] == [None]


def test_stopped_load_is_invisible_and_resumes(spark):
    from datetime import datetime
    store = _store(spark, [_row("1") + (datetime(2026, 1, 5),)])
    exports = {"online": _export(spark, [_row("1"), _row("2"), _row("4")])}

    def stop(step):
        if step == "online:written":
            assert read_staging(store, "online").count() == 1
            raise LoadInterrupted(step)

    added = resume(exports, store, "2026-02-01 00:00:00", [stop, stop])
    assert added == {"online": 2}
    assert sorted(r["row_id"] for r in read_staging(store, "online").collect()) == ["1", "2", "4"]


def test_same_row_id_in_other_feed_does_not_count(spark, small):
    from martforge import queries as q
    new = q.load_new_rows(spark, small)
    online_staged = q._staged(spark, small, "online").select("row_id").distinct()
    clash = new.where(F.col("feed") == "online").join(online_staged, "row_id")
    assert clash.count() == 0
    assert new.where(F.col("row_id").isNull()).count() == (
        q._export(spark, small, "online").where(F.col("row_id").isNull()).count()
        + q._export(spark, small, "offline").where(F.col("row_id").isNull()).count())

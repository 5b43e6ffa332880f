"""Corrections of the source brought into staging.

The insert-only loads ignore a line that was corrected after it was staged.
This job makes staging hold what the export says about each line that both know.
Contents are compared by digest, so only keys and digests are shuffled.  A staging
table is a list of files: those that hold a retired row are written anew
without it, all others stay as they are.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.keys import content_digest
from martforge.plans.storage import Catalog
from martforge.schemas import feed_columns, staged_schema
from martforge.session import checkpoint, new_run_id
from martforge.sources.staging_store import staged_name

_REPORT = "feed string, action string, row_id string, order_id string, ta_insert_dt timestamp_ntz"


def _place() -> F.Column:
    """Where a staged row lies: its file and its number there."""
    return F.struct("_metadata.file_path", "_metadata.row_index").alias("place")


def _path(uri: str) -> str:
    """A file's path as a reader takes it; Spark gives local ones with one slash or three."""
    return unquote(uri).replace("file:///", "file:/")


def differing_contents(export: DataFrame, staged: DataFrame, feed: str) -> DataFrame:
    """Contents that staging holds, lacks or repeats against the export, for row_ids that both have.

    Returns ``row_id``, ``content`` (digest), ``sent`` (whether the export has
    it) and ``first``: load time and place of the earliest staged row with it.
    """
    content = content_digest(feed_columns(feed)).alias("content")
    sent = export.where("row_id IS NOT NULL").select("row_id", content).distinct().withColumn("sent", F.lit(True))
    held = staged.where("row_id IS NOT NULL").select("row_id", content, F.struct("ta_insert_dt", _place()).alias("at"))
    held = held.groupBy("row_id", "content").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    both = sent.join(held, ["row_id", "content"], "full")
    settled = F.col("sent").isNotNull() & (F.col("rows") == 1)
    differ = both.groupBy("row_id").agg(F.count("sent").alias("n_sent"), F.count("first").alias("n_held"),
                                        F.count_if(~F.coalesce(settled, F.lit(False))).alias("open"))
    differ = differ.where("n_sent > 0 AND n_held > 0 AND open > 0").select("row_id")
    return both.join(differ, "row_id", "left_semi").select("row_id", "content", F.coalesce("sent", F.lit(False)).alias("sent"), "first")


def _correct_feed(catalog: Catalog, export: DataFrame, feed: str, load_ts: str) -> tuple[dict, dict, DataFrame | None]:
    """Paths, writers and report of one feed; the report is None if there is nothing to correct."""
    spark, name, columns = catalog.spark, staged_name(feed), feed_columns(feed)
    read = lambda *paths: spark.read.schema(staged_schema(feed)).parquet(*paths)
    staged = read(*catalog.paths(name))
    contents = checkpoint(differing_contents(export, staged, feed), "differing-contents")
    if not contents.limit(1).count():
        return {}, {}, None
    # Staged rows that the export doesn't have, or has once where staging repeats them.
    held = staged.where("row_id IS NOT NULL").select("row_id", content_digest(columns).alias("content"), _place())
    retired = checkpoint(held.join(contents.where("first IS NOT NULL"), ["row_id", "content"]).where(
        "NOT sent OR place != first.place").select("place"), "retired")
    touched = [_path(r["file"]) for r in retired.select(F.col("place.file_path").alias("file")).distinct().collect()]
    missing = contents.where("first IS NULL").select("content")
    added = export.where("row_id IS NOT NULL").withColumn("content", content_digest(columns)).join(missing, "content", "left_semi")
    added = added.select(*columns).distinct().withColumn("ta_insert_dt", F.lit(load_ts).cast("timestamp_ntz"))
    added = checkpoint(added, "added")  # staging and the report read it; finding it shuffles the whole export
    fields = [*columns, "ta_insert_dt"]
    corrected, history = added, None
    paths = {name: catalog.paths(name)}
    if touched:
        opened = read(*touched).select(*fields, _place())
        corrected = opened.join(retired, "place", "left_anti").select(*fields).unionByName(added)
        history = opened.join(retired, "place", "left_semi").select(*fields)
        paths[name] = sorted({_path(f) for f in staged.inputFiles()} - set(touched))
    writers = {name: lambda path: corrected.write.mode("overwrite").parquet(path)}
    report = lambda rows, action: rows.select(F.lit(feed).alias("feed"), F.lit(action).alias("action"), "row_id", "order_id", "ta_insert_dt")
    changes = report(added, "added")
    if history is not None:
        retired_at = history.withColumn("retired_at", F.lit(load_ts).cast("timestamp_ntz"))
        writers[f"{feed}_history"] = lambda path: retired_at.write.mode("overwrite").parquet(path)
        changes = changes.unionByName(report(history, "retired"))
    return paths, writers, changes


def apply_corrections(catalog: Catalog, exports: dict[str, DataFrame], load_ts: str) -> DataFrame:
    """Makes staging hold the exports' rows for every row_id that both have; returns what was retired and added.

    Retired rows go to ``online_history`` and ``offline_history`` with all their
    columns.  Both feeds are committed together.  Rows without row_id, only staged
    or only exported take no part.  A second run finds nothing to do.  The mart
    needs a new build afterwards.
    """
    build = new_run_id()
    paths, writers, reports = {}, {}, []
    for feed, export in exports.items():
        own_paths, own_writers, report = _correct_feed(catalog, export, feed, load_ts)
        paths |= own_paths
        writers |= own_writers
        reports += [report] if report is not None else []
    if not reports:
        return catalog.spark.createDataFrame([], _REPORT)
    changes = reports[0] if len(reports) == 1 else reports[0].unionByName(reports[1])
    writers["corrections"] = lambda path: changes.write.mode("overwrite").parquet(path)
    catalog.publish(writers, build_id=build, paths=paths, added=[n for n in writers if n not in paths])
    return catalog.spark.read.schema(_REPORT).parquet(catalog.data_path("corrections", build))

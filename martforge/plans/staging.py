"""Incremental staging loads.

A load keeps the export rows whose row_id the feed's staging table does not
hold yet (a NULL row_id never matches, so such rows load every time),
removes identical rows, stamps the batch with one load time and appends it.
Rows already staged are never changed: a corrected export row for a known
row_id is ignored here, reported by the change detection, and brought in by
:mod:`martforge.plans.corrections`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martforge.plans.exports import new_rows
from martforge.plans.storage import Catalog
from martforge.schemas import feed_columns
from martforge.sources.staging_store import load_id_for, load_writer, read_load, read_staging, staged_name


class LoadInterrupted(RuntimeError):
    """Raised by an interruption hook to stop a load part-way."""


def new_batch(export: DataFrame, staged: DataFrame, feed: str) -> DataFrame:
    """Distinct export rows with a row_id not yet staged (or NULL)."""
    cols = feed_columns(feed)
    return new_rows(export.select(*cols), staged, distinct=True)


def load_writers(exports: dict[str, DataFrame], store: Catalog, load_ts: str,
                 interrupt: Callable[[str], None] | None = None) -> dict[str, Callable[[str], None]]:
    """By staging table, what writes its new rows.  ``interrupt`` is told of each one written."""
    def writer(feed: str) -> Callable[[str], None]:
        write = load_writer(new_batch(exports[feed], read_staging(store, feed), feed), feed, load_ts)

        def run(path: str) -> None:
            write(path)
            if interrupt:
                interrupt(f"{feed}:written")
        return run
    return {staged_name(feed): writer(feed) for feed in exports}


def stage_feeds(exports: dict[str, DataFrame], store: Catalog, load_ts: str,
                interrupt: Callable[[str], None] | None = None) -> dict[str, DataFrame]:
    """Load several feeds with one load time and return the rows added to each.

    All feeds are committed in one entry.  Idempotent per load time: a committed
    load is not repeated, and a stopped one is redone from staging as committed.
    """
    # Loads of other feeds at the same time are loads of their own.
    load_id = "-".join([load_id_for(load_ts), *exports])
    if not store.has(load_id):
        writers = load_writers(exports, store, load_ts, interrupt)
        store.publish(writers, build_id=load_id, added=writers.keys())
    return {feed: read_load(store, feed, load_id) for feed in exports}


def resume(exports: dict[str, DataFrame], store: Catalog, load_ts: str,
           attempts: list[Callable[[str], None] | None]) -> dict[str, int]:
    """Run a load until it completes, restarting after each interruption.

    Returns rows added per feed, counted on the committed tables.
    """
    before = {feed: read_staging(store, feed).count() for feed in exports}
    for hook in attempts + [None]:
        try:
            stage_feeds(exports, store, load_ts, hook)
            break
        except LoadInterrupted:
            continue
    return {feed: read_staging(store, feed).count() - before[feed] for feed in exports}

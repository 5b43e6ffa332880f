"""Sharing one materialized snapshot of staging between jobs of a session.

Numbering and cleansing the staged rows is the most expensive common step of
nearly every job.  Jobs of one Spark application that read the same staging
files share the checkpointed result instead of rebuilding it.  The key is
the list of input files (with sizes and modification times where the files
are local), so any change to the staging tables (an appended load, a
rewritten file) makes a new snapshot.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from martforge.session import local_path

_SHARED: dict[tuple, Any] = {}
_LIMIT = 8


def file_state(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, size, mtime) of every local file under ``paths``.

    For other file systems the key is the table's file listing: Spark writes
    new file names for every append or rewrite, so any change shows there.
    """
    state = []
    for path in paths:
        local = local_path(path)
        if local and os.path.isdir(local):
            for root, _, files in os.walk(local):
                for name in sorted(files):
                    full = os.path.join(root, name)
                    st = os.stat(full)
                    state.append((full, st.st_size, st.st_mtime_ns))
        elif local and os.path.exists(local):
            st = os.stat(local)
            state.append((local, st.st_size, st.st_mtime_ns))
        else:
            state.extend((f, -1, -1) for f in sorted(spark.read.parquet(path).inputFiles()))
    return tuple(state)


def shared(spark: SparkSession, kind: str, paths: list[str], build: Callable[[], Any]) -> Any:
    """The object built by ``build`` for this application and input state."""
    key = (spark.sparkContext.applicationId, kind, file_state(spark, paths))
    if key not in _SHARED:
        if len(_SHARED) >= _LIMIT:
            _SHARED.pop(next(iter(_SHARED)))
        _SHARED[key] = build()
    return _SHARED[key]

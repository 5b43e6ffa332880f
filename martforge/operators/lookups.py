"""Lookups of surrogate keys, split by key heat.

A fact row finds its dimension member by an equi join on the natural key.
One key may carry a large share of the rows (a guest account, a best
seller), and a shuffle join would send all of them to one task.  The lookup
therefore runs in one pass with two joins:

1. Members holding more than a share of all rows are few by construction
   (at most ``1 / hot_share``); they are broadcast and resolve their rows.
2. The remaining join carries an extra key ``_salt``: 0 for cold rows and on
   every member, a row hash for rows already resolved.  The members' 0 is
   computed from their key, because the optimizer would turn a constant into a
   filter and leave the join on the natural key alone.  Resolved rows are
   spread over all tasks by that hash and match nothing, so no task receives
   a hot key's rows.

Spark still chooses broadcast or sort-merge for step 2 from the member
table's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_members(members: DataFrame, count_col: str, hot_share: float, total_rows: int | None = None) -> DataFrame:
    """Members holding more than ``hot_share`` of ``total_rows``.

    ``total_rows`` must be at least the sum of the counts (it is summed from
    the members if not given).  There can be at most ``1 / hot_share`` hot
    members, which bounds the size of what is broadcast.
    """
    total = total_rows if total_rows is not None else (members.agg(F.sum(count_col).alias("t")).first()["t"] or 0)
    threshold = max(1.0, total * hot_share)
    return members.where(F.col(count_col) > F.lit(threshold))


def _equal(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], null_safe: bool) -> Column:
    cond = None
    for lc, rc in pairs:
        term = left[lc].eqNullSafe(right[rc]) if null_safe else (left[lc] == right[rc])
        cond = term if cond is None else cond & term
    return cond


def _prefixed(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    for c in cols:
        df = df.withColumnRenamed(c, prefix + c)
    return df


def lookup_key(rows: DataFrame, members: DataFrame, on: Sequence[str], key: str,
               count_col: str | None = None, null_safe: bool = False,
               hot_share: float | None = None, total_rows: int | None = None) -> DataFrame:
    """Left-join ``rows`` to ``members`` on ``on`` and add column ``key``.

    ``count_col`` names the members' row counts and turns on the heat split;
    ``total_rows`` (an upper bound of their sum) saves a pass to sum them.
    ``null_safe`` makes NULL match NULL on every key column.
    """
    on = list(on)
    dim = _prefixed(members.select(*on, key), on, "_m_")
    if count_col is None:
        joined = rows.join(dim, _equal(rows, dim, [(c, "_m_" + c) for c in on], null_safe), "left")
        return joined.drop(*["_m_" + c for c in on])
    spark = rows.sparkSession
    share = hot_share or 1.0 / (2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    hot = _prefixed(hot_members(members.select(*on, key, count_col), count_col, share, total_rows)
                    .select(*on, F.col(key).alias("_hot_key")), on, "_h_")
    tagged = rows.join(F.broadcast(hot), _equal(rows, hot, [(c, "_h_" + c) for c in on], null_safe), "left")
    tagged = tagged.drop(*["_h_" + c for c in on])
    spread = F.xxhash64(*[F.col(c) for c in rows.columns])
    tagged = tagged.withColumn(
        "_salt", F.when(F.col("_hot_key").isNull(), F.lit(0).cast("long"))
        .otherwise(F.when(spread == 0, F.lit(1).cast("long")).otherwise(spread)))
    cold = dim.withColumn("_m__salt", F.pmod(F.xxhash64(key), F.lit(1)))
    cond = _equal(tagged, cold, [(c, "_m_" + c) for c in on], null_safe) & (tagged["_salt"] == cold["_m__salt"])
    joined = tagged.join(cold, cond, "left")
    return (joined.withColumn(key, F.coalesce(F.col("_hot_key"), F.col(key)))
            .drop("_hot_key", "_salt", "_m__salt", *["_m_" + c for c in on]))

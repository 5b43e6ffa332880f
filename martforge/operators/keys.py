"""Dense keys, first rows per key and distinct members.

``assign_dense_keys`` numbers rows 1..N without gaps in a given order and
stands in for identity columns.  A window without a partition would pull
every row into one task, and ``monotonically_increasing_id`` alone leaves
gaps.  Instead the rows are range-partitioned on the order, sorted inside
each partition and given a per-partition position; the only data that meets
in one place is the table of per-partition counts, one row per partition,
which is small enough to read on the driver by construction.
The positions are frozen by writing them with the rows, because range
boundaries are sampled and could move if the plan ran twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
ROWS_PER_TASK = 150_000  # wide rows that one task sorts without spilling, about 150 MB


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def content_digest(columns: Sequence[str]) -> Column:
    """A digest of a row's whole content; a missing field differs from an empty one."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def packed_texts(columns: Sequence[str]) -> Column:
    """Text columns as one text that sorts like them in turn, a missing value first.

    A wide row is shuffled and sorted in about half the space this way.  Texts
    are parted by the smallest character; where a text itself holds one of the
    two smallest, the second one marks it.
    """
    def marked(text: Column) -> Column:
        text = F.replace(text, F.lit("\x01"), F.lit("\x01\x02"))
        return F.concat(F.lit("\x01"), F.replace(text, F.lit("\x00"), F.lit("\x01\x01")))
    return F.array_join(F.transform(F.array(*columns), lambda text: F.coalesce(marked(text), F.lit(""))), "\x00")


def unpacked_texts(packed: str, columns: Sequence[str]) -> list[Column]:
    """The columns that ``packed_texts`` made one text of."""
    def plain(text: Column) -> Column:
        text = F.replace(F.substring(text, 2, 2 ** 31 - 1), F.lit("\x01\x01"), F.lit("\x00"))
        return F.replace(text, F.lit("\x01\x02"), F.lit("\x01"))
    texts = F.transform(F.split(packed, "\x00"), lambda text: F.when(text != "", plain(text)))
    return [texts[i].alias(c) for i, c in enumerate(columns)]


def tasks_for(df: DataFrame) -> int:
    """How many tasks should sort ``df``, which must be cheap to count.

    At least as many as the session's shuffles have; more where a task would
    otherwise get so many rows that its sort spills to disk.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-df.count() // ROWS_PER_TASK))


def _offsets(positions: DataFrame, mid_col: str) -> Column:
    """Offset of each partition's first row, as a lookup by partition index.

    The counts table has one row per partition, so it is small enough to be
    read on the driver by construction.
    """
    part = F.shiftright(F.col(mid_col), _POSITION_BITS)
    counts = {r["_part"]: r["_n"] for r in
              positions.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, running = [], 0
    for index in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(index, 0)
    if not offsets:
        return F.lit(None).cast("bigint")
    return F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))


def assign_dense_keys(df: DataFrame, order_by: Sequence[str | Column], key: str,
                      start: int | Column = 1, num_partitions: int | None = None,
                      then: Callable[[DataFrame], DataFrame] | None = None,
                      keep_position: str | None = None) -> DataFrame:
    """Add ``key`` numbering the rows start, start+1, ... in ``order_by`` order.

    The order should be total (ties get arbitrary but distinct numbers).
    The rows are range-partitioned and sorted, each row's position
    (partition index and index inside it) is stored with the materialized
    table, and the key is computed from the stored position and the
    per-partition offsets, so it does not depend on how the table is read
    back.  ``then`` is a projection applied after the sort and stored in the
    same table, so expensive per-row work runs once.  ``keep_position``
    keeps the stored position under that name for ``number_subset``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _as_columns(order_by)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    if then is not None:
        ranged = then(ranged)
    stored = checkpoint(ranged.withColumn("_mid", F.monotonically_increasing_id()), "dense-keys")
    local = F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = stored.withColumn(key, (_offsets(stored.select("_mid"), "_mid") + local + start_col).cast("bigint"))
    if keep_position:
        return out.withColumnRenamed("_mid", keep_position)
    return out.drop("_mid")


def number_subset(df: DataFrame, position: str, key: str, start: int = 1) -> DataFrame:
    """Number a subset of rows of a table keyed by ``assign_dense_keys``.

    ``position`` is the stored position kept by ``keep_position``.  The
    subset keeps the parent's order: rows are ranked inside each original
    range partition (a window over one partition's rows) and shifted by the
    subset's own per-partition offsets.
    """
    part = F.shiftright(F.col(position), _POSITION_BITS)
    w = Window.partitionBy(part).orderBy(F.col(position))
    offset = _offsets(df.select(position), position)
    tasks = tasks_for(df.select(position))
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(tasks, part)
    return df.withColumn(key, (offset + F.row_number().over(w) - 1 + F.lit(start)).cast("bigint"))


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str],
                  count_col: str | None = None) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order_col``.

    NULL keys group together, as a plain ``groupBy`` does.  The aggregate is
    split into a map-side partial and a final step, so a key holding a large
    share of the rows is combined before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in value_cols])
    aggs = [F.min(order_col).alias(order_col), F.min_by(packed, F.col(order_col)).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(order_col)] + [F.col(f"_first.{c}").alias(c) for c in value_cols]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order_col``."""
    packed = F.struct(*[F.col(c) for c in value_cols])
    out = df.groupBy(*keys).agg(F.max(order_col).alias(order_col), F.max_by(packed, F.col(order_col)).alias("_last"))
    return out.select(*[F.col(k) for k in keys], F.col(order_col),
                      *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def distinct_members(df: DataFrame, cols: Sequence[str], order_col: str, key: str,
                     count_col: str | None = None) -> DataFrame:
    """Distinct value tuples of ``cols`` numbered 1..N by first appearance.

    NULLs compare equal.  The first appearance is the smallest ``order_col``.
    """
    aggs = [F.min(order_col).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    members = df.groupBy(*cols).agg(*aggs)
    return assign_dense_keys(members, ["_first"], key).drop("_first")

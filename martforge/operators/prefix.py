"""Running sums over ordered lines of many files, without hot groups.

A running sum per file ordered by line number is a window partitioned by
file, which would put a whole file in one task.  Lines are instead cut into
fixed blocks: block totals are summed per file over a table with one row
per block, and inside a block the window sees at most ``block`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def running_sum(df: DataFrame, group: str, order: str, value: str, out: str,
                inclusive: bool = True, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = sum of ``value`` over earlier rows of the same group.

    ``order`` must be a non-negative integer column; with ``inclusive`` the
    current row counts too.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / block))
    totals = blocked.groupBy(group, "_blk").agg(F.sum(value).alias("_bt"))
    before = totals.withColumn(
        "_boff", F.coalesce(F.sum("_bt").over(Window.partitionBy(group).orderBy("_blk")
                                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_bt")
    end = 0 if inclusive else -1
    inner = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = blocked.withColumn("_loc", F.coalesce(F.sum(value).over(inner), F.lit(0)))
    return (local.join(before, [group, "_blk"])
            .withColumn(out, F.col("_boff") + F.col("_loc"))
            .drop("_blk", "_boff", "_loc"))

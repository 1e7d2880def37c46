"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` depends on partitioning.  Instead the rows
are written once, sorted into ranges of the ordering columns and numbered
within their range on the way; the ranges' sizes become running offsets.
The result equals a plain ``row_number()`` over the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import stored


def assign_dense_keys(
    df: DataFrame, order_cols: Sequence[str], key_name: str, offset: int = 0, ranges: int | None = None
) -> DataFrame:
    """Add ``key_name`` = offset + 1, 2, 3 ... following ``order_cols`` ascending.

    ``order_cols`` must identify rows uniquely and hold no NULLs, so the
    numbering is deterministic.  ``ranges`` defaults to the session's number
    of shuffle partitions.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(ranges, *order_cols).sortWithinPartitions(*order_cols)
    # The id holds the range in its upper 31 bits and the row's place in the range, from 0, in the lower 33.
    rows = stored(ordered.withColumn("_id", F.monotonically_increasing_id()), "keys")
    rows = rows.withColumn("_range", F.shiftright("_id", 33))
    # One row per range.
    running = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before")
    )
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (
        rows.join(F.broadcast(offsets), "_range")
        .withColumn(key_name, (F.lit(offset) + F.col("_before") + place).cast("bigint"))
        .drop("_id", "_range", "_before")
    )

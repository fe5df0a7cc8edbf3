"""Consecutive positions in a global sort order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, the table is range-partitioned and sorted by the order keys (Spark's
``orderBy``), each row is tagged with its partition and its index inside the
partition, and the partition sizes (one number per partition) are turned into
starting offsets. The sorted, tagged rows are written once to the given
location, so both the sizes and the final positions are read from the same
stable files.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_with_positions(
    df: DataFrame, order: Sequence[Column], path: str, col: str = "position", mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` sorted by ``order`` to ``path`` and return it with 1-based positions.

    ``mode="overwrite"`` replaces an earlier table at ``path``.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
    )
    tagged.write.mode(mode).parquet(path)
    stored = df.sparkSession.read.parquet(path)
    local = F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    sizes = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    # one row per partition of the sort: small by construction
    positioned = stored.join(F.broadcast(offsets), "__part").withColumn(
        col, (F.col("__offset") + local + F.lit(1)).cast("bigint")
    )
    return positioned.drop("__part", "__mono", "__offset")

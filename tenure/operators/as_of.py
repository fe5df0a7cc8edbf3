"""Running totals of a group as of many points in time.

Each asked time would meet all earlier entries of its group in a join, which for a
busy group grows with the square of its size. Here changes and questions are laid
on one time line per group instead. The line is cut into slices; sums per slice
give what each slice starts with, and running totals inside a slice do the rest,
so that a busy group is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_DAYS = 7


def totals_before(
    asked: DataFrame, changes: DataFrame, group: str, at: str, values: Sequence[str], slice_days: int = SLICE_DAYS
) -> DataFrame:
    """``asked`` with the sums of ``values`` over the group's ``changes`` before ``at``, not at that very time.

    A null group has no changes, so its sums are 0; neither has a null time.
    Columns of ``asked`` named as the values are replaced.
    """
    asked = asked.drop(*values)
    changes = changes.where(F.col(group).isNotNull() & F.col(at).isNotNull())
    key = [F.col(group).alias("g"), F.col(at).alias("t")]
    line = changes.select(*key, F.lit(None).alias("row"), *[F.col(v).cast("long").alias(v) for v in values]).unionByName(
        asked.select(*key, F.struct(*asked.columns).alias("row"), *[F.lit(0).cast("long").alias(v) for v in values])
    ).withColumn("slice", F.floor(F.unix_micros("t") / F.lit(slice_days * 86_400_000_000)))
    earlier = Window.partitionBy("g").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = line.groupBy("g", "slice").agg(*[F.sum(v).alias(v) for v in values]).select(
        F.col("g").alias("g0"), F.col("slice").alias("slice0"), *[F.sum(v).over(earlier).alias(f"{v}0") for v in values]
    )
    # at equal times questions come first
    inside = Window.partitionBy("g", "slice").orderBy("t", F.col("row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    answered = line.select("g", "slice", "row", *[F.sum(v).over(inside).alias(v) for v in values]).where("row is not null")
    same = F.col("g").eqNullSafe(F.col("g0")) & F.col("slice").eqNullSafe(F.col("slice0"))
    return answered.join(starts, same).select(
        "row.*", *[(F.col(v) + F.coalesce(f"{v}0", F.lit(0))).alias(v) for v in values]
    )

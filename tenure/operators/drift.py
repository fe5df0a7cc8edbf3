"""How far the features of each group of rows are from those of a reference set.

Rows are counted once by group and value. Running totals over these counts give
the cumulative distributions, range by range, so no task holds all values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.quantiles import running_totals


def numeric_drift(rows: DataFrame, group: str, reference: str, features: Sequence[str]) -> DataFrame:
    """``group``, ``feature`` and ``distance``: the greatest gap between two cumulative distributions.

    One is that of the group, the other that of all rows whose boolean column
    ``reference`` is true. Missing values are left out; a feature without values
    on either side has no row.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    counts = (
        rows.select(F.col(group).alias("g"), F.col(reference).alias("r"), F.inline(pairs)).where("value is not null")
        .groupBy("g", "feature", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if("r").alias("known"))
        .withColumn("member", F.struct("feature", "g"))
    )
    known = running_totals(counts, "feature", "value", "known").where("rows > 0").select(
        F.col("k").alias("feature"), "x", (F.col("end") / F.col("rows")).alias("upto"),
        ((F.col("end") - F.col("n")) / F.col("rows")).alias("below"),
    )
    # between two values of the group its distribution is flat, so the gap is greatest beside one of them
    upto, below = F.col("end") / F.col("rows"), (F.col("end") - F.col("n")) / F.col("rows")
    return (
        running_totals(counts, "member", "value", "n").withColumn("feature", F.col("k.feature")).join(known, ["feature", "x"])
        .groupBy(F.col("k.g").alias(group), "feature")
        .agg(F.max(F.greatest(F.abs(upto - F.col("upto")), F.abs(below - F.col("below")))).alias("distance"))
    )


def category_drift(rows: DataFrame, group: str, reference: str, feature: str) -> DataFrame:
    """``group``, ``feature`` and ``distance``: half the sum of the differences in share, null being a category."""
    counts = rows.groupBy(F.col(group).alias("g"), F.struct(feature).alias("c")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(reference).alias("known")
    )
    sizes = counts.groupBy("g").agg(F.sum("n").alias("size"))
    known = counts.groupBy("c").agg(F.sum("known").alias("known"))
    total = known.agg(F.sum("known").alias("total")).where("total > 0")
    shares = known.crossJoin(F.broadcast(total)).select("c", (F.col("known") / F.col("total")).alias("share"))  # one total
    # the shares of both sides add up to 1, so what they have in common tells how much differs
    return (
        counts.drop("known").join(sizes, "g").join(shares, counts["c"].eqNullSafe(shares["c"]))
        .groupBy(F.col("g").alias(group))
        .agg((1 - F.sum(F.least(F.col("n") / F.col("size"), "share"))).alias("distance"))
        .select(group, F.lit(feature).alias("feature"), F.greatest("distance", F.lit(0.0)).alias("distance"))
    )

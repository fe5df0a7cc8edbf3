"""Exact quantiles of very many distinct values, without one task that holds them all.

Values come with their frequencies. A sketch cuts them into ranges of about the
same number of distinct values; the sizes of the ranges, a few hundred numbers,
give the rank at which each range starts; and running totals inside a range give
the ranks of its values. Each range is a task of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def running_totals(counts: DataFrame, key: str, value: str, n: str, ranges: int = RANGES) -> DataFrame:
    """For each key ``k`` and value ``x``: ``n``, the total ``end`` up to it, and the key's total ``rows``.

    ``counts`` has one or more rows for each key and value, with their frequency
    ``n``; nulls are left out. There are few keys.
    """
    each = counts.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("k"), F.col(value).cast("double").alias("x")).agg(
        F.sum(n).alias("n")
    )
    steps = [i / ranges for i in range(1, ranges)]
    edges = each.groupBy("k").agg(F.percentile_approx("x", steps, 10 * ranges).alias("edges"), F.sum("n").alias("rows"))
    # one row per key
    placed = each.join(F.broadcast(edges), "k").withColumn(
        "range", F.size(F.filter("edges", lambda e: e < F.col("x")))
    ).drop("edges")
    sizes = placed.groupBy("k", "range").agg(F.sum("n").alias("size"))
    earlier = Window.partitionBy("k").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("k", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("k", "range").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(F.broadcast(starts), ["k", "range"]).select(
        "k", "x", "n", "rows", (F.col("start") + F.sum("n").over(inside)).alias("end")
    )


def quantiles(counts: DataFrame, key: str, value: str, n: str, at: Sequence[float], ranges: int = RANGES) -> DataFrame:
    """``key`` and ``quantiles``: for each q of ``at`` the value at place q * (rows - 1), counted from 0.

    Between two places the values are interpolated linearly. ``counts`` has one
    or more rows for each key and value, with their frequency ``n``; nulls are
    left out, and a key without values has no row. There are few keys.
    """
    ranked = running_totals(counts, key, value, n, ranges)
    found = []
    for i, q in enumerate(at):
        place = F.lit(float(q)) * (F.col("rows") - 1)
        for name, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            holds = (F.col("end") - F.col("n") <= rank) & (rank < F.col("end"))
            found.append(F.max(F.when(holds, F.col("x"))).alias(f"{name}{i}"))
    ends = ranked.groupBy("k", "rows").agg(*found)
    out = []
    for i, q in enumerate(at):
        place, low, high = F.lit(float(q)) * (F.col("rows") - 1), F.col(f"low{i}"), F.col(f"high{i}")
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        out.append(F.when(low == high, low).otherwise(between))
    return ends.select(F.col("k").alias(key), F.array(*out).alias("quantiles"))

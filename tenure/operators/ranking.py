"""Position of each event within its entity's history, safe for very active entities.

A plain ``row_number()`` over ``partitionBy(entity)`` sends all events of one
entity to one task. When a single bot account holds a large share of all
events, that task sorts a large share of the table alone.

:func:`rank_events` splits each entity's history into time slices (30 days by
default). It counts events per (entity, slice), turns the counts into running
offsets on that small table, and numbers events inside each slice, so the big
sort is spread over (entity, slice) keys. The previous event's time, needed for
gaps, comes from the previous slice's last event when a slice starts.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.time import MICROS_PER_DAY


def epoch_like(df: DataFrame, ts: str) -> Column:
    """The start of 1970 in the type of column ``ts``."""
    if isinstance(df.schema[ts].dataType, T.TimestampNTZType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_seconds(F.lit(0))


def order_columns(ts: str, tiebreak: Sequence[str]) -> list[Column]:
    """Event order: time, then tie-breakers, each ascending with nulls last."""
    return [F.col(ts).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def rank_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    order: Sequence[Column],
    rank_col: str = "rank",
    count_col: str | None = None,
) -> DataFrame:
    """1-based position of each row within ``keys`` in ``order``, spread over slices.

    ``slice_expr`` must be monotonic in ``order`` (a row in a lower slice comes
    first). Rows are numbered inside each (keys, slice) group and shifted by the
    sizes of the group's earlier slices, computed on the small table of slice
    sizes. A large group is therefore sorted by many tasks, not one.
    """
    keys = list(keys)
    sliced = df.withColumn("__slice", slice_expr)
    sizes = sliced.groupBy(*keys, "__slice").agg(F.count(F.lit(1)).alias("__n"))
    by_group = Window.partitionBy(*keys).orderBy(F.col("__slice").asc_nulls_last())
    offsets = sizes.select(
        *keys,
        "__slice",
        F.coalesce(
            F.sum("__n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(*keys)).alias("__total"),
    )
    in_slice = Window.partitionBy(*keys, "__slice").orderBy(*order)
    out = sliced.join(offsets, on=[*keys, "__slice"], how="inner").withColumn(
        rank_col, (F.row_number().over(in_slice) + F.col("__offset")).cast("bigint")
    )
    if count_col:
        out = out.withColumn(count_col, F.col("__total").cast("bigint"))
    return out.drop("__slice", "__offset", "__total")


def rank_events(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    rank_col: str = "rank",
    count_col: str | None = None,
    prev_col: str | None = None,
    slice_span: timedelta = timedelta(days=30),
) -> DataFrame:
    """Add the 1-based position of each row within ``keys`` ordered by ``ts`` then ``tiebreak``.

    Rows with a null ``ts`` must be removed beforehand. Optionally adds the
    entity's event count (``count_col``) and the previous event's time
    (``prev_col``, null for the first event).
    """
    keys = list(keys)
    slice_micros = int(slice_span / timedelta(microseconds=1))
    sliced = df.withColumn(
        "__slice",
        F.floor(F.timestamp_diff("MICROSECOND", epoch_like(df, ts), F.col(ts)) / F.lit(slice_micros)),
    )
    per_slice = sliced.groupBy(*keys, "__slice").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.col(ts)).alias("__last_ts"),
    )
    by_entity = Window.partitionBy(*keys).orderBy("__slice")
    offsets = per_slice.select(
        *keys,
        "__slice",
        F.coalesce(
            F.sum("__n").over(by_entity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.lag("__last_ts").over(by_entity).alias("__prev_slice_ts"),
        F.sum("__n").over(Window.partitionBy(*keys)).alias("__total"),
    )
    in_slice = Window.partitionBy(*keys, "__slice").orderBy(*order_columns(ts, tiebreak))
    joined = sliced.join(offsets, on=[*keys, "__slice"], how="inner")
    local = F.row_number().over(in_slice)
    out = joined.withColumn(rank_col, (local + F.col("__offset")).cast("bigint"))
    if prev_col:
        out = out.withColumn(
            prev_col, F.coalesce(F.lag(F.col(ts)).over(in_slice), F.col("__prev_slice_ts"))
        )
    if count_col:
        out = out.withColumn(count_col, F.col("__total").cast("bigint"))
    return out.drop("__slice", "__offset", "__prev_slice_ts", "__total")


def gap_days(prev: Column | str, ts: Column | str) -> Column:
    """Whole days from the previous event to this one, floored."""
    return F.floor(F.timestamp_diff("MICROSECOND", prev, ts) / F.lit(MICROS_PER_DAY)).cast("bigint")

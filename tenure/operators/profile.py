"""Table profiles: overview, column audit, describe, value counts, histograms.

Per-column statistics are computed in one aggregation over the whole table,
with partial aggregation on each task; the one-row result is then turned into
one row per column. Exact distinct counts unpivot the table into
``(column, value)`` pairs and count pairs with a two-level aggregation, which
spreads frequent values over many tasks instead of one; the approximate audit
uses HyperLogLog sketches instead and needs no shuffle of values.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.columns import as_text, missing, q
from tenure.operators.quantiles import quantiles


def _long(rows: list[Column]) -> Column:
    """Turn a list of struct columns into rows (used on one-row aggregates)."""
    return F.inline(F.array(*rows))


def type_name(dtype: T.DataType) -> str:
    """Spark's SQL name of a type, such as ``bigint`` or ``array<string>``."""
    return dtype.simpleString()


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even on the scaled double, as NumPy does."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def column_summary(
    df: DataFrame, extremes: bool = True, approx_distinct: bool = False, rsd: float = 0.01,
    time_columns: Sequence[str] = (),
) -> DataFrame:
    """Per column: ``rows`` and ``non_null``, and on request more.

    ``extremes`` adds ``min_value`` and ``max_value`` (as text),
    ``approx_distinct`` an estimate of the distinct values, and
    ``time_columns`` how many values of these parse as UTC times (``parsed``,
    0 for other columns). One ungrouped aggregation computes everything, so
    each task sends a single row.
    """
    from tenure.functions.time import parse_utc

    aggs, rows = [F.count(F.lit(1)).alias("rows")], []
    for i, name in enumerate(df.columns):
        value = F.when(~missing(df, name), as_text(df, name))
        stats = {"non_null": F.count_if(~missing(df, name))}
        if extremes:
            stats |= {"min_value": F.min(value), "max_value": F.max(value)}
        if approx_distinct:
            stats["approx_distinct"] = F.approx_count_distinct(value, rsd)
        if time_columns:
            stats["parsed"] = F.count_if(parse_utc(value).isNotNull()) if name in time_columns else F.max(F.lit(0))
        aggs += [agg.alias(f"{stat}_{i}") for stat, agg in stats.items()]
        rows.append(F.struct(
            F.lit(name).alias("column_name"), "rows", *[F.col(f"{stat}_{i}").alias(stat) for stat in stats]
        ))
    return df.agg(*aggs).select(_long(rows))


def _columns_frame(df: DataFrame) -> DataFrame:
    rows = [
        (i + 1, name, type_name(df.schema[name].dataType)) for i, name in enumerate(df.columns)
    ]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def overview(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, table row count and non-null count."""
    summary = column_summary(df, extremes=False).select("column_name", "rows", "non_null")
    return _columns_frame(df).join(summary, "column_name").select(
        "position", "column_name", "data_type", "rows", "non_null"
    ).orderBy("position")


def value_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to ``(column_name, value)`` with values as text; missing values dropped."""
    columns = list(columns or df.columns)
    pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(~missing(df, name), as_text(df, name)).alias("value"),
        )
        for name in columns
    ]
    return df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").where(F.col("value").isNotNull())


def value_frequencies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``count`` of non-missing values, ``distinct_values``, ``top`` and ``freq``."""
    counted = value_pairs(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.max_by("value", F.struct(F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )


def audit(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: type, missing count, percent missing (2 places, half-even) and distinct count.

    Sorted by percent missing descending, then column name. The exact audit
    takes non-null and distinct counts from one pass of value frequencies;
    with ``approx`` the distinct counts come from HyperLogLog++ sketches
    (relative standard deviation ``rsd``) merged across tasks, so no values
    are shuffled.
    """
    if approx:
        summary = column_summary(df, extremes=False, approx_distinct=True, rsd=rsd).select(
            "column_name", "non_null", F.col("approx_distinct").alias("distinct_values")
        )
    else:
        summary = value_frequencies(df).select(
            "column_name", F.col("count").alias("non_null"), "distinct_values"
        )
    rows = df.agg(F.count(F.lit(1))).scalar()
    non_null = F.coalesce("non_null", F.lit(0))
    missing_n = rows - non_null
    return (
        _columns_frame(df)
        .join(summary, "column_name", "left")
        .select(
            "column_name",
            "data_type",
            missing_n.cast("bigint").alias("missing"),
            round_half_even(F.lit(100.0) * missing_n / rows).alias("pct_missing"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        .orderBy(F.desc("pct_missing"), "column_name")
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Per column: non-null count, distinct count, most frequent value (as text) and its count."""
    freq = value_frequencies(df)
    cols = _columns_frame(df)
    return (
        cols.join(freq, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            "top",
            "freq",
        )
    )


def describe_numeric(df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column; nulls ignored.

    Exact quartiles interpolate linearly between order statistics, which are
    found range by range (:mod:`tenure.operators.quantiles`). With ``approx``, ``percentile_approx`` gives actual values
    within a rank error of ``1/accuracy``.
    """
    aggs, quartiles = [], []
    for i, name in enumerate(columns):
        c = q(name).cast("double")
        if approx:
            qs = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
        else:
            qs = F.element_at("quartiles", name)
        aggs += [
            F.count(c).alias(f"n__{i}"),
            F.avg(c).alias(f"mean__{i}"),
            F.stddev_samp(c).alias(f"std__{i}"),
            F.min(c).alias(f"min__{i}"),
            F.max(c).alias(f"max__{i}"),
        ]
        quartiles.append(qs.alias(f"q__{i}"))
    if approx:
        stats = df.agg(*aggs, *quartiles)
    else:
        values = df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("name"), q(name).cast("double").alias("x")) for name in columns
        ]))).groupBy("name", "x").agg(F.count(F.lit(1)).alias("n"))
        found = quantiles(values, "name", "x", "n", [0.25, 0.5, 0.75]).agg(
            F.map_from_entries(F.collect_list(F.struct("name", "quantiles"))).alias("quartiles")
        )  # one entry per column
        stats = df.agg(*aggs).join(found).select("*", *quartiles)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n__{i}").cast("bigint").alias("count"),
            F.col(f"mean__{i}").alias("mean"),
            F.when(F.col(f"n__{i}") >= 2, F.col(f"std__{i}")).alias("std"),
            F.col(f"min__{i}").alias("min"),
            F.col(f"q__{i}")[0].alias("q25"),
            F.col(f"q__{i}")[1].alias("q50"),
            F.col(f"q__{i}")[2].alias("q75"),
            F.col(f"max__{i}").alias("max"),
        )
        for i, name in enumerate(columns)
    ]
    return stats.select(_long(rows))


def value_counts(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    name = name or column
    return (
        df.where(q(column).isNotNull())
        .groupBy(q(column).alias(name))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), name)
    )


def grouped_value_counts(df: DataFrame, by: str, column: str) -> DataFrame:
    """Counts of each observed (by, column) pair."""
    return df.groupBy(q(by).alias(by), q(column).alias(column)).agg(F.count(F.lit(1)).alias("count"))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin is closed; empty bins kept.

    A constant column's range is widened to [v - 0.5, v + 0.5].
    """
    vals = df.select(q(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    low, high = vals.agg(F.min("v"), F.max("v")).first()
    if low is not None and low == high:
        low, high = low - 0.5, high + 0.5
    lo, width = F.lit(low).cast("double"), F.lit(None if low is None else (high - low) / bins).cast("double")
    # a value belongs to the bin whose returned edges enclose it, whatever a division would round to
    idx = F.lit(1)
    for i in range(1, bins):
        idx = idx + (lo + F.lit(i) * width <= F.col("v")).cast("int")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - F.lit(1)) * width).alias("lower"),
            (lo + F.col("bin") * width).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def preview(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``."""
    return df.orderBy(q(order).asc_nulls_last()).limit(n)

"""Data-dependent column cleaning, decided from one statistics pass.

The cleaning drops columns by rule, in this order: columns that are null in
every row; link columns (name contains ``url`` in any case); columns holding
exactly one distinct value, counting null as a value; then it fills missing
text, parses time columns (name contains ``_at``) as UTC, and finally drops
columns that are more than 95% null, sparing the filled text columns.
Protected key columns are never dropped.

All statistics come from one aggregation with partial aggregation per task:
non-null counts, min and max per column (a column is constant exactly when it
is all null, or never null with min equal to max) and, for text time
columns, how many values parse. The decisions are a handful of numbers per
column; the cleaning itself is one projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.columns import q
from tenure.functions.time import parse_utc

DEFAULT_FILL = {"body": "no_description", "title": "no_title"}


def is_time_text(df: DataFrame, name: str, match: str = "_at") -> bool:
    return match in name.lower() and isinstance(df.schema[name].dataType, T.StringType)


@dataclass
class ColumnStats:
    rows: int
    non_null: dict[str, int]
    constant: dict[str, bool]
    parsed_non_null: dict[str, int] = field(default_factory=dict)
    unreadable: dict[str, int] = field(default_factory=dict)


def column_stats(df: DataFrame, time_match: str | None = "_at") -> ColumnStats:
    """One pass over ``df``: row count, non-null counts, constancy, time parse counts.

    A column is constant when it is all null, or never null with equal
    smallest and largest value (values compared as exact text; arrays as
    JSON).
    """
    from tenure.operators.profile import column_summary

    time_cols = [c for c in df.columns if time_match and is_time_text(df, c, time_match)]
    summary = {
        r["column_name"]: r for r in column_summary(df, time_columns=time_cols).collect()
    }
    rows = int(next(iter(summary.values()))["rows"]) if summary else 0
    stats = ColumnStats(rows=rows, non_null={}, constant={})
    for name in df.columns:
        r = summary[name]
        nn = int(r["non_null"])
        stats.non_null[name] = nn
        stats.constant[name] = nn == 0 or (nn == rows and r["min_value"] == r["max_value"])
        if name in time_cols:
            stats.parsed_non_null[name] = int(r["parsed"])
            stats.unreadable[name] = nn - int(r["parsed"])
    return stats


def _decisions(df: DataFrame, rows: list[tuple]) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, "column_name string, dropped boolean")


def empty_columns(df: DataFrame, stats: ColumnStats | None = None) -> list[str]:
    stats = stats or column_stats(df, time_match=None)
    return [c for c in df.columns if stats.non_null[c] == 0]


def url_columns(columns: Sequence[str], match: str = "url") -> list[str]:
    """Columns whose lower-cased name contains ``match``; decided from names only."""
    return [c for c in columns if match in c.lower()]


def constant_columns(df: DataFrame, stats: ColumnStats | None = None) -> list[str]:
    stats = stats or column_stats(df, time_match=None)
    return [c for c in df.columns if stats.constant[c]]


def sparse_columns(
    stats: ColumnStats, columns: Sequence[str], max_missing_pct: float = 95.0,
    non_null: dict[str, int] | None = None, exempt: Sequence[str] = (),
) -> list[str]:
    """Columns with strictly more than ``max_missing_pct`` percent missing."""
    nn = non_null or stats.non_null
    out = []
    for c in columns:
        if c in exempt:
            continue
        nulls = stats.rows - nn[c]
        if 100 * nulls > max_missing_pct * stats.rows:
            out.append(c)
    return out


def drop_report(df: DataFrame, dropped: Sequence[str]) -> DataFrame:
    """One row per input column with ``dropped`` true for the given names."""
    gone = set(dropped)
    return _decisions(df, [(c, c in gone) for c in df.columns])


def without_empty_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table without all-null columns, and the per-column decisions."""
    gone = empty_columns(df)
    return df.drop(*gone), drop_report(df, gone)


def without_url_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table without link columns (decided from names only), and the decisions."""
    gone = url_columns(df.columns)
    return df.drop(*gone), drop_report(df, gone)


def without_constant_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table without single-valued columns (null counted as a value), and the decisions."""
    gone = constant_columns(df)
    return df.drop(*gone), drop_report(df, gone)


def without_sparse_columns(
    df: DataFrame, max_missing_pct: float = 95.0, exempt: Sequence[str] = ("title", "body")
) -> tuple[DataFrame, DataFrame]:
    """The table without columns over ``max_missing_pct`` percent missing, and the decisions."""
    stats = column_stats(df, time_match=None)
    gone = set(sparse_columns(stats, df.columns, max_missing_pct, exempt=exempt))
    rows = [
        (c, 100.0 * (stats.rows - stats.non_null[c]) / stats.rows if stats.rows else 0.0, c in gone)
        for c in df.columns
    ]
    report = df.sparkSession.createDataFrame(rows, "column_name string, pct_missing double, dropped boolean")
    return df.drop(*gone), report


def fill_missing(df: DataFrame, values: dict[str, str] = DEFAULT_FILL) -> DataFrame:
    """Replace nulls in the named columns; other values stay byte for byte."""
    cols = [
        F.coalesce(q(c), F.lit(values[c])).alias(c) if c in values else q(c) for c in df.columns
    ]
    return df.select(*cols)


def parse_time_columns(df: DataFrame, match: str = "_at") -> DataFrame:
    """Text columns whose name contains ``match`` become UTC timestamps; unreadable gives null."""
    cols = [parse_utc(q(c)).alias(c) if is_time_text(df, c, match) else q(c) for c in df.columns]
    return df.select(*cols)


@dataclass
class CleanResult:
    table: DataFrame
    report: list[tuple[str, str]]
    unreadable: dict[str, int]


def clean(
    df: DataFrame,
    protect: Sequence[str] = (),
    fill: dict[str, str] = DEFAULT_FILL,
    time_match: str = "_at",
    max_missing_pct: float = 95.0,
) -> CleanResult:
    """Apply the cleaning rules in order; returns the table and ``(column, rule)`` drops."""
    stats = column_stats(df, time_match=time_match)
    keep = set(protect)
    report: list[tuple[str, str]] = []
    remaining = list(df.columns)

    def drop(names, rule):
        for c in names:
            if c in remaining and c not in keep:
                remaining.remove(c)
                report.append((c, rule))

    drop([c for c in remaining if stats.non_null[c] == 0], "empty")
    drop(url_columns(remaining), "url")
    drop([c for c in remaining if stats.constant[c]], "constant")
    non_null_after = dict(stats.non_null)
    for c in fill:
        if c in remaining:
            non_null_after[c] = stats.rows
    for c, n in stats.parsed_non_null.items():
        non_null_after[c] = n
    exempt = [c for c in fill if c in remaining]
    drop(sparse_columns(stats, remaining, max_missing_pct, non_null_after, exempt), "sparse")
    narrowed = df.select(*[q(c) for c in remaining])
    table = parse_time_columns(fill_missing(narrowed, {k: v for k, v in fill.items() if k in remaining}), time_match)
    return CleanResult(table=table, report=report, unreadable=stats.unreadable)

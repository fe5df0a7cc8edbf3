"""Latest snapshot per key from a table that stores several versions of a record.

The raw pull-request table holds exact copies (a page stored twice) and older
snapshots from an earlier run. The latest snapshot of a record is the row with
the greatest version column; rows equal in key and version are copies.

The reduction is a single hash aggregation on the key with ``max_by`` over a
struct of all columns, so each map task keeps one row per key before the
shuffle (partial aggregation) and a key with many copies costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.functions.columns import q


def latest_snapshots(df: DataFrame, key: str = "id", version: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged."""
    cols = df.columns
    packed = F.struct(*[q(c).alias(c) for c in cols])
    picked = (
        df.where(q(key).isNotNull())
        .groupBy(q(key).alias("__key"))
        .agg(F.max_by(packed, q(version)).alias("__row"))
    )
    return picked.select(*[F.col("__row").getField(c).alias(c) for c in cols])

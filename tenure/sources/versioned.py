"""Tables replaced atomically by publishing numbered versions.

A new content is written to ``<base>/v=<n>`` as one Spark job; files become
visible only when the job commits, so a stopped write leaves no rows behind
and the previous version stays current. Readers take the greatest version
that has rows. Re-running a stopped job simply publishes the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.sources.tables import read_if_written


def current_version(spark: SparkSession, base: str) -> int | None:
    stored = read_if_written(spark, base)
    v = None if stored is None else stored.agg(F.max("v")).first()[0]
    return None if v is None else int(v)


def publish(df: DataFrame, base: str) -> int:
    """Write ``df`` as the next version of the table at ``base``; returns its number."""
    spark = df.sparkSession
    cur = current_version(spark, base)
    nxt = 1 if cur is None else cur + 1
    df.write.mode("overwrite").parquet(f"{base}/v={nxt}")
    return nxt


def read_current(spark: SparkSession, base: str) -> DataFrame:
    v = current_version(spark, base)
    if v is None:
        raise FileNotFoundError(f"no version of {base} has been published")
    return spark.read.parquet(f"{base}/v={v}")


def last_commit(spark: SparkSession, base: str) -> int | None:
    """Greatest committed version of a multi-table state at ``base``."""
    stored = read_if_written(spark, f"{base}/commits")
    v = None if stored is None else stored.agg(F.max("v")).first()[0]
    return None if v is None else int(v)


def commit_state(spark: SparkSession, base: str, parts: dict[str, DataFrame]) -> int:
    """Write every part of the next version, then record the version as committed.

    A stop before the commit row is written leaves the previous version
    current; the next attempt rewrites the same version number.
    """
    cur = last_commit(spark, base)
    nxt = 1 if cur is None else cur + 1
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{base}/v={nxt}/{name}")
    spark.createDataFrame([(nxt,)], "v int").write.mode("append").parquet(f"{base}/commits")
    return nxt


def read_state(spark: SparkSession, base: str, name: str, version: int | None = None) -> DataFrame:
    v = last_commit(spark, base) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no state committed at {base}")
    return spark.read.parquet(f"{base}/v={v}/{name}")

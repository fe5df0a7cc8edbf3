"""Input tables stored as one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame | None:
    """The table stored at ``path``, or None when nothing has been written there.

    Any other failure is raised: a table that cannot be read just now is not an
    empty one.
    """
    try:
        return spark.read.format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise

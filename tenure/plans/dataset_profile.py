"""Profiles of the contributor dataset and the processed modelling input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import profile as P
from tenure.plans.contributors import dataset
from tenure.session import output_path

NUMERIC = ["user_id", "n_obs_prs", "frac_merged", "avg_days_between_prs", "days_to_reach_Nth_pr", "label"]
FEATURES = ["frac_merged", "avg_days_between_prs", "days_to_reach_Nth_pr"]


def describe_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_numeric(dataset(spark, folder), NUMERIC)


def approx_dataset_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_numeric(dataset(spark, folder), FEATURES, approx=True).select(
        "column_name", "count", "q25", "q50", "q75"
    )


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    ds = dataset(spark, folder)
    counts = ds.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = ds.agg(F.count(F.lit(1))).scalar()
    return counts.select("label", "count", (F.col("count") / total).alias("share")).orderBy(
        F.desc("count"), "label"
    )


def association_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.value_counts(dataset(spark, folder), "author_association")


def label_by_association(spark: SparkSession, folder: str) -> DataFrame:
    ds = dataset(spark, folder).where(F.col("author_association").isNotNull())
    return P.grouped_value_counts(ds, "author_association", "label")


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.histogram(dataset(spark, folder), "avg_days_between_prs", bins=20)


def preprocess(df: DataFrame, drop: tuple[str, ...] = ("n_obs_prs",), log_columns: tuple[str, ...] = ("avg_days_between_prs",)) -> DataFrame:
    """Drop the constant observed-count feature and apply ``log1p`` to the mean gap."""
    out = df.drop(*[c for c in drop if c in df.columns])
    for c in log_columns:
        out = out.withColumn(c, F.log1p(F.col(c)))
    return out


def processed_path(spark: SparkSession, folder: str) -> str:
    return output_path(spark, folder, "contributor_dataset_processed")


def preprocess_contributor_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the modelling input as its own table and return it."""
    path = processed_path(spark, folder)
    preprocess(dataset(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "user_id", "frac_merged", "author_association", "avg_days_between_prs", "days_to_reach_Nth_pr", "label"
    )


def preview_processed_dataset(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` contributors of the modelling input with the smallest ids, for a quick look."""
    return preprocess_contributor_dataset(spark, folder).orderBy("user_id").limit(n)

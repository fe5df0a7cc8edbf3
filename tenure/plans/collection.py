"""Jobs on stored API listing responses: records, quarantine, per-repository status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.session import output_path
from tenure.sources import pages as pg
from tenure.sources.tables import read_table


def collect_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every record of every readable 200 page into one table and write it.

    Also writes the quarantined pages (with the reason) and the count of
    non-200 responses per status.
    """
    pages = read_table(spark, folder, "pr_pages")
    records = pg.flat_page_records(pages)
    path = output_path(spark, folder, "collected_pull_requests")
    records.write.mode("overwrite").parquet(path)
    pg.quarantined_pages(pages).write.mode("overwrite").parquet(
        output_path(spark, folder, "collected_pages_quarantine")
    )
    pg.error_counts(pages).write.mode("overwrite").parquet(
        output_path(spark, folder, "collected_pages_errors")
    )
    return spark.read.parquet(path)


def collection_status_by_repository(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: responses, readable pages, errors, unreadable bodies, records, completeness."""
    pages = pg.classify_pages(read_table(spark, folder, "pr_pages"))
    per_repo = pages.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("ok").alias("ok_pages"),
        F.count_if(F.col("status") != 200).alias("error_responses"),
        F.count_if("unreadable").alias("unreadable_pages"),
        F.sum(F.when(F.col("ok"), F.col("n_records")).otherwise(F.lit(0))).alias("records"),
        F.max(F.col("ok") & (F.col("n_records") == 0)).alias("complete"),
    )
    ids = T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))
    record_ids = (
        pages.where("ok")
        .select("repo_id", F.explode(F.from_json("payload", ids)).alias("r"))
        .select("repo_id", F.col("r.id").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .groupBy("repo_id")
        .agg(F.count(F.lit(1)).alias("distinct_records"))
    )
    repos = read_table(spark, folder, "repositories").select("repo_id", "full_name")
    return (
        per_repo.join(record_ids, "repo_id", "left")
        .join(repos, "repo_id", "left")
        .select(
            "repo_id", "full_name",
            F.col("responses").cast("bigint").alias("responses"),
            F.col("ok_pages").cast("bigint").alias("ok_pages"),
            F.col("error_responses").cast("bigint").alias("error_responses"),
            F.col("unreadable_pages").cast("bigint").alias("unreadable_pages"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("distinct_records", F.lit(0)).cast("bigint").alias("distinct_records"),
            F.coalesce("complete", F.lit(False)).alias("complete"),
        )
    )

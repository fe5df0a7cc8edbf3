"""Jobs on the raw pull-request records: flatten, profile, validate, clean, sort, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.functions.time import is_unreadable, parse_utc
from tenure.operators import clean as C
from tenure.operators import profile as P
from tenure.operators.ordering import sort_with_positions
from tenure.session import output_path
from tenure.sources import csv as csvio
from tenure.sources.flatten import flatten
from tenure.sources.snapshots import latest_snapshots
from tenure.sources.tables import read_table

KEY_COLUMNS = ("id", "user_id", "user_login", "created_at", "merged_at", "author_association")


def raw_prs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pull_requests")


def flat_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record, repeats kept, with nested objects as ``parent_child`` columns."""
    return flatten(raw_prs(spark, folder))


def flatten_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    return flat_prs(spark, folder).select(
        "id", "user_login", "user_id", "user_type", "user_site_admin", "user_html_url",
        "head_ref", "head_sha", "head_repo_id", "base_ref", "base_repo_id",
        "milestone_number", "milestone_title", "labels", "fetched_at",
    )


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return P.overview(flat_prs(spark, folder))


def audit_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    return P.audit(flat_prs(spark, folder))


def approx_audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    return P.audit(flat_prs(spark, folder), approx=True)


def describe_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_all(flat_prs(spark, folder))


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the flattened table are null in every row (``C.without_empty_columns`` drops them)."""
    return C.without_empty_columns(flat_prs(spark, folder))[1]


def drop_url_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns are link columns, by name only."""
    return C.without_url_columns(flat_prs(spark, folder))[1]


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns hold exactly one distinct value, counting null as a value."""
    return C.without_constant_columns(flat_prs(spark, folder))[1]


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Percent missing of each column and whether it is over 95% (title and body exempt)."""
    return C.without_sparse_columns(flat_prs(spark, folder))[1]


def fill_missing_text(spark: SparkSession, folder: str) -> DataFrame:
    return C.fill_missing(raw_prs(spark, folder).select("id", "fetched_at", "title", "body"))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Text time columns as UTC timestamps; the per-column unreadable counts are written."""
    raw = raw_prs(spark, folder).select(
        "id", "fetched_at", "created_at", "updated_at", "closed_at", "merged_at"
    )
    time_cols = [c for c in raw.columns if C.is_time_text(raw, c)]
    report = raw.agg(*[F.count_if(is_unreadable(c)).alias(c) for c in time_cols]).select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("unreadable"))
            for c in time_cols
        ]))
    )
    report.write.mode("overwrite").parquet(output_path(spark, folder, "parse_timestamps_report"))
    return C.parse_time_columns(raw)


def sort_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Records ordered by author login, creation time, id and fetch time; written in that order."""
    raw = raw_prs(spark, folder).select(
        F.col("user.login").alias("user_login"),
        parse_utc("created_at").alias("created_at"),
        "id",
        "fetched_at",
    )
    order = [F.col(c).asc_nulls_last() for c in ("user_login", "created_at", "id", "fetched_at")]
    out = sort_with_positions(raw, order, output_path(spark, folder, "pull_requests_sorted"), mode="overwrite")
    return out.select("position", "user_login", "created_at", "id", "fetched_at")


def clean_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned PR table, written sorted by login then time; dropped columns are reported."""
    result = C.clean(flat_prs(spark, folder), protect=KEY_COLUMNS)
    ordered = result.table.orderBy(F.col("user_login").asc_nulls_last(), F.col("created_at").asc_nulls_last())
    path = output_path(spark, folder, "pull_requests_clean")
    ordered.write.mode("overwrite").parquet(path)
    spark.createDataFrame(result.report or [], "column_name string, rule string").write.mode(
        "overwrite"
    ).parquet(output_path(spark, folder, "pull_requests_clean_dropped"))
    stored = spark.read.parquet(path)
    # listed columns that a rule dropped for this data (e.g. a state that never varies) come back null
    listed = {
        "id": "bigint", "user_id": "bigint", "user_login": "string", "title": "string", "body": "string",
        "author_association": "string", "created_at": "timestamp", "merged_at": "timestamp",
        "closed_at": "timestamp", "updated_at": "timestamp", "state": "string",
    }
    return stored.select(*[
        F.col(c) if c in stored.columns else F.lit(None).cast(t).alias(c) for c, t in listed.items()
    ])


def contributor_history(spark: SparkSession, folder: str, login: str | None = None) -> DataFrame:
    """One contributor's PRs in time order (default: the first login in code-point order)."""
    latest = latest_snapshots(
        raw_prs(spark, folder).select("id", "fetched_at", "user", "created_at", "merged_at", "title")
    )
    who = F.lit(login) if login is not None else latest.agg(F.min("user.login")).scalar()
    rows = latest.where(F.col("user.login") == who).select(
        F.col("user.login").alias("user_login"),
        "id",
        parse_utc("created_at").alias("created_at"),
        parse_utc("merged_at").alias("merged_at"),
        F.coalesce("title", F.lit("no_title")).alias("title"),
    )
    order = [F.col("created_at").asc_nulls_last(), F.col("id").asc()]
    out = sort_with_positions(rows, order, output_path(spark, folder, "contributor_history"), col="seq", mode="overwrite")
    return out.select("seq", "user_login", "id", "created_at", "merged_at", "title")


def dedupe_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Latest snapshot of each PR id, every column kept; written in full."""
    latest = latest_snapshots(raw_prs(spark, folder), "id", "fetched_at")
    path = output_path(spark, folder, "pull_requests_latest")
    latest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "id", "number", "state", F.col("user.id").alias("user_id"), "created_at", "updated_at",
        "closed_at", "merged_at", "author_association", "fetched_at",
    )


def validate_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows whose creation time cannot be read; write valid rows with it parsed."""
    raw = raw_prs(spark, folder)
    ts = parse_utc("created_at")
    marked = raw.withColumn("__ts", ts)
    valid = marked.where(F.col("__ts").isNotNull()).withColumn("created_at", F.col("__ts")).drop("__ts")
    bad = marked.where(F.col("__ts").isNull()).select(
        "id", "fetched_at", "created_at", F.lit("bad_created_at").alias("reason")
    )
    valid.write.mode("overwrite").parquet(output_path(spark, folder, "pull_requests_valid"))
    bad_path = output_path(spark, folder, "pull_requests_quarantine")
    bad.write.mode("overwrite").parquet(bad_path)
    stored_bad = spark.read.parquet(bad_path)
    stored_valid = spark.read.parquet(output_path(spark, folder, "pull_requests_valid"))
    counts = stored_valid.agg(F.count(F.lit(1)).alias("valid")).select(
        "valid", stored_bad.agg(F.count(F.lit(1))).scalar().alias("rejected")
    )
    counts.write.mode("overwrite").parquet(output_path(spark, folder, "pull_requests_validation_counts"))
    return stored_bad


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of dirt in the raw records.

    Copies and stale snapshots are counted from the distinct (id, fetched_at)
    pairs with their multiplicities, so the window over each id sees one row
    per version rather than every copy.
    """
    raw = raw_prs(spark, folder)
    pairs = raw.groupBy("id", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    latest = F.max("fetched_at").over(Window.partitionBy("id"))
    versions = pairs.withColumn("__stale", F.col("fetched_at") < latest).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(~F.col("__stale")).alias("distinct_ids"),
        F.sum(F.when(F.col("__stale"), F.col("n")).otherwise(F.lit(0))).alias("stale_rows"),
    )
    row_stats = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user").isNull()).alias("null_user"),
        F.count_if(parse_utc("created_at").isNull()).alias("bad_created_at"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.col("body").isNull()).alias("null_body"),
        F.count_if(F.col("state") == "open").alias("open_rows"),
    )
    return row_stats.select(
        F.col("rows").cast("bigint").alias("rows"),
        versions.select(F.col("distinct_ids").cast("bigint")).scalar().alias("distinct_ids"),
        (F.col("rows") - versions.select("pairs").scalar()).cast("bigint").alias("duplicate_rows"),
        versions.select(F.col("stale_rows").cast("bigint")).scalar().alias("stale_rows"),
        F.col("null_user").cast("bigint").alias("null_user"),
        F.col("bad_created_at").cast("bigint").alias("bad_created_at"),
        F.col("null_title").cast("bigint").alias("null_title"),
        F.col("null_body").cast("bigint").alias("null_body"),
        F.col("open_rows").cast("bigint").alias("open_rows"),
    )


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flattened table as CSV with a header, read it back with declared types."""
    flat = flat_prs(spark, folder)
    path = output_path(spark, folder, "pull_requests_csv")
    csvio.write_csv(flat, path, mode="overwrite")
    back = csvio.read_csv(spark, path, csvio.csv_schema(flat))
    return back.select("id", "title", "body", "user_login", "created_at", "labels", "fetched_at")

"""PR records from stored API listing responses.

Each stored response (``pr_pages``) holds one HTTP reply for one page of a
repository's PR listing. A 200 reply's body is a JSON array of PR objects; an
empty array ends a repository's listing. Error replies (rate limits, bad
gateways) and bodies cut off mid-JSON give no records: errors are counted per
status and unreadable 200 bodies are set aside with a reason.

Bodies are parsed on the executors with a declared record schema
(``from_json``), so no schema inference pass runs over the data, and records
are exploded in place: a page never leaves the task that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.sources.flatten import flat_columns

USER = T.StructType([
    T.StructField("login", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("site_admin", T.BooleanType()),
    T.StructField("html_url", T.StringType()),
])

# Declared shape of one PR object in a listing response (times stay text).
RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("locked", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("user", USER),
    T.StructField("author_association", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("closed_at", T.StringType()),
    T.StructField("merged_at", T.StringType()),
    T.StructField("draft", T.BooleanType()),
    T.StructField("head", T.StructType([
        T.StructField("ref", T.StringType()),
        T.StructField("sha", T.StringType()),
        T.StructField("repo_id", T.LongType()),
    ])),
    T.StructField("base", T.StructType([
        T.StructField("ref", T.StringType()),
        T.StructField("repo_id", T.LongType()),
    ])),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("requested_reviewers", T.ArrayType(T.StringType())),
    T.StructField("milestone", T.StructType([
        T.StructField("number", T.LongType()),
        T.StructField("title", T.StringType()),
    ])),
    T.StructField("auto_merge", T.StringType()),
    T.StructField("active_lock_reason", T.StringType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("diff_url", T.StringType()),
])


def read_json_pages(spark, path: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Records from downloaded page files, each a JSON array of PR objects.

    Spark's JSON reader splits top-level arrays into one row per element; the
    declared schema avoids an inference pass, and a file that is not valid
    JSON fails the read instead of yielding partial pages.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .json(path)
    )


def classify_pages(pages: DataFrame, payload: str = "payload", status: str = "status") -> DataFrame:
    """Add ``ok`` (200 with a JSON-array body), ``unreadable`` and ``n_records``."""
    length = F.json_array_length(F.col(payload))
    is_200 = F.col(status) == 200
    return pages.select(
        "*",
        (is_200 & length.isNotNull()).alias("ok"),
        (is_200 & length.isNull()).alias("unreadable"),
        F.when(is_200, length).alias("n_records"),
    )


def page_records(
    pages: DataFrame, schema: T.StructType = RECORD_SCHEMA, keep: tuple[str, ...] = ("page_id",)
) -> DataFrame:
    """One row per array element of every readable 200 page, nested as in the response."""
    ok = classify_pages(pages).where("ok")
    parsed = ok.select(*keep, F.explode(F.from_json(F.col("payload"), T.ArrayType(schema))).alias("r"))
    return parsed.select(*keep, *[F.col("r").getField(f.name).alias(f.name) for f in schema.fields])


def flat_page_records(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Records of readable pages flattened to ``parent_child`` columns."""
    nested = page_records(pages, keep=keep)
    return nested.select(*keep, *flat_columns(RECORD_SCHEMA))


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """200 responses whose body is not a JSON array, with the reason."""
    return (
        classify_pages(pages)
        .where("unreadable")
        .select("page_id", F.lit("payload is not a JSON array").alias("reason"))
    )


def error_counts(pages: DataFrame) -> DataFrame:
    """Number of non-200 responses per HTTP status."""
    return pages.where(F.col("status") != 200).groupBy("status").agg(F.count(F.lit(1)).alias("responses"))

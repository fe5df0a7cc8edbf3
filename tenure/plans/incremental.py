"""Jobs that bring stored tables up to date with newly collected records.

* :func:`upsert_pages_into_pull_requests` merges collected PR records into the
  table of latest snapshots. The table is partitioned by ranges of the PR id;
  ids grow over time, so new PRs and recently changed ones fall into the few
  newest ranges. A merge reads and rewrites only the ranges its records touch
  (dynamic partition overwrite), so its cost follows the new records, not the
  table. Re-applying the same pages changes nothing.
* :func:`refresh_contributor_dataset` applies new records to the stored state
  (latest events, cutoffs, dataset, horizon), recomputing only the contributors
  the records or the moved horizon affect, and commits the state as a new
  version (atomic replace; a stopped refresh leaves the previous version).
* :func:`resume_collection` turns stored API pages into records in several
  runs. A page and its records are one row of the collection table, written by
  one job commit per run, so a page is either fully written or absent; a
  restarted run skips the pages already present.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.functions.time import parse_utc
from tenure.operators.ranking import rank_in_slices
from tenure.plans.contributors import WINDOW, pr_events
from tenure.session import output_path
from tenure.sources import pages as pg
from tenure.sources.versioned import commit_state, last_commit, read_state
from tenure.sources.snapshots import latest_snapshots
from tenure.sources.tables import read_if_written, read_table

ID_RANGE = 1_000_000


def collected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of readable pages shaped like ``pull_requests``, fetched at the page's request time."""
    records = pg.page_records(read_table(spark, folder, "pr_pages"), keep=("requested_at",))
    return records.withColumnRenamed("requested_at", "fetched_at")


def _bucketed(df: DataFrame) -> DataFrame:
    """Add ``bucket``: the id range the row belongs to."""
    return df.withColumn("bucket", F.floor(F.col("id") / F.lit(ID_RANGE)).cast("bigint"))


def _pick(candidates: DataFrame) -> DataFrame:
    """Winner per id: greatest readable updated_at, then greatest fetched_at, then the stored row."""
    cols = [c for c in candidates.columns if c != "__stored"]
    upd = parse_utc("updated_at")
    order = F.struct(upd.isNotNull(), upd, F.col("fetched_at"), F.col("__stored"))
    won = candidates.groupBy("id").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("__r"))
    return won.select(*[F.col("__r").getField(c).alias(c) for c in cols])


def merge_into_snapshots(spark: SparkSession, table: str, staging: str, source: DataFrame, origin: str) -> None:
    """Merge ``source`` rows into the bucketed snapshot table at ``table``."""
    src = _bucketed(source).withColumn("origin", F.lit(origin)).withColumn("__stored", F.lit(0))
    touched = [int(r[0]) for r in src.select("bucket").distinct().collect()]  # id ranges of the new records
    if not touched:
        return
    stored = spark.read.parquet(table).where(F.col("bucket").isin(touched)).withColumn("__stored", F.lit(1))
    merged = _pick(stored.unionByName(src.select(*stored.columns)))
    merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table)
    )


def snapshot_table(spark: SparkSession, folder: str) -> str:
    """Path of the latest-snapshot table, created from ``pull_requests`` when missing."""
    table = output_path(spark, folder, "pr_snapshots")
    if read_if_written(spark, table) is None:  # first use: load the latest snapshots of the raw table
        latest = latest_snapshots(read_table(spark, folder, "pull_requests"))
        loaded = _bucketed(latest).withColumn("origin", F.lit("table")).repartition("bucket")
        loaded.write.mode("overwrite").partitionBy("bucket").parquet(table)
    return table


def upsert_pages_into_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    table = snapshot_table(spark, folder)
    merge_into_snapshots(
        spark, table, output_path(spark, folder, "pr_snapshots_staging"), collected_records(spark, folder), "pages"
    )
    return spark.read.parquet(table).select(
        "id", "state", "updated_at", "merged_at", F.col("user.id").alias("user_id"), "fetched_at", "origin"
    )


def _state_parts(events: DataFrame, end_of_data, n: int, window) -> dict[str, DataFrame]:
    from tenure.operators import cohort
    from tenure.plans.contributors import PR_ROLES, rename_features

    feats = cohort.entity_features(events, PR_ROLES, n)
    cut = cohort.cutoffs(feats, PR_ROLES, window, end_of_data)
    labelled = cohort.label_entities(events, PR_ROLES, cut.where(~F.col("censored")), window)
    dataset = rename_features(labelled.select("user_id", *cohort.FEATURE_COLUMNS, "label"))
    return {"cutoffs": feats.select("user_id", "cutoff"), "dataset": dataset}


def build_state(spark: SparkSession, raw: DataFrame, base: str, n: int = 3, window=WINDOW) -> int:
    """Full build: latest events, every eligible contributor's cutoff, the dataset and the horizon."""
    events = pr_events(raw)
    h = events.agg(F.max("ts")).first()[0]
    parts = {"events": events, **_state_parts(events, F.lit(h), n, window)}
    parts["horizon"] = spark.createDataFrame([(h,)], "horizon timestamp")
    return commit_state(spark, base, parts)


def refresh_state(spark: SparkSession, new_raw: DataFrame, base: str, n: int = 3, window=WINDOW) -> int:
    """Apply new records to the committed state, recomputing only the contributors they affect.

    Affected contributors: authors of PRs with new records (old and new
    author), and contributors whose outcome window closes (or reopens) between
    the previous and the new horizon, read from the stored cutoffs. Everyone
    else keeps their stored row. The result equals a full rebuild over old and
    new records together.
    """
    from tenure.functions.time import as_span, plus

    old_events = read_state(spark, base, "events")
    old_h = read_state(spark, base, "horizon").first()[0]
    fresh = pr_events(new_raw)
    ids = fresh.select("id")
    replaced = old_events.join(ids, "id", "left_semi")
    candidates = replaced.withColumn("__new", F.lit(0)).unionByName(fresh.withColumn("__new", F.lit(1)))
    cols = old_events.columns
    winners = (
        candidates.groupBy("id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("fetched_at", "__new")).alias("__r"))
        .select(*[F.col("__r").getField(c).alias(c) for c in cols])
    )
    events = old_events.join(ids, "id", "left_anti").unionByName(winners)
    staged = f"{base}/_staging_events"
    events.write.mode("overwrite").parquet(staged)
    events = spark.read.parquet(staged)
    new_h = events.agg(F.max("ts")).first()[0]
    lo, hi = (old_h, new_h) if old_h is None or new_h is None or old_h <= new_h else (new_h, old_h)
    end = plus(F.col("cutoff"), as_span(window))
    moving = read_state(spark, base, "cutoffs").where((end > F.lit(lo)) & (end <= F.lit(hi))).select("user_id")
    touched = replaced.select("user_id").unionByName(fresh.select("user_id"))
    affected = touched.unionByName(moving).where(F.col("user_id").isNotNull()).distinct()
    affected_path = f"{base}/_staging_affected"
    affected.write.mode("overwrite").parquet(affected_path)
    affected = spark.read.parquet(affected_path)
    their_events = events.join(affected, "user_id", "left_semi")
    redone = _state_parts(their_events, F.lit(new_h), n, window)
    def keep(name):
        return read_state(spark, base, name).join(affected, "user_id", "left_anti")

    parts = {
        "events": events,
        "cutoffs": keep("cutoffs").unionByName(redone["cutoffs"]),
        "dataset": keep("dataset").unionByName(redone["dataset"]),
        "horizon": spark.createDataFrame([(new_h,)], "horizon timestamp"),
    }
    return commit_state(spark, base, parts)


def refresh_contributor_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored dataset up to date with newly collected records (incremental, atomic)."""
    base = output_path(spark, folder, "contributor_state")
    raw = read_table(spark, folder, "pull_requests")
    if last_commit(spark, base) is None:
        build_state(spark, raw, base)
    new = collected_records(spark, folder).select(*raw.columns)
    refresh_state(spark, new, base)
    return read_state(spark, base, "dataset")


COLLECTION_SCHEMA = "page_id bigint, run int, requested_at timestamp, records bigint"


def collect_in_runs(spark: SparkSession, pages: DataFrame, table: str, pages_per_run: int, max_runs: int | None = None) -> int:
    """Write pending readable pages in ``requested_at`` order, ``pages_per_run`` per run.

    Returns the number of runs made. Pages already in ``table`` are skipped. A
    run's pages are chosen by their place among the pending ones, counted per
    minute of request time, so their payloads are neither sorted nor gathered.
    """
    minute = F.coalesce(F.floor(F.unix_seconds("requested_at") / F.lit(60)), F.lit(-1))
    order = [F.col("requested_at"), F.col("page_id")]
    ok = pg.classify_pages(pages).where("ok")
    runs = 0
    while max_runs is None or runs < max_runs:
        done = read_if_written(spark, table)
        last_run = 0 if done is None else done.agg(F.max("run")).first()[0] or 0
        pending = ok if done is None else ok.join(done.select("page_id"), "page_id", "left_anti")
        if pending.isEmpty():
            break
        places = rank_in_slices(pending.select("page_id", "requested_at"), [], minute, order, "place")
        batch = pending.join(places.where(F.col("place") <= pages_per_run), "page_id", "left_semi")
        run = last_run + 1
        rows = batch.select(
            "page_id",
            F.lit(run).alias("run"),
            "requested_at",
            F.col("n_records").cast("bigint").alias("records"),
            F.from_json("payload", "array<" + pg.RECORD_SCHEMA.simpleString() + ">").alias("items"),
        )
        rows.write.mode("overwrite").parquet(f"{table}/run={run}")
        runs += 1
    return runs


def resume_collection(spark: SparkSession, folder: str, pages_per_run: int | None = None) -> DataFrame:
    """Collect pages in several runs (resuming any earlier run) and list which run wrote each page."""
    pages = read_table(spark, folder, "pr_pages")
    table = output_path(spark, folder, "collection_runs")
    if pages_per_run is None:
        total = pg.classify_pages(pages).where("ok").count()
        pages_per_run = max(1, math.ceil(total / 3))
    collect_in_runs(spark, pages, table, pages_per_run)
    return spark.read.parquet(table).select("page_id", "records", F.col("run").cast("int").alias("run"))


def collected_from_runs(spark: SparkSession, table: str) -> DataFrame:
    """The flat record table of a run-by-run collection (equal to a one-shot collection)."""
    from tenure.sources.flatten import flat_columns

    rows = spark.read.parquet(table).select("page_id", F.explode("items").alias("r"))
    nested = rows.select("page_id", *[F.col("r").getField(f.name).alias(f.name) for f in pg.RECORD_SCHEMA.fields])
    return nested.select("page_id", *flat_columns(pg.RECORD_SCHEMA))

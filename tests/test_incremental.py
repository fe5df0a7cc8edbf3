"""Upserts, atomic refresh and resumable collection."""

import os

import pytest
from pyspark.sql import functions as F

from tenure.plans import collection, incremental


def test_upsert_is_idempotent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    first = incremental.upsert_pages_into_pull_requests(spark, folder).collect()
    second = incremental.upsert_pages_into_pull_requests(spark, folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_refresh_publishes_new_versions(spark, data_dir, tmp_path):
    from tenure.sources import versioned

    base = str(tmp_path / "versions")
    df = spark.range(3)
    assert versioned.publish(df, base) == 1
    assert versioned.publish(df.where("id > 0"), base) == 2
    assert versioned.read_current(spark, base).count() == 2


def test_resumed_collection_equals_one_shot(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    pages = spark.read.parquet(os.path.join(folder, "pr_pages.parquet"))
    table = str(tmp_path / "runs")
    assert incremental.collect_in_runs(spark, pages, table, pages_per_run=10, max_runs=2) == 2
    written_after_stop = spark.read.parquet(table).count()
    assert written_after_stop == 20
    incremental.collect_in_runs(spark, pages, table, pages_per_run=10)
    assert incremental.collect_in_runs(spark, pages, table, pages_per_run=10) == 0
    ledger = spark.read.parquet(table)
    assert ledger.count() == ledger.select("page_id").distinct().count()
    got = incremental.collected_from_runs(spark, table)
    want = collection.collect_pull_requests(spark, folder)
    cols = want.columns
    a = got.select(*cols).withColumn("labels", F.to_json("labels")).withColumn("requested_reviewers", F.to_json("requested_reviewers"))
    b = want.select(*cols).withColumn("labels", F.to_json("labels")).withColumn("requested_reviewers", F.to_json("requested_reviewers"))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_refreshes_equal_a_full_rebuild(spark, data_dir, tmp_path):
    from tenure.plans.contributors import contributor_dataset, pr_events

    folder = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(os.path.join(folder, "pull_requests.parquet"))
    new = incremental.collected_records(spark, folder).select(*raw.columns)
    base = str(tmp_path / "state")
    incremental.build_state(spark, raw, base)
    incremental.refresh_state(spark, new.where(F.col("id") % 2 == 0), base)
    incremental.refresh_state(spark, new.where(F.col("id") % 2 == 1), base)
    from tenure.sources.versioned import read_state

    got = read_state(spark, base, "dataset")
    want = contributor_dataset(pr_events(raw.unionByName(new)))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0

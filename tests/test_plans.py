"""Physical plans keep the shapes the jobs are designed for."""

import os
import re

from pyspark.sql import functions as F


def plan_of(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_dataset_plan_limits_before_shuffle_and_stays_in_the_jvm(spark, data_dir, capsys):
    from tenure.plans import contributors as C

    plan = plan_of(C.dataset(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.index("row_number(), 3, Partial") < plan.index("hashpartitioning(user_id")
    assert "ReadSchema: struct<id:bigint,user_id:bigint,ts:timestamp" in plan


def test_rank_plan_has_no_unpartitioned_window(spark, data_dir, capsys):
    from tenure.plans import contributors as C

    plan = plan_of(C.rank_contributor_prs(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "ArrowEvalPython" not in plan
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
        assert spec.split(",")[0].strip() not in ("", "specifiedwindowframe(RowFrame")
    assert "SinglePartition" not in plan


def test_profile_plan_aggregates_partially(spark, data_dir, capsys):
    from tenure.operators import profile as P
    from tenure.plans import raw

    plan = plan_of(P.column_summary(raw.flat_prs(spark, os.path.join(data_dir, "sf0.01"))), capsys)
    assert "partial_count" in plan
    assert "Explode" not in plan and "explode" not in plan and "Sort (" not in plan


def test_events_in_window_spread_one_busy_author(spark):
    """Made-up events, 60% of them of one author: same rows as a plain join, no author's history under one key."""
    from tenure.operators import cohort

    events = spark.range(5000).select(
        F.when(F.col("id") % 5 < 3, 0).otherwise(F.col("id") % 97).alias("who"),
        F.timestamp_seconds(F.col("id") * 40_000).alias("at"), "id",
    )
    roles = cohort.Roles(entity=("who",), ts="at", tiebreak=("id",))
    cut = events.groupBy("who").agg(F.min("at").alias("cutoff")).withColumn(
        "outcome_end", F.expr("cutoff + interval 180 days"))
    got = cohort.events_in_window(events, roles, cut)
    want = events.join(cut, "who").where("at > cutoff and at <= outcome_end")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    keys = re.findall(r"SortMergeJoin \[([^]]*)\]", got.hint("merge")._jdf.queryExecution().toString())
    keys += re.findall(r"HashJoin \[([^]]*)\]", got._jdf.queryExecution().toString())
    assert keys and all("__slot" in k for k in keys)


def test_collection_runs_do_not_sort_payloads(spark, data_dir, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from tenure.plans import incremental

    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **kwargs: (
        plans.append(self._df._jdf.queryExecution().toString()), write(self, *args, **kwargs))[1])
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pr_pages.parquet"))
    assert incremental.collect_in_runs(spark, pages, str(tmp_path / "runs"), pages_per_run=10, max_runs=1) == 1
    assert plans and not any("TakeOrdered" in plan for plan in plans)

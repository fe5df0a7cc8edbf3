"""The contributor dataset maintained continuously from webhook deliveries.

Stage 1 (stateful, JVM-side): one summary row per PR, updated as deliveries
arrive: its author, the time of its earliest ``opened`` event, whether any
``closed`` event was flagged merged, the association on that opened event,
and its latest event time. Duplicates and redeliveries change nothing.

Stage 2 (``foreachBatch``): the PRs changed in the micro-batch are upserted
into a keyed PR table. The horizon (latest event time seen) only grows. The
authors to recompute are those with changed PRs plus those whose outcome
window closed between the previous and the new horizon (read from the stored
table of cutoffs). Their rows are rebuilt with the batch cohort operator from
their PRs only and upserted into the dataset table; an author appears once
their window has closed and is updated when, for example, a late merge
changes ``frac_merged``. Each batch's writes are keyed by the batch id, so a
re-run batch rewrites the same folders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.sources.tables import read_if_written
from tenure.functions.time import plus
from tenure.operators import cohort
from tenure.operators.cohort import Roles
from tenure.streaming import sink

PR_ROLES = Roles(
    entity=("author_id",), ts="opened_at", tiebreak=("pull_id",), success="merged", category="author_association"
)
NAMES = {
    "n_obs": "n_obs_prs", "frac_success": "frac_merged", "last_category": "author_association",
    "avg_days_between": "avg_days_between_prs", "days_to_reach_nth": "days_to_reach_Nth_pr",
}


def pr_summaries(stream: DataFrame) -> DataFrame:
    """Per PR: author, first opened time, merged flag, association when opened, latest event (update mode)."""
    a = F.col("action")
    opened_order = F.when(a == "opened", F.struct("occurred_at", "received_at", "delivery_id"))
    return stream.groupBy("pull_id").agg(
        F.max("author_id").alias("author_id"),
        F.min(F.when(a == "opened", F.col("occurred_at"))).alias("opened_at"),
        F.max((a == "closed") & F.coalesce(F.col("merged"), F.lit(False))).alias("merged"),
        F.min_by(F.col("author_association"), opened_order).alias("author_association"),
        F.max("occurred_at").alias("last_event_at"),
    )


class DatasetUpdater:
    """``foreachBatch`` handler that keeps the PR, cutoff and dataset tables current."""

    def __init__(self, base: str, n: int = 3, window: timedelta = timedelta(days=180), compact_every: int = 20):
        self.base, self.n, self.window, self.compact_every = base, n, window, compact_every

    def _prs(self, spark) -> str:
        return f"{self.base}/prs"

    def _horizon(self, spark, before_batch: int):
        seen = read_if_written(spark, f"{self.base}/horizon")
        return None if seen is None else seen.where(F.col("batch_id") < before_batch).agg(F.max("horizon")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sink.batch_writer(self._prs(spark))(batch, batch_id)
        batch = spark.read.parquet(f"{self._prs(spark)}/changes/batch_id={batch_id}")
        previous = self._horizon(spark, batch_id)
        new_max = batch.agg(F.max("last_event_at")).first()[0]
        horizon = max(x for x in (previous, new_max) if x is not None)
        spark.createDataFrame([(horizon,)], "horizon timestamp").write.mode("overwrite").parquet(
            f"{self.base}/horizon/batch_id={batch_id}")
        touched = batch.select("author_id").where(F.col("author_id").isNotNull())
        closing = None
        if previous is not None and horizon > previous:
            if read_if_written(spark, f"{self.base}/cutoffs/changes") is not None:
                cut = sink.current(spark, f"{self.base}/cutoffs", ["author_id"])
                end = plus(F.col("cutoff"), self.window)
                closing = cut.where((end > F.lit(previous)) & (end <= F.lit(horizon))).select("author_id")
        authors = touched if closing is None else touched.unionByName(closing)
        authors = authors.distinct()
        their_prs = sink.current(spark, self._prs(spark), ["pull_id"], newest=["last_event_at"], only=authors)
        events = their_prs.where(F.col("opened_at").isNotNull())
        feats = cohort.entity_features(events, PR_ROLES, self.n)
        feats.select("author_id", "cutoff").write.mode("overwrite").parquet(f"{self.base}/cutoffs/changes/batch_id={batch_id}")
        cut = cohort.cutoffs(feats, PR_ROLES, self.window, F.lit(horizon)).where(~F.col("censored"))
        rows = cohort.label_entities(events, PR_ROLES, cut, self.window).select("author_id", *cohort.FEATURE_COLUMNS, "label")
        rows.withColumnsRenamed(NAMES).write.mode("overwrite").parquet(f"{self.base}/dataset/changes/batch_id={batch_id}")
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            sink.compact(spark, self._prs(spark), ["pull_id"], newest=["last_event_at"])
            sink.compact(spark, f"{self.base}/cutoffs", ["author_id"])


def run(stream: DataFrame, base: str, checkpoint: str):
    writer = pr_summaries(stream).writeStream.outputMode("update").foreachBatch(DatasetUpdater(base))
    return sink.run_available(writer, checkpoint)


def current_dataset(spark: SparkSession, base: str) -> DataFrame:
    return sink.current(spark, f"{base}/dataset", ["author_id"])

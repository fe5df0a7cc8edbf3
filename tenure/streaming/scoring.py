"""New contributors scored from webhook deliveries as soon as they open their third PR.

The stream keeps one row per PR: when it was first opened, when it was first
closed as merged, and the author's association on the opening event. All of
these are minima, so repeated deliveries change nothing and late ones are put
in their place. For each micro-batch, the authors of changed PRs are looked up
in the stored PR table, their first three PRs give the features, and a saved
model scores them. A late delivery that moves an author's third PR, or adds a
merge before it, thus corrects the author's row; anything later leaves it as it
is.

A batch that is run again after a stop writes the same folders again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import cohort, models
from tenure.operators.cohort import Roles
from tenure.streaming import sink

FIRST = 3
PR_ROLES = Roles(
    entity=("author_id",), ts="opened_at", tiebreak=("pull_id",), success="merged", category="author_association",
    success_time="merged_at",
)
NAMES = {
    "frac_success": "frac_merged", "last_category": "author_association", "avg_days_between": "avg_days_between_prs",
    "days_to_reach_nth": "days_to_reach_Nth_pr",
}
SIGNALS = ["author_id", "cutoff", *NAMES.values()]

#: The columns :data:`SIGNALS` of the final result, from the table of all deliveries.
SIGNALS_SQL = """
WITH opened AS (
    SELECT pull_id, min(occurred_at) AS opened_at,
           arg_min(struct_pack(x := author_association), (occurred_at, received_at, delivery_id)).x AS author_association
    FROM pr_events WHERE action = 'opened' AND occurred_at IS NOT NULL GROUP BY pull_id
), prs AS (
    SELECT o.*, e.author_id, e.merged_at FROM opened o JOIN (
        SELECT pull_id, max(author_id) AS author_id, min(occurred_at) FILTER (WHERE action = 'closed' AND merged) AS merged_at
        FROM pr_events GROUP BY pull_id) e USING (pull_id)
    WHERE e.author_id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER w AS place, (epoch_us(opened_at) - epoch_us(lag(opened_at) OVER w)) // 86400000000 AS gap
    FROM prs WINDOW w AS (PARTITION BY author_id ORDER BY opened_at, pull_id)
), three AS (SELECT *, max(opened_at) OVER (PARTITION BY author_id) AS cutoff FROM ranked WHERE place <= 3)
SELECT author_id, cutoff, avg(coalesce(merged_at <= cutoff, false)::INT) AS frac_merged,
       arg_max(author_association, place) FILTER (WHERE author_association IS NOT NULL) AS author_association,
       ln(1 + avg(gap)) AS avg_days_between_prs,
       ((epoch_us(cutoff) - epoch_us(min(opened_at))) // 86400000000)::BIGINT AS days_to_reach_Nth_pr
FROM three GROUP BY author_id, cutoff HAVING count(*) = 3
"""


def first_times(stream: DataFrame) -> DataFrame:
    """Per PR: author, first opening with the association on it, and first merge."""
    opened = F.when(
        (F.col("action") == "opened") & F.col("occurred_at").isNotNull(), F.struct("occurred_at", "received_at", "delivery_id")
    )
    merge = (F.col("action") == "closed") & F.col("merged")
    return stream.groupBy("pull_id").agg(
        F.max("author_id").alias("author_id"),
        F.min(opened)["occurred_at"].alias("opened_at"),
        F.min_by("author_association", opened).alias("author_association"),
        F.min(F.when(merge, F.col("occurred_at"))).alias("merged_at"),
        F.lit(None).cast("boolean").alias("merged"),
    )


class Scorer:
    """``foreachBatch`` handler that keeps the scores under ``base`` current with a saved model."""

    def __init__(self, base: str, model: str, compact_every: int = 20):
        self.base, self.compact_every = base, compact_every
        self.model = PipelineModel.load(model)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, prs = batch.sparkSession, f"{self.base}/prs"
        sink.batch_writer(prs)(batch, batch_id)
        changed = spark.read.parquet(f"{prs}/changes/batch_id={batch_id}")
        authors = changed.select("author_id").where("author_id is not null").distinct()
        known = sink.current(spark, prs, ["pull_id"], only=authors)
        signals = cohort.entity_features(known, PR_ROLES, FIRST, success_as_of=True).withColumnsRenamed(NAMES)
        signals = signals.withColumn("avg_days_between_prs", F.log1p("avg_days_between_prs"))
        sink.batch_writer(f"{self.base}/scores")(models.score(self.model, signals, keep=SIGNALS), batch_id)
        if batch_id % self.compact_every == self.compact_every - 1:
            sink.compact(spark, prs, ["pull_id"])
            sink.compact(spark, f"{self.base}/scores", ["author_id"])


def run(stream: DataFrame, base: str, checkpoint: str, model: str) -> DataFrame:
    """Score what has arrived since the last run; returns the newest score of every author."""
    writer = first_times(stream).writeStream.outputMode("update").foreachBatch(Scorer(base, model))
    sink.run_available(writer, checkpoint)
    return scores(stream.sparkSession, base)


def scores(spark: SparkSession, base: str) -> DataFrame:
    return sink.current(spark, f"{base}/scores", ["author_id"])

"""Contributor datasets built from raw pull-request records.

A contributor's events are their pull requests: the latest snapshot of each PR
id, timed by ``created_at`` read as UTC. A contributor is frozen at their third
PR; the features describe the first three PRs and the label says whether they
opened another PR within 180 days after the third.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.functions.time import elapsed_days, is_unreadable, parse_utc, plus
from tenure.operators import cohort
from tenure.operators.as_of import totals_before
from tenure.operators.cohort import Roles
from tenure.operators.drift import category_drift, numeric_drift
from tenure.operators.ranking import gap_days, rank_events
from tenure.session import content_path, output_path
from tenure.sources.snapshots import latest_snapshots
from tenure.sources.tables import read_table

N = 3
WINDOW = timedelta(days=180)
CANDIDATE_NS = (2, 3, 4, 5, 10)

PR_ROLES = Roles(
    entity=("user_id",),
    ts="ts",
    tiebreak=("id",),
    success="merged",
    category="author_association",
    success_time="merged_ts",
)

# Generic feature names mapped to the contributor dataset's column names.
PR_FEATURE_NAMES = {
    "n_obs": "n_obs_prs",
    "frac_success": "frac_merged",
    "last_category": "author_association",
    "avg_days_between": "avg_days_between_prs",
    "days_to_reach_nth": "days_to_reach_Nth_pr",
}

DATASET_COLUMNS = [
    "user_id", "n_obs_prs", "frac_merged", "author_association",
    "avg_days_between_prs", "days_to_reach_Nth_pr", "label",
]


def pr_events(pull_requests: DataFrame) -> DataFrame:
    """Latest snapshot of each PR as an event: id, author, time, merge and association.

    Only the needed columns are deduplicated, so large text never crosses the
    shuffle.
    """
    slim = pull_requests.select(
        "id",
        "fetched_at",
        F.col("user.id").alias("user_id"),
        F.col("user.login").alias("user_login"),
        F.col("base.repo_id").alias("repo_id"),
        "created_at",
        "merged_at",
        "author_association",
    )
    latest = latest_snapshots(slim, "id", "fetched_at")
    return latest.select(
        "id",
        "fetched_at",
        "user_id",
        "user_login",
        "repo_id",
        parse_utc("created_at").alias("ts"),
        F.col("merged_at").isNotNull().alias("merged"),
        parse_utc("merged_at").alias("merged_ts"),
        "author_association",
    )


_staged: set[str] = set()


def load_pr_events(spark: SparkSession, folder: str) -> DataFrame:
    """PR events of ``folder``, staged once per process and content as a compact table and read back.

    Every dataset job reads the events several times (horizon, first events,
    outcome window). Staging the deduplicated, parsed events once replaces a
    shuffle of the raw records per read with scans of a small columnar table.
    """
    path = content_path(spark, folder, "pr_events_latest")
    if path not in _staged:
        pr_events(read_table(spark, folder, "pull_requests")).write.mode("overwrite").parquet(path)
        _staged.add(path)
    return spark.read.parquet(path)


def rename_features(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(PR_FEATURE_NAMES)


def contributor_dataset(
    events: DataFrame, n: int = N, window: timedelta = WINDOW, success_as_of: bool = False,
    keep_cutoff: bool = False,
) -> DataFrame:
    """Dataset of eligible, uncensored contributors from PR events."""
    ds = cohort.build_dataset(
        events, PR_ROLES, n=n, window=window, success_as_of=success_as_of, keep_cutoff=keep_cutoff
    )
    ds = rename_features(ds)
    extra = ["cutoff", "outcome_end"] if keep_cutoff else []
    return ds.select(*DATASET_COLUMNS, *extra)


def dataset_path(spark: SparkSession, folder: str, n: int = N) -> str:
    return output_path(spark, folder, f"contributor_dataset_n{n}")


def build_contributor_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the N=3, 180-day contributor dataset, write it, and return the written table."""
    path = dataset_path(spark, folder)
    contributor_dataset(load_pr_events(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dataset(spark: SparkSession, folder: str, n: int = N) -> DataFrame:
    """The contributor dataset as a lazy plan (not written)."""
    return contributor_dataset(load_pr_events(spark, folder), n=n)


def build_dataset_merged_as_of_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Variant whose merge fraction counts only merges at or before the cutoff."""
    return contributor_dataset(load_pr_events(spark, folder), success_as_of=True)


def dataset_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Latest readable creation time over all raw rows, and how many rows were unreadable."""
    raw = read_table(spark, folder, "pull_requests")
    return raw.agg(
        F.max(parse_utc("created_at")).alias("horizon"),
        F.count_if(is_unreadable("created_at")).cast("bigint").alias("unreadable_rows"),
    )


def ranked_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid PR event with its rank, the author's PR count and the previous PR's time."""
    ev = cohort.valid_events(load_pr_events(spark, folder), PR_ROLES)
    return rank_events(
        ev, ["user_id"], "ts", ["id"], rank_col="pr_rank", count_col="n_prs", prev_col="prev_ts"
    )


def rank_contributor_prs(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_prs(spark, folder).select("id", "user_id", "ts", "pr_rank", "n_prs")


def pr_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_prs(spark, folder).select(
        "id", "user_id", "pr_rank", gap_days("prev_ts", "ts").alias("days_since_prev")
    )


def eligible_prs(spark: SparkSession, folder: str, n: int = N) -> DataFrame:
    return (
        ranked_prs(spark, folder)
        .where(F.col("n_prs") >= n)
        .select("id", "user_id", "ts", "pr_rank")
    )


def observed_and_future_prs(spark: SparkSession, folder: str, n: int = N) -> DataFrame:
    return eligible_prs(spark, folder, n).withColumn(
        "part", F.when(F.col("pr_rank") <= n, F.lit("observed")).otherwise(F.lit("future"))
    )


def _cutoffs(spark: SparkSession, folder: str, n: int = N) -> tuple[DataFrame, DataFrame]:
    events = load_pr_events(spark, folder)
    feats = cohort.entity_features(events, PR_ROLES, n)
    return events, cohort.cutoffs(feats, PR_ROLES, WINDOW, cohort.horizon(events, PR_ROLES))


def contributor_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    _, cut = _cutoffs(spark, folder)
    return cut.select("user_id", "cutoff", "outcome_end", "censored")


def prs_in_outcome_window(spark: SparkSession, folder: str) -> DataFrame:
    events, cut = _cutoffs(spark, folder)
    inside = cohort.events_in_window(events, PR_ROLES, cut.where(~F.col("censored")))
    return inside.select("user_id", "id", "ts", "cutoff", "outcome_end")


def retention_labels(spark: SparkSession, folder: str) -> DataFrame:
    events, cut = _cutoffs(spark, folder)
    labelled = cohort.label_entities(events, PR_ROLES, cut.where(~F.col("censored")), WINDOW)
    return labelled.select("user_id", "label")


def contributor_features(spark: SparkSession, folder: str) -> DataFrame:
    feats = cohort.entity_features(load_pr_events(spark, folder), PR_ROLES, N)
    return rename_features(feats).select(*DATASET_COLUMNS[:-1])


def cohort_size_by_n(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives, negatives and minority count of the dataset for each candidate N."""
    many = cohort.dataset_for_many_n(load_pr_events(spark, folder), PR_ROLES, CANDIDATE_NS, WINDOW)
    counts = many.groupBy("n").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("positives"),
        F.count_if(F.col("label") == 0).cast("bigint").alias("negatives"),
    )
    all_n = many.sparkSession.createDataFrame([(int(x),) for x in CANDIDATE_NS], "n int")
    out = all_n.join(counts, "n", "left").fillna(0, ["rows", "positives", "negatives"])
    return out.select(
        "n", F.col("rows").cast("bigint").alias("rows"), "positives", "negatives",
        F.least("positives", "negatives").alias("minority"),
    ).orderBy("n")


REPO_ROLES = Roles(
    entity=("repo_id", "user_id"),
    ts="ts",
    tiebreak=("id",),
    success="merged",
    category="author_association",
)


def per_repository_dataset(spark: SparkSession, folder: str) -> DataFrame:
    events = load_pr_events(spark, folder)
    end = cohort.horizon(events, REPO_ROLES)
    ds = cohort.build_dataset(events, REPO_ROLES, n=N, window=WINDOW, end_of_data=end)
    return rename_features(ds)


def dataset_per_repository(spark: SparkSession, folder: str) -> DataFrame:
    """Contributor dataset with the (repository, author) pair as the entity."""
    repos = read_table(spark, folder, "repositories").select("repo_id", "full_name")
    ds = per_repository_dataset(spark, folder)
    return ds.join(repos, "repo_id", "left").select(
        "repo_id", "full_name", "user_id", "frac_merged", "author_association",
        "avg_days_between_prs", "days_to_reach_Nth_pr", "label",
    )


def repository_retention_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: eligible new contributors and the share who returned."""
    repos = read_table(spark, folder, "repositories").select("repo_id", "full_name")
    per_repo = per_repository_dataset(spark, folder).groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("contributors"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("returned"),
    )
    return (
        per_repo.join(repos, "repo_id", "left")
        .select(
            "repo_id", "full_name", "contributors", "returned",
            (F.col("returned") / F.col("contributors")).alias("return_rate"),
        )
        .orderBy(F.desc("contributors"), "repo_id")
    )


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate by the UTC month in which contributors reached their third PR."""
    from tenure.functions.time import utc_date

    ds = contributor_dataset(load_pr_events(spark, folder), keep_cutoff=True)
    month = F.trunc(utc_date("cutoff"), "month")
    return (
        ds.groupBy(month.alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("contributors"),
            F.count_if(F.col("label") == 1).cast("bigint").alias("returned"),
            F.avg("avg_days_between_prs").alias("mean_gap"),
        )
        .select(
            "cohort_month", "contributors", "returned",
            (F.col("returned") / F.col("contributors")).alias("return_rate"), "mean_gap",
        )
        .orderBy("cohort_month")
    )


def drift_by_cohort_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each monthly cohort's features from those of all contributors with a known outcome.

    Cohorts that move away from the rows a model was trained on tell when to
    train it again; the newest cohorts count although their outcomes are open.
    """
    from tenure.functions.time import utc_date

    numeric = ["frac_merged", "avg_days_between_prs", "days_to_reach_Nth_pr"]
    _, cut = _cutoffs(spark, folder)
    rows = rename_features(cut).select(
        F.trunc(utc_date("cutoff"), "month").alias("cohort_month"), (~F.col("censored")).alias("known"),
        "author_association", *numeric,
    )
    totals = rows.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("contributors"), F.count_if(~F.col("known")).alias("open"),
        *[F.avg(f).alias(f) for f in numeric],
    )
    known = rows.where("known").agg(*[F.avg(f).alias(f"known_{f}") for f in numeric])
    none = F.lit(None).cast("double")
    lines = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean"), F.col(f"known_{f}").alias("training_mean")) for f in numeric]
    lines.append(F.struct(F.lit("author_association").alias("feature"), none.alias("mean"), none.alias("training_mean")))
    distances = numeric_drift(rows, "cohort_month", "known", numeric).unionByName(
        category_drift(rows, "cohort_month", "known", "author_association")
    )
    return (
        totals.crossJoin(F.broadcast(known))  # one row of means
        .select("cohort_month", "contributors", "open", F.inline(F.array(*lines)))
        .join(distances, ["cohort_month", "feature"], "left")
        .select("cohort_month", "feature", "contributors", "open", "mean", "training_mean", "distance")
    )


ORDER_ROLES = Roles(
    entity=("o_custkey",),
    ts="o_orderdate",
    tiebreak=("o_orderkey",),
    success="__success",
    category="o_orderpriority",
)


def repeat_order_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Customers frozen at their third order, labelled by a repeat order within 180 days."""
    orders = read_table(spark, folder, "orders").withColumn(
        "__success", F.coalesce(F.col("o_orderstatus") == "F", F.lit(False))
    )
    ds = cohort.build_dataset(orders, ORDER_ROLES, n=3, window=timedelta(days=180))
    return ds.select("o_custkey", *cohort.FEATURE_COLUMNS, "label")


EVENT_ROLES = Roles(
    entity=("user_id",),
    ts="ts",
    tiebreak=("event_id", "event_type", "value", "props"),
    success="__success",
    category="event_type",
)


def event_return_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Users frozen at their third product event, labelled by another event within 12 hours."""
    events = read_table(spark, folder, "events").withColumn(
        "__success", F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    )
    ds = cohort.build_dataset(events, EVENT_ROLES, n=3, window=timedelta(hours=12))
    return ds.select("user_id", *cohort.FEATURE_COLUMNS, "label")


def retention_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate of new contributors by the main language of the repository they joined.

    Uses the per-repository dataset, so a contributor counts once per
    repository; repositories without a language are grouped under null.
    """
    repos = read_table(spark, folder, "repositories").select("repo_id", "language")
    per_repo = per_repository_dataset(spark, folder).join(repos, "repo_id", "left")
    return (
        per_repo.groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("contributors"),
            F.count_if(F.col("label") == 1).cast("bigint").alias("returned"),
        )
        .select("language", "contributors", "returned", (F.col("returned") / F.col("contributors")).alias("return_rate"))
        .orderBy(F.desc("contributors"), F.col("language").asc_nulls_last())
    )


def retention_by_merged_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate by how many of the first three PRs were merged (0 to 3)."""
    ds = dataset(spark, folder)
    merged = F.round(F.col("frac_merged") * F.col("n_obs_prs")).cast("int")
    return (
        ds.groupBy(merged.alias("merged_prs"))
        .agg(F.count(F.lit(1)).alias("contributors"), F.count_if(F.col("label") == 1).cast("bigint").alias("returned"))
        .select("merged_prs", "contributors", "returned", (F.col("returned") / F.col("contributors")).alias("return_rate"))
        .orderBy("merged_prs")
    )


def contributor_funnel(spark: SparkSession, folder: str, max_n: int = 10) -> DataFrame:
    """How many contributors reach their k-th PR (k = 1..max_n), and how many of those have an
    observable 180-day outcome after it; the numbers behind choosing the freeze point N."""
    from pyspark.sql import Window

    from tenure.functions.time import plus
    from tenure.operators.ranking import order_columns

    events = load_pr_events(spark, folder)
    end = cohort.horizon(events, PR_ROLES)
    w = Window.partitionBy("user_id").orderBy(*order_columns("ts", ["id"]))
    ranked = (
        cohort.valid_events(events, PR_ROLES)
        .withColumn("k", F.row_number().over(w))
        .where(F.col("k") <= max_n)
    )
    return (
        ranked.groupBy(F.col("k").cast("int").alias("k"))
        .agg(
            F.count(F.lit(1)).alias("contributors"),
            F.count_if(plus(F.col("ts"), WINDOW) <= end).cast("bigint").alias("observable"),
        )
        .orderBy("k")
    )


def repository_context_features(spark: SparkSession, folder: str, window: timedelta = WINDOW) -> DataFrame:
    """The repository of each contributor's third PR, as it stood then: age, language, recent PRs and merges.

    A PR counts for cutoffs after its creation, up to ``window`` later; as a
    merged one it counts from its merge on. So each PR is a few changes of two
    running totals, read at the cutoffs.
    """
    events = load_pr_events(spark, folder)
    labels = contributor_dataset(events, keep_cutoff=True).select("user_id", "cutoff", "label")
    first = cohort.first_events(cohort.valid_events(events, PR_ROLES), PR_ROLES, N)
    joined = first.groupBy("user_id").agg(
        F.max(F.when(F.col("rank") == N, F.col("repo_id"))).alias("repo_id"),
        F.size(F.collect_set("repo_id")).cast("bigint").alias("repos_in_first_prs"),
    )
    prs = events.where(F.col("ts").isNotNull()).withColumns(
        {"until": plus("ts", window), "merged_from": F.when(F.col("merged_ts").isNotNull(), F.greatest("ts", "merged_ts"))}
    )

    def change(at: str, opened: int, merged: int):
        return F.struct(F.col(at).alias("cutoff"), F.lit(opened).alias("prs_before"), F.lit(merged).alias("merged"))

    in_time = F.col("merged_from") < F.col("until")
    changes = prs.select("repo_id", F.inline(F.array_compact(F.array(
        change("ts", 1, 0), change("until", -1, 0),
        F.when(in_time, change("merged_from", 0, 1)), F.when(in_time, change("until", 0, -1)),
    ))))
    counted = totals_before(labels.join(joined, "user_id"), changes, "repo_id", "cutoff", ["prs_before", "merged"])
    repositories = read_table(spark, folder, "repositories").select("repo_id", "language", "created_at")
    age = elapsed_days("created_at", "cutoff")
    return counted.join(repositories, "repo_id", "left").select(
        "user_id", "repo_id", "repos_in_first_prs", "language",
        F.when(F.col("created_at") <= F.col("cutoff"), age).alias("repo_age_days"),
        "prs_before", F.try_divide("merged", "prs_before").alias("merged_before"), "label",
    )

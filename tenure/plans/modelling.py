"""Modelling jobs on the contributor dataset: splits, encoding, selection, fits, tuning.

Inputs are the processed dataset (no observed-count column, log1p mean gap)
and its stratified split with seed 42, written once under the shared folder
and read back by later jobs, which cuts the lineage back to the raw records.
The final model (boosted trees tuned with positive-class scaling on train plus
validation) is written by :func:`fit_final_weighted_boosted`; evaluation,
scoring and explanation jobs load it from there.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Callable
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.operators import features as feat
from tenure.operators import metrics as MT
from tenure.operators import models as M
from tenure.operators import sampling as S
from tenure.operators import tuning as TU
from tenure.operators.backtest import backtest
from tenure.plans.contributors import contributor_dataset, load_pr_events
from tenure.plans.dataset_profile import preprocess
from tenure.session import content_path
from tenure.sources.tables import read_if_written

SEED = 42
KS = ["2", "3", "4", "all"]
LOGISTIC_GRID = [{"c": c, "k": k} for c, k in product([0.01, 0.1, 1.0, 10.0, 100.0], KS)]
BOOSTED_GRID = [
    {"trees": t, "depth": d, "rate": r, "k": k}
    for t, d, r, k in product([50, 100, 200], [3, 5, 7], [0.01, 0.1, 0.2], KS)
]
PARALLELISM = 8
UNTUNED = M.Spec("boosted_trees", "4", {"trees": 100, "depth": 6, "rate": 0.3})
#: The same settings for models that are refitted often: grown in one job instead of one per tree level.
REFITTED = M.Spec("binned_trees", "4", dict(UNTUNED.params))

_written: set[str] = set()


def _write_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Write the table that ``make`` returns to ``path`` once per process and read it back.

    Later calls do not plan the table again, which for a small one takes longer than reading it.
    """
    if path not in _written:
        make().write.mode("overwrite").parquet(path)
        _written.add(path)
    return spark.read.parquet(path)


def processed(spark: SparkSession, folder: str) -> DataFrame:
    """The processed contributor dataset, stored once and read back."""
    return _write_once(
        spark, content_path(spark, folder, "model_input"),
        lambda: preprocess(contributor_dataset(load_pr_events(spark, folder))),
    )


def split(spark: SparkSession, folder: str) -> DataFrame:
    """Processed dataset with its 80/10/10 ``split`` column (seed 42), stored for reuse."""
    return _write_once(
        spark, content_path(spark, folder, "model_split"), lambda: S.stratified_split(processed(spark, folder), seed=SEED)
    )


def part(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    return split(spark, folder).where(F.col("split").isin(list(names)))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return split(spark, folder).select("user_id", "label", "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    return S.stratified_folds(part(spark, folder, "train"), k=5, seed=SEED).select("user_id", "label", "fold")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return S.class_weight_table(part(spark, folder, "train"))


def _encoded(spark: SparkSession, folder: str):
    df = processed(spark, folder)
    enc = Pipeline(stages=M.encoder_stages(k=None)).fit(df)
    return df, enc, enc.transform(df), M.feature_names(enc)


def one_hot_association(spark: SparkSession, folder: str) -> DataFrame:
    df = processed(spark, folder)
    model = feat.CategoryIndicators(inputCol="author_association", outputCol="__v").fit(df)
    names = model.names()
    out = model.transform(df).select("user_id", F.posexplode(vector_to_array("__v")).alias("__i", "value"))
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("__i") + 1)
    return out.select("user_id", name_of.alias("feature"), "value")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    _, _, enc_df, names = _encoded(spark, folder)
    return enc_df.select(
        "user_id",
        vector_to_array("all_features").alias("features"),
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
        "label",
    )


def mutual_information_scores(spark: SparkSession, folder: str) -> DataFrame:
    _, _, enc_df, names = _encoded(spark, folder)
    scores = feat.mutual_information(enc_df, "all_features", "label")
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("feature_index") + 1)
    return scores.select(F.col("feature_index").cast("int"), name_of.alias("feature"), "mi")


def select_k_best_features(spark: SparkSession, folder: str) -> DataFrame:
    mi = mutual_information_scores(spark, folder)
    scores = [(int(r["feature_index"]), float(r["mi"]), r["feature"]) for r in mi.collect()]
    names = {i: n for i, _, n in scores}
    rows = []
    for k in KS:
        keep = feat.top_k([(i, s) for i, s, _ in scores], k)
        rows += [(k, names[i], i, pos + 1) for pos, i in enumerate(keep)]
    return spark.createDataFrame(rows, "k string, feature string, feature_index int, position int")


def fit_logistic(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    """Coefficients of the balanced, L2-regularised logistic regression on all rows."""
    _, _, enc_df, names = _encoded(spark, folder)
    model = M.BalancedLogisticRegression(featuresCol="all_features", labelCol="label", C=c).fit(enc_df)
    coef = model.coefficients.toArray().tolist()
    rows = [(i, n, float(v)) for i, (n, v) in enumerate(zip(names, coef))]
    rows.append((-1, "intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature_index int, feature string, coefficient double")


def _fit_and_score_train(spark, folder, spec: M.Spec) -> DataFrame:
    train = part(spark, folder, "train")
    model = M.pipeline(spec).fit(train)
    return M.score(model, train)


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_score_train(spark, folder, M.Spec("random_forest", "4", {"trees": 100, "seed": SEED}))


def fit_boosted_trees(spark: SparkSession, folder: str, scale_pos: bool = False) -> DataFrame:
    spec = M.Spec("boosted_trees", "4", {"trees": 100, "depth": 6, "rate": 0.3, "scale_pos": scale_pos})
    return _fit_and_score_train(spark, folder, spec)


def predict_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on train only; predict validation and test contributors."""
    model = M.pipeline(M.Spec("logistic", "4", {"c": 1.0})).fit(part(spark, folder, "train"))
    return M.score(model, part(spark, folder, "validation", "test"), keep=("user_id", "split", "label"))


def _train_folds(spark, folder, *names) -> DataFrame:
    return S.stratified_folds(part(spark, folder, *names), k=5, seed=SEED)


def cross_validate_f1(spark: SparkSession, folder: str) -> DataFrame:
    return TU.cross_validate(M.Spec("logistic", "4", {"c": 1.0}), _train_folds(spark, folder, "train"), parallelism=PARALLELISM)


COMPARED = [
    ("logistic_regression", M.Spec("logistic", "4", {"c": 1.0})),
    ("random_forest", M.Spec("random_forest", "4", {"trees": 100, "seed": SEED})),
    ("boosted_trees", REFITTED),
]


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated F1 on train, then holdout metrics on validation, for three models.

    The boosted trees of all folds and the one for the holdout grow together, and
    so do the logistic regressions of the folds. The random forests are
    independent MLlib jobs. All three are submitted at once.
    """
    from concurrent.futures import ThreadPoolExecutor

    folds = _train_folds(spark, folder, "train")
    train, valid = part(spark, folder, "train"), part(spark, folder, "validation")

    def one(item):
        name, spec = item
        candidate = [{**spec.params, "k": spec.k}]
        if spec.kind == "binned_trees":
            (cv,), model = TU.boosted_search(candidate, folds)
        else:
            if spec.kind == "logistic":
                (cv,) = TU.logistic_search(candidate, folds)
            else:
                r = TU.cross_validate(spec, folds, parallelism=PARALLELISM).where("fold = -1").first()
                cv = {"mean_f1": r["f1"], "std_f1": r["std_f1"]}
            model = M.pipeline(spec).fit(train)
        m = MT.with_scores(MT.cells(M.score(model, valid))).first()
        return (name, cv["mean_f1"], cv["std_f1"], m["accuracy"], m["precision"], m["recall"], m["f1"],
                m["tn"], m["fp"], m["fn"], m["tp"])

    with ThreadPoolExecutor(len(COMPARED)) as ex:
        rows = list(ex.map(one, COMPARED))
    return spark.createDataFrame(rows, (
        "model string, cv_mean_f1 double, cv_std_f1 double, accuracy double, precision double, recall double, "
        "f1 double, tn bigint, fp bigint, fn bigint, tp bigint"
    ))


def _refit(spec: M.Spec, rows: DataFrame) -> PipelineModel:
    return M.pipeline(spec).fit(rows)


def tune_logistic(spark: SparkSession, folder: str, grid: list[dict] = LOGISTIC_GRID) -> DataFrame:
    """Grid over C and k by five-fold F1; the best is refitted on the train split and saved."""
    results = TU.logistic_search(grid, _train_folds(spark, folder, "train"))
    best = next(r for r in results if r["is_best"])
    model = _refit(M.Spec("logistic", best["k"], {"c": best["c"]}), part(spark, folder, "train"))
    model.write().overwrite().save(content_path(spark, folder, "models", "tuned_logistic"))
    return spark.createDataFrame(
        [(float(r["c"]), r["k"], r["mean_f1"], r["std_f1"], r["is_best"]) for r in results],
        "c double, k string, mean_f1 double, std_f1 double, is_best boolean",
    )


def _boosted_results_frame(spark, results) -> DataFrame:
    return spark.createDataFrame(
        [(int(r["trees"]), int(r["depth"]), float(r["rate"]), r["k"], r["mean_f1"], r["std_f1"], r["is_best"]) for r in results],
        "trees int, depth int, rate double, k string, mean_f1 double, std_f1 double, is_best boolean",
    )


def tuned_boosted_path(spark: SparkSession, folder: str) -> str:
    return content_path(spark, folder, "models", "tuned_boosted_trees")


def tune_boosted_trees(spark: SparkSession, folder: str, grid: list[dict] = BOOSTED_GRID) -> DataFrame:
    """Unweighted boosted-tree grid by five-fold F1; the best is fitted on the train split, saved and scored on test."""
    results, model = TU.boosted_search(grid, _train_folds(spark, folder, "train"))
    model.write().overwrite().save(tuned_boosted_path(spark, folder))
    MT.binary_metrics(M.score(model, part(spark, folder, "test"))).write.mode("overwrite").parquet(
        content_path(spark, folder, "tuned_boosted_trees_test_metrics")
    )
    return _boosted_results_frame(spark, results)


def threshold_sweep(spark: SparkSession, folder: str, model: PipelineModel | None = None) -> DataFrame:
    """Precision, recall and F1 on the validation split for each decision threshold from 0 to 1 in hundredths.

    The model is the tuned, unweighted one, which has not seen these rows.
    """
    if model is None:
        path = tuned_boosted_path(spark, folder)
        if read_if_written(spark, path + "/metadata", "text") is None:
            tune_boosted_trees(spark, folder)
        model = PipelineModel.load(path)
    return MT.by_threshold(M.score(model, part(spark, folder, "validation")))


def final_model_path(spark: SparkSession, folder: str) -> str:
    return content_path(spark, folder, "models", "final_weighted_boosted")


def fit_final_weighted_boosted(spark: SparkSession, folder: str, grid: list[dict] = BOOSTED_GRID) -> DataFrame:
    """Tune with positive-class scaling on train plus validation, refit, save, score test once."""
    results, model = TU.boosted_search(grid, _train_folds(spark, folder, "train", "validation"), scale_pos=True)
    best = next(r for r in results if r["is_best"])
    path = final_model_path(spark, folder)
    model.write().overwrite().save(path)
    record = {"trees": best["trees"], "depth": best["depth"], "rate": best["rate"], "k": best["k"],
              "mean_cv_f1": best["mean_f1"], "trained_at": datetime.datetime.now(datetime.timezone.utc).isoformat()}
    spark.createDataFrame([(json.dumps(record),)], "value string").write.mode("overwrite").text(path + "_params")
    return M.score(model, part(spark, folder, "test"))


def final_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved final model; trained first when it has not been written yet."""
    path = final_model_path(spark, folder)
    if read_if_written(spark, path + "/metadata", "text") is None:  # not trained yet for this input
        fit_final_weighted_boosted(spark, folder)
    return PipelineModel.load(path)


def test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return M.score(final_model(spark, folder), part(spark, folder, "test"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return MT.confusion_matrix(test_predictions(spark, folder))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return MT.binary_metrics(test_predictions(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return MT.classification_report(test_predictions(spark, folder))


def majority_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    test = part(spark, folder, "test").withColumn("prediction", F.lit(1))
    return MT.classification_report(test)


def save_and_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the final model before saving and after loading in a new session."""
    model = final_model(spark, folder)
    path = content_path(spark, folder, "models", "final_weighted_boosted_copy")
    model.write().overwrite().save(path)
    fresh = spark.newSession()
    loaded = PipelineModel.load(path)
    test = part(spark, folder, "test")
    before = M.score(model, test).select(
        "user_id", F.col("probability").alias("probability_before"), F.col("prediction").alias("prediction_before")
    )
    after = M.score(loaded, fresh.read.parquet(content_path(spark, folder, "model_split")).where("split = 'test'")).select(
        "user_id", F.col("probability").alias("probability_after"), F.col("prediction").alias("prediction_after")
    )
    after_path = content_path(spark, folder, "models", "final_weighted_boosted_reloaded_scores")
    after.write.mode("overwrite").parquet(after_path)
    return before.join(spark.read.parquet(after_path), "user_id").select(
        "user_id", "probability_before", "probability_after", "prediction_before", "prediction_after"
    )


CANDIDATE_NS = (2, 3, 4, 5, 10)
SWEEP_NUMERIC = ["n_obs_prs", *M.NUMERIC]


def sweep_cohort_size(spark: SparkSession, folder: str) -> DataFrame:
    """For each N: dataset size, class counts and the baseline model's validation F1 (stored)."""
    path = content_path(spark, folder, "cohort_size_sweep")
    if path not in _written:
        _sweep(spark, folder).write.mode("overwrite").parquet(path)
        _written.add(path)
    return spark.read.parquet(path).orderBy("n")


def _sweep(spark: SparkSession, folder: str) -> DataFrame:
    from concurrent.futures import ThreadPoolExecutor

    from tenure.operators import cohort
    from tenure.plans.contributors import PR_FEATURE_NAMES, PR_ROLES

    many = _write_once(
        spark, content_path(spark, folder, "datasets_by_n"),
        lambda: cohort.dataset_for_many_n(load_pr_events(spark, folder), PR_ROLES, CANDIDATE_NS).withColumnsRenamed(PR_FEATURE_NAMES),
    )
    spec = M.Spec("logistic", None, {"c": 1.0})

    def one(n):
        ds = many.where(F.col("n") == n)
        counts = S.class_counts(ds, "label")
        pos, neg = counts.get(1, 0), counts.get(0, 0)
        f1 = 0.0
        if pos and neg:
            sp = S.stratified_split(ds, seed=SEED)
            stages = M.encoder_stages(numeric=SWEEP_NUMERIC, k=None) + [spec.classifier("all_features")]
            model = Pipeline(stages=stages).fit(sp.where("split = 'train'"))
            f1 = TU.f1_of(M.score(model, sp.where("split = 'validation'")))
        return (n, pos + neg, pos, neg, float(f1))

    with ThreadPoolExecutor(len(CANDIDATE_NS)) as ex:
        rows = list(ex.map(one, CANDIDATE_NS))
    return spark.createDataFrame(rows, "n int, rows bigint, positives bigint, negatives bigint, validation_f1 double")


def choose_cohort_size(spark: SparkSession, folder: str, min_minority: int = 100) -> DataFrame:
    """The freeze point with the best validation F1 among those with enough minority examples."""
    sweep = sweep_cohort_size(spark, folder).withColumn("minority", F.least("positives", "negatives"))
    rows = sweep.collect()  # one row per candidate N
    ok = [r for r in rows if r["minority"] >= min_minority]
    rejected = sorted(int(r["n"]) for r in rows if r["minority"] < min_minority)
    if ok:
        best = sorted(ok, key=lambda r: (-r["validation_f1"], r["n"]))[0]
        out = [(int(best["n"]), float(best["validation_f1"]), int(best["minority"]), rejected)]
    else:
        out = [(None, None, None, rejected)]
    return spark.createDataFrame(out, "n int, validation_f1 double, minority bigint, rejected array<int>")


def baseline_logistic_final(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced logistic model (N=3, raw features) fitted on train plus validation, F1 on test."""
    ds = contributor_dataset(load_pr_events(spark, folder))
    sp = S.stratified_split(ds, seed=SEED)
    stages = M.encoder_stages(numeric=SWEEP_NUMERIC, k=None) + [M.Spec("logistic", None, {"c": 1.0}).classifier("all_features")]
    model = Pipeline(stages=stages).fit(sp.where(F.col("split").isin("train", "validation")))
    test = sp.where("split = 'test'")
    m = MT.with_scores(MT.cells(M.score(model, test))).first()
    return spark.createDataFrame(
        [(int(m["rows"]), int(m["tp"] + m["fn"]), float(m["f1"]))],
        "test_rows bigint, test_positives bigint, test_f1 double",
    )


def open_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Processed features of contributors whose outcome window is still open."""
    from tenure.operators import cohort
    from tenure.plans.contributors import PR_ROLES, rename_features

    events = load_pr_events(spark, folder)
    feats = cohort.entity_features(events, PR_ROLES, 3)
    cut = cohort.cutoffs(feats, PR_ROLES, "180 days", cohort.horizon(events, PR_ROLES))
    return preprocess(rename_features(cut.where("censored")).drop("cutoff", "outcome_end", "censored"))


def release_untuned_model(spark: SparkSession, folder: str, spec: M.Spec = UNTUNED) -> DataFrame:
    """Fit the boosted model without tuning, save it, test and explain it, and score every contributor.

    The saved model, its test metrics and confusion counts, the attributions of
    the test rows and the feature ranking are written under ``release``.
    """
    from tenure.operators import trees as T

    def write(df: DataFrame, name: str) -> DataFrame:
        path = content_path(spark, folder, "release", name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    path = content_path(spark, folder, "release", "model")
    _refit(spec, part(spark, folder, "train", "validation")).write().overwrite().save(path)
    model = PipelineModel.load(path)
    test = part(spark, folder, "test")
    scored = M.score(model, test)
    write(MT.binary_metrics(scored), "test_metrics")
    write(MT.confusion_matrix(scored), "test_confusion")
    ensemble = T.read_ensemble(spark, f"{path}/stages/{len(model.stages) - 1}_{model.stages[-1].uid}")
    names = M.feature_names(model)
    chosen = [names[i] for i in M.selected_indices(model)]
    attr = write(T.explain_rows(model.transform(test), ensemble, "features", "user_id", chosen), "attributions")
    write(attribution_importance(spark, folder, attr), "importance")
    everyone = split(spark, folder).unionByName(
        open_contributors(spark, folder).withColumns({"split": F.lit("open"), "label": F.lit(0)})
    )
    out = M.score(model, everyone, keep=("user_id", "split", "label"))
    return out.select(
        "user_id", "split", F.when(F.col("split") != "open", F.col("label")).cast("int").alias("label"),
        "probability", F.col("prediction").cast("int").alias("prediction"),
    )


def early_model_path(spark: SparkSession, folder: str, spec: M.Spec = REFITTED) -> str:
    """Where the model for brand-new contributors is saved; it is trained first if it is not there yet.

    When a contributor is scored at their third PR, later merges are unknown, so
    the training rows count only merges up to that time as well.
    """
    path = content_path(spark, folder, "models", "early")
    if read_if_written(spark, path + "/metadata", "text") is None:
        known = preprocess(contributor_dataset(load_pr_events(spark, folder), success_as_of=True))
        rows = _write_once(spark, content_path(spark, folder, "early_split"), lambda: S.stratified_split(known, seed=SEED))
        _refit(spec, rows.where(F.col("split").isin("train", "validation"))).write().overwrite().save(path)
    return path


def backtest_by_year(spark: SparkSession, folder: str, spec: M.Spec = REFITTED) -> DataFrame:
    """Scores of the untuned model for each year's new contributors, trained on outcomes known before it."""
    rows = _write_once(
        spark, content_path(spark, folder, "backtest_input"),
        lambda: preprocess(contributor_dataset(load_pr_events(spark, folder), success_as_of=True, keep_cutoff=True)),
    )
    return backtest(rows, spec, PARALLELISM)


def score_open_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of contributors whose outcome window is still open, with the saved final model."""
    model = final_model(spark, folder)
    open_ = open_contributors(spark, folder)
    scored = M.score(model, open_.withColumn("label", F.lit(0)), keep=(
        "user_id", "frac_merged", "author_association", "avg_days_between_prs", "days_to_reach_Nth_pr"))
    stamped = scored.withColumn("model_path", F.lit(final_model_path(spark, folder))).withColumn(
        "scored_at", F.current_timestamp())
    path = content_path(spark, folder, "open_contributor_scores")
    stamped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("model_path", "scored_at")


def tree_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Shapley attributions (log-odds) of the final model for each test contributor and selected feature."""
    from tenure.operators import trees as T

    model = final_model(spark, folder)
    names = M.feature_names(model)
    chosen = M.selected_indices(model)
    test = model.transform(part(spark, folder, "test"))
    return T.explain_rows(test, model.stages[-1].ensemble(), "features", "user_id", [names[i] for i in chosen])


def attribution_importance(spark: SparkSession, folder: str, attr: DataFrame | None = None) -> DataFrame:
    from pyspark.sql import Window

    attr = attr if attr is not None else tree_attributions(spark, folder)
    imp = attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs"))
    return imp.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs"), "feature")).cast("int"))


def attribution_summary(spark: SparkSession, folder: str, attr: DataFrame | None = None) -> DataFrame:
    from pyspark.sql import Window

    attr = attr if attr is not None else tree_attributions(spark, folder)
    imp = attribution_importance(spark, folder, attr)
    w = Window.partitionBy("feature")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    scaled = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("value") - lo) / (hi - lo))
    return attr.join(imp.select("feature", "rank"), "feature").select(
        "user_id", "feature", "rank", "value", scaled.alias("value_scaled"), "attribution"
    )


def attribution_waterfall(spark: SparkSession, folder: str, user: int | None = None, attr: DataFrame | None = None) -> DataFrame:
    from pyspark.sql import Window

    attr = attr if attr is not None else tree_attributions(spark, folder)
    who = F.lit(user) if user is not None else attr.agg(F.min("user_id")).scalar()
    rows = attr.where(F.col("user_id") == who)
    order = Window.orderBy(F.desc(F.abs("attribution")), "feature")
    return rows.select(
        F.row_number().over(order).cast("int").alias("step"), "feature", "value", "attribution",
        (F.col("base_value") + F.sum("attribution").over(order.rowsBetween(Window.unboundedPreceding, 0))).alias("running"),
    )


def attribution_dependence(spark: SparkSession, folder: str, feature: str = "avg_days_between_prs", attr: DataFrame | None = None) -> DataFrame:
    """The feature's value against its attribution, with the most strongly interacting other feature.

    The partner is the other selected feature whose values correlate most (in
    absolute value) with the feature's attributions.
    """
    attr = attr if attr is not None else tree_attributions(spark, folder)
    main = attr.where(F.col("feature") == feature).select("user_id", "value", "attribution")
    others = attr.where(F.col("feature") != feature).select("user_id", F.col("feature").alias("other_feature"), F.col("value").alias("other_value"))
    pairs = main.join(others, "user_id")
    strength = pairs.groupBy("other_feature").agg(F.abs(F.corr("attribution", "other_value")).alias("s"))
    partner = strength.agg(F.max_by("other_feature", F.struct(F.coalesce("s", F.lit(-1.0)), F.col("other_feature")))).scalar()
    return pairs.where(F.col("other_feature") == partner).select("user_id", "value", "attribution", "other_feature", "other_value")


def explain_final_model(spark: SparkSession, folder: str) -> DataFrame:
    """Attributions of the final model written with the chart tables; returns the feature ranking."""
    attr_path = content_path(spark, folder, "explain", "tree_attributions")
    tree_attributions(spark, folder).write.mode("overwrite").parquet(attr_path)
    attr = spark.read.parquet(attr_path)
    imp = attribution_importance(spark, folder, attr)
    imp.write.mode("overwrite").parquet(content_path(spark, folder, "explain", "attribution_importance"))
    attribution_summary(spark, folder, attr).write.mode("overwrite").parquet(content_path(spark, folder, "explain", "attribution_summary"))
    attribution_waterfall(spark, folder, attr=attr).write.mode("overwrite").parquet(content_path(spark, folder, "explain", "attribution_waterfall"))
    if attr.where(F.col("feature") == "avg_days_between_prs").limit(1).count():
        attribution_dependence(spark, folder, attr=attr).write.mode("overwrite").parquet(
            content_path(spark, folder, "explain", "attribution_dependence"))
    return spark.read.parquet(content_path(spark, folder, "explain", "attribution_importance"))

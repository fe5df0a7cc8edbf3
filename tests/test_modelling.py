"""Splits, folds, weights, metrics, logistic optimality, selection and attributions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenure.operators import metrics as MT
from tenure.operators import models as M
from tenure.operators import sampling as S
from tenure.operators import tuning as TU
from tenure.operators.features import mutual_information, top_k


def keyed_labels(spark, pos, neg, offset=0):
    rows = [(offset + i, 1) for i in range(pos)] + [(offset + pos + i, 0) for i in range(neg)]
    return spark.createDataFrame(rows, "user_id bigint, label int")


def test_split_quotas_match_published_sizes():
    q = S.split_quotas({1: 234, 0: 132})
    assert (q["train"][1], q["train"][0]) == (187, 105)
    assert (q["validation"][1], q["validation"][0]) == (24, 13)
    assert (q["test"][1], q["test"][0]) == (23, 14)


def test_split_is_exact_and_independent_of_partitioning(spark):
    df = keyed_labels(spark, 234, 132)
    a = S.stratified_split(df).groupBy("split", "label").count().collect()
    counts = {(r["split"], r["label"]): r["count"] for r in a}
    assert counts == {("train", 1): 187, ("train", 0): 105, ("validation", 1): 24,
                      ("validation", 0): 13, ("test", 1): 23, ("test", 0): 14}
    one = {r["user_id"]: r["split"] for r in S.stratified_split(df.repartition(7)).collect()}
    two = {r["user_id"]: r["split"] for r in S.stratified_split(df.coalesce(1)).collect()}
    assert one == two
    other_seed = {r["user_id"]: r["split"] for r in S.stratified_split(df, seed=7).collect()}
    assert other_seed != one


def test_folds_are_balanced(spark):
    df = keyed_labels(spark, 187, 105)
    sizes = S.stratified_folds(df).groupBy("label", "fold").count().collect()
    for label in (0, 1):
        ns = [r["count"] for r in sizes if r["label"] == label]
        assert len(ns) == 5 and max(ns) - min(ns) <= 1


def test_class_weights(spark):
    rows = {(r["mode"], r["label"]): r["weight"] for r in S.class_weight_table(keyed_labels(spark, 187, 105)).collect()}
    assert rows[("balanced", 1)] == pytest.approx(292 / (2 * 187))
    assert rows[("balanced", 0)] == pytest.approx(292 / (2 * 105))
    assert rows[("scale_pos", 1)] == pytest.approx(105 / 187)
    assert rows[("scale_pos", 0)] == 1.0
    with pytest.raises(ValueError):
        S.class_weight_table(keyed_labels(spark, 5, 0))


def scored_rows(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame(rows, "label int, prediction int")


def test_classification_report_values(spark):
    rep = {r["row"]: r for r in MT.classification_report(scored_rows(spark, 4, 10, 2, 21)).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.677419, abs=1e-6)
    assert rep["1"]["recall"] == pytest.approx(0.913043, abs=1e-6)
    assert rep["1"]["f1"] == pytest.approx(0.777778, abs=1e-6)
    assert rep["0"]["f1"] == pytest.approx(0.4, abs=1e-6)
    assert rep["accuracy"]["f1"] == pytest.approx(0.675676, abs=1e-6)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.634835, abs=1e-6)
    assert rep["0"]["support"] == 14 and rep["1"]["support"] == 23


def test_metrics_without_predicted_positives(spark):
    m = MT.binary_metrics(scored_rows(spark, 5, 0, 3, 0)).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
    cm = {(r["label"], r["prediction"]): r["count"] for r in MT.confusion_matrix(scored_rows(spark, 5, 0, 3, 0)).collect()}
    assert cm == {(0, 0): 5, (0, 1): 0, (1, 0): 3, (1, 1): 0}


def planted(spark, n=2000, seed=3):
    """Made-up contributors whose label depends on the mean gap only, 5% flipped."""
    rng = np.random.default_rng(seed)
    gap = rng.exponential(1.0, n)
    cut = np.quantile(gap, 0.64)
    label = (gap < cut).astype(int)
    flip = rng.random(n) < 0.05
    label[flip] = 1 - label[flip]
    assoc = rng.choice(["CONTRIBUTOR", "MEMBER", "NONE"], n)
    rows = [
        (i, float(rng.random()), str(assoc[i]), float(gap[i]), int(rng.integers(0, 100)), int(label[i]))
        for i in range(n)
    ]
    return spark.createDataFrame(
        rows, "user_id bigint, frac_merged double, author_association string, avg_days_between_prs double, "
              "days_to_reach_Nth_pr bigint, label int")


def test_planted_signal_is_found(spark):
    df = planted(spark)
    sp = S.stratified_split(df)
    train, valid = sp.where("split = 'train'"), sp.where("split = 'validation'")
    enc = M.pipeline(M.Spec("logistic", None)).getStages()[:2]
    from pyspark.ml import Pipeline

    prepared = Pipeline(stages=enc).fit(train).transform(train)
    scores = [(int(r["feature_index"]), r["mi"]) for r in mutual_information(prepared, "all_features", "label").collect()]
    best = top_k(scores, 1)
    assert best == [4]  # indicators 0..2, then frac_merged, avg_days_between_prs
    model = M.pipeline(M.Spec("logistic", "2")).fit(train)
    f1 = TU.f1_of(M.score(model, valid))
    pos = valid.where("label = 1").count() / valid.count()
    assert f1 > 2 * pos / (1 + pos) + 0.02


def test_logistic_gradient_is_zero_at_optimum(spark):
    df = planted(spark, n=400, seed=5)
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    prep = Pipeline(stages=M.encoder_stages(k=None)).fit(df).transform(df)
    model = M.BalancedLogisticRegression(featuresCol="all_features", labelCol="label", C=1.0).fit(prep)
    rows = prep.select(vector_to_array("all_features").alias("x"), "label").collect()
    X = np.array([r["x"] for r in rows])
    y = np.array([r["label"] for r in rows])
    n, n1 = len(y), y.sum()
    s = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    w = model.coefficients.toArray()
    p = 1 / (1 + np.exp(-(X @ w + model.intercept)))
    grad_w = w + 1.0 * X.T @ (s * (p - y))
    grad_b = np.sum(s * (p - y))
    assert np.max(np.abs(grad_w)) < 1e-3 * max(1.0, np.abs(X.T @ (s * y)).max())
    assert abs(grad_b) < 1e-3 * n


def test_attributions_add_up_and_model_reloads(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from tenure.operators import trees as T

    df = planted(spark, n=300, seed=9)
    model = M.pipeline(M.Spec("boosted_trees", "3", {"trees": 8, "depth": 3, "rate": 0.3})).fit(df)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = {r["user_id"]: r["probability"] for r in M.score(model, df).collect()}
    b = {r["user_id"]: r["probability"] for r in M.score(loaded, df).collect()}
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)
    last = len(model.stages) - 1
    ens = T.read_ensemble(spark, f"{path}/stages/{last}_{model.stages[-1].uid}")
    out = model.transform(df.limit(20))
    attr = T.explain_rows(out, ens, "features", "user_id", ["f0", "f1", "f2"])
    totals = {r["user_id"]: r["s"] + r["b"] for r in attr.groupBy("user_id").agg(
        F.sum("attribution").alias("s"), F.first("base_value").alias("b")).collect()}
    for k, total in totals.items():
        p = a[k]
        assert total == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_approximate_mutual_information_is_close(spark):
    from pyspark.ml import Pipeline

    df = planted(spark, n=1500, seed=11)
    prepared = Pipeline(stages=M.encoder_stages(k=None)).fit(df).transform(df)
    exact = {r["feature_index"]: r["mi"] for r in mutual_information(prepared, "all_features", "label").collect()}
    approx = {r["feature_index"]: r["mi"] for r in mutual_information(prepared, "all_features", "label", approx=True).collect()}
    assert exact.keys() == approx.keys()
    for i in exact:
        assert approx[i] == pytest.approx(exact[i], abs=0.01)


def test_category_encoder_orders_and_handles_unknown(spark):
    from pyspark.ml.functions import vector_to_array

    from tenure.operators.features import CategoryIndicators

    fit_rows = spark.createDataFrame([("b",), ("B",), (None,), ("a",)], "author_association string")
    model = CategoryIndicators(inputCol="author_association", outputCol="v").fit(fit_rows)
    assert model.names() == ["author_association_B", "author_association_a", "author_association_b",
                             "author_association_nan"]
    # "ONLY_IN_HOLDOUT" is a made-up category never seen when fitting
    new_rows = spark.createDataFrame([("a",), (None,), ("ONLY_IN_HOLDOUT",)], "author_association string")
    out = {r["author_association"]: r["x"] for r in
           model.transform(new_rows).select("author_association", vector_to_array("v").alias("x")).collect()}
    assert out["a"] == [0.0, 1.0, 0.0, 0.0]
    assert out[None] == [0.0, 0.0, 0.0, 1.0]
    assert out["ONLY_IN_HOLDOUT"] == [0.0, 0.0, 0.0, 0.0]

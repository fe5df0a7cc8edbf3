"""The final-model jobs, trained with a small grid, keep the laws their outputs promise."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tenure.operators import metrics as MT
from tenure.plans import modelling as MD

SMALL_GRID = [{"trees": t, "depth": 2, "rate": 0.3, "k": k} for t in (3, 6) for k in ("2", "all")]


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    preds = MD.fit_final_weighted_boosted(spark, folder, grid=SMALL_GRID).collect()
    return folder, preds


def test_final_predictions_cover_the_test_split(spark, trained):
    folder, preds = trained
    test = MD.part(spark, folder, "test")
    assert len(preds) == test.count()
    assert all(0.0 <= p["probability"] <= 1.0 and p["prediction"] == int(p["probability"] > 0.5) for p in preds)
    cm = {(r["label"], r["prediction"]): r["count"] for r in MD.confusion_matrix(spark, folder).collect()}
    assert len(cm) == 4
    assert cm[(1, 0)] + cm[(1, 1)] == test.where("label = 1").count()


def test_attributions_explain_log_odds(spark, trained):
    folder, preds = trained
    attr = MD.tree_attributions(spark, folder).cache()
    prob = {p["user_id"]: p["probability"] for p in preds}
    totals = attr.groupBy("user_id").agg(F.sum("attribution").alias("s"), F.first("base_value").alias("b")).collect()
    for r in totals:
        p = min(max(prob[r["user_id"]], 1e-15), 1 - 1e-15)
        assert r["s"] + r["b"] == pytest.approx(math.log(p / (1 - p)), abs=1e-6)
    imp = {r["feature"]: r for r in MD.attribution_importance(spark, folder, attr).collect()}
    mean_abs = {r["feature"]: r["m"] for r in attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("m")).collect()}
    assert {f: r["mean_abs"] for f, r in imp.items()} == pytest.approx(mean_abs, abs=1e-9)
    assert sorted(r["rank"] for r in imp.values()) == list(range(1, len(imp) + 1))
    summary = MD.attribution_summary(spark, folder, attr).collect()
    assert all(0.0 <= r["value_scaled"] <= 1.0 for r in summary)
    steps = MD.attribution_waterfall(spark, folder, attr=attr).orderBy("step").collect()
    user = attr.agg(F.min("user_id")).first()[0]
    p = min(max(prob[user], 1e-15), 1 - 1e-15)
    assert steps[-1]["running"] == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_reload_and_open_contributors(spark, trained):
    folder, _ = trained
    rows = MD.save_and_load_model(spark, folder).collect()
    assert rows and all(abs(r["probability_before"] - r["probability_after"]) < 1e-12 for r in rows)
    open_rows = MD.score_open_contributors(spark, folder).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in open_rows)


def test_thresholds_equal_direct_counts(spark, trained):
    folder, _ = trained
    scored = MD.M.score(MD.final_model(spark, folder), MD.part(spark, folder, "train", "validation"))
    rows = [(r["label"], r["probability"]) for r in scored.collect()]
    rows += [(1, i / 100) for i in range(101)] + [(0, i / 100) for i in range(101)]
    lines = MT.by_threshold(spark.createDataFrame(rows, "label int, probability double")).collect()
    assert len(lines) == 101
    for r in lines:
        said = [y for y, p in rows if p > r["threshold"]]
        tp, fp = sum(said), len(said) - sum(said)
        positives = sum(y for y, _ in rows)
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, positives - tp, len(rows) - positives - fp)
        assert r["f1"] == pytest.approx(2 * tp / (positives + len(said)) if tp else 0)
    sweep = MD.threshold_sweep(spark, folder, MD.final_model(spark, folder)).collect()
    at_one = next(r for r in sweep if r["threshold"] == 1)
    assert at_one["tp"] == at_one["fp"] == 0 and len(sweep) == 101


def test_logistic_grid_has_one_best(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    grid = [{"c": c, "k": k} for c in (0.1, 1.0) for k in ("2", "all")]
    rows = MD.tune_logistic(spark, folder, grid=grid).collect()
    assert len(rows) == 4 and sum(r["is_best"] for r in rows) == 1
    best = max(rows, key=lambda r: r["mean_f1"])
    assert [r for r in rows if r["is_best"]][0]["mean_f1"] == pytest.approx(best["mean_f1"])

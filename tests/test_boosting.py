"""Boosted trees of many settings at once, against a plain loop over rows and splits."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tenure.operators import boosting
from tenure.operators.boosting import BoostedTreesModel, Setting, boost, find_bins
from tenure.session import kept

SETTINGS = [
    Setting(1, 0.5, (0, 1, 2), None), Setting(3, 0.3, (0, 1, 2), None, 0.5), Setting(3, 0.3, (0, 2), 1), Setting(2, 1.0, (1,), 0, 2.0),
]


def made_rows(n=90):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(n, 3)), 1)
    x[:, 1] = x[:, 1] > 0
    label = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=n) / 2 > 0.3).astype(int)
    return x, label, np.arange(n) % 3


def grown_plainly(x, label, seen, setting, trees):
    """Log-odds of all rows after boosting on those seen, one split at a time."""
    def leaf(g, h):
        return g * g / (h + 1)

    def grow(rows, depth):
        g, h = grad[rows].sum(), curve[rows].sum()
        best = (1e-9, None)
        for f in setting.features if depth else ():
            for cut in sorted(set(x[:, f]))[:-1]:
                left = rows & (x[:, f] <= cut)
                hl = curve[left].sum()
                if hl >= 1 and h - hl >= 1:
                    gl = grad[left].sum()
                    gain = round(leaf(gl, hl) + leaf(g - gl, h - hl) - leaf(g, h), 9)
                    if gain > best[0]:
                        best = (gain, f, cut)
        if best[1] is None:
            return lambda r: -g / (h + 1)
        _, f, cut = best
        low, high = grow(rows & (x[:, f] <= cut), depth - 1), grow(rows & (x[:, f] > cut), depth - 1)
        return lambda r: low(r) if r[f] <= cut else high(r)

    score = np.zeros(len(x))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        weight = np.where(label == 1, setting.scale_pos, 1.0) * seen
        grad, curve = weight * (p - label), weight * p * (1 - p)
        tree = grow(seen, setting.depth)
        score = score + setting.rate * np.array([tree(r) for r in x])
    return score


@pytest.mark.parametrize("block_rows", [10_000, 35])
def test_equals_growing_one_model_at_a_time(spark, tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", block_rows)
    x, label, fold = made_rows()
    rows = [(i, r.tolist(), int(y), int(f)) for i, (r, y, f) in enumerate(zip(x, label, fold))]
    df = spark.createDataFrame(rows, "id long, x array<double>, label int, fold int").repartition(4)
    df = df.select("id", array_to_vector("x").alias("features"), "label", "fold")
    bins = find_bins(df, "features")
    found = boost(df, SETTINGS, [2, 5], bins)
    for m, s in enumerate(SETTINGS):
        seen = np.ones(len(x), bool) if s.held_out is None else fold != s.held_out
        for trees in (2, 5):
            score = grown_plainly(x, label, seen, s, trees)
            said, true = score[~seen] > 0, label[~seen] == 1
            assert found.counts[trees][:, m].tolist() == [(said & true).sum(), (said & ~true).sum(), (~said & true).sum()]
        if s.held_out is None:
            model = BoostedTreesModel.of(found.trees[m], s.rate, list(s.features), bins)
            model.write().overwrite().save(f"{tmp_path}/model{m}")
            scored = BoostedTreesModel.load(f"{tmp_path}/model{m}").transform(df).select("id", vector_to_array("probability")[1].alias("p"))
            for r in scored.collect():
                assert math.log(r["p"] / (1 - r["p"])) == pytest.approx(score[r["id"]], abs=1e-4)


def test_equal_rows_take_no_job_per_tree(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 40)
    rows = [([float(i % 4), float(i % 3)], int(i % 5 < i % 4), i % 3) for i in range(120)]
    df = spark.createDataFrame(rows, "x array<double>, label int, fold int").select(array_to_vector("x").alias("features"), "label", "fold")
    bins = find_bins(df, "features")
    spark.sparkContext.setJobGroup("equal-rows", "boosting of equal rows")
    found = boost(df, [Setting(2, 0.3, (0, 1)), Setting(2, 0.3, (0, 1), 1)], [20], bins)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found.trees[0]) == 20
    assert found.counts[20][:, 0].sum() == 0 < found.counts[20][:, 1].sum()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("equal-rows")) < 20


def test_models_are_dealt_by_features_and_depth():
    settings = [Setting(d, 0.1, f, fold) for d in (2, 4) for f in ((0,), (0, 1, 2)) for fold in (None, 0, 1)]
    groups = boosting._groups(settings, 4)
    assert sorted(sum(groups, [])) == list(range(len(settings)))
    assert [{(settings[m].depth, settings[m].features) for m in g} for g in groups] == [
        {(4, (0, 1, 2))}, {(4, (0,))}, {(2, (0, 1, 2))}, {(2, (0,))},
    ]


def test_kept_table_has_no_empty_partitions(spark):
    counts = spark.range(1000).repartition(4).groupBy((F.col("id") % 50).alias("k")).count()
    table = kept(counts)
    assert table.rdd.getNumPartitions() == 1
    assert sorted(table.collect()) == sorted(counts.collect())


def test_every_group_of_models_has_its_own_task(spark):
    groups = [[i, i + 30] for i in range(30)]
    dealt = boosting._dealt(spark.sparkContext.parallelize(["block"], 1), groups)
    assert dealt.glom().map(len).collect() == [1] * len(groups)


def test_nodes_too_small_to_split_are_not_summed():
    bins, asked = boosting.Bins([[0.5, 1.5, 2.5]]), []

    def sums(tree, slots, allowed, level):
        asked.append(len(allowed))
        # weight, gradient and curvature of the node, the split's place, and the same sums of its left side
        return [(0, np.array([[40.0, 1.0, 10.0, 1, 36.0, 3.0, 9.0]] if level == 0 else [[36.0, 3.0, 9.0, -1, 0, 0, 0]] * len(allowed)))]

    tree, levels = boosting._grow([Setting(3, 0.1, (0,))], bins, sums)
    assert asked == [1, 1]  # the right side has a curvature of 1, and a split needs 1 on both sides
    assert levels == 2 and tree.cut[0, :3].tolist() == [1, -1, -1]

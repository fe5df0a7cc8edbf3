"""Tree ensembles read from fitted MLlib models: prefix scoring and Shapley attributions.

A saved MLlib tree model stores its nodes as Parquet (``data``: one row per
node with its tree, children, split and impurity statistics; ``treesMetadata``:
tree weights), so the ensemble is read back with Spark, without private JVM
access. The ensemble is bounded by the model's parameters (trees x nodes), not
by the data, and is shipped to the executors as a broadcast value.

Scores. For boosted trees with log loss, MLlib's probability is
``1 / (1 + exp(-2F))`` with ``F`` the weighted tree sum, so the log-odds are
``2F``. The first ``m`` trees of an ensemble are exactly the model MLlib
would have grown with ``m`` iterations, which lets a tuning job score several
tree counts from one fit.

Attributions are exact Shapley values of the expected tree output, where unknown
features follow both branches weighted by training cover. They are computed from
that definition for whole batches of rows, in ``mapInPandas`` over the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    categories: list  # per node: None for a threshold split, else the left categories
    value: np.ndarray
    cover: np.ndarray


@dataclass
class Ensemble:
    trees: list[Tree]
    weights: np.ndarray
    margin_scale: float  # log-odds = margin_scale * sum(weights * tree outputs)


def read_ensemble(spark: SparkSession, path: str, margin_scale: float = 2.0) -> Ensemble:
    """Trees of a saved MLlib tree-ensemble model at ``path``."""
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").getItem(0).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("cut"),
        F.col("nodeData.split.numCategories").alias("num_categories"),
    )
    # tree metadata rows are (tree id, tree metadata JSON, tree weight)
    meta_df = spark.read.parquet(f"{path}/treesMetadata")
    tid_col, weight_col = meta_df.columns[0], meta_df.columns[2]
    meta = meta_df.select(tid_col, weight_col).collect()
    weights = {int(r[0]): float(r[1]) for r in meta}
    by_tree: dict[int, list] = {}
    for r in nodes.collect():  # the model's nodes, bounded by trees x 2^depth
        by_tree.setdefault(int(r["treeID"]), []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(rows)
        t = Tree(
            left=np.full(n, -1, dtype=np.int64), right=np.full(n, -1, dtype=np.int64),
            feature=np.full(n, -1, dtype=np.int64), threshold=np.zeros(n), categories=[None] * n,
            value=np.zeros(n), cover=np.zeros(n),
        )
        for r in rows:
            i = int(r["id"])
            t.value[i] = float(r["prediction"])
            t.cover[i] = float(r["cover"])
            if int(r["left"]) >= 0:
                t.left[i], t.right[i], t.feature[i] = int(r["left"]), int(r["right"]), int(r["feature"])
                if int(r["num_categories"]) >= 0:
                    t.categories[i] = set(float(v) for v in r["cut"])
                else:
                    t.threshold[i] = float(r["cut"][0])
        trees.append(t)
    return Ensemble(trees=trees, weights=np.array([weights[i] for i in sorted(weights)]), margin_scale=margin_scale)


def _goes_left(t: Tree, node: int, v: float) -> bool:
    cats = t.categories[node]
    return (v in cats) if cats is not None else (v <= t.threshold[node])


def tree_outputs(t: Tree, X: np.ndarray) -> np.ndarray:
    """Leaf value of every row of ``X`` (vectorised over rows, one step per level)."""
    node = np.zeros(len(X), dtype=np.int64)
    while True:
        internal = t.left[node] >= 0
        if not internal.any():
            return t.value[node]
        idx = np.nonzero(internal)[0]
        nd = node[idx]
        vals = X[idx, t.feature[nd]]
        left = np.array([_goes_left(t, n, v) for n, v in zip(nd, vals)]) if any(
            t.categories[n] is not None for n in set(nd.tolist())
        ) else vals <= t.threshold[nd]
        node[idx] = np.where(left, t.left[nd], t.right[nd])


def prefix_log_odds(ens: Ensemble, X: np.ndarray, counts: list[int]) -> np.ndarray:
    """Log-odds of the first ``m`` trees for each ``m`` in ``counts``: shape (rows, len(counts))."""
    out = np.zeros((len(X), len(counts)))
    running = np.zeros(len(X))
    targets = {m: j for j, m in enumerate(counts)}
    for i, t in enumerate(ens.trees):
        running = running + ens.weights[i] * tree_outputs(t, X)
        if (i + 1) in targets:
            out[:, targets[i + 1]] = ens.margin_scale * running
    return out


def expected_value(t: Tree) -> float:
    """Cover-weighted mean leaf value of a tree."""
    leaves = t.left < 0
    return float(np.sum(t.value[leaves] * t.cover[leaves]) / t.cover[0])


def base_value(ens: Ensemble) -> float:
    return ens.margin_scale * float(sum(w * expected_value(t) for w, t in zip(ens.weights, ens.trees)))


def _leaf_paths(t: Tree) -> list[tuple[int, list[tuple[int, bool, float]]]]:
    """Each leaf with its path: per inner node, whether it goes left and the share of cover that does so."""
    paths, open_ = [], [(0, [])]
    while open_:
        node, path = open_.pop()
        if t.left[node] < 0:
            paths.append((node, path))
            continue
        for child, left in ((int(t.left[node]), True), (int(t.right[node]), False)):
            open_.append((child, [*path, (node, left, t.cover[child] / t.cover[node])]))
    return paths


def tree_attributions(t: Tree, X: np.ndarray) -> np.ndarray:
    """Shapley values of one tree's output, for all rows of ``X`` at once.

    With only the features of a set known, a row reaches a leaf with probability
    ``prod(agrees) * prod(share)``: over the known features on the leaf's path,
    whether the row agrees with it; over the others, the share of cover that
    does. The Shapley weights of a set of size s among m features are the
    integral of ``q^s (1 - q)^(m - 1 - s)`` over q from 0 to 1, so the sum over
    all sets is the integral of a product with one factor per feature,
    ``q * agrees + (1 - q) * share``. It is a polynomial in q, which
    Gauss-Legendre points integrate exactly.
    """
    goes_left = {
        node: np.isin(X[:, t.feature[node]], list(t.categories[node])) if t.categories[node] is not None
        else X[:, t.feature[node]] <= t.threshold[node]
        for node in np.flatnonzero(t.left >= 0)
    }
    out = np.zeros(X.shape)
    for leaf, path in _leaf_paths(t):
        agrees: dict[int, np.ndarray] = {}
        share: dict[int, float] = {}
        for node, left, part in path:
            f = int(t.feature[node])
            agrees[f] = agrees.get(f, True) & (goes_left[node] == left)
            share[f] = share.get(f, 1.0) * part
        points, weights = np.polynomial.legendre.leggauss(len(share) // 2 + 1)
        for q, weight in zip((points + 1) / 2, weights / 2):
            factors = {f: q * agrees[f] + (1 - q) * share[f] for f in share}
            for f in share:
                others = np.ones(len(X))
                for g in share:
                    if g != f:
                        others = others * factors[g]
                out[:, f] += weight * t.value[leaf] * (agrees[f] - share[f]) * others
    return out


def attributions(ens: Ensemble, X: np.ndarray) -> np.ndarray:
    """Shapley values of the ensemble's log-odds, in the shape of ``X`` (one row or many)."""
    rows = np.atleast_2d(X)
    total = sum(w * tree_attributions(t, rows) for w, t in zip(ens.weights, ens.trees))
    return (ens.margin_scale * total).reshape(np.shape(X))


def explain_rows(df: DataFrame, ens: Ensemble, features_col: str, key: str, names: list[str]) -> DataFrame:
    """One row per (key, feature): feature value, attribution and base value."""
    from pyspark.ml.functions import vector_to_array

    from tenure.session import ship_package

    spark = df.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast(ens)
    base = base_value(ens)
    names_b = list(names)

    def run(batches):
        import pandas as pd

        e = shipped.value
        for pdf in batches:
            if not len(pdf):
                continue
            X = np.stack([np.asarray(v, dtype=float) for v in pdf["__x"]])
            yield pd.DataFrame({
                key: np.repeat(pdf["__key"].to_numpy(), X.shape[1]), "feature": names_b * len(X),
                "value": X.ravel(), "attribution": attributions(e, X).ravel(), "base_value": base,
            })

    rows = df.select(F.col(key).alias("__key"), vector_to_array(F.col(features_col)).alias("__x"))
    schema = f"{key} bigint, feature string, value double, attribution double, base_value double"
    return rows.mapInPandas(run, schema)


def brute_force_shapley(value_of_subset, m: int) -> np.ndarray:
    """Exact Shapley values by enumerating subsets (for checking small cases)."""
    from itertools import combinations

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for s in combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (value_of_subset(set(s) | {i}) - value_of_subset(set(s)))
    return phi


def conditional_expectation(t: Tree, x: np.ndarray, known: set) -> float:
    """Expected tree output when only ``known`` features of ``x`` are fixed (cover-weighted)."""

    def walk(node):
        if t.left[node] < 0:
            return t.value[node]
        f = int(t.feature[node])
        if f in known:
            return walk(int(t.left[node]) if _goes_left(t, node, x[f]) else int(t.right[node]))
        lft, rgt = int(t.left[node]), int(t.right[node])
        return (t.cover[lft] * walk(lft) + t.cover[rgt] * walk(rgt)) / t.cover[node]

    return walk(0)

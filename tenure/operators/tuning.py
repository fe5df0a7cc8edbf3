"""Cross-validation and grid search with per-fold refitting.

Everything fitted (categories, selected features, class weights, the
classifier) is refitted on each fold's training rows. Work is organised so
that shared pieces are fitted once:

* per fold, the encoder and the feature scores are fitted once; each feature
  count k only slices the scored vector;
* boosted trees of all candidates and folds grow together, and the largest tree
  count serves every smaller one, because the first m trees of a boosted ensemble
  are the m-tree model;
* logistic regressions of all candidates and folds take their steps together.

Other fits are ordinary distributed MLlib jobs. Independent fits are submitted
from a thread pool (``parallelism``) so that small fits overlap on the cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators import boosting, logistic
from tenure.operators import features as feat
from tenure.operators import models as M
from tenure.operators.metrics import cells, with_scores
from tenure.session import kept


def f1_of(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    r = with_scores(cells(scored, label, prediction)).select("f1").first()
    return float(r["f1"])


@dataclass
class PreparedFold:
    fold: int
    encoder: PipelineModel
    scores: list[tuple[int, float]]
    train: DataFrame
    valid: DataFrame

    def slicer(self, k: str) -> VectorSlicer:
        return VectorSlicer(inputCol="all_features", outputCol="features", indices=feat.top_k(self.scores, k))


def prepare(train: DataFrame, valid: DataFrame, fold: int, label: str = "label") -> PreparedFold:
    """Fit encoder and feature scores on ``train``; encode both sides and cache them."""
    from pyspark.ml import Pipeline

    enc = Pipeline(stages=M.encoder_stages(k=None, label=label)).fit(train)
    tr = enc.transform(train).cache()
    va = enc.transform(valid).cache()
    scores = [
        (int(r["feature_index"]), float(r["mi"]))
        for r in feat.mutual_information(tr, "all_features", label).collect()
    ]
    return PreparedFold(fold, enc, scores, tr, va)


def prepare_folds(df: DataFrame, fold_col: str = "fold", label: str = "label", parallelism: int = 8) -> list[PreparedFold]:
    folds = sorted(int(r[0]) for r in df.select(fold_col).distinct().collect())

    def one(f):
        return prepare(df.where(F.col(fold_col) != f), df.where(F.col(fold_col) == f), f, label)

    with ThreadPoolExecutor(max(1, min(parallelism, len(folds)))) as ex:
        return list(ex.map(one, folds))


def assemble_model(enc: PipelineModel, slicer: VectorSlicer, classifier_model) -> PipelineModel:
    return PipelineModel(stages=[*enc.stages, slicer, classifier_model])


def fit_on(prep_train: DataFrame, slicer: VectorSlicer, spec: M.Spec, label: str = "label"):
    sliced = slicer.transform(prep_train)
    return spec.classifier("features", label).fit(sliced)


def scored(model, slicer: VectorSlicer, prepared: DataFrame, keep=("user_id", "label")) -> DataFrame:
    out = model.transform(slicer.transform(prepared))
    prob = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))


def cross_validate(spec: M.Spec, df: DataFrame, fold_col: str = "fold", label: str = "label", parallelism: int = 8) -> DataFrame:
    """Class-1 F1 per fold (refitting everything per fold), plus a mean row with fold -1."""
    prepared = prepare_folds(df, fold_col, label, parallelism)

    def one(p: PreparedFold):
        sl = p.slicer(spec.k)
        m = fit_on(p.train, sl, spec, label)
        s = scored(m, sl, p.valid)
        return p.fold, int(p.valid.count()), f1_of(s)

    with ThreadPoolExecutor(max(1, min(parallelism, len(prepared)))) as ex:
        rows = list(ex.map(one, prepared))
    f1s = np.array([r[2] for r in rows])
    out = [(f, n, f1, None) for f, n, f1 in rows]
    out.append((-1, int(sum(r[1] for r in rows)), float(f1s.mean()), float(f1s.std())))
    return df.sparkSession.createDataFrame(out, "fold int, rows bigint, f1 double, std_f1 double")


def _ranked(grid: list[dict], scores: list[list[float]]) -> list[dict]:
    """The candidates with mean and population std of their fold scores; one is best, the earlier on ties."""
    out = [{**c, "mean_f1": float(np.mean(f1s)), "std_f1": float(np.std(f1s))} for c, f1s in zip(grid, scores)]
    best = max(range(len(out)), key=lambda i: (round(out[i]["mean_f1"], 12), -i))
    return [{**row, "is_best": i == best} for i, row in enumerate(out)]


def _encoded(df: DataFrame, label: str, fold_col: str) -> tuple[PipelineModel, DataFrame]:
    """The encoder and the encoded rows.

    The encoder knows the categories of all rows. One that a model's training rows
    lack is a constant there, which no model uses.
    """
    from pyspark.ml import Pipeline

    encoder = Pipeline(stages=M.encoder_stages(k=None, label=label)).fit(df)
    return encoder, kept(encoder.transform(df).select("all_features", label, fold_col))


def _f1(tp: int, fp: int, fn: int) -> float:
    return float(2 * tp / (2 * tp + fp + fn)) if tp else 0.0


def logistic_search(grid: list[dict], df: DataFrame, fold_col: str = "fold", label: str = "label") -> list[dict]:
    """Class-1 F1 over folds for every candidate ``c`` and ``k`` of a balanced logistic regression, in grid order.

    Returns the candidates with ``mean_f1``, ``std_f1`` and ``is_best`` (the highest
    mean, ties to the earlier candidate). The models of all candidates and folds
    are fitted together (:mod:`tenure.operators.logistic`), each with the features,
    class weights and coefficients of its own training rows.
    """
    _, rows = _encoded(df, label, fold_col)
    scores = feat.mutual_information_by_fold(rows, "all_features", label, fold_col)
    folds = [f for f in scores if f is not None]
    settings = [logistic.Setting(c["c"], tuple(feat.top_k(scores[f], c["k"])), f) for c in grid for f in folds]
    _, hits = logistic.fit_all(rows, settings, "all_features", label, fold_col)
    f1s = [_f1(*counts) for counts in hits.T]
    return _ranked(grid, [f1s[i * len(folds) : (i + 1) * len(folds)] for i in range(len(grid))])


def boosted_search(
    grid: list[dict], df: DataFrame, scale_pos: bool = False, fold_col: str = "fold", label: str = "label"
) -> tuple[list[dict], PipelineModel]:
    """As :func:`logistic_search` for boosted trees, and the best candidate fitted on all rows.

    Candidates have ``trees``, ``depth``, ``rate`` and ``k``. The models of all
    candidates and folds grow together (:mod:`tenure.operators.boosting`), and
    beside them each setting once on all rows, so the best one is ready at the end.
    Feature scores and the weight of positives (negatives / positives, with
    ``scale_pos``) are computed for each fold from its training rows, while the
    rows are binned.
    """
    encoder, rows = _encoded(df, label, fold_col)
    with ThreadPoolExecutor(1) as ex:
        scoring = ex.submit(feat.mutual_information_by_fold, rows, "all_features", label, fold_col)
        classes = {(int(r[0]), r[1]): r[2] for r in rows.groupBy(fold_col, label).count().collect()}
        folds = sorted({f for f, _ in classes})
        bins = boosting.find_bins(rows, "all_features")
        cells = boosting.count_cells(rows, bins, folds, "all_features", label, fold_col)
        scores = scoring.result()

    def weight(held_out: int | None) -> float:
        n = [sum(c for (f, y), c in classes.items() if f != held_out and y == side) for side in (0, 1)]
        return n[0] / n[1] if scale_pos and n[1] else 1.0

    shapes = list(dict.fromkeys((c["k"], c["depth"], c["rate"]) for c in grid))
    place, settings = {}, []
    for shape in shapes:
        for held_out in scores:
            place[shape, held_out] = len(settings)
            settings.append(boosting.Setting(shape[1], shape[2], tuple(feat.top_k(scores[held_out], shape[0])), held_out, weight(held_out)))
    found = boosting.boost(rows, settings, sorted({c["trees"] for c in grid}), bins, "all_features", label, fold_col, cells)

    def f1(cand: dict, fold: int) -> float:
        return _f1(*found.counts[cand["trees"]][:, place[(cand["k"], cand["depth"], cand["rate"]), fold]])

    results = _ranked(grid, [[f1(cand, fold) for fold in folds] for cand in grid])
    best = next(r for r in results if r["is_best"])
    at = place[(best["k"], best["depth"], best["rate"]), None]
    chosen = list(settings[at].features)
    trees = boosting.BoostedTreesModel.of(found.trees[at][: best["trees"]], best["rate"], chosen, bins)
    return results, assemble_model(encoder, VectorSlicer(inputCol="all_features", outputCol="features", indices=chosen), trees)

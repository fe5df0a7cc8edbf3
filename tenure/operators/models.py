"""Classifiers and the modelling set-up (encode, assemble, select, classify).

The set-up is an MLlib ``Pipeline``; everything that depends on the training
rows (categories, selected features, class weights, the logistic penalty) is
computed inside ``fit``, so refitting on a fold never sees held-out rows. The
fitted stages are stock MLlib models plus one small encoder, so the whole
fitted set-up saves and loads with ``PipelineModel``.

Logistic regression. The objective ``0.5 * ||w||^2 + C * sum_i s_i * logloss_i``
(intercept not penalised, features unscaled, ``s_i`` the balanced class
weights) has the same optimum as MLlib's weighted mean loss with
``regParam = 1 / (C * sum_i s_i)`` and no standardisation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.features import CategoryIndicators, CategoryIndicatorsModel, MutualInfoSelector
from tenure.operators.sampling import weight_column

NUMERIC = ["frac_merged", "avg_days_between_prs", "days_to_reach_Nth_pr"]
CATEGORY = "author_association"


#: Split points considered per feature. MLlib lowers it to the number of training rows, so every
#: distinct value is a split point on tables up to this size; beyond it, quantiles are.
MAX_BINS = 4096


class BalancedLogisticRegression(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Class-balanced, L2-regularised logistic regression with inverse strength ``C``."""

    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)
    weighting = Param(Params._dummy(), "weighting", "'balanced' or 'none'", TypeConverters.toString)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", C=1.0, weighting="balanced"):
        super().__init__()
        self._setDefault(C=1.0, weighting="balanced")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        label = self.getLabelCol()
        if self.getOrDefault("weighting") == "balanced":
            data, total = weight_column(df, label, "balanced", "__w")
        else:
            data = df.withColumn("__w", F.lit(1.0))
            total = float(df.count())
        lr = LogisticRegression(
            featuresCol=self.getFeaturesCol(), labelCol=label, weightCol="__w",
            regParam=1.0 / (self.getOrDefault("C") * total), elasticNetParam=0.0,
            standardization=False, maxIter=10000, tol=1e-12, family="binomial",
        )
        return lr.fit(data)


class WeightedBoostedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Gradient-boosted trees with log loss; with ``scalePos`` positives weigh negatives/positives."""

    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "maximum depth", TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "learning rate", TypeConverters.toFloat)
    scalePos = Param(Params._dummy(), "scalePos", "weight positives by negatives/positives", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", trees=100, depth=6, rate=0.3, scalePos=False, seed=42):
        super().__init__()
        self._setDefault(trees=100, depth=6, rate=0.3, scalePos=False, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        from tenure.session import ensure_checkpoint_dir

        # boosting keeps a per-row error RDD whose lineage grows every iteration;
        # periodic checkpoints (into the shared checkpoint folder) keep it short
        ensure_checkpoint_dir(df.sparkSession)
        params = dict(
            featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
            maxIter=self.getOrDefault("trees"), maxDepth=self.getOrDefault("depth"),
            stepSize=self.getOrDefault("rate"), lossType="logistic", seed=self.getOrDefault("seed"),
            maxBins=MAX_BINS, checkpointInterval=10, subsamplingRate=1.0, featureSubsetStrategy="all",
        )
        if self.getOrDefault("scalePos"):
            data, _ = weight_column(df, self.getLabelCol(), "scale_pos", "__w")
            return GBTClassifier(weightCol="__w", **params).fit(data)
        return GBTClassifier(**params).fit(df)


@dataclass(frozen=True)
class Spec:
    """A modelling set-up: classifier kind, its parameters, and the feature count k."""

    kind: str = "logistic"
    k: str = "4"
    params: dict = field(default_factory=dict)

    def classifier(self, features_col: str = "features", label_col: str = "label"):
        p = dict(self.params)
        if self.kind == "logistic":
            return BalancedLogisticRegression(featuresCol=features_col, labelCol=label_col, C=float(p.get("c", 1.0)))
        if self.kind == "random_forest":
            return RandomForestClassifier(
                featuresCol=features_col, labelCol=label_col, numTrees=int(p.get("trees", 100)),
                maxDepth=30, featureSubsetStrategy="sqrt", bootstrap=True, seed=int(p.get("seed", 42)),
                minInstancesPerNode=1, maxBins=MAX_BINS,
            )
        if self.kind == "boosted_trees":
            return WeightedBoostedTrees(
                featuresCol=features_col, labelCol=label_col, trees=int(p.get("trees", 100)),
                depth=int(p.get("depth", 6)), rate=float(p.get("rate", 0.3)),
                scalePos=bool(p.get("scale_pos", False)), seed=int(p.get("seed", 42)),
            )
        if self.kind == "binned_trees":
            from tenure.operators.boosting import BoostedTrees

            return BoostedTrees(featuresCol=features_col, labelCol=label_col, **p)
        raise ValueError(self.kind)


def encoder_stages(numeric=NUMERIC, category=CATEGORY, k: str | None = "4", label: str = "label"):
    """Encoder, assembler (indicators first, then unscaled numerics) and optional selector."""
    stages = [
        CategoryIndicators(inputCol=category, outputCol="__category_vec"),
        VectorAssembler(inputCols=["__category_vec", *numeric], outputCol="all_features", handleInvalid="keep"),
    ]
    if k is not None:
        stages.append(MutualInfoSelector(featuresCol="all_features", labelCol=label, outputCol="features", k=str(k)))
    return stages


def pipeline(spec: Spec, numeric=NUMERIC, category=CATEGORY, label: str = "label") -> Pipeline:
    return Pipeline(stages=[*encoder_stages(numeric, category, spec.k, label), spec.classifier("features", label)])


def feature_names(model: PipelineModel, numeric=NUMERIC) -> list[str]:
    """Names of the encoded features, in vector order (before selection)."""
    enc = next(s for s in model.stages if isinstance(s, CategoryIndicatorsModel))
    return enc.names() + list(numeric)


def selected_indices(model: PipelineModel) -> list[int]:
    from pyspark.ml.feature import VectorSlicer

    sl = [s for s in model.stages if isinstance(s, VectorSlicer)]
    return list(sl[0].getIndices()) if sl else list(range(len(feature_names(model))))


def score(model: PipelineModel, df: DataFrame, keep=("user_id", "label")) -> DataFrame:
    """Probability of label 1 and the 0.5-threshold prediction."""
    out = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))

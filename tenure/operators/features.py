"""Feature encoding and selection as MLlib pipeline stages.

* :class:`CategoryIndicators` turns one text column into indicator features,
  one per category seen when fitting (sorted by code point, a null category
  last). Values not seen when fitting encode as all zeros.
* :func:`mutual_information` scores each entry of a feature vector by its
  mutual information with the label, in nats, with a contingency-table
  estimator: a feature with at most ``bins`` distinct values is discrete; any
  other is cut at its nine deciles, so equal values share a bin.
* :class:`MutualInfoSelector` keeps the ``k`` best-scoring features in their
  original order; its fitted form is MLlib's ``VectorSlicer``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.operators.quantiles import quantiles
from tenure.session import kept

DECILES = [j / 10 for j in range(1, 10)]


class _CategoryParams(HasInputCol, HasOutputCol):
    categories = Param(Params._dummy(), "categories", "fitted categories, sorted", TypeConverters.toListString)
    hasNull = Param(Params._dummy(), "hasNull", "whether null is a category", TypeConverters.toBoolean)


class CategoryIndicatorsModel(Model, _CategoryParams, DefaultParamsReadable, DefaultParamsWritable):
    """Indicator vector over the fitted categories (null last when fitted with nulls)."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, categories=None, hasNull=False):
        super().__init__()
        self._setDefault(categories=[], hasNull=False)
        self._set(**self._input_kwargs)

    def fitted(self) -> list[str | None]:
        """The category of each entry of the vector."""
        return [*self.getOrDefault("categories"), *[None] * self.getOrDefault("hasNull")]

    def names(self) -> list[str]:
        return [f"{self.getInputCol()}_{'nan' if c is None else c}" for c in self.fitted()]

    def _transform(self, df: DataFrame) -> DataFrame:
        c = F.col(self.getInputCol())
        parts = [F.when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in self.getOrDefault("categories")]
        if self.getOrDefault("hasNull"):
            parts.append(F.when(c.isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
        attrs = [{"idx": i, "name": n} for i, n in enumerate(self.names())]
        meta = {"ml_attr": {"num_attrs": len(attrs), "attrs": {"numeric": attrs}}}
        return df.withColumn(
            self.getOutputCol(), array_to_vector(F.array(*parts)).alias(self.getOutputCol(), metadata=meta)
        )


class CategoryIndicators(Estimator, _CategoryParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the sorted distinct categories of ``inputCol`` (a handful of rows reach the driver)."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> CategoryIndicatorsModel:
        # the categories of a low-cardinality column, one row each
        values = [r[0] for r in df.select(self.getInputCol()).distinct().collect()]
        cats = sorted((v for v in values if v is not None), key=lambda s: s.encode("utf-8"))
        return CategoryIndicatorsModel(
            inputCol=self.getInputCol(), outputCol=self.getOutputCol(), categories=cats,
            hasNull=any(v is None for v in values),
        )


def mutual_information(
    df: DataFrame, features_col: str, label_col: str, bins: int = 10, approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Mutual information (nats) of each vector entry with the label: ``(feature_index, mi)``.

    The vector is unpivoted to ``(index, value, label)``. Distinct counts and
    deciles are aggregated per feature, each value is binned against its
    feature's deciles, and the joint counts of (bin, label) give the score.
    Exact deciles interpolate between order statistics, found range by range
    (:mod:`tenure.operators.quantiles`); with ``approx`` they come from mergeable
    quantile sketches (rank error ``1/accuracy``), whose size does not grow
    with the data.
    """
    long = df.select(
        F.posexplode(vector_to_array(F.col(features_col))).alias("feature_index", "value"),
        F.col(label_col).cast("int").alias("y"),
    )
    per_value = long.groupBy("feature_index", "value", "y").agg(F.count(F.lit(1)).alias("n"))
    cuts = None
    if approx:
        cuts = long.groupBy("feature_index").agg(F.percentile_approx("value", DECILES, accuracy).alias("deciles"))
    return _information(per_value, bins, cuts)


def mutual_information_by_fold(
    df: DataFrame, features_col: str, label_col: str, fold_col: str, bins: int = 10
) -> dict[int | None, list[tuple[int, float]]]:
    """The scores of :func:`mutual_information` without each fold's rows, and under None those of all rows."""
    fold = F.col(fold_col).cast("int")
    folds = sorted(r[0] for r in df.select(fold).distinct().collect())
    return mutual_information_of_parts(df, features_col, label_col, fold, {**{f: F.col("by") != f for f in folds}, None: F.lit(True)}, bins)


def mutual_information_of_parts(
    df: DataFrame, features_col: str, label_col: str, by: Column, parts: dict[int | None, Column], bins: int = 10
) -> dict[int | None, list[tuple[int, float]]]:
    """The scores of :func:`mutual_information` for several parts of the rows, which may overlap.

    ``parts`` are conditions on the column ``by``, which has few values. Rows are
    counted once by feature value, label and ``by``, and the counts are added up for
    each part. One row per feature and part is returned.
    """
    each = df.select(
        F.posexplode(vector_to_array(F.col(features_col))).alias("i", "value"), F.col(label_col).cast("int").alias("y"), by.alias("by"),
    ).groupBy("i", "value", "y", "by").agg(F.count(F.lit(1)).alias("n"))
    inside = F.explode(F.array_compact(F.array(*[F.when(part, F.lit(p)) for p, part in enumerate(parts.values())])))
    per_value = kept(
        each.withColumn("part", inside)
        .groupBy((F.col("i") * len(parts) + F.col("part")).alias("feature_index"), "value", "y").agg(F.sum("n").alias("n"))
    )
    found: dict[int | None, list[tuple[int, float]]] = {p: [] for p in parts}
    for r in _information(per_value, bins).collect():
        i, part = divmod(int(r["feature_index"]), len(parts))
        found[list(parts)[part]].append((i, float(r["mi"])))
    return found


def _information(per_value: DataFrame, bins: int, cuts: DataFrame | None = None) -> DataFrame:
    """Mutual information from the number ``n`` of rows by feature, value and label ``y``."""
    counts = per_value.groupBy("feature_index").agg(F.count_distinct("value").alias("n_values"))
    if cuts is None:
        cuts = quantiles(per_value, "feature_index", "value", "n", DECILES).withColumnRenamed("quantiles", "deciles")
    shape = counts.join(cuts, "feature_index")
    # one row per feature: small by construction
    binned = per_value.join(F.broadcast(shape), "feature_index").withColumn(
        "bin",
        F.when(F.col("n_values") <= bins, F.col("value")).otherwise(
            F.size(F.filter("deciles", lambda q: q < F.col("value"))).cast("double")
        ),
    )
    joint = binned.groupBy("feature_index", "bin", "y").agg(F.sum("n").alias("n_by"))
    total = F.sum("n_by").over(_w("feature_index"))
    n_b = F.sum("n_by").over(_w("feature_index", "bin"))
    n_y = F.sum("n_by").over(_w("feature_index", "y"))
    terms = joint.select(
        "feature_index",
        (F.col("n_by") / total * F.log((F.col("n_by") * total) / (n_b * n_y))).alias("t"),
    )
    return terms.groupBy("feature_index").agg(F.greatest(F.sum("t"), F.lit(0.0)).alias("mi"))


def _w(*cols):
    from pyspark.sql import Window

    return Window.partitionBy(*cols)


def top_k(scores: list[tuple[int, float]], k: str | int) -> list[int]:
    """Indices of the k best scores (rounded to 12 places, ties to lower index), in index order."""
    if str(k) == "all":
        return sorted(i for i, _ in scores)
    ranked = sorted(scores, key=lambda s: (-round(s[1], 12), s[0]))
    return sorted(i for i, _ in ranked[: int(k)])


class MutualInfoSelector(Estimator, HasFeaturesCol, HasLabelCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the ``k`` features with the highest mutual information; fits a ``VectorSlicer``."""

    k = Param(Params._dummy(), "k", "number of features to keep, or 'all'", TypeConverters.toString)
    bins = Param(Params._dummy(), "bins", "discrete-feature threshold and decile bins", TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", outputCol="selected", k="all", bins=10):
        super().__init__()
        self._setDefault(k="all", bins=10)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> VectorSlicer:
        scores = [
            (int(r["feature_index"]), float(r["mi"]))
            for r in mutual_information(df, self.getFeaturesCol(), self.getLabelCol(), self.getOrDefault("bins")).collect()
        ]
        keep = top_k(scores, self.getOrDefault("k"))
        return VectorSlicer(inputCol=self.getFeaturesCol(), outputCol=self.getOutputCol(), indices=keep)

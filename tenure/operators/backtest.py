"""Validation by time: each year is predicted by a model that knows only earlier outcomes.

Random folds let a model learn from contributors whose outcome lies after the
rows it is tested on. Here the training rows of a year are those whose outcome
was known when the year began, as when the model is used.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.functions.time import utc_date
from tenure.operators import features
from tenure.operators import metrics
from tenure.operators import models
from tenure.session import kept

SCHEMA = (
    "year int, train_rows long, test_rows long, returned long, precision double, recall double, f1 double, always_f1 double"
)


def backtest(rows: DataFrame, spec: models.Spec, parallelism: int = 8) -> DataFrame:
    """One row per UTC year of ``cutoff``, with the scores of label 1 on that year's rows.

    ``rows`` has the features, ``label``, ``cutoff`` and ``outcome_end``, and is
    read several times, so it should be a stored table. Every part of the model is
    fitted to each year's training rows: the features are scored for all years
    together, the classifiers are independent jobs. Scores are null for a year whose
    training rows lack a class. ``always_f1`` is the F1 of predicting 1 for all.
    """
    dated = rows.withColumns({"began": F.year(utc_date("cutoff")), "known": F.year(utc_date("outcome_end"))})
    # one row per year and class
    tested = dated.where("began is not null").groupBy("began", "label").count().collect()
    ended = dated.where("known is not null").groupBy("known", "label").count().collect()

    def past(year: int) -> list:
        return [r for r in ended if r["known"] < year]

    years = sorted({r["began"] for r in tested})
    fitted = [y for y in years if len({r["label"] for r in past(y)}) == 2]
    if fitted:
        encoder = Pipeline(stages=models.encoder_stages(k=None)).fit(dated)
        encoded = kept(encoder.transform(dated).select("all_features", "label", "began", "known"))
        information = features.mutual_information_of_parts(
            encoded, "all_features", "label", F.col("known"), {y: F.col("by") < y for y in fitted}
        )
        # one row per category: when it was first known
        first = {r[0]: r[1] for r in dated.groupBy(models.CATEGORY).agg(F.min("known")).collect()}
        since = [first[c] for c in encoder.stages[0].fitted()]

    def score(year: int) -> tuple:
        test = {r["label"]: r["count"] for r in tested if r["began"] == year}
        train = past(year)
        size, returned = sum(test.values()), test.get(1, 0)
        scores = (None, None, None)
        if year in fitted:
            # a category that the training rows lack is no feature yet
            known = [(i, s) for i, s in information[year] if i >= len(since) or (since[i] is not None and since[i] < year)]
            chosen = VectorSlicer(inputCol="all_features", outputCol="features", indices=features.top_k(known, spec.k))
            model = spec.classifier("features").fit(chosen.transform(encoded.where(F.col("known") < year)))
            scored = models.score(model, chosen.transform(encoded.where(F.col("began") == year)), keep=("label",))
            found = metrics.binary_metrics(scored).first()
            scores = (found["precision"], found["recall"], found["f1"])
        return year, sum(r["count"] for r in train), size, returned, *scores, 2.0 * returned / (size + returned)

    with ThreadPoolExecutor(parallelism) as pool:
        lines = list(pool.map(score, years))
    return rows.sparkSession.createDataFrame(lines, SCHEMA)

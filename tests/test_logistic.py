"""Logistic regressions of many settings at once, against fitting each one alone."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tenure.operators import features as feat
from tenure.operators.models import BalancedLogisticRegression


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.integers(0, 2, 300), rng.normal(size=300).round(1), rng.integers(0, 200, 300)]).astype(float)
    y = (x[:, 0] + x[:, 1] + x[:, 2] / 90 + rng.normal(size=300) > 1.2).astype(int)
    df = spark.createDataFrame([(r.tolist(), int(t), i % 3) for i, (r, t) in enumerate(zip(x, y))], "x array<double>, label int, fold int")
    return df.select(array_to_vector("x").alias("features"), "x", "label", "fold").persist()


def test_feature_scores_without_each_fold(rows):
    found = feat.mutual_information_by_fold(rows, "features", "label", "fold")
    assert set(found) == {0, 1, 2, None}
    for fold in (1, None):
        seen = rows if fold is None else rows.where(rows.fold != fold)
        alone = {r["feature_index"]: r["mi"] for r in feat.mutual_information(seen, "features", "label").collect()}
        assert dict(found[fold]) == pytest.approx(alone, abs=1e-12)

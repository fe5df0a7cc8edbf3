"""Mutual information and feature choice on a table worked out by hand."""

import math

import pytest
from pyspark.ml.linalg import Vectors

from tenure.operators.features import MutualInfoSelector, mutual_information


def test_scores_and_choice_with_ties(spark):
    rows = []
    for i in range(40):
        y = int(i >= 20)
        rows.append((Vectors.dense(y, i % 2, 1 - y if i % 4 == 0 else y, i), y))
    df = spark.createDataFrame(rows, ["features", "label"])
    scores = {r["feature_index"]: r["mi"] for r in mutual_information(df, "features", "label").collect()}
    partly = 0.75 * math.log(1.5) + 0.25 * math.log(0.5)
    assert scores == pytest.approx({0: math.log(2), 1: 0.0, 2: partly, 3: math.log(2)}, abs=1e-12)
    for k, kept in {"1": [0], "2": [0, 3], "3": [0, 2, 3], "all": [0, 1, 2, 3]}.items():
        assert list(MutualInfoSelector(k=k).fit(df).getIndices()) == kept

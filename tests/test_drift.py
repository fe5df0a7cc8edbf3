"""Distances between distributions, worked out by hand."""

import pytest

from tenure.operators.drift import category_drift, numeric_drift

ROWS = [("a", True, 1.0, "x"), ("a", True, 2.0, None), ("a", True, 2.0, "x"), ("a", True, 4.0, "y"),
        ("b", False, 3.0, "z"), ("b", False, None, None), ("c", False, 2.0, "x"), ("c", False, 5.0, "x")]
SCHEMA = "cohort string, known boolean, size double, kind string"


def test_distances(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["cohort"]: r["distance"] for r in numeric_drift(df, "cohort", "known", ["size"]).collect()}
    # b: nothing up to 2, where the reference has three of four; c: half up to 4, where the reference has all
    assert got == pytest.approx({"a": 0, "b": 0.75, "c": 0.5})
    got = {r["cohort"]: r["distance"] for r in category_drift(df, "cohort", "known", "kind").collect()}
    assert got == pytest.approx({"a": 0, "b": 0.75, "c": 0.5})


def test_without_reference_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).where("not known")
    assert numeric_drift(df, "cohort", "known", ["size"]).count() == 0
    assert category_drift(df, "cohort", "known", "kind").count() == 0

import random

import pytest
from pyspark.sql import functions as F

from tenure.operators.profile import describe_numeric
from tenure.operators.quantiles import quantiles

AT = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("ranges", [4, 256])
def test_equal_to_one_task_that_holds_all_values(spark, ranges):
    rng = random.Random(6)
    rows = [("wide", rng.gauss(0, 1e6)) for _ in range(2001)] + [("few", float(rng.randrange(3))) for _ in range(500)]
    rows += [("hot", 1.5)] * 700 + [("hot", rng.random() * 3) for _ in range(100)]
    rows += [("one", 4.0), ("two", -1.0), ("two", 2.0), ("two", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(5)
    expected = df.where("x is not null").groupBy("k").agg(F.percentile("x", F.array(*[F.lit(q) for q in AT])).alias("q"))
    got = quantiles(df.withColumn("n", F.lit(1)), "k", "x", "n", AT, ranges)
    assert {r["k"]: r["quantiles"] for r in got.collect()} == {r["k"]: r["q"] for r in expected.collect()}


def test_description_of_empty_and_null_columns(spark):
    df = spark.createDataFrame([(1, None), (4, None)], "a int, b double")
    a, b = describe_numeric(df, ["a", "b"]).collect()
    assert (a["count"], a["q25"], a["q50"], a["q75"]) == (2, 1.75, 2.5, 3.25)
    assert (b["count"], b["q25"], b["max"]) == (0, None, None)
    assert [r["count"] for r in describe_numeric(df.limit(0), ["a", "b"]).collect()] == [0, 0]

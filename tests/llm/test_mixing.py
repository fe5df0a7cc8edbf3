import re

import pytest

from tenure.llm import mixing


def test_targets_share_by_weight_below_the_limit():
    assert mixing.targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixing.targets([10, 0, 1000], [3, 2, 1]) == [30, 0, 980]
    assert mixing.targets([], []) == [] and mixing.targets([0], [1]) == [0]


@pytest.mark.parametrize(("table", "miss"), [("sf0.001", 0.03), ("sf0.01", 0.005)])
def test_mix_meets_targets(spark, data_dir, table, miss):
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet")
    got = mixing.mixed_documents(spark, f"{data_dir}/{table}").toPandas()
    docs = docs.toPandas().set_index("doc_id")
    assert sorted(got["doc_id"]) == sorted(docs.index)
    size = docs["text"].map(lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")))
    assert (got.set_index("doc_id")["size"] == size.reindex(got["doc_id"])).all()
    assert (got["taken"] <= 3 * got["size"]).all() and (got["taken"] % got["size"].clip(1) == 0).all()
    sources = got.assign(source=docs["source"].reindex(got["doc_id"]).to_numpy()).groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (sources["size"] == sources["source_size"]).all()
    assert ((sources["taken"] - sources["target"]).abs() <= miss * sources["target"]).all()
    again = mixing.mixed_documents(spark, f"{data_dir}/{table}").toPandas()
    assert got.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))


def test_prior_rates_and_odd_rows(spark):
    rows = [(i, "w " * (5 + i % 3), "a", 1.0 + i % 2) for i in range(200)] + [(900, "x " * 3000, None, 1.0)]
    rows += [(901, None, "b", 1.0), (902, "", "b", 1.0), (1, "w " * 6, "a", 2.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies double")
    plan = mixing.plan_mix(df, prior="copies", weights=(1,)).toPandas()
    a = plan[plan["source_size"] < 3000]
    a = a[a["size"] > 0]
    assert abs((a["size"] * a["copies"]).sum() - a["target"].iloc[0]) <= 8
    assert plan["copies"].max() <= 3
    mixed = mixing.mix(df, prior="copies")
    assert mixed.columns == df.columns and mixed.where("text is null").count() == 0
    assert mixing.mix(df.limit(0)).count() == 0

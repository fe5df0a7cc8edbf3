import numpy as np
import pyarrow as pa

from tenure.llm import quality_model as model


def auc(score, label):
    order = np.argsort(np.argsort(score, kind="stable")) + 1
    good = label == 1
    return (order[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_held_out_documents_are_ranked_well(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = model.quality_scores(spark, folder).toPandas()
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    both = got.merge(labels, on="doc_id")
    both = both[both["held_out"]]
    assert auc(both["score"].to_numpy(), both["quality"].to_numpy()) > 0.95
    assert (both["predicted"] == both["quality"]).mean() > 0.93


def test_statistics_of_odd_texts(odd_texts):
    x = model.text_statistics(pa.array(odd_texts, pa.string()))
    assert np.isfinite(x).all() and x.shape == (len(odd_texts), len(model.STATISTICS))
    assert (x[0] == x[1]).all() and (x[7] == x[8]).all()
    assert x[4, model.STATISTICS.index("distinct")] == np.float32(3 / 8)


def test_trees_learn_a_rule_and_survive_missing_classes():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3), dtype=np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((model.fit(x[:2000], y[:2000]).score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    assert (model.fit(x, np.ones(3000)).score(x) > 0.99).all()
    assert (model.fit(x[:0], y[:0]).score(x) == 0.5).all()

import random

import pyarrow as pa

from tenure.llm import near_duplicates
from tenure.llm.near_duplicates import alignment, keep_one_per_group, near_duplicate_groups, order_keys
from tenure.llm.shingles import shingle_hashes


def similarity(a, b):
    """Longest common subsequence of the shingles, by the textbook table."""
    x, y = ([tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)] for t in (a, b))
    row = [0] * (len(y) + 1)
    for s in x:
        before = 0
        for j, t in enumerate(y, 1):
            before, row[j] = row[j], before + 1 if s == t else max(row[j], row[j - 1])
    return row[-1] / (len(x) + len(y) - row[-1])


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], ["new"], [words[at], "more"]])
    return words


def test_groups_equal_all_pairs(spark, odd_texts):
    rng = random.Random(5)
    texts = []
    for base in range(6):
        words = [f"v{rng.randrange(400)}" for _ in range(120)]
        texts += [" ".join(edited(rng, words, rng.randrange(5))) for _ in range(14)]
    ids = list(range(len(texts)))
    root = ids[:]
    for i in ids:
        for j in ids[:i]:
            if root[i] != root[j] and similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = list(enumerate(texts)) + [(1000 + i, t) for i, t in enumerate(odd_texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(df).collect()}
    assert [got[i] for i in ids] == root
    assert [got[1000 + i] - 1000 for i in range(len(odd_texts))] == [0, 0, 2, 3, 4, 5, 6, 7, 7, 9, 10, 11]
    kept = {r["doc_id"] for r in keep_one_per_group(df).collect()}
    assert kept == set(got.values())
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_variants_without_a_central_text(spark):
    rng = random.Random(1)
    texts = []
    for i in range(150):
        words = [f"v{j}" for j in range(120)]
        for at in rng.sample(range(120), 2):
            words[at] = f"new{i}-{at}"
        texts.append(" ".join(words))
    hashes, at = shingle_hashes(pa.array(texts))
    shingles = [hashes[i:j] for i, j in zip(at[:-1], at[1:])]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and alignment(shingles[i], shingles[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(df).collect()}
    assert [got[i] for i in range(len(texts))] == root


def test_representatives_find_nearly_all_groups(spark):
    rng = random.Random(7)
    words = [f"v{j}" for j in range(150)]
    texts = [" ".join(edited(rng, words, rng.choice([2, 3, 4, 5, 9]))) for _ in range(700)]
    hashes, at = shingle_hashes(pa.array(texts))
    shingles = [hashes[i:j] for i, j in zip(at[:-1], at[1:])]
    keys = [set(order_keys(x).tolist()) for x in shingles]
    every = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if every[i] != every[j] and keys[i] & keys[j] and alignment(shingles[i], shingles[j]) >= 0.8:
                low, high = sorted((every[i], every[j]))
                every = [low if r == high else r for r in every]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(df).collect()}
    linked = [i for i in found if every[i] != i]
    assert len(linked) > 300
    assert [found[i] for i in range(len(texts))] == every


def test_texts_with_a_long_common_passage_do_not_all_meet(spark, monkeypatch):
    compared = []

    def alike(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    compare = near_duplicates._alike
    monkeypatch.setattr(near_duplicates, "_alike", alike)
    passage = " ".join(f"v{j}" for j in range(600))
    texts = [f"{passage} " + " ".join(f"own{i}-{j}" for j in range(170 + i % 40)) for i in range(250)]
    texts[240:] = [t + " end" for t in texts[:10]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(df).collect()}
    assert [got[i] for i in range(250)] == [*range(240), *range(10)]
    assert sum(compared) < 40 * len(texts)


def test_kept_documents_with_missing_and_repeated_ids(spark):
    rows = [(None, "only here", 1), (7, "same", 2), (7, "same", 2), (None, "same", 3), (5, "same", 4), (7, "other", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = sorted(tuple(r) for r in keep_one_per_group(df).select("row", "text").collect())
    assert kept == [(1, "only here"), (4, "same"), (5, "other")]


def test_alignment_equals_the_table():
    rng = random.Random(2)
    for _ in range(60):
        words = [f"v{rng.randrange(60)}" for _ in range(90)]
        a, b = " ".join(words), " ".join(edited(rng, words, rng.randrange(6)))
        hashes, at = shingle_hashes(pa.array([a, b]))
        true, got = similarity(a, b), alignment(hashes[: at[1]], hashes[at[1] :])
        assert abs(got - true) < 1e-9 if true >= 0.8 else got < 0.8

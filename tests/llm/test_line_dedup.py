import re
from collections import Counter

import numpy as np

from tenure.llm import line_dedup as lines


def expected(texts, min_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    split = [(t or "").split("\n") for t in texts]
    found = Counter(k for own in split for k in {key(x) for x in own})
    kept = [[x for x in own if not (key(x) and found[key(x)] >= min_docs)] for own in split]
    return [("\n".join(k), len(own), len(own) - len(k)) for k, own in zip(kept, split)]


def cleaned(df, index, min_docs):
    rows = lines.drop_frequent_lines(df, index, min_docs=min_docs).collect()
    return [(r["text"], r["n_lines"], r["n_dropped"]) for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_lines_go_and_come_back_with_the_documents(spark, odd_texts):
    texts = odd_texts + [f"Shared Line\nown {i}\n\n  shared line \t\nÀ" for i in range(4)] + ["SHARED LINE"] * 2
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string")
    half = df.where("doc_id < 14")
    first = lines.add_documents(half, min_docs=3)
    both = lines.add_documents(df.where("doc_id >= 14"), first, min_docs=3)
    assert cleaned(df, both, 3) == expected(texts, 3)
    undone = lines.delete_documents(df.where("doc_id >= 14"), both, min_docs=3)
    assert cleaned(half, undone, 3) == expected(texts[:14], 3)
    none = lines.add_documents(df.limit(0), min_docs=3)
    assert cleaned(half, none, 3) == [(t or "", len((t or "").split("\n")), 0) for t in texts[:14]]


def test_filter_has_no_false_negatives_and_forgets():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-(2**63), 2**63, (2, 5000), dtype=np.int64)
    held = lines.CuckooFilter.holding(a[:3000], b[:3000])
    assert held.contains(a[:3000], b[:3000]).all()
    assert held.contains(a[3000:], b[3000:]).mean() < 0.01
    held.delete(a[:2000], b[:2000])
    assert held.contains(a[2000:3000], b[2000:3000]).all()
    assert held.contains(a[:2000], b[:2000]).mean() < 0.01

import hashlib

from pyspark.sql import functions as F

from tenure.llm.merkle import folded, row_hash, siblings, with_proofs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grown(nodes):
    """Root of a list of hashes, and the siblings of each."""
    proofs, own = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            proofs[i] += "".join(x for j, x in enumerate(run) if j != at % 8)
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        own = [at // 8 for at in own]
    return nodes[0], proofs


def expected(rows):
    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {g: sorted((r[0], leaf(r)) for r in rows if r[1] == g) for g in langs}
    subroots = {g: grown([x for _, x in own]) for g, own in leaves.items()}
    root, top = grown([subroots[g][0] for g in langs])
    return sorted(
        (id, x, subroots[g][0], root, sha(proof + above))
        for g, above in zip(langs, top) for (id, x), proof in zip(leaves[g], subroots[g][1])
    )


def checked(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string, node string").repartition(3)
    leaves = df.select("doc_id", "lang", "root", row_hash(*df.columns).alias("leaf"), F.lit(1).alias("tree"))
    found = with_proofs(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings("path"), 256), (folded("leaf", "path") == F.col("root")),
        folded(F.sha2("leaf", 256), "path") != F.col("root"), "tree",
    ).collect()
    assert all(r[5] and r[6] and r[7] == 1 for r in found)
    return sorted(tuple(r[:5]) for r in found)


def test_equals_a_tree_built_by_hand(spark, odd_texts):
    sizes = {"en": 4200, None: 1, "é": 9, "de": 513, "Z": 512, "": 8, "fr": 65, **{f"l{i}": 1 for i in range(5)}}
    langs = [g for g, n in sizes.items() for _ in range(n)]
    rows = [((i * 7919) % 6000 - 50, g, odd_texts[i % len(odd_texts)], None, "x") for i, g in enumerate(langs)]
    assert checked(spark, rows) == expected(rows)


def test_small_tables(spark):
    one = [(5, None, "text", "r", None)]
    assert checked(spark, one) == expected(one)
    repeated = one * 3
    assert checked(spark, repeated) == expected(repeated)
    df = spark.createDataFrame(one, "doc_id long, lang string, text string, root string, node string")
    assert with_proofs(df.withColumn("leaf", row_hash("text")).limit(0)).count() == 0

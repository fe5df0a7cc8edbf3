import pandas as pd

from tenure.llm import fingerprints as prints


def true_containment(a, b):
    a, b = ({tuple(t.split()[i : i + 5]) for i in range(max(len(t.split()) - 4, 1))} for t in (a, b))
    return len(a & b) / min(len(a), len(b))


def test_estimates_follow_true_containment():
    base = [f"w{i}" for i in range(6000)]
    for part in (40, 400, 4000):
        for kept in (0.0, 0.5, 1.0):
            cut = int(part * kept)
            text = " ".join(base[1000 : 1000 + cut] + [f"x{i}" for i in range(part - cut)])
            a, b = prints.fingerprints(pd.Series([text, " ".join(base)]))
            assert abs(prints.containment(a, b) - true_containment(text, " ".join(base))) < 0.25
    a, b, both = prints.fingerprints(pd.Series([" ".join(base[:3000]), " ".join(base[2996:]), " ".join(base)]))
    assert prints.merge(a, b) == both


def test_odd_texts(spark, odd_texts):
    df = spark.createDataFrame(list(enumerate(odd_texts)), "id long, text string")
    got = [r[0] for r in df.orderBy("id").select(prints.fingerprint("text")).collect()]
    assert got == prints.fingerprints(pd.Series(odd_texts, dtype=object))
    assert got[0] == got[1] == got[2] == "" and got[7] == got[8] and got[3] != got[4]
    assert prints.containment("", "") == 1 and prints.containment("", got[3]) == 0
    assert all(prints.containment(x, x) == 1 for x in got)

import re
from collections import Counter

from tenure.llm import quality_rules as rules


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated))


def test_counts_equal_a_plain_count(spark, odd_texts):
    df = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r[c] for c in rules.COUNTS) for r in rules.text_counts(df).collect()}
    assert got == {i: expected(t) for i, t in enumerate(odd_texts)}


def test_host_verdict_reaches_good_documents_of_bad_hosts_only(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "bad words only", "spam") for i in range(40)] + [(100, good, "spam")]
    rows += [(200 + i, good, "fine") for i in range(40)] + [(300, "short", "fine")]
    rows += [(400, good, None), (401, "short", None), (500, "short", "tiny"), (501, good, "tiny")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("text", "text")
    kept = {r["doc_id"] for r in rules.filter_documents(df).collect()}
    assert kept == {200 + i for i in range(40)} | {400, 501}


def test_filter_keeps_clashing_columns_and_empty_tables(spark):
    good = " ".join(f"word{i}" for i in range(60))
    df = spark.createDataFrame([(1, good, "a", "mine")], "doc_id long, text string, source string, n_words string")
    assert rules.filter_documents(df).collect() == df.collect()
    assert rules.filter_documents(df.limit(0)).count() == 0


def test_no_python_in_the_plan(spark, capsys):
    df = spark.createDataFrame([(1, "a", "b")], "doc_id long, text string, source string")
    rules.filter_documents(df).explain()
    assert "Python" not in capsys.readouterr().out

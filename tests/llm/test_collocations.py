import random
import re
from collections import Counter, defaultdict

from tenure.llm.collocations import collocations


def expected(rows, top, min_count):
    """The same list by counting every phrase."""
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        listed = []
        for p, a in frequent.items():
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in held:
                listed.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(listed)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def test_equals_counting_every_phrase(spark):
    rng = random.Random(4)
    rows = [(None, "en"), ("", None), (" .,\t", "en"), ("ÀB ab\x1cc Ab", "en"), ("only these", "xx")]
    for i in range(300):
        words = [rng.choice("abcdefghijkl") * rng.choice([1, 1, 2]) for _ in range(rng.randrange(60))]
        words = [w + (" New York City" if w == "bb" else " le é" if w == "cc" else "") for w in words]
        rows.append((rng.choice([" ", "  ", "\t"]).join(words).replace("l ", "l. "), rng.choice(["en", "de", None, "und"])))
    rows += [("same same same same same same", "de")] * 5
    df = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, a long, w1 string")
    for top, frontier in ((12, 200_000), (2000, 200_000)):
        got = sorted(tuple(r) for r in collocations(df, top=top, min_count=4, frontier=frontier).collect())
        assert got == expected(rows, top, 4)
    assert collocations(df.limit(0)).count() == 0

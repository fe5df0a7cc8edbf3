import random

import pyarrow as pa
import pytest

from tenure.llm import repeated_passages
from tenure.llm.repeated_passages import drop_repeated_passages, passages


def expected(rows):
    """What is kept and cut, by looking up every string."""
    first = {}
    for id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(id, first.get(data[i : i + 50], id))
    out = []
    for id, text in rows:
        data, spans = (text or "").encode(), []
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < id:
                if spans and spans[-1][1] >= i:
                    spans[-1][1] = i + 50
                else:
                    spans.append([i, i + 50])
        kept, at = b"", 0
        for start, stop in spans:
            kept, at = kept + data[at:start], stop
        out.append((id, len(data), kept + data[at:], [tuple(s) for s in spans]))
    return sorted(out, key=repr)


def removed(df):
    rows = drop_repeated_passages(df).collect()
    return sorted(((r["doc_id"], r["n_bytes"], bytes(r["kept"]), [tuple(s) for s in r["spans"]]) for r in rows), key=repr)


def some_texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("etaoinsé漢") for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    passage = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(6)]
    texts = []
    for i in range(120):
        own = [" ".join(rng.choice(words) for _ in range(rng.randrange(30))) for _ in range(3)]
        texts.append(own[0] + rng.choice(passage) + own[1] + rng.choice(passage)[rng.randrange(80) :] + own[2])
    texts += ["-" * 49, "-" * 50, "-" * 500, "ab" * 300, "\x00" * 90, "x" + "ab" * 40, texts[3], texts[3] + texts[4], texts[5][10:-10]]
    return texts


def test_equals_looking_up_every_string(spark, odd_texts, monkeypatch):
    texts = some_texts() + odd_texts + odd_texts[::-1]
    rows = [((i * 37) % 500, t) for i, t in enumerate(texts)] + [(4, texts[0]), (4, texts[0])]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id long, kept string")
    assert removed(df.repartition(5)) == expected(rows)
    assert drop_repeated_passages(df.limit(0)).count() == 0


@pytest.mark.parametrize("piece", [64, 1000])
def test_long_texts_are_cut_alike_beside_other_texts(monkeypatch, piece):
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    texts = some_texts()

    def cut(part):
        found = [p for x in passages(pa.array(part)) for p in zip(*[c.tolist() for c in x])]
        return [(anchor, content, row, strings) for anchor, content, row, _, strings in found]

    alone = [(a, c, i, n) for i, t in enumerate(texts) for a, c, _, n in cut([t])]
    assert cut(texts) == alone
    for i, text in enumerate(texts):
        assert sum(n for _, _, row, n in alone if row == i) == max(len(text.encode()) - 49, 0)


def test_text_travels_only_where_an_anchor_has_several_passages():
    def sent(*texts):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
        named = pa.Table.from_batches(repeated_passages._name_anchors(1)(iter([batch])))
        return set(repeated_passages._share_anchors((pa.scalar(0),), named)["sends"].to_pylist())

    text = some_texts()[0]
    assert sent(text, text) == {0, 1}
    assert 2 in sent(text, text[: len(text) // 2])

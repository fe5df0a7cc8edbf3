import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenure.llm import packing, token_file
from tenure.llm.tokens import Encoder, tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def plain(tokenizer, text, end_id):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]


SPACED = st.text(st.sampled_from(list("ab'sLé漢1!.<|\n\t \r  　\x1c\x85")) | st.characters(codec="utf-8"), max_size=30)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.none() | SPACED | st.just("x<|endoftext|> y"), max_size=5))
def test_pieces_encode_like_whole_texts(texts):
    tokenizer = Encoder.of(tokenizer_file()).tokenizer
    ids, starts = Encoder.of(tokenizer_file()).encode(pa.array(texts, pa.string()), 7)
    assert [ids[i:j].tolist() for i, j in zip(starts[:-1], starts[1:])] == [plain(tokenizer, t, 7) for t in texts]


def test_token_file_reads_back_in_order(spark, tmp_path, odd_texts, tokenizer):
    rows = [(i * 7 % 12, t, "extra") for i, t in enumerate(odd_texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    token_file.write_token_file(df, str(tmp_path / "t"), tokenizer_file())
    got = token_file.read_token_file(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted(r[0] for r in rows)
    texts, start = dict((r[0], r[1]) for r in rows), 0
    for r in got:
        assert r["start"] == start and r["ids"] == plain(tokenizer, texts[r["doc_id"]], 0)
        start += r["n_tokens"]
    token_file.write_token_file(df.limit(0), str(tmp_path / "none"), tokenizer_file())
    assert token_file.read_token_file(spark, str(tmp_path / "none")).count() == 0


def test_fullest_equals_an_exhaustive_search():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 40, rng.integers(0, 9)).tolist()
        counts = {x: lengths.count(x) for x in lengths}
        room = int(rng.integers(1, 90))
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums if s + x <= room}
        taken = packing.fullest(counts, room)
        assert sum(x * n for x, n in taken.items()) == max(sums)
        assert all(n <= counts[x] for x, n in taken.items())


def test_packing_places_each_id_once_without_padding(spark, odd_texts, tokenizer):
    df = spark.createDataFrame(list(enumerate(odd_texts * 3)), "doc_id long, text string").repartition(2)
    pieces = packing.pack_documents(df, tokenizer_file()).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own["tokens"]), "<u4").tolist()
        assert ids == plain(tokenizer, (odd_texts * 3)[doc_id], 1)
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
        assert (own["doc_tokens"] == len(ids)).all()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        size = own["length"].sum()
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        assert size <= 2048 and size & (size - 1) == 0
    assert set(pieces["doc_id"]) == set(range(len(odd_texts) * 3))


def test_registered_digests_on_small_tables(spark, data_dir):
    files = token_file.token_file_digest(spark, f"{data_dir}/sf0.001").toPandas()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").toPandas()
    assert len(files) == len(docs)
    text = docs.set_index("doc_id")["text"][5]
    ids = plain(Tokenizer.from_file(tokenizer_file()), text, 0)
    row = files.set_index("doc_id").loc[5]
    assert (row["n_tokens"], row["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))

"""Removal of passages that earlier documents already have, to the byte.

A string of :data:`LENGTH` bytes goes if it also starts in a document with a
smaller id; what such strings cover is cut out. Strings are judged on the texts
as given, and never reach from one text into the next.

One suffix array of a whole corpus fits no machine. So strings are dealt to
shards by their content: each belongs to its anchor, the substring of
:data:`ANCHOR` bytes with the smallest hash, and equal strings have equal
anchors. Neighbouring strings mostly share an anchor and travel as one passage.

1. Each document names its anchors and the hash of each passage. Anchors of two
   documents or more are shared; all other strings are unique and stay where they
   are. The first document that has a passage sends it on. Where all documents have
   the same passage around an anchor, its name is enough: all its strings belong to
   the first document.
2. The passages of shared anchors are dealt to shards by anchor. Where an anchor has several, a shard sorts all
   suffixes of these passages by induced sorting (:mod:`tenure.llm.suffixes`). Equal strings are
   neighbours there, with a common prefix of at least their length, and belong
   to the first document among them.
3. A document keeps its strings without a shared anchor and those that the
   shards gave to it, and loses the others.

A passage that many documents of one task have is reported twice, not once per
document, and it is sorted once. The number of
shards follows the amount of shared text. All distinct passages around one
anchor meet in one task.

Defined cases: a null text is empty; texts shorter than a string stay whole;
rows with the same id are one document, so they do not repeat each other; a null
id counts as the largest; cuts may leave part of a character, so what is kept is
binary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.shingles import blocks, mix
from tenure.llm.suffixes import common_prefixes, suffix_array
from tenure.llm.tables import read, stored, whole
from tenure.session import ship_package

LENGTH = 50
ANCHOR = 20
#: Anchors in a string; a passage has at most as many strings, so that they fit the bits of one number.
SPAN = LENGTH - ANCHOR + 1
#: Strings of one text that are handled at a time.
PIECE = 1 << 20
#: Bytes of text for each group of anchors, and of passages for each shard.
GROUP_BYTES = 32_000_000
SHARD_BYTES = 400_000
#: Between passages; no byte of UTF-8.
_BREAK = 255
#: What the first document with a passage sends on: its name if no other passage has the anchor, else its text as well.
_NAME, _TEXT = 1, 2

_FACTORS = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
_INVERSE = np.uint64(pow(int(_FACTORS[3]), -1, 1 << 64))


class Passages(NamedTuple):
    """Runs of strings with the same anchor, as arrays: anchor, hash of the content, row, first byte, strings."""

    anchor: np.ndarray
    content: np.ndarray
    row: np.ndarray
    start: np.ndarray
    strings: np.ndarray


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and where each starts (with the end)."""
    texts = texts.cast(pa.large_string()) if pa.types.is_string(texts.type) else texts
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.empty(0, np.uint8)
    return raw, at - at[0]


def _anchors(raw: np.ndarray) -> np.ndarray:
    """Hash of each substring of :data:`ANCHOR` bytes."""
    n = len(raw) - ANCHOR + 1
    words = np.ndarray((len(raw) - 7,), "<u8", np.ascontiguousarray(raw), strides=(1,)).copy()
    return mix(words[:n] * _FACTORS[0] + words[8 : n + 8] * _FACTORS[1] + words[12 : n + 12] * _FACTORS[2])


def passages(texts: pa.Array) -> Iterator[Passages]:
    """The passages of all texts. How a text is cut does not depend on those beside it."""
    raw, at = _bytes_of(texts)
    strings = np.maximum(np.diff(at) - LENGTH + 1, 0)
    pieces = -(-strings // PIECE)
    row = np.repeat(np.arange(len(strings)), pieces)
    number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = at[row] + number * PIECE
    stop = np.minimum(start + PIECE, at[row] + strings[row])
    done = 0
    while done < len(row):
        last = max(int(np.searchsorted(stop, start[done] + PIECE, "right")), done + 1)
        base, first, end, rows = start[done], start[done:last], stop[done:last], row[done:last]
        done = last
        hashes = _anchors(raw[base : end[-1] + LENGTH - 1])
        least, width = hashes, 1
        while width * 2 <= SPAN:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < SPAN:
            least = np.minimum(least[: width - SPAN], least[SPAN - width :])
        new = np.ones(len(least) + 1, bool)
        new[1:-1] = least[1:] != least[:-1]
        new[first - base] = new[end - base] = True
        begin = np.flatnonzero(new)
        n = np.diff(begin)
        begin = begin[:-1]
        piece = np.searchsorted(first - base, begin, "right") - 1
        inside = begin < (end - base)[piece]
        begin, n, piece = begin[inside], n[inside], piece[inside]
        parts = -(-n // SPAN)
        if (parts > 1).any():
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            begin, n, piece = np.repeat(begin, parts) + part * SPAN, np.repeat(n, parts) - part * SPAN, np.repeat(piece, parts)
            n = np.minimum(n, SPAN)
        # a polynomial in the place within the passage: powers of a factor, and of its inverse to start anew
        powers = np.cumprod(np.full(len(hashes), _FACTORS[3]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers)])
        back = np.cumprod(np.full(len(hashes), _INVERSE))
        content = (sums[begin + n + SPAN - 1] - sums[begin]) * back[begin]
        yield Passages(least[begin], mix(content), rows[piece], begin + base, n)


def _marks(anchor: np.ndarray) -> np.ndarray:
    """Short form of anchors, for looking them up within one document."""
    return (mix(anchor) >> np.uint64(32)).astype(np.uint32)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that hold the numbers up to each end."""
    offsets = (np.concatenate([[0], ends]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _name_anchors(groups: int) -> Callable:
    """Anchors and passages of a batch by group, with their documents.

    The first two documents of a passage are enough to show that it is shared.
    Further ones in the same batch go to groups of their own, below zero.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("id"))
            for found in passages(batch.column("text")):
                id = ids[found.row]
                order = np.lexsort((id, found.content, found.anchor))
                anchor, content, id = found.anchor[order], found.content[order], id[order]
                other = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])
                new = other.copy()
                new[1:] |= id[1:] != id[:-1]
                anchor, content, id, other = anchor[new], content[new], id[new], other[new]
                place = np.arange(len(anchor))
                first = np.maximum.accumulate(np.where(other, place, 0))
                group = (anchor % np.uint64(groups)).astype(np.int64)
                group = np.where(place - first < 2, group, -1 - group)
                order = np.lexsort((id, group))
                group = group[order]
                ends = np.flatnonzero(np.append(group[1:] != group[:-1], True)) + 1
                open_ = np.concatenate([[0], np.cumsum(np.diff(ends, prepend=0) * (group[ends - 1] >= 0))])[1:]
                hashes = content[order][group >= 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[ends - 1]), _packed(_marks(anchor[order]), ends), _packed(hashes, open_),
                     _packed(id[order], ends)],
                    ["group", "marks", "contents", "ids"],
                )
            pa.default_memory_pool().release_unused()

    return name


def _share_anchors(key: tuple, table: pa.Table) -> pa.Table:
    """The anchors of a group that two documents have, for each of them, and what the first with a passage sends on."""
    marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint32)
    ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)
    sends = np.zeros(len(marks), np.int8)
    if key[0].as_py() >= 0:
        contents = np.frombuffer(b"".join(table.column("contents").to_pylist()), np.uint64)
        order = np.argsort(marks)
        marks, ids, contents = marks[order], ids[order], contents[order]
        first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
        shared = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
        kept = np.repeat(shared, np.diff(np.append(first, len(marks))))
        marks, ids, contents = marks[kept], ids[kept], contents[kept]
        order = np.lexsort((ids, contents, marks))
        marks, ids, contents = marks[order], ids[order], contents[order]
        anchor = np.ones(len(marks), bool)
        anchor[1:] = marks[1:] != marks[:-1]
        passage = anchor.copy()
        passage[1:] |= contents[1:] != contents[:-1]
        several = np.bincount(np.cumsum(anchor) - 1, passage) > 1
        sends = np.where(passage, np.where(several[np.cumsum(anchor) - 1], _TEXT, _NAME), 0).astype(np.int8)
    return pa.table({"id": ids, "mark": marks.view(np.int32), "sends": sends})


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of lists, and the row of each."""
    rows = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
    return lists.flatten(), rows


def _shared(found: Passages, known: np.ndarray) -> np.ndarray:
    return np.isin((found.row.astype(np.uint64) << np.uint64(32)) | _marks(found.anchor), known)


def _known(batch: pa.RecordBatch, name: str = "marks") -> np.ndarray:
    marks, rows = _listed(batch.column(name))
    return (rows.astype(np.uint64) << np.uint64(32)) | np.asarray(marks).view(np.uint32)


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages that documents send on."""
    for batch in batches:
        for part in blocks(batch, "text"):
            ids, sent, named = np.asarray(part.column("id")), _known(part, "sent"), _known(part, "named")
            raw, _ = _bytes_of(part.column("text"))
            for found in passages(part.column("text")):
                text = _shared(found, sent)
                goes = text | _shared(found, named)
                found, text = Passages(*[x[goes] for x in found]), text[goes]
                size = np.where(text, found.strings + LENGTH - 1, 0)
                ends = np.cumsum(size)
                data = raw[np.repeat(found.start - ends + size, size) + np.arange(size.sum())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.anchor.view(np.int64)), pa.array(found.content.view(np.int64)), _packed(data, ends),
                     pa.array(ids[found.row])],
                    ["anchor", "content", "passage", "id"],
                )


def _sort_shard(table: pa.Table) -> pa.Table:
    """For each passage of a shard, which of its strings belong to the first document that has it."""
    anchor, content, id = (np.asarray(table.column(name).combine_chunks()) for name in ("anchor", "content", "id"))
    order = np.lexsort((id, content, anchor))
    anchor, content = anchor[order], content[order]
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    order, anchor = order[new], anchor[new]
    alone = np.ones(len(order), bool)
    alone[1:] = anchor[1:] != anchor[:-1]
    alone[:-1] &= alone[1:]
    undivided = table.select(["id", "content"]).take(order[alone])
    undivided = undivided.append_column("kept", pa.array(np.full(len(undivided), -1)))
    several = table.take(order[~alone])
    return pa.concat_tables([undivided, _sort_passages(several)]) if len(several) else undivided


def _sort_passages(table: pa.Table) -> pa.Table:
    rows = table.select(["passage", "content", "id"]).combine_chunks()
    column = rows.column("passage").chunk(0).cast(pa.large_binary())
    raw, at = _bytes_of(column)
    size = np.diff(at)
    owner = np.asarray(rows.column("id").chunk(0))
    # one break after each passage
    data = np.full(len(raw) + len(size), _BREAK, np.uint8)
    begin = at[:-1] + np.arange(len(size))
    data[np.arange(len(raw)) + np.repeat(np.arange(len(size)), size)] = raw
    array = suffix_array(np.append(data.astype(np.int32) + 1, 0))[1:]
    prefix = common_prefixes(data, array)
    passage = np.repeat(np.arange(len(size)), size + 1)
    offset = array - begin[passage[array]]
    string = offset <= size[passage[array]] - LENGTH
    array, offset = array[string], offset[string]
    # strings with a common prefix of their whole length lie side by side
    first = np.flatnonzero(np.concatenate([[True], prefix[string][1:] < LENGTH]))
    owners = owner[passage[array]]
    own = owners == np.repeat(np.minimum.reduceat(owners, first), np.diff(np.append(first, len(array))))
    kept = np.zeros(len(size), np.int64)
    np.bitwise_or.at(kept, passage[array[own]], np.int64(1) << offset[own])
    return pa.table({"id": owner, "content": rows.column("content"), "kept": kept}).filter(pa.array(kept != 0))


def _lost(found: Passages, part: pa.RecordBatch, known: np.ndarray, owned: tuple) -> np.ndarray:
    """First bytes of the strings that a block of texts loses."""
    found = Passages(*[x[_shared(found, known)] for x in found])
    keys, kept = owned
    key = mix(found.content + found.row.astype(np.uint64) * _FACTORS[0])
    at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
    bits = np.where(keys[at] == key, kept[at], 0) if len(keys) else np.zeros(len(key), np.int64)
    place = np.arange(found.strings.sum()) - np.repeat(np.cumsum(found.strings) - found.strings, found.strings)
    gone = (np.repeat(bits, found.strings) >> place) & 1 == 0
    return (np.repeat(found.start, found.strings) + place)[gone]


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            raw, at = _bytes_of(part.column("text"))
            known = _known(part)
            owned, rows = _listed(part.column("owned"))
            keys = mix(np.asarray(owned.field("content")).view(np.uint64) + rows.astype(np.uint64) * _FACTORS[0])
            order = np.argsort(keys)
            table = keys[order], np.asarray(owned.field("kept"))[order]
            lost = np.concatenate([np.empty(0, np.int64)] + [_lost(x, part, known, table) for x in passages(part.column("text"))])
            row = np.searchsorted(at, lost, "right") - 1
            new = np.ones(len(lost), bool)
            new[1:] = (np.diff(lost) > LENGTH) | (np.diff(row) != 0)
            start, end = lost[new], lost[np.append(new[1:], True)[: len(lost)]] + LENGTH
            row = row[new]
            gone = np.zeros(len(raw) + 1, np.int8)
            np.add.at(gone, start, 1)
            np.add.at(gone, end, -1)  # a span may end where that of the next text starts
            stays = np.cumsum(gone[:-1], dtype=np.int8) == 0
            kept = np.concatenate([[0], np.cumsum(stays)])[at[1:]]
            spans = np.stack([start, end], 1) - at[row][:, None]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(len(at))).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "stop"]),
            )
            yield pa.RecordBatch.from_arrays([part.column("row"), _packed(raw[stays], kept), lists], ["row", "kept", "spans"])


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, what is ``kept`` and the ``spans`` (start, stop) that were removed."""
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(id).cast("long"), F.lit(2**63 - 1)).alias("id"), F.col(id).alias("row"), whole(text).alias("text")
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marks = (
        texts.select("id", "text").mapInArrow(_name_anchors(max(parts, size // GROUP_BYTES)), "group long, marks binary, contents binary, ids binary")
        .groupBy("group").applyInArrow(_share_anchors, "id long, mark int, sends byte")
        .groupBy("id").agg(
            F.collect_list("mark").alias("marks"),
            *[F.collect_list(F.when(F.col("sends") == what, F.col("mark"))).alias(name) for name, what in (("sent", _TEXT), ("named", _NAME))],
        )
    )
    marks = stored(marks, "shared-anchors")
    sent = marks.agg(F.sum(F.size("sent"))).first()[0] or 0
    shards = max(parts, sent * (LENGTH + SPAN // 2) // SHARD_BYTES)
    owned = (
        texts.select("id", "text").join(marks.where((F.size("sent") > 0) | (F.size("named") > 0)).select("id", "sent", "named"), "id")
        .mapInArrow(_cut_passages, "anchor long, content long, passage binary, id long")
        .groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInArrow(_sort_shard, "id long, content long, kept long")
        .groupBy("id").agg(F.collect_list(F.struct("content", "kept")).alias("owned"))
    )
    owned = stored(owned, "owned-strings")
    cut = texts.join(marks.drop("sent", "named"), "id", "left").join(owned, "id", "left").select("row", "text", "marks", "owned")
    row = docs.schema[id].dataType.simpleString()
    return cut.mapInArrow(_cut_out, f"row {row}, kept binary, spans array<struct<start: long, stop: long>>").select(
        F.col("row").alias(id),
        (F.octet_length("kept") + F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])).alias("n_bytes"),
        "kept", "spans",
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what is left."""
    cut = drop_repeated_passages(read(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

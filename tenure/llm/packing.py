"""Packing documents into training sequences of a fixed length with minimum slack.

A document's ids fill whole windows first; its remainder joins the other
remainders of its partition. Windows are then filled one by one: the longest
remainder goes in, and a subset-sum search over the lengths still there (a
bitset of reachable sums, one bit per id) finds the ones that come closest to
the free room. Walking the search back gives how many of each length to take.

When the last remainders of a partition leave room, the next one is cut to fill
it, and the final incomplete window is cut at powers of two, lengths that need
no padding. So no sequence has any padding.

Partitions are packed apart, and a task holds a bounded number of ids at a
time. Defined cases: a null or empty text has the end id alone. Repeated rows
are separate documents. An empty table gives an empty result. Other columns are
ignored. The table must read back in the same order (as files do), so that a
repeated task packs the same sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.shingles import blocks
from tenure.llm.tables import read
from tenure.llm.tokens import Encoder, tokenizer_file
from tenure.session import ship_package

LENGTH = 2048
END_ID = 1
#: Remainders that a task gathers before it fills windows, and keeps while more documents follow.
POOL, KEPT = 8192, 1024

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as near to ``room`` as possible, not above."""
    reach, steps, every = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(many, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & every
            left -= take
            many *= 2
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += take
            total -= length * take
    return taken


class _Packer:
    """Fills windows from the pieces of one partition and gathers result rows."""

    def __init__(self, partition: int, size: int):
        self.next_id, self.size = partition << 40, size
        self.pool: dict[int, list] = defaultdict(list)
        self.pooled = 0
        self.rows: list[tuple] = []

    def sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.next_id, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            self.sequence([(doc_id, at, len(ids), ids[at : at + self.size])])
        if whole < len(ids):
            self.put((doc_id, whole, len(ids), ids[whole:].copy()))

    def put(self, piece: tuple) -> None:
        self.pool[len(piece[3])].append(piece)
        self.pooled += 1

    def take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.pooled -= 1
        return piece

    def fill(self, keep: int) -> None:
        """Fill windows until ``keep`` remainders are left; with 0, close the partition."""
        while self.pooled > keep:
            window = [self.take(max(self.pool))]
            room = self.size - len(window[0][3])
            for length, n in fullest({x: len(p) for x, p in self.pool.items()}, room).items():
                window += [self.take(length) for _ in range(n)]
                room -= n * length
            if room and self.pool:
                doc_id, start, doc_tokens, ids = self.take(max(self.pool))
                window.append((doc_id, start, doc_tokens, ids[:room]))
                self.put((doc_id, start + room, doc_tokens, ids[room:]))
                room = 0
            if room:
                self.close(window)
            else:
                self.sequence(window)

    def close(self, window: list[tuple]) -> None:
        """Cut an incomplete window into sequences whose lengths are powers of two."""
        left = sum(len(p[3]) for p in window)
        while left:
            size = room = 1 << (left.bit_length() - 1)
            part = []
            while room:
                doc_id, start, doc_tokens, ids = window.pop(0)
                part.append((doc_id, start, doc_tokens, ids[:room]))
                if len(ids) > room:
                    window.insert(0, (doc_id, start + room, doc_tokens, ids[room:]))
                room -= min(room, len(ids))
            self.sequence(part)
            left -= size

    def flush(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        types = [pa.int64()] * 6 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _pack(path: str, end_id: int, size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder.of(path), _Packer(TaskContext.get().partitionId(), size)
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, starts = encoder.encode(part.column("text"), end_id)
                for doc_id, i, j in zip(part.column("doc_id").to_pylist(), starts[:-1], starts[1:]):
                    packer.add(doc_id, ids[i:j])
                if packer.pooled > POOL:
                    packer.fill(KEPT)
                yield packer.flush()
        packer.fill(0)
        yield packer.flush()

    return rows


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = LENGTH, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it lies, and its ids as little-endian 32-bit integers."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _pack(tokenizer, end_id, size), SCHEMA
    )


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file(tokenizer)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

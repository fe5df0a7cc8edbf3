"""Quality scores by gradient-boosted trees over statistics of whole texts.

Spark computes a row of statistics for every document and keeps the table. The
trees are grown on histograms: each statistic is cut into at most
:data:`BINS` bins, and a split is found from sums of gradients per bin. They are
fitted on at most :data:`TRAINING_ROWS` labelled documents (those with the
smallest hash of their id), a bound that keeps fitting a matter of seconds at
any corpus size. All trees have the same depth and lie in flat arrays, so a
batch of documents walks them with a few numpy steps per level.

Defined cases: null and empty texts have statistics of 0 and a score like any
other. Unlabelled or null-labelled rows are not learned from. Without labels of
both classes the score is the share of good ones (0.5 without any). Repeated
rows get equal scores. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.shingles import blocks, word_hashes
from tenure.llm.tables import read, stored
from tenure.session import ship_package

TRAINING_ROWS = 20_000
BINS, TREES, DEPTH, RATE = 64, 60, 4, 0.2
#: Pseudo-documents that hold a leaf's value near 0.
CALM = 1.0

_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "stops": b".,;:",
    "calls": b"!?",
    "symbols": b"#*$%&|<>{}[]=_~^@+\\/",
    "lines": b"\n",
}
STATISTICS = ("length", *_GROUPS, "words", "word_length", "distinct", "same_as_last", "repeated_pairs", "words_per_line")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text: shares of characters and words, and sizes as logarithms."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.empty(0, np.uint8)
    at = ends - ends[0]
    size = np.maximum(np.diff(at), 1)

    def per_text(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[starts])

    columns = [np.log1p(np.diff(at))]
    for characters in _GROUPS.values():
        member = np.zeros(256, bool)
        member[list(characters)] = True
        columns.append(per_text(member[raw], at) / size)
    words, starts = word_hashes(texts)
    n = np.diff(starts)
    some = np.maximum(n, 1)
    text = np.repeat(np.arange(len(n)), n).astype(np.uint64)

    def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        marked = np.unique((values & np.uint64(0xFFFFFFFFFF)) | (of << np.uint64(40)))
        return np.bincount((marked >> np.uint64(40)).astype(np.int64), minlength=len(n))

    inner = text[1:] == text[:-1]
    last = np.concatenate([[False], (words[1:] == words[:-1]) & inner]) if len(words) else np.empty(0, bool)
    pairs = distinct((words[1:] * np.uint64(31) + words[:-1])[inner], text[1:][inner])
    lines = columns[1 + list(_GROUPS).index("lines")] * size + 1
    columns += [
        np.log1p(n), np.diff(at) / some, distinct(words, text) / some, per_text(last, starts) / some,
        1 - pairs / np.maximum(n - 1, 1), np.log1p(n / lines),
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass
class Trees:
    """Trees of one depth; node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _grow(codes: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> tuple:
    """Best splits of one tree, level by level, and each row's leaf."""
    rows, features = codes.shape
    inner = (1 << depth) - 1
    feature, cut, node = np.zeros(inner, np.int64), np.full(inner, BINS), np.zeros(rows, np.int64)
    for level in range(depth):
        first, width = (1 << level) - 1, 1 << level
        best = np.full(width, 1e-6)
        for f in range(features):
            cell = (node - first) * BINS + codes[:, f]
            g, h = (
                np.cumsum(np.bincount(cell, v, width * BINS).reshape(width, BINS), axis=1) for v in (gradient, weight)
            )
            all_g, all_h = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + CALM) + (all_g - g) ** 2 / (all_h - h + CALM) - all_g**2 / (all_h + CALM)
            at = gain.argmax(axis=1)
            better = gain[np.arange(width), at] > best
            best[better] = gain[np.arange(width), at][better]
            feature[first : first + width][better] = f
            cut[first : first + width][better] = at[better]
        node = 2 * node + 1 + (codes[np.arange(rows), feature[node]] > cut[node])
    return feature, cut, node - inner


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE) -> Trees:
    """Fit trees to labels 0 and 1 by Newton steps on the log loss."""
    share = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    if len(np.unique(y)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(x[:, f], np.arange(1, BINS) / BINS)) for f in range(x.shape[1])]
    codes = np.column_stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)])
    total, found = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        feature, cut, leaf = _grow(codes, y - p, p * (1 - p), depth)
        value = rate * np.bincount(leaf, y - p, inner + 1) / (np.bincount(leaf, p * (1 - p), inner + 1) + CALM)
        total += value[leaf]
        threshold = [edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut)]
        found.append((feature, threshold, value))
    return Trees(base, *(np.array(part) for part in zip(*found)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            x = text_statistics(part.column("text"))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel())
            )
            yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "x"])


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(-1, len(STATISTICS))


def score_documents(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``id`` and ``score`` of every document, learned from the labelled ones in ``labels``."""
    ship_package(docs.sparkSession)
    measured = stored(
        docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
            _measure, "id long, x array<float>"
        ),
        "statistics",
    )
    chosen = (
        labels.select(F.col(id).cast("long").alias("id"), F.col(label).cast("double").alias("y"))
        .dropna().orderBy(F.xxhash64("id"), "id", "y").limit(training_rows)
    )
    sample = measured.join(chosen, "id").orderBy("id", "y").limit(training_rows).toArrow()
    trees = fit(_matrix(sample.column("x").combine_chunks()), np.asarray(sample.column("y")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(trees.score(_matrix(batch.column("x"))))], [id, "score"]
            )

    return measured.mapInArrow(score, f"`{id}` long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that never saw a third of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_documents(read(spark, folder, "documents"), read(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

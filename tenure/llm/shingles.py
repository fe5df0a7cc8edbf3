"""Hashes of words and of runs of words, for whole batches of texts at a time.

Words are runs of characters other than ASCII white space. A shingle is a run
of :data:`WORDS` words; a text with fewer words has one shingle, all of them,
and a text without words has none. Equal words and shingles have equal hashes
in every batch, process and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
BLOCK_BYTES = 1_000_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part come to about ``size`` bytes (one row at least).

    After the last part, memory that Arrow keeps for later goes back to the
    system, since idle workers live on beside those of the next job.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + size, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and where each text starts (with the end)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words = lists.flatten()
    offsets = np.asarray(lists.offsets).astype(np.int64) - lists.offsets[0].as_py()
    real = np.asarray(pc.greater(pc.binary_length(words), 0)).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
    coded = words.dictionary_encode()
    if not len(coded):
        return np.empty(0, np.uint64), offsets
    names = np.array(coded.dictionary.to_pylist(), dtype=object)
    hashes = pd.util.hash_array(names, categorize=False)[np.asarray(coded.indices)]
    return hashes[real], offsets


def shingle_hashes(texts: pa.Array, k: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, and where each text starts (with the end)."""
    words, offsets = word_hashes(texts)
    n_words = np.diff(offsets)
    n = np.where(n_words > 0, np.maximum(n_words - k + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], n)
    ends = np.repeat(offsets[1:], n)
    out = np.zeros(len(place), np.uint64)
    for j in range(k):
        inside = place + j < ends
        word = np.where(inside, words[np.minimum(place + j, len(words) - 1)], np.uint64(j)) if len(place) else out
        out = mix(out * _PRIME + word)
    return out, starts


def label_repeats(shingles: np.ndarray) -> np.ndarray:
    """Make the shingles of one text distinct: the second, third ... occurrence get other hashes."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(ranked) else np.empty(0, bool)
    if new.all():
        return shingles
    place = np.arange(len(ranked))
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    out = shingles.copy()
    later = occurrence > 0
    out[order[later]] = mix(ranked[later] + occurrence[later].astype(np.uint64) * _PRIME)
    return out

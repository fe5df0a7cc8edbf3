"""Token ids of whole texts, with each distinct word encoded once per worker.

The byte-level tokenizer never joins a space that stands before a visible
character to what precedes it, nor a letter to a punctuation mark. So a text may
be cut at these places, and the ids of the pieces, one after the other, are the
ids of the text. Pieces repeat far more often than texts; a worker keeps the ids
of those it has met, up to a fixed size, and then drops those not used lately.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of pieces that a worker remembers, with about as many for each piece as Python needs to keep it.
REMEMBERED_BYTES = 64_000_000
PIECE_BYTES = 160

#: Bytes that may begin white space: ASCII controls and space, and the first bytes of wider spaces.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[:0x21] = True
_MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
#: Without the bar, which follows a letter inside the vocabulary's special tokens.
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~")] = True


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _pieces(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts, and where each text's pieces start (with the end)."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return pa.array([], pa.large_binary()), np.zeros(len(ends), np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    cut = np.zeros(len(raw) + 1, bool)
    at = ends - ends[0]
    cut[:-2] = (raw[:-1] == 0x20) & ~_MAY_BE_SPACE[raw[1:]]
    cut[at[at > 0] - 1] = False
    cut[1:-1] |= _LETTER[raw[:-1]] & _MARK[raw[1:]]
    cut[at] = True
    cuts = np.flatnonzero(cut).astype(np.int64)
    absolute = pa.py_buffer(cuts + ends[0])
    pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, absolute, data])
    return pieces, np.searchsorted(cuts, at)


class Encoder:
    """Encodes batches of texts with one tokenizer file."""

    _made: dict[str, Encoder] = {}

    @classmethod
    def of(cls, path: str) -> Encoder:
        """This worker's encoder for ``path``."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, int] = {}
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.last_used = np.empty(0, np.int64)
        self.size = self.batch = 0

    def _drop_old(self) -> None:
        """Forget the half of the pieces that was used least lately, but none of this batch."""
        kept = (self.last_used > np.median(self.last_used)) | (self.last_used == self.batch)
        pieces = [p for p, k in zip(self.known, kept.tolist()) if k]
        self.ids = self.ids[np.repeat(kept, np.diff(self.starts))]
        self.starts = np.concatenate([[0], np.cumsum(np.diff(self.starts)[kept])])
        self.last_used = self.last_used[kept]
        self.known = dict(zip(pieces, range(len(pieces))))
        self.size = sum(map(len, pieces)) + PIECE_BYTES * len(pieces)

    def _codes(self, pieces: list[bytes]) -> np.ndarray:
        """Numbers of the pieces among the known ones, -1 for new ones."""
        codes = np.array([self.known.get(p, -1) for p in pieces], np.int64)
        self.last_used[codes[codes >= 0]] = self.batch
        return codes

    def _learn(self, pieces: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        new = [e.ids for e in encoded]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in new])])
        self.last_used = np.concatenate([self.last_used, np.full(len(pieces), self.batch)])
        self.size += sum(map(len, pieces)) + PIECE_BYTES * len(pieces)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each text starts (with the end)."""
        pieces, at = _pieces(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self.batch += 1
        codes = self._codes(distinct)
        if self.known and self.size > REMEMBERED_BYTES:
            self._drop_old()
            codes = self._codes(distinct)
        if len(new := np.flatnonzero(codes < 0)):
            codes[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn([distinct[i] for i in new])
        which = codes[np.asarray(coded.indices)]
        first, n = self.starts[which], self.starts[which + 1] - self.starts[which]
        before = np.concatenate([[0], np.cumsum(n)])
        starts = before[at] + np.arange(len(at))
        out = np.full(starts[-1], end_id, np.int32)
        place = np.ones(len(out), bool)
        place[starts[1:] - 1] = False
        out[place] = self.ids[np.arange(before[-1]) + np.repeat(first - before[:-1], n)]
        return out, starts

"""Document fingerprints that tell how much of one text another contains.

A fingerprint holds every hash of the text's five-word shingles below a fixed
fraction of the hash range, so its size follows the text's and a short text can
be found in a long one. So that short texts have one too, the :data:`LEAST`
smallest hashes are always kept. Two fingerprints are compared over the range
that both cover in full. The fingerprint of joined texts is the merged
fingerprint of the parts (but for shingles across the seam).

A fingerprint is text: ten hexadecimal digits per hash, in ascending order.
Defined cases: a null or empty text has the empty fingerprint; two empty
fingerprints are alike (1), an empty and another one are not (0).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

from tenure.llm.shingles import shingle_hashes

FRACTION = 1 / 8
LEAST = 16
_BITS = 40
_LIMIT = np.uint64(int(FRACTION * 2**_BITS))


def _trimmed(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes: those below the fraction, and the least ones."""
    hashes = np.unique(hashes)
    return hashes[: max(int(np.searchsorted(hashes, _LIMIT)), LEAST)]


def _written(hashes: np.ndarray) -> str:
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def _read(text: str) -> np.ndarray:
    digits = np.frombuffer(bytes.fromhex(text), np.uint8).reshape(-1, 5)
    out = np.zeros((len(digits), 8), np.uint8)
    out[:, 3:] = digits
    return out.view(">u8").ravel().astype(np.uint64)


def _covered(hashes: np.ndarray) -> int:
    """Below this value the fingerprint has every hash of its text."""
    if len(hashes) < LEAST:
        return 1 << _BITS
    return max(int(_LIMIT), int(hashes[-1]) + 1)


def fingerprints(texts: pd.Series) -> list[str]:
    out: list[str] = []
    sizes = np.cumsum(texts.str.len().fillna(0).to_numpy(dtype=np.int64))
    for _, part in texts.groupby(sizes // 4_000_000, sort=False):
        hashes, starts = shingle_hashes(pa.array(part, pa.string()))
        hashes = hashes >> np.uint64(64 - _BITS)
        out += [_written(_trimmed(hashes[i:j])) for i, j in zip(starts[:-1], starts[1:])]
    return out


def merge(a: str, b: str) -> str:
    """Fingerprint of the two texts together."""
    return _written(_trimmed(np.concatenate([_read(a), _read(b)])))


def containment(a: str, b: str) -> float:
    """Estimated share of the smaller text's shingles that the other text has."""
    x, y = _read(a), _read(b)
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    common = min(_covered(x), _covered(y))
    x, y = x[x < common], y[y < common]
    smaller = min(len(x), len(y))
    return len(np.intersect1d(x, y, assume_unique=True)) / smaller if smaller else float(a == b)


@pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    return pd.Series(fingerprints(text), dtype=object)


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([containment(x or "", y or "") for x, y in zip(a, b)], dtype=float)

"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes.

A suffix is of type S if it is smaller than the one that starts a symbol later,
else of type L. An S suffix after an L suffix is leftmost-smaller. Once the
leftmost-smaller suffixes are in order, one pass over the array puts the L
suffixes in place and one pass back the S suffixes. The same two passes sort the
substrings between leftmost-smaller positions; their ranks are a text of at most
half the length, whose suffix array gives the order needed.

Both passes go through the array in runs as long as nothing that a run puts in
place lies inside it, so numpy handles a run at a time.
"""

from __future__ import annotations

import numpy as np

_COUNT = np.arange(1 << 16)


def _induce(array: np.ndarray, text: np.ndarray, wanted: np.ndarray, heads: np.ndarray) -> None:
    """Put each suffix of the wanted type behind the last one of its symbol, in the order of those after it.

    ``heads`` has the next free place of each symbol. For the pass back, the
    array is given in reverse.
    """
    at, size, n = 0, 256, len(array)
    while at < n:
        later = array[at : at + size]
        source = (later > 0).nonzero()[0]
        before = later[source] - 1
        held = wanted[before]
        source, before = source[held], before[held]
        if len(before):
            symbols = text[before]
            order = symbols.argsort(kind="stable")
            ranked = symbols[order]
            count = _COUNT[: len(order)] if len(order) <= len(_COUNT) else np.arange(len(order))
            first = count.copy()
            first[1:][ranked[1:] == ranked[:-1]] = 0
            place = np.empty(len(order), np.int64)
            place[order] = heads[ranked] + count - np.maximum.accumulate(first)
            least = np.minimum.accumulate(place)
            fits = len(place)
            if least[-1] < at + len(later):
                fits = 1 + int(np.count_nonzero(source[1:] + at < least[:-1]))
                place, before, symbols = place[:fits], before[:fits], symbols[:fits]
            array[place] = before
            heads[symbols] = place + 1  # places of a symbol ascend, so the last one counts
            if least[fits - 1] < at + len(later):
                reached = int(least[fits - 1])
                at, size = reached, max(2 * (reached - at), 64)
                continue
        at, size = at + len(later), size * 2


def _at_ends(n: int, positions: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """An array with the given suffixes, in their order, at the end of their symbols' places."""
    array = np.full(n, -1, np.int32)
    order = np.argsort(text[positions], kind="stable")
    counts = np.bincount(text[positions], minlength=len(ends))
    first = np.cumsum(counts) - counts
    array[np.repeat(ends - counts - first, counts) + np.arange(len(order))] = positions[order]
    return array


def _sorted_from(leftmost: np.ndarray, text: np.ndarray, smaller: np.ndarray, ends: np.ndarray) -> np.ndarray:
    array = _at_ends(len(text), leftmost, text, ends)
    _induce(array, text, ~smaller, np.concatenate([[0], ends[:-1]]))
    array[smaller[array] & (array >= 0)] = -1
    array[0] = len(text) - 1
    _induce(array[::-1], text, smaller, len(text) - ends)
    return array


def _ranks(positions: np.ndarray, leftmost: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rank of each substring that starts at the sorted ``positions``; equal ones share it."""
    length = np.zeros(len(text), np.int64)
    length[leftmost[:-1]] = np.diff(leftmost)
    a, b = positions[:-1], positions[1:]
    differs = length[a] != length[b]
    open_, offset = np.flatnonzero(~differs), 0
    while len(open_):
        other = text[a[open_] + offset] != text[b[open_] + offset]
        differs[open_[other]] = True
        offset += 1
        open_ = open_[~other]
        open_ = open_[length[a[open_]] >= offset]
    return np.concatenate([[0], np.cumsum(differs)])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. ``text`` holds small whole numbers; 0 is its last symbol and nowhere else."""
    n = len(text)
    # short integers sort faster
    text = text.astype(np.uint16 if text.max() < 1 << 16 else np.int32)
    if n < 3:
        return np.arange(n)[::-1].copy()
    step = np.flatnonzero(text[1:] != text[:-1])  # equal symbols are of the type of what follows them
    rising = text[step + 1] > text[step]
    smaller = np.ones(n, bool)
    smaller[: step[-1] + 1] = np.repeat(rising, np.diff(np.concatenate([[-1], step])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text))

    array = _sorted_from(leftmost, text, smaller, ends)
    first = np.zeros(n, bool)
    first[leftmost] = True
    positions = array[first[array]]
    ranks = _ranks(positions, leftmost, text)
    if ranks[-1] + 1 < len(ranks):
        names = np.empty(n, np.int32)
        names[positions] = ranks
        positions = leftmost[suffix_array(names[leftmost])]
    return _sorted_from(positions, text, smaller, ends)


def common_prefixes(data: np.ndarray, array: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in order.

    They are computed in text order. Where a suffix and its neighbour both follow
    the same symbol, the prefix is one shorter than that of the suffix before;
    only the others are compared, eight bytes at a time.
    """
    n = len(data)
    neighbour = np.full(n, -1, np.int64)
    neighbour[array[1:]] = array[:-1]
    here = np.arange(n)
    new = (here == 0) | (neighbour <= 0)
    new[1:] |= data[here[1:] - 1] != data[neighbour[1:] - 1]
    starts = np.flatnonzero(new)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    words = np.ndarray((n + 8,), "<u8", padded, strides=(1,))
    a, b = starts, neighbour[starts]
    longest = n - np.maximum(a, b)
    longest[b < 0] = 0
    length = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(longest > 0)
    while len(active):
        x = words[a[active] + length[active]] ^ words[b[active] + length[active]]
        low = x & (~x + np.uint64(1))  # the lowest bit that differs
        equal = np.where(x == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        length[active] += equal
        active = active[(equal == 8) & (length[active] < longest[active])]
    length = np.minimum(length, longest)
    which = np.cumsum(new) - 1
    return (length[which] - (here - starts[which]))[array]

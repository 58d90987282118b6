"""Distinct word-shingle sets of documents, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from fxloom.llm.text_bytes import FOLDED_CODES, SubstringHashes, mix

_U = np.uint64
_PLACE = mix(np.arange(11, 11 + 64, dtype=_U)) | _U(1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each document's words, and n+1 offsets of the documents among them.

    Words are runs of bytes outside ``between``: space and 0x09-0x0D, unless another set is given.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    word = ~between[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1] | edge[1:n]
    ends[:-1] &= ~word[1:] | edge[1:n]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each document, sorted, with n+1 offsets.

    A document of fewer words has its whole word sequence as its one shingle; one
    without words has none.
    """
    start, end, at = word_spans(data, offsets)
    words = SubstringHashes(data, FOLDED_CODES).of(start, end)
    count = np.diff(at)
    rolled = np.zeros(max(len(words) - width + 1, 0), dtype=_U)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * _PLACE[k]
    rolled = mix(rolled)
    sets, sizes = [], np.zeros(len(count) + 1, dtype=np.int64)
    for d, (first, n) in enumerate(zip(at[:-1].tolist(), count.tolist())):
        if n >= width:
            own = np.sort(rolled[first:first + n - width + 1])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif n:
            own = mix((words[first:first + n] * _PLACE[:n]).sum(keepdims=True) + _U(n))
        else:
            continue
        sets.append(own)
        sizes[d + 1] = len(own)
    return (np.concatenate(sets) if sets else np.empty(0, _U)), np.cumsum(sizes)


def set_keys(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit key per set: equal sets get equal keys."""
    sums = np.zeros(len(items) + 1, dtype=_U)
    np.cumsum(mix(items ^ _U(0x5851F42D4C957F2D)), out=sums[1:])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(_U))

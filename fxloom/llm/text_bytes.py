"""Texts as flat UTF-8 byte arrays, and positional hashes of any of their substrings.

Tasks receive texts as Arrow columns. Their buffers are viewed, not decoded, and
all per-byte work is vectorised over a slice of documents of bounded size.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C1B)
_POWERS: dict[str, np.ndarray] = {}
# Of the GNU C library; other systems give memory back by themselves or not at all.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, SLICE_BYTES) + 1
        inverse = _U(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, dtype=_U)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=_U)
    return _POWERS["up"], _POWERS["down"]


BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _BASE)
# ASCII capitals share the codes of their small letters.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


class SubstringHashes:
    """Hashes of substrings of one byte array, each O(1) after one pass."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=_U)
        np.cumsum(codes[data] * up[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings [start, end); equal strings get equal hashes."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of every substring of ``size`` bytes, by start."""
        n = len(self._sums) - size
        if n <= 0:
            return np.empty(0, dtype=_U)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n])


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n+1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offs = offs[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive documents of about ``size`` bytes; a longer document stands alone.

    After each, freed memory goes back to the system. Workers serve many steps and
    would otherwise keep the most that any of them took.
    """
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last
        pa.default_memory_pool().release_unused()
        if _TRIM:
            _TRIM(0)

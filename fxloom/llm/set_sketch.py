"""SetSketch: registers of exponentially spaced, truncated minima.

Each item gives every register an exponential value; a register keeps the
smallest, stored as its logarithm to the base ``BASE`` and truncated to one byte.
Sketches of two sets merge by the larger register. Registers of two sets agree
with a probability that grows with their Jaccard similarity, so bands of
registers serve as bucket keys, and the counts of larger, smaller and equal
registers give the similarity by maximum likelihood.
"""

from __future__ import annotations

import numpy as np

from fxloom.llm.text_bytes import mix

REGISTERS = 193   # prime: any stride visits every register once
BASE = 1.1
RATE = 20.0
BAND_ROWS = 6
BANDS = 32
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def sketch(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sketches (uint8, one row per set) of the sets in ``items[offsets[i]:offsets[i+1]]``.

    An item's values arrive in ascending order, as the order statistics of
    REGISTERS exponentials, each for the next register of the item's own walk.
    Once a value can't lower any register of its set, the item is finished.
    """
    sets = len(offsets) - 1
    registers = np.zeros((sets, REGISTERS), dtype=np.uint8)
    flat = registers.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    place = (mix(items ^ _U(0xA0761D6478BD642F)) % _U(REGISTERS)).astype(np.int64)
    stride = (mix(items ^ _U(0xE7037ED1A0B428DB)) % _U(REGISTERS - 1)).astype(np.int64) + 1
    state, value = items.copy(), np.zeros(len(items))
    for k in range(REGISTERS):
        if not len(state):
            break
        state = state + _STEP
        uniform = ((mix(state) >> _U(11)).astype(np.float64) + 0.5) * 2.0 ** -53
        value = value - np.log(uniform) / (RATE * (REGISTERS - k))
        level = np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 255).astype(np.uint8)
        np.maximum.at(flat, owner * REGISTERS + place, level)
        useful = level > registers.min(axis=1)[owner]
        state, value, owner, stride = state[useful], value[useful], owner[useful], stride[useful]
        place = (place[useful] + stride) % REGISTERS
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One bucket key per band and set (int64, sets x BANDS)."""
    rows = registers[:, :BANDS * BAND_ROWS].reshape(len(registers), BANDS, BAND_ROWS).astype(_U)
    key = np.zeros(rows.shape[:2], dtype=_U)
    for k in range(BAND_ROWS):
        key = (key << _U(8)) | rows[:, :, k]
    return mix(key ^ (np.arange(1, BANDS + 1, dtype=_U) << _U(50))).view(np.int64)


def _apart(x: np.ndarray) -> np.ndarray:
    """Probability that one register is larger, by the share of the union that decides it."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def at_least(registers: np.ndarray, sizes: np.ndarray, one: np.ndarray, size: int, similarity: float) -> np.ndarray:
    """Whether the most likely Jaccard similarity of each set to ``one`` is at least ``similarity``.

    The log-likelihood of the register comparison counts is concave in the
    similarity, so its slope at the threshold tells on which side the maximum lies.
    """
    larger = (registers > one).sum(axis=1)
    smaller = (registers < one).sum(axis=1)
    equal = REGISTERS - larger - smaller
    u = sizes / (sizes + size)
    v = 1 - u

    def log_likelihood(j):
        p, q = _apart(u - v * j), _apart(v - u * j)
        tiny = 1e-12
        return (larger * np.log(np.maximum(p, tiny)) + smaller * np.log(np.maximum(q, tiny))
                + equal * np.log(np.maximum(1 - p - q, tiny)))

    highest = np.minimum(u / v, v / u)
    return (highest >= similarity) & (log_likelihood(similarity + 1e-4) >= log_likelihood(similarity - 1e-4))

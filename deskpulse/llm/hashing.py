"""Vectorised word hashes for functions that run inside tasks."""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TURN = np.uint64(0xFF51AFD7ED558CCD)


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hash of each word of ``data``, split at ASCII white space.

    The bytes of a word are the coefficients of a polynomial, evaluated for all
    words at once and then mixed.
    """
    codes = np.frombuffer(data, np.uint8)
    solid = ~_BLANK[codes]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    letters = codes[solid]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE))
    value = np.add.reduceat((letters + np.uint64(1)) * powers[place], first)
    value ^= value >> np.uint64(32)
    value *= _TURN
    return value ^ (value >> np.uint64(29))

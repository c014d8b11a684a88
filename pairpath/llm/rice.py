"""Golomb-Rice codes of sorted whole numbers, for sending many hashes in few bytes.

Gaps between sorted, evenly spread values follow a geometric distribution, for which a
Golomb code is the shortest prefix code. With a power of two as divisor each gap splits
into a quotient, written in unary, and ``k`` plain remainder bits.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<IBI")


def encode(values: np.ndarray, span: int) -> bytes:
    """Code distinct, ascending ``uint64`` values that lie in ``[0, span)``."""
    n = len(values)
    if n == 0:
        return _HEAD.pack(0, 0, 0)
    k = max(0, (span // n).bit_length() - 1)
    gaps = np.diff(values, prepend=np.uint64(0))
    ends = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    unary = np.packbits(unary).tobytes()
    low = ((gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    return _HEAD.pack(n, k, len(unary)) + unary + np.packbits(low).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The values that ``encode`` was given."""
    n, k, size = _HEAD.unpack_from(code)
    if n == 0:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(code, np.uint8)
    ends = np.flatnonzero(np.unpackbits(raw[_HEAD.size:_HEAD.size + size]))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(k)
    if k:
        low = np.unpackbits(raw[_HEAD.size + size:], count=n * k).reshape(n, k).astype(np.uint64)
        gaps += (low << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)

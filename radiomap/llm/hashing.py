"""Word hashes of many texts at once, with numpy on Arrow's own buffers.

A word is a run of bytes other than ASCII white space, with A-Z in lower case. Its hash is a polynomial over random values of
its bytes, modulo 2 ** 64, mixed at the end; prefix sums give the hash of every word without a loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, which bounds the memory of a task. A longer text is a block of its own.
BLOCK = 1 << 20

_random = np.random.default_rng(20240607)
_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15 | 3
_BACK = pow(_STEP, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the step and of its inverse, grown to the longest block so far."""

    up = _powers(_STEP, BLOCK + 1)
    down = _powers(_BACK, BLOCK + 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n < BLOCK:
            return cls.up, cls.down
        return _powers(_STEP, n + 1), _powers(_BACK, n + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the first row, the bytes, and the offsets of the rows in them. Null counts as empty."""
    column = pa.array(texts.fill_null("") if texts.null_count else texts, pa.large_string()) if not pa.types.is_large_string(texts.type) else texts.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a block, and where each text's words begin among them (one entry more than texts)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_BLANK[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | edge[1:n]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes of a block."""
    up, down = _Powers.of(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def following(h: np.ndarray, k: int) -> np.ndarray:
    """The hash of each run of ``k`` words, from the words' hashes; ``k - 1`` fewer than words."""
    out = h[: max(len(h) - k + 1, 0)]
    for i in range(1, k):
        out = mix(out * np.uint64(_STEP) + h[i : i + len(out)])
    return out

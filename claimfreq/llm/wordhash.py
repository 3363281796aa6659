"""64-bit hashes of the words of many texts at once, in numpy.

A word's hash is a polynomial over its bytes, read off running sums, so the
cost is a few array operations per byte and no Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_UNBASE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_VALUE = _BYTE[_FOLD]  # A-Z count as a-z
_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(_UNBASE, _BLOCK + 1)

#: Words end at white space: space and the bytes 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Words are runs of digits, letters and all bytes beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins. A null text has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if edges[-1] == edges[0]:
        return np.empty(0, np.uint8), edges - edges[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of `texts` in order, and where each text's words begin
    (one entry more than texts). A null text has no words. A-Z equal a-z. With
    `prefix`, only so many first bytes of a word count."""
    data, edges = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), edges
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    return run_hashes(data, starts, ends, _VALUE), np.searchsorted(starts, edges)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Hashes of the byte runs of `data` from `starts` to `ends`, which must ascend."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        size = int(ends[to - 1] - base)
        up, down = (_UP, _DOWN) if size <= _BLOCK else (_powers(_BASE, size + 1), _powers(_UNBASE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base : base + size]] * up[:size], out=sums[1:])
        first, last = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64)
        at = to
    return mix(out)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `size` words inside each text, and where each text's
    runs begin. A text with fewer words, but not none, has its whole sequence as
    its one run."""
    counts = np.diff(begins)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - begins[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for j in range(size):
        use = length > j
        step = words[np.minimum(at + j, len(words) - 1)] if len(words) else out
        out = np.where(use, (out ^ step) * np.uint64(_BASE) + (step >> np.uint64(32)), out)
    return mix(out), offsets

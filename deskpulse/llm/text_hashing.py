"""Word and shingle hashes of many texts at once, computed with NumPy inside tasks.

A word is a maximal run of characters other than space and U+0009 to U+000D, with
A-Z lower-cased. The hashes depend on nothing but the bytes of the text, so every
task and every rerun gets the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hashed_words(data: bytes, prefix: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts, ends and hashes of the words of UTF-8 ``data``, about ``SLICE_BYTES`` at a time.

    With ``prefix``, the hashes are those of the words' first bytes.
    """
    at = 0
    while at < len(data):
        end = at + SLICE_BYTES
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        raw = np.frombuffer(data, dtype=np.uint8, count=min(end, len(data)) - at, offset=at)
        inside = np.concatenate(([False], ~_SPACE[raw], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            lengths = np.minimum(ends - starts, prefix or SLICE_BYTES * 2**20)
            offsets = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            within = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
            letters = _LOWER[raw[np.repeat(starts, lengths) + within]] + np.uint64(1)
            hashes = np.add.reduceat(letters * _powers(int(lengths.max()))[within], offsets)
            yield starts + at, ends + at, mix(hashes)
        at = end


def word_hashes(data: bytes, prefix: int | None = None) -> np.ndarray:
    """One hash per word of UTF-8 ``data``, in order; of its first ``prefix`` bytes if given."""
    out = [hashes for _, _, hashes in hashed_words(data, prefix)]
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def shingle_set(data: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words is one shingle made of all of them; a text without words
    has none.
    """
    w = word_hashes(data)
    if not len(w):
        return w
    size = min(words, len(w))
    factors = _powers(words + 1)[1:]
    total = np.full(len(w) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += w[k:len(w) - size + 1 + k] * factors[k]
    return np.unique(mix(total))

"""Word and shingle hashes of many texts at once, with numpy inside Spark's Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Words are runs of bytes other than space, tab, newline, vertical tab, form feed and return.
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 19), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def slices(texts: list[str], chars: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``chars`` characters: working arrays stay small."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[str], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased or as they are, and each text's bounds among them."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    codes = np.frombuffer(b"\n".join([*coded, b""]), np.uint8)
    codes = _LOWER[codes] if lower else codes
    gap = _GAP[codes]
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    turns = np.flatnonzero(np.diff(gap))
    edges = np.concatenate([[0], turns + 1]) if not gap[0] else turns + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(codes) + 1)
    total = np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], dtype=np.uint64)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    words = mix((total[ends - 1] - before) * down[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(c) + 1 for c in coded])
    return words, np.concatenate([[0], np.searchsorted(starts, text_ends)])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of each text, and each text's bounds.

    A text of fewer words is one shingle as a whole; a text without words has none.
    """
    n = len(words)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out[:max(0, n - k)] += words[k:] * np.uint64(2 * k * k + 6 * k + 3)
    keep = np.ones(n, bool)
    for k in range(1, width):
        last = bounds[1:] - k
        keep[last[last >= 0]] = False
    size = np.diff(bounds)
    for t in np.flatnonzero((size > 0) & (size < width)):
        part = words[bounds[t]:bounds[t + 1]]
        keep[bounds[t]] = True
        out[bounds[t]] = sum(int(w) * (2 * k * k + 6 * k + 3) for k, w in enumerate(part)) + len(part) & (1 << 64) - 1
    counts = np.concatenate([[0], np.cumsum(keep)])
    return mix(out[keep]), counts[bounds]


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and each text's bounds."""
    values = values.copy()
    for s, e in zip(bounds[:-1], bounds[1:]):
        values[s:e].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][bounds[:-1] < len(values)]] = True
    counts = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], counts[bounds]


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as sorted hashes, and each text's bounds."""
    return distinct(*shingle_hashes(*word_hashes(texts), width))

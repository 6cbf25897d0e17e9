"""Hashes of the words of many texts at once, as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are hashed together up to about this many bytes, which bounds the arrays.
GROUP_BYTES = 2_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)


def hash_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of UTF-8 texts that lie one after the other, and the text that it
    is in. Equal words have equal hashes wherever they stand."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    fresh = np.append(True, space[:-1])[:len(data)]
    fresh[text_starts[text_starts < len(data)]] = True
    starts = np.flatnonzero(fresh & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    within = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.cumprod(np.full(int(within.max()) + 1, STEP | np.uint64(1), np.uint64))
    codes = np.where(space[starts[0]:], np.uint64(0), BYTE_CODES[data[starts[0]:]] * powers[within])
    return mix(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(text_starts, starts, side="right") - 1


def grouped_words(texts: Sequence[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, word hashes, text of each word counted from the first), for
    groups of texts of bounded size; a longer text is a group of its own."""
    raw = [t.encode("utf-8") for t in texts]
    first = 0
    while first < len(raw):
        last, size = first + 1, len(raw[first])
        while last < len(raw) and size + len(raw[last]) <= GROUP_BYTES:
            size += len(raw[last])
            last += 1
        group = raw[first:last]
        starts = np.cumsum([0, *map(len, group)])[:-1]
        # An empty text starts where the next one does; the last one that starts there holds the word.
        yield first, last - first, *hash_words(np.frombuffer(b"".join(group), np.uint8), starts)
        first = last


def runs(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of `size` words of one text, and the place of its first word."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    places = np.flatnonzero(owner[:n] == owner[size - 1:])
    total = np.zeros(len(places), np.uint64)
    for i in range(size):
        total = mix(total * STEP + hashes[places + i])
    return total, places

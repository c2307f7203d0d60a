"""Words of many texts at once, and 64-bit hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_table(is_word) -> np.ndarray:
    """Whether each byte value belongs to a word."""
    return np.array([bool(is_word(b)) for b in range(256)])


# Words end at white space; all other bytes belong to them.
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Lower-casing of A to Z alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def find_words(data: np.ndarray, offsets: np.ndarray,
               table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (n + 1 numbers)."""
    inside = table[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False  # words do not run on into the next text
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


class WordHasher:
    """Polynomial hashes of byte ranges from one running sum, so cost does not depend on their number."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            size = max(len(data) + 1, 1 << 20)
            self.powers, self.inverses = (np.cumprod(np.full(size, x)) for x in (BASE, INVERSE))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.inverses[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for i in range(1, length):
        total *= STEP
        total += words[i:i + count]
    return mix(total)


def runs_inside(first_words: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of ``length`` words lies in one text; ``first_words`` is as ``find_words`` gives it."""
    inside = np.ones(max(first_words[-1] - length + 1, 0), bool)
    for back in range(1, length):
        at = first_words[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside

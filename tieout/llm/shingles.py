"""Sets of word runs, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

#: Words whose hashes a task remembers.
REMEMBERED = 100_000
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class WordHashes(dict):
    """Hashes of words, kept for the words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int, words: WordHashes) -> np.ndarray:
    """The distinct runs of ``width`` words of a text, sorted by hash.

    Words are split at space and the ASCII control spaces, with A-Z lower-cased. A text of
    fewer words has one run, a text without words none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    runs = max(1, len(hashes) - width + 1)
    total = np.full(runs, min(width, len(hashes)), np.uint64)
    for i in range(min(width, len(hashes))):
        total = mixed(total + hashes[i:i + runs]) * STEPS[i % len(STEPS)]
    return np.unique(total)

"""Common prefixes of suffixes, derived on a Burrows-Wheeler transform by increasing length."""

from __future__ import annotations

import numpy as np

#: Stands between strings; all other symbols are byte values plus 1.
SEPARATOR = 0


def joined(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The strings as one array of symbols, each followed by a separator, and where each starts."""
    raw = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    ends = np.cumsum(sizes)
    symbols = raw.astype(np.uint16) + 1
    symbols[ends - 1] = SEPARATOR
    return symbols, ends - sizes


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` symbols."""
    n, known = len(symbols), 7  # seven symbols of nine bits fill one sort key
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(known, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(known):
        key <<= 9
        key |= padded[i:i + n]
    del padded
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        ranked = key[order]
        new = np.r_[True, ranked[1:] != ranked[:-1]]
        if new.all():
            return order
        rank = ranked  # written over, as both arrays are as long as the text
        rank[order] = np.cumsum(new)
        key = rank * (n + 1)
        key[:n - known] += rank[known:]
        known *= 2


def repeat_starts(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in the suffix order, whether its first ``length`` symbols differ from those before.

    Works on the Burrows-Wheeler transform alone. A boundary between two suffixes whose
    common prefix has ``k`` symbols, extended backwards by a symbol that occurs on both
    sides, is a boundary with ``k + 1``. Breadth-first from the boundaries between first
    symbols, every boundary is met first at its own value. The search stops at ``length``:
    what it has not met by then has at least that much in common.
    """
    transform = symbols[order - 1]  # the first position wraps around to a separator
    back = np.argsort(transform, kind="stable").astype(np.int32)  # the place whose extension is place k
    before = np.r_[np.int32(-1), back[:-1]]
    met = np.r_[True, transform[back[1:]] != transform[back[:-1]]]
    open_places = np.flatnonzero(~met)
    low, high = before[open_places], back[open_places]
    for _ in range(1, length):
        so_far = np.cumsum(met, dtype=np.int32)
        found = so_far[high] > so_far[low]
        if not found.any():
            break
        met[open_places[found]] = True
        open_places, low, high = open_places[~found], low[~found], high[~found]
    return met


def first_holders(strings: list[bytes], holders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest holder of the ``length`` bytes from each position of the joined strings.

    ``holders`` has one number per string. Positions with fewer bytes left in their string
    hold their string's own number. Also returns where each string starts.
    """
    symbols, starts = joined(strings)
    sizes = np.diff(np.r_[starts, len(symbols)])
    own = np.repeat(holders, sizes)
    left = np.repeat(starts + sizes - 1, sizes) - np.arange(len(symbols))
    order = suffix_order(symbols, length)
    groups = np.flatnonzero(repeat_starts(symbols, order, length))
    least = np.minimum.reduceat(own[order], groups)
    first = np.empty(len(symbols), np.int64)
    first[order] = np.repeat(least, np.diff(np.r_[groups, len(symbols)]))
    return np.where(left >= length, first, own), starts

"""SimHash fingerprints of whole texts."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text over runs of ``shingle`` words, as a signed number.

    Words are split at space and the ASCII control spaces, with A-Z lower-cased. A bit is set
    if it is set in over half of the runs' XXH64 values. A text of fewer words counts as one
    run; a text without words has the fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hashes = np.array([xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, ends[shingle - 1:])]
                      or [xxh64_intdigest(line, SEED)], dtype=">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """:func:`simhash` of a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle) for x in texts], dtype="int64")

    return of(text)

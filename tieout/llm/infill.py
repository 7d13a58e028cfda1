"""Fill-in-the-middle training texts, arranged as pieces of immutable buffers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Piece(NamedTuple):
    """A stretch of a buffer. Buffers are whole texts or sentinels; no piece copies characters."""

    buffer: str
    start: int
    end: int


class Sentinels(NamedTuple):
    """What stands before the prefix, the suffix and the middle of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def checked(self) -> Sentinels:
        """Refuses sentinels that could be found where none was written."""
        pairs = [(a, b) for a in self for b in self]
        held = any(a != b and a in b for a, b in pairs) or len(set(self)) < 3
        if held or any(a[:n] == b[-n:] for a, b in pairs for n in range(1, min(len(a), len(b)))):
            raise ValueError("sentinels must not be empty, hold each other or overlap")
        return self


#: Places of prefix, suffix and middle in each form; a rearranged text is read back by the inverse.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: How often a text is rearranged, and how often with the suffix first, in percent.
RATE, SUFFIX_FIRST = 100, 50


def cut(piece: Piece, places: Iterable[int]) -> list[Piece]:
    """The piece split at ascending places, counted from its start."""
    edges = [piece.start, *(piece.start + p for p in places), piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:])]


def text_of(pieces: Iterable[Piece]) -> str:
    return "".join(p.buffer[p.start:p.end] for p in pieces)


def digest_of(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the pieces' UTF-8 text, read piece by piece."""
    sha = hashlib.sha256()
    for p in pieces:
        sha.update(p.buffer[p.start:p.end].encode("utf-8", "surrogatepass"))
    return sha.hexdigest()


def arranged(text: str, places: tuple[int, int], form: str, sentinels: Sentinels) -> list[Piece]:
    """The text cut into prefix, middle and suffix, put into the form's order behind their sentinels."""
    if form == "plain":
        return [Piece(text, 0, len(text))]
    parts = dict(zip(("prefix", "middle", "suffix"), cut(Piece(text, 0, len(text)), places)))
    marks = {name: Piece(mark, 0, len(mark)) for name, mark in sentinels._asdict().items()}
    return [piece for name in ORDERS[form] for piece in (marks[name], parts[name])]


def restored(output: str, form: str, sentinels: Sentinels) -> list[Piece]:
    """The original text as pieces of a rearranged one."""
    if form == "plain":
        return [Piece(output, 0, len(output))]
    marks = [getattr(sentinels, name) for name in ORDERS[form]]
    at, starts = 0, []
    for mark in marks:
        at = output.index(mark, at) + len(mark)
        starts.append(at)
    ends = [s - len(m) for s, m in zip(starts[1:], marks[1:])] + [len(output)]
    parts = {name: Piece(output, a, b) for name, a, b in zip(ORDERS[form], starts, ends)}
    return [parts["prefix"], parts["middle"], parts["suffix"]]


def draw(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the document's id and the seed alone."""
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(key[i:i + 8], 16) for i in range(0, 32, 8)]


def planned(doc_id: int | None, text: str, seed: int, sentinels: Sentinels) -> tuple[int, str, tuple[int, int]]:
    """Lines of a text, the form it takes, and the characters before its middle and before its suffix."""
    lines = text.split("\n")
    n = len(lines) - (not lines[-1])
    first, second, rate, order = draw(doc_id, seed)
    if not text or any(s in text for s in sentinels) or rate % 100 >= RATE:
        return n, "plain", (0, 0)
    low, high = sorted((first % (n + 1), second % (n + 1)))
    start = min(sum(map(len, lines[:low])) + low, len(text))
    end = min(start + sum(map(len, lines[low:high])) + high - low, len(text))
    return n, "spm" if order % 100 < SUFFIX_FIRST else "psm", (start, end)


def _columns(doc_id: Column, text: Column, seed: int, sentinels: Sentinels, digests: bool) -> Column:
    """A document's plan, with its new text or with digests of that and of the text restored from it."""
    last = "output_sha256 string, restored_sha256 string" if digests else "output string"

    @F.pandas_udf(f"n long, form string, prefix_chars long, middle_chars long, {last}")
    def infill(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for i, t in zip(ids, texts):
            n, form, (start, end) = planned(None if i is None else int(i), t, seed, sentinels)
            pieces = arranged(t, (start, end), form, sentinels)
            made = (digest_of(pieces), digest_of(restored(text_of(pieces), form, sentinels))) if digests else (text_of(pieces),)
            rows.append((n, form, *((None, None) if form == "plain" else (start, end - start)), *made))
        names = ["n", "form", "prefix_chars", "middle_chars", *(x.split()[0] for x in last.split(", "))]
        return pd.DataFrame(rows, columns=names).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return infill(doc_id.cast("string"), F.coalesce(text, F.lit("")))


def fill_in_middle(docs: DataFrame, seed: int = 7, sentinels: Sentinels = Sentinels(), digests: bool = False) -> DataFrame:
    """Move a middle part of every document, cut at line ends, behind the rest of it.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``: lines, the form (``psm``,
    ``spm`` or ``plain``), code points before and in the middle, and the new text. The cuts
    depend on the id and ``seed`` alone. Null and empty texts and texts that hold a sentinel stay as they are, in
    the plain form without a middle; null gives an empty output. Documents without an id are all cut by one draw, and
    repeated rows stay repeated. With ``digests`` two SHA-256 columns stand in for ``output``:
    ``output_sha256``, and ``restored_sha256`` of the text rebuilt from the output and the form.
    """
    made = _columns(F.col("doc_id"), F.col("text"), seed, sentinels.checked(), digests)
    return docs.select("doc_id", made.alias("made")).select("doc_id", "made.*")


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fill-in-the-middle form of every document of the corpus, with digests of both directions."""
    return fill_in_middle(spark.read.parquet(f"{source_dir}/documents.parquet"), digests=True)

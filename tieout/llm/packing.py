"""Packing documents into training sequences along a space-filling curve."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The word pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a task remembers, and the longest word it remembers.
REMEMBERED, REMEMBERED_CHARS = 500_000, 48
#: Buckets of a document's hashed vector, dimensions it is projected to, and bits of each on the curve.
BUCKETS, DIMENSIONS, BITS = 256, 4, 15
#: Pieces that leave a task at a time.
PIECES = 5_000
#: Copies of a document that go to different sequences.
LANES = 4


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file, run by tiktoken, which gives the same ids.

    That holds when every merged token has a higher id than all tokens merged before it;
    other vocabularies are refused.
    """
    spec = json.loads(tokenizer_json)
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    shifted = [b for b in range(256) if b not in set(plain)]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {k: v for k, v in spec["model"]["vocab"].items() if k not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not follow its merges")
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, special_tokens=special,
                             mergeable_ranks={bytes(to_byte[c] for c in k): v for k, v in vocabulary.items()})


class WordIds(dict):
    """Token ids of a word with the space before it, as little-endian 32-bit numbers.

    The pattern always starts a new word at a single space between other characters, so
    a text's ids are those of its words.
    """

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def encoded(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if "<|" in text else self.encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encoded(" " + word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) > REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        if not text:
            return b""
        if "  " in text:
            return self.encoded(text)
        first, *words = text.split(" ")
        return self.encoded(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoding alone outlives a task; the words that a task has met do not."""
    return byte_level_encoding(tokenizer_json)


def projected(text: str | None, axes: np.ndarray) -> np.ndarray:
    """A text's vector of hashed four-byte strings, of length 1, on a few random axes."""
    data = text.encode("utf-8", "surrogatepass") if text else b""
    if len(data) < 4:
        return np.zeros(axes.shape[1])
    strings = np.concatenate([np.frombuffer(data, "<u4", (len(data) - i) // 4, i) for i in range(min(4, len(data) - 3))])
    counts = np.sqrt(np.bincount((strings * np.uint32(0x9E3779B1)) >> np.uint32(24), minlength=BUCKETS))
    return (counts / np.linalg.norm(counts)) @ axes


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of whole-number points along the Hilbert curve through their cube.

    Each turn undoes the rotation of the sub-cube that the point's next bits name; the Gray
    code of what is left is the place.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        one, low = np.int64(1) << bit, (np.int64(1) << bit) - 1
        for i in range(len(axes)):
            inverted = (axes[i] & one) != 0
            swap = np.where(inverted, 0, (axes[0] ^ axes[i]) & low)
            axes[0] ^= np.where(inverted, low, swap)
            axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (np.int64(1) << bit), (np.int64(1) << bit) - 1, 0)
    axes ^= flip
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def curve_place(text: Column, seed: int = 11) -> Column:
    """Where a text lies on the curve: texts with like vectors lie near each other."""
    axes = np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS))
    axes -= axes.mean(axis=0)

    @F.pandas_udf("long")
    def place(texts: pd.Series) -> pd.Series:
        points = np.array([projected(x, axes) for x in texts]).reshape(-1, DIMENSIONS)
        return pd.Series(hilbert_key(np.clip((points + 2) / 4, 0, 1) * (2**BITS - 1), BITS))

    return place(text)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens, neighbours on the curve together.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone. The
    documents of a range of the curve follow each other and are cut wherever a sequence is
    full, so only the last sequence of a range needs padding. Returns one row per piece:
    ``doc_id, start, ids`` (little-endian 32-bit), ``doc_tokens, sequence_id, offset``.
    Repeated rows are packed each time, and up to four copies of a document never share a
    sequence. Documents without an id are packed like any other.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, pieces = WordIds(_encoding(tokenizer_json)), []
        following = TaskContext.get().partitionId() << 40
        lanes = [(0, length)] * LANES  # each lane's open sequence and the tokens in it
        last, copy = None, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                row = (None if pd.isna(doc_id) else doc_id, text)
                copy = copy + 1 if row == last else 0  # copies are neighbours in the order of the curve
                last, lane = row, copy % LANES
                ids, start = words.text_ids(text) + end, 0
                while start < len(ids) // 4:
                    sequence, at = lanes[lane]
                    if at == length:
                        sequence, at, following = following, 0, following + 1
                    n = min(length - at, len(ids) // 4 - start)
                    pieces.append((doc_id, start, ids[4 * start:4 * (start + n)], len(ids) // 4, sequence, at))
                    start, lanes[lane] = start + n, (sequence, at + n)
                if len(pieces) >= PIECES:
                    yield _pieces(pieces)
                    pieces = []
        yield _pieces(pieces)

    placed = docs.select("doc_id", "text", curve_place(F.col("text")).alias("place"))
    return (placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "text").select("doc_id", "text")
            .mapInPandas(pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"))


def _pieces(rows: list[tuple]) -> pd.DataFrame:
    pieces = pd.DataFrame(rows, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
    return pieces.astype({"doc_id": "Int64"})


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the number and CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the corpus lies in sequences of 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return piece_digests(pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json"))

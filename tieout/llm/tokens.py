"""Token counts of whole texts, most words counted without running the tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose counts a task remembers, and the longest word it remembers.
REMEMBERED, REMEMBERED_CHARS = 500_000, 48


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """The words that the model provably encodes as one token, each with the count 1.

    Merging never joins a word with the space after it as long as no piece of the
    vocabulary holds a space behind another character; a model with such pieces is refused.
    Then every word that is a piece of its own is encoded once to see that it stays whole.
    """
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the vocabulary has pieces that span words")
    words = [p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 1 and p[1] != SPACE]
    return {w: 1 for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1}


class WordCounts(dict):
    """Tokens per word: whole tokens are known from the start, other words are merged when first met."""

    def __init__(self, model_proto: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.known = whole_tokens(self.model)
        super().__init__(self.known)
        self[""] = 1  # a space with no word behind it

    def __missing__(self, word: str) -> int:
        n = len(self.model.encode(word))
        if len(word) <= REMEMBERED_CHARS:
            if len(self) > REMEMBERED:
                self.clear()
                self.update(self.known)
                self[""] = 1
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, which the model reads as if a space stood before it."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " ":
            words = [x[1:] for x in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _word_counts(model_proto: bytes) -> WordCounts:
    return WordCounts(model_proto)


def token_count(text: Column, model_path: str) -> Column:
    """Tokens that the SentencePiece BPE model gives a text, without begin or end tokens; 0 for null."""
    with open(model_path, "rb") as file:
        proto = file.read()

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _word_counts(proto)
        for batch in texts:
            yield pd.Series([counts.count(x) for x in batch], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it is over ``limit`` tokens.

    A null text counts as empty. Repeated rows stay repeated.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, model_path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document of the corpus in the 32,000-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), f"{folder}/piece_bpe_32k.model")

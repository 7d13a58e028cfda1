"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, size string, draw string, key string"
WORDS = [a + b for a in ("ba", "lo", "mi", "ter", "sun", "gra") for b in ("n", "ra", "sto", "vel", "quin", "de", "us")]


def prose(seed: int, words: int) -> str:
    """A repeatable text of made-up words in short lines."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("\n" if pick.random() < 0.05 else "") for _ in range(words))


def table(spark: SparkSession, texts: dict | list, source=lambda i: f"s{i % 4}") -> DataFrame:
    """Documents with ids from 0 (or the dict's keys) and extra columns whose names clash with internal ones."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, t, source(i or 0), "x", "y", "z") for i, t in pairs], SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank, tiny, very long, repeated and non-ASCII texts among ordinary ones."""
    return [None, "", " \n\t", "a", prose(1, 30_000), prose(2, 90), prose(2, 90), "héé 日本 😀 " * 20, "x" * 5000,
            prose(3, 120), prose(3, 60) + " " + prose(4, 60), None]

"""Cutting a corpus into shards of near equal bytes along sampled splitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.storage import written

#: Low bits of a sort key that come from the document id; the rest come from its text.
ID_BITS = 20
#: Ranges per shard at least, documents per range at most on average, and expected sample rows per range.
RANGES_PER_SHARD = 8
RANGE_DOCS = 1_000_000
SAMPLES_PER_RANGE = 32


def sort_key(text: Column, doc_id: Column) -> Column:
    """A number that keeps equal texts together and still spreads a large group over many values."""
    low = (1 << ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def choose_splitters(keyed: DataFrame, total: int, ranges: int, seed: int) -> np.ndarray:
    """Quantile boundaries of a sample in which a record's chance grows with its size.

    The sample has about ``ranges * SAMPLES_PER_RANGE`` keys; rows that repeat whole count
    as one of them. A boundary moves to the start of its group of equal texts, unless the group spans several
    ranges.
    """
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    lot = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "key"), 12) / F.lit(2.0**52)
    sample = keyed.filter(lot < chance).groupBy("key").agg(F.sum(F.greatest(chance, F.lit(1.0))).alias("mass")).toPandas()
    if not len(sample):
        return np.empty(0, np.int64)
    sample = sample.sort_values("key")
    reach = np.cumsum(sample["mass"].to_numpy())
    at = np.searchsorted(reach, reach[-1] * np.arange(1, ranges) / ranges)
    keys = sample["key"].to_numpy(np.int64)[at]
    groups = keys >> ID_BITS
    alone = np.isin(groups, np.unique(groups)[np.unique(groups, return_counts=True)[1] == 1])
    return np.unique(np.where(alone, groups << ID_BITS, keys))


def with_range(keyed: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add the number of the key range between two splitters in which each record lies."""
    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(np.int64), side="right").astype(np.int32))

    return keyed.withColumn("range", range_of("key"))


def subdivide(keyed: DataFrame, splitters: np.ndarray, limit: float) -> np.ndarray:
    """Add splitters, evenly spaced in the key, inside each range of more than ``limit`` bytes."""
    spans = with_range(keyed, splitters).groupBy("range").agg(
        F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")).filter(F.col("bytes") > limit)
    more = [int(row.low) + (int(row.high) - int(row.low)) * i // parts
            for row in spans.collect() for parts in [int(row.bytes // limit) + 1] for i in range(1, parts)]
    return np.unique(np.concatenate([splitters, np.array(more, np.int64)]))


def shard_by_bytes(docs: DataFrame, shards: int = 16, seed: int = 5, range_docs: int = RANGE_DOCS) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    A document weighs the UTF-8 bytes of its text plus 1 (a null text has none). Documents
    are ordered by a key made of their text's hash and their id. Size-weighted samples give
    the boundaries of many small ranges, overfull ranges are subdivided, and the exact bytes
    of all ranges place each document on the line of all bytes, which is cut evenly. Equal
    texts share a shard unless their group is larger than a 64th of a shard. Returns
    ``doc_id, size, text_crc32, shard, slot``; slots count from 0 without gaps per shard.
    The number of ranges follows that of the documents, as one task orders a range.
    Repeated rows and rows without an id each get a slot of their own. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = written(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                F.crc32(text.cast("binary")).alias("text_crc32"),
                                sort_key(text, F.col("doc_id")).alias("key")), "shard-keys")
    total, count = keyed.agg(F.coalesce(F.sum("size"), F.lit(1)), F.count(F.lit(1))).first()
    ranges = max(shards * RANGES_PER_SHARD, count // range_docs)
    splitters = subdivide(keyed, choose_splitters(keyed, total, ranges, seed), 2 * total / ranges)
    ranged = with_range(keyed, splitters)

    # One row per range, so a hundred thousand for a hundred billion documents.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).select(
        F.col("range").alias("start_range"), F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))

    order = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy("range", F.shiftright("key", ID_BITS))
    placed = (ranged.withColumn("inside", F.coalesce(F.sum("size").over(order), F.lit(0)))
              .withColumn("together", F.sum("size").over(group) <= total / shards / 64)
              .withColumn("anchor", F.when(F.col("together"), F.min("inside").over(group)).otherwise(F.col("inside")))
              .join(starts, F.col("range") == F.col("start_range"))
              .withColumn("shard", F.least(F.floor((F.col("start") + F.col("anchor")) * shards / total),
                                           F.lit(shards - 1)).cast("int")))
    placed = written(placed.select("doc_id", "size", "text_crc32", "key", "range", "shard"), "shard-places")
    earlier = Window.partitionBy("count_shard").orderBy("count_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(F.col("shard").alias("count_shard"), F.col("range").alias("count_range")).count().select(
        "count_shard", "count_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    turn = F.row_number().over(Window.partitionBy("range", "shard").orderBy("key", "doc_id", "text_crc32")) - 1
    return (placed.withColumn("turn", turn)
            .join(offsets, (F.col("shard") == F.col("count_shard")) & (F.col("range") == F.col("count_range")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("turn")).cast("long").alias("slot")))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus in sixteen shards of near equal bytes, with each document's place in its shard."""
    placed = shard_by_bytes(spark.read.parquet(f"{source_dir}/documents.parquet"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

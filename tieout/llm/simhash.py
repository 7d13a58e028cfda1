"""Near-duplicate documents by SimHash, found by hashing balls of fingerprint variants."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.components import smallest_reachable
from tieout.llm.fingerprints import fingerprint
from tieout.llm.storage import written

#: Variants that one task compares at a time.
TASK_VARIANTS = 1_000_000


def ball_masks(radius: int, blocks: int) -> list[tuple[int, int]]:
    """For each variant of a fingerprint: the bits that it keeps and the bits that it flips.

    Two fingerprints within ``radius`` bits differ by at most ``radius // blocks`` bits in one
    of the blocks. If each emits the block's variants within half of that, they meet.
    """
    width = 64 // blocks
    masks = []
    for block in range(blocks):
        bits = range(block * width, 64 if block == blocks - 1 else (block + 1) * width)
        keep = sum(1 << i for i in bits)
        half = (radius // blocks + 1) // 2
        masks += [(keep, sum(1 << i for i in flipped)) for n in range(half + 1) for flipped in combinations(bits, n)]
    return masks


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def variants(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Every fingerprint with each of its variants: ``block``, ``variant``, ``fingerprint``."""
    rows = [F.array(*[F.lit(_signed(x)) for _, x in ball_masks(radius, blocks) if _ == keep])
            for keep in dict.fromkeys(k for k, _ in ball_masks(radius, blocks))]
    keeps = list(dict.fromkeys(k for k, _ in ball_masks(radius, blocks)))
    parts = [prints.select(F.lit(i).alias("block"), "fingerprint", F.explode(flips).alias("flip"))
             .select("block", "fingerprint", F.col("fingerprint").bitwiseAND(F.lit(_signed(keep))).bitwiseXOR(F.col("flip")).alias("variant"))
             for i, (keep, flips) in enumerate(zip(keeps, rows))]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _linked(prints: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links that join all of a bucket's fingerprints within ``radius`` bits, one fewer than they join."""
    links, left = [], prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= radius  # of signed numbers it counts the absolute value
            found, left = left[near], left[~near]
            links.append(np.column_stack([found, np.full(len(found), at)]))
            queue.extend(found)
    return links


def bucket_links(bucket: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links between fingerprints that share a variant and differ by at most ``radius`` bits."""
    bucket = bucket.sort_values(["block", "variant"])
    keys, prints = bucket[["block", "variant"]].to_numpy(), bucket["fingerprint"].to_numpy(np.int64)
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    ends = np.r_[starts[1:], len(prints)]
    links = [np.empty((0, 2), np.int64)]
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        links += _linked(prints[start:end], radius)
    return pd.DataFrame(np.unique(np.concatenate(links), axis=0), columns=["a", "b"])


def fingerprint_links(prints: DataFrame, radius: int, blocks: int = 2) -> DataFrame:
    """Links that connect distinct fingerprints within ``radius`` bits as all such pairs would.

    Variants meet in a shuffle; each bucket of a shared variant checks the bit distance and
    returns a spanning forest of its links instead of all pairs. ``blocks=1`` is the ball
    over all 64 bits; more blocks emit far fewer variants and find the same links.
    """
    n = prints.count() * len(ball_masks(radius, blocks))
    emitted = variants(prints, radius, blocks)
    group = F.pmod(F.xxhash64("block", "variant"), F.lit(max(1, -(-n // TASK_VARIANTS)) * 8)).alias("task")
    return emitted.groupBy(group).applyInPandas(lambda bucket: bucket_links(bucket, radius), "a long, b long").distinct()


def rooted_prints(hashed: DataFrame, radius: int) -> DataFrame:
    """Each distinct fingerprint with its smallest document id and the fingerprint that stands for its group: ``print, first_doc, root``."""
    prints = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = smallest_reachable(fingerprint_links(prints.select("fingerprint"), radius))
    return prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), "first_doc", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id, fingerprint, component_id``: the smallest id of the document's group.
    Null and empty texts have the fingerprint 0 and are linked like any other. Documents of
    one fingerprint are one node, so large groups of copies cost no more than one text.
    Repeated rows stay repeated. Rows without an id get their group's smallest id, null if it has none.
    """
    hashed = written(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    rooted = rooted_prints(hashed, radius)
    firsts = rooted.groupBy(F.col("root").alias("first_root")).agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(firsts, F.col("root") == F.col("first_root")).select("print", "component_id")
    return hashed.join(groups, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def first_of_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; columns unchanged.

    Rows without an id come after all others, and rows of one id are told apart by their texts.
    Of rows that repeat both id and text, one stays.
    """
    digest = F.unhex(F.md5("text"))
    hashed = written(docs.select("doc_id", digest.alias("digest"), fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    rows = written(hashed.groupBy("doc_id", "digest", "fingerprint").agg(F.count(F.lit(1)).alias("copies"))
                   .join(rooted_prints(hashed, radius), F.col("fingerprint") == F.col("print"))
                   .select("root", "copies", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest").alias("row")), "grouped-rows")
    firsts = rows.groupBy(F.col("root").alias("first_root")).agg(F.min("row").alias("first"))
    # Only rows that go or repeat are joined with the texts; they are far fewer than those that stay.
    others = written(rows.join(firsts, F.col("root") == F.col("first_root")).withColumn("is_first", F.col("row").eqNullSafe(F.col("first")))
                     .filter(~F.col("is_first") | (F.col("copies") > 1))
                     .select(F.col("row.doc_id").alias("other_doc"), F.col("row.digest").alias("other_digest"), "is_first"), "other-rows")
    repeated = written(others.filter("is_first"), "repeated-rows")
    whole = docs.select(F.struct("*").alias("doc"))  # so that no column of the documents has a name used here
    same = F.col("doc.doc_id").eqNullSafe(F.col("other_doc")) & F.unhex(F.md5("doc.text")).eqNullSafe(F.col("other_digest"))
    kept, once = (whole.join(rows, same, how).select("doc.*") for rows, how in ((others, "left_anti"), (repeated, "left_semi")))
    return kept.unionByName(once.dropDuplicates(["doc_id", "text"]))


def grouped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus, with fingerprints in hexadecimal."""
    groups = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

"""Removal of byte strings that an earlier document already holds."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.intervals import first_holders
from tieout.llm.storage import written

#: Bytes of the strings by whose hash the windows of a text are dealt out.
GRAM = 20
#: Text hashed at a time, text bytes per bucket, and documents from which a gram is split further.
CHUNK_BYTES, BUCKET_BYTES, CROWD = 250_000, 8_000_000, 200_000
#: Text whose suffixes are sorted at a time; the strings of one gram stay together.
SORT_BYTES = 1_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(int(STEP), -1, 2**64))
REGIONS = "bucket int, texts binary, grams binary, sizes binary, docs binary, starts binary, cut_docs binary, cut_starts binary, cut_ends binary"
CUTS = "doc_id long, start long, end long"


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all ``width``-byte strings of ``data``."""
    room = max(2 * CHUNK_BYTES, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(int(STEP), room)[:len(data)], out=sums[1:])
    hashes = sums[width:] - sums[:-width]
    hashes *= _powers(int(STEP_BACK), room)[:len(hashes)]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def window_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of ``length`` bytes that share their smallest gram.

    Returns each run's gram hash, text number, first window and number of windows. Equal
    windows have the same smallest gram, wherever they stand. Texts above ``CHUNK_BYTES``
    are read in pieces that together hold every window once, so a run may end at a piece's end.
    """
    pieces = [(i, at, text[at:at + CHUNK_BYTES + length - 1]) for i, text in enumerate(texts)
              for at in range(0, len(text) - length + 1, CHUNK_BYTES)]
    found: list[tuple[np.ndarray, ...]] = []
    done = 0
    while done < len(pieces):
        upto, size = done, 0
        while upto < len(pieces) and (upto == done or size + len(pieces[upto][2]) <= CHUNK_BYTES):
            size += len(pieces[upto][2])
            upto += 1
        number, offset, parts = zip(*pieces[done:upto])
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        least = smallest_in_windows(gram_hashes(np.frombuffer(b"".join(parts), np.uint8), GRAM), length - GRAM + 1)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(parts)), sizes)[:len(least)]
        inside = np.arange(len(least)) + length <= ends[owner]
        new = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]] & inside
        heads = np.flatnonzero(new)
        of = owner[heads]
        stops = np.minimum(np.r_[heads[1:], len(least)], ends[of] - length + 1)
        found.append((least[heads], np.array(number)[of], heads - (ends - sizes)[of] + np.array(offset)[of], stops - heads))
        done = upto
    if not found:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in batches of about ``BUCKET_BYTES`` characters, which bounds a task's memory."""
    for batch in batches:
        part = batch["text"].str.len().astype("float64").fillna(0).cumsum() // BUCKET_BYTES
        for _, rows in batch.groupby(part):
            yield rows


def shared_grams(docs: DataFrame, length: int, total: int, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Which grams more than one document holds: a bit table over hashes, and the crowded hashes.

    The bit table has a size between 128 KB and 256 MB, by the size of the corpus. It may name
    a gram wrongly, which only costs work, but misses none. A hash is crowded if at least
    ``crowd`` documents hold it, so there are few.
    """
    bucket_bits = max(0, math.ceil(math.log2(max(total, 1) / BUCKET_BYTES)))
    table_bits = min(31, max(20, bucket_bits, math.ceil(math.log2(max(total, 1) / 4))))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            grams, owner, _, _ = window_runs([_bytes(x) for x in batch["text"]], length)
            grams = grams >> np.uint64(32 - bucket_bits)
            order = np.lexsort((owner, grams))
            grams, owner = grams[order], owner[order]
            once = np.r_[True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])][:len(grams)]
            grams, times = np.unique(grams[once], return_counts=True)
            buckets = (grams >> np.uint64(32)).astype(np.int64)
            edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]][:len(buckets)])
            rows = []
            for a, b in zip(edges, np.r_[edges[1:], len(grams)]):
                low, many = grams[a:b].astype(np.uint32), times[a:b] > 1
                rows.append((int(buckets[a]), low[~many].tobytes(), low[many].tobytes(), times[a:b][many].astype(np.uint32).tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "single", "several", "times"])

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        single, several, times = (np.frombuffer(b"".join(rows[c]), np.uint32) for c in ("single", "several", "times"))
        grams, times = np.concatenate([single, several]), np.concatenate([np.ones(len(single), np.uint32), times])
        order = np.argsort(grams, kind="stable")
        grams, times = grams[order], times[order]
        edges = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        grams, docs_with = grams[edges], np.add.reduceat(times, edges, dtype=np.int64)
        slots = np.zeros(2 ** (table_bits - bucket_bits), bool)
        slots[grams[docs_with > 1] >> np.uint32(32 - table_bits + bucket_bits)] = True
        crowded = grams[docs_with >= crowd].astype(np.uint64) + (np.uint64(key[0]) << np.uint64(32))
        return pd.DataFrame([(key[0], np.packbits(slots).tobytes(), crowded.tobytes())], columns=["bucket", "slots", "crowded"])

    parts = (docs.select("text").mapInPandas(counted, "bucket int, single binary, several binary, times binary")
             .groupBy("bucket").applyInPandas(merged, "bucket int, slots binary, crowded binary").toPandas())
    table = np.zeros((2**bucket_bits, max(1, 2 ** (table_bits - bucket_bits) // 8)), np.uint8)
    for bucket, slots in zip(parts["bucket"], parts["slots"]):
        table[bucket] = np.frombuffer(slots, np.uint8)
    crowded = np.frombuffer(b"".join(parts["crowded"]), np.uint64) << np.uint64(32 - bucket_bits)
    return table.reshape(-1), np.sort(crowded)


def emit_regions(batch: pd.DataFrame, length: int, table: np.ndarray, crowded: np.ndarray, mask: np.uint64, buckets: int) -> pd.DataFrame:
    """The stretches of text around shared grams, dealt out by gram, each distinct one once.

    Where several documents of the batch hold the same stretch, only the smallest goes on;
    the stretch is cut from the others at once.
    """
    texts, ids = [_bytes(x) for x in batch["text"]], batch["doc_id"].to_numpy(np.int64)
    grams, owner, start, windows = window_runs(texts, length)
    slot = grams >> np.uint64(64 - int(math.log2(len(table) * 8)))
    shared = (table[slot >> np.uint64(3)] >> (np.uint8(7) - (slot & np.uint64(7)).astype(np.uint8))) & 1 == 1
    grams, owner, start, windows = grams[shared], owner[shared], start[shared], windows[shared]
    busy = np.isin(grams & mask, crowded)
    if busy.any():  # single windows, dealt out by their whole content
        each = np.repeat(np.flatnonzero(busy), windows[busy])
        shift = np.arange(len(each)) - np.repeat(np.cumsum(windows[busy]) - windows[busy], windows[busy])
        own = np.array([hash_of(texts[o][s:s + length]) for o, s in zip(owner[each], start[each] + shift)], np.uint64)
        grams, owner, start, windows = (np.concatenate([x[~busy], y]) for x, y in (
            (grams, own), (owner, owner[each]), (start, start[each] + shift), (windows, np.ones(len(each), np.int64))))
    order = np.lexsort((start, ids[owner], grams))
    seen: dict[bytes, int] = {}
    rows: dict[int, list] = {}
    for gram, o, s, n in zip(grams[order].tolist(), owner[order].tolist(), start[order].tolist(), windows[order].tolist()):
        text, doc = texts[o][s:s + n + length - 1], int(ids[o])
        kept, cut = rows.setdefault(gram % buckets, ([], []))
        if seen.setdefault(text, doc) < doc:
            cut.append((doc, s, s + len(text)))
        else:
            kept.append((text, gram, doc, s))
    packed = []
    for bucket, (kept, cut) in rows.items():
        parts, gone = list(zip(*kept)) or [()] * 4, np.array(cut, np.int64).reshape(-1, 3)
        packed.append((bucket, b"".join(parts[0]), np.array(parts[1], np.uint64).tobytes(),
                       *[np.array(x, np.int64).tobytes() for x in ([len(x) for x in parts[0]], parts[2], parts[3])], *[gone[:, i].tobytes() for i in range(3)]))
    return pd.DataFrame(packed, columns=[c.split()[0] for c in REGIONS.split(", ")])


def hash_of(window: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little")


def by_gram(strings: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """The strings in batches of about ``SORT_BYTES``, all strings of a gram in the same one."""
    strings = strings[np.argsort(grams[strings], kind="stable")]
    heads = np.flatnonzero(np.r_[True, np.diff(grams[strings]) != 0][:len(strings)])
    batch = (np.cumsum(sizes[strings]) // SORT_BYTES)[heads]
    return np.split(strings, heads[1:][np.diff(batch) > 0]) if len(strings) else []


def bucket_cuts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """What to cut from the documents of one bucket: ``doc_id, start, end``."""
    sizes, docs, starts, *cut = (np.frombuffer(b"".join(rows[c]), np.int64) for c in (
        "sizes", "docs", "starts", "cut_docs", "cut_starts", "cut_ends"))
    data, ends, grams = b"".join(rows["texts"]), np.cumsum(sizes), np.frombuffer(b"".join(rows["grams"]), np.uint64)
    distinct: dict[bytes, int] = {}
    which = np.fromiter((distinct.setdefault(data[e - n:e], len(distinct)) for e, n in zip(ends.tolist(), sizes.tolist())), np.int64, len(sizes))
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, which, docs)
    later = docs > first[which]
    out = [np.column_stack(cut), np.column_stack([docs, starts, starts + sizes])[later]]
    gram = np.empty(len(distinct), np.uint64)
    gram[which] = grams
    _, of_gram, strings = np.unique(gram, return_inverse=True, return_counts=True)
    texts = list(distinct)
    own = np.flatnonzero(~later)
    own = own[np.argsort(which[own], kind="stable")]
    own_string = which[own]
    several = np.flatnonzero(strings[of_gram] > 1)  # a string that is alone with its gram shares no part with another
    for mixed in by_gram(several, of_gram, np.fromiter(map(len, texts), np.int64, len(texts))):
        holder, heads = first_holders([texts[i] for i in mixed], first[mixed], length)
        spans = np.diff(np.r_[heads, len(holder)])
        gone = holder < np.repeat(first[mixed], spans)
        edge = np.diff(np.r_[False, gone, False].astype(np.int8))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        part = np.searchsorted(heads, begin, side="right") - 1
        string = mixed[part]
        low, high = np.searchsorted(own_string, string), np.searchsorted(own_string, string, side="right")
        each = np.repeat(np.arange(len(part)), high - low)
        row = own[np.repeat(low, high - low) + np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)]
        offset = starts[row] - heads[part[each]]
        out.append(np.column_stack([docs[row], begin[each] + offset, end[each] + offset + length - 1]))
    return pd.DataFrame(np.concatenate(out), columns=["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame, length: int = 50, crowd: int = CROWD) -> DataFrame:
    """Stretches of each document that strings of ``length`` bytes from smaller documents cover.

    Returns ``doc_id, starts, ends`` in bytes, for documents with such stretches. The spans may
    touch or overlap.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    table, crowded = shared_grams(docs, length, total, crowd)
    bucket_bits = max(0, math.ceil(math.log2(max(total, 1) / BUCKET_BYTES)))
    mask = np.uint64((2**64 - 1) << (32 - bucket_bits) & (2**64 - 1))
    shared = docs.sparkSession.sparkContext.broadcast((table, crowded))
    buckets = max(8, -(-total // BUCKET_BYTES))

    def regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            yield emit_regions(batch, length, *shared.value, mask, buckets)

    cuts = (docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(regions, REGIONS)
            .groupBy("bucket").applyInPandas(lambda rows: bucket_cuts(rows, length), CUTS))
    spans = cuts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return written(spans.select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")), "repeated-spans")


def cut_text(data: bytes, starts, ends) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of maximal stretches removed."""
    if starts is None or not len(starts):
        return data, 0
    order = np.argsort(starts)
    starts, reach = np.asarray(starts)[order], np.maximum.accumulate(np.asarray(ends)[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    heads, tails = starts[new], reach[np.r_[new[1:], True]]
    return b"".join(data[a:b] for a, b in zip(np.r_[0, tails], np.r_[heads, len(data)])), len(heads)


def with_spans(docs: DataFrame, length: int) -> DataFrame:
    """Each whole row of ``docs`` as ``doc``, with the spans to cut from it."""
    spans = repeated_spans(docs, length).withColumnRenamed("doc_id", "span_doc")
    return docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == F.col("span_doc"), "left")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents without what smaller documents hold, columns otherwise unchanged.

    A character cut in two goes whole. Null texts stay null; a text of nothing but repeats
    becomes empty. Rows without an id are left as they are, and rows with the same id never
    cut each other.
    """
    @F.pandas_udf("string")
    def rest(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut_text(_bytes(t), a, b)[0].decode("utf-8", "ignore") if a is not None else t
                          for t, a, b in zip(text, starts, ends)], dtype="object")

    return (with_spans(docs, length).withColumn("rest", rest("doc.text", "starts", "ends"))
            .select(*[F.col("rest").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))


def repeat_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: its bytes, how many are removed in how many stretches, and the SHA-256 of the rest."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def summary(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for t, a, b in zip(text, starts, ends):
            data = _bytes(t)
            kept, spans = cut_text(data, a, b)
            rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_spans(docs, length).select("doc.doc_id", summary("doc.text", "starts", "ends").alias("s")).select("doc_id", "s.*")


def repeats_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What 50-byte repeats remove from every document of the corpus."""
    return repeat_report(spark.read.parquet(f"{source_dir}/documents.parquet"))

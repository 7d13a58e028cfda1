"""Web archives written as gzipped WARC files, and a two-level index of their captures."""

from __future__ import annotations

import hashlib
import json
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.storage import written
from tieout.session import new_run_dir

#: Payload bytes from which an equal payload is stored once only.
REVISIT_BYTES = 100
#: Usual bytes of an archive file before compression. No file holds over ``FILE_SLACK`` times as many.
FILE_BYTES, FILE_SLACK = 64 << 20, 8
#: Captures per compressed index block, and bytes that a record's header takes besides the URL.
BLOCK_CAPTURES, HEAD_BYTES = 3000, 500
#: Archive bytes unpacked at a time.
FEED = 4096
#: An empty gzip member. Readers skip it, so it may separate the members that the text writer joins.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000030300" + "00" * 8)
DATE = "2025-01-01T00:00:00Z"


def one_line(url: str) -> str:
    """A URL as a header can hold it."""
    return " ".join(url.splitlines())


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that the pages of a domain sort together."""
    if not url:
        return ""
    url = one_line(url)
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + parts.path + ("?" + parts.query if parts.query else "")


def member(head: dict[str, object], payload: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    pack = zlib.compressobj(6, wbits=31)
    text = f"WARC/1.1\r\n{lines}Content-Length: {len(payload)}\r\n\r\n".encode("utf-8", "replace")
    return pack.compress(text + payload + b"\r\n\r\n") + pack.flush()


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header and payload of every record of a gzipped archive."""
    at, view = 0, memoryview(data)
    while at < len(data):
        unpack, upto, parts = zlib.decompressobj(wbits=31), at, []
        while not unpack.eof and upto < len(data):
            parts.append(unpack.decompress(view[upto:upto + FEED]))
            upto = min(upto + FEED, len(data))
        size = upto - at - len(unpack.unused_data)
        text = b"".join(parts)
        if text:
            yield at, size, *parsed(text)
        at += size


def parsed(text: bytes) -> tuple[dict[str, str], bytes]:
    """Header and payload of one unpacked record."""
    lines, _, rest = text.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode("utf-8").split("\r\n")[1:])
    return head, rest[:int(head["Content-Length"])]


def record_id(page_id: str) -> Column:
    """The WARC record id of a page, made in Spark as pandas holds integers next to nulls as floats; NULL for a NULL page id."""
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def plan_records(pages: DataFrame, file_bytes: int) -> tuple[DataFrame, int]:
    """Every page's record id and payload digest, the record that stores its payload, and how many records fill a file.

    Of equal payloads of at least ``REVISIT_BYTES`` the page with the smallest id stores the
    payload and the others refer to it. Pages that share an id are told apart by their payloads.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = written(pages.select("page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("digest"),
                                   (F.octet_length(payload) + F.coalesce(F.octet_length("url"), F.lit(0)) + HEAD_BYTES).alias("record_bytes")),
                      "payload-digests")
    mean, longest = digests.agg(F.avg("record_bytes"), F.max("record_bytes")).first()
    file_records = max(1, min(int(file_bytes / mean), FILE_SLACK * file_bytes // longest)) if longest else 1
    stored = (digests.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy(F.col("digest").alias("stored_digest"))
              .agg(F.min("page_id").alias("stored_page"), F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    revisits = digests.join(stored, (F.col("digest") == F.col("stored_digest")) & (F.col("page_id") > F.col("stored_page")))
    # Once written, their size is known before the join, so that few revisits spare all pages a shuffle.
    revisits = written(revisits.select(F.col("page_id").alias("revisit_page"), F.col("digest").alias("revisit_digest"), "stored_page").distinct(),
                       "revisits")
    same = (F.col("page_id") == F.col("revisit_page")) & (F.sha2("html", 256) == F.col("revisit_digest"))
    planned = (pages.select("page_id", "url", payload.alias("html")).join(revisits, same, "left")
               .select(F.coalesce(record_id("page_id"), F.lit("<urn:page:none>")).alias("record"), record_id("stored_page").alias("stored_record"),
                       "url", F.when(F.col("stored_page").isNull(), F.col("html")).otherwise("").alias("html"),
                       F.octet_length("html").cast("long").alias("payload_bytes"), F.sha2("html", 256).alias("digest")))
    return planned, file_records


def write_archives(pages: DataFrame, file_bytes: int = FILE_BYTES) -> str:
    """Write one record per page into gzipped WARC files of bounded size; returns their folder.

    A null html is an empty payload, and repeated rows each get a record. Each record is a gzip
    member of its own. The files are written by Spark's text writer, so they may lie in any
    store that Spark writes to.
    """
    spark = pages.sparkSession

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"value": [member({
                "WARC-Type": "response" if row.stored_record is None else "revisit", "WARC-Record-ID": row.record,
                "WARC-Date": DATE, "WARC-Target-URI": one_line(row.url) if row.url else None,
                "WARC-Payload-Digest": f"sha256:{row.digest}", "Payload-Length": row.payload_bytes,
                "WARC-Refers-To": row.stored_record,
                "Content-Type": "text/html"}, row.html.encode("utf-8", "surrogatepass")) for row in batch.itertuples()]})

    path = new_run_dir(spark, "archives")
    planned, file_records = plan_records(pages, file_bytes)
    rows = planned.mapInPandas(packed, "value binary")
    lines = rows.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", file_records)
    lines.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path)
    return path


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The archive files of a folder, ``file, content``; each is small enough for one row."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(F.col("path").alias("file"), "content")


def index_archives(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Index all captures of an archive folder in two levels.

    The first result holds blocks of captures in order of their URL keys, compressed; the
    second is the sparse directory with the first key of every block.
    """
    def captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                rows = [(url_key(head.get("WARC-Target-URI")), file, at, size) for at, size, head, _ in records(content)]
                yield pd.DataFrame(rows, columns=["key", "file", "at", "size"])

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple] = []
        for batch in batches:
            waiting += batch.itertuples(index=False, name=None)
            while len(waiting) >= BLOCK_CAPTURES:
                yield _block(waiting[:BLOCK_CAPTURES])
                waiting = waiting[BLOCK_CAPTURES:]
        if waiting:
            yield _block(waiting)

    found = written(read_files(spark, path).mapInPandas(captures, "key string, file string, at long, size long"), "captures")
    index = written(found.repartitionByRange("key", "file", "at").sortWithinPartitions("key", "file", "at")
                    .mapInPandas(blocks, "first_key string, last_key string, captures binary"), "capture-blocks")
    return index, index.select("first_key", "last_key")


def _block(captures: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame([(captures[0][0], captures[-1][0], zlib.compress(json.dumps(captures).encode()))],
                        columns=["first_key", "last_key", "captures"])


def block_captures(block: bytes) -> list[list]:
    """The captures of an index block: URL key, file, offset and length."""
    return json.loads(zlib.decompress(block))


def read_range(spark: SparkSession, file: str, at: int, size: int) -> bytes:
    """``size`` bytes of a file from offset ``at``, out of any store that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(at)
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def look_up(spark: SparkSession, path: str, index: DataFrame, directory: list[tuple[str, str]], url: str) -> list[tuple[dict[str, str], bytes]]:
    """All records of one URL: search the directory, read the blocks it names, then the records' ranges.

    ``directory`` holds the collected ``first_key, last_key`` rows in order.
    """
    key = url_key(url)
    upto = bisect_right([first for first, _ in directory], key)
    firsts = [first for first, last in directory[:upto] if last >= key]
    places = [c for row in index.filter(F.col("first_key").isin(firsts)).collect() for c in block_captures(row.captures) if c[0] == key]
    return [parsed(zlib.decompress(read_range(spark, f"{path}/{file.rsplit('/', 1)[-1]}", at, size), wbits=31))
            for _, file, at, size in sorted(places)]


def read_captures(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """Read every capture that the index names out of the archives and check its payload's digest.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["captures"]:
                yield pd.DataFrame(block_captures(block), columns=["key", "file", "at", "size"])[["file", "at", "size"]]

    def opened(file: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        rows = []
        content = file["content"].iloc[0] if len(file) else b""
        for at, size in zip(places["at"], places["size"]):
            head, payload = parsed(zlib.decompress(content[at:at + size], wbits=31))
            kind, digest, refers = head["WARC-Type"], head["WARC-Payload-Digest"].split(":")[1], head.get("WARC-Refers-To")
            if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
            rows.append((_page(head["WARC-Record-ID"]), int(head["Payload-Length"]), digest, kind, _page(refers)))
        return pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], dtype=object).astype(
            {"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    places = index.select("captures").mapInPandas(listed, "file string, at long, size long")
    return read_files(spark, path).groupBy("file").cogroup(places.groupBy("file")).applyInPandas(
        opened, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _page(record_id: str | None) -> int | None:
    """The page number in a record's id; None for none."""
    name = (record_id or "").strip("<>").rpartition(":")[2]
    return int(name) if name.lstrip("-").isdigit() else None


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, index the archives and read every capture back through the index."""
    path = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"))
    index, _ = index_archives(spark, path)
    return read_captures(spark, path, index)

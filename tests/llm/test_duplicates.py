"""Near duplicates, repeated strings, nearest neighbours and archives against brute force."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import odd_texts, prose, table
from tieout.llm import archives, intervals, substrings
from tieout.llm.fingerprints import simhash
from tieout.llm.neighbours import nearest, usable
from tieout.llm.simhash import fingerprint_links, first_of_groups, near_duplicates
from tieout.llm.components import smallest_reachable


def groups(prints: list[int], radius: int) -> list[int]:
    """The smallest position that each fingerprint reaches, by comparing all pairs."""
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_equal_all_pairs(spark):
    base = [prose(i, 200).split() for i in range(30)]
    texts = [" ".join(["new" if (j * 37 + i) % 150 == 3 else w for j, w in enumerate(base[i % 30])]) for i in range(200)] + odd_texts()
    docs = table(spark, texts)
    want = groups([simhash(t, 4) for t in texts], 4)
    got = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want))
    kept = first_of_groups(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, a), (3, d), (None, d), (4, None), (4, None), (None, "")]
    kept = first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c), (3, d), (4, None)], key=str)


@pytest.mark.parametrize("blocks", [1, 2, 4])
def test_every_way_of_hashing_balls_finds_the_same_groups(spark, blocks):
    pick = np.random.default_rng(3)
    prints = [int(x) for x in pick.integers(-2**63, 2**63, 12)]
    prints += [p ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for p in prints for a, b, c in pick.integers(0, 62, (6, 3))]
    frame = spark.createDataFrame([(p,) for p in set(prints)], "fingerprint long")
    roots = {r.node: r.root for r in smallest_reachable(fingerprint_links(frame, 4, blocks)).collect()}
    order = sorted(set(prints))
    assert [roots.get(p, p) for p in order] == [order[i] for i in groups(order, 4)]


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(((F.col("id") * 7919) % 301).alias("a"), (((F.col("id") + 1) * 7919) % 301).alias("b"))
    assert {r.root for r in smallest_reachable(links).collect()} == {0}


def plain_repeats(texts: dict, length: int) -> dict:
    seen, out = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - length + 1):
            if seen.setdefault(data[j:j + length], i) < i:
                gone[j:j + length] = b"\1" * length
        rest = bytes(x for x, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), hashlib.sha256(rest).hexdigest())
    return out


@pytest.mark.parametrize("crowd", [5, substrings.CROWD])
def test_repeated_strings_equal_the_plain_search(spark, monkeypatch, crowd):
    shared = prose(99, 40)
    texts = dict(enumerate([f"{prose(i, 30)} {shared[i % 7:200 - i % 11]} {prose(i % 5, 25)}" for i in range(60)] + odd_texts()))
    monkeypatch.setattr(substrings.repeated_spans, "__defaults__", (50, crowd))
    got = {r.doc_id: tuple(r)[1:] for r in substrings.repeat_report(table(spark, texts)).collect()}
    assert got == plain_repeats(texts, 50)


def test_long_texts_are_hashed_in_pieces_without_losing_windows(monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 300)
    texts = [prose(i, n).encode() for i, n in enumerate((0, 5, 9, 200, 1000, 10))] + [prose(4, 1000).encode()[37:]]
    gram_of, seen = {}, []
    for gram, owner, start, windows in zip(*(x.tolist() for x in substrings.window_runs(texts, 50))):
        for at in range(start, start + windows):
            seen.append((owner, at))
            assert gram_of.setdefault(texts[owner][at:at + 50], gram) == gram
    assert sorted(seen) == [(i, at) for i, t in enumerate(texts) for at in range(len(t) - 49)]


def test_sorting_suffixes_in_batches_finds_the_same_cuts(monkeypatch):
    shared = prose(99, 60)
    docs = pd.DataFrame({"doc_id": range(80), "text": [f"{prose(i, 20)} {shared[i % 13:250 - i % 17]} {prose(i % 9, 25)}" for i in range(80)]})
    everything = np.full(2**17, 255, np.uint8), np.empty(0, np.uint64), np.uint64(2**64 - 1)
    rows = substrings.emit_regions(docs, 50, *everything, 1)
    found = []
    for size in (1, 3000, 10**9):
        monkeypatch.setattr(substrings, "SORT_BYTES", size)
        found.append(sorted(substrings.bucket_cuts(rows, 50).itertuples(index=False, name=None)))
    assert found[0] and found[0] == found[1] == found[2]


def test_texts_without_their_repeats(spark):
    long = "ü" * 60
    docs = table(spark, {1: "start " + long, 2: "x" + long + "y", 3: None, 4: "start " + long, None: "start " + long})
    rows = substrings.without_repeats(docs)
    assert rows.columns == docs.columns
    assert {r.doc_id: r.text for r in rows.collect()} == {1: "start " + long, 2: "xy", 3: None, 4: "", None: "start " + long}
    assert substrings.without_repeats(docs.limit(0)).count() == 0


def test_common_prefixes_from_the_transform():
    pick = np.random.default_rng(1)
    strings = [bytes(pick.integers(97, 99, 40).astype(np.uint8)) for _ in range(30)]
    holders = np.arange(30)
    first, starts = intervals.first_holders(strings, holders, 6)
    for i, text in enumerate(strings):
        for j in range(35):
            assert first[starts[i] + j] == min(k for k, other in enumerate(strings) if text[j:j + 6] in other)


def test_neighbours_are_found_among_many_copies(spark):
    pick = np.random.default_rng(5)
    vectors = pick.standard_normal((3000, 16)).round(3).tolist()
    vectors[1000:2000] = [vectors[0]] * 1000
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    rows = usable(frame, "vec_id", "embedding")
    got = nearest(rows, rows.filter("id % 50 = 0")).collect()
    assert {r.query_id for r in got} == set(range(0, 3000, 50))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(3000), -score.round(12)))[:5]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], score[[r.vec_id for r in own]])
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits / 300 > 0.95
    assert nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_archives_come_back_whole_and_by_url(spark):
    pages = [(i, f"https://w{i % 3}.example.com/p{i}", prose(i % 40, 50)) for i in range(100)]
    pages += [(100, None, None), (101, "no url\r\nX: 1", ""), (102, "http://[bad", "small"), (103, "http://a.example/ü", "small"), (104, "x", "é" * 50)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = archives.write_archives(frame)
    index, directory = archives.index_archives(spark, path)
    first, want = {}, {}
    for i, _, html in pages:
        data = (html or "").encode()
        digest = hashlib.sha256(data).hexdigest()
        stored = first.setdefault(digest, i) if len(data) >= 100 else i
        want[i] = (len(data), digest, "response" if stored == i else "revisit", None if stored == i else stored)
    assert {r.page_id: tuple(r)[1:] for r in archives.read_captures(spark, path, index).collect()} == want
    keys = [tuple(r) for r in directory.orderBy("first_key").collect()]
    for i in (7, 103):
        assert [body for _, body in archives.look_up(spark, path, index, keys, pages[i][1])] == [pages[i][2].encode()]
    assert archives.look_up(spark, path, index, keys, "https://w0.example.com/none") == []
    files = [r.content for r in archives.read_files(spark, path).collect()]
    assert sum(gzip.decompress(bytes(f)).count(b"WARC/1.1\r\n") for f in files) == 105
    assert gzip.decompress(archives.EMPTY_MEMBER) == b""
    none = archives.write_archives(frame.limit(0))
    assert archives.read_captures(spark, none, archives.index_archives(spark, none)[0]).count() == 0


def test_a_url_is_looked_up_without_loading_whole_archives(spark):
    frame = spark.createDataFrame([(i, f"https://example.com/{i}", prose(i, 50)) for i in range(20)], "page_id long, url string, html string")
    path = archives.write_archives(frame)
    index, directory = archives.index_archives(spark, path)
    keys = [tuple(r) for r in directory.orderBy("first_key").collect()]
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 10)  # Spark now refuses to load a whole archive
    try:
        assert [body for _, body in archives.look_up(spark, path, index, keys, "https://example.com/7")] == [prose(7, 50).encode()]
    finally:
        spark.conf.unset(limit)


def test_pages_keep_their_ids_next_to_a_page_without_one(spark):
    big = 2**60 + 1
    pages = [(12, "a", "small"), (None, "b", "small"), (big, "c", prose(1, 50)), (big + 2, "d", prose(1, 50)), (None, "e", prose(1, 50))]
    path = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    got = archives.read_captures(spark, path, archives.index_archives(spark, path)[0]).collect()
    want = [(12, "response", None), (None, "response", None), (big, "response", None), (big + 2, "revisit", big), (None, "response", None)]
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)


def test_neighbours_are_merged_from_many_shards_and_blocks(spark):
    pick = np.random.default_rng(11)
    vectors = pick.standard_normal((2400, 16))
    ids = np.arange(2400) - 1200  # half of the ids are negative
    frame = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "id long, vector array<double>")
    got = nearest(frame, frame.filter("id % 10 = 0"), shard_vectors=700, query_block=90).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = set()
    for q in np.flatnonzero(ids % 10 == 0):
        score = unit @ unit[q]
        score[q] = -2
        want |= {(int(ids[q]), int(ids[n])) for n in np.argsort(-score)[:5]}
    assert len(got) == len(want) == 1200
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_pages_that_share_an_id_keep_their_own_payloads(spark):
    page = "<p>" + "made up " * 30
    rows = [(1, "http://a.b/", page), (2, "http://a.b/2", page), (2, "http://a.b/3", page + "x"), (3, None, None)]
    path = archives.write_archives(spark.createDataFrame(rows * 40, "page_id long, url string, html string").coalesce(1), 2000)
    index, _ = archives.index_archives(spark, path)
    got = {tuple(r) for r in archives.read_captures(spark, path, index).select("page_id", "payload_digest", "record_type", "refers_to").collect()}
    digests = [hashlib.sha256((html or "").encode()).hexdigest() for _, _, html in rows]
    assert got == {(1, digests[0], "response", None), (2, digests[1], "revisit", 1), (2, digests[2], "response", None), (3, digests[3], "response", None)}
    assert archives.read_files(spark, path).count() > 4

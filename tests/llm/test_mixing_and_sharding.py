"""Source mixes keep to their targets, and shards are even and complete."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.llm.rows import odd_texts, prose, table
from tieout.llm.mixing import mix_sources, mixing_plan, water_fill
from tieout.llm.sharding import shard_by_bytes


def test_water_fill_clamps_and_reshares(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 190, 1.0), ("d", 0, 5.0)],
                                    "source string, source_size long, weight double")
    got = {r.source: r.target for r in water_fill(sources, 300.0, 3.0).collect()}
    assert got["a"] == 30 and got["d"] == 0  # both at three times their size
    assert abs(got["b"] - 180) < 1e-9 and abs(got["c"] - 90) < 1e-9


def test_taken_words_come_near_the_targets(spark):
    docs = table(spark, [prose(i, 20 + i % 50) for i in range(800)], lambda i: None if i % 7 == 0 else f"s{i % 3}")
    sized, plan = mixing_plan(docs)
    targets = {r.source: r.target for r in plan.collect()}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = mixed.groupBy("source", "doc_id", "text").count().collect()
    for source, target in targets.items():
        taken = sum(len(re.findall(r"\S+", r.text)) * r["count"] for r in counts if r.source == source)
        assert abs(taken - target) <= 70
    assert max(r["count"] for r in counts) <= 3
    again = mix_sources(docs).groupBy("source", "doc_id", "text").count().collect()
    assert sorted(map(str, counts)) == sorted(map(str, again))


def test_mix_of_odd_and_empty_tables(spark):
    docs = table(spark, odd_texts())
    assert mix_sources(docs.unionByName(docs)).count() > 0
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.filter("text is null")).count() == 0


def test_shards_are_even_whole_and_without_gaps(spark):
    texts = [prose(i, 10 + i % 90) for i in range(1500)] + [prose(5000, 60)] * 700
    docs = table(spark, texts)
    rows = shard_by_bytes(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2200))
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 for r in rows)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) < 1.04 * sum(sizes) / 8 and min(sizes) > 0.96 * sum(sizes) / 8
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_more_documents_make_more_ranges_and_the_same_law(spark):
    texts = [prose(i, 10 + i % 90) for i in range(3000)]
    docs = table(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))  # a third has no id
    rows = shard_by_bytes(docs, 4, range_docs=20).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert sum(sizes) == sum(len(t.encode()) + 1 for t in texts)
    assert max(sizes) < 1.04 * sum(sizes) / 4 and min(sizes) > 0.96 * sum(sizes) / 4
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(4))


def test_small_groups_of_equal_texts_share_a_shard(spark):
    docs = table(spark, [prose(i // 3, 40) for i in range(3000)])
    shards = shard_by_bytes(docs, 4).groupBy("text_crc32").agg(F.countDistinct("shard").alias("n"))
    assert shards.filter("n > 1").count() == 0


def test_shards_of_odd_and_empty_tables(spark):
    docs = table(spark, odd_texts())
    rows = shard_by_bytes(docs.unionByName(docs), 4).collect()
    assert len(rows) == 24 and {r.size for r in rows if r.doc_id in (0, 1)} == {1}
    assert shard_by_bytes(docs.limit(0), 4).count() == 0

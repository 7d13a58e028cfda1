"""The whole corpus pipeline over the small tables, and the columns that its stages must not trip over."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import prose
from tieout.llm.mixing import mix_sources
from tieout.llm.simhash import first_of_groups


def test_pipeline_packs_each_kept_text_whole_and_copies_apart(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.count() > 0
    per_copy = pieces.groupBy("doc_id").agg(F.sum(F.octet_length("ids") / 4).alias("tokens"), F.max("doc_tokens").alias("doc_tokens"))
    assert per_copy.filter(F.col("tokens") % F.col("doc_tokens") != 0).count() == 0
    assert pieces.groupBy("sequence_id", "doc_id", "start").count().filter("count > 1").count() == 0
    ends = pieces.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).alias("held"), F.max(F.col("offset") + F.octet_length("ids") / 4).alias("end"))
    assert ends.filter("held <> end or held > 1024").count() == 0


def test_wordless_documents_are_taken_three_times_at_most(spark):
    rows = [(i, prose(i, 3) if i % 50 == 0 else "", "a") for i in range(500)] + [(1000 + i, prose(i, 200), "b") for i in range(20)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 3


def test_first_of_groups_bears_columns_with_names_used_inside(spark):
    rows = [(1, prose(1, 50), 1, 2), (2, prose(1, 50), 3, 4), (3, prose(2, 50), 5, 6)]
    kept = first_of_groups(spark.createDataFrame(rows, "doc_id long, text string, other_doc long, other_digest long"))
    assert {r.doc_id: r.other_doc for r in kept.collect()} == {1: 1, 3: 5}

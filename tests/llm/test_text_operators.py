"""Counting, scoring and packing of whole texts against plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import odd_texts, prose, table
from tieout.llm.classifier import good_documents, score_quality, tree_rules
from tieout.llm.hostrules import apply_host_rules, text_counts
from tieout.llm.packing import hilbert_key, pack_documents
from tieout.llm.tokens import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
TRICKY = ["", " ", "  a", "a ", "a  b\n c", " \n", "it's I'm", "<|endoftext|> a<|endoftext|>b", "<s> x </s>", "▁a ▁ b▁ c", "12 345,6 !!",
          "\n\n x", "é日本 語 x", "\x00 y", "\t\t a  \t b"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_text_counts_equal_the_plain_ones():
    texts = [*odd_texts(), *TRICKY, "a b c a b c a b c d", "x y\nx y\n\n\nx y z # |", "a a a a", "a\x85b\x1cc d"]
    assert [text_counts(t) for t in texts] == [plain_counts(t) for t in texts]


def test_hosts_are_turned_down_by_their_shrunken_rates(spark):
    texts = [("too short" if i % 2 and i < 200 or i == 390 else prose(i, 60)) for i in range(400)]
    texts[:180] = ["too short"] * 180
    docs = table(spark, texts, lambda i: "bad" if i < 200 else "one" if i == 390 else None if i == 391 else f"s{i % 5}")
    rows = {r.doc_id: r for r in apply_host_rules(docs).collect()}
    assert not any(rows[i].kept for i in range(200))  # most of the host's documents fail
    assert all(rows[i].kept for i in range(200, 400) if i != 390)
    assert rows[390].base_failed and rows[390].host_ok  # one failure says little about a host
    assert apply_host_rules(docs.limit(0)).count() == 0


def test_a_host_that_stands_out_is_turned_down_below_half(spark):
    texts = [prose(i, 60) if i % 20 or i % 8 == 0 else "too short" for i in range(1600)]
    for i in range(0, 1600, 8):  # two fifths of this host's documents fail, some in a hundred of the others'
        texts[i] = "too short" if i % 40 < 16 else prose(i, 60)
    rows = apply_host_rules(table(spark, texts, lambda i: f"s{i % 8}")).collect()
    assert {r.host for r in rows if not r.host_ok} == {"s0"}
    assert all(r.kept == (r.host != "s0" and len((texts[r.doc_id]).split()) >= 50) for r in rows)
    assert 0.3 < max(r.short_rate for r in rows) < 0.5


def test_token_counts_equal_the_library(spark):
    texts = odd_texts() + TRICKY
    path = f"{FOLDER}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(table(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        n = len(model.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096)


def test_packed_ids_are_those_of_the_library(spark):
    texts = odd_texts() + TRICKY
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    docs = table(spark, texts)
    rows = pack_documents(docs, path, 100).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [sum(len(p.ids) // 4 for p in pieces[:k]) for k in range(len(pieces))]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + len(r.ids) // 4
    parts = {s >> 40 for s in filled}
    assert max(filled.values()) <= 100 and sum(n < 100 for n in filled.values()) <= len(parts)
    assert pack_documents(docs.limit(0), path).count() == 0


def test_the_curve_visits_neighbours_in_turn():
    cube = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_key(cube, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cube[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_tree_paths_become_rules():
    text = "Tree 0 (weight 1.0):\n  If (feature 0 <= 1.5)\n   If (feature 1 > 2.0)\n    Predict: 0.0\n   Else (feature 1 <= 2.0)\n" \
           "    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0"
    assert tree_rules(text, ["a", "b"]) == ["a <= 1.5D", "a <= 1.5D and b > 2.0D", "a <= 1.5D and b <= 2.0D", "a > 1.5D"]


def test_quality_is_learnt_and_measured_on_held_out_labels(spark):
    texts = [prose(i, 60) if i % 2 else " ".join(w + "&%" for w in prose(i, 60).split()) for i in range(600)]
    docs = table(spark, [*texts, None, "", texts[1]])
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(rows) == 603 and len(held) > 100
    assert sum(r.predicted == r.doc_id % 2 for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.predicted == 1}


@pytest.mark.parametrize("label", [None, 0, 1])
def test_scores_without_two_kinds_of_labels(spark, label):
    labels = spark.createDataFrame([(i, label) for i in range(9)], "doc_id long, quality int")
    rows = score_quality(table(spark, ["a b", None]), labels).collect()
    assert {r.predicted for r in rows} == {0 if label == 0 else 1}
    assert score_quality(table(spark, []), labels).count() == 0

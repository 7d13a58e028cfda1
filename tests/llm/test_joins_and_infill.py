"""Set joins and fill-in-the-middle texts against plain versions."""

from __future__ import annotations

import hashlib
import re

import pytest

from tests.llm.rows import odd_texts, prose, table
from tieout.llm.infill import Sentinels, fill_in_middle
from tieout.llm.setjoin import similar_documents


def plain_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_components(texts: list) -> list[tuple[int, int]]:
    """Sizes and smallest reachable positions, by comparing all pairs."""
    sets, root = [plain_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def with_edits(words: list[str], seed: int, edits: int) -> str:
    words = list(words)
    for k in range(edits):
        words[(seed * 7919 + k * 104729) % len(words)] = f"new{seed}x{k}"
    return " ".join(words)


def test_set_join_equals_all_pairs(spark):
    passage = prose(99, 40)
    texts = [with_edits(prose(i % 12, 150).split(), i, i % 5) for i in range(150)]
    texts += [with_edits(prose(50, 200).split(), i, 1 + i % 2) for i in range(120)]  # a crowd of near copies
    texts += [f"{passage} {prose(i, 30 + i % 7)}" for i in range(200, 260)] + [passage, passage + " end", "one two", "One TWO", "one two three"] + odd_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(spark, texts)).collect()}
    want = dict(enumerate(plain_components(texts)))
    assert got == want
    assert len({c for _, c in want.values()}) < len(texts) - 150


def test_set_join_of_odd_tables(spark):
    assert similar_documents(table(spark, []).limit(0)).count() == 0
    rows = [(None, "a b c d e"), (5, "a b c d e"), (5, "a b c d e"), (None, None), (None, "x y"), (7, "")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 2, 5), (5, 2, 5), (5, 2, 5), (None, 0, None), (None, 1, None), (7, 0, 7)], key=str)


def plain_infill(doc_id: int, text: str) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    key = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(key[i * 8:i * 8 + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    before, middle, after = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_infill_equals_plain_version_and_restores_the_text(spark):
    texts = odd_texts() + ["\n", "\n\n", "a\n", "<P\n>", "x <M> y", "<\n<S\n<P\n<M\nS>\nP>"] + [prose(i, 5 + 7 * i) + "\r\n" * (i % 3) for i in range(40)]
    docs = table(spark, texts)
    made = {r.doc_id: tuple(r)[1:] for r in fill_in_middle(docs).collect()}
    assert made == {i: plain_infill(i, t or "") for i, t in enumerate(texts)}
    assert {m[1] for m in made.values()} == {"plain", "psm", "spm"}
    for r in fill_in_middle(docs, digests=True).collect():
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(made[r.doc_id][4].encode()).hexdigest()
    assert fill_in_middle(docs.limit(0)).count() == 0
    unnamed = fill_in_middle(spark.createDataFrame([(None, "a\nb\n"), (None, "a\nb\n")], "doc_id long, text string")).collect()
    assert len(unnamed) == 2 and unnamed[0] == unnamed[1]


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("aba", "<S>", "<M>"), ("<P>", "P>x", "<M>"), ("<P>", "a<P>b", "<M>")])
def test_ambiguous_sentinels_are_refused(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks).checked()

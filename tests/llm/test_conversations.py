"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tieout.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, block string, cost string"
NO_TEXT = hashlib.sha256(b"").hexdigest()


def plain_repair(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, str]:
    """The cheapest edits, first by letter among equals, by trying edits in order of cost and letters."""
    queue = [(0, "", 0, "", ())]  # cost, edits, turns read, roles, repaired turns
    seen = set()
    while queue:
        cost, edits, i, roles, lines = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, "\n".join(lines)
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        steps = [(2, "I", i, x, f"{name}:") for x, name in (("u", "user"), ("a", "assistant"))]
        if i < len(turns):
            role, text = turns[i]
            steps.append((3, "D", i + 1, "", None))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                steps.append((extra, "K", i + 1, role[:1] or "x", f"{role}:{text}"))
                steps += [(2 + extra, "R", i + 1, x, f"{name}:{text}") for x, name in (("u", "user"), ("a", "assistant"))]
        for more, edit, at, x, line in steps:
            if re.fullmatch("s?(ua)*u?", roles + x):
                heapq.heappush(queue, (cost + more, edits + edit, at, roles + x, lines + ((line,) if line is not None else ())))
    raise AssertionError("no repair found")


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults, seen = [], set()
    for _, role, text in rows:
        told = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, text = plain_repair([(r, x) for _, r, x in rows], faults)
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def made_up(seed: int, length: int) -> list[tuple]:
    pick = random.Random(seed)
    texts = ["Fine.", "And then", "Why?", "", " \n", "Good!\n", "héé.", None, "No. Yes", "One.", "Two.", "Three."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    return [(pick.choice([i, i, i, i + 2, None]), pick.choice(roles), pick.choice(texts)) for i in range(length)]


@pytest.mark.parametrize("block_bytes", [c.BLOCK_BYTES, 40])
def test_repair_equals_search_over_all_edits(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(c, "BLOCK_BYTES", block_bytes)  # small blocks cut conversations into several
    talks = {i: made_up(i, i % 8) for i in range(160)} | {None: made_up(999, 4)}
    rows = [(k, *row, "x", "y") for k, talk in talks.items() for row in talk]
    ids = spark.createDataFrame([(k,) for k in talks], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in c.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert got == {k: plain_report(talk) if talk else (0, 0, 0, 0, 0, 0, "", NO_TEXT) for k, talk in talks.items()}
    assert c.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_with_many_copies(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x", "y") for i in range(3000)] + [(1, 7, "assistant", "Turn 7.", "x", "y")] * 2000
    got = c.repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got.duplicate, got.illegal, got.cost, got.audit) == (2000, 2000, 6000, "K" * 8 + "D" * 2000 + "K" * 2992)
    whole = "\n".join(f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(3000))
    assert got.repaired_sha256 == hashlib.sha256(whole.encode()).hexdigest()

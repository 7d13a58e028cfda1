"""Cheapest repair of damaged conversations, so that their roles alternate again.

Edits walk four states: nothing yet, after a system turn, after a user turn and after an
assistant turn. A conversation is read in blocks of neighbouring turns. Each block says what
it costs to lead every state to every other; these small tables fix the states between blocks,
and then each block finds its own edits by divide and conquer. So a conversation
of any length is repaired by many tasks, none of which holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.storage import written

BLANKS = " \t\n\v\f\r"
#: Text in one block.
BLOCK_BYTES = 16_000_000
#: The state that a role leads to: a system turn may come first, then user and assistant take turns.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, LARGE = range(4), 10**15
NAMES = {"u": "user", "a": "assistant"}
DELETE, INSERT, RENAME, CUT_SHORT = 3, 2, 2, 1  # costs of edits and of keeping a turn that was cut short
#: Turns to insert after the last one, by state.
ENDINGS = ("", "II", "I", "")


def answer_to(state: int) -> str:
    """The role, user or assistant, that may come next."""
    return "a" if state == 2 else "u"


def edits_of(code: str) -> list[dict[int, tuple[int, str]]]:
    """For each state before a turn, the states after it with the cheapest edits that lead there.

    A code is the first letter of a role, a capital if the text was cut short, or ``-`` for a
    turn that has to go. Edits are Delete, Insert (before the turn), Keep and Rename.
    """
    steps: list[dict[int, tuple[int, str]]] = []
    for state in STATES:
        best: dict[int, tuple[int, str]] = {}
        at = state
        for inserted in range(3):
            found = [(at, DELETE, "D")]
            if code != "-":
                extra, kept = CUT_SHORT * code.isupper(), NEXT.get((at, code.lower()))
                found += [(NEXT[at, answer_to(at)], RENAME + extra, "R")] + ([(kept, extra, "K")] if kept else [])
            for after, cost, edit in found:
                best[after] = min(best.get(after, (LARGE, "")), (cost + INSERT * inserted, "I" * inserted + edit))
            at = NEXT[at, answer_to(at)]
        steps.append(best)
    return steps


EDITS = {code: edits_of(code) for code in "suaxSUAX-"}


def forward(codes: str, start: int) -> tuple[list[int], list[int]]:
    """The cost of reaching each state from ``start``, and the order of the cheapest edits by letter."""
    costs, ranks = [LARGE] * 4, [4] * 4
    costs[start] = ranks[start] = 0
    for code in codes:
        best: dict[int, tuple[int, int, str]] = {}
        for before in STATES:
            if costs[before] < LARGE:
                for after, (cost, edits) in EDITS[code][before].items():
                    way = (costs[before] + cost, ranks[before], edits)
                    best[after] = min(best.get(after, way), way)
        order = sorted(best, key=lambda state: best[state][1:])
        costs = [best[s][0] if s in best else LARGE for s in STATES]
        ranks = [order.index(s) if s in best else 4 for s in STATES]
    return costs, ranks


def backward(codes: str, end: int) -> list[int]:
    """The cost of reaching ``end`` from each state."""
    costs = [0 if s == end else LARGE for s in STATES]
    for code in reversed(codes):
        costs = [min(cost + costs[after] for after, (cost, _) in EDITS[code][s].items()) for s in STATES]
    return costs


def edit_script(codes: str, start: int, end: int) -> list[str]:
    """The cheapest edits for each turn between two states, the first by letter among equals.

    Costs from the front and from the back meet in the middle, where the best state to cross in
    splits the work; only two cost vectors are kept at a time.
    """
    if len(codes) < 2:
        return [EDITS[code][start][end][1] for code in codes]
    middle = len(codes) // 2
    (costs, ranks), rest = forward(codes[:middle], start), backward(codes[middle:], end)
    state = min(STATES, key=lambda s: (costs[s] + rest[s], ranks[s]))
    return edit_script(codes[:middle], start, state) + edit_script(codes[middle:], state, end)


def crossings(tables: list[tuple[list[int], list[int]]]) -> tuple[int, list[int]]:
    """The cost of a conversation and its states between blocks, from each block's costs and ranks by states."""
    costs, ranks = [0, LARGE, LARGE, LARGE], [0, 4, 4, 4]
    passed = []
    for cost, rank in tables:
        passed.append((costs, ranks))
        ways = [min((costs[p] + cost[4 * p + q], ranks[p], rank[4 * p + q]) for p in STATES) for q in STATES]
        order = sorted(STATES, key=lambda q: ways[q][1:])
        costs, ranks = [min(w[0], LARGE) for w in ways], [order.index(q) for q in STATES]
    state = min(STATES, key=lambda s: (costs[s] + INSERT * len(ENDINGS[s]), ranks[s]))
    total, states = costs[state] + INSERT * len(ENDINGS[state]), [state]
    for (costs, ranks), (cost, _) in zip(reversed(passed), reversed(tables)):
        state = min(STATES, key=lambda p: (costs[p] + cost[4 * p + state], ranks[p]))
        states.append(state)
    return total, states[::-1]


def rebuilt(turns: list[tuple[str, str]], scripts: list[str], state: int) -> list[str]:
    """The repaired turns as ``role:text``."""
    lines = []
    for (role, text), edits in zip(turns, scripts):
        for edit in edits:
            if edit != "D":
                initial = role[:1] if edit == "K" else answer_to(state)
                lines.append(f"{role if edit == 'K' else NAMES[initial]}:{'' if edit == 'I' else text}")
                state = NEXT[state, initial]
    return lines


def _table(codes: Column, initials: Column) -> Column:
    """A block's costs and ranks from every state to every other, and its illegal neighbours."""
    @F.pandas_udf("costs array<long>, ranks array<long>, illegal long")
    def table(codes: pd.Series, initials: pd.Series) -> pd.DataFrame:
        rows = []
        for block, roles in zip(codes, initials):
            ways = [forward(block, s) for s in STATES]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            rows.append(([c for costs, _ in ways for c in costs], [r for _, ranks in ways for r in ranks], illegal))
        return pd.DataFrame(rows, columns=["costs", "ranks", "illegal"])

    return table(codes, initials)


def _crossed(tables: Column) -> Column:
    @F.pandas_udf("cost long, states array<long>")
    def crossed(blocks: pd.Series) -> pd.DataFrame:
        found = [crossings([(list(b["costs"]), list(b["ranks"])) for b in of_one]) for of_one in blocks]
        return pd.DataFrame(found, columns=["cost", "states"])

    return crossed(tables)


def _repaired(*columns: str) -> Column:
    @F.pandas_udf("audit string, repaired string")
    def repaired(turns: pd.Series, codes: pd.Series, start: pd.Series, end: pd.Series, is_last: pd.Series) -> pd.DataFrame:
        rows = []
        for block, code, a, b, last in zip(turns, codes, start, end, is_last):
            scripts = edit_script(code, a, b) + ([ENDINGS[b]] if last else [])
            each = [(t["role"], t["text"]) for t in block for _ in range(t["copies"])] + [("", "")]
            rows.append(("".join(scripts), "\n".join(rebuilt(each, scripts, a))))
        return pd.DataFrame(rows, columns=["audit", "repaired"])

    return repaired(*columns)


def judged_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns of each conversation with their number of copies, their first fault and their code."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    told = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(told == "", "blank").when(earlier, "duplicate")
             .when(~F.substring(told, -1, 1).isin(".", "!", "?"), "truncated").otherwise("none"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    return rows.withColumn("fault", fault).withColumn("initial", initial).withColumn("code", code)


def _joined(turns: Column, each) -> Column:
    return F.array_join(F.transform(turns, each), "")


def repaired_blocks(judged: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, in blocks of neighbouring turns.

    Returns ``conv_id, block, audit, repaired, cost, illegal, first, last``: the edits' initials and
    the repaired turns (``role:text`` lines) of the block, the cost of the whole conversation, and of
    the turns as they came the illegal neighbours in the block and the outer roles' initials.
    """
    size = judged.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(judged.sparkSession.sparkContext.defaultParallelism, -(-size // BLOCK_BYTES))
    placed = judged.repartitionByRange(parts, "conv_id", "turn", "role", F.left("text", F.lit(100))).withColumn("block", F.spark_partition_id())
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copies", "code", "initial")))
    copies = F.col("turns")
    blocks = placed.groupBy("conv_id", "block").agg(turns.alias("turns")).select(
        "conv_id", "block", "turns",
        _joined(copies, lambda t: F.concat(t.code, F.repeat(F.lit("-"), (t.copies - 1).cast("int")))).alias("codes"),
        _joined(copies, lambda t: F.repeat(t.initial, t.copies.cast("int"))).alias("initials"))
    blocks = written(blocks.withColumn("table", _table("codes", "initials")), "conversation-blocks")
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "table.costs", "table.ranks"))).alias("tables"))
    states = whole.select(F.col("conv_id").alias("conv"), "tables.block", _crossed("tables").alias("way"))
    each = states.select("conv", "way.cost", "way.states", F.posexplode("block").alias("at", "of_block"), F.size("block").alias("n")).select(
        "conv", "cost", "of_block", F.get("states", F.col("at")).alias("start"), F.get("states", F.col("at") + 1).alias("end"), (F.col("at") + 1 == F.col("n")).alias("is_last"))
    both = blocks.join(each, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("block") == F.col("of_block")))
    return both.select("conv_id", "block", _repaired("turns", "codes", "start", "end", "is_last").alias("r"), "cost", "table.illegal",
                       F.substring("initials", 1, 1).alias("first"), F.substring("initials", -1, 1).alias("last")).select(
        "conv_id", "block", "r.*", "cost", "illegal", "first", "last")


def whole_conversations(blocks: DataFrame) -> DataFrame:
    """Blocks put together: ``conv_id, illegal, cost, audit, repaired_sha256``, hashed as the text streams by."""
    names = ["conv_id", "illegal", "cost", "audit", "repaired_sha256"]

    def put_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, open_row, audits, sha, last = None, None, [], hashlib.sha256(), ""
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                key = None if pd.isna(row.conv_id) else row.conv_id
                if open_row is None or key != at:
                    if open_row is not None:
                        done.append((at, *open_row, "".join(audits), sha.hexdigest()))
                    at, open_row, audits, sha, last, filled = key, [0, row.cost], [], hashlib.sha256(), "", False
                open_row[0] += row.illegal + bool(last and last + row.first not in ("su", "ua", "au"))
                last = row.last
                audits.append(row.audit)
                if row.repaired:
                    sha.update((("\n" if filled else "") + row.repaired).encode("utf-8", "surrogatepass"))
                    filled = True
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
        if open_row is not None:
            yield pd.DataFrame([(at, *open_row, "".join(audits), sha.hexdigest())], columns=names).astype({"conv_id": "Int64"})

    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInPandas(
        put_together, "conv_id long, illegal long, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``. Turns are ordered by number, nulls
    first, then by role and text. A null role or text is one space. Of a turn's faults the first counts: blank, duplicate (role and text
    stood earlier in the conversation) or truncated (ends without ``.``, ``!`` or ``?``). Returns per
    conversation ``gaps`` (numbers missing between the first and last turn), the turns with each fault,
    ``illegal`` neighbours, ``cost``, ``audit`` (the edits' initials) and ``repaired_sha256``.
    ``conversations`` may name ids to report even if they have no turns: zeros, no edits, an empty text.
    """
    judged = written(judged_turns(turns), "judged-turns")
    fault, copies = F.col("fault"), F.col("copies")
    first = F.when(fault.isin("blank", "duplicate"), 0).otherwise(1)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), F.sum(F.when(fault == "blank", copies).otherwise(0)).alias("blank"),
        F.sum(F.when(fault != "blank", copies - first).otherwise(0)).alias("duplicate"), F.count_if(fault == "truncated").alias("truncated"))
    repaired = whole_conversations(repaired_blocks(judged)).withColumnRenamed("conv_id", "conv")
    report = counts.join(repaired, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")
    if conversations is None:
        return report
    named = conversations.select(F.col("conv_id").alias("named")).distinct()
    return named.join(report, F.col("named").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("named").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

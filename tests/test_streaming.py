"""Streaming jobs equal the batch computation whatever the micro-batch boundaries,
including a restart from the checkpoint. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.tables import row
from tieout.sources import SPECS
from tieout.sources.current import current_rows
from tieout.streaming import jobs


T = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4)]


def ev(i, k, amount):
    return row("financial_events", financial_event_id=i, event_type="CAPTURE", currency="EUR",
               event_at=dt.datetime(2026, 1, 1, 12), amount_minor=amount, _loaded_at=T[k], _batch_id=f"B{k}")


def it(i, e, s, k):
    return row("settlement_items", settlement_item_id=i, financial_event_id=e, settlement_id=s, _loaded_at=T[k],
               _batch_id=f"B{k}")


def _write_deliveries(spark, path, name, rows_by_batch):
    spec = SPECS[name]
    for rows in rows_by_batch:
        spark.createDataFrame([tuple(r[c] for c in spec.column_names) for r in rows], spec.schema).coalesce(1).write.mode(
            "append").parquet(path)


def test_ingest_and_matching_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    event_batches = [[ev("E1", 0, 100), ev("E1", 0, 100)], [ev("E2", 1, 5), ev("E1", 1, 999)], [ev("E3", 3, 7)]]
    item_batches = [[it("I1", "E2", None, 0)], [it("I2", "E2", "S1", 2), it("I1", "E2", "S9", 2)], [it("I3", "E9", "S1", 3)]]
    _write_deliveries(spark, f"{root}/in/events", "financial_events", event_batches[:2])
    _write_deliveries(spark, f"{root}/in/items", "settlement_items", item_batches[:1])

    def run():
        e = jobs.delivery_stream(spark, f"{root}/in/events", SPECS["financial_events"])
        i = jobs.delivery_stream(spark, f"{root}/in/items", SPECS["settlement_items"])
        cur = jobs.ingest_first_deliveries(spark, e, f"{root}/ingest", f"{root}/ck-ingest")
        match = jobs.settlement_matching(spark, jobs.delivery_stream(spark, f"{root}/in/events", SPECS["financial_events"]),
                                         i, f"{root}/match", f"{root}/ck-match")
        return cur, match

    run()
    _write_deliveries(spark, f"{root}/in/events", "financial_events", event_batches[2:])
    _write_deliveries(spark, f"{root}/in/items", "settlement_items", item_batches[1:])
    cur, match = run()
    got = sorted((r["financial_event_id"], r["amount_minor"], r["_batch_id"]) for r in cur.collect())
    batch = current_rows(spark.read.parquet(f"{root}/in/events"), SPECS["financial_events"])
    assert got == sorted((r["financial_event_id"], r["amount_minor"], r["_batch_id"]) for r in batch.collect())
    assert got == [("E1", 100, "B0"), ("E2", 5, "B1"), ("E3", 7, "B3")]
    m = {r["financial_event_id"]: (r["item_count"], r["settlement_count"], r["settled_loaded_at"]) for r in match.collect()}
    assert m == {"E1": (0, 0, None), "E2": (2, 1, T[2]), "E3": (0, 0, None)}

"""Extracts, the rate feed and loads. Values below are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tests.tables import row
from tieout.sources import SPECS, merge_append, merge_snapshot
from tieout.sources import  fx_feed
from tieout.sources.current import current_rows


def _df(spark, name, rows):
    spec = SPECS[name]
    return spark.createDataFrame([tuple(r[c] for c in spec.column_names) for r in rows], spec.schema)


def _write_text(text: str) -> str:
    d = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(d, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return d


FEED_HEADER = "﻿KEY,FREQ,CURRENCY,CURRENCY_DENOM,EXR_TYPE,EXR_SUFFIX,TIME_PERIOD,OBS_VALUE\n"


def test_fx_feed_reads_with_bom_and_rejects_other_series(spark):
    good = FEED_HEADER + "EXR.D.USD.EUR.SP00.A,D,USD,EUR,SP00,A,2026-01-05,1.0412\nEXR.D.GBP.EUR.SP00.A,D,GBP,EUR,SP00,A,2026-01-05,\n"
    rows = sorted(tuple(r) for r in fx_feed.read_fx_feed(spark, _write_text(good)).collect())
    assert rows == [(dt.date(2026, 1, 5), "GBP", None), (dt.date(2026, 1, 5), "USD", Decimal("1.04120000"))]
    monthly = good.replace(",D,USD,", ",M,USD,")
    with pytest.raises(Exception):
        fx_feed.read_fx_feed(spark, _write_text(monthly)).collect()


def test_fx_observation_checks(spark):
    schema = "rate_date date, currency string, units_per_eur decimal(18,8)"
    obs = spark.createDataFrame([
        (dt.date(2026, 1, 5), "USD", Decimal("1.1")), (dt.date(2026, 1, 5), "USD", Decimal("1.1")),
        (dt.date(2026, 1, 5), "chf", Decimal("0")), (dt.date(2026, 1, 6), "GBP", Decimal("0.8")),
    ], schema)
    reasons = sorted((r["currency"], r["reason"]) for r in fx_feed.check_fx_observations(obs).collect())
    assert reasons == [("USD", "REPEATED_KEY"), ("USD", "REPEATED_KEY"), ("chf", "NON_POSITIVE_RATE"),
                       ("chf", "UNSUPPORTED_CURRENCY")]
    empty = fx_feed.check_fx_observations(spark.createDataFrame([], schema)).collect()
    assert [r["reason"] for r in empty] == ["EMPTY"]


def test_merges_are_idempotent_and_keep_lineage(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    first = [row("financial_events", financial_event_id="E1", amount_minor=100, _loaded_at=t1, _batch_id="B1")]
    later = [row("financial_events", financial_event_id="E1", amount_minor=999, _loaded_at=t2, _batch_id="B2"),
             row("financial_events", financial_event_id="E2", amount_minor=5, _loaded_at=t2, _batch_id="B2")]
    cur, inc = _df(spark, "financial_events", first), _df(spark, "financial_events", later)
    once = merge_append(cur, inc, ["financial_event_id"])
    twice = merge_append(once, inc, ["financial_event_id"])
    got = sorted((r["financial_event_id"], r["amount_minor"], r["_batch_id"]) for r in twice.collect())
    assert got == [("E1", 100, "B1"), ("E2", 5, "B2")]
    snap_rows = [row("invoices", invoice_id="I1", invoice_status="OPEN", _loaded_at=t1, _batch_id="B1")]
    snap_new = [row("invoices", invoice_id="I1", invoice_status="PAID", _loaded_at=t2, _batch_id="B2")]
    s1 = merge_snapshot(_df(spark, "invoices", snap_rows), _df(spark, "invoices", snap_new), ["invoice_id"])
    s2 = merge_snapshot(s1, _df(spark, "invoices", snap_new), ["invoice_id"])
    assert [(r["invoice_status"], r["_batch_id"]) for r in s2.collect()] == [("PAID", "B2")]


def test_current_rows_follow_load_mode(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [row("settlements", settlement_id="S1", status="PENDING", _loaded_at=t1, _batch_id="B1"),
            row("settlements", settlement_id="S1", status="PAID", _loaded_at=t2, _batch_id="B2"),
            row("settlements", settlement_id="S1", status="PAID", _loaded_at=t2, _batch_id="B2")]
    got = current_rows(_df(spark, "settlements", rows), SPECS["settlements"]).collect()
    assert [(r["status"], r["_batch_id"]) for r in got] == [("PAID", "B2")]

"""The nightly load continues from the last committed tables. Rows and rates are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tests.tables import row, write_sources
from tieout.sources import SPECS, SourceSet
from tieout.sources.fx_feed import current_rates, load_fx_reference_rates

TABLES = [s for s in SPECS if s != "fx_rates"]
FEED = "KEY,FREQ,CURRENCY,CURRENCY_DENOM,EXR_TYPE,EXR_SUFFIX,TIME_PERIOD,OBS_VALUE\n"


def delivered(table: str, night: int, **values) -> dict:
    return row(table, _batch_id=f"B{night}", _loaded_at=dt.datetime(2026, 1, night, 2), **values)


def manifest(night: int, **counts) -> tuple:
    return (f"B{night}", f"R{night}", dt.datetime(2026, 1, night), "daily", tuple(counts.get(t) for t in TABLES), "0" * 64)


INVOICES = [
    delivered("invoices", 1, invoice_id="I1", invoice_status="OPEN"), delivered("invoices", 1, invoice_id="I2", invoice_status="OPEN"),
    delivered("invoices", 2, invoice_id="I1", invoice_status="PAID"), delivered("invoices", 2, invoice_id="I3", invoice_status="OPEN"),
    delivered("invoices", 3, invoice_id="I9", invoice_status="OPEN"),  # its manifest declares two rows
]
EVENTS = [
    delivered("financial_events", 1, financial_event_id="E1", amount_minor=5), delivered("financial_events", 2, financial_event_id="E1", amount_minor=6),
    delivered("financial_events", 2, financial_event_id="E2", amount_minor=7), delivered("financial_events", 2, financial_event_id="E2", amount_minor=7),
]
MANIFESTS = [manifest(1, invoices=2, financial_events=1), manifest(2, invoices=2, financial_events=3), manifest(3, invoices=2)]


def source(spark, nights: int, manifests=MANIFESTS) -> SourceSet:
    upto = [[r for r in rows if int(r["_batch_id"][1:]) <= nights] for rows in (INVOICES, EVENTS)]
    return SourceSet(spark, write_sources(spark, {"invoices": upto[0], "financial_events": upto[1], "load_manifests": manifests[:nights]}))


def changes(summary) -> dict:
    return {r.source_table: tuple(r)[1:] for r in summary.collect()}


def feed(*lines: tuple[str, str, str]) -> str:
    path = tempfile.mkdtemp(prefix="tieout-feed-") + "/feed.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write(FEED + "".join(f"EXR.D.{c}.EUR.SP00.A,D,{c},EUR,SP00,A,{day},{value}\n" for day, c, value in lines))
    return path


def test_rates_are_replaced_whole_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="tieout-rates-")
    assert current_rates(spark, root) is None
    load_fx_reference_rates(spark, feed(("2026-01-05", "USD", "1.25"), ("2026-01-05", "GBP", "0.8")), root)
    version, failures = load_fx_reference_rates(spark, feed(("2026-01-06", "USD", "1.6")), root)
    assert version and failures.count() == 0
    refused, failures = load_fx_reference_rates(spark, feed(("2026-01-07", "USD", "1.7"), ("2026-01-07", "CHF", "1")), root)
    assert refused is None and [r.reason for r in failures.collect()] == ["UNSUPPORTED_CURRENCY"]
    kept = current_rates(spark, root).collect()
    assert [(r.rate_date, r.currency, r.eur_per_unit) for r in kept] == [(dt.date(2026, 1, 6), "USD", Decimal("0.625"))]
    assert kept[0]["_batch_id"].startswith("FX-") and len(kept[0]["_batch_id"]) == 19

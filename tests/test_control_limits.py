"""Hand-built cases on both sides of each control's limit.

All ids, amounts and dates below are made up for the test; the as-of date is 31 January 2026.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.tables import row, write_sources
from tieout.operators import quality as Q
from tieout.plans import checks
from tieout.plans.model import ReconciliationModel

D = dt.date


def event(name: str, day: int, **values) -> dict:
    return row("financial_events", **{"financial_event_id": name, "event_type": "CAPTURE", "event_at": dt.datetime(2026, 1, day, 12),
                                      "currency": "EUR", "amount_minor": 1000} | values)


def settlement(name: str, day: int, **values) -> dict:
    """A paid settlement of 10.00 gross, 1.00 fee and 9.00 net."""
    return row("settlements", **{"settlement_id": name, "settlement_date": D(2026, 1, day), "settlement_currency": "EUR", "gross_amount_minor": 1000,
                                 "fee_amount_minor": 100, "net_payout_minor": 900, "status": "PAID", "bank_reference": f"REF-{name}"} | values)


def item(settlement_id: str, event_id: str, **values) -> dict:
    return row("settlement_items", **{"settlement_item_id": f"{settlement_id}-{event_id}", "settlement_id": settlement_id, "financial_event_id": event_id,
                                      "settlement_gross_eur_minor": 1000, "fee_eur_minor": 100, "settlement_net_eur_minor": 900} | values)


def receipt(settlement_id: str, amount: int) -> dict:
    return row("statement_transactions", bank_transaction_id=f"B-{settlement_id}", booking_date=D(2026, 1, 21), direction="CREDIT", currency="EUR",
               amount_minor=amount, payment_reference=f"REF-{settlement_id}", status="BOOKED")


def journal(kind: str, reference: str, legs: list[tuple[str, int, int]], status: str = "POSTED") -> list[dict]:
    return [row("journal_lines", journal_line_id=f"{reference}-{i}", journal_entry_id=f"J-{reference}", account_code=account, debit_eur_minor=debit,
                credit_eur_minor=credit, source_reference_type=kind, source_reference=reference, journal_status=status, posting_date=D(2026, 1, 21))
            for i, (account, debit, credit) in enumerate(legs)]


@pytest.fixture(scope="module")
def fired(spark):
    legs = [("1100", 900, 0), ("6100", 100, 0), ("1200", 0, 1000)]
    tables = {
        "fx_rates": [row("fx_rates", rate_date=D(2026, 1, 1), currency="USD", units_per_eur=Decimal("1.25"))],
        "invoices": [row("invoices", invoice_id=name, invoice_date=D(2026, 1, 10), currency="EUR", total_minor=1000, invoice_status="PAID")
                     for name in ("I-TWICE", "I-ONCE")],
        "financial_events": [
            event("FIVE-OLD", 26), event("SIX-OLD", 25),
            event("AFTER-5", 15), event("AFTER-6", 14), event("FX-LIMIT", 18, currency="USD"), event("FX-OVER", 18, currency="USD"),
            event("TWICE-1", 10, invoice_id="I-TWICE"), event("TWICE-2", 10, invoice_id="I-TWICE"), event("ONCE", 10, invoice_id="I-ONCE"),
            event("POSTED", 10), event("DRAFT", 10),
        ],
        "settlements": [
            settlement("S-20", 20), settlement("TWO-OLD", 29), settlement("THREE-OLD", 28), settlement("PENDING", 20, status="PENDING"),
            settlement("CENT", 20), settlement("TWO-CENTS", 20),
            settlement("GROSS-CENT", 20, gross_amount_minor=1001), settlement("GROSS-OFF", 20, gross_amount_minor=1002),
            settlement("LEG-CENT", 20), settlement("LEG-OFF", 20),
        ],
        "settlement_items": [
            item("S-20", "AFTER-5"), item("S-20", "AFTER-6"),
            item("S-20", "FX-LIMIT", psp_fx_rate=Decimal("0.824")), item("S-20", "FX-OVER", psp_fx_rate=Decimal("0.825")),
            *[item(name, f"X-{name}") for name in ("TWO-OLD", "THREE-OLD", "CENT", "TWO-CENTS", "GROSS-CENT", "GROSS-OFF", "LEG-CENT", "LEG-OFF")],
        ],
        "statement_transactions": [receipt("CENT", 901), receipt("TWO-CENTS", 898)],
        "journal_lines": [
            *journal("FINANCIAL_EVENT", "POSTED", [("1200", 1000, 0), ("4000", 0, 1000)]),
            *journal("FINANCIAL_EVENT", "DRAFT", [("1200", 1000, 0), ("4000", 0, 1000)], "DRAFT"),
            *journal("SETTLEMENT", "CENT", legs),
            *journal("SETTLEMENT", "LEG-CENT", [("1100", 901, 0), *legs[1:]]),
            *journal("SETTLEMENT", "LEG-OFF", [("1100", 902, 0), *legs[1:]]),
        ],
    }
    model = ReconciliationModel(spark, write_sources(spark, tables))
    return {(r["exception_code"], r["entity_id"]): r for r in model.exceptions.collect()}


def test_an_unsettled_event_is_pending_for_five_days(fired):
    last, over = fired["MISSING_SETTLEMENT", "FIVE-OLD"], fired["MISSING_SETTLEMENT", "SIX-OLD"]
    assert (last["exception_status"], last["severity"], last["age_days"]) == ("PENDING", "INFO", 5)
    assert (over["exception_status"], over["severity"], over["age_days"]) == ("OPEN_BREAK", "CRITICAL", 6)
    assert ("MISSING_SETTLEMENT", "AFTER-5") not in fired


def test_a_settlement_is_late_after_five_days(fired):
    late = fired["LATE_SETTLEMENT", "AFTER-6"]
    assert (late["exception_status"], late["severity"], late["age_days"]) == ("RESOLVED", "WARNING", 6)
    assert ("LATE_SETTLEMENT", "AFTER-5") not in fired


def test_a_bank_receipt_is_pending_for_two_days(fired):
    last, over = fired["MISSING_BANK_RECEIPT", "TWO-OLD"], fired["MISSING_BANK_RECEIPT", "THREE-OLD"]
    assert (last["exception_status"], last["severity"], last["age_days"]) == ("PENDING", "INFO", 2)
    assert (over["exception_status"], over["severity"], over["age_days"]) == ("OPEN_BREAK", "CRITICAL", 3)
    assert over["exception_amount_eur"] == Decimal("9.00")
    assert ("MISSING_BANK_RECEIPT", "PENDING") not in fired  # not paid yet


@pytest.mark.parametrize("code, within, beyond, amount", [
    ("BANK_AMOUNT_MISMATCH", "CENT", "TWO-CENTS", "0.02"),
    ("SETTLEMENT_TOTAL_MISMATCH", "GROSS-CENT", "GROSS-OFF", "0.02"),
    ("LEDGER_AMOUNT_MISMATCH", "LEG-CENT", "LEG-OFF", "0.02"),
    ("UNBALANCED_JOURNAL", "LEG-CENT", "LEG-OFF", "0.02"),
])
def test_settlement_amounts_may_differ_by_one_cent(fired, code, within, beyond, amount):
    assert (code, within) not in fired
    assert fired[code, beyond]["exception_amount_eur"] == Decimal(amount)


def test_only_posted_entries_count_as_postings(fired):
    assert ("MISSING_LEDGER_POSTING", "DRAFT") in fired and ("MISSING_LEDGER_POSTING", "POSTED") not in fired
    assert ("MISSING_LEDGER_POSTING", "TWO-CENTS") in fired and ("MISSING_LEDGER_POSTING", "CENT") not in fired


def test_a_second_capture_of_an_invoice_is_reported_once(fired):
    assert fired["DUPLICATE_CAPTURE", "I-TWICE"]["observed_amount_eur"] == Decimal("20.00")
    assert ("DUPLICATE_CAPTURE", "I-ONCE") not in fired


def test_a_rate_may_differ_by_three_percent(fired):
    assert ("FX_RATE_OUTLIER", "FX-LIMIT") not in fired  # 0.824 against 0.8
    assert fired["FX_RATE_OUTLIER", "FX-OVER"]["severity"] == "WARNING"


def test_conservation_notices_an_invoice_that_the_summary_loses(spark):
    invoices = [row("invoices", invoice_id=key, invoice_date=dt.date(2026, 1, 5), currency="EUR", total_minor=100) for key in ("I1", "I2")]
    m = ReconciliationModel(spark, write_sources(spark, {"invoices": invoices}))
    m.use_written("invoice_summary", m.invoice_summary.filter(F.col("invoice_id") != "I2"))
    check = checks.conservation_checks(m)[0]
    assert [(int(r.source_value), int(r.mart_value), r.passed) for r in Q.scalar_checks([check]).collect()] == [(2, 1, False)]

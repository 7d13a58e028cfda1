"""Hand-built cases for control behaviour that is easy to get wrong.

All ids, amounts and dates below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.tables import row, write_sources
from tieout.plans.model import ReconciliationModel

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def model(spark):
    tables = {
        "fx_rates": [
            row("fx_rates", rate_date=D(2026, 1, 5), currency="USD", units_per_eur=Decimal("1.25")),
            row("fx_rates", rate_date=D(2026, 1, 7), currency="USD", units_per_eur=None),
            row("fx_rates", rate_date=D(2026, 1, 6), currency="GBP", units_per_eur=Decimal("0.8")),
        ],
        "products": [row("products", product_id="P1", product_name="Plan", currency="EUR", billing_interval="MONTH")],
        "invoices": [
            row("invoices", invoice_id="I1", product_id="P1", invoice_date=D(2026, 1, 10), currency="EUR",
                total_minor=1000, invoice_status="PAID"),
            row("invoices", invoice_id="I2", product_id="P1", invoice_date=D(2026, 1, 10), currency="EUR",
                total_minor=1000, invoice_status="PAID"),
            row("invoices", invoice_id="I3", product_id="P1", invoice_date=D(2026, 1, 10), currency="USD",
                total_minor=1000, invoice_status="PAID"),
            row("invoices", invoice_id="I4", product_id="P1", invoice_date=D(2026, 1, 10), currency="EUR",
                total_minor=1000, invoice_status="PAID"),
            row("invoices", invoice_id="I5", product_id="P-X", invoice_date=D(2026, 1, 10), currency="EUR",
                total_minor=700, invoice_status="OPEN"),
            row("invoices", invoice_id="I6", product_id="P1", invoice_date=D(2026, 1, 10), currency="EUR",
                total_minor=1000, invoice_status="paid"),
            row("invoices", invoice_id="I7", product_id="P1", invoice_date=D(2026, 2, 5), currency="EUR",
                total_minor=1000, invoice_status="PAID"),
        ],
        "financial_events": [
            row("financial_events", financial_event_id="C1", event_type="CAPTURE", invoice_id="I1",
                event_at=T(2026, 1, 10, 9), currency="EUR", amount_minor=1000),
            row("financial_events", financial_event_id="C3", event_type="CAPTURE", invoice_id="I3",
                event_at=T(2026, 1, 10, 9), currency="EUR", amount_minor=1000),
            row("financial_events", financial_event_id="C4", event_type="CAPTURE", invoice_id="I4",
                event_at=T(2026, 1, 10, 9), currency="EUR", amount_minor=1001),
            row("financial_events", financial_event_id="R1", event_type="REFUND", original_capture_id="C1",
                event_at=T(2026, 1, 11, 9), currency="EUR", amount_minor=600),
            row("financial_events", financial_event_id="R2", event_type="REFUND", original_capture_id="C1",
                event_at=T(2026, 1, 12, 9), currency="EUR", amount_minor=500),
            row("financial_events", financial_event_id="CB1", event_type="CHARGEBACK", original_capture_id="C4",
                event_at=T(2026, 1, 12, 9), currency="EUR", amount_minor=800),
            row("financial_events", financial_event_id="R3", event_type="REFUND", original_capture_id=None,
                event_at=T(2026, 1, 12, 9), currency="EUR", amount_minor=100),
            row("financial_events", financial_event_id="CB2", event_type="CHARGEBACK", original_capture_id="NOPE",
                event_at=T(2026, 1, 12, 9), currency="EUR", amount_minor=100),
            row("financial_events", financial_event_id="E-EARLY", event_type="CAPTURE",
                event_at=T(2026, 1, 1, 9), currency="EUR", amount_minor=100),
            row("financial_events", financial_event_id="E-NULLRATE", event_type="CAPTURE",
                event_at=T(2026, 1, 8, 9), currency="USD", amount_minor=100),
        ],
        "journal_lines": [
            row("journal_lines", journal_line_id="L1", journal_entry_id="J1", account_code="1200", debit_eur_minor=900,
                credit_eur_minor=0, source_reference_type="FINANCIAL_EVENT", source_reference="C1",
                journal_status="POSTED", posting_date=D(2026, 1, 11)),
            row("journal_lines", journal_line_id="L2", journal_entry_id="J1", account_code="4000", debit_eur_minor=0,
                credit_eur_minor=1000, source_reference_type="FINANCIAL_EVENT", source_reference="C1",
                journal_status="POSTED", posting_date=D(2026, 1, 11)),
        ],
        "settlements": [
            row("settlements", settlement_id="S1", settlement_date=D(2026, 1, 12), settlement_currency="EUR",
                gross_amount_minor=0, fee_amount_minor=0, net_payout_minor=0, status="PAID", bank_reference="REF-1"),
        ],
        "statement_transactions": [
            row("statement_transactions", bank_transaction_id="B1", booking_date=D(2026, 1, 13), direction="CREDIT",
                currency="EUR", amount_minor=0, payment_reference="REF-1", status="BOOKED"),
            row("statement_transactions", bank_transaction_id="B2", booking_date=D(2026, 1, 13), direction="CREDIT",
                currency="EUR", amount_minor=0, payment_reference="REF-1", status="BOOKED"),
        ],
    }
    return ReconciliationModel(spark, write_sources(spark, tables))


@pytest.fixture(scope="module")
def fired(model):
    return {(r["exception_code"], r["entity_id"]): r for r in model.exceptions.collect()}


def test_amount_match_is_exact_and_currency_mismatch_fires(fired):
    assert ("CAPTURE_AMOUNT_MISMATCH", "C4") in fired  # one cent off, no tolerance
    c3 = fired[("CAPTURE_AMOUNT_MISMATCH", "C3")]  # EUR capture of a USD invoice
    assert c3["expected_amount_eur"] is None and c3["exception_amount_eur"] is None
    assert ("CAPTURE_AMOUNT_MISMATCH", "C1") not in fired


def test_missing_capture_needs_exact_paid_status_and_respects_as_of(fired):
    assert ("MISSING_CAPTURE", "I2") in fired
    assert ("MISSING_CAPTURE", "I6") not in fired  # lower-case paid
    assert ("MISSING_CAPTURE", "I7") not in fired  # after the as-of date


def test_over_refund_has_no_tolerance_and_ignores_chargebacks(fired):
    r = fired[("OVER_REFUND", "C1")]
    assert r["observed_amount_eur"] == Decimal("11.00") and r["expected_amount_eur"] == Decimal("10.00")
    assert ("OVER_REFUND", "C4") not in fired


def test_orphan_refund_fires_and_orphan_chargeback_does_not(fired):
    assert ("INVALID_REFUND", "R3") in fired
    assert not any(k[1] == "CB2" and k[0] in ("INVALID_REFUND", "OVER_REFUND") for k in fired)


def test_one_wrong_leg_fires_ledger_mismatch_and_unbalanced_journal(fired):
    assert fired[("LEDGER_AMOUNT_MISMATCH", "C1")]["exception_amount_eur"] == Decimal("1.00")
    assert fired[("UNBALANCED_JOURNAL", "C1")]["difference_amount_eur"] == Decimal("-1.00")


def test_eur_before_first_rate_and_null_latest_rate_are_unvalued(fired, model):
    assert ("MISSING_FX_RATE", "E-EARLY") in fired
    assert ("MISSING_FX_RATE", "E-NULLRATE") in fired  # no fall-back to the older USD rate
    valued = {r["financial_event_id"]: r for r in model.valued_events.collect()}
    assert valued["E-NULLRATE"]["reference_fx_rate_date"] == D(2026, 1, 7)
    assert valued["C1"]["reference_fx_rate"] == Decimal("1")


def test_two_eligible_receipts_raise_no_bank_exception(fired):
    assert ("MISSING_BANK_RECEIPT", "S1") not in fired
    assert ("BANK_AMOUNT_MISMATCH", "S1") not in fired


def test_unmapped_product_is_a_warning(fired):
    r = fired[("UNMAPPED_PRODUCT", "I5")]
    assert r["severity"] == "WARNING" and r["exception_amount_eur"] == Decimal("7.00")


def test_exception_ids_are_unique(model):
    df = model.exceptions
    assert df.count() == df.select("exception_id").distinct().count()

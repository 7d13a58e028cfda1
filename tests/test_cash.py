"""Bank credits, invoice traces, the clearing account and restatements. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tests.tables import row, write_sources
from tieout.plans import cash

D, T = dt.date, dt.datetime


def credit(key: str, reference: str | None, minor: int = 100, day: int = 12, **values) -> dict:
    return row("statement_transactions", **{"bank_transaction_id": key, "payment_reference": reference, "amount_minor": minor, "booking_date": D(2026, 1, day),
                                            "direction": "CREDIT", "currency": "EUR", "status": "BOOKED"} | values)


def payout(key: str, reference: str | None, minor: int = 100, day: int = 10, **values) -> dict:
    return row("settlements", **{"settlement_id": key, "bank_reference": reference, "net_payout_minor": minor, "settlement_date": D(2026, 1, day),
                                 "settlement_currency": "EUR", "status": "PAID"} | values)


def event(key: str, invoice: str | None, day: int, minor: int = 100, kind: str = "CAPTURE") -> dict:
    return row("financial_events", financial_event_id=key, event_type=kind, invoice_id=invoice, event_at=T(2026, 1, day, 9), currency="EUR", amount_minor=minor)


def item(key: str, of: str, settlement: str) -> dict:
    return row("settlement_items", settlement_item_id=key, financial_event_id=of, settlement_id=settlement)


def posting(key: str, kind: str | None, reference: str | None, day: D, debit: int = 0, credit_minor: int = 0, status: str = "POSTED") -> dict:
    return row("journal_lines", journal_line_id=key, journal_entry_id=f"J-{key}", account_code="1200", debit_eur_minor=debit, credit_eur_minor=credit_minor,
               source_reference_type=kind, source_reference=reference, journal_status=status, posting_date=day)


@pytest.fixture(scope="module")
def source(spark) -> str:
    return write_sources(spark, {
        "fx_rates": [row("fx_rates", rate_date=D(2025, 1, 6), currency="USD", units_per_eur=Decimal("2"))],
        "settlements": [payout("S1", "PSP-1"), payout("S2", "PSP-2"), payout("S3", "PSP-3", 300), payout("S4", "PSP-4", 400), payout("S5", "PSP-5", 400), payout("S6", "PSP-6", 600),
                        payout("S7", None, 700), payout("S8", "PSP-8", 800, status="PENDING")],
        "statement_transactions": [
            credit("exact", "PSP-1", 90), credit("cleaned", " psp-2 "), credit("invoice", "payment I1 I1 thanks", 120), credit("invoices", "I1 I2"),
            credit("amount", None, 300), credit("amounts", "lost", 400), credit("day 2", "?", 600), credit("day 3", "?", 700, day=13), credit("pending payout", "?", 800),
            credit("named by another", "?", 100), credit("dollars", "PSP-1", currency="USD"), credit("no booking", "PSP-1", status="PENDING"), credit("debit", "PSP-1", direction="DEBIT")],
        "invoices": [row("invoices", invoice_id=i, total_minor=120, currency="EUR", invoice_date=D(2026, 1, 1)) for i in ("I1", "I2", "I3", "I4")],
        "financial_events": [event("E1", "I1", 3), event("E2", "I1", 4), event("E3", "I2", 3), event("E4", "I3", 5), event("R1", "I1", 6, kind="REFUND")],
        "settlement_items": [item("1", "E1", "S1"), item("2", "E2", "S3"), item("3", "E3", "S1"), item("4", "E3", "S1"), item("5", "E4", "S1"), item("6", "E4", "S2")],
        "journal_lines": [
            posting("1", "FINANCIAL_EVENT", "E1", D(2025, 12, 31), debit=100), posting("2", "SETTLEMENT", "S1", D(2026, 1, 5), credit_minor=90), posting("3", None, None, D(2026, 1, 6), debit=7),
            posting("4", "FINANCIAL_EVENT", "E4", D(2026, 1, 6), debit=5), posting("5", "SETTLEMENT", "S9", D(2026, 2, 1), debit=5), posting("6", "SETTLEMENT", "S1", D(2026, 1, 5), debit=5, status="DRAFT")],
    })


def test_first_rule_with_candidates_explains_a_credit(spark, source):
    got = {r.bank_transaction_id: tuple(r)[1:] for r in cash.applied_cash(spark, source).collect()}
    nothing = ("UNEXPLAINED", 0, None, None)
    assert got == {
        "exact": ("REFERENCE", 1, "S1", Decimal("-0.10")), "cleaned": ("CLEANED_REFERENCE", 1, "S2", Decimal("0.00")), "invoice": ("INVOICE", 1, "I1", Decimal("0.00")),
        "invoices": ("INVOICE", 2, None, None), "amount": ("AMOUNT", 1, "S3", Decimal("0.00")), "amounts": ("AMOUNT", 2, None, None), "day 2": ("AMOUNT", 1, "S6", Decimal("0.00")),
        "day 3": nothing, "pending payout": nothing, "named by another": nothing, "dollars": ("REFERENCE", 1, "S1", None)}


def test_invoice_reaches_a_stage_with_all_of_its_captures(spark, source):
    got = {r.invoice_id: (r.capture_count, r.stage, r.settled_date, r.days_to_cash) for r in cash.invoices_to_cash(spark, source).collect()}
    assert got == {"I1": (2, "SETTLED", D(2026, 1, 10), None), "I2": (1, "RECEIVED", D(2026, 1, 10), 11), "I3": (1, "CAPTURED", None, None), "I4": (0, "OPEN", None, None)}


def test_clearing_balance_rolls_forward_and_equals_its_open_items(spark, source):
    proof = sorted(cash.clearing_proof(spark, source).collect())
    assert len(proof) == 13 and proof[0].month_end == D(2025, 1, 31)
    for before, now in zip(proof, proof[1:]):
        assert now.ledger_balance_eur == before.ledger_balance_eur + now.event_postings_eur + now.settlement_postings_eur + now.other_postings_eur
    # All four captures were paid out in January, the refund was not.
    assert proof[-1].ledger_balance_eur == Decimal("0.22") and proof[-1].unsettled_eur == Decimal("-1.00")
    items = {(r.item_type, r.item_id): r.open_amount_eur for r in cash.open_clearing_items(spark, source).collect()}
    assert items == {("SETTLEMENT", "S1"): Decimal("0.10"), ("OTHER", "J-3"): Decimal("0.07"), ("EVENT", "E4"): Decimal("0.05")}


def test_retries_are_counted_where_they_ended(spark):
    def tried(key, invoice, hour, status, code=None, currency="EUR"):
        return row("payment_attempts", payment_attempt_id=key, invoice_id=invoice, attempted_at=T(2026, 1, 10, hour), status=status, failure_code=code, currency=currency, amount_minor=200)

    rows = [tried("a", "I1", 1, "DECLINED", "funds"), tried("b", "I1", 2, "SUCCEEDED", currency="USD"), tried("c", "I1", 3, "SUCCEEDED"), tried("e", "I2", 1, "DECLINED", "funds"),
            tried("d", "I2", 1, "CANCELLED"), tried("f", "I3", 1, "DECLINED"), tried("g", "I4", 1, "DECLINED", "funds"), tried("h", "I4", 2, "DECLINED", "card")]
    source = write_sources(spark, {"payment_attempts": rows, "fx_rates": [row("fx_rates", rate_date=D(2026, 1, 5), currency="USD", units_per_eur=Decimal("2"))]})
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cash.recovered_payments(spark, source).collect()}
    none = Decimal("0.00")
    assert got == {("funds", 1): (2, 0, 0, none, none), ("funds", 2): (2, 1, 1, Decimal("1.00"), Decimal("2.00")), ("funds", 3): (1, 0, 0, none, none), (None, 1): (1, 0, 1, none, Decimal("2.00"))}

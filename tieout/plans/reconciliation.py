"""Reconciliation jobs over a folder of delivered source tables.

Each function takes a SparkSession and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns one result as a lazy DataFrame,
with the reconciliation policy's defaults (as-of 2026-01-31, 0.01 EUR
tolerance, 5-day settlement and 2-day bank windows, 3% rate outlier ratio).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators import kpis
from tieout.plans.model import ReconciliationModel
from tieout.policy import DEFAULT_POLICY, Policy
from tieout.sources.sourceset import NarrowSourceSet


# Valued events feed the lifecycle, the invoice summary, settlement and ledger matching and
# every event control; jobs that fan out from them write them once first.
FAN_OUT_HUBS = ("valued_events",)
# The event context feeds the event controls, the payment fact and the capture links; jobs
# that need all three (links, capture statuses, daily KPIs, the report) write it too, and then
# the exceptions, which they both link to captures and count per day.
MART_HUBS = ("valued_events", "ledger", "event_base", "exceptions")


def model(spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY,
          hubs: tuple[str, ...] = ()) -> ReconciliationModel:
    m = ReconciliationModel(spark, source_dir, policy)
    if hubs:
        m.materialize(hubs)
    return m


# ------------------------------------------------------------------ staging and valuation

def staged_financial_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current PSP events with UTC business date, exact amount and signed amount."""
    return model(spark, source_dir).events.select(
        "financial_event_id", "event_type", "event_date", "event_amount", "signed_event_amount")


def staged_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference rates inverted to EUR per unit, plus a derived EUR rate per rate date."""
    return model(spark, source_dir).fx.select(
        "rate_date", "currency", "units_per_eur", "eur_per_unit", "is_derived_rate", "_loaded_at", "_batch_id")


def valued_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current event valued in EUR at the latest rate of its currency on or before its date."""
    return model(spark, source_dir).valued_events.select(
        "financial_event_id", "currency", "reference_fx_rate", "reference_fx_rate_date",
        "reference_fx_age_days", "event_amount_eur", "signed_event_amount_eur")


# ------------------------------------------------------------------ matching

def capture_lifecycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per capture: refunds and chargebacks rolled up, native and in EUR."""
    return model(spark, source_dir).lifecycle.select(
        "capture_id", "capture_amount", "capture_amount_eur", "refund_count", "chargeback_count",
        "refund_amount", "chargeback_amount", "refund_amount_eur", "chargeback_amount_eur",
        "net_capture_amount", "net_capture_amount_eur", "has_refund", "has_chargeback")


def invoice_payment_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice: attempts by outcome and capture, refund and chargeback sums."""
    return model(spark, source_dir).invoice_summary.select(
        "invoice_id", "attempt_count", "succeeded_attempt_count", "declined_attempt_count",
        "cancelled_attempt_count", "capture_count", "captured_amount", "captured_amount_eur",
        "refunded_amount", "charged_back_amount", "has_capture")


def event_settlement_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event: its settlement items and settlement, delay and PSP rate variance."""
    return model(spark, source_dir).event_settlements.select(
        "financial_event_id",
        F.col("settlement_item_count").alias("item_count"),
        "settlement_count", "settlement_id", "psp_fx_rate",
        F.col("settlement_gross_eur_amount").alias("gross_eur"),
        F.col("settlement_fee_eur_amount").alias("fee_eur"),
        F.col("settlement_net_eur_amount").alias("net_eur"),
        "settlement_date", "settlement_status", "settlement_delay_days",
        F.col("psp_fx_rate_variance_ratio").alias("variance_ratio"))


def settlement_bank_contexts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per settlement: header minus items, and its bank receipt by reference."""
    return model(spark, source_dir).settlement_bank.select(
        "settlement_id", "item_count", "event_count", "items_gross", "items_fee", "items_net",
        "gross_difference", "fee_difference", "net_difference", "bank_match_count", "eligible_count",
        "bank_transaction_id", "bank_amount", "bank_delay_days", "bank_difference")


def journal_entry_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger lines rolled up to journal entries."""
    return model(spark, source_dir).entries.select(
        "journal_entry_id", "line_count", "debit_line_count", "credit_line_count", "posting_date",
        "source_reference_type", "source_reference", "journal_status", "total_debit", "total_credit",
        "difference", "dr_1100", "dr_1200", "dr_6100", "dr_6200", "dr_6300", "cr_1200", "cr_4000")


def ledger_reference_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger postings per source reference."""
    return model(spark, source_dir).ledger.select(
        "source_reference_type", "source_reference", "entry_count", "posted_entry_count", "posted_entry_id",
        "posted_date", "first_posted_date", "last_posted_date", "posted_debit", "posted_credit",
        "posted_difference")


def event_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event: posted amounts on its expected accounts compared with its EUR value."""
    return model(spark, source_dir).event_ledger.select(
        "financial_event_id", "expected_debit_account", "expected_credit_account", "posted_entry_count",
        F.col("ledger_debit_eur_amount").alias("posted_debit"),
        F.col("ledger_credit_eur_amount").alias("posted_credit"),
        F.col("ledger_debit_minus_expected_amount_eur").alias("debit_difference"),
        F.col("ledger_credit_minus_expected_amount_eur").alias("credit_difference"))


def settlement_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per settlement: posted bank, fee and clearing legs compared with the header."""
    return model(spark, source_dir).settlement_ledger.select(
        "settlement_id", "posted_entry_count", "dr_1100_difference", "dr_6100_difference",
        "cr_1200_difference", "balance_difference", "posting_delay_days")


# ------------------------------------------------------------------ facts

def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One reconciliation row per capture with its control flags."""
    return model(spark, source_dir, hubs=FAN_OUT_HUBS).payment_fact


def settlement_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One reconciliation row per settlement with its control flags."""
    return model(spark, source_dir).settlement_fact.select(
        "settlement_id",
        F.col("is_settlement_total_within_tolerance").alias("totals_within"),
        F.col("is_bank_amount_within_tolerance").alias("bank_within"),
        F.col("is_ledger_amount_within_tolerance").alias("ledger_within"),
        F.col("is_journal_balanced_within_tolerance").alias("journal_balanced"))


# ------------------------------------------------------------------ controls

#: The source tables that each control looks at.
CONTROL_READS = {
    "missing_capture": ("invoices", "payment_attempts", "financial_events"),
    "capture_amount_mismatch": ("invoices", "financial_events", "fx_rates"),
    "duplicate_capture": ("invoices", "financial_events", "fx_rates"),
    "invalid_refund": ("financial_events", "fx_rates"),
    "over_refund": ("financial_events", "fx_rates"),
    "missing_settlement": ("financial_events", "settlement_items", "fx_rates"),
    "late_settlement": ("financial_events", "settlement_items", "settlements", "fx_rates"),
    "unmapped_product": ("invoices", "products", "financial_events", "fx_rates"),
    "missing_event_posting": ("financial_events", "journal_lines", "fx_rates"),
    "event_ledger_mismatch": ("financial_events", "journal_lines", "fx_rates"),
    "unbalanced_event_journal": ("financial_events", "journal_lines"),
    "settlement_total_mismatch": ("settlements", "settlement_items"),
    "missing_bank_receipt": ("settlements", "statement_transactions"),
    "bank_amount_mismatch": ("settlements", "statement_transactions"),
    "missing_settlement_posting": ("settlements", "journal_lines"),
    "settlement_ledger_mismatch": ("settlements", "journal_lines"),
    "unbalanced_settlement_journal": ("settlements", "journal_lines"),
    "missing_fx_rate": ("financial_events", "fx_rates"),
    "fx_rate_outlier": ("financial_events", "settlement_items", "fx_rates"),
}


def _control(spark: SparkSession, source_dir: str, name: str, columns: list[str]) -> DataFrame:
    sources = NarrowSourceSet(spark, source_dir, CONTROL_READS[name])
    return ReconciliationModel(spark, source_dir, sources=sources).control(name, columns)


_STATUS = ["exception_status", "severity"]


def missing_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid or successfully attempted invoices that were never captured."""
    return _control(spark, source_dir, "missing_capture", [
        "entity_id", "business_date", "currency", *_STATUS, "exception_amount_eur",
        "observed_amount_eur", "expected_amount_eur", "difference_amount_eur"])


def capture_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captures whose amount or currency differs from their invoice."""
    return _control(spark, source_dir, "capture_amount_mismatch", [
        "entity_id", "business_date", "observed_amount_eur", "expected_amount_eur",
        "difference_amount_eur", "exception_amount_eur", *_STATUS])


def duplicate_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices captured more than once."""
    return _control(spark, source_dir, "duplicate_capture", [
        "entity_id", "business_date", "capture_count", "exception_amount_eur", "observed_amount_eur",
        "expected_amount_eur", "difference_amount_eur", *_STATUS])


def invalid_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds whose original capture is missing or unknown."""
    return _control(spark, source_dir, "invalid_refund", [
        "entity_id", "business_date", "exception_amount_eur", "observed_amount_eur",
        "expected_amount_eur", "difference_amount_eur", *_STATUS])


def over_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captures refunded above their amount."""
    return _control(spark, source_dir, "over_refund", [
        "entity_id", "business_date", "observed_amount_eur", "expected_amount_eur",
        "difference_amount_eur", "exception_amount_eur", *_STATUS])


def missing_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with no settlement item, pending within the settlement window."""
    return _control(spark, source_dir, "missing_settlement", [
        "entity_id", "business_date", "age_days", *_STATUS, "exception_amount_eur"])


def late_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events settled once but after the settlement window."""
    return _control(spark, source_dir, "late_settlement", [
        "entity_id", "business_date", "age_days", *_STATUS, "exception_amount_eur"])


def unmapped_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices naming a product absent from the catalogue."""
    return _control(spark, source_dir, "unmapped_product", [
        "entity_id", "product_id", "business_date", "exception_amount_eur", *_STATUS])


def missing_event_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events without a posted journal entry."""
    return _control(spark, source_dir, "missing_event_posting", [
        "entity_id", "business_date", "exception_amount_eur", "expected_amount_eur", *_STATUS])


def event_ledger_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose single posted entry has a leg off their EUR value."""
    return _control(spark, source_dir, "event_ledger_mismatch", [
        "entity_id", "business_date", "exception_amount_eur", "expected_amount_eur", *_STATUS])


def unbalanced_event_journals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose single posted entry does not balance."""
    return _control(spark, source_dir, "unbalanced_event_journal", [
        "entity_id", "business_date", "difference_amount_eur", "exception_amount_eur", *_STATUS])


def settlement_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement headers that disagree with their items."""
    return _control(spark, source_dir, "settlement_total_mismatch", [
        "entity_id", "business_date", "exception_amount_eur", *_STATUS])


def missing_bank_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid settlements without an eligible bank receipt."""
    return _control(spark, source_dir, "missing_bank_receipt", [
        "entity_id", "business_date", "age_days", *_STATUS, "expected_amount_eur", "exception_amount_eur"])


def bank_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlements whose one eligible receipt differs from the net payout."""
    return _control(spark, source_dir, "bank_amount_mismatch", [
        "entity_id", "business_date", "age_days", "observed_amount_eur", "expected_amount_eur",
        "difference_amount_eur", "exception_amount_eur", *_STATUS])


def missing_settlement_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlements without a posted journal entry."""
    return _control(spark, source_dir, "missing_settlement_posting", [
        "entity_id", "business_date", "expected_amount_eur", "exception_amount_eur", *_STATUS])


def settlement_ledger_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlements whose single posted entry has a leg off the header."""
    return _control(spark, source_dir, "settlement_ledger_mismatch", [
        "entity_id", "business_date", "exception_amount_eur", *_STATUS])


def unbalanced_settlement_journals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlements whose single posted entry does not balance."""
    return _control(spark, source_dir, "unbalanced_settlement_journal", [
        "entity_id", "business_date", "difference_amount_eur", "exception_amount_eur", *_STATUS])


def missing_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events that cannot be valued in EUR."""
    return _control(spark, source_dir, "missing_fx_rate", [
        "exception_id", "entity_id", "business_date", "currency", *_STATUS])


def fx_rate_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events settled at a PSP rate more than the outlier ratio off the reference rate."""
    return _control(spark, source_dir, "fx_rate_outlier", [
        "entity_id", "business_date", "variance_ratio", "exception_amount_eur", *_STATUS])


def exception_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """All exceptions of all controls in the twenty-column schema."""
    return model(spark, source_dir, hubs=FAN_OUT_HUBS).exceptions


# ------------------------------------------------------------------ KPIs and reports

def exception_capture_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exceptions attributed to the captures they concern."""
    return model(spark, source_dir, hubs=MART_HUBS).links


def capture_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each capture with its linked exception counts and reconciliation status."""
    return model(spark, source_dir, hubs=MART_HUBS).classified.select(
        "capture_id", "invoice_id", "capture_date", "product_id", "capture_currency", "capture_amount_eur",
        "linked_exception_count", "pending_exception_count", "open_break_exception_count",
        "resolved_exception_count", "excluded_exception_count", "critical_exception_count",
        "capture_reconciliation_status")


def invoice_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily invoice KPIs per date, product and currency."""
    return model(spark, source_dir).invoice_daily


def payment_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily capture KPIs per capture date, product and currency."""
    return model(spark, source_dir, hubs=MART_HUBS).payment_daily


def exception_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily exception KPIs per business date, product and currency."""
    return model(spark, source_dir, hubs=FAN_OUT_HUBS).exception_daily


def finance_daily_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily finance mart."""
    return model(spark, source_dir, hubs=MART_HUBS).finance_daily


def daily_report_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sheet of the finance report."""
    return kpis.daily_report(model(spark, source_dir, hubs=MART_HUBS).finance_daily)


def exception_report_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exception sheet of the finance report."""
    return kpis.exception_report(model(spark, source_dir, hubs=FAN_OUT_HUBS).exceptions)


def exception_code_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exception counts and amounts by code, status and severity."""
    return kpis.exception_summary(model(spark, source_dir, hubs=FAN_OUT_HUBS).exceptions)

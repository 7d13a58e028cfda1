"""Cash jobs over a folder of delivered source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions import minor_to_amount, utc_date
from tieout.operators import cash
from tieout.operators.valuation import value_events_asof
from tieout.plans.model import ReconciliationModel

#: First and last month end of the clearing account's proof.
PROOF_MONTHS = (date(2025, 1, 31), date(2026, 1, 31))


def applied_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every credit on the bank statement pays."""
    m = ReconciliationModel(spark, source_dir)
    return cash.cash_application(m.bank, m.settlements, m.invoices)


def invoices_to_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far every invoice's money has come, and how long it took."""
    m = ReconciliationModel(spark, source_dir)
    return cash.trace_invoices_to_cash(m.invoices, m.events, m.items, m.settlements, m.bank)


def clearing_proof(spark: SparkSession, source_dir: str) -> DataFrame:
    """The processor clearing account at each month end against the events not yet paid out."""
    m = ReconciliationModel(spark, source_dir)
    return cash.psp_clearing_proof(m.entries, m.valued_events, m.items, m.settlements, *PROOF_MONTHS)


def open_clearing_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """What makes up the balance of the processor clearing account at the as-of date."""
    m = ReconciliationModel(spark, source_dir)
    return cash.clearing_open_items(m.entries, m.events, m.items, m.policy.as_of)


def recovered_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """What retries of declined charges bring in, by decline reason and attempt."""
    m = ReconciliationModel(spark, source_dir)
    retries = cash.numbered_retries(m.sources.current("payment_attempts")).select(
        "first_failure_code", "attempt_number", "outcome", "currency", utc_date("attempted_at").alias("event_date"),
        minor_to_amount("amount_minor").alias("event_amount"), F.lit("CAPTURE").alias("event_type"))
    return cash.payment_recovery(value_events_asof(retries, m.fx))

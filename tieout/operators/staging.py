"""Staging: typed, source-grain views of the current source tables.

Each function keeps every input column and adds exact amounts (minor units
/ 100 as ``decimal(18,2)``) and business dates. None changes the grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions import invert_rate, minor_to_amount, utc_date


def stage_products(products: DataFrame) -> DataFrame:
    return products.withColumn("list_price_amount", minor_to_amount("list_price_minor"))


def stage_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.withColumns({
        "started_date": utc_date("started_at"),
        "cancelled_date": utc_date("cancelled_at"),
    })


def stage_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.withColumns({
        "subtotal_amount": minor_to_amount("subtotal_minor"),
        "tax_amount": minor_to_amount("tax_minor"),
        "total_amount": minor_to_amount("total_minor"),
    })


def stage_payment_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.withColumns({
        "attempt_amount": minor_to_amount("amount_minor"),
        "payment_method": F.col("payment_method_type"),
        "payment_status": F.col("status"),
    })


def signed(amount: F.Column, event_type: F.Column) -> F.Column:
    """+amount for CAPTURE, -amount for REFUND and CHARGEBACK, NULL for any other type."""
    return (
        F.when(event_type == "CAPTURE", amount)
        .when(event_type.isin("REFUND", "CHARGEBACK"), -amount)
    )


def stage_financial_events(events: DataFrame) -> DataFrame:
    """Adds ``event_date`` (UTC date), ``event_amount`` and ``signed_event_amount``."""
    amount = minor_to_amount("amount_minor")
    return events.withColumns({
        "event_date": utc_date("event_at"),
        "event_amount": amount,
        "signed_event_amount": signed(amount, F.col("event_type")),
    })


def stage_settlements(settlements: DataFrame) -> DataFrame:
    return settlements.withColumns({
        "gross_amount": minor_to_amount("gross_amount_minor"),
        "fee_amount": minor_to_amount("fee_amount_minor"),
        "net_payout_amount": minor_to_amount("net_payout_minor"),
        "settlement_status": F.col("status"),
    })


def stage_settlement_items(items: DataFrame) -> DataFrame:
    return items.withColumns({
        "transaction_amount": minor_to_amount("transaction_amount_minor"),
        "settlement_gross_eur_amount": minor_to_amount("settlement_gross_eur_minor"),
        "fee_eur_amount": minor_to_amount("fee_eur_minor"),
        "settlement_net_eur_amount": minor_to_amount("settlement_net_eur_minor"),
        "psp_fx_rate": F.col("psp_fx_rate").cast("decimal(18,8)"),
    })


def stage_bank_transactions(bank: DataFrame) -> DataFrame:
    return bank.withColumns({
        "bank_amount": minor_to_amount("amount_minor"),
        "bank_status": F.col("status"),
    })


def stage_journal_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumns({
        "debit_eur_amount": minor_to_amount("debit_eur_minor"),
        "credit_eur_amount": minor_to_amount("credit_eur_minor"),
    })


def stage_fx_rates(fx: DataFrame) -> DataFrame:
    """Reference rates in both orientations plus a derived EUR rate of one per rate date.

    Source rates are foreign units per EUR; ``eur_per_unit`` is their inverse,
    half-up to 8 places. The EUR row of a date takes the largest lineage values
    among that date's rows. Rows = source rows + distinct rate dates.
    """
    observed = fx.select(
        "rate_date",
        "currency",
        F.col("units_per_eur").cast("decimal(18,8)").alias("units_per_eur"),
        invert_rate("units_per_eur").alias("eur_per_unit"),
        F.lit(False).alias("is_derived_rate"),
        "_loaded_at",
        "_batch_id",
    )
    one = F.lit(1).cast("decimal(18,8)")
    eur = fx.groupBy("rate_date").agg(
        F.max("_loaded_at").alias("_loaded_at"),
        F.max("_batch_id").alias("_batch_id"),
    ).select(
        "rate_date",
        F.lit("EUR").alias("currency"),
        one.alias("units_per_eur"),
        one.alias("eur_per_unit"),
        F.lit(True).alias("is_derived_rate"),
        "_loaded_at",
        "_batch_id",
    )
    return observed.unionByName(eur)

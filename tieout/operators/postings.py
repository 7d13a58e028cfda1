"""Billing, payout and posting calculations as operators on a user's tables.

These produce what a billing system, a payment processor, a bank and a ledger
are expected to record, so their real records can be reconciled against them:
invoice schedules and prices, PSP settlement items and daily payouts, expected
bank receipts, and balanced journal entries. Parameters that vary by agreement
(spread, fees, delays, tax rate) are arguments.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions import date_lit, dec, round_minor, utc_date
from tieout.operators.matching import BANK, FEES, PSP_CLEARING, expected_accounts

MONTHS_PER_STEP = {"MONTH": 1, "YEAR": 12}


def billing_schedule(subscriptions: DataFrame, products: DataFrame, start: date, end: date) -> DataFrame:
    """Invoice dates of each subscription inside [start, end], up to and including its
    cancellation date: (subscription_id, invoice_date, cycle, product_id).

    Each date adds the product's interval in months to the previous date, and its day is
    the smaller of the previous day and the new month's last day, so a clamped month-end
    stays clamped (Jan 31, Feb 28, Mar 28). The day of cycle k is therefore the start day
    capped by the shortest month among cycles 1..k, computed on an array per
    subscription without any shuffle.
    """
    prod = products.select(F.col("product_id").alias("_pid"), "billing_interval")
    step = F.lit(None).cast("int")
    for interval, months in MONTHS_PER_STEP.items():
        step = F.when(F.col("billing_interval") == interval, F.lit(months)).otherwise(step)
    subs = subscriptions.join(prod, subscriptions["product_id"] == prod["_pid"], "inner").select(
        "subscription_id", "product_id", step.alias("_step"),
        utc_date("started_at").alias("_d0"), utc_date("cancelled_at").alias("_cancel"),
    ).filter(F.col("_step").isNotNull() & F.col("_d0").isNotNull())
    last = F.least(date_lit(end), F.col("_cancel"))  # least skips a NULL cancellation
    m0 = F.trunc("_d0", "month")
    n = F.floor(F.months_between(F.trunc(last, "month"), m0) / F.col("_step")).cast("int")
    cycles = F.when(n >= 0, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))
    month_starts = F.transform(cycles, lambda k: F.add_months(m0, k * F.col("_step")))
    last_days = F.transform(month_starts, lambda m: F.dayofmonth(F.last_day(m)))
    capped = F.transform(last_days, lambda x, i: F.least(F.dayofmonth("_d0"), F.array_min(F.slice(last_days, 1, i + 1))))
    dates = F.arrays_zip(cycles.alias("cycle"), month_starts.alias("m"), capped.alias("d"))
    exploded = subs.select("subscription_id", "product_id", "_cancel", F.inline(dates))
    invoice_date = F.make_date(F.year("m"), F.month("m"), F.col("d"))
    out = exploded.select("subscription_id", invoice_date.alias("invoice_date"), F.col("cycle").cast("int").alias("cycle"),
                          "product_id", "_cancel")
    keep = F.col("invoice_date").between(date_lit(start), date_lit(end)) & (
        F.col("_cancel").isNull() | (F.col("invoice_date") <= F.col("_cancel")))
    return out.filter(keep).drop("_cancel")


def price_invoices(schedule: DataFrame, products: DataFrame, tax_rate: Decimal = Decimal("0")) -> DataFrame:
    """New OPEN invoices for scheduled dates at the product's list price; tax is the subtotal
    times the rate rounded half-up to whole minor units; due on the invoice date."""
    prod = products.select(F.col("product_id").alias("_pid"), "currency", "list_price_minor")
    j = schedule.join(prod, schedule["product_id"] == prod["_pid"], "left")
    subtotal = F.col("list_price_minor")
    tax = round_minor(subtotal.cast("decimal(20,0)") * dec(tax_rate, "decimal(10,6)"))
    return j.select(
        "subscription_id", "invoice_date", F.col("invoice_date").alias("due_date"), "product_id", "currency",
        subtotal.alias("subtotal_minor"), tax.alias("tax_minor"), (subtotal + tax).alias("total_minor"),
        F.lit("OPEN").alias("invoice_status"))


def price_settlement_items(valued_events: DataFrame, spread_bps: int = 25, fee_bps: int = 290,
                           fixed_fee_minor: int = 30, delay_days: int = 2) -> DataFrame:
    """A PSP settlement item per CAPTURE, REFUND and CHARGEBACK event.

    PSP rate: 1 for EUR, else the reference rate less the spread, half-up to 8 places.
    Gross EUR: amount x PSP rate, half-up to minor units, negative unless a capture.
    Fee: captures only, |gross| x fee rate half-up plus the fixed fee. Net = gross - fee.
    The item becomes payable ``delay_days`` after the event date.
    """
    t = F.col("event_type")
    ev = valued_events.filter(t.isin("CAPTURE", "REFUND", "CHARGEBACK"))
    spread = dec(Decimal(10000 - spread_bps) / Decimal(10000), "decimal(10,6)")
    psp = F.when(F.col("currency") == "EUR", F.lit(1).cast("decimal(18,8)")).otherwise(
        (F.col("reference_fx_rate") * spread).cast("decimal(18,8)"))
    magnitude = round_minor(F.col("amount_minor").cast("decimal(20,0)") * psp)
    gross = F.when(t == "CAPTURE", magnitude).otherwise(-magnitude)
    fee_rate = dec(Decimal(fee_bps) / Decimal(10000), "decimal(10,6)")
    fee = F.when(t == "CAPTURE", round_minor(F.abs(gross).cast("decimal(20,0)") * fee_rate) + F.lit(fixed_fee_minor)).otherwise(
        F.when(gross.isNotNull(), F.lit(0).cast("bigint")))
    return ev.select(
        "financial_event_id", psp.alias("psp_fx_rate"), gross.alias("gross_eur_minor"), fee.cast("bigint").alias("fee_eur_minor"),
        (gross - fee).cast("bigint").alias("net_eur_minor"), F.date_add("event_date", delay_days).alias("eligible_date"))


def batch_payouts(items: DataFrame) -> DataFrame:
    """Daily EUR payouts from priced items: (eligible_date, daily_net_minor, payout_date,
    payout_net_minor).

    Walking the days in order, a payout closes on a day whose accumulated net is positive
    and restarts the accumulation. With S the running sum of daily net, a day closes
    exactly when S exceeds max(0, every earlier S); its payout is S minus that maximum,
    and every day belongs to the next closing day (NULL for a final unpaid remainder).
    The window runs over one row per day, so its size follows the calendar, not the data.
    """
    daily = items.filter(F.col("eligible_date").isNotNull() & F.col("net_eur_minor").isNotNull()).groupBy(
        "eligible_date").agg(F.sum("net_eur_minor").cast("bigint").alias("daily_net_minor"))
    by_day = Window.partitionBy().orderBy("eligible_date")
    running = F.sum("daily_net_minor").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = daily.withColumn("_s", running)
    prior_max = F.greatest(F.lit(0), F.coalesce(
        F.max("_s").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    s = s.withColumn("_floor", prior_max).withColumn("_closes", F.col("_s") > F.col("_floor"))
    ahead = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return s.select(
        "eligible_date", "daily_net_minor",
        F.min(F.when(F.col("_closes"), F.col("eligible_date"))).over(ahead).alias("payout_date"),
        F.first(F.when(F.col("_closes"), F.col("_s") - F.col("_floor")), ignorenulls=True).over(ahead).cast("bigint").alias(
            "payout_net_minor"),
    )


def expected_bank_receipts(settlements: DataFrame, delay_days: int = 1) -> DataFrame:
    """The booked EUR credit each PAID settlement should produce, for its net payout,
    under its bank reference, ``delay_days`` after the settlement date."""
    booked = F.date_add("settlement_date", delay_days)
    return settlements.filter(F.col("status") == "PAID").select(
        "settlement_id", booked.alias("booking_date"), booked.alias("value_date"), F.lit("CREDIT").alias("direction"),
        F.lit("EUR").alias("currency"), F.col("net_payout_minor").alias("amount_minor"),
        F.col("bank_reference").alias("payment_reference"), F.lit("BOOKED").alias("status"))


JOURNAL_COLUMNS = ["source_reference", "account_code", "journal_entry_id", "posting_date", "debit_eur_minor",
                   "credit_eur_minor", "journal_status", "source_reference_type"]


def judged_postings(valued_events: DataFrame) -> DataFrame:
    """Each event with what its posting needs and, if it cannot be posted, the ``reason``:
    UNKNOWN_EVENT_TYPE, MISSING_AMOUNT or MISSING_RATE."""
    reason = (
        F.when(~F.coalesce(F.col("event_type").isin("CAPTURE", "REFUND", "CHARGEBACK"), F.lit(False)),
               F.lit("UNKNOWN_EVENT_TYPE"))
        .when(F.col("amount_minor").isNull(), F.lit("MISSING_AMOUNT"))
        .when(F.col("reference_fx_rate").isNull(), F.lit("MISSING_RATE"))
    )
    return valued_events.select("financial_event_id", "event_type", "event_date", "amount_minor", "reference_fx_rate", reason.alias("reason"))


def post_event_journals(judged: DataFrame, delay_days: int = 1) -> DataFrame:
    """Two balanced POSTED lines per event on its account pair, for the amount in EUR
    minor units (amount x reference rate, half-up), none for rejected events, posted ``delay_days`` after the event."""
    ev = judged.filter(F.col("reason").isNull())
    debit_acct, credit_acct = expected_accounts(F.col("event_type"))
    eur = round_minor(F.col("amount_minor").cast("decimal(20,0)") * F.col("reference_fx_rate"))
    zero = F.lit(0).cast("bigint")
    lines = F.array(
        F.struct(debit_acct.alias("account_code"), eur.alias("debit_eur_minor"), zero.alias("credit_eur_minor")),
        F.struct(credit_acct.alias("account_code"), zero.alias("debit_eur_minor"), eur.alias("credit_eur_minor")),
    )
    return ev.select(
        F.col("financial_event_id").alias("source_reference"),
        F.concat(F.lit("JE-"), F.col("financial_event_id")).alias("journal_entry_id"),
        F.date_add("event_date", delay_days).alias("posting_date"),
        F.inline(lines),
    ).select(
        "source_reference", "account_code", "journal_entry_id", "posting_date", "debit_eur_minor", "credit_eur_minor",
        F.lit("POSTED").alias("journal_status"), F.lit("FINANCIAL_EVENT").alias("source_reference_type"))


def post_settlement_journals(settlements: DataFrame, delay_days: int = 1) -> DataFrame:
    """One POSTED entry per PAID settlement: Dr 1100 net payout, Dr 6100 fee (only when
    positive), Cr 1200 gross; amounts copied as they are."""
    zero = F.lit(0).cast("bigint")
    lines = F.array(
        F.struct(F.lit(BANK).alias("account_code"), F.col("net_payout_minor").alias("debit_eur_minor"),
                 zero.alias("credit_eur_minor"), F.lit(True).alias("_keep")),
        F.struct(F.lit(FEES).alias("account_code"), F.col("fee_amount_minor").alias("debit_eur_minor"),
                 zero.alias("credit_eur_minor"), F.coalesce(F.col("fee_amount_minor") > 0, F.lit(False)).alias("_keep")),
        F.struct(F.lit(PSP_CLEARING).alias("account_code"), zero.alias("debit_eur_minor"),
                 F.col("gross_amount_minor").alias("credit_eur_minor"), F.lit(True).alias("_keep")),
    )
    return settlements.filter(F.col("status") == "PAID").select(
        F.col("settlement_id").alias("source_reference"),
        F.concat(F.lit("JE-"), F.col("settlement_id")).alias("journal_entry_id"),
        F.date_add("settlement_date", delay_days).alias("posting_date"),
        F.inline(F.filter(lines, lambda x: x["_keep"])),
    ).select(
        "source_reference", "account_code", "journal_entry_id", "posting_date", "debit_eur_minor", "credit_eur_minor",
        F.lit("POSTED").alias("journal_status"), F.lit("SETTLEMENT").alias("source_reference_type"))


__all__ = [
    "JOURNAL_COLUMNS", "MONTHS_PER_STEP", "batch_payouts", "billing_schedule", "expected_bank_receipts", "judged_postings",
    "match_expected_receipts", "post_event_journals", "post_settlement_journals", "price_invoices",
    "price_settlement_items",
]


def match_expected_receipts(expected: DataFrame, bank: DataFrame) -> DataFrame:
    """Each expected receipt against the booked EUR credits carrying its reference:
    (settlement_id, payment_reference, expected_minor, matched_lines, matched_minor, status)
    with status MATCHED, MISSING, AMOUNT_DIFFERS or DUPLICATED. Bank lines are
    aggregated per reference before the join."""
    eligible = (F.col("status") == "BOOKED") & (F.col("direction") == "CREDIT") & (F.col("currency") == "EUR")
    lines = bank.filter(eligible & F.col("payment_reference").isNotNull()).groupBy("payment_reference").agg(
        F.count(F.lit(1)).cast("int").alias("matched_lines"), F.sum("amount_minor").alias("matched_minor"))
    j = expected.select("settlement_id", "payment_reference", F.col("amount_minor").alias("expected_minor")).join(
        lines, "payment_reference", "left")
    n = F.coalesce(F.col("matched_lines"), F.lit(0))
    status = (
        F.when(n == 0, F.lit("MISSING"))
        .when(n > 1, F.lit("DUPLICATED"))
        .when(~F.col("matched_minor").eqNullSafe(F.col("expected_minor")), F.lit("AMOUNT_DIFFERS"))
        .otherwise(F.lit("MATCHED"))
    )
    return j.select("settlement_id", "payment_reference", "expected_minor", n.cast("int").alias("matched_lines"),
                    "matched_minor", status.alias("status"))

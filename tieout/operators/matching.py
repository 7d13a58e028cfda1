"""Matching: roll each child table up to its join key, then left-join it to the parent.

Every step aggregates first and joins after, so the parent's grain never
changes and a missing child stays visible as NULL or zero. Aggregations run
with map-side partial aggregation, which absorbs hot keys such as a payout
day's settlement id before the shuffle. Joins on a skewed key are left to
adaptive execution, which broadcasts a side whose measured size is small and
splits oversized partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions import count_int, days_between, minor_to_amount, only, ratio8, single, strict_sum

REFUND, CHARGEBACK, CAPTURE = "REFUND", "CHARGEBACK", "CAPTURE"

# Ledger accounts used by the reconciliation.
BANK, PSP_CLEARING, SALES_CLEARING, FEES, CHARGEBACK_LOSS, REFUNDS = "1100", "1200", "4000", "6100", "6200", "6300"
DEBIT_ACCOUNTS = (BANK, PSP_CLEARING, FEES, CHARGEBACK_LOSS, REFUNDS)
CREDIT_ACCOUNTS = (PSP_CLEARING, SALES_CLEARING)


def _zero_if_null(c: str, type_: str = "decimal(18,2)") -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast(type_)).cast(type_)


def follow_up_sums(valued_events: DataFrame) -> DataFrame:
    """Refunds and chargebacks rolled up per original capture id, each valued at its own date's rate."""
    t = F.col("event_type")
    is_refund, is_chargeback = t == REFUND, t == CHARGEBACK
    follow = valued_events.filter(t.isin(REFUND, CHARGEBACK) & F.col("original_capture_id").isNotNull())
    return follow.groupBy(F.col("original_capture_id").alias("capture_id")).agg(
        count_int(is_refund).alias("_refund_count"),
        count_int(is_chargeback).alias("_chargeback_count"),
        F.sum(F.when(is_refund, F.col("event_amount"))).alias("_refund_amount"),
        F.sum(F.when(is_chargeback, F.col("event_amount"))).alias("_chargeback_amount"),
        strict_sum("event_amount_eur", is_refund).alias("_refund_amount_eur"),
        strict_sum("event_amount_eur", is_chargeback).alias("_chargeback_amount_eur"),
        F.min("event_at").alias("first_follow_up_at"),
        F.max("event_at").alias("last_follow_up_at"),
    )


def lifecycle_columns(amount: F.Column, amount_eur: F.Column) -> dict[str, F.Column]:
    """Refund, chargeback and net columns of a capture left-joined with :func:`follow_up_sums`.

    Native follow-up sums are 0 when there are none; EUR sums are 0 when there
    are none and NULL when any follow-up of that type has no EUR value.
    """
    refund_count = F.coalesce(F.col("_refund_count"), F.lit(0))
    chargeback_count = F.coalesce(F.col("_chargeback_count"), F.lit(0))
    zero = F.lit(0).cast("decimal(18,2)")
    refund_eur = F.when(refund_count == 0, zero).otherwise(F.col("_refund_amount_eur")).cast("decimal(18,2)")
    chargeback_eur = F.when(chargeback_count == 0, zero).otherwise(F.col("_chargeback_amount_eur")).cast("decimal(18,2)")
    refund_amount = _zero_if_null("_refund_amount")
    chargeback_amount = _zero_if_null("_chargeback_amount")
    return {
        "refund_count": refund_count.cast("int"),
        "chargeback_count": chargeback_count.cast("int"),
        "refund_amount": refund_amount,
        "chargeback_amount": chargeback_amount,
        "refund_amount_eur": refund_eur,
        "chargeback_amount_eur": chargeback_eur,
        "net_capture_amount": (amount - refund_amount - chargeback_amount).cast("decimal(18,2)"),
        "net_capture_amount_eur": (amount_eur - refund_eur - chargeback_eur).cast("decimal(18,2)"),
        "has_refund": refund_count > 0,
        "has_chargeback": chargeback_count > 0,
    }


def capture_lifecycle(valued_events: DataFrame) -> DataFrame:
    """One row per CAPTURE event with its refunds and chargebacks rolled up (see :func:`lifecycle_columns`)."""
    captures = valued_events.filter(F.col("event_type") == CAPTURE).select(
        F.col("financial_event_id").alias("capture_id"),
        "payment_attempt_id",
        "invoice_id",
        F.col("event_at").alias("capture_at"),
        F.col("event_date").alias("capture_date"),
        "currency",
        F.col("event_amount").alias("capture_amount"),
        F.col("event_amount_eur").alias("capture_amount_eur"),
        "reference_fx_rate",
        "reference_fx_rate_date",
        "reference_fx_age_days",
        "provider_transaction_id",
        "_loaded_at",
        "_batch_id",
    )
    life = lifecycle_columns(F.col("capture_amount"), F.col("capture_amount_eur"))
    return captures.join(follow_up_sums(valued_events), "capture_id", "left").select(
        *captures.columns, *[c.alias(name) for name, c in life.items()], "first_follow_up_at", "last_follow_up_at")


def invoice_payment_summary(staged_invoices: DataFrame, staged_attempts: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """One row per invoice: attempt counts by outcome and capture, refund and chargeback sums.

    With no capture the native sums are 0 and ``captured_amount_eur`` is NULL;
    it is also NULL when any capture has no EUR value.
    """
    s = F.col("status")
    attempts = staged_attempts.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        count_int().alias("attempt_count"),
        count_int(s == "SUCCEEDED").alias("succeeded_attempt_count"),
        count_int(s == "DECLINED").alias("declined_attempt_count"),
        count_int(s == "CANCELLED").alias("cancelled_attempt_count"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.min(F.when(s == "SUCCEEDED", F.col("attempted_at"))).alias("first_success_at"),
    )
    captures = lifecycle.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        count_int().alias("capture_count"),
        F.sum("capture_amount").alias("_captured"),
        strict_sum("capture_amount_eur").alias("captured_amount_eur"),
        F.sum("refund_amount").alias("_refunded"),
        F.sum("chargeback_amount").alias("_charged_back"),
        strict_sum("refund_amount_eur").alias("refunded_amount_eur"),
        strict_sum("chargeback_amount_eur").alias("charged_back_amount_eur"),
        F.min("capture_at").alias("first_capture_at"),
        F.max("capture_at").alias("last_capture_at"),
        F.max(F.col("has_refund").cast("int")).alias("_has_refund"),
        F.max(F.col("has_chargeback").cast("int")).alias("_has_chargeback"),
    )
    j = staged_invoices.join(attempts, "invoice_id", "left").join(captures, "invoice_id", "left")
    capture_count = F.coalesce(F.col("capture_count"), F.lit(0)).cast("int")
    return j.select(
        *staged_invoices.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in (
            "attempt_count", "succeeded_attempt_count", "declined_attempt_count", "cancelled_attempt_count")],
        "first_attempt_at",
        "last_attempt_at",
        "first_success_at",
        "first_capture_at",
        "last_capture_at",
        capture_count.alias("capture_count"),
        _zero_if_null("_captured").alias("captured_amount"),
        F.col("captured_amount_eur").cast("decimal(18,2)").alias("captured_amount_eur"),
        _zero_if_null("_refunded").alias("refunded_amount"),
        _zero_if_null("_charged_back").alias("charged_back_amount"),
        F.col("refunded_amount_eur").cast("decimal(18,2)").alias("refunded_amount_eur"),
        F.col("charged_back_amount_eur").cast("decimal(18,2)").alias("charged_back_amount_eur"),
        (capture_count > 0).alias("has_capture"),
        (F.coalesce(F.col("_has_refund"), F.lit(0)) > 0).alias("has_refund"),
        (F.coalesce(F.col("_has_chargeback"), F.lit(0)) > 0).alias("has_chargeback"),
    )


def match_events_to_settlements(valued_events: DataFrame, staged_items: DataFrame, staged_settlements: DataFrame) -> DataFrame:
    """Per event: its settlement items, the single settlement and PSP rate, EUR sums,
    settlement delay and the PSP-to-reference rate variance (8 places)."""
    items = staged_items.filter(F.col("financial_event_id").isNotNull()).repartition("financial_event_id").groupBy("financial_event_id").agg(
        count_int().alias("settlement_item_count"),
        F.count_distinct("settlement_id").cast("int").alias("settlement_count"),
        only("settlement_id").alias("settlement_id"),
        only("psp_fx_rate").alias("psp_fx_rate"),
        F.sum("transaction_amount_minor").alias("_txn"),
        F.sum("settlement_gross_eur_minor").alias("_gross"),
        F.sum("fee_eur_minor").alias("_fee"),
        F.sum("settlement_net_eur_minor").alias("_net"),
    )
    headers = staged_settlements.select(
        "settlement_id",
        "settlement_date",
        F.col("status").alias("settlement_status"),
        F.col("bank_reference").alias("settlement_bank_reference"),
    )
    j = valued_events.join(items, "financial_event_id", "left").join(headers, "settlement_id", "left")
    return j.select(
        *valued_events.columns,
        F.coalesce(F.col("settlement_item_count"), F.lit(0)).cast("int").alias("settlement_item_count"),
        F.coalesce(F.col("settlement_count"), F.lit(0)).cast("int").alias("settlement_count"),
        "settlement_id",
        "psp_fx_rate",
        minor_to_amount("_txn").alias("settlement_transaction_amount"),
        minor_to_amount("_gross").alias("settlement_gross_eur_amount"),
        minor_to_amount("_fee").alias("settlement_fee_eur_amount"),
        minor_to_amount("_net").alias("settlement_net_eur_amount"),
        "settlement_date",
        "settlement_status",
        "settlement_bank_reference",
        days_between(F.col("settlement_date"), F.col("event_date")).alias("settlement_delay_days"),
        ratio8(F.col("psp_fx_rate") - F.col("reference_fx_rate"), F.col("reference_fx_rate")).alias("psp_fx_rate_variance_ratio"),
    )


def eligible_receipt(bank: DataFrame | None = None) -> F.Column:
    """A bank line that can pay out a settlement: booked EUR credit."""
    return (F.col("status") == "BOOKED") & (F.col("direction") == "CREDIT") & (F.col("currency") == "EUR")


def match_settlements_to_bank(staged_settlements: DataFrame, staged_items: DataFrame, staged_bank: DataFrame) -> DataFrame:
    """Per settlement: header minus item sums, and its bank receipt found by bank reference.

    Item sums are 0 without items. A receipt is eligible if BOOKED, CREDIT and EUR;
    receipt columns are filled only when exactly one eligible line matches.
    """
    items = staged_items.filter(F.col("settlement_id").isNotNull()).groupBy("settlement_id").agg(
        count_int().alias("item_count"),
        F.count_distinct("financial_event_id").cast("int").alias("event_count"),
        F.sum("settlement_gross_eur_minor").alias("_gross"),
        F.sum("fee_eur_minor").alias("_fee"),
        F.sum("settlement_net_eur_minor").alias("_net"),
    )
    ok = eligible_receipt()
    bank = staged_bank.filter(F.col("payment_reference").isNotNull()).groupBy(
        F.col("payment_reference").alias("bank_reference")
    ).agg(
        count_int().alias("bank_match_count"),
        count_int(ok).alias("eligible_count"),
        single("bank_transaction_id", ok).alias("bank_transaction_id"),
        single("amount_minor", ok).alias("_bank_minor"),
        single("booking_date", ok).alias("bank_booking_date"),
        single("value_date", ok).alias("bank_value_date"),
    )
    j = staged_settlements.join(items, "settlement_id", "left").join(bank, "bank_reference", "left")
    zero = F.lit(0).cast("decimal(18,2)")
    items_gross = F.coalesce(minor_to_amount("_gross"), zero)
    items_fee = F.coalesce(minor_to_amount("_fee"), zero)
    items_net = F.coalesce(minor_to_amount("_net"), zero)
    bank_amount = minor_to_amount("_bank_minor")
    return j.select(
        *staged_settlements.columns,
        F.coalesce(F.col("item_count"), F.lit(0)).cast("int").alias("item_count"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("int").alias("event_count"),
        items_gross.alias("items_gross"),
        items_fee.alias("items_fee"),
        items_net.alias("items_net"),
        (F.col("gross_amount") - items_gross).cast("decimal(18,2)").alias("gross_difference"),
        (F.col("fee_amount") - items_fee).cast("decimal(18,2)").alias("fee_difference"),
        (F.col("net_payout_amount") - items_net).cast("decimal(18,2)").alias("net_difference"),
        F.coalesce(F.col("bank_match_count"), F.lit(0)).cast("int").alias("bank_match_count"),
        F.coalesce(F.col("eligible_count"), F.lit(0)).cast("int").alias("eligible_count"),
        "bank_transaction_id",
        bank_amount.alias("bank_amount"),
        "bank_booking_date",
        "bank_value_date",
        days_between(F.col("bank_booking_date"), F.col("settlement_date")).alias("bank_delay_days"),
        (bank_amount - F.col("net_payout_amount")).cast("decimal(18,2)").alias("bank_difference"),
    )


def journal_entries(staged_lines: DataFrame) -> DataFrame:
    """Per journal entry: line counts, shared header values (single distinct non-NULL
    value, else NULL), debit and credit totals and sums on the reconciliation accounts."""
    acct = F.col("account_code")
    debit, credit = F.col("debit_eur_minor"), F.col("credit_eur_minor")
    sums = [F.sum(F.when(acct == a, debit)).alias(f"_dr_{a}") for a in DEBIT_ACCOUNTS]
    sums += [F.sum(F.when(acct == a, credit)).alias(f"_cr_{a}") for a in CREDIT_ACCOUNTS]
    g = staged_lines.filter(F.col("journal_entry_id").isNotNull()).repartition("journal_entry_id").groupBy("journal_entry_id").agg(
        count_int().alias("line_count"),
        count_int(debit > 0).alias("debit_line_count"),
        count_int(credit > 0).alias("credit_line_count"),
        only("posting_date").alias("posting_date"),
        only("source_system").alias("source_system"),
        only("source_reference_type").alias("source_reference_type"),
        only("source_reference").alias("source_reference"),
        only("journal_status").alias("journal_status"),
        only("_batch_id").alias("_batch_id"),
        F.sum(debit).alias("_debit"),
        F.sum(credit).alias("_credit"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.max("_loaded_at").alias("_loaded_at"),
        *sums,
    )
    zero = F.lit(0).cast("decimal(18,2)")
    total_debit = F.coalesce(minor_to_amount("_debit"), zero)
    total_credit = F.coalesce(minor_to_amount("_credit"), zero)
    accounts = [F.coalesce(minor_to_amount(f"_dr_{a}"), zero).alias(f"dr_{a}") for a in DEBIT_ACCOUNTS]
    accounts += [F.coalesce(minor_to_amount(f"_cr_{a}"), zero).alias(f"cr_{a}") for a in CREDIT_ACCOUNTS]
    return g.select(
        "journal_entry_id",
        "line_count",
        "debit_line_count",
        "credit_line_count",
        "posting_date",
        "source_system",
        "source_reference_type",
        "source_reference",
        "journal_status",
        total_debit.alias("total_debit"),
        total_credit.alias("total_credit"),
        (total_debit - total_credit).cast("decimal(18,2)").alias("difference"),
        *accounts,
        "first_created_at",
        "last_created_at",
        "_loaded_at",
        "_batch_id",
    )


ACCOUNT_COLUMNS = [f"dr_{a}" for a in DEBIT_ACCOUNTS] + [f"cr_{a}" for a in CREDIT_ACCOUNTS]


def ledger_by_reference(entries: DataFrame) -> DataFrame:
    """Per (source_reference_type, source_reference): all and POSTED entries, the single
    posted entry and date, and POSTED totals (0 if none; the balance NULL if none)."""
    posted = F.col("journal_status") == "POSTED"
    zero = F.lit(0).cast("decimal(18,2)")

    def posted_sum(c: str) -> F.Column:
        return F.coalesce(F.sum(F.when(posted, F.col(c))), zero).cast("decimal(18,2)").alias(f"posted_{c}")

    g = entries.filter(
        F.col("source_reference_type").isNotNull() & F.col("source_reference").isNotNull()
    ).repartition("source_reference").groupBy("source_reference", "source_reference_type").agg(
        count_int().alias("entry_count"),
        count_int(posted).alias("posted_entry_count"),
        single("journal_entry_id", posted).alias("posted_entry_id"),
        single("posting_date", posted).alias("posted_date"),
        F.min(F.when(posted, F.col("posting_date"))).alias("first_posted_date"),
        F.max(F.when(posted, F.col("posting_date"))).alias("last_posted_date"),
        F.coalesce(F.sum(F.when(posted, F.col("total_debit"))), zero).cast("decimal(18,2)").alias("posted_debit"),
        F.coalesce(F.sum(F.when(posted, F.col("total_credit"))), zero).cast("decimal(18,2)").alias("posted_credit"),
        *[posted_sum(c) for c in ACCOUNT_COLUMNS],
    )
    return g.withColumn(
        "posted_difference",
        F.when(F.col("posted_entry_count") > 0, (F.col("posted_debit") - F.col("posted_credit")).cast("decimal(18,2)")),
    )


def expected_accounts(event_type: F.Column) -> tuple[F.Column, F.Column]:
    """(debit, credit) account of an event type: CAPTURE 1200/4000, REFUND 6300/1200,
    CHARGEBACK 6200/1200; NULL for other types."""
    debit = (
        F.when(event_type == CAPTURE, F.lit(PSP_CLEARING))
        .when(event_type == REFUND, F.lit(REFUNDS))
        .when(event_type == CHARGEBACK, F.lit(CHARGEBACK_LOSS))
    )
    credit = (
        F.when(event_type == CAPTURE, F.lit(SALES_CLEARING))
        .when(event_type.isin(REFUND, CHARGEBACK), F.lit(PSP_CLEARING))
    )
    return debit, credit


def match_events_to_ledger(valued_events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per event: its FINANCIAL_EVENT postings, the amounts posted on its expected debit and
    credit accounts (NULL without a posted entry) and each leg minus its EUR value."""
    refs = ledger.filter(F.col("source_reference_type") == "FINANCIAL_EVENT").select(
        F.col("source_reference").alias("financial_event_id"),
        F.col("entry_count").alias("journal_entry_match_count"),
        "posted_entry_count",
        "posted_entry_id",
        "posted_date",
        "posted_debit",
        "posted_credit",
        "posted_difference",
        *[F.col(f"posted_{c}") for c in ACCOUNT_COLUMNS],
    )
    j = valued_events.join(refs, "financial_event_id", "left")
    t = F.col("event_type")
    debit_acct, credit_acct = expected_accounts(t)
    has_posted = F.coalesce(F.col("posted_entry_count"), F.lit(0)) > 0
    on_debit = (
        F.when(t == CAPTURE, F.col(f"posted_dr_{PSP_CLEARING}"))
        .when(t == REFUND, F.col(f"posted_dr_{REFUNDS}"))
        .when(t == CHARGEBACK, F.col(f"posted_dr_{CHARGEBACK_LOSS}"))
    )
    on_credit = (
        F.when(t == CAPTURE, F.col(f"posted_cr_{SALES_CLEARING}"))
        .when(t.isin(REFUND, CHARGEBACK), F.col(f"posted_cr_{PSP_CLEARING}"))
    )
    ledger_debit = F.when(has_posted, on_debit).cast("decimal(18,2)")
    ledger_credit = F.when(has_posted, on_credit).cast("decimal(18,2)")
    zero = F.lit(0).cast("decimal(18,2)")
    return j.select(
        *valued_events.columns,
        debit_acct.alias("expected_debit_account"),
        credit_acct.alias("expected_credit_account"),
        F.coalesce(F.col("journal_entry_match_count"), F.lit(0)).cast("int").alias("journal_entry_match_count"),
        F.coalesce(F.col("posted_entry_count"), F.lit(0)).cast("int").alias("posted_entry_count"),
        "posted_entry_id",
        F.col("posted_date").alias("posted_posting_date"),
        days_between(F.col("posted_date"), F.col("event_date")).alias("accounting_posting_delay_days"),
        ledger_debit.alias("ledger_debit_eur_amount"),
        ledger_credit.alias("ledger_credit_eur_amount"),
        (F.coalesce(ledger_debit, zero) - F.col("event_amount_eur")).cast("decimal(18,2)").alias("ledger_debit_minus_expected_amount_eur"),
        (F.coalesce(ledger_credit, zero) - F.col("event_amount_eur")).cast("decimal(18,2)").alias("ledger_credit_minus_expected_amount_eur"),
        F.col("posted_difference").alias("posted_journal_balance_difference_eur"),
    )


def match_settlements_to_ledger(staged_settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per settlement: posted legs minus header, missing legs counted as 0:
    Dr 1100 - net payout, Dr 6100 - fee, Cr 1200 - gross; plus the journal balance."""
    refs = ledger.filter(F.col("source_reference_type") == "SETTLEMENT").select(
        F.col("source_reference").alias("settlement_id"),
        F.col("entry_count").alias("journal_entry_match_count"),
        "posted_entry_count",
        "posted_entry_id",
        "posted_date",
        "posted_difference",
        F.col(f"posted_dr_{BANK}").alias("_dr_bank"),
        F.col(f"posted_dr_{FEES}").alias("_dr_fees"),
        F.col(f"posted_cr_{PSP_CLEARING}").alias("_cr_clearing"),
    )
    j = staged_settlements.join(refs, "settlement_id", "left")
    zero = F.lit(0).cast("decimal(18,2)")
    count = F.coalesce(F.col("posted_entry_count"), F.lit(0)).cast("int")
    return j.select(
        *staged_settlements.columns,
        F.coalesce(F.col("journal_entry_match_count"), F.lit(0)).cast("int").alias("journal_entry_match_count"),
        count.alias("posted_entry_count"),
        "posted_entry_id",
        F.col("posted_date").alias("posted_posting_date"),
        (F.coalesce(F.col("_dr_bank"), zero) - F.col("net_payout_amount")).cast("decimal(18,2)").alias("dr_1100_difference"),
        (F.coalesce(F.col("_dr_fees"), zero) - F.col("fee_amount")).cast("decimal(18,2)").alias("dr_6100_difference"),
        (F.coalesce(F.col("_cr_clearing"), zero) - F.col("gross_amount")).cast("decimal(18,2)").alias("cr_1200_difference"),
        F.col("posted_difference").alias("balance_difference"),
        F.when(count == 1, days_between(F.col("posted_date"), F.col("settlement_date"))).alias("posting_delay_days"),
    )

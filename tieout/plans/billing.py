"""Billing, payout and posting jobs over a folder of delivered source tables.

Each derives, from the current source tables, what a system should have
recorded: invoice schedules and prices, PSP settlement items and payouts,
expected bank receipts and journal entries.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators import postings as R
from tieout.plans.model import ReconciliationModel
from tieout.session import new_run_dir

# Billing period of the schedule, both days included.
BILLING_PERIOD = (date(2025, 1, 6), date(2026, 1, 31))
TAX_RATE = Decimal("0.0")
# PSP pricing: rate spread and fee in basis points, fixed fee in minor units, payout delay in days.
PSP_SPREAD_BPS, PSP_FEE_BPS, PSP_FIXED_FEE_MINOR, PSP_PAYOUT_DELAY_DAYS = 25, 290, 30, 2
BANK_DELAY_DAYS = 1
POSTING_DELAY_DAYS = 1


def schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice dates of current subscriptions within the billing period."""
    m = ReconciliationModel(spark, source_dir)
    start, end = BILLING_PERIOD
    return R.billing_schedule(m.sources.current("subscriptions"), m.sources.current("products"), start, end)


def priced_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled invoice dates priced at list price with tax, as new open invoices."""
    m = ReconciliationModel(spark, source_dir)
    start, end = BILLING_PERIOD
    products = m.sources.current("products")
    sched = R.billing_schedule(m.sources.current("subscriptions"), products, start, end)
    return R.price_invoices(sched, products, TAX_RATE)


def settlement_item_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event priced as a PSP settlement item."""
    m = ReconciliationModel(spark, source_dir)
    return R.price_settlement_items(m.valued_events, PSP_SPREAD_BPS, PSP_FEE_BPS, PSP_FIXED_FEE_MINOR,
                                    PSP_PAYOUT_DELAY_DAYS)


def payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced items batched into daily EUR payouts."""
    return R.batch_payouts(settlement_item_prices(spark, source_dir))


def bank_receipts_expected(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bank credit each paid settlement should produce."""
    return R.expected_bank_receipts(ReconciliationModel(spark, source_dir).sources.current("settlements"),
                                    BANK_DELAY_DAYS)


def post_events(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Post every event or reject it: one run writes both, each event once, and returns journal lines and rejections."""
    path = new_run_dir(spark, "event_postings")
    judged = R.judged_postings(ReconciliationModel(spark, source_dir).valued_events)
    judged.withColumn("is_posted", F.col("reason").isNull()).write.partitionBy("is_posted").parquet(path)
    written = spark.read.schema(judged.schema.add("is_posted", "boolean")).parquet(path)
    return (R.post_event_journals(written.filter("is_posted"), POSTING_DELAY_DAYS),
            written.filter("not is_posted").select("financial_event_id", "reason"))


def event_journals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced journal lines for each postable event; the same run writes the rejected ones."""
    return post_events(spark, source_dir)[0]


def event_journal_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events that cannot be posted, with the reason, from the run that posts the others."""
    return post_events(spark, source_dir)[1]


def settlement_journals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journal lines for each paid settlement."""
    return R.post_settlement_journals(ReconciliationModel(spark, source_dir).sources.current("settlements"),
                                      POSTING_DELAY_DAYS)


def receipt_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected bank receipts of paid settlements matched with the booked bank credits."""
    m = ReconciliationModel(spark, source_dir)
    expected = R.expected_bank_receipts(m.sources.current("settlements"), BANK_DELAY_DAYS)
    return R.match_expected_receipts(expected, m.sources.current("statement_transactions"))

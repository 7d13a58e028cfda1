"""Cash: what each bank credit pays, how far each invoice's money has come, what the processor still owes.

Every lookup is aggregated to its join key first, so a line, capture or entry meets at most one
row and candidates are counted instead of listed.
"""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions import count_int, date_lit, days_between, minor_to_amount, money, only, utc_date
from tieout.operators.matching import eligible_receipt

#: Days after a settlement within which a payout with a lost reference may be booked.
BOOKING_DAYS = 2


def cleaned(reference: str) -> Column:
    """A payment reference without outer spaces, ASCII letters in upper case."""
    return F.translate(F.trim(reference), string.ascii_lowercase, string.ascii_uppercase)


def _candidates(rows: DataFrame, keys: dict[str, Column], target: tuple[str, str, str], name: str) -> DataFrame:
    """Per key: how many rows have it, and the id, minor amount and currency of one that is alone."""
    given = [key.alias(k) for k, key in keys.items()]
    row = F.struct(*[F.col(c).alias(a) for c, a in zip(target, ("id", "minor", "currency"))])
    return rows.groupBy(*given).agg(F.struct(count_int().alias("n"), F.when(F.count(F.lit(1)) == 1, F.max(row)).alias("only")).alias(name))


def cash_application(bank: DataFrame, settlements: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per booked credit: the first rule that finds candidates, their number and the only one.

    Rules, in order: REFERENCE (a settlement's reference), CLEANED_REFERENCE (but for outer spaces and
    ASCII case), INVOICE (an invoice id among the words), AMOUNT (a paid settlement that no credit names, of the
    same EUR amount and booked within two days), UNEXPLAINED. The window of days is an equi-join: each
    settlement is repeated for each day on which it may be booked.
    """
    lines = bank.filter((F.col("status") == "BOOKED") & (F.col("direction") == "CREDIT")).select(
        "bank_transaction_id", "payment_reference", "currency", "amount_minor", "booking_date", cleaned("payment_reference").alias("cleaned_reference"))
    payout = ("settlement_id", "net_payout_minor", "settlement_currency")
    exact = _candidates(settlements, {"payment_reference": F.col("bank_reference")}, payout, "exact")
    near = _candidates(settlements, {"cleaned_reference": cleaned("bank_reference")}, payout, "near")
    named = lines.select(F.col("cleaned_reference").alias("named")).distinct()
    unnamed = settlements.filter(F.col("status") == "PAID").join(named, cleaned("bank_reference") == F.col("named"), "left_anti")
    days = F.explode(F.sequence("settlement_date", F.date_add("settlement_date", BOOKING_DAYS)))
    due = _candidates(unnamed.filter(F.col("settlement_date").isNotNull()).withColumn("day", days),
                      {"booking_date": F.col("day"), "amount_minor": F.col("net_payout_minor"), "currency": F.lit("EUR")}, payout, "due")
    words = lines.select("bank_transaction_id", F.explode(F.array_distinct(F.split("payment_reference", " "))).alias("word"))
    billed = _candidates(words.join(invoices.select("invoice_id", "total_minor", F.col("currency").alias("invoice_currency")), F.col("word") == F.col("invoice_id")),
                         {"bank_transaction_id": F.col("bank_transaction_id")}, ("invoice_id", "total_minor", "invoice_currency"), "billed")
    found = (lines.join(exact, "payment_reference", "left").join(near, "cleaned_reference", "left").join(billed, "bank_transaction_id", "left")
             .join(due, ["booking_date", "amount_minor", "currency"], "left"))
    rules = {"REFERENCE": "exact", "CLEANED_REFERENCE": "near", "INVOICE": "billed", "AMOUNT": "due"}
    rule = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(r)) for r, c in rules.items()], F.lit("UNEXPLAINED"))
    match = F.coalesce(*rules.values())
    return found.withColumn("match", match).select(
        "bank_transaction_id", rule.alias("rule"), F.coalesce("match.n", F.lit(0)).alias("candidate_count"), F.col("match.only.id").alias("target_id"),
        F.when(F.col("match.only.currency") == F.col("currency"), minor_to_amount(F.col("amount_minor") - F.col("match.only.minor"))).alias("difference_amount"))


def settlement_of_events(items: DataFrame) -> DataFrame:
    """The one settlement that an event's items name; NULL if they name several."""
    return items.filter(F.col("financial_event_id").isNotNull()).groupBy(F.col("financial_event_id").alias("item_event")).agg(only("settlement_id").alias("settled_in"))


def trace_invoices_to_cash(invoices: DataFrame, events: DataFrame, items: DataFrame, settlements: DataFrame, bank: DataFrame) -> DataFrame:
    """Per invoice: OPEN, CAPTURED, SETTLED or RECEIVED, when it got there, and the days to cash.

    An invoice reaches a stage only when all of its captures have.
    """
    received = bank.filter(eligible_receipt() & F.col("booking_date").isNotNull()).groupBy(F.col("payment_reference").alias("paid_reference")).agg(
        F.min("booking_date").alias("booked"))
    payouts = settlements.filter(F.col("settlement_date").isNotNull()).join(received, F.col("bank_reference") == F.col("paid_reference"), "left").select(
        F.col("settlement_id").alias("payout"), "settlement_date", "booked")
    captures = events.filter((F.col("event_type") == "CAPTURE") & F.col("invoice_id").isNotNull()).select(
        F.col("invoice_id").alias("captured_invoice"), "financial_event_id", utc_date("event_at").alias("event_date"))
    traced = (captures.join(settlement_of_events(items), F.col("financial_event_id") == F.col("item_event"), "left")
              .join(payouts, F.col("settled_in") == F.col("payout"), "left").groupBy("captured_invoice").agg(
                  count_int().alias("capture_count"), F.min("event_date").alias("captured_date"),
                  F.when(F.count("settlement_date") == F.count(F.lit(1)), F.max("settlement_date")).alias("settled_date"),
                  F.when(F.count("booked") == F.count(F.lit(1)), F.max("booked")).alias("received_date")))
    stage = (F.when(F.col("capture_count").isNull(), "OPEN").when(F.col("received_date").isNotNull(), "RECEIVED")
             .when(F.col("settled_date").isNotNull(), "SETTLED").otherwise("CAPTURED"))
    return invoices.join(traced, F.col("invoice_id") == F.col("captured_invoice"), "left").select(
        "invoice_id", F.coalesce("capture_count", F.lit(0)).alias("capture_count"), stage.alias("stage"), "captured_date", "settled_date", "received_date",
        days_between(F.col("received_date"), F.col("invoice_date")).alias("days_to_cash"))


def clearing_movements(entries: DataFrame) -> DataFrame:
    """Posted entries with their movement on the processor clearing account, split by what they refer to."""
    moved, kind = F.col("dr_1200") - F.col("cr_1200"), F.col("source_reference_type")
    event, settlement = (F.coalesce(kind == k, F.lit(False)) for k in ("FINANCIAL_EVENT", "SETTLEMENT"))
    return entries.filter(F.col("journal_status") == "POSTED").select(
        "journal_entry_id", "posting_date", "source_reference_type", "source_reference", moved.alias("movement"), F.when(event, moved).otherwise(0).alias("event_postings_eur"),
        F.when(settlement, moved).otherwise(0).alias("settlement_postings_eur"), F.when(~event & ~settlement, moved).otherwise(0).alias("other_postings_eur"))


def psp_clearing_proof(entries: DataFrame, valued_events: DataFrame, items: DataFrame, settlements: DataFrame, first: date, last: date) -> DataFrame:
    """Per month end from ``first`` to ``last``: the clearing account's balance against events not yet paid out.

    An event adds its value in its own month and takes it away in the month in which it is first
    settled. Movements of a month are summed, then run up over the months, so no event meets a month.
    """
    postings = ["event_postings_eur", "settlement_postings_eur", "other_postings_eur"]
    booked = clearing_movements(entries).select(F.last_day("posting_date").alias("month_end"), *postings, F.lit(0).alias("unsettled"))
    settled = (items.join(settlements.select(F.col("settlement_id").alias("payout"), "settlement_date"), F.col("settlement_id") == F.col("payout"))
               .groupBy(F.col("financial_event_id").alias("item_event")).agg(F.min("settlement_date").alias("settled_on")))
    value = F.col("signed_event_amount_eur")
    open_from = F.struct(F.last_day("event_date").alias("month_end"), value.alias("unsettled"))
    open_until = F.struct(F.last_day(F.greatest("event_date", "settled_on")).alias("month_end"), (-value).alias("unsettled"))
    owed = (valued_events.filter(F.col("event_date").isNotNull() & value.isNotNull()).join(settled, F.col("financial_event_id") == F.col("item_event"), "left")
            .select(F.inline(F.when(F.col("settled_on").isNull(), F.array(open_from)).otherwise(F.array(open_from, open_until)))))
    months = entries.sparkSession.range(1).select(F.explode(F.expr(f"sequence(trunc(date'{first}', 'MM'), date'{last}', interval 1 month)")).alias("month")).select(
        F.last_day("month").alias("month_end"), *[F.lit(0).alias(c) for c in (*postings, "unsettled")])
    nothing = [F.lit(0).alias(c) for c in postings]
    monthly = booked.unionByName(owed.select("month_end", *nothing, "unsettled")).unionByName(months).filter(F.col("month_end").isNotNull()).groupBy("month_end").agg(
        *[money(F.sum(c)).alias(c) for c in (*postings, "unsettled")])
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    balance, unsettled = F.sum(sum((F.col(c) for c in postings[1:]), F.col(postings[0]))).over(so_far), F.sum("unsettled").over(so_far)
    return monthly.select("month_end", *postings, money(balance).alias("ledger_balance_eur"), money(unsettled).alias("unsettled_eur"),
                          money(balance - unsettled).alias("difference_eur")).filter(F.col("month_end").between(date_lit(first), date_lit(last)))


def clearing_open_items(entries: DataFrame, events: DataFrame, items: DataFrame, as_of: date) -> DataFrame:
    """What makes up the clearing account's balance: settlements, events and other entries whose postings don't cancel out.

    An event's posting belongs to the one settlement that paid the event out, if there is one.
    """
    moved = clearing_movements(entries).filter(F.col("posting_date") <= date_lit(as_of))
    paid_out = events.select("financial_event_id").join(settlement_of_events(items), F.col("financial_event_id") == F.col("item_event")).filter("settled_in is not null")
    kind, reference = F.col("source_reference_type"), F.col("source_reference")
    is_event = (kind == "FINANCIAL_EVENT") & reference.isNotNull()
    of_event = F.when(F.col("settled_in").isNotNull(), F.struct(F.lit("SETTLEMENT").alias("item_type"), F.col("settled_in").alias("item_id"))).otherwise(
        F.struct(F.lit("EVENT").alias("item_type"), reference.alias("item_id")))
    item = (F.when(is_event, of_event).when((kind == "SETTLEMENT") & reference.isNotNull(), F.struct(F.lit("SETTLEMENT").alias("item_type"), reference.alias("item_id")))
            .otherwise(F.struct(F.lit("OTHER").alias("item_type"), F.col("journal_entry_id").alias("item_id"))))
    return (moved.join(paid_out, is_event & (reference == F.col("financial_event_id")), "left").withColumn("item", item).groupBy("item.item_type", "item.item_id").agg(
        money(F.sum("event_postings_eur")).alias("event_postings_eur"), money(F.sum("settlement_postings_eur")).alias("settlement_postings_eur"),
        money(F.sum("movement")).alias("open_amount_eur"), F.min(F.when(F.col("movement") != 0, F.col("posting_date"))).alias("first_posting_date"))
        .filter(F.col("open_amount_eur") != 0))


def numbered_retries(attempts: DataFrame) -> DataFrame:
    """Attempts of invoices whose first attempt was declined, numbered in time, with what came of the invoice.

    ``outcome`` is RECOVERED on the first attempt that succeeded and LOST on the last one of an invoice that never did.
    """
    invoice = Window.partitionBy("invoice_id")
    order = invoice.orderBy("attempted_at", "payment_attempt_id")
    numbered = attempts.filter(F.col("invoice_id").isNotNull() & F.col("attempted_at").isNotNull()).withColumn("attempt_number", F.row_number().over(order))
    first = F.col("attempt_number") == 1
    told = numbered.withColumns({
        "was_declined": F.max(first & F.coalesce(F.col("status") == "DECLINED", F.lit(False))).over(invoice),
        "first_failure_code": F.max(F.when(first, F.col("failure_code"))).over(invoice),
        "recovered_at": F.min(F.when(F.col("status") == "SUCCEEDED", F.col("attempt_number"))).over(invoice),
        "last_number": F.max("attempt_number").over(invoice)})
    number = F.col("attempt_number")
    outcome = F.when(number == F.col("recovered_at"), "RECOVERED").when(F.col("recovered_at").isNull() & (number == F.col("last_number")), "LOST")
    return told.filter("was_declined").withColumn("outcome", outcome)


def payment_recovery(valued_retries: DataFrame) -> DataFrame:
    """Per first decline reason and attempt number: invoices tried, recovered and lost, and their EUR value."""
    outcome, value = F.coalesce("outcome", F.lit("")), F.coalesce("event_amount_eur", F.lit(0))
    return valued_retries.groupBy("first_failure_code", "attempt_number").agg(
        F.count(F.lit(1)).alias("tried_invoices"), *[F.count_if(outcome == o).alias(f"{o.lower()}_invoices") for o in ("RECOVERED", "LOST")],
        *[money(F.sum(F.when(outcome == o, value).otherwise(0))).alias(f"{o.lower()}_amount_eur") for o in ("RECOVERED", "LOST")])

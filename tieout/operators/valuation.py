"""As-of valuation of financial events in EUR.

Each event takes the latest reference rate of its currency dated on or before
the event's UTC date, however old. Instead of a range join (events x earlier
rates, then a top-1), the small rate table is turned into a calendar: each rate
row is repeated for every day until the day before the next rate of its
currency, and the last rate of each currency runs to the last rate date of the
table. Event dates after that day are clamped to it. The as-of lookup is then an
equi-join on (currency, day) against a calendar whose size is days x currencies,
broadcast when a counted bound allows it, so the events are never shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions import days_between, money
from tieout.operators.staging import signed

# Largest calendar (days x currencies) that is broadcast; beyond it the lookup
# becomes a shuffled equi-join, which holds for any size.
CALENDAR_BROADCAST_ROWS = 2_000_000


def rate_calendar(staged_fx: DataFrame, table_end: date) -> DataFrame:
    """One row per (currency, day) from a currency's first rate date to ``table_end``, the
    last rate date of the table.

    Columns: currency, lookup_date, reference_fx_rate_date, reference_fx_rate.
    A repeated (rate_date, currency) keeps its largest rate.
    """
    rates = staged_fx.groupBy("currency", "rate_date").agg(F.max("eur_per_unit").alias("eur_per_unit"))
    by_currency = Window.partitionBy("currency").orderBy("rate_date")
    spans = rates.select(
        "currency",
        "rate_date",
        "eur_per_unit",
        F.coalesce(F.date_sub(F.lead("rate_date").over(by_currency), 1), F.lit(table_end.isoformat()).cast("date")
                   ).alias("valid_to"),
    )
    return spans.select(
        "currency",
        F.explode(F.sequence("rate_date", "valid_to")).alias("lookup_date"),
        F.col("rate_date").alias("reference_fx_rate_date"),
        F.col("eur_per_unit").alias("reference_fx_rate"),
    )


def calendar_bounds(staged_fx: DataFrame) -> tuple:
    """(last rate date, calendar row bound) from one small aggregate over the rate table."""
    row = staged_fx.agg(
        F.max("rate_date").alias("end"),
        F.min("rate_date").alias("start"),
        F.count_distinct("currency").alias("currencies"),
    ).first()
    if row is None or row["end"] is None:
        return None, 0
    days = (row["end"] - row["start"]).days + 1
    return row["end"], days * row["currencies"]


def value_events_asof(staged_events: DataFrame, staged_fx: DataFrame,
                      broadcast_rows: int = CALENDAR_BROADCAST_ROWS) -> DataFrame:
    """Adds reference_fx_rate, reference_fx_rate_date, reference_fx_age_days,
    event_amount_eur and signed_event_amount_eur to staged events.

    A NULL rate on the latest eligible row leaves the event unvalued (no fall-back
    to an older rate). Without any eligible row all rate columns are NULL.
    """
    end, bound = calendar_bounds(staged_fx)
    if end is None:
        end = date(1970, 1, 1)
        lookup = F.lit(None).cast("date")
    else:
        end_lit = F.lit(end.isoformat()).cast("date")
        lookup = F.when(F.col("event_date") > end_lit, end_lit).otherwise(F.col("event_date"))
    calendar = rate_calendar(staged_fx, end)
    if 0 < bound <= broadcast_rows:
        calendar = F.broadcast(calendar)
    ev = staged_events.withColumn("_lookup_date", lookup)
    joined = ev.join(
        calendar,
        (ev["currency"] == calendar["currency"]) & (ev["_lookup_date"] == calendar["lookup_date"]),
        "left",
    ).drop(calendar["currency"]).drop("lookup_date", "_lookup_date")
    eur = money(F.col("event_amount") * F.col("reference_fx_rate"))
    return joined.withColumns({
        "reference_fx_age_days": days_between(F.col("event_date"), F.col("reference_fx_rate_date")),
        "event_amount_eur": eur,
        "signed_event_amount_eur": signed(eur, F.col("event_type")),
    })

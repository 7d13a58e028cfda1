"""Payout batching and billing schedules against plain loops."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.tables import row
from tieout.operators.postings import batch_payouts, billing_schedule
from tieout.sources.tables import PRODUCTS, SUBSCRIPTIONS


def walk(daily: list[tuple[dt.date, int]]) -> list[tuple]:
    """Day by day: accumulate, close a payout whenever the accumulation is positive."""
    out, pending, acc = [], [], 0
    for day, net in sorted(daily):
        acc += net
        pending.append((day, net))
        if acc > 0:
            out += [(d, n, day, acc) for d, n in pending]
            pending, acc = [], 0
    return out + [(d, n, None, None) for d, n in pending]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-5000, 5000), min_size=1, max_size=40))
def test_batch_payouts_match_loop(spark, nets):
    start = dt.date(2025, 6, 1)
    daily = [(start + dt.timedelta(days=i), n) for i, n in enumerate(nets)]
    items = spark.createDataFrame([(d, n) for d, n in daily], "eligible_date date, net_eur_minor long")
    got = sorted(tuple(r) for r in batch_payouts(items).collect())
    assert got == walk(daily)


def step_dates(d0: dt.date, months: int, end: dt.date) -> list[tuple[int, dt.date]]:
    """Invoice dates by stepping from the previous date, clamping the day to the month."""
    out, d, k = [], d0, 0
    while d <= end:
        out.append((k, d))
        y, m = divmod(d.month - 1 + months, 12)
        year, month = d.year + y, m + 1
        d = dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))
        k += 1
    return out


def _schedule(spark, subs, products, start, end):
    s = spark.createDataFrame([tuple(r[c] for c in SUBSCRIPTIONS.column_names) for r in subs], SUBSCRIPTIONS.schema)
    p = spark.createDataFrame([tuple(r[c] for c in PRODUCTS.column_names) for r in products], PRODUCTS.schema)
    return sorted((r["subscription_id"], r["invoice_date"], r["cycle"]) for r in billing_schedule(s, p, start, end).collect())


def test_month_end_stays_clamped(spark):
    products = [row("products", product_id="P-M", billing_interval="MONTH")]
    subs = [row("subscriptions", subscription_id="S1", product_id="P-M", started_at=dt.datetime(2025, 1, 31, 10))]
    got = _schedule(spark, subs, products, dt.date(2025, 1, 1), dt.date(2025, 5, 31))
    assert [d for _, d, _ in got] == [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 28),
                                      dt.date(2025, 4, 28), dt.date(2025, 5, 28)]


def test_cancellation_day_is_kept_and_unknown_intervals_give_nothing(spark):
    products = [row("products", product_id="P-M", billing_interval="MONTH"),
                row("products", product_id="P-W", billing_interval="WEEK")]
    subs = [row("subscriptions", subscription_id="S1", product_id="P-M", started_at=dt.datetime(2025, 1, 15),
                cancelled_at=dt.datetime(2025, 3, 15, 23, 59)),
            row("subscriptions", subscription_id="S2", product_id="P-W", started_at=dt.datetime(2025, 1, 15)),
            row("subscriptions", subscription_id="S3", product_id="P-NONE", started_at=dt.datetime(2025, 1, 15)),
            row("subscriptions", subscription_id="S4", product_id="P-M", started_at=None)]
    got = _schedule(spark, subs, products, dt.date(2025, 1, 1), dt.date(2025, 12, 31))
    assert got == [("S1", dt.date(2025, 1, 15), 0), ("S1", dt.date(2025, 2, 15), 1), ("S1", dt.date(2025, 3, 15), 2)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(2023, 1, 1), dt.date(2026, 3, 1)), st.sampled_from(["MONTH", "YEAR"])),
                min_size=1, max_size=12))
def test_schedule_matches_stepping_loop(spark, starts):
    start, end = dt.date(2025, 1, 6), dt.date(2026, 1, 31)
    products = [row("products", product_id="P-MONTH", billing_interval="MONTH"),
                row("products", product_id="P-YEAR", billing_interval="YEAR")]
    subs = [row("subscriptions", subscription_id=f"S{i}", product_id=f"P-{iv}",
                started_at=dt.datetime(d.year, d.month, d.day, 12)) for i, (d, iv) in enumerate(starts)]
    expected = sorted(
        (f"S{i}", day, k) for i, (d, iv) in enumerate(starts)
        for k, day in step_dates(d, 1 if iv == "MONTH" else 12, end) if start <= day <= end)
    assert _schedule(spark, subs, products, start, end) == expected

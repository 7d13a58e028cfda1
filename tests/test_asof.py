"""The calendar equi-join gives the same as-of rate as a plain search of earlier rates."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.operators.staging import stage_fx_rates
from tieout.operators.valuation import value_events_asof

BASE = dt.date(2025, 1, 1)
CURRENCIES = ["USD", "GBP", "EUR", "XXX"]


def brute_force(rates: list[tuple], events: list[tuple]) -> dict:
    """Per event: (rate, rate date, EUR value) from the latest same-currency rate on or before it."""
    table = [(d, c, None if u in (None, 0) else (Decimal(1) / u).quantize(Decimal("1e-8"), ROUND_HALF_UP))
             for d, c, u in rates]
    table += [(d, "EUR", Decimal(1)) for d in {d for d, _, _ in rates}]
    out = {}
    for eid, ccy, day, minor in events:
        eligible = [r for r in table if r[1] == ccy and day is not None and r[0] <= day]
        if not eligible:
            out[eid] = (None, None, None)
            continue
        d, _, rate = max(eligible, key=lambda r: r[0])
        eur = None if rate is None or minor is None else (Decimal(minor) / 100 * rate).quantize(
            Decimal("0.01"), ROUND_HALF_UP)
        out[eid] = (rate, d, eur)
    return out


rate_rows = st.lists(
    st.tuples(st.integers(0, 40), st.sampled_from(["USD", "GBP"]),
              st.one_of(st.none(), st.just(Decimal(0)), st.decimals(Decimal("0.5"), Decimal("12"), places=8))),
    min_size=0, max_size=25, unique_by=lambda r: (r[0], r[1]))
event_rows = st.lists(
    st.tuples(st.sampled_from(CURRENCIES), st.one_of(st.none(), st.integers(-5, 60)),
              st.one_of(st.none(), st.integers(0, 10**7))),
    min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(rate_rows, event_rows)
def test_asof_matches_brute_force(spark, rates, events):
    loaded = dt.datetime(2025, 3, 1)
    rates = [(BASE + dt.timedelta(days=d), c, u) for d, c, u in rates]
    evs = [(f"E{i}", c, None if d is None else BASE + dt.timedelta(days=d), m) for i, (c, d, m) in enumerate(events)]
    fx = spark.createDataFrame([(d, c, u, loaded, "FX-1") for d, c, u in rates],
                               "rate_date date, currency string, units_per_eur decimal(18,8), _loaded_at timestamp, _batch_id string")
    ev = spark.createDataFrame(
        [(e, "CAPTURE", c, d, m, None if m is None else (Decimal(m) / 100).quantize(Decimal("0.01"))) for e, c, d, m in evs],
        "financial_event_id string, event_type string, currency string, event_date date, amount_minor long, "
        "event_amount decimal(18,2)")
    got = {r["financial_event_id"]: (r["reference_fx_rate"], r["reference_fx_rate_date"], r["event_amount_eur"])
           for r in value_events_asof(ev, stage_fx_rates(fx)).collect()}
    assert got == brute_force(rates, [(e, c, d, m) for e, c, d, m in evs])

"""Approximate delay percentiles land within the stated rank window of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tieout.plans import reporting
from tieout.plans.model import ReconciliationModel


def test_percentiles_within_rank_window(spark, small_dir):
    got = {(r["event_month"], r["currency"]): r for r in reporting.delay_percentiles(spark, small_dir).collect()}
    m = ReconciliationModel(spark, small_dir)
    settled = m.event_settlements.filter((F.col("settlement_count") == 1) & F.col("settlement_delay_days").isNotNull())
    groups: dict = {}
    for r in settled.select(F.trunc("event_date", "month").alias("m"), "currency", "settlement_delay_days").collect():
        groups.setdefault((r["m"], r["currency"]), []).append(r["settlement_delay_days"])
    assert set(got) == set(groups)
    for key, delays in groups.items():
        delays.sort()
        n = len(delays)
        row = got[key]
        assert row["settled_events"] == n and row["max_days"] == delays[-1]
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            exact_rank = q * n
            window = 0.01 * (n + 1)
            ranks = [i + 1 for i, d in enumerate(delays) if d == row[col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= math.ceil(window) + 1, (key, col)

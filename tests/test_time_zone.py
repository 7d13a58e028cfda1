"""Business dates are UTC dates whatever the session time zone."""

from __future__ import annotations

import pytest

from tests.helpers import compare
from tieout.plans import billing, billing_sql
from tieout.plans import reconciliation as rec
from tieout.plans import reconciliation_sql as rec_sql


@pytest.mark.parametrize("job,sql", [
    (rec.valued_events, rec_sql.VALUE_EVENTS_ASOF_SQL),
    (rec.missing_settlements, rec_sql.MISSING_SETTLEMENT_SQL),
    (billing.schedule, billing_sql.BILLING_SCHEDULE_SQL),
], ids=["valued_events", "missing_settlements", "schedule"])
def test_dates_do_not_follow_the_session_zone(spark, small_dir, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert compare(job(spark, small_dir), small_dir, sql) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

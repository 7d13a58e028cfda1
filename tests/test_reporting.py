"""The written report ties out with its marts, and a changed sheet does not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tieout.plans import reporting
from tieout.plans.model import ReconciliationModel
from tieout.session import new_run_dir


@pytest.fixture(scope="module")
def marts(spark, odd_dir):
    return reporting.build_marts(ReconciliationModel(spark, odd_dir), new_run_dir(spark, "marts"))[1]


def test_report_ties_out_with_its_marts(spark, marts):
    daily, exceptions = marts["finance_daily"], marts["exception_queue"]
    paths = reporting.write_report(daily, exceptions, new_run_dir(spark, "report"))
    rows = reporting.tie_out(spark, paths, daily, exceptions).collect()
    assert rows and all(r.passed for r in rows)


def test_an_altered_sheet_fails_the_tie_out(spark, marts):
    daily, exceptions = marts["finance_daily"], marts["exception_queue"]
    wrong = daily.withColumn("capture_count", F.col("capture_count") + 1)  # altered for the test
    paths = reporting.write_report(wrong, exceptions.limit(3), new_run_dir(spark, "report"))
    failed = {r["check"] for r in reporting.tie_out(spark, paths, daily, exceptions).collect() if not r.passed}
    assert {"daily_report.capture_count", "exception_report.rows"} <= failed and "daily_report.rows" not in failed


def test_a_changed_row_with_the_same_totals_fails_the_tie_out(spark, marts):
    daily, exceptions = marts["finance_daily"], marts["exception_queue"]
    wrong = daily.withColumn("currency", F.reverse("currency"))  # altered for the test
    paths = reporting.write_report(wrong, exceptions, new_run_dir(spark, "report"))
    assert [r["check"] for r in reporting.tie_out(spark, paths, daily, exceptions).collect() if not r.passed] == ["daily_report.content"]


def test_the_gate_judges_the_written_settlement_fact(spark, odd_dir, marts):
    flag = "is_bank_amount_within_tolerance"
    wrong = marts["settlement_reconciliation_fact"].withColumn(flag, ~F.coalesce(F.col(flag), F.lit(False)))  # falsified for the test
    m = ReconciliationModel(spark, odd_dir)
    m.materialize(("valued_events",))
    gate = reporting.structural_gate(m, marts | {"settlement_reconciliation_fact": wrong}).collect()
    assert [r["check"] for r in gate if not r.passed] == ["settlement_bank_flag"]


def test_a_load_with_rejected_batches_does_not_pass(spark, odd_dir):
    rows = reporting.nightly_reconciliation_run(spark, odd_dir).filter("step = 'load'").collect()
    assert rows and all(r.passed == (r.expected == "rejected batches 0") for r in rows)
    assert not all(r.passed for r in rows)

"""Physical plans: no Python UDFs, the as-of lookup is broadcast, scans are pruned."""

from __future__ import annotations

import re

import pytest

from tieout.plans import reconciliation as rec
from tieout.plans.model import ReconciliationModel


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [rec.exception_queue, rec.finance_daily_mart, rec.valued_events,
                                 rec.payment_reconciliation])
def test_no_python_udf(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_asof_lookup_is_a_broadcast_join(spark, small_dir):
    m = ReconciliationModel(spark, small_dir)
    text = plan_text(m.valued_events)
    assert "BroadcastHashJoin" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    m = ReconciliationModel(spark, small_dir)
    text = plan_text(m.ledger.select("source_reference", "posted_entry_count"))
    assert "account_name" not in text  # never needed by the ledger summary


JOBS = {
    "missing_capture": rec.missing_captures, "capture_amount_mismatch": rec.capture_amount_mismatches,
    "duplicate_capture": rec.duplicate_captures, "invalid_refund": rec.invalid_refunds, "over_refund": rec.over_refunds,
    "missing_settlement": rec.missing_settlements, "late_settlement": rec.late_settlements, "unmapped_product": rec.unmapped_products,
    "missing_event_posting": rec.missing_event_postings, "event_ledger_mismatch": rec.event_ledger_mismatches,
    "unbalanced_event_journal": rec.unbalanced_event_journals, "settlement_total_mismatch": rec.settlement_total_mismatches,
    "missing_bank_receipt": rec.missing_bank_receipts, "bank_amount_mismatch": rec.bank_amount_mismatches,
    "missing_settlement_posting": rec.missing_settlement_postings, "settlement_ledger_mismatch": rec.settlement_ledger_mismatches,
    "unbalanced_settlement_journal": rec.unbalanced_settlement_journals, "missing_fx_rate": rec.missing_fx_rates,
    "fx_rate_outlier": rec.fx_rate_outliers,
}


@pytest.mark.parametrize("name", rec.CONTROL_READS)
def test_a_control_scans_only_its_own_tables(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    scanned = {path.rsplit("/", 1)[-1].removesuffix(".parquet") for path in df.inputFiles()}
    in_plan = set(re.findall(r"/(\w+)\.parquet", plan_text(df)))
    assert in_plan == set(rec.CONTROL_READS[name]) == scanned


def test_event_context_reads_no_payment_attempts(spark, small_dir):
    m = ReconciliationModel(spark, small_dir)
    assert not any("payment_attempts" in path for path in m.event_base.inputFiles())


def test_marts_continue_from_the_written_event_context(spark, small_dir):
    m = ReconciliationModel(spark, small_dir)
    m.materialize(rec.MART_HUBS)
    for relation in (m.invoice_summary, m.exceptions, m.finance_daily):
        assert not any(t in path for path in relation.inputFiles() for t in ("financial_events.parquet", "journal_lines.parquet"))

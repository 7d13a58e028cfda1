"""Results without a stated form are checked against each other: the exception queue is the
union of the controls, and the daily mart conserves counts and amounts."""

from __future__ import annotations

import copy

import pytest
from pyspark.sql import functions as F

from tieout.operators import controls as C
from tieout.operators import quality as Q
from tieout.plans import checks
from tieout.plans.model import ReconciliationModel


@pytest.fixture(scope="module", params=["small", "odd"])
def model(request, spark, small_dir, odd_dir):
    m = ReconciliationModel(spark, small_dir if request.param == "small" else odd_dir)
    m.materialize(("valued_events", "event_base"))
    return m


def test_queue_is_the_union_of_controls(model):
    queue = model.exceptions.select("exception_code", "entity_type", "entity_id", "exception_amount_eur").collect()
    expected = []
    for make in (C.invoice_controls, C.event_controls, C.settlement_controls):
        for ctl in make(model.policy):
            expected += model.control(ctl.name, ["exception_code", "entity_type", "entity_id", "exception_amount_eur"]).collect()
    assert sorted(map(tuple, queue)) == sorted(map(tuple, expected))


def test_exception_ids_are_unique_and_policy_holds(model):
    ex = model.exceptions
    assert ex.count() == ex.select("exception_id").distinct().count()
    assert Q.check_exception_policy(ex, C.exception_codes(), model.policy).count() == 0


def test_daily_mart_conserves_and_formulas_hold(model):
    rows = Q.scalar_checks(checks.conservation_checks(model)).collect()
    assert all(r["passed"] for r in rows), rows
    inv = Q.check_invariants(checks.invariant_rules(model)).filter(F.col("violations") > 0).collect()
    assert inv == []


@pytest.mark.parametrize("rule,fact,flag", [
    ("fx_outlier_flag", "payment_fact", "is_fx_rate_outlier"),
    ("payment_ledger_flag", "payment_fact", "is_ledger_amount_within_tolerance"),
    ("settlement_totals_flag", "settlement_fact", "is_settlement_total_within_tolerance"),
    ("settlement_bank_flag", "settlement_fact", "is_bank_amount_within_tolerance"),
    ("settlement_ledger_flag", "settlement_fact", "is_ledger_amount_within_tolerance"),
    ("settlement_journal_flag", "settlement_fact", "is_journal_balanced_within_tolerance"),
])
def test_a_falsified_flag_is_reported(model, rule, fact, flag):
    wrong = copy.copy(model)
    # Falsified for the test: true becomes false, false and NULL become true.
    wrong.__dict__[fact] = getattr(model, fact).withColumn(flag, ~F.coalesce(F.col(flag), F.lit(False)))
    rules = [r for r in checks.invariant_rules(wrong) if r[0].endswith("_flag")]
    rows = {r.rule: r for r in Q.check_invariants(rules).collect()}
    assert rows[rule].violations == rows[rule].checked_rows > 0
    assert not any(r.violations for name, r in rows.items() if name != rule)


def test_every_capture_is_classified_once(model):
    classified = model.classified
    assert classified.count() == model.payment_fact.count()
    statuses = {r[0] for r in classified.select("capture_reconciliation_status").distinct().collect()}
    assert statuses <= {"RECONCILED", "PENDING", "OPEN_BREAK", "EXCLUDED"}

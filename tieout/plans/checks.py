"""Quality-check jobs over a folder of delivered source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions import dec
from tieout.operators import quality as Q
from tieout.operators.controls import exception_codes
from tieout.plans.model import ReconciliationModel
from tieout.policy import DEFAULT_POLICY, Policy
from tieout.sources import SOURCE_TABLES, SPECS, SourceSet

# Columns that may be NULL in an otherwise complete source row.
OPTIONAL_COLUMNS = {
    "subscriptions": ("cancelled_at",),
    "payment_attempts": ("failure_code", "provider_transaction_id"),
    "financial_events": ("payment_attempt_id", "original_capture_id"),
    "settlements": ("bank_reference",),
}

CURRENCIES = ("EUR", "USD", "GBP", "PLN", "SEK")
RATE_CURRENCIES = ("USD", "GBP", "PLN", "SEK")
# Controlled vocabularies per table and column, matched exactly.
VOCABULARIES: dict[str, dict[str, tuple[str, ...]]] = {
    "products": {
        "currency": CURRENCIES,
        "product_family": ("CORE_SECURITY", "PRIVACY", "IDENTITY", "CONNECTIVITY"),
        "billing_interval": ("MONTH", "YEAR"),
    },
    "subscriptions": {"subscription_status": ("ACTIVE", "PAST_DUE", "CANCELLED")},
    "invoices": {"currency": CURRENCIES, "invoice_status": ("OPEN", "PAID", "VOID", "UNCOLLECTIBLE")},
    "payment_attempts": {
        "currency": CURRENCIES,
        "status": ("SUCCEEDED", "DECLINED", "CANCELLED"),
        "payment_method_type": ("CARD", "PAYPAL", "APPLE_PAY", "GOOGLE_PAY"),
    },
    "financial_events": {"currency": CURRENCIES, "event_type": ("CAPTURE", "REFUND", "CHARGEBACK")},
    "settlements": {"settlement_currency": CURRENCIES, "status": ("PENDING", "PAID", "FAILED")},
    "settlement_items": {"transaction_currency": CURRENCIES},
    "statement_transactions": {
        "currency": CURRENCIES, "direction": ("CREDIT", "DEBIT"), "status": ("BOOKED", "PENDING"),
    },
    "journal_lines": {
        "journal_status": ("POSTED", "DRAFT", "REVERSED"),
        "source_reference_type": ("FINANCIAL_EVENT", "SETTLEMENT"),
    },
    "fx_rates": {"currency": RATE_CURRENCIES},
}

# Freshness limits in hours (warn, error) per table, by source system.
FRESHNESS_LIMITS = {
    "payment_attempts": (6, 12), "financial_events": (6, 12), "settlements": (6, 12), "settlement_items": (6, 12),
    "products": (26, 48), "subscriptions": (26, 48), "invoices": (26, 48),
    "statement_transactions": (26, 48), "journal_lines": (26, 48),
    "fx_rates": (72, 120),
}
FRESHNESS_CHECK_TIME = datetime(2026, 2, 14, 12, 0, 0)

ALL_TABLES = [s.name for s in SOURCE_TABLES] + ["fx_rates"]


def _fanned(spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY) -> ReconciliationModel:
    """A model whose valued events are written once, for checks over the exception queue
    or the daily mart, which read them along many paths."""
    m = ReconciliationModel(spark, source_dir, policy)
    m.materialize(("valued_events",))
    return m


def _built(spark: SparkSession, source_dir: str) -> ReconciliationModel:
    """A model whose event context, settlement fact, exceptions and daily mart are written once, for
    checks that hold them against each other. The payment fact is a plain selection of the event context."""
    m = ReconciliationModel(spark, source_dir)
    m.materialize(("valued_events", "ledger", "event_base", "settlement_fact", "exceptions", "finance_daily"))
    return m


def _table_rows(sources: SourceSet, name: str) -> DataFrame:
    """Current rows of a source table; every row of the rate table."""
    return sources.fx_rates if name == "fx_rates" else sources.current(name)


def not_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts in every required column of the current source tables and the rate table."""
    sources = SourceSet(spark, source_dir)
    return Q.union_all(
        Q.check_not_null(_table_rows(sources, t), t,
                         [c for c in SPECS[t].column_names if c not in OPTIONAL_COLUMNS.get(t, ())])
        for t in ALL_TABLES)


def repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys in delivered rows (and within deliveries), rates and manifests."""
    sources = SourceSet(spark, source_dir)
    parts = []
    for s in SOURCE_TABLES:
        parts.append(Q.check_unique(sources.raw(s.name), s.name, [s.key]))
        parts.append(Q.check_unique(sources.raw(s.name), s.name, [s.key, "_batch_id"]))
    parts.append(Q.check_unique(sources.fx_rates, "fx_rates", ["rate_date", "currency"]))
    parts.append(Q.check_unique(sources.manifests, "load_manifests", ["batch_id"]))
    return Q.union_all(parts)


def unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the controlled vocabularies, with their row counts."""
    sources = SourceSet(spark, source_dir)
    return Q.union_all(Q.check_accepted_values(_table_rows(sources, t), t, VOCABULARIES[t]) for t in VOCABULARIES)


def freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness of each table's latest load against its source system's limits."""
    sources = SourceSet(spark, source_dir)
    return Q.union_all(
        Q.check_freshness(sources.raw(t), t, FRESHNESS_CHECK_TIME, *FRESHNESS_LIMITS[t]) for t in ALL_TABLES)


def preserved_keys(spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keys lost, invented or duplicated by the matching steps."""
    m = ReconciliationModel(spark, source_dir, policy)
    events = m.sources.current("financial_events")
    captures = events.filter(F.col("event_type") == "CAPTURE").select("financial_event_id")
    return Q.union_all([
        Q.check_keys_preserved("capture_lifecycle", captures, m.lifecycle.select("capture_id")),
        Q.check_keys_preserved("invoice_payment_summary", m.sources.current("invoices").select("invoice_id"),
                               m.invoice_summary.select("invoice_id")),
        Q.check_keys_preserved("event_settlement_mapping", events.select("financial_event_id"),
                               m.event_settlements.select("financial_event_id")),
        Q.check_keys_preserved("event_accounting_context", events.select("financial_event_id"),
                               m.event_ledger.select("financial_event_id")),
        Q.check_keys_preserved("settlement_bank_context", m.sources.current("settlements").select("settlement_id"),
                               m.settlement_bank.select("settlement_id")),
    ])


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered, current and staged rows per table; staging keeps the source grain."""
    m = ReconciliationModel(spark, source_dir)
    staged = {
        "products": m.products, "subscriptions": m.subscriptions, "invoices": m.invoices,
        "payment_attempts": m.attempts, "financial_events": m.events, "settlements": m.settlements,
        "settlement_items": m.items, "statement_transactions": m.bank, "journal_lines": m.journal_lines,
    }
    parts = [Q.row_count_parity(s.name, m.sources.raw(s.name), m.sources.current(s.name), staged[s.name])
             for s in SOURCE_TABLES]
    parts.append(Q.fx_row_count_parity(m.sources.fx_rates, m.fx))
    return Q.union_all(parts)


def invariant_rules(m: ReconciliationModel) -> list:
    """Row formulas of derived tables, each as (rule, table, violation predicate, rows covered)."""
    ev, fx, life, ent = m.events, m.fx, m.lifecycle, m.entries
    pf, sf, daily = m.payment_fact, m.settlement_fact, m.finance_daily
    t = F.col("event_type")
    tol = dec(m.policy.tolerance)
    one_settlement_posting = F.col("posted_journal_entry_count") == 1
    expected_sign = (
        F.when(t == "CAPTURE", F.col("event_amount"))
        .when(t.isin("REFUND", "CHARGEBACK"), -F.col("event_amount"))
    )
    status_counts = (F.col("reconciled_capture_count") + F.col("pending_capture_count")
                     + F.col("open_break_capture_count") + F.col("excluded_capture_count"))
    status_amounts = (F.col("reconciled_capture_amount_eur") + F.col("pending_capture_amount_eur")
                      + F.col("open_break_capture_amount_eur") + F.col("excluded_capture_amount_eur"))
    rate = F.col("amount_reconciliation_rate")
    recomputed_rate = F.when(F.col("valued_capture_amount_eur") != 0,
                             (F.col("reconciled_capture_amount_eur") / F.col("valued_capture_amount_eur")).cast("decimal(18,6)"))
    rules = [
        ("event_signs", ev, Q.differs(F.col("signed_event_amount"), expected_sign)),
        ("fx_orientation", fx,
         F.abs(F.col("eur_per_unit") * F.col("units_per_eur") - 1) > F.lit("0.000001").cast("decimal(18,8)"), F.col("eur_per_unit").isNotNull()),
        ("net_capture", life, Q.differs(F.col("net_capture_amount"),
                                        F.col("capture_amount") - F.col("refund_amount") - F.col("chargeback_amount"))),
        ("net_capture_eur", life, Q.differs(
            F.col("net_capture_amount_eur"),
            F.col("capture_amount_eur") - F.col("refund_amount_eur") - F.col("chargeback_amount_eur"))),
        ("journal_difference", ent, Q.differs(F.col("difference"), F.col("total_debit") - F.col("total_credit"))),
        ("capture_difference", pf,
         Q.differs(F.col("capture_minus_invoice_amount"), F.col("capture_amount") - F.col("invoice_total_amount")),
         F.col("capture_currency") == F.col("invoice_currency")),
        ("fx_outlier_flag", pf, Q.differs(F.col("is_fx_rate_outlier"),
                                          F.abs(F.col("psp_fx_rate_variance_ratio")) > dec(m.policy.fx_outlier_ratio, "decimal(18,8)"))),
        ("settlement_totals_flag", sf, Q.differs(
            F.col("is_settlement_total_within_tolerance"),
            F.when(F.col("gross_amount").isNotNull() & F.col("fee_amount").isNotNull() & F.col("net_payout_amount").isNotNull(),
                   (F.abs(F.col("gross_difference")) <= tol) & (F.abs(F.col("fee_difference")) <= tol)
                   & (F.abs(F.col("net_difference")) <= tol)))),
        # A capture's fact names its posted entry only if there is exactly one.
        ("payment_ledger_flag", pf, Q.differs(
            F.col("is_ledger_amount_within_tolerance"),
            F.when(F.col("posted_journal_entry_id").isNotNull() & F.col("capture_amount_eur").isNotNull(),
                   (F.abs(F.col("ledger_debit_minus_expected_amount_eur")) <= tol)
                   & (F.abs(F.col("ledger_credit_minus_expected_amount_eur")) <= tol)))),
        ("settlement_bank_flag", sf, Q.differs(
            F.col("is_bank_amount_within_tolerance"),
            F.when((F.col("eligible_count") == 1) & F.col("bank_amount").isNotNull(),
                   F.abs(F.col("bank_amount") - F.col("net_payout_amount")) <= tol))),
        ("settlement_ledger_flag", sf, Q.differs(
            F.col("is_ledger_amount_within_tolerance"),
            F.when(one_settlement_posting, (F.abs(F.col("ledger_bank_minus_net_payout_eur")) <= tol)
                   & (F.abs(F.col("ledger_fee_minus_fee_eur")) <= tol)
                   & (F.abs(F.col("ledger_clearing_minus_gross_eur")) <= tol)))),
        ("settlement_journal_flag", sf, Q.differs(
            F.col("is_journal_balanced_within_tolerance"),
            F.when(one_settlement_posting, F.abs(F.col("posted_journal_balance_difference_eur")) <= tol))),
        ("daily_status_counts", daily, status_counts != F.col("capture_count")),
        ("daily_status_amounts", daily, status_amounts != F.col("valued_capture_amount_eur")),
        ("reconciliation_rate_formula", daily, Q.differs(rate, recomputed_rate)),
        ("reconciliation_rate_range", daily, (rate < 0) | (rate > 1), rate.isNotNull()),
    ]
    return [(*rule, None)[:4] for rule in rules]


def invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed row formulas: violations per rule (0 everywhere for a consistent build)."""
    return Q.check_invariants(invariant_rules(_built(spark, source_dir)))


def asof_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events valued at a future rate or skipping a later eligible rate (none when correct)."""
    m = ReconciliationModel(spark, source_dir)
    return Q.check_asof(m.valued_events, m.fx)


def exception_policy_violations(spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exceptions whose status, severity, age or amount break the policy (none when correct)."""
    return Q.check_exception_policy(_fanned(spark, source_dir, policy).exceptions, exception_codes(), policy)


def conservation_checks(m: ReconciliationModel) -> list:
    as_of = F.lit(m.policy.as_of.isoformat()).cast("date")
    daily = m.finance_daily
    return [
        # Counted before any join, so an invoice that the payment summary loses or repeats is noticed too.
        ("invoice_count", m.invoices.filter(F.col("invoice_date") <= as_of), F.lit(1),
         daily, F.col("invoice_count"), None),
        ("capture_count", m.payment_fact.filter(F.col("capture_date") <= as_of), F.lit(1),
         daily, F.col("capture_count"), None),
        ("exception_count", m.exceptions.filter(F.col("business_date") <= as_of), F.lit(1),
         daily, F.col("exception_count"), None),
        ("valued_capture_amount_eur", m.payment_fact.filter(F.col("capture_date") <= as_of),
         F.col("capture_amount_eur"), daily, F.col("valued_capture_amount_eur"), m.policy.tolerance),
    ]


def conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice, capture and exception counts and valued EUR carried into the daily mart."""
    return Q.scalar_checks(conservation_checks(_built(spark, source_dir)))


def clean_close_checks(m: ReconciliationModel) -> list:
    # The event context and the settlement fact hold every event and settlement with all their matches.
    ev, sf, pf = m.event_base, m.settlement_fact, m.payment_fact
    zero = F.lit(0).cast("decimal(18,2)")
    checks = [
        ("event_has_one_settlement", ev, F.col("settlement_count") == 1),
        ("event_has_one_posting", ev, F.col("posted_entry_count") == 1),
        ("paid_settlement_has_one_receipt", sf, F.col("eligible_count") == 1, F.col("status") == "PAID"),
        ("settlement_header_matches_items", sf,
         (F.col("gross_difference") == zero) & (F.col("fee_difference") == zero) & (F.col("net_difference") == zero)),
        ("bank_matches_payout", sf, F.col("bank_difference") == zero, F.col("status") == "PAID"),
        ("settlement_ledger_matches", sf, (F.col("ledger_bank_minus_net_payout_eur") == zero)
         & (F.col("ledger_fee_minus_fee_eur") == zero) & (F.col("ledger_clearing_minus_gross_eur") == zero)),
        ("settlement_flags_pass", sf, F.col("is_settlement_total_within_tolerance") & F.col("is_bank_amount_within_tolerance")
         & F.col("is_ledger_amount_within_tolerance") & F.col("is_journal_balanced_within_tolerance")),
        ("payment_flags_pass", pf, F.col("capture_amount_matches_invoice") & ~F.col("is_fx_rate_outlier")
         & F.col("is_ledger_amount_within_tolerance") & F.col("is_journal_balanced_within_tolerance")),
        ("capture_valued", pf, F.col("capture_amount_eur").isNotNull()),
        ("no_exceptions", m.exceptions, F.lit(False)),
        ("daily_rate_is_one", m.finance_daily, F.col("amount_reconciliation_rate") == F.lit(1).cast("decimal(18,6)"), F.col("capture_count") > 0),
    ]
    return [(*check, None)[:4] for check in checks]


def clean_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """The publication gate of a clean close: every check must pass (NULL fails)."""
    return Q.gate_checks(clean_close_checks(_built(spark, source_dir)))


def coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which exception codes fired, which expected codes never did, and unexpected ones."""
    return Q.control_coverage(spark, _fanned(spark, source_dir).exceptions, exception_codes())


__all__ = [
    "asof_violations", "clean_close", "conservation", "coverage", "exception_policy_violations",
    "freshness", "invariants", "not_null_counts", "preserved_keys", "repeated_keys", "row_counts",
    "unaccepted_values",
]

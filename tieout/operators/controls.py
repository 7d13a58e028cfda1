"""Reconciliation controls and the exception queue.

A control is a predicate over one row of a base table (an invoice, an event or a
settlement, each already joined to everything the controls need) plus the values
of the exception row it emits. One control alone is a ``filter`` and a
``select``; the exception queue evaluates all controls of a base in one pass,
``inline(filter(array(when(fires, row), ...)))``, so each base is read once
however many controls look at it.

Every exception has the same twenty columns. ``exception_id`` is
``code:entity_type:entity_id``. Entities dated after the as-of date are not
judged; late settlement is cut on the settlement's date instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions import date_lit, days_between, dec, money
from tieout.policy import DEFAULT_POLICY, Policy

EXCEPTION_SCHEMA: list[tuple[str, str]] = [
    ("exception_id", "string"),
    ("exception_code", "string"),
    ("exception_status", "string"),
    ("severity", "string"),
    ("entity_type", "string"),
    ("entity_id", "string"),
    ("business_date", "date"),
    ("as_of_date", "date"),
    ("product_id", "string"),
    ("product_name", "string"),
    ("product_family", "string"),
    ("currency", "string"),
    ("exception_amount_eur", "decimal(18,2)"),
    ("age_days", "int"),
    ("observed_amount_eur", "decimal(18,2)"),
    ("expected_amount_eur", "decimal(18,2)"),
    ("difference_amount_eur", "decimal(18,2)"),
    ("control_source", "string"),
    ("_loaded_at", "timestamp"),
    ("_batch_id", "string"),
]
EXCEPTION_COLUMNS = [c for c, _ in EXCEPTION_SCHEMA]

@dataclass(frozen=True)
class Control:
    name: str
    code: str
    entity_type: str
    fires: Column
    values: dict[str, Column] = field(default_factory=dict)
    extras: dict[str, Column] = field(default_factory=dict)


# Columns every base provides, by entity type.
def _entity_defaults(entity_type: str) -> dict[str, Column]:
    if entity_type == "INVOICE":
        return {
            "entity_id": F.col("invoice_id"), "business_date": F.col("invoice_date"),
            "product_id": F.col("product_id"), "product_name": F.col("product_name"),
            "product_family": F.col("product_family"), "currency": F.col("currency"),
        }
    if entity_type in ("FINANCIAL_EVENT", "CAPTURE"):
        return {
            "entity_id": F.col("financial_event_id"), "business_date": F.col("event_date"),
            "product_id": F.col("product_id"), "product_name": F.col("product_name"),
            "product_family": F.col("product_family"), "currency": F.col("currency"),
        }
    return {
        "entity_id": F.col("settlement_id"), "business_date": F.col("settlement_date"),
        "product_id": F.lit(None), "product_name": F.lit(None),
        "product_family": F.lit(None), "currency": F.col("settlement_currency"),
    }


def _row_values(ctl: Control, p: Policy) -> dict[str, Column]:
    base = _entity_defaults(ctl.entity_type)
    vals: dict[str, Column] = {
        "exception_code": F.lit(ctl.code),
        "exception_status": F.lit("OPEN_BREAK"),
        "severity": F.lit("CRITICAL"),
        "entity_type": F.lit(ctl.entity_type),
        "as_of_date": date_lit(p.as_of),
        "control_source": F.lit(ctl.name),
        "_loaded_at": F.col("_loaded_at"),
        "_batch_id": F.col("_batch_id"),
        **base,
        **ctl.values,
    }
    vals["exception_id"] = F.concat_ws(":", F.lit(ctl.code), F.lit(ctl.entity_type), vals["entity_id"])
    return {c: vals.get(c, F.lit(None)).cast(t).alias(c) for c, t in EXCEPTION_SCHEMA}


def apply_control(base: DataFrame, ctl: Control, columns: list[str], p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exceptions of one control: the base rows where it fires, with the named columns of the
    exception schema and of the control's own details. The base needs only what these use."""
    values = _row_values(ctl, p) | {name: c.alias(name) for name, c in ctl.extras.items()}
    return base.filter(F.coalesce(ctl.fires, F.lit(False))).select(*[values[c] for c in columns])


def run_controls(base: DataFrame, ctls: list[Control], p: Policy = DEFAULT_POLICY) -> DataFrame:
    """All exceptions of several controls over one base, in a single pass over it."""
    rows = [F.when(F.coalesce(c.fires, F.lit(False)), F.struct(*_row_values(c, p).values())) for c in ctls]
    hits = F.filter(F.array(*rows), lambda r: r.isNotNull())
    return base.select(F.inline(hits))


# ---------------------------------------------------------------- invoice controls

def _is_eur(c: str = "currency") -> Column:
    return F.col(c) == "EUR"


def invoice_controls(p: Policy = DEFAULT_POLICY) -> list[Control]:
    """Controls over invoices with their payment summary and product (see ``invoice_context``)."""
    on_time = F.col("invoice_date") <= date_lit(p.as_of)
    eur = _is_eur()
    total = F.col("total_amount")
    return [
        Control(
            "missing_capture", "MISSING_CAPTURE", "INVOICE",
            on_time & (F.col("capture_count") == 0)
            & ((F.col("invoice_status") == "PAID") | (F.col("succeeded_attempt_count") > 0)),
            {
                "exception_amount_eur": F.when(eur, F.abs(total)),
                "observed_amount_eur": F.when(eur, F.lit(0)),
                "expected_amount_eur": F.when(eur, total),
                "difference_amount_eur": F.when(eur, -total),
            },
        ),
        Control(
            "duplicate_capture", "DUPLICATE_CAPTURE", "INVOICE",
            on_time & (F.col("capture_count") > 1),
            {
                "exception_amount_eur": F.coalesce(F.abs(F.col("captured_amount_eur")),
                                                   F.when(eur, F.abs(F.col("captured_amount")))),
                "observed_amount_eur": F.when(eur, F.col("captured_amount")),
                "expected_amount_eur": F.when(eur, total),
                "difference_amount_eur": F.when(eur, F.col("captured_amount") - total),
            },
            {"capture_count": F.col("capture_count")},
        ),
        Control(
            "unmapped_product", "UNMAPPED_PRODUCT", "INVOICE",
            on_time & F.col("product_id").isNotNull() & ~F.col("is_product_mapped"),
            {
                "severity": F.lit("WARNING"),
                "exception_amount_eur": F.when(
                    (F.col("capture_count") > 0) & F.col("captured_amount_eur").isNotNull(),
                    F.abs(F.col("captured_amount_eur")),
                ).otherwise(F.when(eur, F.abs(total))),
            },
        ),
    ]


# ---------------------------------------------------------------- event controls

def event_controls(p: Policy = DEFAULT_POLICY) -> list[Control]:
    """Controls over financial events with their valuation, settlement, ledger, lifecycle
    and invoice context (see ``event_context``)."""
    as_of = date_lit(p.as_of)
    on_time = F.col("event_date") <= as_of
    t = F.col("event_type")
    eur_value = F.col("event_amount_eur")
    tol = dec(p.tolerance)
    rate = F.col("reference_fx_rate")
    both_ccy = F.col("currency").isNotNull() & F.col("invoice_currency").isNotNull()
    amount_match = F.when(both_ccy & (F.col("currency") != F.col("invoice_currency")), F.lit(False)).otherwise(
        F.col("amount_minor") == F.col("invoice_total_minor"))
    same_ccy_rate = (F.col("currency") == F.col("invoice_currency")) & rate.isNotNull()
    capture_diff = money((F.col("event_amount") - F.col("invoice_total_amount")) * rate)
    age = days_between(as_of, F.col("event_date"))
    pending = age <= p.settlement_window_days
    debit_gap = F.col("ledger_debit_minus_expected_amount_eur")
    credit_gap = F.col("ledger_credit_minus_expected_amount_eur")
    balance = F.col("posted_journal_balance_difference_eur")
    one_posted = F.col("posted_entry_count") == 1
    ratio = F.col("psp_fx_rate_variance_ratio")
    refund_eur_diff = F.col("refund_amount_eur") - eur_value
    return [
        Control(
            "capture_amount_mismatch", "CAPTURE_AMOUNT_MISMATCH", "CAPTURE",
            (t == "CAPTURE") & F.col("has_invoice") & on_time & (amount_match == F.lit(False)),
            {
                "observed_amount_eur": eur_value,
                "expected_amount_eur": F.when(same_ccy_rate, money(F.col("invoice_total_amount") * rate)),
                "difference_amount_eur": F.when(same_ccy_rate, capture_diff),
                "exception_amount_eur": F.when(same_ccy_rate, F.abs(capture_diff)),
            },
        ),
        Control(
            "invalid_refund", "INVALID_REFUND", "FINANCIAL_EVENT",
            (t == "REFUND") & on_time & ~F.col("original_capture_known"),
            {
                "exception_amount_eur": F.abs(eur_value),
                "observed_amount_eur": eur_value,
                "expected_amount_eur": F.lit(0),
                "difference_amount_eur": eur_value,
            },
        ),
        Control(
            "over_refund", "OVER_REFUND", "CAPTURE",
            (t == "CAPTURE") & on_time & (F.col("refund_amount") > F.col("event_amount")),
            {
                "observed_amount_eur": F.col("refund_amount_eur"),
                "expected_amount_eur": eur_value,
                "difference_amount_eur": refund_eur_diff,
                "exception_amount_eur": F.abs(refund_eur_diff),
            },
        ),
        Control(
            "missing_settlement", "MISSING_SETTLEMENT", "FINANCIAL_EVENT",
            on_time & (F.col("settlement_count") == 0),
            {
                "exception_status": F.when(pending, F.lit("PENDING")).otherwise(F.lit("OPEN_BREAK")),
                "severity": F.when(pending, F.lit("INFO")).otherwise(F.lit("CRITICAL")),
                "age_days": age,
                "exception_amount_eur": F.abs(eur_value),
            },
        ),
        Control(
            "late_settlement", "LATE_SETTLEMENT", "FINANCIAL_EVENT",
            (F.col("settlement_count") == 1) & (F.col("settlement_date") <= as_of)
            & (F.col("settlement_delay_days") > p.settlement_window_days),
            {
                "exception_status": F.lit("RESOLVED"),
                "severity": F.lit("WARNING"),
                "age_days": F.col("settlement_delay_days"),
                "exception_amount_eur": F.abs(eur_value),
            },
        ),
        Control(
            "missing_event_posting", "MISSING_LEDGER_POSTING", "FINANCIAL_EVENT",
            on_time & (F.col("posted_entry_count") == 0),
            {"exception_amount_eur": F.abs(eur_value), "expected_amount_eur": eur_value},
        ),
        Control(
            "event_ledger_mismatch", "LEDGER_AMOUNT_MISMATCH", "FINANCIAL_EVENT",
            on_time & one_posted & ((F.abs(debit_gap) > tol) | (F.abs(credit_gap) > tol)),
            {"exception_amount_eur": F.greatest(F.abs(debit_gap), F.abs(credit_gap)), "expected_amount_eur": eur_value},
        ),
        Control(
            "unbalanced_event_journal", "UNBALANCED_JOURNAL", "FINANCIAL_EVENT",
            on_time & one_posted & (F.abs(balance) > tol),
            {"difference_amount_eur": balance, "exception_amount_eur": F.abs(balance)},
        ),
        Control(
            "missing_fx_rate", "MISSING_FX_RATE", "FINANCIAL_EVENT",
            on_time & rate.isNull(),
        ),
        Control(
            "fx_rate_outlier", "FX_RATE_OUTLIER", "FINANCIAL_EVENT",
            on_time & (F.abs(ratio) > dec(p.fx_outlier_ratio, "decimal(18,8)")),
            {"severity": F.lit("WARNING"), "exception_amount_eur": money(F.abs(eur_value * ratio))},
            {"variance_ratio": ratio},
        ),
    ]


# ---------------------------------------------------------------- settlement controls

def settlement_controls(p: Policy = DEFAULT_POLICY) -> list[Control]:
    """Controls over settlements with their items, bank receipt and ledger (``settlement_fact``)."""
    as_of = date_lit(p.as_of)
    on_time = F.col("settlement_date") <= as_of
    age = days_between(as_of, F.col("settlement_date"))
    pending = age <= p.bank_window_days
    net, gross = F.col("net_payout_amount"), F.col("gross_amount")
    balance = F.col("posted_journal_balance_difference_eur")
    false = F.lit(False)
    return [
        Control(
            "settlement_total_mismatch", "SETTLEMENT_TOTAL_MISMATCH", "SETTLEMENT",
            on_time & (F.col("is_settlement_total_within_tolerance") == false),
            {"exception_amount_eur": F.greatest(F.abs(F.col("gross_difference")), F.abs(F.col("fee_difference")),
                                                F.abs(F.col("net_difference")))},
        ),
        Control(
            "missing_bank_receipt", "MISSING_BANK_RECEIPT", "SETTLEMENT",
            on_time & (F.col("status") == "PAID") & (F.col("eligible_count") == 0),
            {
                "exception_status": F.when(pending, F.lit("PENDING")).otherwise(F.lit("OPEN_BREAK")),
                "severity": F.when(pending, F.lit("INFO")).otherwise(F.lit("CRITICAL")),
                "age_days": age,
                "expected_amount_eur": net,
                "exception_amount_eur": F.abs(net),
            },
        ),
        Control(
            "bank_amount_mismatch", "BANK_AMOUNT_MISMATCH", "SETTLEMENT",
            on_time & (F.col("is_bank_amount_within_tolerance") == false),
            {
                "age_days": F.col("bank_delay_days"),
                "observed_amount_eur": F.col("bank_amount"),
                "expected_amount_eur": net,
                "difference_amount_eur": F.col("bank_difference"),
                "exception_amount_eur": F.abs(F.col("bank_difference")),
            },
        ),
        Control(
            "missing_settlement_posting", "MISSING_LEDGER_POSTING", "SETTLEMENT",
            on_time & (F.col("posted_journal_entry_count") == 0),
            {"expected_amount_eur": gross, "exception_amount_eur": F.abs(gross)},
        ),
        Control(
            "settlement_ledger_mismatch", "LEDGER_AMOUNT_MISMATCH", "SETTLEMENT",
            on_time & (F.col("is_ledger_amount_within_tolerance") == false),
            {"exception_amount_eur": F.greatest(F.abs(F.col("ledger_bank_minus_net_payout_eur")),
                                                F.abs(F.col("ledger_fee_minus_fee_eur")),
                                                F.abs(F.col("ledger_clearing_minus_gross_eur")))},
        ),
        Control(
            "unbalanced_settlement_journal", "UNBALANCED_JOURNAL", "SETTLEMENT",
            on_time & (F.col("is_journal_balanced_within_tolerance") == false),
            {"difference_amount_eur": balance, "exception_amount_eur": F.abs(balance)},
        ),
    ]


CONTROLS_BY_BASE = {"invoice": invoice_controls, "event": event_controls, "settlement": settlement_controls}


def exception_codes(p: Policy = DEFAULT_POLICY) -> tuple[str, ...]:
    """Every code that the controls can raise."""
    return tuple(dict.fromkeys(c.code for make in CONTROLS_BY_BASE.values() for c in make(p)))


def control_by_name(name: str, p: Policy = DEFAULT_POLICY) -> tuple[str, Control]:
    """(base kind, control) for a control name."""
    for kind, make in CONTROLS_BY_BASE.items():
        for c in make(p):
            if c.name == name:
                return kind, c
    raise KeyError(name)


def exception_queue(invoice_base: DataFrame, event_base: DataFrame, settlement_base: DataFrame,
                    p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every exception of every control, one row per code, entity type and entity id.

    No deduplication: the three bases each pass once through their controls and
    the results are stacked.
    """
    return (
        run_controls(invoice_base, invoice_controls(p), p)
        .unionByName(run_controls(event_base, event_controls(p), p))
        .unionByName(run_controls(settlement_base, settlement_controls(p), p))
    )


ControlFactory = Callable[[Policy], list[Control]]

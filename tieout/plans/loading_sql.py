"""Reference SQL (DuckDB dialect) for the loading jobs, used to test them.

Views are named after the source tables; each constant computes what the job
of the same name returns.
"""

from __future__ import annotations

from tieout.plans.reconciliation_sql import _INV, CURRENT, RATES, _with

TABLES = ("products", "subscriptions", "invoices", "payment_attempts", "financial_events", "settlements",
          "settlement_items", "statement_transactions", "journal_lines")
SNAPSHOT = ("products", "subscriptions", "invoices", "settlements")
KEYS = {"products": "product_id", "subscriptions": "subscription_id", "invoices": "invoice_id",
        "payment_attempts": "payment_attempt_id", "financial_events": "financial_event_id",
        "settlements": "settlement_id", "settlement_items": "settlement_item_id",
        "statement_transactions": "bank_transaction_id", "journal_lines": "journal_line_id"}

_FILES = " UNION ALL ".join(
    f"SELECT _batch_id AS batch_id, '{t}' AS source_table, count(*) AS file_rows FROM {t} GROUP BY _batch_id"
    for t in TABLES)
_DECLARED = " UNION ALL ".join(
    f"SELECT batch_id, '{t}' AS source_table, row_counts.{t} AS declared_rows FROM man WHERE row_counts.{t} IS NOT NULL"
    for t in TABLES)

VERIFY_DELIVERY_SQL = f"""
WITH man AS (SELECT * FROM load_manifests QUALIFY row_number() OVER (PARTITION BY batch_id) = 1),
files AS ({_FILES}),
declared AS ({_DECLARED})
SELECT coalesce(f.batch_id, d.batch_id) AS batch_id, coalesce(f.source_table, d.source_table) AS source_table,
  d.declared_rows::BIGINT AS declared_rows, coalesce(f.file_rows, 0)::BIGINT AS file_rows,
  CASE WHEN f.file_rows IS NULL THEN 'MISSING_FILE' WHEN d.declared_rows IS NULL THEN 'MISSING_MANIFEST_ENTRY'
       WHEN f.file_rows = d.declared_rows THEN 'OK' ELSE 'COUNT_MISMATCH' END AS status
FROM files f FULL OUTER JOIN declared d ON f.batch_id = d.batch_id AND f.source_table = d.source_table
"""


def _current(t: str) -> str:
    order = "DESC" if t in SNAPSHOT else ""
    return (f"SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY {KEYS[t]} "
            f"ORDER BY _loaded_at {order}, _batch_id {order}) = 1")


AUDIT_LOAD_SQL = "WITH man AS (SELECT * FROM load_manifests QUALIFY row_number() OVER (PARTITION BY batch_id) = 1)\n" + \
    " UNION ALL ".join(f"""
SELECT '{t}' AS source_table, (SELECT count(*) FROM {t})::BIGINT AS delivered_rows,
  (SELECT coalesce(sum(row_counts.{t}), 0) FROM man)::BIGINT AS declared_rows,
  count(*)::BIGINT AS current_rows,
  count(*) FILTER (WHERE c._loaded_at IS NULL OR c._batch_id IS NULL)::BIGINT AS null_lineage_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM man m WHERE m.batch_id = c._batch_id
                                     AND m.row_counts.{t} IS NOT NULL))::BIGINT AS undeclared_rows,
  (SELECT count(DISTINCT _batch_id) FROM {t})::INTEGER AS batches
FROM ({_current(t)}) c""" for t in TABLES)

_CHECKS = " UNION ALL ".join(
    f"SELECT _batch_id AS batch_id FROM {t} GROUP BY _batch_id" for t in TABLES)
SNAPSHOTS = ("products", "subscriptions", "invoices", "settlements")

LOAD_SOURCE_DELIVERIES_SQL = f"""
WITH man AS (SELECT * FROM load_manifests QUALIFY row_number() OVER (PARTITION BY batch_id) = 1),
files AS ({_FILES}),
declared AS ({_DECLARED}),
v AS (SELECT coalesce(f.batch_id, d.batch_id) AS batch_id,
  f.file_rows IS NOT NULL AND d.declared_rows IS NOT NULL AND f.file_rows = d.declared_rows AS ok
  FROM files f FULL OUTER JOIN declared d ON f.batch_id = d.batch_id AND f.source_table = d.source_table),
accepted AS (SELECT batch_id FROM man WHERE batch_id NOT IN (SELECT batch_id FROM v WHERE NOT ok))
""" + " UNION ALL ".join(f"""
SELECT '{t}' AS source_table,
  (SELECT count(*) FROM files WHERE source_table = '{t}' AND batch_id IN (SELECT batch_id FROM accepted))::INTEGER AS accepted_batches,
  (SELECT count(*) FROM files WHERE source_table = '{t}' AND batch_id NOT IN (SELECT batch_id FROM accepted))::INTEGER AS rejected_batches,
  (SELECT coalesce(sum(file_rows), 0) FROM files WHERE source_table = '{t}'
     AND batch_id NOT IN (SELECT batch_id FROM accepted))::BIGINT AS rejected_rows,
  (SELECT count(DISTINCT {KEYS[t]}) FROM {t} WHERE _batch_id IN (SELECT batch_id FROM accepted))::BIGINT AS current_rows
""" for t in TABLES)

#: Last night's tables hold the deliveries before this time; the rest is merged onto them.
_TONIGHT = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
LOAD_NEW_DELIVERIES_SQL = LOAD_SOURCE_DELIVERIES_SQL.split("\nSELECT")[0] + " UNION ALL ".join(f"""
SELECT '{t}' AS source_table, count(DISTINCT _batch_id) FILTER (new)::INTEGER AS new_batches, count(*) FILTER (new)::BIGINT AS new_rows,
  (count(DISTINCT {KEYS[t]}) - count(DISTINCT {KEYS[t]}) FILTER (NOT new))::BIGINT AS inserted_keys,
  {f"(count(DISTINCT {KEYS[t]}) FILTER (new) + count(DISTINCT {KEYS[t]}) FILTER (NOT new) - count(DISTINCT {KEYS[t]}))::BIGINT" if t in SNAPSHOTS else "0::BIGINT"} AS replaced_keys,
  {"0::BIGINT" if t in SNAPSHOTS else f"(count(DISTINCT {KEYS[t]}) FILTER (new) + count(DISTINCT {KEYS[t]}) FILTER (NOT new) - count(DISTINCT {KEYS[t]}))::BIGINT"} AS ignored_keys,
  count(DISTINCT {KEYS[t]})::BIGINT AS current_rows
FROM (SELECT *, _loaded_at >= {_TONIGHT} AS new FROM {t} WHERE _batch_id IN (SELECT batch_id FROM accepted))
""" for t in TABLES)

RERUN_LOAD_IDEMPOTENT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, count(DISTINCT {KEYS[t]})::BIGINT AS current_rows, 0::BIGINT AS differing_rows FROM {t}"
    for t in TABLES)

_INV_COLS = ["subscription_id", "customer_id", "product_id", "invoice_date", "due_date", "currency", "subtotal_minor",
             "tax_minor", "total_minor", "invoice_status", "created_at", "updated_at"]
INVOICE_STATE_DIFF_SQL = """
WITH e AS (SELECT * FROM invoices WHERE _loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _loaded_at DESC, _batch_id DESC) = 1),
a AS (SELECT * FROM invoices
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _loaded_at DESC, _batch_id DESC) = 1),
j AS (SELECT coalesce(e.invoice_id, a.invoice_id) AS invoice_id, e.invoice_id IS NULL AS only_a,
  a.invoice_id IS NULL AS only_e,
  concat_ws(',', """ + ", ".join(
    f"CASE WHEN e.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _INV_COLS) + """) AS changed
  FROM e FULL OUTER JOIN a ON e.invoice_id = a.invoice_id)
SELECT invoice_id, CASE WHEN only_a THEN 'UNEXPECTED' WHEN only_e THEN 'MISSING' ELSE 'CHANGED' END AS change,
  CASE WHEN NOT only_a AND NOT only_e THEN changed END AS changed_columns
FROM j WHERE only_a OR only_e OR changed <> ''
"""

CHECK_FX_OBSERVATIONS_SQL = """
WITH o AS (SELECT rate_date, currency, units_per_eur::DECIMAL(18,8) AS units_per_eur,
  count(*) OVER (PARTITION BY rate_date, currency) AS copies FROM fx_rates),
r AS (SELECT rate_date, currency, units_per_eur, 'REPEATED_KEY' AS reason FROM o WHERE copies > 1
  UNION ALL SELECT rate_date, currency, units_per_eur, 'UNSUPPORTED_CURRENCY' FROM o
    WHERE currency IS NULL OR currency NOT IN ('USD', 'GBP', 'PLN', 'SEK')
  UNION ALL SELECT rate_date, currency, units_per_eur, 'NON_POSITIVE_RATE' FROM o
    WHERE units_per_eur IS NULL OR units_per_eur <= 0)
SELECT * FROM r
UNION ALL SELECT NULL::DATE, NULL::VARCHAR, NULL::DECIMAL(18,8), 'EMPTY' WHERE (SELECT count(*) FROM fx_rates) = 0
"""

FX_WINDOW_SQL = _with(RATES) + """
SELECT rate_date, currency, units_per_eur,
  CASE WHEN u <> 0 THEN ((""" + _INV + """)::DECIMAL(38,0) * 0.00000001)::DECIMAL(18,8) END AS eur_per_unit
FROM fx_u WHERE rate_date BETWEEN DATE '2025-11-24' AND DATE '2026-01-31'
"""

CURRENT_INVOICES_SQL = _with(CURRENT) + "SELECT * FROM cur_invoices"
CURRENT_FINANCIAL_EVENTS_SQL = _with(CURRENT) + "SELECT * FROM cur_events"

# Every delivered invoice row; an empty string comes back from the extract as NULL.
CSV_EXTRACT_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in ("invoice_id", "subscription_id", "customer_id", "product_id", "currency",
                                       "invoice_status", "_batch_id") else c
    for c in ["invoice_id"] + _INV_COLS + ["_loaded_at", "_batch_id"]) + " FROM invoices"


def _csv_field(expr: str) -> str:
    """A canonical CSV field in DuckDB: quoted with doubled quotes when needed, empty for NULL."""
    return (f"coalesce(CASE WHEN regexp_matches({expr}, '[,\"\\r\\n]') THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' "
            f"ELSE {expr} END, '')")


def _ts_text(c: str) -> str:
    local = f"({c} AT TIME ZONE 'UTC')"
    return (f"CASE WHEN {c} IS NOT NULL THEN strftime({local}, '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN microsecond({local}) % 1000000 <> 0 THEN '.' || lpad((microsecond({local}) % 1000000)::VARCHAR, 6, '0') "
            f"ELSE '' END || 'Z' END")


CANONICAL_EXTRACT_LINES_SQL = "SELECT product_id, " + " || ',' || ".join([
    _csv_field("product_id"), _csv_field("product_name"), _csv_field("product_family"), _csv_field("billing_interval"),
    _csv_field("list_price_minor::VARCHAR"), _csv_field("currency"),
    _csv_field("CASE WHEN is_active THEN 'true' WHEN NOT is_active THEN 'false' END"),
    _csv_field(_ts_text("created_at")), _csv_field(_ts_text("updated_at")), _csv_field(_ts_text("_loaded_at")),
    _csv_field("_batch_id"),
]) + " AS line FROM products"

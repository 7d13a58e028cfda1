"""Reference SQL (DuckDB dialect) for the jobs that compare closes, used to test them."""

from tieout.operators.kpis import EXCEPTION_MEASURES, INVOICE_MEASURES, PAYMENT_MEASURES
from tieout.plans.reconciliation_sql import AS_OF, CURRENT, EXCEPTION_QUEUE_SQL, FINANCE_DAILY_SQL


def _at(sql: str, loaded_before: str, as_of: str = AS_OF) -> str:
    """The SQL of a job as of another date, over the rows loaded before a time."""
    arrived = CURRENT.strip().replace("\n  QUALIFY", f" WHERE _loaded_at < TIMESTAMPTZ '{loaded_before} 00:00:00+00'\n  QUALIFY")
    return sql.replace(CURRENT.strip(), arrived).replace(AS_OF, as_of)


EXCEPTION_ROLL_FORWARD_SQL = f"""
SELECT exception_id, coalesce(a.exception_code, b.exception_code) AS exception_code,
  CASE WHEN b.exception_code IS NULL THEN 'NEW' WHEN a.exception_code IS NULL THEN 'CLEARED' ELSE 'CARRIED' END AS movement,
  b.exception_status AS status_before, a.exception_status AS status_after, b.exception_amount_eur AS amount_before_eur, a.exception_amount_eur AS amount_after_eur
FROM ({_at(EXCEPTION_QUEUE_SQL, "2026-01-02", "DATE '2025-12-31'")}) b FULL JOIN ({_at(EXCEPTION_QUEUE_SQL, "2026-02-02")}) a USING (exception_id)"""

_PAIRS = ", ".join(f"{{'measure': '{c}', 'v': {c}::DECIMAL(24,6)}}" for c in (*INVOICE_MEASURES, *PAYMENT_MEASURES, "amount_reconciliation_rate", *EXCEPTION_MEASURES))
_FIGURES = "SELECT business_date, product_id, currency, unnest([" + _PAIRS.replace("{", "{{").replace("}", "}}") + "], recursive := true) FROM ({})"
RESTATE_FINANCE_DAILY_SQL = f"""
WITH old AS (FROM ({_FIGURES.format(_at(FINANCE_DAILY_SQL, "2026-02-03"))})), new AS (FROM ({_FIGURES.format(FINANCE_DAILY_SQL)})),
both_sides AS (SELECT business_date, product_id, currency, measure, v AS a, NULL AS b, 1 AS o, 0 AS n FROM old UNION ALL SELECT business_date, product_id, currency, measure, NULL, v, 0, 1 FROM new),
figures AS (SELECT business_date, product_id, currency, measure, CASE WHEN measure <> 'amount_reconciliation_rate' THEN coalesce(max(a), 0) ELSE max(a) END AS published_value,
  CASE WHEN measure <> 'amount_reconciliation_rate' THEN coalesce(max(b), 0) ELSE max(b) END AS restated_value FROM both_sides GROUP BY business_date, product_id, currency, measure)
SELECT * FROM figures WHERE published_value IS DISTINCT FROM restated_value"""

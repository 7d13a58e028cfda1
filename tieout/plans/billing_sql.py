"""Reference SQL (DuckDB dialect) for the billing, payout and posting jobs, used to test them."""

from __future__ import annotations

from tieout.plans.reconciliation_sql import CURRENT, RATES, VALUED, _half_up, _with

# Invoice dates by stepping month by month with a running minimum of the month's last day.
BILLING_SCHEDULE_SQL = _with(CURRENT) + """
, cur_subs AS (SELECT * FROM subscriptions
  QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY _loaded_at DESC, _batch_id DESC) = 1),
s AS (SELECT s.subscription_id, s.product_id,
  CASE p.billing_interval WHEN 'MONTH' THEN 1 WHEN 'YEAR' THEN 12 END AS step,
  (s.started_at AT TIME ZONE 'UTC')::DATE AS d0, (s.cancelled_at AT TIME ZONE 'UTC')::DATE AS cancel
  FROM cur_subs s JOIN cur_products p ON p.product_id = s.product_id
  WHERE p.billing_interval IN ('MONTH', 'YEAR') AND s.started_at IS NOT NULL),
c AS (SELECT s.*, k.k AS cycle, (date_trunc('month', d0) + to_months(k.k * step))::DATE AS m
  FROM s, LATERAL (SELECT unnest(range(0, 1 + (datediff('month', date_trunc('month', d0), DATE '2026-01-31')) // step)) AS k) k),
d AS (SELECT *, min(day(last_day(m))) OVER (PARTITION BY subscription_id ORDER BY cycle) AS min_last FROM c)
SELECT subscription_id, make_date(year(m), month(m), least(day(d0), min_last)) AS invoice_date, cycle::INTEGER AS cycle,
  product_id
FROM d
WHERE make_date(year(m), month(m), least(day(d0), min_last)) BETWEEN DATE '2025-01-06' AND DATE '2026-01-31'
  AND (cancel IS NULL OR make_date(year(m), month(m), least(day(d0), min_last)) <= cancel)
"""

PRICE_SETTLEMENT_ITEMS_SQL = _with(CURRENT, RATES, VALUED) + f"""
, p AS (SELECT financial_event_id, event_type, amount_minor, event_date,
  CASE WHEN currency = 'EUR' THEN 100000000::HUGEINT
       WHEN r8 IS NOT NULL THEN {_half_up("r8 * 9975", "10000::HUGEINT")} END AS psp8
  FROM valued WHERE event_type IN ('CAPTURE', 'REFUND', 'CHARGEBACK')),
g AS (SELECT *, CASE WHEN event_type = 'CAPTURE' THEN 1 ELSE -1 END
  * {_half_up("amount_minor::HUGEINT * psp8", "100000000::HUGEINT")} AS gross FROM p),
f AS (SELECT *, CASE WHEN event_type = 'CAPTURE' THEN {_half_up("abs(gross) * 290", "10000::HUGEINT")} + 30
  WHEN gross IS NOT NULL THEN 0 END AS fee FROM g)
SELECT financial_event_id, (psp8::DECIMAL(38,0) * 0.00000001)::DECIMAL(18,8) AS psp_fx_rate,
  gross::BIGINT AS gross_eur_minor, fee::BIGINT AS fee_eur_minor, (gross - fee)::BIGINT AS net_eur_minor,
  (event_date + 2)::DATE AS eligible_date
FROM f
"""

# Payouts walked day by day with a recursive accumulation (independent of the closed form).
BATCH_PAYOUTS_SQL = PRICE_SETTLEMENT_ITEMS_SQL.replace("WITH ", "WITH RECURSIVE ", 1).replace(
    "SELECT financial_event_id, (psp8", ", items AS (SELECT financial_event_id, (psp8", 1).rstrip() + """)
, daily AS (SELECT eligible_date, sum(net_eur_minor)::BIGINT AS net, row_number() OVER (ORDER BY eligible_date) AS i
  FROM items WHERE eligible_date IS NOT NULL AND net_eur_minor IS NOT NULL GROUP BY eligible_date),
walk AS (
  SELECT i, eligible_date, net, CASE WHEN net > 0 THEN 0 ELSE net END AS acc, net > 0 AS closes, net AS amt
  FROM daily WHERE i = 1
  UNION ALL
  SELECT d.i, d.eligible_date, d.net, CASE WHEN w.acc + d.net > 0 THEN 0 ELSE w.acc + d.net END,
    w.acc + d.net > 0, w.acc + d.net
  FROM walk w JOIN daily d ON d.i = w.i + 1)
SELECT a.eligible_date, a.net AS daily_net_minor,
  (SELECT min(b.eligible_date) FROM walk b WHERE b.closes AND b.i >= a.i) AS payout_date,
  (SELECT b.amt FROM walk b WHERE b.closes AND b.i >= a.i ORDER BY b.i LIMIT 1)::BIGINT AS payout_net_minor
FROM walk a
"""

EXPECTED_BANK_RECEIPTS_SQL = _with(CURRENT) + """
SELECT settlement_id, (settlement_date + 1)::DATE AS booking_date, (settlement_date + 1)::DATE AS value_date,
  'CREDIT' AS direction, 'EUR' AS currency, net_payout_minor AS amount_minor, bank_reference AS payment_reference,
  'BOOKED' AS status
FROM cur_settlements WHERE status = 'PAID'
"""

POST_EVENT_JOURNALS_SQL = _with(CURRENT, RATES, VALUED) + f"""
, e AS (SELECT financial_event_id, event_date, {_half_up("amount_minor::HUGEINT * r8", "100000000::HUGEINT")}::BIGINT AS eur,
  CASE event_type WHEN 'CAPTURE' THEN '1200' WHEN 'REFUND' THEN '6300' ELSE '6200' END AS dr,
  CASE event_type WHEN 'CAPTURE' THEN '4000' ELSE '1200' END AS cr
  FROM valued WHERE event_type IN ('CAPTURE', 'REFUND', 'CHARGEBACK') AND amount_minor IS NOT NULL AND r8 IS NOT NULL)
SELECT financial_event_id AS source_reference, dr AS account_code, 'JE-' || financial_event_id AS journal_entry_id,
  (event_date + 1)::DATE AS posting_date, eur AS debit_eur_minor, 0::BIGINT AS credit_eur_minor,
  'POSTED' AS journal_status, 'FINANCIAL_EVENT' AS source_reference_type FROM e
UNION ALL
SELECT financial_event_id, cr, 'JE-' || financial_event_id, (event_date + 1)::DATE, 0::BIGINT, eur, 'POSTED',
  'FINANCIAL_EVENT' FROM e
"""

POST_SETTLEMENT_JOURNALS_SQL = _with(CURRENT) + """
, s AS (SELECT * FROM cur_settlements WHERE status = 'PAID')
SELECT settlement_id AS source_reference, '1100' AS account_code, 'JE-' || settlement_id AS journal_entry_id,
  (settlement_date + 1)::DATE AS posting_date, net_payout_minor AS debit_eur_minor, 0::BIGINT AS credit_eur_minor,
  'POSTED' AS journal_status, 'SETTLEMENT' AS source_reference_type FROM s
UNION ALL
SELECT settlement_id, '6100', 'JE-' || settlement_id, (settlement_date + 1)::DATE, fee_amount_minor, 0::BIGINT, 'POSTED',
  'SETTLEMENT' FROM s WHERE fee_amount_minor > 0
UNION ALL
SELECT settlement_id, '1200', 'JE-' || settlement_id, (settlement_date + 1)::DATE, 0::BIGINT, gross_amount_minor,
  'POSTED', 'SETTLEMENT' FROM s
"""

PRICE_INVOICES_SQL = BILLING_SCHEDULE_SQL.replace("""SELECT subscription_id, make_date(year(m), month(m), least(day(d0), min_last)) AS invoice_date, cycle::INTEGER AS cycle,
  product_id
FROM d""", """, sched AS (SELECT subscription_id, make_date(year(m), month(m), least(day(d0), min_last)) AS invoice_date,
  cycle, product_id, cancel, d0, m, min_last FROM d)
SELECT s.subscription_id, s.invoice_date, s.invoice_date AS due_date, s.product_id, p.currency,
  p.list_price_minor AS subtotal_minor, p.list_price_minor * 0 AS tax_minor, p.list_price_minor AS total_minor,
  'OPEN' AS invoice_status
FROM sched s JOIN cur_products p USING (product_id)""").replace(
    "WHERE make_date(year(m), month(m), least(day(d0), min_last)) BETWEEN", "WHERE s.invoice_date BETWEEN").replace(
    "AND (cancel IS NULL OR make_date(year(m), month(m), least(day(d0), min_last)) <= cancel)",
    "AND (s.cancel IS NULL OR s.invoice_date <= s.cancel)")

EVENT_POSTING_REJECTIONS_SQL = _with(CURRENT, RATES, VALUED) + """
SELECT financial_event_id,
  CASE WHEN event_type IS NULL OR event_type NOT IN ('CAPTURE', 'REFUND', 'CHARGEBACK') THEN 'UNKNOWN_EVENT_TYPE'
       WHEN amount_minor IS NULL THEN 'MISSING_AMOUNT' ELSE 'MISSING_RATE' END AS reason
FROM valued
WHERE event_type IS NULL OR event_type NOT IN ('CAPTURE', 'REFUND', 'CHARGEBACK') OR amount_minor IS NULL OR r8 IS NULL
"""

EXPECTED_RECEIPT_MATCHING_SQL = _with(CURRENT) + """
, e AS (SELECT settlement_id, bank_reference AS payment_reference, net_payout_minor AS expected_minor
  FROM cur_settlements WHERE status = 'PAID'),
b AS (SELECT payment_reference, count(*) AS n, sum(amount_minor) AS amt FROM cur_bank
  WHERE status = 'BOOKED' AND direction = 'CREDIT' AND currency = 'EUR' AND payment_reference IS NOT NULL GROUP BY 1)
SELECT e.settlement_id, e.payment_reference, e.expected_minor, coalesce(b.n, 0)::INTEGER AS matched_lines,
  b.amt AS matched_minor,
  CASE WHEN coalesce(b.n, 0) = 0 THEN 'MISSING' WHEN b.n > 1 THEN 'DUPLICATED'
       WHEN b.amt IS DISTINCT FROM e.expected_minor THEN 'AMOUNT_DIFFERS' ELSE 'MATCHED' END AS status
FROM e LEFT JOIN b ON b.payment_reference = e.payment_reference
"""

"""Reference SQL (DuckDB dialect) for the cash jobs, used to test them.

It compares every row with every candidate directly, where the Spark plans count candidates per
key or sum movements per month.
"""

from tieout.plans.reconciliation_sql import CURRENT, LEDGER, RATES, VALUED, _cents, _half_up, _with

_ASCII = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
CASH_APPLICATION_SQL = _with(CURRENT) + f"""
, credits AS (SELECT *, translate(trim(payment_reference, ' '), {_ASCII}) AS cleaned FROM cur_bank WHERE status = 'BOOKED' AND direction = 'CREDIT'),
payouts AS (SELECT *, translate(trim(bank_reference, ' '), {_ASCII}) AS cleaned FROM cur_settlements),
found AS (
  SELECT b.bank_transaction_id, 1 AS r, s.settlement_id AS id, s.net_payout_minor AS m, s.settlement_currency AS c FROM credits b JOIN payouts s ON s.bank_reference = b.payment_reference
  UNION ALL SELECT b.bank_transaction_id, 2, s.settlement_id, s.net_payout_minor, s.settlement_currency FROM credits b JOIN payouts s ON s.cleaned = b.cleaned
  UNION ALL SELECT b.bank_transaction_id, 3, i.invoice_id, i.total_minor, i.currency FROM credits b JOIN cur_invoices i ON list_contains(string_split(b.payment_reference, ' '), i.invoice_id)
  UNION ALL SELECT b.bank_transaction_id, 4, s.settlement_id, s.net_payout_minor, s.settlement_currency FROM credits b JOIN payouts s
    ON b.currency = 'EUR' AND s.status = 'PAID' AND s.net_payout_minor = b.amount_minor AND b.booking_date - s.settlement_date BETWEEN 0 AND 2
    WHERE NOT EXISTS (SELECT 1 FROM credits o WHERE o.cleaned = s.cleaned)),
best AS (SELECT bank_transaction_id, r, count(*) AS n, min(id) AS id, min(m) AS m, min(c) AS c FROM found GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY bank_transaction_id ORDER BY r) = 1)
SELECT b.bank_transaction_id, coalesce(['REFERENCE', 'CLEANED_REFERENCE', 'INVOICE', 'AMOUNT'][r], 'UNEXPLAINED') AS rule, coalesce(n, 0)::INTEGER AS candidate_count,
  CASE WHEN n = 1 THEN id END AS target_id, CASE WHEN n = 1 AND c = b.currency THEN {_cents("b.amount_minor - m")} END AS difference_amount
FROM credits b LEFT JOIN best USING (bank_transaction_id)"""

TRACE_INVOICES_TO_CASH_SQL = _with(CURRENT) + """
, captures AS (SELECT invoice_id, financial_event_id, (event_at AT TIME ZONE 'UTC')::DATE AS d FROM cur_events WHERE event_type = 'CAPTURE'),
paid AS (SELECT c.*, s.settlement_date AS sd, (SELECT min(booking_date) FROM cur_bank b WHERE b.payment_reference = s.bank_reference
    AND b.status = 'BOOKED' AND b.direction = 'CREDIT' AND b.currency = 'EUR') AS bd
  FROM captures c LEFT JOIN (SELECT financial_event_id, min(settlement_id) AS sid FROM cur_items GROUP BY 1 HAVING count(DISTINCT settlement_id) = 1) i USING (financial_event_id)
  LEFT JOIN cur_settlements s ON s.settlement_id = i.sid AND s.settlement_date IS NOT NULL),
way AS (SELECT invoice_id, count(*) AS n, min(d) AS d, CASE WHEN bool_and(sd IS NOT NULL) THEN max(sd) END AS sd, CASE WHEN bool_and(bd IS NOT NULL) THEN max(bd) END AS bd FROM paid GROUP BY 1)
SELECT invoice_id, coalesce(n, 0)::INTEGER AS capture_count, CASE WHEN n IS NULL THEN 'OPEN' WHEN bd IS NOT NULL THEN 'RECEIVED' WHEN sd IS NOT NULL THEN 'SETTLED' ELSE 'CAPTURED' END AS stage,
  d AS captured_date, sd AS settled_date, bd AS received_date, (bd - invoice_date)::INTEGER AS days_to_cash
FROM cur_invoices LEFT JOIN way USING (invoice_id)"""

#: Posted entries with their movement on the clearing account, in cents.
_MOVEMENTS = "clearing AS (SELECT *, dr_1200 - cr_1200 AS m FROM entries WHERE status = 'POSTED')"

PSP_CLEARING_PROOF_SQL = _with(CURRENT, RATES, VALUED, LEDGER, _MOVEMENTS) + f"""
, months AS (SELECT last_day(m::DATE) AS month_end FROM range(DATE '2025-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) t(m)),
sums AS (SELECT month_end,
  (SELECT coalesce(sum(m) FILTER (rtype = 'FINANCIAL_EVENT'), 0) FROM clearing WHERE last_day(pdate) = month_end) AS e,
  (SELECT coalesce(sum(m) FILTER (rtype = 'SETTLEMENT'), 0) FROM clearing WHERE last_day(pdate) = month_end) AS s,
  (SELECT coalesce(sum(m), 0) FROM clearing WHERE last_day(pdate) = month_end) AS a,
  (SELECT coalesce(sum(m), 0) FROM clearing WHERE pdate <= month_end) AS b,
  (SELECT coalesce(sum(CASE event_type WHEN 'CAPTURE' THEN eur_c WHEN 'REFUND' THEN -eur_c WHEN 'CHARGEBACK' THEN -eur_c END), 0) FROM valued v WHERE event_date <= month_end
    AND NOT EXISTS (SELECT 1 FROM cur_items i JOIN cur_settlements p USING (settlement_id) WHERE i.financial_event_id = v.financial_event_id AND p.settlement_date <= month_end)) AS u
  FROM months)
SELECT month_end, {_cents("e")} AS event_postings_eur, {_cents("s")} AS settlement_postings_eur, {_cents("a - e - s")} AS other_postings_eur, {_cents("b")} AS ledger_balance_eur,
  {_cents("u")} AS unsettled_eur, {_cents("b - u")} AS difference_eur FROM sums"""

CLEARING_OPEN_ITEMS_SQL = _with(CURRENT, LEDGER, _MOVEMENTS) + f"""
, mapped AS (SELECT financial_event_id, min(settlement_id) AS sid FROM cur_items WHERE financial_event_id IN (SELECT financial_event_id FROM cur_events)
  GROUP BY 1 HAVING count(DISTINCT settlement_id) = 1),
placed AS (SELECT c.*, CASE WHEN ref IS NULL OR coalesce(rtype, '') NOT IN ('SETTLEMENT', 'FINANCIAL_EVENT') THEN 'OTHER' WHEN rtype = 'SETTLEMENT' OR sid IS NOT NULL THEN 'SETTLEMENT' ELSE 'EVENT' END AS item_type,
  sid FROM clearing c LEFT JOIN mapped ON rtype = 'FINANCIAL_EVENT' AND ref = financial_event_id WHERE pdate <= DATE '2026-01-31')
SELECT item_type, CASE item_type WHEN 'OTHER' THEN journal_entry_id WHEN 'EVENT' THEN ref ELSE coalesce(sid, ref) END AS item_id,
  {_cents("coalesce(sum(m) FILTER (rtype = 'FINANCIAL_EVENT'), 0)")} AS event_postings_eur, {_cents("coalesce(sum(m) FILTER (rtype = 'SETTLEMENT'), 0)")} AS settlement_postings_eur,
  {_cents("sum(m)")} AS open_amount_eur, min(pdate) FILTER (m <> 0) AS first_posting_date FROM placed GROUP BY 1, 2 HAVING sum(m) <> 0"""

PAYMENT_RECOVERY_SQL = _with(CURRENT, RATES) + f"""
, tries AS (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY attempted_at, payment_attempt_id) AS n FROM cur_attempts WHERE invoice_id IS NOT NULL AND attempted_at IS NOT NULL),
firsts AS (SELECT f.invoice_id, f.failure_code AS code, (SELECT min(n) FROM tries t WHERE t.invoice_id = f.invoice_id AND status = 'SUCCEEDED') AS won,
  (SELECT max(n) FROM tries t WHERE t.invoice_id = f.invoice_id) AS last FROM tries f WHERE n = 1 AND status = 'DECLINED'),
told AS (SELECT t.n, f.code, coalesce(t.n = f.won, false) AS won, f.won IS NULL AND t.n = f.last AS lost,
  (SELECT {_half_up("t.amount_minor::HUGEINT * r8", "100000000::HUGEINT")} FROM rates r WHERE r.currency = t.currency AND r.rate_date <= (t.attempted_at AT TIME ZONE 'UTC')::DATE
    ORDER BY rate_date DESC LIMIT 1) AS eur FROM tries t JOIN firsts f USING (invoice_id))
SELECT code AS first_failure_code, n::INTEGER AS attempt_number, count(*) AS tried_invoices, count(*) FILTER (won) AS recovered_invoices, count(*) FILTER (lost) AS lost_invoices,
  {_cents("coalesce(sum(eur) FILTER (won), 0)")} AS recovered_amount_eur, {_cents("coalesce(sum(eur) FILTER (lost), 0)")} AS lost_amount_eur FROM told GROUP BY ALL"""

"""Reference SQL (DuckDB dialect) for the reconciliation jobs, used to test them.

Each constant computes what the job of the same name returns, over views named
after the source tables. The SQL is written independently of the Spark plans:
the as-of rate is found with a range join and a top-1 per event, and every
half-up rounding is done on exact integers, since DuckDB's decimal division
returns a double.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-31'"


def _half_up(numerator: str, denominator: str) -> str:
    """Integer ``numerator / denominator`` rounded half away from zero (denominator > 0)."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + ({denominator})) // (2 * ({denominator}))))"


def _cents(expr: str) -> str:
    """An integer count of cents as DECIMAL(18,2)."""
    return f"(({expr})::DECIMAL(18,0) * 0.01)::DECIMAL(18,2)"


# Rate in units of 1e-8 EUR per currency unit: half-up(1e16 / units_per_eur unscaled).
_INV = _half_up("10000000000000000::HUGEINT * sign(u)", "abs(u)")

CURRENT = """
cur_events AS (SELECT * FROM financial_events
  QUALIFY row_number() OVER (PARTITION BY financial_event_id ORDER BY _loaded_at, _batch_id) = 1),
cur_items AS (SELECT * FROM settlement_items
  QUALIFY row_number() OVER (PARTITION BY settlement_item_id ORDER BY _loaded_at, _batch_id) = 1),
cur_attempts AS (SELECT * FROM payment_attempts
  QUALIFY row_number() OVER (PARTITION BY payment_attempt_id ORDER BY _loaded_at, _batch_id) = 1),
cur_bank AS (SELECT * FROM statement_transactions
  QUALIFY row_number() OVER (PARTITION BY bank_transaction_id ORDER BY _loaded_at, _batch_id) = 1),
cur_lines AS (SELECT * FROM journal_lines
  QUALIFY row_number() OVER (PARTITION BY journal_line_id ORDER BY _loaded_at, _batch_id) = 1),
cur_invoices AS (SELECT * FROM invoices
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _loaded_at DESC, _batch_id DESC) = 1),
cur_settlements AS (SELECT * FROM settlements
  QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY _loaded_at DESC, _batch_id DESC) = 1),
cur_products AS (SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _loaded_at DESC, _batch_id DESC) = 1)
"""

# Rates as integers of 1e-8 (r8) and decimals; EUR rows from each distinct rate date.
RATES = f"""
fx_u AS (SELECT rate_date, currency, units_per_eur, (units_per_eur * 100000000)::HUGEINT AS u,
  _loaded_at, _batch_id FROM fx_rates),
rates AS (
  SELECT rate_date, currency, CASE WHEN u <> 0 THEN {_INV} END AS r8 FROM fx_u
  UNION ALL
  SELECT DISTINCT rate_date, 'EUR', 100000000::HUGEINT FROM fx_rates)
"""

# Events with UTC date, the latest eligible rate (range join + top-1) and EUR cents.
VALUED = f"""
ev AS (SELECT *, (event_at AT TIME ZONE 'UTC')::DATE AS event_date FROM cur_events),
asof_pick AS (SELECT e.financial_event_id, r.rate_date, r.r8,
  row_number() OVER (PARTITION BY e.financial_event_id ORDER BY r.rate_date DESC) AS rn
  FROM ev e JOIN rates r ON r.currency = e.currency AND r.rate_date <= e.event_date),
valued AS (SELECT e.*, a.rate_date AS ref_date, a.r8,
  {_half_up("e.amount_minor::HUGEINT * a.r8", "100000000::HUGEINT")} AS eur_c
  FROM ev e LEFT JOIN (SELECT * FROM asof_pick WHERE rn = 1) a USING (financial_event_id))
"""

# Journal entries and their summary per source reference.
LEDGER = """
entries AS (SELECT journal_entry_id,
  CASE WHEN min(journal_status) = max(journal_status) THEN min(journal_status) END AS status,
  CASE WHEN min(source_reference_type) = max(source_reference_type) THEN min(source_reference_type) END AS rtype,
  CASE WHEN min(source_reference) = max(source_reference) THEN min(source_reference) END AS ref,
  CASE WHEN min(posting_date) = max(posting_date) THEN min(posting_date) END AS pdate,
  coalesce(sum(debit_eur_minor), 0) AS dr, coalesce(sum(credit_eur_minor), 0) AS cr,
  coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '1100'), 0) AS dr_1100,
  coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '1200'), 0) AS dr_1200,
  coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '6100'), 0) AS dr_6100,
  coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '6200'), 0) AS dr_6200,
  coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '6300'), 0) AS dr_6300,
  coalesce(sum(credit_eur_minor) FILTER (WHERE account_code = '1200'), 0) AS cr_1200,
  coalesce(sum(credit_eur_minor) FILTER (WHERE account_code = '4000'), 0) AS cr_4000
  FROM cur_lines WHERE journal_entry_id IS NOT NULL GROUP BY journal_entry_id),
posted AS (SELECT rtype, ref, count(*) AS n,
  CASE WHEN count(*) = 1 THEN min(pdate) END AS pdate,
  sum(dr) AS dr, sum(cr) AS cr, sum(dr_1100) AS dr_1100, sum(dr_1200) AS dr_1200, sum(dr_6100) AS dr_6100,
  sum(dr_6200) AS dr_6200, sum(dr_6300) AS dr_6300, sum(cr_1200) AS cr_1200, sum(cr_4000) AS cr_4000
  FROM entries WHERE status = 'POSTED' AND rtype IS NOT NULL AND ref IS NOT NULL GROUP BY rtype, ref)
"""

# Per event: distinct settlements of its items, the single settlement and PSP rate.
EVENT_ITEMS = """
ev_items AS (SELECT financial_event_id, count(*) AS item_count, count(DISTINCT settlement_id) AS settlement_count,
  CASE WHEN min(settlement_id) = max(settlement_id) THEN min(settlement_id) END AS settlement_id,
  CASE WHEN min(psp_fx_rate) = max(psp_fx_rate) THEN min(psp_fx_rate) END AS psp_fx_rate,
  sum(settlement_gross_eur_minor) AS gross, sum(fee_eur_minor) AS fee, sum(settlement_net_eur_minor) AS net
  FROM cur_items WHERE financial_event_id IS NOT NULL GROUP BY financial_event_id)
"""

# Per settlement: item sums, eligible receipts, posted legs.
SETTLEMENT_CONTEXT = """
st_items AS (SELECT settlement_id, count(*) AS item_count, count(DISTINCT financial_event_id) AS event_count,
  coalesce(sum(settlement_gross_eur_minor), 0) AS gross, coalesce(sum(fee_eur_minor), 0) AS fee,
  coalesce(sum(settlement_net_eur_minor), 0) AS net
  FROM cur_items WHERE settlement_id IS NOT NULL GROUP BY settlement_id),
st_bank AS (SELECT s.settlement_id, count(b.bank_transaction_id) AS matches,
  count(b.bank_transaction_id) FILTER (WHERE b.status = 'BOOKED' AND b.direction = 'CREDIT' AND b.currency = 'EUR') AS eligible,
  max(b.bank_transaction_id) FILTER (WHERE b.status = 'BOOKED' AND b.direction = 'CREDIT' AND b.currency = 'EUR') AS bank_id,
  max(b.amount_minor) FILTER (WHERE b.status = 'BOOKED' AND b.direction = 'CREDIT' AND b.currency = 'EUR') AS bank_minor,
  max(b.booking_date) FILTER (WHERE b.status = 'BOOKED' AND b.direction = 'CREDIT' AND b.currency = 'EUR') AS booking_date
  FROM cur_settlements s LEFT JOIN cur_bank b ON b.payment_reference = s.bank_reference GROUP BY s.settlement_id),
st AS (SELECT s.*, coalesce(i.item_count, 0) AS item_count, coalesce(i.event_count, 0) AS event_count,
  coalesce(i.gross, 0) AS i_gross, coalesce(i.fee, 0) AS i_fee, coalesce(i.net, 0) AS i_net,
  b.matches, b.eligible, b.bank_id, b.bank_minor, b.booking_date,
  coalesce(p.n, 0) AS posted_n, p.pdate, p.dr, p.cr, p.dr_1100, p.dr_6100, p.cr_1200
  FROM cur_settlements s LEFT JOIN st_items i USING (settlement_id) LEFT JOIN st_bank b USING (settlement_id)
  LEFT JOIN posted p ON p.rtype = 'SETTLEMENT' AND p.ref = s.settlement_id)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


STAGE_FINANCIAL_EVENTS_SQL = _with(CURRENT) + f"""
SELECT financial_event_id, event_type, (event_at AT TIME ZONE 'UTC')::DATE AS event_date,
  {_cents("amount_minor")} AS event_amount,
  CASE WHEN event_type = 'CAPTURE' THEN {_cents("amount_minor")}
       WHEN event_type IN ('REFUND', 'CHARGEBACK') THEN {_cents("-amount_minor")} END AS signed_event_amount
FROM cur_events
"""

STAGE_FX_RATES_SQL = _with(RATES) + """
SELECT rate_date, currency, units_per_eur,
  CASE WHEN u <> 0 THEN ((""" + _INV + """)::DECIMAL(38,0) * 0.00000001)::DECIMAL(18,8) END AS eur_per_unit,
  false AS is_derived_rate, _loaded_at, _batch_id FROM fx_u
UNION ALL
SELECT rate_date, 'EUR', 1::DECIMAL(18,8), 1::DECIMAL(18,8), true, max(_loaded_at), max(_batch_id)
FROM fx_rates GROUP BY rate_date
"""

VALUE_EVENTS_ASOF_SQL = _with(CURRENT, RATES, VALUED) + f"""
SELECT financial_event_id, currency, (r8::DECIMAL(38,0) * 0.00000001)::DECIMAL(18,8) AS reference_fx_rate,
  ref_date AS reference_fx_rate_date, (event_date - ref_date)::INTEGER AS reference_fx_age_days,
  {_cents("eur_c")} AS event_amount_eur,
  CASE WHEN event_type = 'CAPTURE' THEN {_cents("eur_c")}
       WHEN event_type IN ('REFUND', 'CHARGEBACK') THEN {_cents("-eur_c")} END AS signed_event_amount_eur
FROM valued
"""


CAPTURE_LIFECYCLE_SQL = _with(CURRENT, RATES, VALUED) + f"""
, fu AS (SELECT original_capture_id AS capture_id,
  count(*) FILTER (WHERE event_type = 'REFUND') AS rc, count(*) FILTER (WHERE event_type = 'CHARGEBACK') AS cc,
  coalesce(sum(amount_minor) FILTER (WHERE event_type = 'REFUND'), 0) AS ra,
  coalesce(sum(amount_minor) FILTER (WHERE event_type = 'CHARGEBACK'), 0) AS ca,
  sum(eur_c) FILTER (WHERE event_type = 'REFUND') AS re,
  count(*) FILTER (WHERE event_type = 'REFUND' AND eur_c IS NULL) AS re_null,
  sum(eur_c) FILTER (WHERE event_type = 'CHARGEBACK') AS ce,
  count(*) FILTER (WHERE event_type = 'CHARGEBACK' AND eur_c IS NULL) AS ce_null
  FROM valued WHERE event_type IN ('REFUND', 'CHARGEBACK') AND original_capture_id IS NOT NULL GROUP BY 1),
lc AS (SELECT v.financial_event_id AS capture_id, v.amount_minor, v.eur_c,
  coalesce(f.rc, 0) AS rc, coalesce(f.cc, 0) AS cc, coalesce(f.ra, 0) AS ra, coalesce(f.ca, 0) AS ca,
  CASE WHEN coalesce(f.rc, 0) = 0 THEN 0 WHEN f.re_null = 0 THEN f.re END AS re,
  CASE WHEN coalesce(f.cc, 0) = 0 THEN 0 WHEN f.ce_null = 0 THEN f.ce END AS ce
  FROM valued v LEFT JOIN fu f ON f.capture_id = v.financial_event_id WHERE v.event_type = 'CAPTURE')
SELECT capture_id, {_cents("amount_minor")} AS capture_amount, {_cents("eur_c")} AS capture_amount_eur,
  rc::INTEGER AS refund_count, cc::INTEGER AS chargeback_count,
  {_cents("ra")} AS refund_amount, {_cents("ca")} AS chargeback_amount,
  {_cents("re")} AS refund_amount_eur, {_cents("ce")} AS chargeback_amount_eur,
  {_cents("amount_minor - ra - ca")} AS net_capture_amount, {_cents("eur_c - re - ce")} AS net_capture_amount_eur,
  rc > 0 AS has_refund, cc > 0 AS has_chargeback
FROM lc
"""

INVOICE_PAYMENT_SUMMARY_SQL = _with(CURRENT, RATES, VALUED) + f"""
, att AS (SELECT invoice_id, count(*) AS n, count(*) FILTER (WHERE status = 'SUCCEEDED') AS s,
  count(*) FILTER (WHERE status = 'DECLINED') AS d, count(*) FILTER (WHERE status = 'CANCELLED') AS c
  FROM cur_attempts WHERE invoice_id IS NOT NULL GROUP BY 1),
caps AS (SELECT * FROM valued WHERE event_type = 'CAPTURE'),
fu AS (SELECT f.original_capture_id, f.event_type, f.amount_minor FROM valued f
  WHERE f.event_type IN ('REFUND', 'CHARGEBACK')),
cap_sum AS (SELECT c.invoice_id, count(*) AS n, coalesce(sum(c.amount_minor), 0) AS amt,
  CASE WHEN count(*) FILTER (WHERE c.eur_c IS NULL) = 0 THEN sum(c.eur_c) END AS eur
  FROM caps c WHERE c.invoice_id IS NOT NULL GROUP BY 1),
fu_sum AS (SELECT c.invoice_id,
  coalesce(sum(f.amount_minor) FILTER (WHERE f.event_type = 'REFUND'), 0) AS ref,
  coalesce(sum(f.amount_minor) FILTER (WHERE f.event_type = 'CHARGEBACK'), 0) AS cb
  FROM caps c JOIN fu f ON f.original_capture_id = c.financial_event_id WHERE c.invoice_id IS NOT NULL GROUP BY 1)
SELECT i.invoice_id, coalesce(a.n, 0)::INTEGER AS attempt_count, coalesce(a.s, 0)::INTEGER AS succeeded_attempt_count,
  coalesce(a.d, 0)::INTEGER AS declined_attempt_count, coalesce(a.c, 0)::INTEGER AS cancelled_attempt_count,
  coalesce(cs.n, 0)::INTEGER AS capture_count, {_cents("coalesce(cs.amt, 0)")} AS captured_amount,
  {_cents("cs.eur")} AS captured_amount_eur, {_cents("coalesce(fs.ref, 0)")} AS refunded_amount,
  {_cents("coalesce(fs.cb, 0)")} AS charged_back_amount, coalesce(cs.n, 0) > 0 AS has_capture
FROM cur_invoices i LEFT JOIN att a USING (invoice_id) LEFT JOIN cap_sum cs USING (invoice_id)
LEFT JOIN fu_sum fs USING (invoice_id)
"""

EVENT_SETTLEMENT_MAPPING_SQL = _with(CURRENT, RATES, VALUED, EVENT_ITEMS) + f"""
SELECT v.financial_event_id, coalesce(i.item_count, 0)::INTEGER AS item_count,
  coalesce(i.settlement_count, 0)::INTEGER AS settlement_count, i.settlement_id, i.psp_fx_rate,
  {_cents("i.gross")} AS gross_eur, {_cents("i.fee")} AS fee_eur, {_cents("i.net")} AS net_eur,
  s.settlement_date, s.status AS settlement_status, (s.settlement_date - v.event_date)::INTEGER AS settlement_delay_days,
  CASE WHEN v.r8 <> 0 AND i.psp_fx_rate IS NOT NULL THEN
    ({_half_up("((i.psp_fx_rate * 100000000)::HUGEINT - v.r8) * 100000000", "v.r8")}::DECIMAL(38,0) * 0.00000001)::DECIMAL(18,8)
  END AS variance_ratio
FROM valued v LEFT JOIN ev_items i USING (financial_event_id)
LEFT JOIN cur_settlements s ON s.settlement_id = i.settlement_id
"""

SETTLEMENT_BANK_CONTEXT_SQL = _with(CURRENT, LEDGER, SETTLEMENT_CONTEXT) + f"""
SELECT settlement_id, item_count::INTEGER AS item_count, event_count::INTEGER AS event_count,
  {_cents("i_gross")} AS items_gross, {_cents("i_fee")} AS items_fee, {_cents("i_net")} AS items_net,
  {_cents("gross_amount_minor - i_gross")} AS gross_difference, {_cents("fee_amount_minor - i_fee")} AS fee_difference,
  {_cents("net_payout_minor - i_net")} AS net_difference, matches::INTEGER AS bank_match_count,
  eligible::INTEGER AS eligible_count, CASE WHEN eligible = 1 THEN bank_id END AS bank_transaction_id,
  CASE WHEN eligible = 1 THEN {_cents("bank_minor")} END AS bank_amount,
  CASE WHEN eligible = 1 THEN (booking_date - settlement_date)::INTEGER END AS bank_delay_days,
  CASE WHEN eligible = 1 THEN {_cents("bank_minor - net_payout_minor")} END AS bank_difference
FROM st
"""

JOURNAL_ENTRIES_SQL = _with(CURRENT) + f"""
SELECT journal_entry_id, count(*)::INTEGER AS line_count,
  count(*) FILTER (WHERE debit_eur_minor > 0)::INTEGER AS debit_line_count,
  count(*) FILTER (WHERE credit_eur_minor > 0)::INTEGER AS credit_line_count,
  CASE WHEN min(posting_date) = max(posting_date) THEN min(posting_date) END AS posting_date,
  CASE WHEN min(source_reference_type) = max(source_reference_type) THEN min(source_reference_type) END AS source_reference_type,
  CASE WHEN min(source_reference) = max(source_reference) THEN min(source_reference) END AS source_reference,
  CASE WHEN min(journal_status) = max(journal_status) THEN min(journal_status) END AS journal_status,
  {_cents("coalesce(sum(debit_eur_minor), 0)")} AS total_debit,
  {_cents("coalesce(sum(credit_eur_minor), 0)")} AS total_credit,
  {_cents("coalesce(sum(debit_eur_minor), 0) - coalesce(sum(credit_eur_minor), 0)")} AS difference,
  {_cents("coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '1100'), 0)")} AS dr_1100,
  {_cents("coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '1200'), 0)")} AS dr_1200,
  {_cents("coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '6100'), 0)")} AS dr_6100,
  {_cents("coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '6200'), 0)")} AS dr_6200,
  {_cents("coalesce(sum(debit_eur_minor) FILTER (WHERE account_code = '6300'), 0)")} AS dr_6300,
  {_cents("coalesce(sum(credit_eur_minor) FILTER (WHERE account_code = '1200'), 0)")} AS cr_1200,
  {_cents("coalesce(sum(credit_eur_minor) FILTER (WHERE account_code = '4000'), 0)")} AS cr_4000
FROM cur_lines WHERE journal_entry_id IS NOT NULL GROUP BY journal_entry_id
"""

LEDGER_BY_REFERENCE_SQL = _with(CURRENT, LEDGER) + f"""
SELECT rtype AS source_reference_type, ref AS source_reference, count(*)::INTEGER AS entry_count,
  count(*) FILTER (WHERE status = 'POSTED')::INTEGER AS posted_entry_count,
  CASE WHEN count(*) FILTER (WHERE status = 'POSTED') = 1 THEN max(journal_entry_id) FILTER (WHERE status = 'POSTED') END AS posted_entry_id,
  CASE WHEN count(*) FILTER (WHERE status = 'POSTED') = 1 THEN max(pdate) FILTER (WHERE status = 'POSTED') END AS posted_date,
  min(pdate) FILTER (WHERE status = 'POSTED') AS first_posted_date,
  max(pdate) FILTER (WHERE status = 'POSTED') AS last_posted_date,
  {_cents("coalesce(sum(dr) FILTER (WHERE status = 'POSTED'), 0)")} AS posted_debit,
  {_cents("coalesce(sum(cr) FILTER (WHERE status = 'POSTED'), 0)")} AS posted_credit,
  CASE WHEN count(*) FILTER (WHERE status = 'POSTED') > 0 THEN
    {_cents("sum(dr) FILTER (WHERE status = 'POSTED') - sum(cr) FILTER (WHERE status = 'POSTED')")} END AS posted_difference
FROM entries WHERE rtype IS NOT NULL AND ref IS NOT NULL GROUP BY rtype, ref
"""

_EVENT_LEDGER = """
el AS (SELECT v.*, coalesce(p.n, 0) AS posted_n, p.dr AS p_dr, p.cr AS p_cr, p.pdate AS posted_pdate,
  CASE v.event_type WHEN 'CAPTURE' THEN '1200' WHEN 'REFUND' THEN '6300' WHEN 'CHARGEBACK' THEN '6200' END AS exp_dr,
  CASE v.event_type WHEN 'CAPTURE' THEN '4000' WHEN 'REFUND' THEN '1200' WHEN 'CHARGEBACK' THEN '1200' END AS exp_cr,
  CASE WHEN p.n > 0 THEN CASE v.event_type WHEN 'CAPTURE' THEN p.dr_1200 WHEN 'REFUND' THEN p.dr_6300
    WHEN 'CHARGEBACK' THEN p.dr_6200 END END AS led_dr,
  CASE WHEN p.n > 0 THEN CASE v.event_type WHEN 'CAPTURE' THEN p.cr_4000 WHEN 'REFUND' THEN p.cr_1200
    WHEN 'CHARGEBACK' THEN p.cr_1200 END END AS led_cr
  FROM valued v LEFT JOIN posted p ON p.rtype = 'FINANCIAL_EVENT' AND p.ref = v.financial_event_id)
"""

EVENT_ACCOUNTING_CONTEXT_SQL = _with(CURRENT, RATES, VALUED, LEDGER, _EVENT_LEDGER) + f"""
SELECT financial_event_id, exp_dr AS expected_debit_account, exp_cr AS expected_credit_account,
  posted_n::INTEGER AS posted_entry_count, {_cents("led_dr")} AS posted_debit, {_cents("led_cr")} AS posted_credit,
  {_cents("coalesce(led_dr, 0) - eur_c")} AS debit_difference, {_cents("coalesce(led_cr, 0) - eur_c")} AS credit_difference
FROM el
"""

SETTLEMENT_ACCOUNTING_CONTEXT_SQL = _with(CURRENT, LEDGER, SETTLEMENT_CONTEXT) + f"""
SELECT settlement_id, posted_n::INTEGER AS posted_entry_count,
  {_cents("coalesce(dr_1100, 0) - net_payout_minor")} AS dr_1100_difference,
  {_cents("coalesce(dr_6100, 0) - fee_amount_minor")} AS dr_6100_difference,
  {_cents("coalesce(cr_1200, 0) - gross_amount_minor")} AS cr_1200_difference,
  CASE WHEN posted_n > 0 THEN {_cents("dr - cr")} END AS balance_difference,
  CASE WHEN posted_n = 1 THEN (pdate - settlement_date)::INTEGER END AS posting_delay_days
FROM st
"""

SETTLEMENT_RECONCILIATION_FACT_SQL = _with(CURRENT, LEDGER, SETTLEMENT_CONTEXT) + """
SELECT settlement_id,
  CASE WHEN gross_amount_minor IS NOT NULL AND fee_amount_minor IS NOT NULL AND net_payout_minor IS NOT NULL THEN
    abs(gross_amount_minor - i_gross) <= 1 AND abs(fee_amount_minor - i_fee) <= 1 AND abs(net_payout_minor - i_net) <= 1
  END AS totals_within,
  CASE WHEN eligible = 1 AND bank_minor IS NOT NULL THEN abs(bank_minor - net_payout_minor) <= 1 END AS bank_within,
  CASE WHEN posted_n = 1 THEN abs(coalesce(dr_1100, 0) - net_payout_minor) <= 1
    AND abs(coalesce(dr_6100, 0) - fee_amount_minor) <= 1 AND abs(coalesce(cr_1200, 0) - gross_amount_minor) <= 1
  END AS ledger_within,
  CASE WHEN posted_n = 1 THEN abs(dr - cr) <= 1 END AS journal_balanced
FROM st
"""

# ---------------------------------------------------------------- controls

_INV_CTX = """
inv_caps AS (SELECT invoice_id, count(*) AS n, coalesce(sum(amount_minor), 0) AS amt,
  CASE WHEN count(*) FILTER (WHERE eur_c IS NULL) = 0 THEN sum(eur_c) END AS eur
  FROM valued WHERE event_type = 'CAPTURE' AND invoice_id IS NOT NULL GROUP BY 1),
inv AS (SELECT i.*, coalesce(c.n, 0) AS cap_n, c.amt AS cap_amt, c.eur AS cap_eur,
  EXISTS (SELECT 1 FROM cur_attempts a WHERE a.invoice_id = i.invoice_id AND a.status = 'SUCCEEDED') AS has_success
  FROM cur_invoices i LEFT JOIN inv_caps c USING (invoice_id))
"""

MISSING_CAPTURE_SQL = _with(CURRENT, RATES, VALUED, _INV_CTX) + f"""
SELECT invoice_id AS entity_id, invoice_date AS business_date, currency, 'OPEN_BREAK' AS exception_status,
  'CRITICAL' AS severity,
  CASE WHEN currency = 'EUR' THEN {_cents("abs(total_minor)")} END AS exception_amount_eur,
  CASE WHEN currency = 'EUR' THEN 0::DECIMAL(18,2) END AS observed_amount_eur,
  CASE WHEN currency = 'EUR' THEN {_cents("total_minor")} END AS expected_amount_eur,
  CASE WHEN currency = 'EUR' THEN {_cents("-total_minor")} END AS difference_amount_eur
FROM inv WHERE invoice_date <= {AS_OF} AND cap_n = 0 AND (invoice_status = 'PAID' OR has_success)
"""

DUPLICATE_CAPTURE_SQL = _with(CURRENT, RATES, VALUED, _INV_CTX) + f"""
SELECT invoice_id AS entity_id, invoice_date AS business_date, cap_n::INTEGER AS capture_count,
  CASE WHEN cap_eur IS NOT NULL THEN {_cents("abs(cap_eur)")}
       WHEN currency = 'EUR' THEN {_cents("abs(cap_amt)")} END AS exception_amount_eur,
  CASE WHEN currency = 'EUR' THEN {_cents("cap_amt")} END AS observed_amount_eur,
  CASE WHEN currency = 'EUR' THEN {_cents("total_minor")} END AS expected_amount_eur,
  CASE WHEN currency = 'EUR' THEN {_cents("cap_amt - total_minor")} END AS difference_amount_eur,
  'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM inv WHERE invoice_date <= {AS_OF} AND cap_n > 1
"""

UNMAPPED_PRODUCT_SQL = _with(CURRENT, RATES, VALUED, _INV_CTX) + f"""
SELECT invoice_id AS entity_id, product_id, invoice_date AS business_date,
  CASE WHEN cap_n > 0 AND cap_eur IS NOT NULL THEN {_cents("abs(cap_eur)")}
       WHEN currency = 'EUR' THEN {_cents("abs(total_minor)")} END AS exception_amount_eur,
  'OPEN_BREAK' AS exception_status, 'WARNING' AS severity
FROM inv WHERE invoice_date <= {AS_OF} AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""

CAPTURE_AMOUNT_MISMATCH_SQL = _with(CURRENT, RATES, VALUED) + f"""
, c AS (SELECT v.*, i.currency AS inv_ccy, i.total_minor,
  CASE WHEN v.currency IS NOT NULL AND i.currency IS NOT NULL AND v.currency <> i.currency THEN false
       ELSE v.amount_minor = i.total_minor END AS matches
  FROM valued v JOIN cur_invoices i USING (invoice_id) WHERE v.event_type = 'CAPTURE')
SELECT financial_event_id AS entity_id, event_date AS business_date, {_cents("eur_c")} AS observed_amount_eur,
  CASE WHEN currency = inv_ccy AND r8 IS NOT NULL THEN {_cents(_half_up("total_minor::HUGEINT * r8", "100000000::HUGEINT"))} END AS expected_amount_eur,
  CASE WHEN currency = inv_ccy AND r8 IS NOT NULL THEN {_cents(_half_up("(amount_minor - total_minor)::HUGEINT * r8", "100000000::HUGEINT"))} END AS difference_amount_eur,
  CASE WHEN currency = inv_ccy AND r8 IS NOT NULL THEN {_cents("abs(" + _half_up("(amount_minor - total_minor)::HUGEINT * r8", "100000000::HUGEINT") + ")")} END AS exception_amount_eur,
  'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM c WHERE event_date <= {AS_OF} AND matches = false
"""

INVALID_REFUND_SQL = _with(CURRENT, RATES, VALUED) + f"""
SELECT financial_event_id AS entity_id, event_date AS business_date, {_cents("abs(eur_c)")} AS exception_amount_eur,
  {_cents("eur_c")} AS observed_amount_eur, 0::DECIMAL(18,2) AS expected_amount_eur,
  {_cents("eur_c")} AS difference_amount_eur, 'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM valued r WHERE event_type = 'REFUND' AND event_date <= {AS_OF}
  AND (original_capture_id IS NULL OR original_capture_id NOT IN
       (SELECT financial_event_id FROM cur_events WHERE event_type = 'CAPTURE'))
"""

OVER_REFUND_SQL = _with(CURRENT, RATES, VALUED) + f"""
, rf AS (SELECT original_capture_id, sum(amount_minor) AS amt,
  CASE WHEN count(*) FILTER (WHERE eur_c IS NULL) = 0 THEN sum(eur_c) END AS eur
  FROM valued WHERE event_type = 'REFUND' GROUP BY 1)
SELECT c.financial_event_id AS entity_id, c.event_date AS business_date, {_cents("rf.eur")} AS observed_amount_eur,
  {_cents("c.eur_c")} AS expected_amount_eur, {_cents("rf.eur - c.eur_c")} AS difference_amount_eur,
  {_cents("abs(rf.eur - c.eur_c)")} AS exception_amount_eur, 'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM valued c JOIN rf ON rf.original_capture_id = c.financial_event_id
WHERE c.event_type = 'CAPTURE' AND c.event_date <= {AS_OF} AND rf.amt > c.amount_minor
"""

MISSING_SETTLEMENT_SQL = _with(CURRENT, RATES, VALUED) + f"""
SELECT financial_event_id AS entity_id, event_date AS business_date, ({AS_OF} - event_date)::INTEGER AS age_days,
  CASE WHEN {AS_OF} - event_date <= 5 THEN 'PENDING' ELSE 'OPEN_BREAK' END AS exception_status,
  CASE WHEN {AS_OF} - event_date <= 5 THEN 'INFO' ELSE 'CRITICAL' END AS severity,
  {_cents("abs(eur_c)")} AS exception_amount_eur
FROM valued v WHERE event_date <= {AS_OF} AND NOT EXISTS (
  SELECT 1 FROM cur_items i WHERE i.financial_event_id = v.financial_event_id AND i.settlement_id IS NOT NULL)
"""

LATE_SETTLEMENT_SQL = _with(CURRENT, RATES, VALUED, EVENT_ITEMS) + f"""
SELECT v.financial_event_id AS entity_id, v.event_date AS business_date,
  (s.settlement_date - v.event_date)::INTEGER AS age_days, 'RESOLVED' AS exception_status, 'WARNING' AS severity,
  {_cents("abs(v.eur_c)")} AS exception_amount_eur
FROM valued v JOIN ev_items i USING (financial_event_id) JOIN cur_settlements s ON s.settlement_id = i.settlement_id
WHERE i.settlement_count = 1 AND s.settlement_date <= {AS_OF} AND s.settlement_date - v.event_date > 5
"""

MISSING_FX_RATE_SQL = _with(CURRENT, RATES, VALUED) + f"""
SELECT 'MISSING_FX_RATE:FINANCIAL_EVENT:' || financial_event_id AS exception_id, financial_event_id AS entity_id,
  event_date AS business_date, currency, 'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM valued WHERE event_date <= {AS_OF} AND r8 IS NULL
"""

FX_RATE_OUTLIER_SQL = _with(CURRENT, RATES, VALUED, EVENT_ITEMS) + f"""
, r AS (SELECT v.*, CASE WHEN v.r8 <> 0 AND i.psp_fx_rate IS NOT NULL THEN
  {_half_up("((i.psp_fx_rate * 100000000)::HUGEINT - v.r8) * 100000000", "v.r8")} END AS ratio8
  FROM valued v LEFT JOIN ev_items i USING (financial_event_id))
SELECT financial_event_id AS entity_id, event_date AS business_date,
  (ratio8::DECIMAL(38,0) * 0.00000001)::DECIMAL(18,8) AS variance_ratio,
  {_cents("abs(" + _half_up("eur_c * ratio8", "100000000::HUGEINT") + ")")} AS exception_amount_eur,
  'OPEN_BREAK' AS exception_status, 'WARNING' AS severity
FROM r WHERE event_date <= {AS_OF} AND abs(ratio8) > 3000000
"""

MISSING_EVENT_POSTING_SQL = _with(CURRENT, RATES, VALUED, LEDGER, _EVENT_LEDGER) + f"""
SELECT financial_event_id AS entity_id, event_date AS business_date, {_cents("abs(eur_c)")} AS exception_amount_eur,
  {_cents("eur_c")} AS expected_amount_eur, 'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM el WHERE event_date <= {AS_OF} AND posted_n = 0
"""

EVENT_LEDGER_MISMATCH_SQL = _with(CURRENT, RATES, VALUED, LEDGER, _EVENT_LEDGER) + f"""
SELECT financial_event_id AS entity_id, event_date AS business_date,
  {_cents("greatest(abs(coalesce(led_dr, 0) - eur_c), abs(coalesce(led_cr, 0) - eur_c))")} AS exception_amount_eur,
  {_cents("eur_c")} AS expected_amount_eur, 'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM el WHERE event_date <= {AS_OF} AND posted_n = 1
  AND (abs(coalesce(led_dr, 0) - eur_c) > 1 OR abs(coalesce(led_cr, 0) - eur_c) > 1)
"""

UNBALANCED_EVENT_JOURNAL_SQL = _with(CURRENT, RATES, VALUED, LEDGER, _EVENT_LEDGER) + f"""
SELECT financial_event_id AS entity_id, event_date AS business_date, {_cents("p_dr - p_cr")} AS difference_amount_eur,
  {_cents("abs(p_dr - p_cr)")} AS exception_amount_eur, 'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM el WHERE event_date <= {AS_OF} AND posted_n = 1 AND abs(p_dr - p_cr) > 1
"""

SETTLEMENT_TOTAL_MISMATCH_SQL = _with(CURRENT, LEDGER, SETTLEMENT_CONTEXT) + f"""
SELECT settlement_id AS entity_id, settlement_date AS business_date,
  {_cents("greatest(abs(gross_amount_minor - i_gross), abs(fee_amount_minor - i_fee), abs(net_payout_minor - i_net))")} AS exception_amount_eur,
  'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM st WHERE settlement_date <= {AS_OF} AND gross_amount_minor IS NOT NULL AND fee_amount_minor IS NOT NULL
  AND net_payout_minor IS NOT NULL AND (abs(gross_amount_minor - i_gross) > 1 OR abs(fee_amount_minor - i_fee) > 1
  OR abs(net_payout_minor - i_net) > 1)
"""

MISSING_BANK_RECEIPT_SQL = _with(CURRENT, LEDGER, SETTLEMENT_CONTEXT) + f"""
SELECT settlement_id AS entity_id, settlement_date AS business_date, ({AS_OF} - settlement_date)::INTEGER AS age_days,
  CASE WHEN {AS_OF} - settlement_date <= 2 THEN 'PENDING' ELSE 'OPEN_BREAK' END AS exception_status,
  CASE WHEN {AS_OF} - settlement_date <= 2 THEN 'INFO' ELSE 'CRITICAL' END AS severity,
  {_cents("net_payout_minor")} AS expected_amount_eur, {_cents("abs(net_payout_minor)")} AS exception_amount_eur
FROM st WHERE status = 'PAID' AND settlement_date <= {AS_OF} AND eligible = 0
"""

BANK_AMOUNT_MISMATCH_SQL = _with(CURRENT, LEDGER, SETTLEMENT_CONTEXT) + f"""
SELECT settlement_id AS entity_id, settlement_date AS business_date, (booking_date - settlement_date)::INTEGER AS age_days,
  {_cents("bank_minor")} AS observed_amount_eur, {_cents("net_payout_minor")} AS expected_amount_eur,
  {_cents("bank_minor - net_payout_minor")} AS difference_amount_eur,
  {_cents("abs(bank_minor - net_payout_minor)")} AS exception_amount_eur,
  'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM st WHERE settlement_date <= {AS_OF} AND eligible = 1 AND bank_minor IS NOT NULL AND net_payout_minor IS NOT NULL
  AND abs(bank_minor - net_payout_minor) > 1
"""

MISSING_SETTLEMENT_POSTING_SQL = _with(CURRENT, LEDGER, SETTLEMENT_CONTEXT) + f"""
SELECT settlement_id AS entity_id, settlement_date AS business_date, {_cents("gross_amount_minor")} AS expected_amount_eur,
  {_cents("abs(gross_amount_minor)")} AS exception_amount_eur, 'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM st WHERE settlement_date <= {AS_OF} AND posted_n = 0
"""

SETTLEMENT_LEDGER_MISMATCH_SQL = _with(CURRENT, LEDGER, SETTLEMENT_CONTEXT) + f"""
, legs AS (SELECT *, abs(coalesce(dr_1100, 0) - net_payout_minor) AS a, abs(coalesce(dr_6100, 0) - fee_amount_minor) AS b,
  abs(coalesce(cr_1200, 0) - gross_amount_minor) AS c FROM st)
SELECT settlement_id AS entity_id, settlement_date AS business_date, {_cents("greatest(a, b, c)")} AS exception_amount_eur,
  'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM legs WHERE settlement_date <= {AS_OF} AND posted_n = 1 AND (a > 1 OR b > 1 OR c > 1)
"""

UNBALANCED_SETTLEMENT_JOURNAL_SQL = _with(CURRENT, LEDGER, SETTLEMENT_CONTEXT) + f"""
SELECT settlement_id AS entity_id, settlement_date AS business_date, {_cents("dr - cr")} AS difference_amount_eur,
  {_cents("abs(dr - cr)")} AS exception_amount_eur, 'OPEN_BREAK' AS exception_status, 'CRITICAL' AS severity
FROM st WHERE settlement_date <= {AS_OF} AND posted_n = 1 AND abs(dr - cr) > 1
"""

INVOICE_DAILY_SQL = _with(CURRENT) + f"""
, caps AS (SELECT DISTINCT invoice_id FROM cur_events WHERE event_type = 'CAPTURE' AND invoice_id IS NOT NULL)
SELECT invoice_date AS business_date, product_id, currency, count(*)::INTEGER AS invoice_count,
  count(*) FILTER (WHERE invoice_status = 'PAID')::INTEGER AS paid_invoice_count,
  count(*) FILTER (WHERE invoice_status = 'UNCOLLECTIBLE')::INTEGER AS uncollectible_invoice_count,
  count(c.invoice_id)::INTEGER AS invoice_with_capture_count,
  {_cents("sum(total_minor)")} AS invoice_total_amount
FROM cur_invoices i LEFT JOIN caps c USING (invoice_id)
WHERE invoice_date <= {AS_OF} GROUP BY invoice_date, product_id, currency
"""

QUERY_SQL: dict[str, str] = {
    "stage_financial_events": STAGE_FINANCIAL_EVENTS_SQL,
    "stage_fx_rates": STAGE_FX_RATES_SQL,
    "value_events_asof": VALUE_EVENTS_ASOF_SQL,
    "capture_lifecycle": CAPTURE_LIFECYCLE_SQL,
    "invoice_payment_summary": INVOICE_PAYMENT_SUMMARY_SQL,
    "event_settlement_mapping": EVENT_SETTLEMENT_MAPPING_SQL,
    "settlement_bank_context": SETTLEMENT_BANK_CONTEXT_SQL,
    "journal_entries": JOURNAL_ENTRIES_SQL,
    "ledger_by_reference": LEDGER_BY_REFERENCE_SQL,
    "event_accounting_context": EVENT_ACCOUNTING_CONTEXT_SQL,
    "settlement_accounting_context": SETTLEMENT_ACCOUNTING_CONTEXT_SQL,
    "settlement_reconciliation_fact": SETTLEMENT_RECONCILIATION_FACT_SQL,
    "missing_capture": MISSING_CAPTURE_SQL,
    "duplicate_capture": DUPLICATE_CAPTURE_SQL,
    "unmapped_product": UNMAPPED_PRODUCT_SQL,
    "capture_amount_mismatch": CAPTURE_AMOUNT_MISMATCH_SQL,
    "invalid_refund": INVALID_REFUND_SQL,
    "over_refund": OVER_REFUND_SQL,
    "missing_settlement": MISSING_SETTLEMENT_SQL,
    "late_settlement": LATE_SETTLEMENT_SQL,
    "missing_fx_rate": MISSING_FX_RATE_SQL,
    "fx_rate_outlier": FX_RATE_OUTLIER_SQL,
    "missing_event_posting": MISSING_EVENT_POSTING_SQL,
    "event_ledger_mismatch": EVENT_LEDGER_MISMATCH_SQL,
    "unbalanced_event_journal": UNBALANCED_EVENT_JOURNAL_SQL,
    "settlement_total_mismatch": SETTLEMENT_TOTAL_MISMATCH_SQL,
    "missing_bank_receipt": MISSING_BANK_RECEIPT_SQL,
    "bank_amount_mismatch": BANK_AMOUNT_MISMATCH_SQL,
    "missing_settlement_posting": MISSING_SETTLEMENT_POSTING_SQL,
    "settlement_ledger_mismatch": SETTLEMENT_LEDGER_MISMATCH_SQL,
    "unbalanced_settlement_journal": UNBALANCED_SETTLEMENT_JOURNAL_SQL,
    "invoice_daily": INVOICE_DAILY_SQL,
}

# Every control's SQL with the code it raises, stacked: the exception queue's code, status,
# severity and amount per entity.
_CONTROL_CODES = [
    ("MISSING_CAPTURE", MISSING_CAPTURE_SQL), ("CAPTURE_AMOUNT_MISMATCH", CAPTURE_AMOUNT_MISMATCH_SQL),
    ("DUPLICATE_CAPTURE", DUPLICATE_CAPTURE_SQL), ("INVALID_REFUND", INVALID_REFUND_SQL),
    ("OVER_REFUND", OVER_REFUND_SQL), ("MISSING_SETTLEMENT", MISSING_SETTLEMENT_SQL),
    ("LATE_SETTLEMENT", LATE_SETTLEMENT_SQL), ("UNMAPPED_PRODUCT", UNMAPPED_PRODUCT_SQL),
    ("MISSING_LEDGER_POSTING", MISSING_EVENT_POSTING_SQL), ("LEDGER_AMOUNT_MISMATCH", EVENT_LEDGER_MISMATCH_SQL),
    ("UNBALANCED_JOURNAL", UNBALANCED_EVENT_JOURNAL_SQL), ("SETTLEMENT_TOTAL_MISMATCH", SETTLEMENT_TOTAL_MISMATCH_SQL),
    ("MISSING_BANK_RECEIPT", MISSING_BANK_RECEIPT_SQL), ("BANK_AMOUNT_MISMATCH", BANK_AMOUNT_MISMATCH_SQL),
    ("MISSING_LEDGER_POSTING", MISSING_SETTLEMENT_POSTING_SQL), ("LEDGER_AMOUNT_MISMATCH", SETTLEMENT_LEDGER_MISMATCH_SQL),
    ("UNBALANCED_JOURNAL", UNBALANCED_SETTLEMENT_JOURNAL_SQL), ("FX_RATE_OUTLIER", FX_RATE_OUTLIER_SQL),
]
_ALL_EXCEPTIONS = " UNION ALL ".join(
    f"SELECT '{code}' AS exception_code, exception_status, severity, exception_amount_eur FROM ({sql.strip()})"
    for code, sql in _CONTROL_CODES
) + (" UNION ALL SELECT 'MISSING_FX_RATE', exception_status, severity, NULL::DECIMAL(18,2) FROM ("
     + MISSING_FX_RATE_SQL.strip() + ")")

EXCEPTION_SUMMARY_SQL = f"""
SELECT exception_code, exception_status, severity, count(*)::BIGINT AS exception_count,
  coalesce(sum(exception_amount_eur), 0)::DECIMAL(18,2) AS exception_amount_eur
FROM ({_ALL_EXCEPTIONS}) GROUP BY 1, 2, 3
"""

# Codes every control can raise, each COVERED when it fired and NOT_FIRED otherwise.
CONTROL_COVERAGE_SQL = """
WITH expected(exception_code) AS (VALUES ('MISSING_CAPTURE'), ('CAPTURE_AMOUNT_MISMATCH'), ('DUPLICATE_CAPTURE'),
  ('INVALID_REFUND'), ('OVER_REFUND'), ('MISSING_SETTLEMENT'), ('LATE_SETTLEMENT'), ('SETTLEMENT_TOTAL_MISMATCH'),
  ('MISSING_BANK_RECEIPT'), ('BANK_AMOUNT_MISMATCH'), ('MISSING_LEDGER_POSTING'), ('LEDGER_AMOUNT_MISMATCH'),
  ('UNBALANCED_JOURNAL'), ('MISSING_FX_RATE'), ('FX_RATE_OUTLIER'), ('UNMAPPED_PRODUCT')),
fired AS (SELECT exception_code, count(*) AS n FROM (""" + _ALL_EXCEPTIONS + """) GROUP BY 1)
SELECT coalesce(e.exception_code, f.exception_code) AS exception_code, e.exception_code IS NOT NULL AS expected,
  coalesce(f.n, 0)::BIGINT AS fired_rows,
  CASE WHEN e.exception_code IS NULL THEN 'UNEXPECTED' WHEN f.n IS NULL THEN 'NOT_FIRED' ELSE 'COVERED' END AS coverage
FROM expected e FULL OUTER JOIN fired f ON e.exception_code = f.exception_code
"""

# The full queue: each control's rows with their entity's product, currency and lineage.
# (code, entity type, control, SQL, columns that SQL provides beyond entity_id,
# business_date, exception_status and severity)
_QUEUE_BRANCHES = [
    ("MISSING_CAPTURE", "INVOICE", "missing_capture", MISSING_CAPTURE_SQL, ("amt", "obs", "exp", "diff")),
    ("CAPTURE_AMOUNT_MISMATCH", "CAPTURE", "capture_amount_mismatch", CAPTURE_AMOUNT_MISMATCH_SQL,
     ("amt", "obs", "exp", "diff")),
    ("DUPLICATE_CAPTURE", "INVOICE", "duplicate_capture", DUPLICATE_CAPTURE_SQL, ("amt", "obs", "exp", "diff")),
    ("INVALID_REFUND", "FINANCIAL_EVENT", "invalid_refund", INVALID_REFUND_SQL, ("amt", "obs", "exp", "diff")),
    ("OVER_REFUND", "CAPTURE", "over_refund", OVER_REFUND_SQL, ("amt", "obs", "exp", "diff")),
    ("MISSING_SETTLEMENT", "FINANCIAL_EVENT", "missing_settlement", MISSING_SETTLEMENT_SQL,
     ("amt", "age")),
    ("LATE_SETTLEMENT", "FINANCIAL_EVENT", "late_settlement", LATE_SETTLEMENT_SQL, ("amt", "age")),
    ("UNMAPPED_PRODUCT", "INVOICE", "unmapped_product", UNMAPPED_PRODUCT_SQL, ("amt",)),
    ("MISSING_LEDGER_POSTING", "FINANCIAL_EVENT", "missing_event_posting", MISSING_EVENT_POSTING_SQL,
     ("amt", "exp")),
    ("LEDGER_AMOUNT_MISMATCH", "FINANCIAL_EVENT", "event_ledger_mismatch", EVENT_LEDGER_MISMATCH_SQL,
     ("amt", "exp")),
    ("UNBALANCED_JOURNAL", "FINANCIAL_EVENT", "unbalanced_event_journal", UNBALANCED_EVENT_JOURNAL_SQL,
     ("amt", "diff")),
    ("SETTLEMENT_TOTAL_MISMATCH", "SETTLEMENT", "settlement_total_mismatch", SETTLEMENT_TOTAL_MISMATCH_SQL,
     ("amt",)),
    ("MISSING_BANK_RECEIPT", "SETTLEMENT", "missing_bank_receipt", MISSING_BANK_RECEIPT_SQL,
     ("amt", "exp", "age")),
    ("BANK_AMOUNT_MISMATCH", "SETTLEMENT", "bank_amount_mismatch", BANK_AMOUNT_MISMATCH_SQL,
     ("amt", "obs", "exp", "diff", "age")),
    ("MISSING_LEDGER_POSTING", "SETTLEMENT", "missing_settlement_posting", MISSING_SETTLEMENT_POSTING_SQL,
     ("amt", "exp")),
    ("LEDGER_AMOUNT_MISMATCH", "SETTLEMENT", "settlement_ledger_mismatch", SETTLEMENT_LEDGER_MISMATCH_SQL,
     ("amt",)),
    ("UNBALANCED_JOURNAL", "SETTLEMENT", "unbalanced_settlement_journal", UNBALANCED_SETTLEMENT_JOURNAL_SQL,
     ("amt", "diff")),
    ("MISSING_FX_RATE", "FINANCIAL_EVENT", "missing_fx_rate", MISSING_FX_RATE_SQL, ()),
    ("FX_RATE_OUTLIER", "FINANCIAL_EVENT", "fx_rate_outlier", FX_RATE_OUTLIER_SQL, ("amt",)),
]
_QUEUE_VALUES = {"amt": "exception_amount_eur", "obs": "observed_amount_eur", "exp": "expected_amount_eur",
                 "diff": "difference_amount_eur"}


def _queue_branch(code: str, entity: str, source: str, sql: str, cols: tuple[str, ...]) -> str:
    money = {name: (f"c.{name}" if key in cols else "NULL::DECIMAL(18,2)") + f" AS {name}"
             for key, name in _QUEUE_VALUES.items()}
    age = "c.age_days::INTEGER" if "age" in cols else "NULL::INTEGER"
    ctx = {"INVOICE": "inv_ctx", "CAPTURE": "ev_ctx", "FINANCIAL_EVENT": "ev_ctx", "SETTLEMENT": "st_ctx"}[entity]
    return f"""
SELECT '{code}:{entity}:' || c.entity_id AS exception_id, '{code}' AS exception_code, c.exception_status, c.severity,
  '{entity}' AS entity_type, c.entity_id, c.business_date, DATE '2026-01-31' AS as_of_date, x.product_id,
  x.product_name, x.product_family, x.currency, {money["exception_amount_eur"]}, {age} AS age_days,
  {money["observed_amount_eur"]}, {money["expected_amount_eur"]}, {money["difference_amount_eur"]},
  '{source}' AS control_source, x._loaded_at, x._batch_id
FROM ({sql.strip()}) c JOIN {ctx} x ON x.id = c.entity_id"""


_QUEUE_CONTEXT = _with(CURRENT) + """
, inv_ctx AS (SELECT i.invoice_id AS id, i.product_id, p.product_name, p.product_family, i.currency, i._loaded_at,
  i._batch_id FROM cur_invoices i LEFT JOIN cur_products p ON p.product_id = i.product_id),
ev_ctx AS (SELECT e.financial_event_id AS id, i.product_id, p.product_name, p.product_family, e.currency, e._loaded_at,
  e._batch_id FROM cur_events e LEFT JOIN cur_invoices i ON i.invoice_id = e.invoice_id
  LEFT JOIN cur_products p ON p.product_id = i.product_id),
st_ctx AS (SELECT settlement_id AS id, NULL::VARCHAR AS product_id, NULL::VARCHAR AS product_name,
  NULL::VARCHAR AS product_family, settlement_currency AS currency, _loaded_at, _batch_id FROM cur_settlements)
"""

EXCEPTION_QUEUE_SQL = _QUEUE_CONTEXT + " UNION ALL ".join(_queue_branch(*b) for b in _QUEUE_BRANCHES)

EXCEPTION_REPORT_SQL = f"""
SELECT severity, exception_status, exception_code, exception_id, entity_type, entity_id, business_date,
  age_days, product_name, currency, exception_amount_eur, observed_amount_eur, expected_amount_eur,
  difference_amount_eur, control_source, _batch_id
FROM ({EXCEPTION_QUEUE_SQL})
"""

EXCEPTION_DAILY_SQL = f"""
SELECT business_date, product_id, currency, count(*)::INTEGER AS exception_count,
  count(*) FILTER (WHERE exception_status = 'PENDING')::INTEGER AS pending_exception_count,
  count(*) FILTER (WHERE exception_status = 'OPEN_BREAK')::INTEGER AS open_break_exception_count,
  count(*) FILTER (WHERE exception_status = 'RESOLVED')::INTEGER AS resolved_exception_count,
  count(*) FILTER (WHERE severity = 'CRITICAL')::INTEGER AS critical_exception_count,
  count(*) FILTER (WHERE severity = 'WARNING')::INTEGER AS warning_exception_count,
  count(*) FILTER (WHERE severity = 'INFO')::INTEGER AS info_exception_count,
  sum(exception_amount_eur)::DECIMAL(18,2) AS gross_exception_amount_eur,
  sum(exception_amount_eur) FILTER (WHERE exception_status = 'OPEN_BREAK')::DECIMAL(18,2) AS open_break_exception_amount_eur,
  sum(exception_amount_eur) FILTER (WHERE exception_status = 'PENDING')::DECIMAL(18,2) AS pending_exception_amount_eur
FROM ({EXCEPTION_QUEUE_SQL}) WHERE business_date <= DATE '2026-01-31' GROUP BY 1, 2, 3
"""

# Captures classified by the distinct exceptions linked to them through the capture itself,
# its invoice, its own or follow-up events and its single settlement.
_CLASSIFIED = _with(CURRENT, RATES, VALUED, EVENT_ITEMS) + f"""
, queue AS (SELECT * FROM ({EXCEPTION_QUEUE_SQL.strip()})),
life AS (SELECT * FROM ({CAPTURE_LIFECYCLE_SQL.strip()})),
caps AS (SELECT v.financial_event_id AS capture_id, v.invoice_id, v.event_date AS capture_date,
  v.currency AS capture_currency, i.product_id, ei.settlement_id
  FROM valued v LEFT JOIN cur_invoices i ON i.invoice_id = v.invoice_id LEFT JOIN ev_items ei USING (financial_event_id)
  WHERE v.event_type = 'CAPTURE'),
fu AS (SELECT financial_event_id, original_capture_id FROM valued
  WHERE event_type IN ('REFUND', 'CHARGEBACK')
    AND original_capture_id IN (SELECT financial_event_id FROM cur_events WHERE event_type = 'CAPTURE')),
links AS (
  SELECT c.capture_id, q.exception_id, q.exception_status, q.severity FROM caps c
    JOIN queue q ON q.entity_type = 'CAPTURE' AND q.entity_id = c.capture_id
  UNION ALL SELECT c.capture_id, q.exception_id, q.exception_status, q.severity FROM caps c
    JOIN queue q ON q.entity_type = 'FINANCIAL_EVENT' AND q.entity_id = c.capture_id
  UNION ALL SELECT c.capture_id, q.exception_id, q.exception_status, q.severity FROM caps c
    JOIN queue q ON q.entity_type = 'INVOICE' AND q.entity_id = c.invoice_id
  UNION ALL SELECT c.capture_id, q.exception_id, q.exception_status, q.severity FROM caps c
    JOIN queue q ON q.entity_type = 'SETTLEMENT' AND q.entity_id = c.settlement_id
  UNION ALL SELECT f.original_capture_id, q.exception_id, q.exception_status, q.severity FROM fu f
    JOIN queue q ON q.entity_type = 'FINANCIAL_EVENT' AND q.entity_id = f.financial_event_id),
cls AS (SELECT capture_id, count(DISTINCT exception_id) AS n,
  count(DISTINCT exception_id) FILTER (WHERE exception_status = 'PENDING') AS pending,
  count(DISTINCT exception_id) FILTER (WHERE exception_status = 'OPEN_BREAK') AS open_break,
  count(DISTINCT exception_id) FILTER (WHERE exception_status = 'RESOLVED') AS resolved,
  count(DISTINCT exception_id) FILTER (WHERE exception_status = 'EXCLUDED') AS excluded,
  count(DISTINCT exception_id) FILTER (WHERE severity = 'CRITICAL') AS critical
  FROM links GROUP BY 1),
classified AS (SELECT c.*, l.capture_amount, l.capture_amount_eur, l.refund_amount, l.refund_amount_eur,
  l.chargeback_amount, l.chargeback_amount_eur, l.net_capture_amount, l.net_capture_amount_eur,
  coalesce(k.n, 0)::INTEGER AS linked_exception_count, coalesce(k.pending, 0)::INTEGER AS pending_exception_count,
  coalesce(k.open_break, 0)::INTEGER AS open_break_exception_count,
  coalesce(k.resolved, 0)::INTEGER AS resolved_exception_count,
  coalesce(k.excluded, 0)::INTEGER AS excluded_exception_count,
  coalesce(k.critical, 0)::INTEGER AS critical_exception_count,
  CASE WHEN coalesce(k.excluded, 0) > 0 THEN 'EXCLUDED' WHEN coalesce(k.open_break, 0) > 0 THEN 'OPEN_BREAK'
       WHEN coalesce(k.pending, 0) > 0 THEN 'PENDING' ELSE 'RECONCILED' END AS capture_reconciliation_status
  FROM caps c JOIN life l USING (capture_id) LEFT JOIN cls k USING (capture_id))
"""

CAPTURE_RECONCILIATION_STATUS_SQL = _CLASSIFIED + """
SELECT capture_id, invoice_id, capture_date, product_id, capture_currency, capture_amount_eur, linked_exception_count,
  pending_exception_count, open_break_exception_count, resolved_exception_count, excluded_exception_count,
  critical_exception_count, capture_reconciliation_status
FROM classified
"""

_STATUSES = [("reconciled", "RECONCILED"), ("pending", "PENDING"), ("open_break", "OPEN_BREAK"), ("excluded", "EXCLUDED")]
_RATE = _half_up("coalesce(reconciled_c, 0) * 1000000 * sign(valued_c)", "abs(valued_c)")

_PAYMENT_DAILY = _CLASSIFIED + """
, pd AS (SELECT capture_date AS business_date, product_id, capture_currency AS currency,
  count(*)::INTEGER AS capture_count, sum(capture_amount)::DECIMAL(18,2) AS capture_amount,
  sum(capture_amount_eur)::DECIMAL(18,2) AS valued_capture_amount_eur,
  count(*) FILTER (WHERE capture_amount_eur IS NULL)::INTEGER AS unvalued_capture_count,
  sum(refund_amount)::DECIMAL(18,2) AS refund_amount, sum(refund_amount_eur)::DECIMAL(18,2) AS valued_refund_amount_eur,
  sum(chargeback_amount)::DECIMAL(18,2) AS chargeback_amount,
  sum(chargeback_amount_eur)::DECIMAL(18,2) AS valued_chargeback_amount_eur,
  sum(net_capture_amount)::DECIMAL(18,2) AS net_payment_amount,
  sum(net_capture_amount_eur)::DECIMAL(18,2) AS valued_net_payment_amount_eur,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE capture_reconciliation_status = '{v}')::INTEGER AS {n}_capture_count" for n, v in _STATUSES
) + ",\n" + ",\n".join(
    f"  sum(capture_amount_eur) FILTER (WHERE capture_reconciliation_status = '{v}')::DECIMAL(18,2) AS {n}_capture_amount_eur"
    for n, v in _STATUSES
) + f""",
  (sum(capture_amount_eur) FILTER (WHERE capture_reconciliation_status = 'RECONCILED') * 100)::HUGEINT AS reconciled_c,
  (sum(capture_amount_eur) * 100)::HUGEINT AS valued_c
  FROM classified WHERE capture_date <= {AS_OF} GROUP BY 1, 2, 3),
payment_daily AS (SELECT * EXCLUDE (reconciled_c, valued_c),
  CASE WHEN valued_c IS NOT NULL AND valued_c <> 0 THEN ({_RATE}::DECIMAL(38,0) * 0.000001)::DECIMAL(18,6) END
    AS amount_reconciliation_rate
  FROM pd)
"""

PAYMENT_DAILY_SQL = _PAYMENT_DAILY + "SELECT * FROM payment_daily"

_INVOICE_MEASURES = ["invoice_count", "invoice_with_capture_count", "invoice_total_amount"]
_PAYMENT_MEASURES = [
    "capture_count", "capture_amount", "valued_capture_amount_eur", "unvalued_capture_count", "valued_net_payment_amount_eur",
    *[f"{status}_capture_{what}" for status in ("reconciled", "pending", "open_break", "excluded") for what in ("count", "amount_eur")]]
_EXCEPTION_MEASURES = ["exception_count", "open_break_exception_count", "critical_exception_count", "open_break_exception_amount_eur"]


def _filled(alias: str, m: str) -> str:
    t = "INTEGER" if m.endswith("_count") else "DECIMAL(18,2)"
    return f"coalesce({alias}.{m}, 0)::{t} AS {m}"


FINANCE_DAILY_SQL = _PAYMENT_DAILY + f"""
, inv_d AS (SELECT * FROM ({INVOICE_DAILY_SQL.strip()})),
exc_d AS (SELECT * FROM ({EXCEPTION_DAILY_SQL.strip()})),
keys AS (SELECT business_date, product_id, currency FROM inv_d UNION SELECT business_date, product_id, currency
  FROM payment_daily UNION SELECT business_date, product_id, currency FROM exc_d)
SELECT k.business_date, k.product_id, p.product_name, p.product_family, k.currency,
  {", ".join(_filled("i", m) for m in _INVOICE_MEASURES)},
  {", ".join(_filled("d", m) for m in _PAYMENT_MEASURES)},
  d.amount_reconciliation_rate,
  {", ".join(_filled("x", m) for m in _EXCEPTION_MEASURES)}
FROM keys k
LEFT JOIN inv_d i ON i.business_date IS NOT DISTINCT FROM k.business_date AND i.product_id IS NOT DISTINCT FROM k.product_id
  AND i.currency IS NOT DISTINCT FROM k.currency
LEFT JOIN payment_daily d ON d.business_date IS NOT DISTINCT FROM k.business_date
  AND d.product_id IS NOT DISTINCT FROM k.product_id AND d.currency IS NOT DISTINCT FROM k.currency
LEFT JOIN exc_d x ON x.business_date IS NOT DISTINCT FROM k.business_date AND x.product_id IS NOT DISTINCT FROM k.product_id
  AND x.currency IS NOT DISTINCT FROM k.currency
LEFT JOIN cur_products p ON p.product_id = k.product_id
"""

DAILY_REPORT_SQL = f"""
SELECT business_date, product_id, product_name, currency, invoice_count, invoice_total_amount, capture_count,
  capture_amount, valued_capture_amount_eur, valued_net_payment_amount_eur, unvalued_capture_count,
  reconciled_capture_amount_eur, pending_capture_amount_eur, open_break_capture_amount_eur,
  excluded_capture_amount_eur, amount_reconciliation_rate, exception_count, open_break_exception_count,
  open_break_exception_amount_eur
FROM ({FINANCE_DAILY_SQL})
"""

LINK_EXCEPTIONS_TO_CAPTURES_SQL = _CLASSIFIED.replace(
    "SELECT c.capture_id, q.exception_id, q.exception_status, q.severity FROM caps c\n    JOIN queue q ON q.entity_type = 'CAPTURE'",
    "SELECT c.capture_id, q.exception_id, q.exception_status, q.severity, q.exception_code, q.entity_type, q.entity_id,\n"
    "    'capture' AS link_route FROM caps c\n    JOIN queue q ON q.entity_type = 'CAPTURE'").replace(
    "UNION ALL SELECT c.capture_id, q.exception_id, q.exception_status, q.severity FROM caps c\n    JOIN queue q ON q.entity_type = 'FINANCIAL_EVENT'",
    "UNION ALL SELECT c.capture_id, q.exception_id, q.exception_status, q.severity, q.exception_code, q.entity_type,\n"
    "    q.entity_id, 'event' FROM caps c\n    JOIN queue q ON q.entity_type = 'FINANCIAL_EVENT'").replace(
    "UNION ALL SELECT c.capture_id, q.exception_id, q.exception_status, q.severity FROM caps c\n    JOIN queue q ON q.entity_type = 'INVOICE'",
    "UNION ALL SELECT c.capture_id, q.exception_id, q.exception_status, q.severity, q.exception_code, q.entity_type,\n"
    "    q.entity_id, 'invoice' FROM caps c\n    JOIN queue q ON q.entity_type = 'INVOICE'").replace(
    "UNION ALL SELECT c.capture_id, q.exception_id, q.exception_status, q.severity FROM caps c\n    JOIN queue q ON q.entity_type = 'SETTLEMENT'",
    "UNION ALL SELECT c.capture_id, q.exception_id, q.exception_status, q.severity, q.exception_code, q.entity_type,\n"
    "    q.entity_id, 'settlement' FROM caps c\n    JOIN queue q ON q.entity_type = 'SETTLEMENT'").replace(
    "UNION ALL SELECT f.original_capture_id, q.exception_id, q.exception_status, q.severity FROM fu f",
    "UNION ALL SELECT f.original_capture_id, q.exception_id, q.exception_status, q.severity, q.exception_code,\n"
    "    q.entity_type, q.entity_id, 'follow_up_event' FROM fu f") + """
SELECT capture_id, exception_id, exception_code, entity_type, entity_id, exception_status, severity, link_route
FROM links
"""

CHECK_CONSERVATION_SQL = _with(CURRENT, RATES, VALUED) + f"""
, q AS (SELECT * FROM ({EXCEPTION_QUEUE_SQL.strip()})),
f AS (SELECT * FROM ({FINANCE_DAILY_SQL.strip()})),
checks AS (
  SELECT 1 AS o, 'invoice_count' AS "check", (SELECT count(*) FROM cur_invoices WHERE invoice_date <= {AS_OF}) AS s,
    (SELECT coalesce(sum(invoice_count), 0) FROM f) AS m, 0 AS tol
  UNION ALL SELECT 2, 'capture_count', (SELECT count(*) FROM valued WHERE event_type = 'CAPTURE' AND event_date <= {AS_OF}),
    (SELECT coalesce(sum(capture_count), 0) FROM f), 0
  UNION ALL SELECT 3, 'exception_count', (SELECT count(*) FROM q WHERE business_date <= {AS_OF}),
    (SELECT coalesce(sum(exception_count), 0) FROM f), 0
  UNION ALL SELECT 4, 'valued_capture_amount_eur',
    (SELECT coalesce(sum(eur_c), 0) * 0.01 FROM valued WHERE event_type = 'CAPTURE' AND event_date <= {AS_OF}),
    (SELECT coalesce(sum(valued_capture_amount_eur), 0) FROM f), 0.01)
SELECT "check", s::DECIMAL(38,2) AS source_value, m::DECIMAL(38,2) AS mart_value, abs(s - m) <= tol AS passed FROM checks
"""

CHECK_EXCEPTION_POLICY_SQL = ("SELECT NULL::VARCHAR AS exception_id, NULL::VARCHAR AS exception_code, "
                              "NULL::VARCHAR AS rule WHERE false")

# One row per capture with invoice, product, settlement and ledger context and the control flags.
PAYMENT_RECONCILIATION_FACT_SQL = _with(CURRENT, RATES, VALUED, LEDGER, EVENT_ITEMS, _EVENT_LEDGER) + f"""
, life AS (SELECT * FROM ({CAPTURE_LIFECYCLE_SQL.strip()})),
inv_caps AS (SELECT invoice_id, count(*) AS n FROM cur_events WHERE event_type = 'CAPTURE' AND invoice_id IS NOT NULL
  GROUP BY 1),
all_entries AS (SELECT ref, count(*) AS n FROM entries WHERE rtype = 'FINANCIAL_EVENT' AND ref IS NOT NULL GROUP BY 1),
posted_one AS (SELECT ref, CASE WHEN count(*) = 1 THEN max(journal_entry_id) END AS entry_id
  FROM entries WHERE status = 'POSTED' AND rtype = 'FINANCIAL_EVENT' AND ref IS NOT NULL GROUP BY 1),
items_txn AS (SELECT financial_event_id, sum(transaction_amount_minor) AS txn FROM cur_items
  WHERE financial_event_id IS NOT NULL GROUP BY 1),
c AS (SELECT e.*, i.invoice_id AS inv_id, i.subscription_id, i.customer_id, i.product_id, p.product_id AS mapped_id,
  p.product_name, p.product_family, i.invoice_date, i.due_date, i.invoice_status, i.currency AS invoice_currency,
  i.total_minor, ic.n AS inv_capture_n, l.refund_count, l.refund_amount, l.refund_amount_eur, l.chargeback_count,
  l.chargeback_amount, l.chargeback_amount_eur, l.net_capture_amount, l.net_capture_amount_eur, l.has_refund,
  l.has_chargeback, it.item_count, it.settlement_count, it.settlement_id, it.psp_fx_rate, it.gross, it.fee, it.net,
  tx.txn, s.settlement_date, s.status AS settlement_status, ae.n AS entry_n, po.entry_id
  FROM el e
  LEFT JOIN cur_invoices i ON i.invoice_id = e.invoice_id
  LEFT JOIN cur_products p ON p.product_id = i.product_id
  LEFT JOIN inv_caps ic ON ic.invoice_id = i.invoice_id
  JOIN life l ON l.capture_id = e.financial_event_id
  LEFT JOIN ev_items it ON it.financial_event_id = e.financial_event_id
  LEFT JOIN items_txn tx ON tx.financial_event_id = e.financial_event_id
  LEFT JOIN cur_settlements s ON s.settlement_id = it.settlement_id
  LEFT JOIN all_entries ae ON ae.ref = e.financial_event_id
  LEFT JOIN posted_one po ON po.ref = e.financial_event_id
  WHERE e.event_type = 'CAPTURE'),
r AS (SELECT *, CASE WHEN r8 <> 0 AND psp_fx_rate IS NOT NULL THEN
  {_half_up("((psp_fx_rate * 100000000)::HUGEINT - r8) * 100000000", "r8")} END AS ratio8 FROM c)
SELECT financial_event_id AS capture_id, invoice_id, product_id, settlement_id, entry_id AS posted_journal_entry_id,
  payment_attempt_id, provider_transaction_id, event_date AS capture_date, currency AS capture_currency,
  {_cents("amount_minor")} AS capture_amount, {_cents("eur_c")} AS capture_amount_eur, refund_amount, refund_amount_eur,
  chargeback_amount, chargeback_amount_eur, net_capture_amount, net_capture_amount_eur, invoice_currency,
  {_cents("total_minor")} AS invoice_total_amount,
  CASE WHEN currency = invoice_currency THEN {_cents("amount_minor - total_minor")} END AS capture_minus_invoice_amount,
  CASE WHEN inv_id IS NULL THEN NULL WHEN currency <> invoice_currency THEN false ELSE amount_minor = total_minor END
    AS capture_amount_matches_invoice,
  (settlement_date - event_date)::INTEGER AS settlement_delay_days,
  (ratio8::DECIMAL(38,0) * 0.00000001)::DECIMAL(18,8) AS psp_fx_rate_variance_ratio,
  abs(ratio8) > 3000000 AS is_fx_rate_outlier,
  {_cents("coalesce(led_dr, 0) - eur_c")} AS ledger_debit_minus_expected_amount_eur,
  {_cents("coalesce(led_cr, 0) - eur_c")} AS ledger_credit_minus_expected_amount_eur,
  CASE WHEN posted_n > 0 THEN {_cents("p_dr - p_cr")} END AS posted_journal_balance_difference_eur,
  CASE WHEN posted_n = 1 AND eur_c IS NOT NULL THEN
    abs(coalesce(led_dr, 0) - eur_c) <= 1 AND abs(coalesce(led_cr, 0) - eur_c) <= 1 END
    AS is_ledger_amount_within_tolerance,
  CASE WHEN posted_n = 1 THEN abs(p_dr - p_cr) <= 1 END AS is_journal_balanced_within_tolerance
FROM r
"""

# Row formulas recomputed: rows checked per rule and violations. The inversion rule and the
# rate range depend on the data; the other formulas hold by construction in a correct build.
CHECK_INVARIANTS_SQL = _with(CURRENT, RATES) + f"""
, fd AS (SELECT * FROM ({FINANCE_DAILY_SQL.strip()})),
pf AS (SELECT * FROM ({PAYMENT_RECONCILIATION_FACT_SQL.strip()})),
fx_staged AS (SELECT (r8::DECIMAL(38,0) * 0.00000001)::DECIMAL(18,8) AS eur, units_per_eur AS units FROM (
  SELECT CASE WHEN u <> 0 THEN {_INV} END AS r8, units_per_eur FROM fx_u
  UNION ALL SELECT 100000000::HUGEINT, 1::DECIMAL(18,8) FROM (SELECT DISTINCT rate_date FROM fx_rates))
  WHERE r8 IS NOT NULL),
rules AS (
  SELECT 1 AS o, 'event_signs' AS rule, (SELECT count(*) FROM cur_events) AS n, 0 AS bad
  UNION ALL SELECT 2, 'fx_orientation', (SELECT count(*) FROM fx_staged),
    (SELECT count(*) FROM fx_staged WHERE abs(eur * units - 1) > 0.000001)
  UNION ALL SELECT 3, 'net_capture', (SELECT count(*) FROM cur_events WHERE event_type = 'CAPTURE'), 0
  UNION ALL SELECT 4, 'net_capture_eur', (SELECT count(*) FROM cur_events WHERE event_type = 'CAPTURE'), 0
  UNION ALL SELECT 5, 'journal_difference',
    (SELECT count(DISTINCT journal_entry_id) FROM cur_lines WHERE journal_entry_id IS NOT NULL), 0
  UNION ALL SELECT 6, 'capture_difference', (SELECT count(*) FROM pf WHERE capture_currency = invoice_currency), 0
  UNION ALL SELECT 7, 'fx_outlier_flag', (SELECT count(*) FROM pf), 0
  UNION ALL SELECT 8, 'settlement_totals_flag', (SELECT count(*) FROM cur_settlements), 0
  UNION ALL SELECT 9, 'payment_ledger_flag', (SELECT count(*) FROM pf), 0
  UNION ALL SELECT 10, 'settlement_bank_flag', (SELECT count(*) FROM cur_settlements), 0
  UNION ALL SELECT 11, 'settlement_ledger_flag', (SELECT count(*) FROM cur_settlements), 0
  UNION ALL SELECT 12, 'settlement_journal_flag', (SELECT count(*) FROM cur_settlements), 0
  UNION ALL SELECT 13, 'daily_status_counts', (SELECT count(*) FROM fd), 0
  UNION ALL SELECT 14, 'daily_status_amounts', (SELECT count(*) FROM fd), 0
  UNION ALL SELECT 15, 'reconciliation_rate_formula', (SELECT count(*) FROM fd), 0
  UNION ALL SELECT 16, 'reconciliation_rate_range', (SELECT count(*) FROM fd WHERE amount_reconciliation_rate IS NOT NULL),
    (SELECT count(*) FROM fd WHERE amount_reconciliation_rate < 0 OR amount_reconciliation_rate > 1))
SELECT rule, n::BIGINT AS checked_rows, bad::BIGINT AS violations FROM rules
"""

# The clean-close gate: rows checked and failing per check (a NULL outcome fails).
CHECK_CLEAN_CLOSE_SQL = _with(CURRENT, RATES, VALUED, LEDGER, EVENT_ITEMS, SETTLEMENT_CONTEXT, _EVENT_LEDGER) + f"""
, pf AS (SELECT * FROM ({PAYMENT_RECONCILIATION_FACT_SQL.strip()})),
sf AS (SELECT * FROM ({SETTLEMENT_RECONCILIATION_FACT_SQL.strip()})),
q AS (SELECT * FROM ({EXCEPTION_QUEUE_SQL.strip()})),
fd AS (SELECT * FROM ({FINANCE_DAILY_SQL.strip()})),
ev_sc AS (SELECT v.financial_event_id, coalesce(i.settlement_count, 0) AS sc FROM valued v
  LEFT JOIN ev_items i USING (financial_event_id)),
checks AS (
  SELECT 1 AS o, 'event_has_one_settlement' AS "check", (SELECT count(*) FROM ev_sc) AS n,
    (SELECT count(*) FROM ev_sc WHERE sc <> 1) AS bad
  UNION ALL SELECT 2, 'event_has_one_posting', (SELECT count(*) FROM el), (SELECT count(*) FROM el WHERE posted_n <> 1)
  UNION ALL SELECT 3, 'paid_settlement_has_one_receipt', (SELECT count(*) FROM st WHERE status = 'PAID'),
    (SELECT count(*) FROM st WHERE status = 'PAID' AND eligible <> 1)
  UNION ALL SELECT 4, 'settlement_header_matches_items', (SELECT count(*) FROM st),
    (SELECT count(*) FROM st WHERE NOT coalesce(gross_amount_minor = i_gross AND fee_amount_minor = i_fee
      AND net_payout_minor = i_net, false))
  UNION ALL SELECT 5, 'bank_matches_payout', (SELECT count(*) FROM st WHERE status = 'PAID'),
    (SELECT count(*) FROM st WHERE status = 'PAID' AND NOT coalesce(eligible = 1 AND bank_minor = net_payout_minor, false))
  UNION ALL SELECT 6, 'settlement_ledger_matches', (SELECT count(*) FROM st),
    (SELECT count(*) FROM st WHERE NOT coalesce(coalesce(dr_1100, 0) = net_payout_minor
      AND coalesce(dr_6100, 0) = fee_amount_minor AND coalesce(cr_1200, 0) = gross_amount_minor, false))
  UNION ALL SELECT 7, 'settlement_flags_pass', (SELECT count(*) FROM sf),
    (SELECT count(*) FROM sf WHERE NOT coalesce(totals_within AND bank_within AND ledger_within AND journal_balanced, false))
  UNION ALL SELECT 8, 'payment_flags_pass', (SELECT count(*) FROM pf),
    (SELECT count(*) FROM pf WHERE NOT coalesce(capture_amount_matches_invoice AND NOT is_fx_rate_outlier
      AND is_ledger_amount_within_tolerance AND is_journal_balanced_within_tolerance, false))
  UNION ALL SELECT 9, 'capture_valued', (SELECT count(*) FROM pf),
    (SELECT count(*) FROM pf WHERE capture_amount_eur IS NULL)
  UNION ALL SELECT 10, 'no_exceptions', (SELECT count(*) FROM q), (SELECT count(*) FROM q)
  UNION ALL SELECT 11, 'daily_rate_is_one', (SELECT count(*) FROM fd WHERE capture_count > 0),
    (SELECT count(*) FROM fd WHERE capture_count > 0 AND NOT coalesce(amount_reconciliation_rate = 1, false)))
SELECT "check", n::BIGINT AS checked_rows, bad::BIGINT AS failing_rows, bad = 0 AS passed FROM checks
"""

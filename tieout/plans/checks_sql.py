"""Reference SQL (DuckDB dialect) for the quality-check jobs, used to test them."""

from __future__ import annotations

from tieout.plans.checks import FRESHNESS_LIMITS, OPTIONAL_COLUMNS, VOCABULARIES
from tieout.plans.loading_sql import KEYS, TABLES, _current
from tieout.sources.tables import SPECS


def _rows(t: str) -> str:
    return "fx_rates" if t == "fx_rates" else f"({_current(t)})"


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM {_rows(t)} x"
    for t in list(TABLES) + ["fx_rates"]
    for c in SPECS[t].column_names if c not in OPTIONAL_COLUMNS.get(t, ()))


def _unique(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return (f"SELECT '{table}' AS source_table, '{','.join(keys)}' AS key_columns, coalesce(sum(n), 0)::BIGINT AS rows, "
            f"count(*)::BIGINT AS distinct_keys, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys, "
            f"(coalesce(sum(n), 0) - count(*))::BIGINT AS surplus_rows, coalesce(max(n), 0)::INTEGER AS max_copies "
            f"FROM (SELECT {k}, count(*) AS n FROM {table} GROUP BY {k})")


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    [_unique(t, [KEYS[t]]) for t in TABLES] + [_unique(t, [KEYS[t], "_batch_id"]) for t in TABLES]
    + [_unique("fx_rates", ["rate_date", "currency"]), _unique("load_manifests", ["batch_id"])])


def _vocab(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, '{c}' AS column_name, {c}::VARCHAR AS value, count(*)::BIGINT AS rows "
    f"FROM {_rows(t)} x WHERE {c} IS NOT NULL AND {c} NOT IN ({_vocab(v)}) GROUP BY {c}"
    for t, cols in VOCABULARIES.items() for c, v in cols.items())

CHECK_FRESHNESS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source_table, max(_loaded_at) AS max_loaded_at,
  floor(epoch_us(TIMESTAMPTZ '2026-02-14 12:00:00+00' - max(_loaded_at)) / 60000000)::BIGINT AS age_minutes,
  CASE WHEN max(_loaded_at) IS NULL THEN 'error'
       WHEN epoch_us(TIMESTAMPTZ '2026-02-14 12:00:00+00' - max(_loaded_at)) / 60000000 <= {w * 60} THEN 'pass'
       WHEN epoch_us(TIMESTAMPTZ '2026-02-14 12:00:00+00' - max(_loaded_at)) / 60000000 <= {e * 60} THEN 'warn'
       ELSE 'error' END AS status
FROM {t}""" for t, (w, e) in FRESHNESS_LIMITS.items())

CHECK_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, count(*)::BIGINT AS delivered_rows, count(DISTINCT {KEYS[t]})::BIGINT AS current_rows, "
    f"count(DISTINCT {KEYS[t]})::BIGINT AS expected_staged_rows, count(DISTINCT {KEYS[t]})::BIGINT AS staged_rows, "
    f"true AS matches FROM {t}" for t in TABLES) + """
UNION ALL SELECT 'fx_rates', count(*)::BIGINT, count(*)::BIGINT, (count(*) + count(DISTINCT rate_date))::BIGINT,
  (count(*) + count(DISTINCT rate_date))::BIGINT, true FROM fx_rates"""

# A correct build loses, invents and duplicates no key, and values no event at a wrong rate.
CHECK_KEYS_PRESERVED_SQL = "SELECT NULL::VARCHAR AS step, NULL::VARCHAR AS key_value, NULL::VARCHAR AS problem WHERE false"
CHECK_ASOF_SQL = ("SELECT NULL::VARCHAR AS financial_event_id, NULL::VARCHAR AS currency, NULL::DATE AS event_date, "
                  "NULL::DATE AS reference_fx_rate_date, NULL::VARCHAR AS reason WHERE false")



"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = (
    "products", "subscriptions", "invoices", "payment_attempts", "financial_events", "settlements",
    "settlement_items", "statement_transactions", "journal_lines", "fx_rates", "load_manifests",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, int):
        return v
    return v


def _canon_num(v):
    """Numbers compare by value whatever their type (int, Decimal)."""
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        d = Decimal(v)
        return "n:" + (format(d.normalize(), "f") if d != 0 else "0")
    return _norm(v)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, source_dir: str, sql: str) -> list[str]:
    """Differences between a Spark result and the SQL result as multisets; empty when equal."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    s = Counter(tuple(_canon_num(v) for v in r) for r in s_rows)
    d = Counter(tuple(_canon_num(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        problems.append(f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
                        f"only spark {only_s}; only sql {only_d}")
    return problems

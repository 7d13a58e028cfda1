"""Data-quality operators: each returns violations or a per-check summary as a DataFrame.

They never stop a run themselves; the caller decides whether a non-empty result
is fatal (see the publication gate in ``plans.reporting``). Every check is an
aggregate or an anti/semi join; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions import date_lit, dec, utc_ts_lit
from tieout.policy import DEFAULT_POLICY, Policy


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ column checks

def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(source_table, column_name, rows, null_rows) for each listed column, zero counts included.
    One aggregate pass over the table."""
    agg = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_n_{i}") for i, c in enumerate(columns)],
    )
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("null_rows"))
                      for i, c in enumerate(columns)])
    return agg.select(F.lit(table).alias("source_table"), F.col("_rows").alias("rows"), F.inline(cells)).select(
        "source_table", "column_name", "rows", "null_rows")


def check_unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """(source_table, key_columns, rows, distinct_keys, repeated_keys, surplus_rows, max_copies).

    Keys compare exactly and NULLs in a key group together. Per-key counts are
    partially aggregated before the shuffle, so a hot key costs one row per task.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    return per_key.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("_copies") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.max("_copies"), F.lit(0)).cast("int").alias("max_copies"),
    ).select(
        F.lit(table).alias("source_table"), F.lit(",".join(keys)).alias("key_columns"), "rows", "distinct_keys",
        "repeated_keys", (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows"), "max_copies")


def check_accepted_values(df: DataFrame, table: str, vocabularies: dict[str, tuple[str, ...]]) -> DataFrame:
    """(source_table, column_name, value, rows) for non-NULL values outside each column's
    vocabulary (exact match). One pass over the table."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.col(c).isin(*vocab).alias("_ok"))
        for c, vocab in vocabularies.items()
    ])
    exploded = df.select(F.inline(cells))
    return exploded.filter(F.col("value").isNotNull() & ~F.col("_ok")).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    ).select(F.lit(table).alias("source_table"), "column_name", "value", "rows")


def check_freshness(df: DataFrame, table: str, now: datetime, warn_hours: int, error_hours: int) -> DataFrame:
    """(source_table, max_loaded_at, age_minutes, status): pass up to the warn limit, warn up
    to the error limit, error above it or when the table is empty."""
    now_c = utc_ts_lit(now)
    g = df.agg(F.max("_loaded_at").alias("max_loaded_at"))
    age = F.floor((F.unix_micros(now_c) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(60_000_000)).cast("bigint")
    status = (
        F.when(age.isNull(), F.lit("error"))
        .when(age <= warn_hours * 60, F.lit("pass"))
        .when(age <= error_hours * 60, F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return g.select(F.lit(table).alias("source_table"), "max_loaded_at", age.alias("age_minutes"), status.alias("status"))


# ------------------------------------------------------------------ grain and counts

def check_keys_preserved(step: str, expected_keys: DataFrame, output_keys: DataFrame) -> DataFrame:
    """(step, key_value, problem): LOST (expected, not in the output), INVENTED (in the output,
    not expected) or DUPLICATED (more than once in the output). Both inputs have one column.

    Both sides are counted in one aggregate. A NULL key matches nothing: it is lost from the one
    side and invented by the other. The problems, usually few, are dealt out anew. That ends the
    stage of this check, so that stacked checks do not hold their keys in one task's memory together.
    """
    def tagged(keys: DataFrame, expected: bool) -> DataFrame:
        return keys.select(F.col(keys.columns[0]).cast("string").alias("key_value"), F.lit(expected).alias("_expected"))

    counted = tagged(expected_keys, True).unionByName(tagged(output_keys, False)).groupBy("key_value").agg(
        F.count_if(F.col("_expected")).alias("_exp"), F.count_if(~F.col("_expected")).alias("_n"))
    exp, n, unmatched = F.col("_exp"), F.col("_n"), F.col("key_value").isNull()
    problems = F.array(
        F.when((exp > 0) & ((n == 0) | unmatched), F.lit("LOST")),
        F.when((n > 0) & ((exp == 0) | unmatched), F.lit("INVENTED")),
        F.when(n > 1, F.lit("DUPLICATED")),
    )
    return counted.select(F.lit(step).alias("step"), "key_value",
                    F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")).repartition("key_value", "problem")


def row_count_parity(table: str, delivered: DataFrame, current: DataFrame, staged: DataFrame,
                     expected_staged: Column | None = None) -> DataFrame:
    """(source_table, delivered_rows, current_rows, expected_staged_rows, staged_rows, matches).

    The three counts come from one aggregate over the stacked, tagged inputs.
    Expected staged rows default to the current rows (staging keeps the grain).
    """
    tag = F.col("_t")
    stacked = (
        delivered.select(F.lit("d").alias("_t"), F.lit(None).cast("date").alias("_date"))
        .unionByName(current.select(F.lit("c").alias("_t"), F.lit(None).cast("date").alias("_date")))
        .unionByName(staged.select(F.lit("s").alias("_t"), F.lit(None).cast("date").alias("_date")))
    )
    g = stacked.agg(
        F.count_if(tag == "d").cast("bigint").alias("delivered_rows"),
        F.count_if(tag == "c").cast("bigint").alias("current_rows"),
        F.count_if(tag == "s").cast("bigint").alias("staged_rows"),
    )
    exp = expected_staged if expected_staged is not None else F.col("current_rows")
    return g.select(F.lit(table).alias("source_table"), "delivered_rows", "current_rows",
                    exp.cast("bigint").alias("expected_staged_rows"), "staged_rows").withColumn(
        "matches", F.col("staged_rows") == F.col("expected_staged_rows"))


def fx_row_count_parity(fx: DataFrame, staged_fx: DataFrame) -> DataFrame:
    """Row-count parity of the rate table: staged rows = rate rows + one EUR row per distinct date."""
    tag = F.col("_t")
    stacked = (
        fx.select(F.lit("d").alias("_t"), "rate_date")
        .unionByName(staged_fx.select(F.lit("s").alias("_t"), "rate_date"))
    )
    g = stacked.agg(
        F.count_if(tag == "d").cast("bigint").alias("delivered_rows"),
        F.count_distinct(F.when(tag == "d", F.col("rate_date"))).cast("bigint").alias("_dates"),
        F.count_if(tag == "s").cast("bigint").alias("staged_rows"),
    )
    return g.select(
        F.lit("fx_rates").alias("source_table"), "delivered_rows", F.col("delivered_rows").alias("current_rows"),
        (F.col("delivered_rows") + F.col("_dates")).alias("expected_staged_rows"), "staged_rows",
    ).withColumn("matches", F.col("staged_rows") == F.col("expected_staged_rows"))


# ------------------------------------------------------------------ formulas

def _by_table(checks: list[tuple]) -> list[tuple[DataFrame, list[tuple]]]:
    """Checks grouped by the table that they look at, so that each table is read once."""
    tables: dict[int, tuple[DataFrame, list[tuple]]] = {}
    for check in checks:
        tables.setdefault(id(check[1]), (check[1], []))[1].append(check)
    return list(tables.values())


def check_invariants(rules: list[tuple[str, DataFrame, Column, Column | None]]) -> DataFrame:
    """(rule, checked_rows, violations) for each (name, table, violation predicate, rows that it covers or None for all).

    A predicate that evaluates to NULL counts as a violation, so a formula that
    cannot be recomputed is reported rather than skipped. All rules of a table share one aggregate.
    """
    def counted(name: str, bad: Column, where: Column | None) -> Column:
        covered = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
        return F.struct(F.lit(name).alias("rule"), F.count_if(covered).alias("checked_rows"),
                        F.count_if(covered & F.coalesce(bad, F.lit(True))).alias("violations"))

    return union_all(df.agg(F.array(*[counted(name, bad, where) for name, _, bad, where in own]).alias("rules")).select(F.inline("rules"))
                     for df, own in _by_table(rules))


def differs(a: Column, b: Column) -> Column:
    """NULL-safe inequality."""
    return ~a.eqNullSafe(b)


# ------------------------------------------------------------------ as-of valuation

def check_asof(valued_events: DataFrame, staged_fx: DataFrame) -> DataFrame:
    """Events whose as-of rate is wrong: FUTURE_RATE (rate dated after the event) or
    SKIPPED_RATE (a later eligible rate of the same currency exists, or no rate was taken
    although one exists).

    The check runs on distinct (currency, event date, rate date) triples, which are
    bounded by currencies x days, against the small rate table; only the violating
    triples are joined back to the events, so the events are scanned once and never
    range-joined. Join strategies are left to the planner, which broadcasts a side only
    when its measured size is small.
    """
    triples = valued_events.select(
        "currency", "event_date", F.col("reference_fx_rate_date").alias("ref_date")
    ).filter(F.col("event_date").isNotNull()).distinct()
    rates = staged_fx.select(F.col("currency").alias("_ccy"), F.col("rate_date").alias("_rate_date")).distinct()
    later = triples.join(
        rates,
        (triples["currency"] == rates["_ccy"])
        & (rates["_rate_date"] <= triples["event_date"])
        & (triples["ref_date"].isNull() | (rates["_rate_date"] > triples["ref_date"])),
        "left_semi",
    ).withColumn("reason", F.lit("SKIPPED_RATE"))
    future = triples.filter(F.col("ref_date") > F.col("event_date")).withColumn("reason", F.lit("FUTURE_RATE"))
    bad = later.unionByName(future)
    ev = valued_events.select("financial_event_id", "currency", "event_date", "reference_fx_rate_date")
    j = ev.join(
        bad,
        ev["currency"].eqNullSafe(bad["currency"]) & (ev["event_date"] == bad["event_date"])
        & ev["reference_fx_rate_date"].eqNullSafe(bad["ref_date"]),
        "inner",
    )
    return j.select(ev["financial_event_id"], ev["currency"], ev["event_date"], ev["reference_fx_rate_date"], "reason")


# ------------------------------------------------------------------ exception checks

def expected_status(p: Policy = DEFAULT_POLICY) -> tuple[Column, Column]:
    """(status, severity) each exception should carry by its code and age."""
    code, age = F.col("exception_code"), F.col("age_days")
    pending_settlement = (code == "MISSING_SETTLEMENT") & (age <= p.settlement_window_days)
    pending_bank = (code == "MISSING_BANK_RECEIPT") & (age <= p.bank_window_days)
    status = (
        F.when(pending_settlement | pending_bank, F.lit("PENDING"))
        .when(code == "LATE_SETTLEMENT", F.lit("RESOLVED"))
        .otherwise(F.lit("OPEN_BREAK"))
    )
    severity = (
        F.when(pending_settlement | pending_bank, F.lit("INFO"))
        .when(code.isin("LATE_SETTLEMENT", "FX_RATE_OUTLIER", "UNMAPPED_PRODUCT"), F.lit("WARNING"))
        .otherwise(F.lit("CRITICAL"))
    )
    return status, severity


def check_exception_policy(exceptions: DataFrame, codes: Iterable[str], p: Policy = DEFAULT_POLICY) -> DataFrame:
    """(exception_id, exception_code, rule) for every broken policy rule: STATUS, SEVERITY,
    NEGATIVE_AGE, NEGATIVE_AMOUNT, AFTER_AS_OF, UNKNOWN_CODE."""
    status, severity = expected_status(p)
    rules = F.array(
        F.when(differs(F.col("exception_status"), status), F.lit("STATUS")),
        F.when(differs(F.col("severity"), severity), F.lit("SEVERITY")),
        F.when(F.col("age_days") < 0, F.lit("NEGATIVE_AGE")),
        F.when(F.col("exception_amount_eur") < 0, F.lit("NEGATIVE_AMOUNT")),
        F.when(F.col("business_date") > date_lit(p.as_of), F.lit("AFTER_AS_OF")),
        F.when(~F.col("exception_code").isin(*list(codes)), F.lit("UNKNOWN_CODE")),
    )
    return exceptions.select("exception_id", "exception_code",
                             F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def control_coverage(spark: SparkSession, exceptions: DataFrame, expected_codes: Iterable[str]) -> DataFrame:
    """(exception_code, expected, fired_rows, coverage): COVERED, NOT_FIRED (expected, never
    raised) or UNEXPECTED (raised, not expected)."""
    exp = spark.createDataFrame([(c,) for c in expected_codes], "exception_code string").withColumn(
        "expected", F.lit(True))
    fired = exceptions.groupBy("exception_code").agg(F.count(F.lit(1)).cast("bigint").alias("fired_rows"))
    j = exp.join(fired, "exception_code", "full_outer")
    coverage = (
        F.when(F.col("expected").isNull(), F.lit("UNEXPECTED"))
        .when(F.col("fired_rows").isNull(), F.lit("NOT_FIRED"))
        .otherwise(F.lit("COVERED"))
    )
    return j.select("exception_code", F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
                    F.coalesce(F.col("fired_rows"), F.lit(0)).cast("bigint").alias("fired_rows"),
                    coverage.alias("coverage"))


# ------------------------------------------------------------------ mart checks

def scalar_checks(checks: list[tuple[str, DataFrame, Column, DataFrame, Column, Decimal | None]]) -> DataFrame:
    """(check, source_value, mart_value, passed) for each (name, source, source aggregate,
    mart, mart aggregate, tolerance). Values are compared exactly, or within the tolerance."""
    sums = [(name, df, value, side, tol) for name, src, src_value, mart, mart_value, tol in checks
            for df, value, side in ((src, src_value, "source"), (mart, mart_value, "mart"))]

    def summed(name: str, value: Column, side: str, tol: Decimal | None) -> Column:
        total = F.coalesce(F.sum(value.cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)")
        return F.struct(F.lit(name).alias("check"), F.lit(side).alias("side"), total.alias("value"), dec(tol or 0, "decimal(38,2)").alias("tolerance"))

    stacked = union_all(df.agg(F.array(*[summed(name, value, side, tol) for name, _, value, side, tol in own]).alias("sums")).select(F.inline("sums"))
                        for df, own in _by_table(sums))
    sides = [F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"{side}_value") for side in ("source", "mart")]
    return stacked.groupBy("check", "tolerance").agg(*sides).select(
        "check", "source_value", "mart_value", (F.abs(F.col("source_value") - F.col("mart_value")) <= F.col("tolerance")).alias("passed"))


def row_digest(columns: list[str]) -> Column:
    """A number per row whose sum over a table does not depend on row order. Empty text counts as NULL."""
    parts = [part for c in columns for part in (F.when(F.col(c).cast("string") != "", F.col(c)), F.col(c).isNull() | (F.col(c).cast("string") == ""))]
    return F.xxhash64(*parts)


def gate_checks(checks: list[tuple[str, DataFrame, Column, Column | None]]) -> DataFrame:
    """(check, checked_rows, failing_rows, passed) for each (name, table, pass predicate, rows that it covers or None for all);
    a NULL predicate fails."""
    rules = check_invariants([(name, df, ~F.coalesce(ok, F.lit(False)), where) for name, df, ok, where in checks])
    return rules.select(F.col("rule").alias("check"), "checked_rows", F.col("violations").alias("failing_rows"), (F.col("violations") == 0).alias("passed"))


__all__ = [
    "check_accepted_values", "check_asof", "check_exception_policy", "check_freshness", "check_invariants",
    "check_keys_preserved", "check_not_null", "check_unique", "control_coverage",
    "differs", "expected_status", "fx_row_count_parity", "gate_checks", "row_count_parity", "row_digest", "scalar_checks",
    "union_all",
]

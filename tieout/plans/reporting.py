"""Build, gate and publish: the reconciliation marts, the finance report and the nightly run.

The build writes its marts into one version folder and commits it only when
all are written. Hub relations (valued events, the event context) are
checkpointed into the shared work folder first, so each mart starts from
written data instead of re-deriving the whole lineage; the daily mart is built
from the written fact and exception tables.

Publication is gated on structural checks (grain kept, staged row counts,
exception policy, conservation into the daily mart, row formulas). Business
breaks are the report's content, not a reason to stop; a structural failure is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators import kpis
from tieout.operators import quality as Q
from tieout.operators.controls import exception_codes
from tieout.plans import checks
from tieout.plans.model import ReconciliationModel
from tieout.policy import DEFAULT_POLICY, Policy
from tieout.session import new_run_dir
from tieout.sources import SourceSet, TableSpec
from tieout.sources import delivery, extracts, fx_feed
from tieout.sources.sourceset import LoadedSourceSet
from tieout.sources.store import VersionWriter

#: The marts in build order, each with its relation in the model; later ones are built from those written before.
MARTS = {"payment_reconciliation_fact": "payment_fact", "settlement_reconciliation_fact": "settlement_fact",
         "exception_queue": "exceptions", "finance_daily": "finance_daily"}


def build_marts(m: ReconciliationModel, target_root: str) -> tuple[str, dict[str, DataFrame]]:
    """Write the payment and settlement facts, the exception queue and the daily finance
    mart as one committed version; returns (version, written marts)."""
    m.materialize(("valued_events", "ledger", "event_base"))
    w = VersionWriter(m.spark, target_root)
    for mart, relation in MARTS.items():
        m.use_written(relation, w.write(mart, getattr(m, relation)))
    version = w.commit()
    return version, {mart: getattr(m, relation) for mart, relation in MARTS.items()}


def mart_summary(marts: dict[str, DataFrame]) -> DataFrame:
    """(mart, rows) of written marts."""
    return Q.union_all(
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("mart"), "rows")
        for name, df in marts.items())


def build_reconciliation_marts(spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stage, match, build and write the reconciliation marts; rows per written mart."""
    _, marts = build_marts(ReconciliationModel(spark, source_dir, policy), new_run_dir(spark, "marts"))
    return mart_summary(marts)


# ------------------------------------------------------------------ gate

GATE_COLUMNS = ["step", "check", "observed", "expected", "passed"]


def _as_gate(step: str, df: DataFrame, check: str, observed, expected, passed) -> DataFrame:
    return df.select(F.lit(step).alias("step"), check.alias("check"), observed.cast("string").alias("observed"),
                     expected.cast("string").alias("expected"), passed.alias("passed"))


def structural_gate(m: ReconciliationModel, marts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Checks whose failure means the build itself is wrong: one row per check."""
    if marts is not None:
        for mart, relation in MARTS.items():
            m.use_written(relation, marts[mart])
    events = m.sources.current("financial_events")
    grain = Q.union_all([
        Q.check_keys_preserved("capture_lifecycle", events.filter(F.col("event_type") == "CAPTURE").select(
            "financial_event_id"), m.lifecycle.select("capture_id")),
        Q.check_keys_preserved("invoice_payment_summary", m.sources.current("invoices").select("invoice_id"),
                               m.invoice_summary.select("invoice_id")),
        Q.check_keys_preserved("payment_reconciliation_fact", events.filter(F.col("event_type") == "CAPTURE").select(
            "financial_event_id"), m.payment_fact.select("capture_id")),
        Q.check_keys_preserved("settlement_reconciliation_fact", m.sources.current("settlements").select("settlement_id"),
                               m.settlement_fact.select("settlement_id")),
    ]).agg(F.count(F.lit(1)).alias("n"))
    policy = Q.check_exception_policy(m.exceptions, exception_codes(), m.policy).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        _as_gate("grain", grain, F.lit("keys_lost_invented_or_duplicated"), F.col("n"), F.lit(0), F.col("n") == 0),
        _as_gate("policy", policy, F.lit("exception_policy_violations"), F.col("n"), F.lit(0), F.col("n") == 0),
    ]
    conservation = Q.scalar_checks(checks.conservation_checks(m))
    parts.append(_as_gate("conservation", conservation, F.col("check"), F.col("source_value"), F.col("mart_value"),
                          F.col("passed")))
    invariants = Q.check_invariants(checks.invariant_rules(m))
    parts.append(_as_gate("invariants", invariants, F.col("rule"), F.col("violations"), F.lit(0),
                          F.col("violations") == 0))
    return Q.union_all(parts)


# ------------------------------------------------------------------ report and tie-out

def spec_of(name: str, df: DataFrame) -> TableSpec:
    return TableSpec(name, tuple((f.name, f.dataType) for f in df.schema.fields), "replace")


DAILY_COUNTS = [c for c in kpis.DAILY_REPORT_COLUMNS if c.endswith("_count")]
DAILY_AMOUNTS = [c for c in kpis.DAILY_REPORT_COLUMNS if c.endswith(("_amount", "_amount_eur"))]
TIE_OUT_TOLERANCE = Decimal("0.01")


def write_report(daily: DataFrame, exceptions: DataFrame, target_dir: str) -> dict[str, str]:
    """Write the daily and exception sheets as canonical CSV extracts; returns their folders."""
    sheets = {"daily_report": kpis.daily_report(daily), "exception_report": kpis.exception_report(exceptions)}
    paths = {}
    for name, df in sheets.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        extracts.write_extract(df, path, spec_of(name, df))
        paths[name] = path
    return paths


def tie_out(spark: SparkSession, paths: dict[str, str], daily: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Read the written sheets back strictly and tie them to their marts: row counts, count
    totals, money totals within 0.01 and the set of exception codes."""
    daily_sheet = kpis.daily_report(daily)
    exc_sheet = kpis.exception_report(exceptions)
    daily_back = extracts.read_extract(spark, paths["daily_report"], spec_of("daily_report", daily_sheet))
    exc_back = extracts.read_extract(spark, paths["exception_report"], spec_of("exception_report", exc_sheet))
    one = F.lit(1)
    tol = TIE_OUT_TOLERANCE
    scalar = [("daily_report.rows", daily_back, one, daily, one, None)]
    scalar += [(f"daily_report.{c}", daily_back, F.col(c), daily, F.col(c), None) for c in DAILY_COUNTS]
    scalar += [(f"daily_report.{c}", daily_back, F.col(c), daily, F.col(c), tol) for c in DAILY_AMOUNTS]
    # The sums of row digests also tell a change that leaves all totals as they are.
    scalar += [(f"{name}.content", back, Q.row_digest(columns), mart, Q.row_digest(columns), None) for name, back, mart, columns in (
        ("daily_report", daily_back, daily, kpis.DAILY_REPORT_COLUMNS), ("exception_report", exc_back, exceptions, kpis.EXCEPTION_REPORT_COLUMNS))]
    scalar += [("exception_report.rows", exc_back, one, exceptions, one, None),
               ("exception_report.exception_amount_eur", exc_back, F.col("exception_amount_eur"), exceptions,
                F.col("exception_amount_eur"), tol)]
    codes = Q.check_keys_preserved("exception_report.codes", exceptions.select("exception_code").distinct(),
                                   exc_back.select("exception_code").distinct()).agg(F.count(F.lit(1)).alias("n"))
    tied = Q.scalar_checks(scalar).select(
        F.lit("tie_out").alias("step"), "check", F.col("source_value").cast("string").alias("observed"),
        F.col("mart_value").cast("string").alias("expected"), "passed")
    return tied.unionByName(_as_gate("tie_out", codes, F.lit("exception_report.code_set"), F.col("n"), F.lit(0),
                                     F.col("n") == 0))


def publish_report(m: ReconciliationModel, marts: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Gate the marts, and only if every structural check passes write the report sheets
    and tie them out. Returns the gate rows followed by the tie-out rows (or one row saying
    the report was withheld)."""
    gate_rows = structural_gate(m, marts).cache()
    failed = gate_rows.filter(~F.coalesce(F.col("passed"), F.lit(False))).limit(1).count() > 0
    if failed:
        withheld = m.spark.createDataFrame([("publish", "report_withheld", "gate failed", "gate passed", False)],
                                           "step string, check string, observed string, expected string, passed boolean")
        return gate_rows.unionByName(withheld)
    paths = write_report(marts["finance_daily"], marts["exception_queue"], target_dir)
    return gate_rows.unionByName(tie_out(m.spark, paths, marts["finance_daily"], marts["exception_queue"]))


def publish_finance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts, gate them, publish the daily and exception sheets and tie them out."""
    m = ReconciliationModel(spark, source_dir)
    _, marts = build_marts(m, new_run_dir(spark, "marts"))
    return publish_report(m, marts, new_run_dir(spark, "report"))


def tie_out_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the report sheets from freshly built marts, read them back and tie them out."""
    m = ReconciliationModel(spark, source_dir)
    _, marts = build_marts(m, new_run_dir(spark, "marts"))
    paths = write_report(marts["finance_daily"], marts["exception_queue"], new_run_dir(spark, "report"))
    return tie_out(spark, paths, marts["finance_daily"], marts["exception_queue"])


def nightly_reconciliation_run(spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The scheduled run: verify and load deliveries and reference rates, build the
    marts over the loaded tables, gate them and publish the report.

    Rates that fail their checks are reported and the stored rate table is used as it
    is, as a refused rate load leaves the previous table in place. Returns one row per
    step and check.
    """
    sources = SourceSet(spark, source_dir)
    version, load_summary = delivery.load_source_deliveries(sources, new_run_dir(spark, "load"))
    load_rows = load_summary.select(
        F.lit("load").alias("step"), F.concat(F.col("source_table"), F.lit(".current_rows")).alias("check"),
        F.col("current_rows").cast("string").alias("observed"),
        F.concat(F.lit("rejected batches "), F.col("rejected_batches").cast("string")).alias("expected"),
        (F.col("rejected_batches") == 0).alias("passed"))
    rates_version, failures = fx_feed.replace_rates(sources.fx_rates, new_run_dir(spark, "rates"))
    fx_fail = failures.agg(F.count(F.lit(1)).alias("n"))
    fx_rows = _as_gate("rates", fx_fail, F.lit("rate_observation_failures"), F.col("n"), F.lit(0), F.col("n") == 0)
    m = ReconciliationModel(spark, source_dir, policy, sources=LoadedSourceSet(spark, version, source_dir, rates_version))
    _, marts = build_marts(m, new_run_dir(spark, "marts"))
    published = publish_report(m, marts, new_run_dir(spark, "report"))
    return Q.union_all([load_rows, fx_rows, mart_summary(marts).select(
        F.lit("build").alias("step"), F.col("mart").alias("check"), F.col("rows").cast("string").alias("observed"),
        F.lit(None).cast("string").alias("expected"), F.lit(True).alias("passed")), published])


def delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate settlement-delay percentiles per event month and currency."""
    return kpis.settlement_delay_percentiles(ReconciliationModel(spark, source_dir).event_settlements)

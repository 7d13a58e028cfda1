"""The reconciliation model: every derived relation of one run, built lazily.

Each property composes operators over the current source tables. Properties
are built once per model, so all consumers share a single plan fragment (and
Spark reuses identical exchanges). ``materialize()`` writes the hub relations
to the shared work folder to cut lineage for large runs.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators import controls as C
from tieout.operators import facts, kpis, matching, staging, valuation
from tieout.policy import DEFAULT_POLICY, Policy
from tieout.session import new_run_dir, run_at_once
from tieout.sources import SourceSet


class ReconciliationModel:
    def __init__(self, spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY,
                 sources: SourceSet | None = None):
        self.spark = spark
        self.policy = policy
        self.sources = sources or SourceSet(spark, source_dir)
        #: Relations that are read from written tables.
        self.written: set[str] = set()

    # ---------------------------------------------------------- staging
    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.sources.current("products"))

    @cached_property
    def subscriptions(self) -> DataFrame:
        return staging.stage_subscriptions(self.sources.current("subscriptions"))

    @cached_property
    def invoices(self) -> DataFrame:
        return staging.stage_invoices(self.sources.current("invoices"))

    @cached_property
    def attempts(self) -> DataFrame:
        return staging.stage_payment_attempts(self.sources.current("payment_attempts"))

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage_financial_events(self.sources.current("financial_events"))

    @cached_property
    def settlements(self) -> DataFrame:
        return staging.stage_settlements(self.sources.current("settlements"))

    @cached_property
    def items(self) -> DataFrame:
        return staging.stage_settlement_items(self.sources.current("settlement_items"))

    @cached_property
    def bank(self) -> DataFrame:
        return staging.stage_bank_transactions(self.sources.current("statement_transactions"))

    @cached_property
    def journal_lines(self) -> DataFrame:
        return staging.stage_journal_lines(self.sources.current("journal_lines"))

    @cached_property
    def fx(self) -> DataFrame:
        return staging.stage_fx_rates(self.sources.fx_rates)

    # ---------------------------------------------------------- matching
    @cached_property
    def valued_events(self) -> DataFrame:
        return valuation.value_events_asof(self.events, self.fx)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return matching.capture_lifecycle(self.valued_events)

    @cached_property
    def invoice_summary(self) -> DataFrame:
        captures = facts.captures_of(self.event_base) if "event_base" in self.written else self.lifecycle
        return matching.invoice_payment_summary(self.invoices, self.attempts, captures)

    @cached_property
    def event_settlements(self) -> DataFrame:
        return matching.match_events_to_settlements(self.valued_events, self.items, self.settlements)

    @cached_property
    def settlement_bank(self) -> DataFrame:
        return matching.match_settlements_to_bank(self.settlements, self.items, self.bank)

    @cached_property
    def entries(self) -> DataFrame:
        return matching.journal_entries(self.journal_lines)

    @cached_property
    def ledger(self) -> DataFrame:
        return matching.ledger_by_reference(self.entries)

    @cached_property
    def event_ledger(self) -> DataFrame:
        return matching.match_events_to_ledger(self.valued_events, self.ledger)

    @cached_property
    def settlement_ledger(self) -> DataFrame:
        return matching.match_settlements_to_ledger(self.settlements, self.ledger)

    # ---------------------------------------------------------- facts
    @cached_property
    def invoice_base(self) -> DataFrame:
        return facts.invoice_context(self.invoice_summary, self.products)

    @cached_property
    def event_base(self) -> DataFrame:
        settled_and_posted = matching.match_events_to_ledger(self.event_settlements, self.ledger)
        sums = matching.follow_up_sums(self.valued_events)
        invoices = facts.invoice_context(self.invoices, self.products)
        return facts.event_context(settled_and_posted, sums, invoices, self.follow_ups).select(*facts.JUDGED_EVENT_COLUMNS)

    @cached_property
    def follow_ups(self) -> DataFrame:
        return facts.known_follow_ups(self.valued_events)

    @cached_property
    def payment_fact(self) -> DataFrame:
        return facts.payment_fact(self.event_base, self.policy)

    @cached_property
    def settlement_fact(self) -> DataFrame:
        return facts.settlement_fact(self.settlement_bank, self.settlement_ledger, self.policy)

    # ---------------------------------------------------------- controls
    def control_base(self, name: str) -> DataFrame:
        """The narrowest relation that one control can judge."""
        if name in ("missing_settlement", "late_settlement", "fx_rate_outlier"):
            return self.event_settlements
        if name in ("missing_event_posting", "event_ledger_mismatch", "unbalanced_event_journal"):
            return self.event_ledger
        if name == "missing_fx_rate":
            return self.valued_events
        if name == "invalid_refund":
            return self.valued_events.join(self.follow_ups.drop("original_capture_id"), "financial_event_id")
        if name == "over_refund":
            return self.lifecycle.select(
                F.lit("CAPTURE").alias("event_type"), F.col("capture_id").alias("financial_event_id"), F.col("capture_date").alias("event_date"),
                F.col("capture_amount").alias("event_amount"), F.col("capture_amount_eur").alias("event_amount_eur"), "refund_amount",
                "refund_amount_eur")
        if name == "capture_amount_mismatch":
            invoices = self.invoices.select("invoice_id", F.col("currency").alias("invoice_currency"), F.lit(True).alias("has_invoice"),
                                            F.col("total_minor").alias("invoice_total_minor"), F.col("total_amount").alias("invoice_total_amount"))
            return self.valued_events.join(invoices, "invoice_id")
        return self.settlement_fact if "settlement" in name or "bank" in name else self.invoice_base

    def control(self, name: str, columns: list[str]) -> DataFrame:
        """The exceptions of one control, with the named columns."""
        return C.apply_control(self.control_base(name), C.control_by_name(name, self.policy)[1], columns, self.policy)

    @cached_property
    def exceptions(self) -> DataFrame:
        return C.exception_queue(self.invoice_base, self.event_base, self.settlement_fact, self.policy)

    # ---------------------------------------------------------- KPIs
    @cached_property
    def links(self) -> DataFrame:
        return kpis.link_exceptions_to_captures(self.exceptions, self.payment_fact, self.follow_ups)

    @cached_property
    def classified(self) -> DataFrame:
        return kpis.classify_captures(self.payment_fact, self.links)

    @cached_property
    def invoice_daily(self) -> DataFrame:
        return kpis.invoice_daily(self.invoice_summary, self.policy)

    @cached_property
    def payment_daily(self) -> DataFrame:
        return kpis.payment_daily(self.classified, self.policy)

    @cached_property
    def exception_daily(self) -> DataFrame:
        return kpis.exception_daily(self.exceptions, self.policy)

    @cached_property
    def finance_daily(self) -> DataFrame:
        return kpis.finance_daily(self.invoice_daily, self.payment_daily, self.exception_daily, self.products)

    # ---------------------------------------------------------- lineage cuts
    HUBS = ("valued_events", "lifecycle", "invoice_base", "event_base", "settlement_fact")
    #: Hubs that do not build on each other, and so are written at the same time when they follow one another.
    APART = (frozenset({"valued_events", "ledger"}), frozenset({"event_base", "settlement_fact"}))

    def materialize(self, names: tuple[str, ...] = HUBS) -> None:
        """Write hub relations as Parquet tables in a fresh folder under the shared work
        folder (``spark.checkpoint.dir``) and continue from the written tables.

        Each hub feeds several marts and controls; writing it once means the current-row
        shuffles and joins behind it run once, later plans stay small, and a lost
        executor only loses work since the last written hub. Names are written in the
        order given, each built from the ones written before it; neighbours that are
        independent of each other (``APART``) are written at the same time.
        """
        run_dir, names = new_run_dir(self.spark, "model"), list(names)
        while names:
            together = names[:2] if frozenset(names[:2]) in self.APART else names[:1]
            run_at_once(self.spark, [partial(getattr(self, n).write.mode("errorifexists").parquet, f"{run_dir}/{n}") for n in together])
            for n in together:
                self.use_written(n, self.spark.read.parquet(f"{run_dir}/{n}"))
            names = names[len(together):]

    def use_written(self, name: str, table: DataFrame) -> None:
        """Continue from a written table of a relation, for all that is built from now on."""
        self.__dict__[name] = table
        self.written.add(name)

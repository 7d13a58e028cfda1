"""Declared source tables: schemas, keys and load modes.

Each source system delivers flat extracts. Every delivered row carries lineage
(``_loaded_at``, ``_batch_id``). Snapshot tables re-send a key whenever it
changes and the latest delivery is the truth; append tables send each row once
in principle and the first delivery is the truth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampType()
B = T.BooleanType()
R = T.DecimalType(18, 8)

LINEAGE = [("_loaded_at", TS), ("_batch_id", S)]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    mode: str  # "snapshot" (latest wins), "append" (first wins) or "replace" (loaded whole)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


def _spec(name: str, mode: str, cols: list[tuple[str, T.DataType]], lineage: bool = True) -> TableSpec:
    return TableSpec(name, tuple(cols + (LINEAGE if lineage else [])), mode)


PRODUCTS = _spec("products", "snapshot", [
    ("product_id", S), ("product_name", S), ("product_family", S), ("billing_interval", S),
    ("list_price_minor", L), ("currency", S), ("is_active", B), ("created_at", TS), ("updated_at", TS),
])
SUBSCRIPTIONS = _spec("subscriptions", "snapshot", [
    ("subscription_id", S), ("customer_id", S), ("product_id", S), ("subscription_status", S),
    ("started_at", TS), ("cancelled_at", TS), ("created_at", TS), ("updated_at", TS),
])
INVOICES = _spec("invoices", "snapshot", [
    ("invoice_id", S), ("subscription_id", S), ("customer_id", S), ("product_id", S),
    ("invoice_date", D), ("due_date", D), ("currency", S), ("subtotal_minor", L), ("tax_minor", L),
    ("total_minor", L), ("invoice_status", S), ("created_at", TS), ("updated_at", TS),
])
PAYMENT_ATTEMPTS = _spec("payment_attempts", "append", [
    ("payment_attempt_id", S), ("invoice_id", S), ("provider_customer_id", S), ("attempted_at", TS),
    ("currency", S), ("amount_minor", L), ("payment_method_type", S), ("status", S), ("failure_code", S),
    ("provider_transaction_id", S),
])
FINANCIAL_EVENTS = _spec("financial_events", "append", [
    ("financial_event_id", S), ("event_type", S), ("payment_attempt_id", S), ("invoice_id", S),
    ("original_capture_id", S), ("event_at", TS), ("currency", S), ("amount_minor", L),
    ("provider_transaction_id", S),
])
SETTLEMENTS = _spec("settlements", "snapshot", [
    ("settlement_id", S), ("settlement_date", D), ("settlement_currency", S), ("gross_amount_minor", L),
    ("fee_amount_minor", L), ("net_payout_minor", L), ("status", S), ("bank_reference", S), ("created_at", TS),
])
SETTLEMENT_ITEMS = _spec("settlement_items", "append", [
    ("settlement_item_id", S), ("settlement_id", S), ("financial_event_id", S), ("transaction_currency", S),
    ("transaction_amount_minor", L), ("settlement_gross_eur_minor", L), ("fee_eur_minor", L),
    ("settlement_net_eur_minor", L), ("psp_fx_rate", R),
])
STATEMENT_TRANSACTIONS = _spec("statement_transactions", "append", [
    ("bank_transaction_id", S), ("booking_date", D), ("value_date", D), ("direction", S), ("currency", S),
    ("amount_minor", L), ("counterparty", S), ("payment_reference", S), ("status", S),
])
JOURNAL_LINES = _spec("journal_lines", "append", [
    ("journal_line_id", S), ("journal_entry_id", S), ("posting_date", D), ("account_code", S),
    ("account_name", S), ("debit_eur_minor", L), ("credit_eur_minor", L), ("source_system", S),
    ("source_reference_type", S), ("source_reference", S), ("journal_status", S), ("created_at", TS),
])
FX_RATES = _spec("fx_rates", "replace", [("rate_date", D), ("currency", S), ("units_per_eur", R)])

SOURCE_TABLES: tuple[TableSpec, ...] = (
    PRODUCTS, SUBSCRIPTIONS, INVOICES, PAYMENT_ATTEMPTS, FINANCIAL_EVENTS,
    SETTLEMENTS, SETTLEMENT_ITEMS, STATEMENT_TRANSACTIONS, JOURNAL_LINES,
)
SPECS: dict[str, TableSpec] = {s.name: s for s in SOURCE_TABLES + (FX_RATES,)}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", S),
    T.StructField("run_id", S),
    T.StructField("generated_at", TS),
    T.StructField("scenario", S),
    T.StructField("row_counts", T.StructType([T.StructField(s.name, L) for s in SOURCE_TABLES])),
    T.StructField("content_sha256", S),
])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one delivered table (``<source_dir>/<name>.parquet``) with its declared schema."""
    if name == "load_manifests":
        schema = MANIFEST_SCHEMA
    else:
        schema = SPECS[name].schema
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")

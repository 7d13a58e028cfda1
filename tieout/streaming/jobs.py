"""Streaming jobs over PSP deliveries: ingestion, daily totals, settlement matching, ageing.

Each job reads deliveries with ``readStream`` and handles every micro-batch in
``foreachBatch``: it keeps the first delivery of each id in a state table, works
out which keys the micro-batch touched, recomputes those keys only and writes
their new revision. State and results are partitioned by micro-batch id (see
``state``), so a restart from the checkpoint resumes where it stopped and a
re-run micro-batch replaces its own output. Results never depend on where the
micro-batch boundaries fall, only on the delivered rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.functions import date_lit, days_between, minor_to_amount, utc_date
from tieout.sources.tables import FINANCIAL_EVENTS, TableSpec
from tieout.streaming.state import BATCH_COLUMN, BatchTable, first_deliveries, latest_revision


def delivery_stream(spark: SparkSession, path: str, spec: TableSpec, files_per_trigger: int | None = 1) -> DataFrame:
    """Delivered rows of one table arriving as Parquet files under ``path``.

    A micro-batch takes ``files_per_trigger`` files, or with None all that have arrived."""
    stream = spark.readStream.schema(spec.schema)
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(path)


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process everything available now through ``handle(batch, batch_id)`` and stop."""
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


# ------------------------------------------------------------------ ingestion

def ingest_first_deliveries(spark: SparkSession, events: DataFrame, work_dir: str, checkpoint: str) -> DataFrame:
    """Append the first delivery of each event to the current event table; re-sent rows,
    even with changed values, never replace or duplicate it. Returns the current table."""
    spec = FINANCIAL_EVENTS
    current = BatchTable(spark, f"{work_dir}/current_financial_events", spec.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current.write(first_deliveries(batch, current, spec.key, batch_id), batch_id)

    _run(events, handle, checkpoint)
    return current.all().drop(BATCH_COLUMN)


# ------------------------------------------------------------------ daily totals

TOTAL_KEYS = ["event_date", "currency"]
_TOTALS_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("currency", T.StringType()),
    *[T.StructField(f"{k}_count", T.LongType()) for k in ("capture", "refund", "chargeback")],
    *[T.StructField(f"{k}_minor", T.LongType()) for k in ("capture", "refund", "chargeback")],
])


def _totals(events: DataFrame) -> DataFrame:
    t = F.col("event_type")
    kinds = {"capture": "CAPTURE", "refund": "REFUND", "chargeback": "CHARGEBACK"}
    rows = events.filter(t.isin(*kinds.values()) & F.col("event_at").isNotNull())
    return rows.groupBy(utc_date("event_at").alias("event_date"), "currency").agg(
        *[F.count_if(t == v).cast("long").alias(f"{k}_count") for k, v in kinds.items()],
        *[F.coalesce(F.sum(F.when(t == v, F.col("amount_minor"))), F.lit(0)).cast("long").alias(f"{k}_minor")
          for k, v in kinds.items()],
    )


def daily_capture_totals(spark: SparkSession, events: DataFrame, work_dir: str, checkpoint: str) -> DataFrame:
    """Capture, refund and chargeback counts and amounts per event date and currency over
    first deliveries. A late row revises its own day: each micro-batch writes new totals for
    the days it touched. Returns the latest totals."""
    spec = FINANCIAL_EVENTS
    current = BatchTable(spark, f"{work_dir}/current_financial_events", spec.schema)
    revisions = BatchTable(spark, f"{work_dir}/daily_capture_totals", _TOTALS_SCHEMA)
    measures = [f.name for f in _TOTALS_SCHEMA.fields if f.name not in TOTAL_KEYS]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch, current, spec.key, batch_id)
        current.write(new, batch_id)
        delta = _totals(current.all().filter(F.col(BATCH_COLUMN) == batch_id)).withColumn("_delta", F.lit(True))
        prior = latest_revision(revisions.before(batch_id), TOTAL_KEYS).withColumn("_delta", F.lit(False))
        revised = delta.unionByName(prior).groupBy(*TOTAL_KEYS).agg(
            *[F.sum(m).cast("long").alias(m) for m in measures], F.max("_delta").alias("_touched"))
        revisions.write(revised.filter("_touched"), batch_id)

    _run(events, handle, checkpoint)
    latest = latest_revision(revisions.all(), TOTAL_KEYS)
    return latest.select(
        "event_date", "currency", "capture_count", "refund_count", "chargeback_count",
        *[minor_to_amount(f"{k}_minor").alias(f"{k}_amount") for k in ("capture", "refund", "chargeback")])


# ------------------------------------------------------------------ events and items together

_FEED_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("row_id", T.StringType()),
    T.StructField("financial_event_id", T.StringType()), T.StructField("event_at", T.TimestampType()),
    T.StructField("settlement_id", T.StringType()), T.StructField("_loaded_at", T.TimestampType()),
    T.StructField("_batch_id", T.StringType()),
])


def event_and_item_feed(events: DataFrame, items: DataFrame) -> DataFrame:
    """Both delivery streams in one shape: (kind, row_id, financial_event_id, event_at,
    settlement_id, lineage)."""
    ev = events.select(F.lit("event").alias("kind"), F.col("financial_event_id").alias("row_id"), "financial_event_id",
                       "event_at", F.lit(None).cast("string").alias("settlement_id"), "_loaded_at", "_batch_id")
    it = items.select(F.lit("item").alias("kind"), F.col("settlement_item_id").alias("row_id"), "financial_event_id",
                      F.lit(None).cast("timestamp").alias("event_at"), "settlement_id", "_loaded_at", "_batch_id")
    return ev.unionByName(it)


class EventItemState:
    """First deliveries of events and items, and the events a micro-batch touched."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.events = BatchTable(spark, f"{work_dir}/stream_events", _FEED_SCHEMA)
        self.items = BatchTable(spark, f"{work_dir}/stream_items", _FEED_SCHEMA)

    def advance(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Record the micro-batch's first deliveries; return (events, items) as of this
        micro-batch, restricted to the events it touched."""
        for table, kind in ((self.events, "event"), (self.items, "item")):
            rows = batch.filter(F.col("kind") == kind)
            table.write(first_deliveries(rows, table, "row_id", batch_id), batch_id)
        upto = F.col(BATCH_COLUMN) <= F.lit(batch_id)
        fresh = F.col(BATCH_COLUMN) == F.lit(batch_id)
        ev, it = self.events.all().filter(upto), self.items.all().filter(upto)
        touched = ev.filter(fresh).select("financial_event_id").unionByName(
            it.filter(fresh & F.col("financial_event_id").isNotNull()).select("financial_event_id")).distinct()
        return (ev.join(touched, "financial_event_id", "left_semi"),
                it.join(touched, "financial_event_id", "left_semi"))


def _run_matching(spark: SparkSession, feed: DataFrame, work_dir: str, checkpoint: str, result_schema: T.StructType,
                  compute) -> DataFrame:
    state = EventItemState(spark, work_dir)
    revisions = BatchTable(spark, f"{work_dir}/revisions", result_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ev, it = state.advance(batch, batch_id)
        revisions.write(compute(ev, it), batch_id)

    _run(feed, handle, checkpoint)
    return latest_revision(revisions.all(), ["financial_event_id"])


_MATCH_SCHEMA = T.StructType([
    T.StructField("financial_event_id", T.StringType()), T.StructField("item_count", T.IntegerType()),
    T.StructField("settlement_count", T.IntegerType()), T.StructField("settled_loaded_at", T.TimestampType()),
])


def _match(ev: DataFrame, it: DataFrame) -> DataFrame:
    items = it.groupBy("financial_event_id").agg(
        F.count(F.lit(1)).cast("int").alias("item_count"),
        F.count_distinct("settlement_id").cast("int").alias("settlement_count"),
        F.min(F.when(F.col("settlement_id").isNotNull(), F.col("_loaded_at"))).alias("_first_settled"),
    )
    j = ev.select("financial_event_id", F.col("_loaded_at").alias("_event_loaded")).join(
        items, "financial_event_id", "left")
    return j.select(
        "financial_event_id", F.coalesce("item_count", F.lit(0)).cast("int").alias("item_count"),
        F.coalesce("settlement_count", F.lit(0)).cast("int").alias("settlement_count"),
        F.when(F.col("_first_settled").isNotNull(), F.greatest("_event_loaded", "_first_settled")).alias(
            "settled_loaded_at"))


def settlement_matching(spark: SparkSession, events: DataFrame, items: DataFrame, work_dir: str,
                        checkpoint: str) -> DataFrame:
    """Per current event: its items, distinct settlements and the load time at which it first
    had both arrived with an item naming a settlement. Items may arrive before their event."""
    return _run_matching(spark, event_and_item_feed(events, items), work_dir, checkpoint, _MATCH_SCHEMA, _match)


_AGEING_SCHEMA = T.StructType([
    T.StructField("financial_event_id", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("age_days", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("unsettled", T.BooleanType()),
])


def unsettled_event_ageing(spark: SparkSession, events: DataFrame, items: DataFrame, work_dir: str, checkpoint: str,
                           as_of: date, window_days: int = 5) -> DataFrame:
    """Events up to the as-of date that no item with a settlement names yet, with their age
    and status (PENDING within the window, else OPEN_BREAK). An event leaves the set when
    its item arrives and never comes back."""
    as_of_c = date_lit(as_of)

    def ageing(ev: DataFrame, it: DataFrame) -> DataFrame:
        settled = it.filter(F.col("settlement_id").isNotNull()).select("financial_event_id").distinct().withColumn(
            "_settled", F.lit(True))
        e = ev.select("financial_event_id", utc_date("event_at").alias("event_date")).join(
            settled, "financial_event_id", "left")
        age = days_between(as_of_c, F.col("event_date"))
        return e.select(
            "financial_event_id", "event_date", age.alias("age_days"),
            F.when(age <= window_days, F.lit("PENDING")).otherwise(F.lit("OPEN_BREAK")).alias("status"),
            (F.col("_settled").isNull() & (F.col("event_date") <= as_of_c)).alias("unsettled"))

    latest = _run_matching(spark, event_and_item_feed(events, items), work_dir, checkpoint, _AGEING_SCHEMA, ageing)
    return latest.filter(F.coalesce(F.col("unsettled"), F.lit(False))).drop("unsettled")


__all__ = [
    "daily_capture_totals", "delivery_stream", "event_and_item_feed", "ingest_first_deliveries",
    "settlement_matching", "unsettled_event_ageing",
]

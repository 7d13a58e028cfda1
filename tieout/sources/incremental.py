"""The nightly incremental load: merge new deliveries onto the tables of the last load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.sources.current import merge
from tieout.sources.delivery import accepted_batches
from tieout.sources.sourceset import SourceSet
from tieout.sources.store import VersionWriter, latest_version, read_version
from tieout.sources.tables import SOURCE_TABLES, TableSpec

#: Table of a version that names the batches it holds and the version that brought each in.
LOADED_BATCHES = "loaded_batches"


def _table_changes(spec: TableSpec, incoming: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that says what a load changed in one table.

    Rows per batch, keys sent and keys held afterwards are stacked and summed in one aggregate.
    """
    nothing = F.lit(None)
    batches = incoming.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("n")).select("n", nothing.cast("boolean").alias("held"))
    held = before.select(F.col(spec.key).alias("old_key"))
    sent = incoming.select(spec.key).distinct().join(held, F.col(spec.key) == F.col("old_key"), "left").select(
        nothing.cast("bigint").alias("n"), F.col("old_key").isNotNull().alias("held"))
    current = after.select(nothing.cast("bigint").alias("n"), nothing.cast("boolean").alias("held"))
    again = F.count_if("held")
    snapshot = F.lit(spec.mode == "snapshot")
    return batches.unionByName(sent).unionByName(current).agg(
        F.count("n").cast("int").alias("new_batches"), F.coalesce(F.sum("n"), F.lit(0)).alias("new_rows"), F.count_if(~F.col("held")).alias("inserted_keys"),
        F.when(snapshot, again).otherwise(0).alias("replaced_keys"), F.when(snapshot, 0).otherwise(again).alias("ignored_keys"),
        F.count_if(F.col("n").isNull() & F.col("held").isNull()).alias("current_rows"),
    ).select(F.lit(spec.name).alias("source_table"), "*")


def load_new_deliveries(sources: SourceSet, store_root: str) -> tuple[str, DataFrame]:
    """Continue from the latest committed version below ``store_root`` with the deliveries that it lacks.

    New batches are checked against their manifests; a failing batch loads none of its rows and is
    looked at again next time. All tables are written before the new version is committed, so a
    failed load leaves the last version current. Without new batches no version is added.
    Returns the current version's folder and, per table, what this load brought: ``source_table, new_batches,
    new_rows, inserted_keys, replaced_keys, ignored_keys, current_rows``.
    """
    spark, last = sources.spark, latest_version(sources.spark, store_root)
    writer = VersionWriter(spark, store_root)
    batches = accepted_batches(sources).select("batch_id", F.lit(writer.name).alias("loaded_in"))
    if last:
        held = read_version(spark, last, LOADED_BATCHES)
        batches = held.unionByName(batches.join(held, "batch_id", "left_anti"))
    written = writer.write(LOADED_BATCHES, batches)
    new = written.filter(F.col("loaded_in") == writer.name).select(F.col("batch_id").alias("_batch_id"))
    if last and new.isEmpty():
        writer.discard()
        new, writer = read_version(spark, last, LOADED_BATCHES).filter("false").select(F.col("batch_id").alias("_batch_id")), None
    parts = []
    for spec in SOURCE_TABLES:
        incoming = sources.raw(spec.name).join(new, "_batch_id", "left_semi").select(*spec.column_names)
        before = read_version(spark, last, spec.name) if last else spark.createDataFrame([], spec.schema)
        after = writer.write(spec.name, merge(before, incoming, spec)) if writer else before
        parts.append(_table_changes(spec, incoming, before, after))
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return writer.commit() if writer else last, summary

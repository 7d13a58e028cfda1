"""Current rows: resolving repeated deliveries of a key.

Append tables keep the first delivery of a key (insert if absent); snapshot
tables keep the latest (upsert). Both are a per-key top-1 over ``_loaded_at``.
Spark plans ``row_number() == 1`` with a partial group limit before the
shuffle, so repeated copies are dropped map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.sources.tables import SPECS, TableSpec


def pick_per_key(df: DataFrame, keys: list[str], latest: bool) -> DataFrame:
    """One row per key: the row with the latest (or earliest) ``_loaded_at``.

    Copies inside one delivery are identical, so ties only ever fall between
    equal rows; ``_batch_id`` breaks them for a deterministic choice.
    """
    loaded = F.col("_loaded_at").desc_nulls_last() if latest else F.col("_loaded_at").asc_nulls_last()
    batch = F.col("_batch_id").desc_nulls_last() if latest else F.col("_batch_id").asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(loaded, batch)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def current_rows(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    """Current rows of a delivered table by its load mode."""
    if isinstance(spec, str):
        spec = SPECS[spec]
    if spec.mode == "replace":
        return df
    return pick_per_key(df, [spec.key], latest=spec.mode == "snapshot")


def merge_append(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-if-absent: keys already present keep their row and lineage; new keys take
    their first delivery."""
    fresh = pick_per_key(incoming, keys, latest=False).join(current.select(*keys), keys, "left_anti")
    return current.unionByName(fresh)


def merge_snapshot(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: the latest delivery of a key replaces every column, lineage included;
    keys absent from ``incoming`` are kept."""
    both = current.unionByName(incoming)
    return pick_per_key(both, keys, latest=True)


def merge(current: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.mode == "snapshot":
        return merge_snapshot(current, incoming, [spec.key])
    return merge_append(current, incoming, [spec.key])

"""Building small source folders from hand-written rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from tieout.sources.tables import MANIFEST_SCHEMA, SPECS

LOADED = dt.datetime(2026, 1, 1, 2, 0, 0)


def row(spec_name: str, **values) -> dict:
    """A full row of a source table: unnamed columns are NULL; lineage defaults to one batch."""
    spec = SPECS[spec_name]
    out = {c: None for c in spec.column_names}
    if "_loaded_at" in out:
        out["_loaded_at"] = LOADED
        out["_batch_id"] = "INGEST-20260101-00"
    for k, v in values.items():
        if k not in out:
            raise KeyError(f"{spec_name} has no column {k}")
        out[k] = Decimal(v) if isinstance(v, float) else v
    return out


def write_sources(spark: SparkSession, tables: dict[str, list[dict]], root: str | None = None) -> str:
    """Write every source table (empty unless given) as ``<dir>/<table>.parquet``; returns the folder."""
    root = root or tempfile.mkdtemp(prefix="tieout-src-")
    for name, spec in SPECS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame([tuple(r[c] for c in spec.column_names) for r in rows], spec.schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    manifests = tables.get("load_manifests", [])
    spark.createDataFrame(manifests, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, "load_manifests.parquet"))
    return root

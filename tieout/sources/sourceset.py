"""A folder of delivered source tables and their current rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions import utc_ts_lit
from tieout.sources.current import current_rows
from tieout.sources.tables import SPECS, read_table


class SourceSet:
    """Delivered tables under one folder (``<dir>/<table>.parquet``).

    ``raw(name)`` is every delivered row; ``current(name)`` resolves repeated
    deliveries by the table's load mode. Both are lazy DataFrames, built once
    per instance so every consumer shares one plan fragment.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self._raw: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.source_dir, name)
        return self._raw[name]

    def current(self, name: str) -> DataFrame:
        if name not in self._current:
            self._current[name] = current_rows(self.raw(name), SPECS[name])
        return self._current[name]

    @property
    def fx_rates(self) -> DataFrame:
        return self.raw("fx_rates")

    @property
    def manifests(self) -> DataFrame:
        return self.raw("load_manifests")


class LoadedSourceSet(SourceSet):
    """Current source tables as published by a load (``<version>/<table>``).

    Manifests are read from the delivery folder, and so are reference rates unless the folder
    of a loaded rate table is given.
    """

    def __init__(self, spark: SparkSession, version: str, delivery_dir: str, rates_version: str | None = None):
        super().__init__(spark, delivery_dir)
        self.version = version.rstrip("/")
        self.rates_version = rates_version

    def raw(self, name: str) -> DataFrame:
        if name == "fx_rates" and self.rates_version:
            return self.spark.read.parquet(f"{self.rates_version}/fx_rates").select(*SPECS[name].column_names)
        if name in ("fx_rates", "load_manifests"):
            return super().raw(name)
        if name not in self._raw:
            self._raw[name] = self.spark.read.schema(SPECS[name].schema).parquet(f"{self.version}/{name}")
        return self._raw[name]

    def current(self, name: str) -> DataFrame:
        return self.raw(name)


class HeldSourceSet(SourceSet):
    """Source tables of a job that builds from them more than once: the current rows of some append
    tables are worked out once and written below ``folder``, with the named columns and their load time."""

    def __init__(self, spark: SparkSession, source_dir: str, folder: str, columns: dict[str, tuple[str, ...]]):
        super().__init__(spark, source_dir)
        if any(SPECS[name].mode != "append" for name in columns):
            raise ValueError("only append tables can be held")
        self.folder, self.columns = folder, columns

    def write(self, name: str) -> None:
        path = f"{self.folder}/{name}"
        super().current(name).select(*self.columns[name], "_loaded_at", "_batch_id").write.mode("errorifexists").parquet(path)
        self._current[name] = self.spark.read.parquet(path)


class ArrivedSourceSet(SourceSet):
    """The source tables as they stood at an earlier time: only rows loaded before it.

    Current rows are chosen among these. Reference rates and manifests count whole.

    ``held`` may hold current rows of append tables as they are now. Their first delivery wins, so the
    current rows of an earlier time are those among them that had been loaded by then.
    """

    def __init__(self, spark: SparkSession, source_dir: str, loaded_before: datetime, held: HeldSourceSet | None = None):
        super().__init__(spark, source_dir)
        self.loaded_before = loaded_before
        self.held = held

    def arrived(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("_loaded_at") < utc_ts_lit(self.loaded_before))

    def raw(self, name: str) -> DataFrame:
        rows = super().raw(name)
        return rows if name in ("fx_rates", "load_manifests") else self.arrived(rows)

    def current(self, name: str) -> DataFrame:
        return self.arrived(self.held.current(name)) if self.held and name in self.held.columns else super().current(name)


class NarrowSourceSet(SourceSet):
    """Source tables of a job that looks at few of them: the others are empty and never scanned."""

    def __init__(self, spark: SparkSession, source_dir: str, reads: tuple[str, ...]):
        super().__init__(spark, source_dir)
        self.reads = reads

    def raw(self, name: str) -> DataFrame:
        return super().raw(name) if name in self.reads else self.spark.createDataFrame([], super().raw(name).schema)

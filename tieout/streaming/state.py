"""Micro-batch state tables for the streaming jobs.

Each micro-batch writes its output into its own partition (``_stream_batch=<id>``)
with dynamic partition overwrite. A micro-batch that is run again after a failure
(output written, checkpoint not yet committed) replaces its own partition instead
of appending twice, so every table is exactly-once per micro-batch. A micro-batch
reads only the partitions of earlier micro-batches, which keeps its result a pure
function of its input and the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.sources.current import pick_per_key

BATCH_COLUMN = "_stream_batch"


class BatchTable:
    """A Parquet table partitioned by micro-batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        if not self._exists():
            spark.createDataFrame([], self.schema).write.mode("errorifexists").partitionBy(BATCH_COLUMN).parquet(self.path)

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return bool(p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p))

    def all(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def before(self, batch_id: int) -> DataFrame:
        """Rows written by micro-batches before ``batch_id`` (partition-pruned)."""
        return self.all().filter(F.col(BATCH_COLUMN) < F.lit(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or rewrite) the partition of one micro-batch."""
        cols = [f.name for f in self.schema.fields if f.name != BATCH_COLUMN]
        (df.select(*cols).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(self.path))


def first_deliveries(batch: DataFrame, state: BatchTable, key: str, batch_id: int) -> DataFrame:
    """Rows of a micro-batch that are the first delivery of their key: the earliest-loaded
    row per key within the batch, for keys no earlier micro-batch has delivered.

    Only keys of this micro-batch are looked up in the state, through a semi-join with
    the batch's (bounded) key set.
    """
    first = pick_per_key(batch, [key], latest=False)
    keys = first.select(key)
    seen = state.before(batch_id).select(key).join(keys, key, "left_semi")
    return first.join(seen, key, "left_anti")


def latest_revision(revisions: DataFrame, keys: list[str]) -> DataFrame:
    """The latest revision per key (revisions of one micro-batch are identical)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return revisions.withColumn("_rev", F.row_number().over(w)).filter(F.col("_rev") == 1).drop("_rev", BATCH_COLUMN)

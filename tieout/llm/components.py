"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.storage import written


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest node around it.

    With ``larger_only`` only neighbours above the node move, otherwise only those below
    it and the node itself.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = links.join(least, F.col("a") == F.col("node"))
    if larger_only:
        moved = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.filter(F.col("a") > F.col("b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has the long columns ``a`` and ``b``. Returns ``node, root`` without the roots
    themselves. Large and small neighbours are relinked in turn until every node hangs on its
    root; each turn is written to the shared folder.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, seen = written(pairs, "links"), None
    while True:
        state = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        stars = written(_to_smallest(_to_smallest(stars, True), False), "links")

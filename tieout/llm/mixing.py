"""Mixing sources to target weights by capped water-filling and seeded repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.storage import WORD, written

#: Slices of the unit interval in which each source's sampling threshold is first located.
SLICES = 1024
DRAW_BITS = 52


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn.

    ``sources`` has one row per source, so the ordering handles names, not documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(turn, (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Share ``total`` among sources by weight, none above ``max_epochs`` times its size.

    Sources whose share is above their limit are clamped there and the excess goes to
    the others by weight, until no share is above its limit. Each pass is one aggregate
    over the table of sources. If all limits together are below ``total``, each source
    gets its limit.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))),
                          F.count(F.when(full, 1))).first()
        if row[2] == clamped or not row[1]:
            break
        clamped, level = row[2], (total - (row[0] or 0.0)) / row[1]
    share = F.col("weight") * F.lit(level)
    return sources.withColumn("target", F.when(F.lit(not row[1]) | (share >= cap), cap).otherwise(share))


def draw(seed: int, doc_id: Column) -> Column:
    """A repeatable whole number below 2^52, spread evenly over the documents."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - DRAW_BITS)


def repetition_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often each document is taken (``whole``) and below which draw once more (``cut``).

    The cut is the draw at which the words of the documents below it come nearest to what
    the whole repetitions leave open. It is found in two steps, so that no source is sorted
    whole: sums over slices of the draw, then the running sum within one slice.
    """
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = targets.withColumn("whole", F.floor(epochs).cast("int")).withColumn(
        "open", F.col("target") - F.col("whole") * F.col("source_size"))
    width = 2**DRAW_BITS // SLICES
    slot = F.floor(F.col("draw") / width)
    slices = sized.groupBy("source", slot.alias("slice")).agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("slice")
    named = plan.select(F.col("source").alias("plan_source"), "open")
    edge = (slices.withColumn("end", F.sum("words").over(up_to))
            .join(named, F.col("source").eqNullSafe(F.col("plan_source")))
            .filter((F.col("end") > F.col("open")) & (F.col("end") - F.col("words") <= F.col("open")))
            .select("plan_source", F.col("slice").alias("edge_slice"), "open", (F.col("end") - F.col("words")).alias("before")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    steps = (sized.join(edge, F.col("source").eqNullSafe(F.col("plan_source")) & (slot == F.col("edge_slice")))
             .select("source", (F.col("draw") + 1).alias("cut"), (F.col("before") + running).alias("words"), "open", "before", "edge_slice"))
    start = edge.select(F.col("plan_source").alias("source"), (F.col("edge_slice") * width).cast("long").alias("cut"),
                        F.col("before").alias("words"), "open", "before", "edge_slice")
    cuts = (steps.unionByName(start).groupBy(F.col("source").alias("cut_source"))
            .agg(F.min_by("cut", F.struct(F.abs(F.col("words") - F.col("open")), F.col("cut"))).alias("cut")))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select("source", "source_size", "target", "whole", F.when(F.col("open") > 0, F.col("cut")).otherwise(0).alias("cut"))
            .fillna(0, ["cut"]))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: float = 3.0,
                seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and each source's target and repetitions.

    The mix holds as many words as the documents do. Both results are written tables, so
    the texts are read once. A null text has no words; null is a source like any other;
    a source without words gets the target 0. Documents with one ``doc_id`` share their draw.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                draw(seed, F.col("doc_id")).alias("draw")), "mix-sizes")
    sources = written(cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return sized, written(repetition_plan(sized, water_fill(sources, float(total), max_epochs)), "mix-plan")


def _copies() -> Column:
    return F.col("plan.whole") + (F.col("draw") < F.col("plan.cut")).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: float = 3.0,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as its source's target asks for, columns unchanged."""
    _, plan = mixing_plan(docs, weights, max_epochs, seed)
    rows = docs.select(F.struct("*").alias("doc"), draw(seed, F.col("doc_id")).alias("draw"))
    joined = rows.join(plan.select(F.struct("*").alias("plan")), F.col("doc.source").eqNullSafe(F.col("plan.source")))
    return joined.select("doc", F.explode(F.array_repeat(F.lit(0), _copies())).alias("copy")).select("doc.*")


def mixed_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of the corpus: its words, its source's words and target, and the words the mix takes."""
    sized, plan = mixing_plan(spark.read.parquet(f"{source_dir}/documents.parquet"))
    joined = sized.join(plan.select(F.struct("*").alias("plan")), F.col("source").eqNullSafe(F.col("plan.source")))
    return joined.select("doc_id", "size", "plan.source_size", "plan.target", (F.col("size") * _copies()).alias("taken"),
                         "source", _copies().alias("copies"))

"""Approximate nearest neighbours by cosine, one small-world graph per shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm import smallworld
from tieout.llm.storage import written

#: Distinct vectors per graph at most, and from how many on a free core gets a graph of its own.
SHARD_VECTORS, SMALL_SHARD = 16_384, 4096
#: Queries that travel to a graph together, and queries that walk it at a time.
QUERY_BLOCK, STEP = 16_384, 1024


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` of the rows whose vector has only finite numbers and not only zeros."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_index(vectors: DataFrame, copies: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard with its vectors and its graph as flat arrays.

    Equal vectors are one node, which keeps its ``copies`` smallest ids: more can never be
    among a query's nearest. So a vector that many rows share neither fills a shard nor cuts
    its graph apart.
    """
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = written(vectors.withColumn("turn", turn).filter(F.col("turn") <= copies).groupBy("vector")
                    .agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    count, cores = nodes.count(), nodes.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-count // shard_vectors), min(cores, -(-count // SMALL_SHARD)))

    def build(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        plain = np.array(shard["vector"].tolist(), np.float64)
        order, layers = smallworld.build(_unit(plain).astype(np.float32))
        ids = np.zeros((len(plain), copies), np.int64)
        held = shard["ids"].str.len().to_numpy(np.int32)[order]
        for row, own in enumerate(shard["ids"].to_numpy()[order]):
            ids[row, :len(own)] = own
        return pd.DataFrame([(key[0], key[1], plain[order].tobytes(), ids.tobytes(), held.tobytes(), [x.astype(np.int32).tobytes() for x in layers],
                              [x.shape[1] for x in layers])], columns=["shard", "size", "vectors", "ids", "held", "layers", "widths"])

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).withColumn("size", F.size("vector"))
    return written(dealt.groupBy("shard", "size").applyInPandas(
        build, "shard int, size int, vectors binary, ids binary, held binary, layers array<binary>, widths array<int>"), "vector-index")


def search_shard(shard: pd.DataFrame, queries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest other rows of one shard for each query, scored in double precision."""
    row = shard.iloc[0]
    plain = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["size"])
    ids = np.frombuffer(row["ids"], np.int64).reshape(len(plain), -1)
    taken = np.arange(ids.shape[1]) < np.frombuffer(row["held"], np.int32)[:, None]
    layers = [np.frombuffer(x, np.int32).reshape(-1, width) for x, width in zip(row["layers"], row["widths"])]
    asked = np.array(queries["vector"].tolist(), np.float64)
    units, unit_queries = _unit(plain), _unit(asked)
    small, small_queries = units.astype(np.float32), unit_queries.astype(np.float32)
    nodes = np.concatenate([smallworld.search(small, layers, small_queries[i:i + STEP], count + 1) for i in range(0, len(asked), STEP)])
    query, place = np.nonzero(nodes >= 0)
    node = nodes[query, place]
    score = np.einsum("ed,ed->e", units[node], unit_queries[query])
    found = pd.DataFrame({"query_id": np.repeat(queries["id"].to_numpy()[query], ids.shape[1]), "vec_id": ids[node].reshape(-1),
                          "score": np.repeat(score, ids.shape[1])})
    found = found[taken[node].reshape(-1) & (found["vec_id"] != found["query_id"])]
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(count)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, shard_vectors: int = SHARD_VECTORS,
            query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``count`` rows of ``vectors`` found nearest to each row of ``queries`` by cosine.

    Both have the columns ``id, vector``; vectors are compared with those of the same number of
    components. Every shard is searched for every query, in blocks, and the results merged.
    Returns ``query_id, rank, vec_id, score``; equal scores go to the smaller id. A query
    never finds its own id. Repeated rows count once.
    """
    index = build_index(vectors.distinct(), count + 1, shard_vectors)
    asked = written(queries.distinct().withColumn("size", F.size("vector")), "vector-queries")
    blocks = max(1, -(-asked.count() // query_block))
    shards = index.select(F.col("shard").alias("in_shard"), F.col("size").alias("in_size")).distinct()
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.join(F.broadcast(shards), F.col("size") == F.col("in_size"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_shard(shard, block, count)

    found = left.groupBy("shard", "size", "block").cogroup(right.groupBy("in_shard", "in_size", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    vectors = usable(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding")
    return nearest(vectors, vectors.filter(F.col("id") % 50 == 0))

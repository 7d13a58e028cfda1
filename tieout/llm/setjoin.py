"""Documents whose sets of word runs overlap, joined by their rarest runs.

Most runs stand in one document only and cannot link it. So runs first meet in buckets that
say which of them other documents hold, and only documents whose runs are nearly all shared
are joined at all. Those are ordered by the rarity of their runs: two similar sets share one of
their first few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tieout.llm.components import smallest_reachable
from tieout.llm.shingles import WordHashes, shingle_set
from tieout.llm.storage import written
from tieout.llm.substrings import portions

#: Runs that meet in one bucket.
BUCKET_RUNS = 1_000_000
#: Stands for "several documents" where a run's holder is asked for.
SEVERAL = np.uint32(2**32 - 1)
#: Runs with their holders, numbered within a portion of the documents; one row of a portion also names its sets.
HELD = "portion long, runs binary, holders binary, sets binary, sizes binary"


def set_name(runs: np.ndarray) -> int | None:
    """A 64-bit name that equal sets share; none for an empty set."""
    return int(np.uint64(xxh64_intdigest(runs.tobytes())).astype(np.int64)) if len(runs) else None


def named_set(text: Column, width: int) -> Column:
    """The size and the name of a text's set of runs of ``width`` words."""
    @F.pandas_udf("n_shingles long, set_id long")
    def name(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for texts in batches:
            sets = [shingle_set(x, width, words) for x in texts]
            yield pd.DataFrame({"n_shingles": [len(x) for x in sets], "set_id": pd.array([set_name(x) for x in sets], "Int64")})

    return name(text)


def _starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])


def asked_runs(batch: pd.DataFrame, portion: int, width: int, buckets: int, words: WordHashes) -> pd.DataFrame:
    """The runs of one portion of documents, dealt out to buckets.

    Runs that several sets of the portion hold are known to be shared. They stay with the
    portion, and only one row tells their bucket; so a run that very many documents hold
    reaches its bucket once per portion.
    """
    sets = {set_name(x): x for x in (shingle_set(t, width, words) for t in batch["text"]) if len(x)}
    sizes = np.fromiter(map(len, sets.values()), np.int64, len(sets))
    runs = np.concatenate([np.empty(0, np.uint64), *sets.values()])
    holders = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
    order = np.argsort(runs, kind="stable")
    starts = _starts(runs[order])
    times = np.diff(np.r_[starts, len(runs)])
    shared = np.empty(len(runs), bool)
    shared[order] = np.repeat(times > 1, times)
    several = runs[order][starts[times > 1]]
    asked, by = np.r_[runs[~shared], several], np.r_[holders[~shared], np.full(len(several), SEVERAL)]
    bucket = (asked % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    asked, by, bucket = asked[order], by[order], bucket[order]
    edges = _starts(bucket)
    rows = [(int(bucket[a]), portion, asked[a:b].tobytes(), by[a:b].tobytes(), None, None) for a, b in zip(edges, np.r_[edges[1:], len(asked)])]
    rows.append((portion % buckets, portion, runs[shared].tobytes(), holders[shared].tobytes(), np.array(list(sets), np.int64).tobytes(), sizes.tobytes()))
    return pd.DataFrame(rows, columns=["bucket", *(c.split()[0] for c in HELD.split(", "))])


def answered(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the runs asked for in one bucket those that several documents hold, back to their portions."""
    rows = rows.drop(columns="bucket")
    open_rows = rows["sets"].isna()
    asked = rows[open_rows]
    runs, holders = np.frombuffer(b"".join(asked["runs"]), np.uint64), np.frombuffer(b"".join(asked["holders"]), np.uint32)
    row = np.repeat(np.arange(len(asked)), asked["runs"].str.len() // 8)
    order = np.argsort(runs, kind="stable")
    times = np.diff(np.r_[_starts(runs[order]), len(runs)])
    shared = np.empty(len(runs), bool)
    shared[order] = np.repeat(times > 1, times)
    shared &= holders != SEVERAL
    runs, holders, row = runs[shared], holders[shared], row[shared]
    edges, portion = _starts(row), asked["portion"].to_numpy()
    found = [(portion[row[a]], runs[a:b].tobytes(), holders[a:b].tobytes(), None, None) for a, b in zip(edges, np.r_[edges[1:], len(runs)])]
    return pd.concat([rows[~open_rows], pd.DataFrame(found, columns=rows.columns)])


def well_shared(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets of a portion of which at least ``percent`` is shared, with their shared runs."""
    runs, holders = np.frombuffer(b"".join(rows["runs"]), np.int64), np.frombuffer(b"".join(rows["holders"]), np.uint32)
    names, sizes = (np.frombuffer(b"".join(rows[c].dropna()), np.int64) for c in ("sets", "sizes"))
    times = np.bincount(holders, minlength=len(names))
    each = np.split(runs[np.argsort(holders, kind="stable")], np.cumsum(times)[:-1]) if len(names) else []
    keep = np.flatnonzero(100 * times >= percent * sizes)
    return pd.DataFrame({"set_id": names[keep], "size": sizes[keep], "runs": pd.Series([each[i] for i in keep], dtype="object")})


def shared_sets(docs: DataFrame, width: int, percent: int, runs: int) -> DataFrame:
    """Sets that could overlap with another: ``set_id, size, runs`` with the runs that others hold."""
    buckets = max(8, -(-runs // BUCKET_RUNS))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, first = WordHashes(), TaskContext.get().partitionId() << 32
        for i, batch in enumerate(portions(batches)):
            yield asked_runs(batch, first + i, width, buckets, words)

    return (docs.select("text").mapInPandas(ask, f"bucket long, {HELD}").groupBy("bucket").applyInPandas(answered, HELD)
            .groupBy("portion").applyInPandas(lambda rows: well_shared(rows, percent), "set_id long, size long, runs array<long>")
            .dropDuplicates(["set_id"]))


def _needed(percent: int) -> Column:
    return F.ceil(F.col("size") * percent / 100)


def _shared_at_least(size_a: str, size_b: str, percent: int) -> Column:
    """Runs that two sets of these sizes must share."""
    return F.ceil((F.col(size_a) + F.col(size_b)) * percent / (100 + percent))


def parity(run: str) -> Column:
    """Aggregate: for each of 512 slots whether an odd number of runs falls into it.

    Two sets differ by at least as many runs as their slots do.
    """
    slot, bit = F.shiftright(run, 6).bitwiseAND(F.lit(7)), F.expr(f"shiftleft(1L, cast({run} & 63 as int))")
    return F.array(*[F.coalesce(F.bit_xor(F.when(slot == i, bit)), F.lit(0)) for i in range(8)])


def rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """The sets with their runs by rarity, and as ``prefix`` the runs of which similar sets share one.

    A run that no other set holds comes before all others and needs no place in the list.
    Sets with identical prefixes and sizes form a group, named by its smallest set.
    """
    each = sets.select("set_id", "size", F.explode("runs").alias("run"))
    common = each.groupBy(F.col("run").alias("common")).agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    ordered = (each.join(common, F.col("run") == F.col("common")).groupBy("set_id", "size")
               .agg(F.sort_array(F.collect_list(F.struct("sets", "run"))).alias("ranked"), parity("run").alias("parity"))
               .select("set_id", "size", F.col("ranked.run").alias("runs"), "parity").filter(F.size("runs") >= _needed(percent))
               .withColumn("prefix", F.slice("runs", F.lit(1), (F.size("runs") - _needed(percent) + 1).cast("int"))))
    ordered = written(ordered, "sets-by-rarity")
    groups = ordered.groupBy(F.col("size").alias("group_size"), F.col("prefix").alias("group_prefix")).agg(F.min("set_id").alias("group"))
    return ordered.join(groups, (F.col("size") == F.col("group_size")) & (F.col("prefix") == F.col("group_prefix"))).drop("group_size", "group_prefix")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets whose intersection is at least ``percent`` of their union."""
    a, b = (sets.select(F.col("set_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("runs").alias(f"runs_{x}")) for x in "ab")
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    return pairs.join(a, "a").join(b, "b").filter(100 * both >= percent * (F.col("size_a") + F.col("size_b") - both)).select("a", "b")


def prefix_runs(groups: DataFrame, *columns: str) -> DataFrame:
    """Each run of each prefix, with the number of runs from there on that other sets hold."""
    return groups.select(*columns, "size", F.size("runs").alias("shared"), F.posexplode("prefix").alias("at", "run")).select(
        *columns, "size", "shared", "run", (F.col("shared") - F.col("at")).alias("left"))


def star_links(sets: DataFrame, percent: int, turn: int) -> DataFrame:
    """Links of every set to the first set of its group and to one group per run of its prefix.

    The groups that hold a run all look at the same one, chosen by hash and ``turn``, so a crowd of near
    copies needs about as many comparisons as it has members.
    """
    held = prefix_runs(sets.filter("set_id = group"), "group")
    centres = held.groupBy(F.col("run").alias("met")).agg(F.min_by(F.struct("group", "size"), F.xxhash64("group", F.lit(turn))).alias("centre"))
    near = (held.join(centres, F.col("run") == F.col("met"))
            .filter(100 * F.least("size", "centre.size") >= percent * F.greatest("size", "centre.size"))
            .select("group", F.col("centre.group").alias("b")).distinct())
    pairs = sets.select("group", F.col("set_id").alias("a")).join(near, "group").select("a", "b")
    return similar(pairs.unionByName(sets.select(F.col("set_id").alias("a"), F.col("group").alias("b"))).filter("a <> b").distinct(), sets, percent)


def _near_in_parity(percent: int) -> Column:
    """Whether two sets ``a`` and ``b`` may share enough runs for all that their parities tell."""
    apart = sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(8)), F.lit(0))
    return apart <= F.col("shared_a") + F.col("shared_b") - 2 * _shared_at_least("size_a", "size_b", percent)


def cross_links(sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """All links between sets that the known links have not joined yet.

    Members of a group that have the same root go together. Two such parts are candidates if, from
    a common run of their prefixes on, enough runs are left to share, and if their parities are near enough
    where both are single sets. The root that most holders of a run have is never joined with itself.
    Candidates are expanded to their members, and members whose parities are near enough are compared.
    """
    rooted = written(sets.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id")).drop("node"), "rooted-sets")
    parts = rooted.groupBy("group", "root").agg(
        *[F.first(c).alias(c) for c in ("size", "prefix", "runs")], F.when(F.count(F.lit(1)) == 1, F.first("parity")).alias("parity"))
    held = prefix_runs(parts, "group", "root", "parity")
    top = (held.groupBy("run", "root").agg(F.count(F.lit(1)).alias("parts")).groupBy(F.col("run").alias("met"))
           .agg(F.max_by("root", F.struct("parts", "root")).alias("top"), F.count(F.lit(1)).alias("roots")).filter("roots > 1"))
    mixed = held.join(top, F.col("run") == F.col("met"))
    left, right = (frame.select(F.col("run").alias(f"run_{x}"), *[F.col(c).alias(f"{c}_{x}") for c in ("group", "root", "parity", "size", "shared", "left")])
                   for frame, x in ((mixed.filter("root <> top"), "a"), (mixed, "b")))
    enough = F.least("left_a", "left_b") >= _shared_at_least("size_a", "size_b", percent)
    single = F.col("parity_a").isNotNull() & F.col("parity_b").isNotNull()
    pairs = (left.join(right, (F.col("run_a") == F.col("run_b")) & (F.col("root_a") != F.col("root_b")) & enough & (~single | _near_in_parity(percent)))
             .select("group_a", "root_a", "group_b", "root_b").distinct())
    a, b = (rooted.select(F.col("group").alias(f"of_{x}"), F.col("root").alias(f"by_{x}"), F.col("set_id").alias(x), F.col("size").alias(f"size_{x}"),
                          F.size("runs").alias(f"shared_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    members = (pairs.join(a, (F.col("group_a") == F.col("of_a")) & (F.col("root_a") == F.col("by_a")))
               .join(b, (F.col("group_b") == F.col("of_b")) & (F.col("root_b") == F.col("by_b")) & _near_in_parity(percent)))
    return similar(members.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), rooted, percent)


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents linked by steps of sets that overlap by at least ``percent``.

    A document's set holds its distinct runs of ``width`` words; one with fewer words has a
    single run, one without words or text has none and is linked with nothing. Returns
    ``doc_id, n_shingles, component_id``: the size of the set and the smallest id that the
    links reach. Rows without an id take part and get the smallest id of their component, if it has
    any. Repeated rows stay repeated. Sets are compared by 64-bit hashes of their runs.
    """
    named = written(docs.select("doc_id", named_set(F.col("text"), width).alias("set")).select("doc_id", "set.*"), "named-sets")
    runs = named.agg(F.sum("n_shingles")).first()[0] or 0
    sets = written(rare_first(written(shared_sets(docs, width, percent, runs), "shared-sets"), percent), "grouped-sets")
    links = written(star_links(sets, percent, 0).unionByName(star_links(sets, percent, 1)), "star-links")
    rest = written(cross_links(sets, smallest_reachable(links), percent), "cross-links")
    roots = smallest_reachable(links.unionByName(rest))
    firsts = (named.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))
              .join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id")))
    firsts = written(firsts.select(F.col("set_id").alias("node"), "root", "first_doc"), "first-documents")
    least = firsts.groupBy(F.col("root").alias("least_root")).agg(F.min("first_doc").alias("component_id"))
    found = firsts.join(least, F.col("root") == F.col("least_root")).select("node", "component_id")
    linked = named.join(found, F.col("set_id") == F.col("node")).select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(named.filter("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def joined_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of every document of the corpus by the overlap of its word runs."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))

"""Quality rules judged per document and per host."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.storage import written

BLANK = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Document rules whose failures count against a host.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "n_words > 0 and (word_chars < 3 * n_words or word_chars > 10 * n_words)",
}
BASE_RULES = ("short", "repetitive")


def repeated_words(words: list) -> int:
    """Words inside three-word windows that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, reach = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, reach)
            reach = at + 3
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of :data:`COUNTS` for one text; all 0 for null."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at exactly the six blanks
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return (len(words), len(text) - sum(map(text.count, BLANK)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def count_text(text: Column) -> Column:
    """The counts of a text column as a struct."""
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(x) for x in texts], columns=COUNTS)

    return count(text)


def beta_prior(rates: DataFrame, rate: Column) -> tuple[float, float]:
    """Beta parameters whose mean and variance are those of the hosts' failure rates.

    Hosts that hardly differ give a strong prior, held to the weight of 10,000 documents. It
    weighs at least ten documents, so that a host is never turned down for one or two.
    """
    mean, spread = rates.agg(F.avg(rate), F.var_pop(rate)).first()
    if mean is None:
        return 5.0, 5.0
    weight = min(max(mean * (1 - mean) / spread - 1, 10.0), 1e4) if spread else 1e4
    return mean * weight, (1 - mean) * weight


def judge_hosts(counted: DataFrame, host: str, margin: float) -> DataFrame:
    """One row per host: its documents, each rule's shrunken failure rate, and ``host_ok``.

    A host is turned down when it stands out from the others in one rule: its rate, less two
    standard errors, lies above the median host's by more than ``margin`` and by more than
    six times the distance from the lower quartile to that median, which bad hosts don't
    stretch. The rate of a host with few documents lies near that of all hosts, and its error
    is large.
    """
    failures = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = written(counted.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("judged_host"))
                    .agg(F.count(F.lit(1)).alias("host_docs"), *failures), "host-failures")
    shrunk, surely = [], {}
    for name in RULES:
        a, b = beta_prior(hosts, F.col(name) / F.col("host_docs"))
        rate, weight = F.col(f"{name}_rate"), F.col("host_docs") + (a + b)
        shrunk.append(((F.col(name) + a) / weight).alias(f"{name}_rate"))
        surely[name] = rate - 2 * F.sqrt(rate * (1 - rate) / (weight + 1))
    rated = hosts.select("judged_host", "host_docs", *shrunk)
    quartiles = rated.agg(*[F.percentile_approx(f"{name}_rate", [0.25, 0.5]).alias(name) for name in RULES]).first()
    stands_out = F.lit(False)
    for name in RULES:
        low, middle = quartiles[name] or (0.0, 0.0)
        stands_out = stands_out | (surely[name] > middle + max(margin, 6 * (middle - low)))
    return rated.withColumn("host_ok", ~stands_out)


def apply_host_rules(docs: DataFrame, host: str = "source", margin: float = 0.2) -> DataFrame:
    """Count each whole text, judge it by the base rules, then its host by all rules.

    Returns ``doc_id``, the counts, ``base_failed``, the host's rates and ``kept``. A null or
    empty text has no words and fails. A document without a host is judged alone. Repeated
    rows stay repeated and count each time.
    """
    counted = written(docs.select("doc_id", F.col(host).alias("host"), count_text(F.col("text")).alias("counts"))
                      .select("doc_id", "host", "counts.*"), "text-counts")
    verdicts = judge_hosts(counted, "host", margin)
    failed = F.expr(" or ".join(f"({RULES[name]})" for name in BASE_RULES))
    return (counted.join(verdicts, F.col("host") == F.col("judged_host"), "left").drop("judged_host")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce("host_ok", F.lit(True))))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of the corpus with its counts and the verdict of its own and its source's rules."""
    judged = apply_host_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")

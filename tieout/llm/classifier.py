"""A quality classifier made of sparse rules that run as plain Spark columns."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.storage import WORD, written

#: Labelled documents that a fit looks at, at most; which ones depends on their ids alone.
FIT_ROWS = 20_000
#: Partitions of that sample: fitting runs many short jobs over few numbers.
SAMPLE_PARTS = 4


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {"chars": F.length(text), "words": F.size(words), "forms": F.size(F.array_distinct(words)),
            "symbols": F.regexp_count(text, F.lit(r"[#*$%&|!<>{}=+_~^]")), "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "digits": F.regexp_count(text, F.lit("[0-9]")), "stops": F.regexp_count(text, F.lit(r"[.,;:?]")),
            "lines": F.regexp_count(text, F.lit("\n"))}


#: What the rules compare: shares and means, from the statistics above.
FEATURES = {
    "log_words": "ln(words + 1)",
    "word_length": "chars / greatest(words, 1)",
    "form_share": "forms / greatest(words, 1)",
    "form_growth": "ln(forms + 1) / ln(words + 2)",
    "symbol_rate": "symbols / greatest(words, 1)",
    "capital_rate": "capitals / greatest(chars, 1)",
    "digit_rate": "digits / greatest(chars, 1)",
    "stop_rate": "stops / greatest(words, 1)",
    "line_words": "words / (lines + 1)",
}


def described(docs: DataFrame) -> DataFrame:
    """The features of every document, beside its whole row as ``doc``."""
    stats = docs.select(F.struct("*").alias("doc"), *[c.alias(name) for name, c in statistics(F.col("text")).items()])
    return stats.select("doc", *[F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules: each is a conjunction of thresholds on features, written as SQL."""

    rules: tuple[tuple[str, float], ...]
    intercept: float

    def score(self) -> Column:
        """The chance of label 1, as a column over the features."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(F.expr(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(forest_text: str, names: list[str]) -> list[str]:
    """Every path from a root to an inner node or leaf of the printed trees, as a conjunction."""
    rules, path = {}, []
    for line in forest_text.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        if found:
            depth, feature, sign, limit = len(found[1]), names[int(found[3])], found[4], float(found[5])
            path = [(d, c) for d, c in path if d < depth] + [(depth, f"{feature} {sign} {limit!r}D")]
            rules[" and ".join(c for _, c in path)] = None
    return list(rules)


def fit_rules(docs: DataFrame, labels: DataFrame, trees: int = 6, depth: int = 3, penalty: float = 0.002,
              seed: int = 3) -> RuleModel:
    """Fit a rule ensemble to ``labels`` (``doc_id, label``).

    A small forest proposes rules: the conditions along its paths. A logistic regression
    with lasso penalty then weighs them and drops most. At most about ``FIT_ROWS`` labelled
    documents are used, chosen by a hash of their id. Without labels of both kinds the
    model has no rules and gives every text about the one label there is (0.5 without labels).
    """
    known = labels.filter(F.col("label").isNotNull())
    share = min(1.0, FIT_ROWS / max(known.count(), 1))
    lot = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) / F.lit(2.0**52)
    chosen = known.filter(lot < share).select(F.col("doc_id").alias("label_doc"), "label")  # about FIT_ROWS at most
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("label_doc"))
    sample = written(described(texts).withColumn("label", F.col("doc.label")).drop("doc"), "rule-sample").coalesce(SAMPLE_PARTS).cache()
    ones, rows = sample.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not rows or ones in (0, rows):
        base = (ones / rows) if rows else 0.5
        return RuleModel((), 20.0 if base == 1 else -20.0 if base == 0 else 0.0)
    names = list(FEATURES)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="onethird",
                                    seed=seed, labelCol="label").fit(vectors)
    rules = tree_rules(forest.toDebugString, names)
    flags = sample.select("label", *[F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    flagged = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(flags)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=30, labelCol="label").fit(flagged)
    sample.unpersist()
    weighed = ((rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()))
    return RuleModel(tuple((rule, w) for rule, w in weighed if abs(w) > 1e-6), float(lasso.intercept))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the fit, to measure the scores with."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Rules learnt from the ``quality`` labels (0 or 1) that are not held out."""
    return fit_rules(docs, labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("double").alias("label")))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text by rules learnt from ``labels`` (``doc_id, quality``).

    Returns ``doc_id, held_out, score, predicted``. Null and empty texts are scored by the
    same rules. Repeated rows stay repeated and get equal scores; repeated labels count each
    time. Scoring is one pass of column expressions over the texts, without a shuffle.
    """
    doc_id = F.col("doc.doc_id")
    return (described(docs).select(doc_id, held_out(doc_id).alias("held_out"), fit_quality(docs, labels).score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least 0.5, columns unchanged."""
    good = F.when(fit_quality(docs, labels).score() >= 0.5, F.array("doc"))  # a filter would compute the features for every rule anew
    return described(docs).select(F.explode(good).alias("doc")).select("doc.*")


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of every document of the corpus."""
    return score_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))

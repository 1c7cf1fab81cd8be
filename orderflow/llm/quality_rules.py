"""A text quality classifier made of a few readable rules.

Small trees are grown on text statistics. Each path from a root becomes a rule, a
conjunction of comparisons. A lasso logistic regression gives most rules a weight of
zero. What remains is compiled into one Spark column, so scoring a corpus runs no
Python and needs no model file.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.samples import held_out, labelled_sample
from orderflow.session import shared_folder, stored

THRESHOLD = 0.7
TREES, DEPTH, PENALTY, SEED = 12, 3, 0.002, 7

Rule = tuple[tuple[str, str, float], ...]


def text_statistics(df: DataFrame) -> DataFrame:
    """Add a struct column ``stats`` computed from ``text``; null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    df = df.withColumn("tokens", F.split(text, r"\s+"))
    size, words = F.greatest(F.length(text), F.lit(1)), F.size("tokens")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    return df.withColumn("stats", F.struct(
        F.log1p(words.cast("double")).alias("log_words"),
        (size / words).alias("word_length"),
        (F.size(F.array_distinct("tokens")) / F.sqrt(words.cast("double"))).alias("variety"),
        (F.size(F.array_distinct("tokens")) / words).alias("distinct"),
        share(r"[#*$%&<>]").alias("symbols"),
        share(r"[|]").alias("bars"),
        share(r"!").alias("exclamations"),
        share(r"[A-Z]").alias("capitals"),
        share(r"[0-9]").alias("digits"),
        share(r"\n").alias("lines"),
    )).drop("tokens")


FEATURES = ("log_words", "word_length", "variety", "distinct", "symbols", "bars", "exclamations", "capitals", "digits", "lines")


def tree_rules(description: str) -> set[Rule]:
    """All path prefixes in the printed form of MLlib's trees."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (FEATURES[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(step for _, step in path))
    return rules


def _holds(rule: Rule) -> Column:
    return reduce(Column.__and__, (F.col(f"stats.{name}") <= x if sign == "<=" else F.col(f"stats.{name}") > x for name, sign, x in rule)).cast("double")


def fit_rules(sample: DataFrame) -> Column:
    """Fit on (text, label 0 or 1); returns the probability of label 1 as a column over ``stats``."""
    shared_folder(sample.sparkSession)
    data = text_statistics(sample.select("text", F.col("label").cast("double").alias("label"))).select("label", "stats")
    data = stored(data.repartition(2), "quality-sample")  # bounded, so two tasks can hold it
    n, ones = data.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):  # nothing to tell apart
        return F.lit((ones + 1.0) / (n + 2.0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(data.select("label", "stats.*")).select("label", "features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="0.5").fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    names = [f"r{k}" for k in range(len(rules))]
    held = data.select("label", *(_holds(r).alias(c) for r, c in zip(rules, names)))
    held = VectorAssembler(inputCols=names, outputCol="features").transform(held).select("label", "features")
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60, standardization=False).fit(held)
    terms = [_holds(r) * float(w) for r, w in zip(rules, lasso.coefficients) if w]
    return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(float(lasso.intercept)))))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's text; ``labels`` (doc_id, quality) marks good ones with 1.

    Held-out documents take no part in fitting. Returns one row per row of
    ``documents``: doc_id, held_out, score and predicted. Null text counts as empty.
    """
    score = fit_rules(labelled_sample(documents, labels, "quality"))
    scored = text_statistics(documents.select("doc_id", "text")).select("doc_id", score.alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

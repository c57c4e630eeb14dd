"""A quality classifier of readable rules, in the manner of RuleFit.

Trees are grown over text statistics; every path from a root is a rule, a conjunction of comparisons.  A logistic
regression with a lasso penalty keeps the rules that help.  What remains is one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.labels import labelled_ids
from tillwise.llm.statistics import COUNTS, text_counts
from tillwise.llm.storage import stored
from tillwise.llm.textarrays import text_blocks

#: Labelled rows of each class that trees and weights are fitted on.
SAMPLE_PER_CLASS = 5000
TREES = 12
DEPTH = 3
PENALTY = 0.002

#: Statistics that don't depend on a text's length, by the counts that they are made of.
RATIOS = {
    "log_words": lambda n: np.log1p(n["n_words"]),
    "word_length": lambda n: n["word_chars"] / np.maximum(n["n_words"], 1),
    "symbols": lambda n: n["n_symbols"] / np.maximum(n["n_words"], 1),
    "shouts": lambda n: n["n_shouts"] / np.maximum(n["n_words"], 1),
    "stops": lambda n: n["n_stops"] / np.maximum(n["n_words"], 1),
    "digits": lambda n: n["n_digits"] / np.maximum(n["word_chars"], 1),
    "upper": lambda n: n["n_upper"] / np.maximum(n["n_upper"] + n["n_lower"], 1),
    "distinct": lambda n: n["n_distinct_words"] / np.maximum(n["n_words"], 1),
    "same_neighbours": lambda n: n["n_same_neighbours"] / np.maximum(n["n_words"], 1),
    "repeats": lambda n: n["n_repeat_words"] / np.maximum(n["n_words"], 1),
    "repeated_lines": lambda n: n["n_dup_lines"] / np.maximum(n["n_lines"], 1),
}


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            n = text_counts(block)
            rows = batch.slice(block.first, block.last - block.first)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("held_out"), *(pa.array(f(n).astype(float)) for f in RATIOS.values())],
                ["doc_id", "held_out", *RATIOS])


def tree_rules(description: str) -> list[list[tuple[int, str, float]]]:
    """Every path from a root of the described trees, as (feature, comparison, value) conditions."""
    rules, path = {}, []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            # A condition's indent in a tree grows by one for each level; a tree's own line has less.
            depth = len(found[1])
            path = [c for c in path if c[0] < depth] + [(depth, int(found[2]), found[3], float(found[4]))]
            rules[tuple(sorted(c[1:] for c in path))] = None
    return [list(rule) for rule in rules]


def _holds(rule: list[tuple[int, str, float]]) -> Column:
    names, out = list(RATIOS), F.lit(True)
    for feature, comparison, value in rule:
        out &= F.col(names[feature]) <= value if comparison == "<=" else F.col(names[feature]) > value
    return out.cast("double")


def fit_rules(rows: DataFrame) -> Column:
    """The probability of label 1 as an expression over the RATIOS; `rows` has them with label and weight."""
    shares = {r[0]: r[1] for r in rows.groupBy("label").agg(F.sum("weight")).collect()}
    if len(shares) < 2:
        return F.lit((shares.get(1, 0.0) + 0.5) / (sum(shares.values()) + 1))
    rows = rows.withColumn("label", F.col("label").cast("double"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, weightCol="weight").fit(
        rows.withColumn("features", array_to_vector(F.array(*RATIOS))))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return F.lit(shares[1] / sum(shares.values()))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, weightCol="weight", maxIter=100).fit(
        rows.withColumn("features", array_to_vector(F.array(*map(_holds, rules)))))
    logit = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray()):
        if weight:
            logit += float(weight) * _holds(rule)
    return 1 / (1 + F.exp(-logit))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Score whole texts for quality by rules learnt from labelled rows that aren't held out.

    `docs` needs doc_id and text, `labels` doc_id and quality (0 or 1).  A null text is an empty one; empty texts are
    scored like others.  Where `held_out` is null the row counts as not held out.  Returns one row per input row:
    doc_id, held_out, score (from 0 to 1, the probability of label 1) and predicted (1 from `threshold` on).
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = dict(docs.dtypes)["doc_id"]
    described = stored(docs.mapInArrow(_describe, f"doc_id {kind}, held_out boolean, " + ", ".join(f"{c} double" for c in RATIOS)))
    learnt = labels.where(~F.coalesce(held_out, F.lit(False)))
    rows = described.join(F.broadcast(labelled_ids(learnt, "quality", SAMPLE_PER_CLASS)), "doc_id")
    score = fit_rules(stored(rows.select("label", "weight", *RATIOS)))
    return described.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))

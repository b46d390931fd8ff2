"""Score texts by a sparse ensemble of rules that is learned from labels.

Small decision trees are grown over statistics of the text. Each way from a
root to a node is a rule, a conjunction of thresholds. A logistic regression
with an L1 penalty then weighs all rules at once and sets most weights to
zero. What is left is short enough to read, and becomes one Spark column
expression, so scoring a corpus needs no model on the executors.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.llm.frames import free_name, read_documents, remainder, small_side, written
from sitestream.llm.quality_rules import MEASUREMENTS, measure
from sitestream.plans.workspace import table_path

#: Statistics that rules are made of, as SQL over the measurements of a text.
STATISTICS = {
    "words": "ln(1.0D + n_words)",
    "word_length": "word_chars / greatest(n_words, 1.0D)",
    "symbols": "n_symbols / greatest(n_words, 1.0D)",
    "capitals": "n_capitals / greatest(word_chars, 1.0D)",
    "marks": "n_marks / greatest(n_words, 1.0D)",
    "digits": "n_digits / greatest(word_chars, 1.0D)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1.0D)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1.0D)",
    "line_length": "ln(1.0D + n_words / greatest(n_lines, 1.0D))",
}
#: The model is fitted on at most about so many labelled texts, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002


class Rule(NamedTuple):
    """Conditions on statistics that must all hold, as SQL, and what they add to the score."""

    conditions: tuple[str, ...]
    weight: float


def statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row with one column for each statistic; a null text counts as empty. Columns of their names are replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    without = lambda signs: (F.length(text) - F.length(F.translate(text, signs, ""))).cast("long")
    row = free_name(docs, "row")
    held = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in STATISTICS)).alias(row), text.alias("text"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"), without("!?").alias("n_marks"), without("0123456789").alias("n_digits"),
    )
    return measure(held).select(f"{row}.*", *(F.expr(sql).alias(name) for name, sql in STATISTICS.items()))


def tree_rules(description: str, names: list[str]) -> set[tuple[str, ...]]:
    """The conditions on the way to every node of the trees in a model's description."""
    rules, way = set(), []
    for line in description.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line):
            indent, feature, sign, value = found.groups()
            way = [step for step in way if step[0] < len(indent)]
            way.append((len(indent), f"{names[int(feature)]} {sign} {float(value)!r}D"))
            rules.add(tuple(sorted({condition for _, condition in way})))
        elif "Tree" in line:
            way = []
    return rules


def _holds(conditions: tuple[str, ...]) -> Column:
    return F.expr(" AND ".join(conditions)).cast("double")


def fit(labelled: DataFrame, label: str) -> list[Rule]:
    """Learn weighted rules from statistics and a 0/1 label. The first rule has no condition: it always counts.

    With one label only, that rule alone says how likely it is.
    """
    labelled = written(labelled.where(F.col(label).isin(0, 1)).select(*STATISTICS, F.col(label).cast("double").alias("label")))
    ones, rows = labelled.agg(F.sum("label"), F.count(F.lit(1))).first()
    ones = ones or 0
    if ones in (0, rows):
        return [Rule((), math.log((ones + 0.5) / (rows - ones + 0.5)))]
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, minInstancesPerNode=max(1, rows // 500)).fit(table)
    rules = sorted(tree_rules(forest.toDebugString, list(STATISTICS)))
    columns = [f"rule_{i}" for i in range(len(rules))]
    held = labelled.select("label", *(_holds(r).alias(c) for r, c in zip(rules, columns)))
    table = VectorAssembler(inputCols=columns, outputCol="features").transform(held).select("label", "features")
    line = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(table)
    weighed = [Rule(r, float(w)) for r, w in zip(rules, line.coefficients.toArray()) if w]
    return [Rule((), float(line.intercept)), *weighed]


def score(rules: list[Rule]) -> Column:
    """The likelihood of label 1, as one expression over the statistics."""
    total = F.lit(0.0)
    for rule in rules:
        total = total + (_holds(rule.conditions) if rule.conditions else F.lit(1.0)) * F.lit(rule.weight)
    return 1 / (1 + F.exp(-total))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Documents with their labels: all of them, or about ``rows`` chosen by a hash of the id."""
    count = labels.count()
    part = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * rows // max(count, 1))
    label = part.select(F.col("doc_id").alias("labelled"), "quality")
    return docs.join(small_side(label), F.col("doc_id") == F.col("labelled")).drop("labelled")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is of good quality. A third of the labels, ``held_out``, taught the model nothing."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).where((remainder("doc_id", 3) != 1) & F.col("quality").isNotNull())
    rules = fit(statistics(labelled_texts(docs, labels)), "quality")
    scored = statistics(docs).select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), score(rules).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

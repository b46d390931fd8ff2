"""Quality rules as a ledger: measure a text once, then decide as often as needed.

Every rule is evaluated once for each document and leaves one bit in
``failures``, beside the measurements it is based on. A policy is a version of
the decision: a mask of the rules that count. Applying another policy, or
asking what a rule does on its own, reads the ledger and never the texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.llm.frames import read_documents

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


class Rule(NamedTuple):
    """A rule's name and when a text fails it, as SQL over the measurements. Its bit is its place in ``RULES``."""

    name: str
    fails: str


RULES = [
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 3 AND 100 * n_dup_lines > 50 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
]

#: The rules that count, by version. A new version is added, an old one never changed.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2026-1": ["few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length"],
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def _repeated(df: DataFrame) -> DataFrame:
    """Count the words of ``words`` that lie in runs of three words found twice or more."""
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    none = F.array().cast("array<bigint>")
    df = df.withColumn("runs", F.when(F.size("words") >= 3, runs).otherwise(none))
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    some = F.size(F.array_distinct("runs")) < F.size("runs")  # few texts repeat a run, so few are sorted
    df = df.withColumn("placed", F.when(some, placed))
    same = lambda x, i: F.get("placed", i)["hash"].eqNullSafe(x["hash"])
    twice = F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    df = df.withColumn("at", F.sort_array(F.transform(twice, lambda x: x["at"])))
    words = F.transform("at", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - x, F.lit(3))))
    total = F.aggregate(words, F.lit(0).cast("long"), lambda s, x: s + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("runs", "placed", "at")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements to every row; columns of their names are replaced.

    Words end at white space. ``word_chars`` counts the characters of words,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_lines`` the lines with a word,
    ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the
    words in runs of three that occur twice or more. A null or empty text has
    0 of each.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in MEASUREMENTS]
    text = F.coalesce(F.col(text_col), F.lit(""))
    inner = docs.select(F.struct(*kept).alias("row"), text.alias("text"))
    inner = inner.select(
        "row", "text", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
    )
    long = lambda c: c.cast("long")
    inner = inner.select(
        "row", "words", long(F.size("words")).alias("n_words"), long(F.length(F.translate("text", WHITE_SPACE, ""))).alias("word_chars"),
        long(F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        long(F.size("lines")).alias("n_lines"), long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
    )
    return _repeated(inner).select("row.*", *MEASUREMENTS)


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row with its measurements and ``failures``: bit i is set if rule i fails."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, r in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, text_col).withColumn("failures", total.cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of a ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(held: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many rows fail it, and how many would be kept without it.

    The rows are first counted by their failures, of which there are few
    combinations, so the texts and even the single rows stay out of it.
    """
    bits = [(r.name, 1 << i) for i, r in enumerate(RULES) if r.name in POLICIES[policy]]
    counted = held.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("failed")).agg(F.count(F.lit(1)).alias("rows"))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit")) for name, bit in bits)))
    by_rule = counted.select("failed", "rows", rules.alias("r")).where(F.col("failed").bitwiseAND(F.col("r.bit")) != 0)
    alone = F.when(F.col("failed") == F.col("r.bit"), F.col("rows")).otherwise(0)
    return by_rule.groupBy("r.rule").agg(F.sum("rows").alias("failed"), F.sum(alone).alias("failed_alone"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measurements, whether the base rules fail, and whether the current policy keeps it."""
    held = ledger(read_documents(spark, folder).select("doc_id", "text")).drop("text")
    return held.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("base")).alias("base_failed"), passes("2026-1").alias("kept"), "failures"
    )

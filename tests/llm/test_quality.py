import random
import re

from pyspark.sql import functions as F

from sitestream.llm import quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_counting_by_hand(make_docs, odd_texts):
    draw = random.Random(2)
    texts = [t for t in odd_texts if len(t or "") < 5000] + [" ".join(draw.choice("a b #c d|".split()) for _ in range(n)) for n in range(40)]
    got = quality_rules.measure(make_docs(texts).withColumn("N_Words", F.lit("x"))).collect()
    assert {r.doc_id: tuple(r[m] for m in quality_rules.MEASUREMENTS) for r in got} == {i: brute(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_read_the_ledger(make_docs):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = [clean, clean.replace(" ", " *** "), "short", "short ***", "same words here " * 30, None]
    held = quality_rules.ledger(make_docs(texts)).select("doc_id", "failures")
    kept = {r.doc_id: (r.base, r.now) for r in held.select("doc_id", quality_rules.passes("base").alias("base"), quality_rules.passes("2026-1").alias("now")).collect()}
    assert kept == {0: (True, True), 1: (True, False), 2: (False, False), 3: (False, False), 4: (False, False), 5: (False, False)}
    rules = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(held, "2026-1").collect()}
    assert rules == {"few_words": (3, 2), "many_symbols": (2, 1), "repeated_words": (1, 1)}


def test_rules_are_learned_and_compiled(spark, make_docs):
    draw = random.Random(3)
    text = lambda bad: " ".join(("%%" if bad and draw.random() < 0.5 else "") + f"w{draw.randrange(99)}" for _ in range(80))
    labels = [draw.randrange(2) for _ in range(300)]
    docs = make_docs([text(not x) for x in labels])
    table = quality_classifier.statistics(docs).withColumn("good", F.element_at(F.array(*map(F.lit, labels)), F.col("doc_id").cast("int") + 1))
    rules = quality_classifier.fit(table, "good")
    assert 1 < len(rules) < 40
    new = make_docs([text(True), text(False), None, ""])
    scores = {r.doc_id: r.score for r in quality_classifier.statistics(new).select("doc_id", quality_classifier.score(rules).alias("score")).collect()}
    assert scores[0] < 0.2 and scores[1] > 0.8 and 0 <= scores[2] == scores[3] <= 1


def test_one_label_only(make_docs):
    table = quality_classifier.statistics(make_docs(["a b"] * 4)).withColumn("good", F.lit(1))
    assert len(quality_classifier.fit(table, "good")) == 1 == len(quality_classifier.fit(table.limit(0), "good"))


def test_held_out_labels_are_met(spark, sf01):
    scores = quality_classifier.quality_scores(spark, sf01).where("held_out")
    rows = scores.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.93 * len(rows) > 90

import random
import re

from pyspark.sql import functions as F

from sitestream.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(texts, items, size=13):
    out = {}
    for i, text in enumerate(texts):
        have, hit, found = words(text), set(), set()
        for item, item_text in items:
            own = words(item_text)
            n = min(size, len(own))
            for w in {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else ():
                for at in range(len(have) - n + 1):
                    if tuple(have[at : at + n]) == w:
                        hit.update(range(at, at + n))
                        found.add(str(item))
        out[i] = (len(have), len(hit), sorted(found))
    return out


def result(marked):
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in marked.collect()}


def cases(seed=3):
    """Made-up items of few distinct words, so that windows overlap and repeat, and texts that quote them."""
    draw = random.Random(seed)
    text = lambda n: " ".join(draw.choice("the cat Sat on a mat é 9".split()) for _ in range(n))
    items = [(k, text(draw.choice([1, 2, 4, 5, 12, 13, 14, 40]))) for k in range(12)] + [(7, "the the the the the the the the the the the the the the")]
    quotes = [f"{text(5)}, {draw.choice(items)[1].upper()}... {text(9)}" for _ in range(30)]
    return items, quotes


def test_equals_comparing_every_window(spark, make_docs, odd_texts):
    items, quotes = cases()
    texts = [*odd_texts, *quotes, "the " * 300, items[-1][1]]
    benchmark = spark.createDataFrame([*items, (98, None), (99, " ... ")], "item_id long, text string")
    want = brute(texts, items)
    docs = make_docs(texts)
    got = decontaminate.mark_contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == want
    assert all(sum(s["last"] - s["first"] + 1 for s in r.hit_spans) == r.n_hit for r in got)
    in_blocks = decontaminate.mark_contamination(docs, benchmark, block_bytes=200)
    assert result(in_blocks) == want


def test_verdict_is_the_share_of_words(spark, make_docs):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = make_docs([passage + " x" * 247, passage + " x" * 248])
    marked = decontaminate.mark_contamination(docs, spark.createDataFrame([("a", passage)], "item_id string, text string"))
    assert {r.doc_id: r.bad for r in marked.select("doc_id", decontaminate.is_contaminated().alias("bad")).collect()} == {0: True, 1: False}


def test_empty_tables_and_clashing_columns(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = make_docs(["a b", None]).withColumn("n_hit", F.lit("x"))
    assert result(decontaminate.mark_contamination(docs, none)) == {0: (2, 0, []), 1: (0, 0, [])}
    assert decontaminate.mark_contamination(make_docs([]), none).count() == 0

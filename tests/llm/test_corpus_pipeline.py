import os
import sys
import zlib

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_each_stage_takes_effect(spark, make_docs, tmp_path):
    """Made-up documents, each made for one stage; the clean ones come through whole."""
    notice = "All rights reserved by the publisher."
    quoted = " ".join(f"b{chr(97 + i)}" for i in range(20))
    body = lambda k: " ".join(f"{chr(97 + k)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = [*(f"{body(k)}\n{notice}" for k in range(4)), body(9), body(9) + " more", quoted + " " + body(10), "12 34", None]
    make_docs(texts, ["en"] * len(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, quoted)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus_pipeline.read_documents(spark, str(tmp_path))
    left, seen = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, str(tmp_path))
        assert seen.columns == docs.columns
        left.append(sorted(r.doc_id for r in seen.select("doc_id").collect()))
    assert left == [[0, 1, 2, 3, 4, 5, 6], [0, 1, 2, 3, 4, 5, 6], [0, 1, 2, 3, 4, 6], [0, 1, 2, 3, 4]]
    kept = {r.doc_id: r.text for r in seen.collect()}
    assert kept[0] == body(0) and kept[3] == texts[3]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 1, 2, 3, 4]


def test_texts_stay_when_no_language_is_labelled(spark, make_docs, tmp_path):
    texts = ["some words", "世界", "12 34", "", None]
    kept = corpus_pipeline.keep_known_languages(spark, make_docs(texts), str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in kept) == [(0, "some words", None), (1, "世界", None)]


def test_a_single_labelled_document_is_learned_from(spark, make_docs, tmp_path):
    """Whichever document has the label, also one of the fold that evaluations leave out."""
    at = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 4 == 2)
    langs = [None] * at + ["en", None]
    kept = corpus_pipeline.keep_known_languages(spark, make_docs(["some words"] * len(langs), langs), str(tmp_path)).collect()
    assert len(kept) == len(langs) and {r.lang for r in kept} == {"en"}

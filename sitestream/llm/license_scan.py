"""Find licence notices in texts: fixed phrases, and passages that are close to a template.

Phrases are matched word by word. Everything reworded is found by a set
containment join between texts and notice templates: a text comes into
question if it has at least a given share of the template's distinct words.
The words of the templates are ordered by how many documents have them. A
matching text must have one of the rarest few words of the template (the
prefix), enough words in all (the length), and enough left after the first
shared prefix word (the position); only texts that pass are compared in full.
There the words must stand together, in a passage of at most twice the
template's length, which may run over line ends.

The templates are a fixed small table, so they go to the texts and no text is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.llm.frames import read_documents, small_side, written

#: Words that state a licence where they stand one after the other, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Usual wordings of licence notices, with their labels.
TEMPLATES = [
    ("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    ("cc-by", "licensed under a creative commons attribution 3 0 unported license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 3 0 unported license"),
    ("mit", "spdx license identifier mit"),
    ("apache-2", "spdx license identifier apache 2 0"),
    ("bsd", "spdx license identifier bsd 3 clause"),
    ("gpl-2", "spdx license identifier gpl 2 0"),
    ("gpl-3", "spdx license identifier gpl 3 0"),
    ("mpl-2", "spdx license identifier mpl 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-2", "this work is licensed under the gnu general public license version 2"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
]
#: Share of a template's words, in percent, that a matching passage has.
CONTAINED = 90
#: A passage has at most so many times the words of the template.
STRETCH = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain(text: Column) -> Column:
    """The words of a text, A-Z in lower case, with one space between them."""
    return F.btrim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _phrase_places(phrase: str) -> Column:
    """The words of the column ``plain`` at which the phrase begins."""
    words = F.split("plain", " ")
    wanted = F.array(*map(F.lit, phrase.split(" ")))
    starts = F.transform(F.array(words), lambda w: F.filter(F.sequence(F.lit(1), F.size(w)), lambda i: F.slice(w, i, F.size(wanted)) == wanted))[0]
    # One pass over the text tells the few that have the phrase.
    return F.when(F.concat(F.lit(" "), "plain", F.lit(" ")).contains(f" {phrase} "), F.transform(starts, lambda i: i - 1)).otherwise(F.array().cast("array<int>"))


def phrase_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``places`` (first words of all phrases, ascending) and ``phrase_labels``."""
    words = docs.select(F.col(id_col).alias("id"), plain(F.coalesce(F.col(text_col), F.lit(""))).alias("plain"))
    count = F.when(F.col("plain") == "", 0).otherwise(F.length("plain") - F.length(F.translate("plain", " ", "")) + 1)
    found = words.select("id", count.cast("long").alias("n_words"), *(_phrase_places(p).alias(f"p{i}") for i, p in enumerate(PHRASES)))
    columns = [f"p{i}" for i in range(len(PHRASES))]
    labels = F.array_compact(F.array(*(F.when(F.size(c) > 0, label) for c, label in zip(columns, PHRASES.values()))))
    return found.select("id", "n_words", F.sort_array(F.concat(*columns)).alias("places"), F.array_distinct(labels).alias("phrase_labels"))


def _ordered_templates(texts: DataFrame) -> list[tuple[str, list[str], int]]:
    """Each template's distinct words, the one that the fewest documents have first, and the most words of a passage."""
    known = sorted({w for _, t in TEMPLATES for w in t.split()})
    words = F.array_intersect(F.split(plain("text"), " "), F.array(*map(F.lit, known)))
    rows = texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()  # as many as known words
    documents = {r["word"]: r["n"] for r in rows}
    return [(label, sorted(set(t.split()), key=lambda w: (documents.get(w, 0), w)), STRETCH * len(t.split())) for label, t in TEMPLATES]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())


def _containing(blocks: DataFrame, texts: DataFrame, contained: int) -> DataFrame:
    """Blocks (``plain``) with ``contained`` percent of a template's words, with the template; some come twice."""
    index = []
    for label, words, longest in _ordered_templates(texts):
        need = -(-len(words) * contained // 100)
        index += [(word, place, label, words, need, longest) for place, word in enumerate(words[: len(words) - need + 1])]
    templates = F.broadcast(blocks.sparkSession.createDataFrame(index, "word string, place int, label string, template array<string>, need int, longest int"))
    rare = F.array(*(F.lit(w) for w in sorted({w for w, *_ in index})))
    words = F.array_distinct(F.split("plain", " "))
    met = blocks.withColumn("words", words).withColumn("word", F.explode(F.array_intersect("words", rare))).join(templates, "word")
    first = met.where((F.size("words") >= F.col("need")) & (F.size("template") - F.col("place") >= F.col("need")))
    return first.withColumn("shared", F.size(F.array_intersect("words", "template"))).where("shared >= need")


def template_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", contained: int = CONTAINED) -> DataFrame:
    """Lines that have at least ``contained`` percent of a template's words: ``id``, ``line`` (from 0), ``label``, ``share``."""
    texts = _texts(docs, id_col, text_col)
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("line", "text")).select("id", "line", plain("text").alias("plain"))
    return _containing(lines, texts, contained).select("id", "line", "label", (F.col("shared") / F.size("template")).alias("share")).distinct()


def _passages() -> Column:
    """Passages of ``plain`` that have ``need`` words of ``template``: ``share``, ``spare`` (less the longer it is), ``label`` and ``at``, the places of these words."""
    words = F.transform(F.split("plain", " "), lambda w, i: F.struct(i.alias("at"), F.array_position("template", w).alias("word")))
    near = lambda hits: F.transform(hits, lambda h, i: F.filter(F.slice(hits, i + 1, F.col("longest")), lambda o: o["at"] < h["at"] + F.col("longest")))
    # An array of one element holds what is computed once and used in many places.
    runs = F.transform(F.array(F.filter(words, lambda w: w["word"] > 0)), near)[0]
    full = F.filter(runs, lambda run: F.size(F.array_distinct(run["word"])) >= F.col("need"))
    firsts = F.transform(full, lambda run: F.filter(run, lambda o, i: F.array_position(run["word"], o["word"]) == i + 1)["at"])
    return F.transform(firsts, lambda at: F.struct(
        (F.size(at) / F.size("template")).alias("share"), (F.element_at(at, 1) - F.element_at(at, -1)).alias("spare"), F.col("label").alias("label"), at.alias("at"),
    ))


def notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", contained: int = CONTAINED) -> DataFrame:
    """Per text with notices close to templates: ``id``, their labels ``near`` and the best ``share``.

    Of templates that match mostly the same words of a text the closest
    counts: the one with the largest share, then in the shortest passage, then
    the last by name. All others count side by side.
    """
    texts = _texts(docs, id_col, text_col)
    found = _containing(texts.select("id", plain("text").alias("plain")), texts, contained)
    passages = found.select("id", F.xxhash64("plain").alias("body"), F.explode(_passages()).alias("p"))
    rank = lambda p: F.struct(p["share"], p["spare"], p["label"])
    same = lambda p, q: F.size(F.array_intersect(p["at"], q["at"])) * 2 > F.least(F.size(p["at"]), F.size(q["at"]))
    # Only passages that begin close to each other can have words in common, so each is compared in its own stretch of the text.
    stretch = F.floor(F.element_at("p.at", 1) / max(STRETCH * len(t.split()) for _, t in TEMPLATES))
    near = passages.withColumn("own", stretch).withColumn("stretch", F.explode(F.sequence(F.col("own") - 1, F.col("own") + 1)))
    every = near.groupBy("id", "body", "stretch").agg(F.collect_set("p").alias("every"), F.collect_set(F.when(F.col("own") == F.col("stretch"), F.col("p"))).alias("held"))
    closest = F.filter("held", lambda p: ~F.exists("every", lambda q: (q["label"] != p["label"]) & (rank(q) > rank(p)) & same(p, q)))
    return every.select("id", F.explode(closest).alias("best")).groupBy("id").agg(F.collect_set("best.label").alias("near"), F.max("best.share").alias("share"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id with the phrases and templates found in the text.

    Returns ``n_words``, ``places``, ``phrase_labels``, ``labels`` (of phrases
    and of ``notices``, distinct and sorted) and ``score``: 1 with a phrase,
    else the best share of a template, else 0. Null and empty texts have
    nothing. Rows that share an id, or have none, share what templates find.
    """
    lines = small_side(written(notices(docs, id_col, text_col))).withColumnRenamed("id", "near_id")
    found = phrase_matches(docs, id_col, text_col)
    found = found.join(lines, F.col("id").eqNullSafe(F.col("near_id")), "left")
    labels = F.array_sort(F.array_union("phrase_labels", F.coalesce("near", F.array().cast("array<string>"))))
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return found.select(F.col("id").alias(id_col), "n_words", "places", "phrase_labels", labels.alias("labels"), score.alias("score"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many licence phrases it has, where the first and last begin, and which licences it names."""
    return scan(read_documents(spark, folder)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join(F.array_sort("phrase_labels"), ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )

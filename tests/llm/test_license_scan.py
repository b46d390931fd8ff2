import random
import re
import time

from sitestream.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def places(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), sorted(i for p in license_scan.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split())


def test_phrases_stand_word_by_word(make_docs, odd_texts):
    texts = [
        *odd_texts, "Under the MIT license under the mit LICENSE, under the mit licenses", "x cc-by-nc cc by\nnc; APACHE License, Version 2.0", "under the mitlicense", "CC BY NC",
    ]
    got = {r.doc_id: (r.n_words, r.places) for r in license_scan.phrase_matches(make_docs(texts)).withColumnRenamed("id", "doc_id").collect()}
    assert got == {i: places(t) for i, t in enumerate(texts)}


def test_reworded_notices_are_found(make_docs):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [f"some text\n{notice}", notice.replace("This work", "The work"), notice.replace("GNU General Public", "usual"), "Licensed under the Apache License, Version 2.0!", None, ""]
    rows = {r.doc_id: r for r in license_scan.scan(make_docs(texts)).collect()}
    assert [rows[i].labels for i in range(6)] == [["gpl-3"], ["gpl-3"], [], ["apache-2"], [], []]
    assert rows[0].score == rows[3].score == 1.0 and 0.9 <= rows[1].score < 1 and rows[2].score == 0


def test_join_finds_all_that_comparing_every_line_finds(make_docs):
    """Made-up lines: each template without every second, third... word."""
    lines = [" ".join(w for i, w in enumerate(t.split()) if (i + k) % (k + 2)) for _, t in license_scan.TEMPLATES for k in range(14)]
    got = {(r.line, r.label) for r in license_scan.template_matches(make_docs(["\n".join(lines)]), contained=80).collect()}
    alike = lambda line, t: 100 * len(set(line.split()) & set(t.split())) >= 80 * len(set(t.split()))
    assert got == {(i, label) for i, line in enumerate(lines) for label, t in license_scan.TEMPLATES if alike(line, t)}


def test_notices_wrapped_over_lines_are_found(make_docs):
    wrapped = [
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"),
        ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"),
        ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"),
        ("gpl-2", "This work\nis licensed under\nthe GNU General\nPublic License,\nversion 2, in 3 files"),
    ]
    rows = {r.doc_id: r.labels for r in license_scan.scan(make_docs([t for _, t in wrapped])).collect()}
    assert rows == {i: [label] for i, (label, _) in enumerate(wrapped)}


def test_every_notice_of_a_line_is_found(make_docs):
    of = dict(license_scan.TEMPLATES)
    texts = [f"{of['mit']} and more {of['bsd']}", f"{of['gpl-2']}. {'word ' * 20} {of['gpl-3']}", of["cc-by-sa"], f"this work is {of['lgpl']} version 3"]
    rows = {r.doc_id: r.labels for r in license_scan.scan(make_docs(texts)).collect()}
    assert rows == {0: ["bsd", "mit"], 1: ["gpl-2", "gpl-3"], 2: ["cc-by-sa"], 3: ["lgpl"]}


def test_standard_notices_have_labels(make_docs):
    texts = {
        "gpl-2": "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.",
        "gpl-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "cc-by": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "apache-2": "# SPDX-License-Identifier: Apache-2.0",
        "mit": "// SPDX-License-Identifier: MIT",
    }
    rows = {r.doc_id: r.labels for r in license_scan.scan(make_docs(list(texts.values()))).collect()}
    assert rows == {i: [label] for i, label in enumerate(texts)}


def notices_by_hand(text, contained=90):
    """Labels and best share, from every window of every template and all pairs of them."""
    words, found = WORD.findall(text.lower()), []
    for label, template in license_scan.TEMPLATES:
        wanted, longest = set(template.split()), 2 * len(template.split())
        for start in range(len(words)):
            at = {}
            for i in range(start, min(start + longest, len(words))):
                if words[i] in wanted:
                    at.setdefault(words[i], i)
            if words[start] in wanted and 100 * len(at) >= contained * len(wanted):
                places = sorted(at.values())
                found.append((len(at) / len(wanted), places[0] - places[-1], label, set(places)))
    best = [p for p in found if not any(q[2] != p[2] and q[:3] > p[:3] and 2 * len(p[3] & q[3]) > min(len(p[3]), len(q[3])) for q in found)]
    return {p[2] for p in best}, max((p[0] for p in best), default=None)


def test_notices_equal_trying_every_window(make_docs):
    """Made-up texts of whole, shortened and mixed notices."""
    draw = random.Random(6)
    texts = []
    for _ in range(80):
        words = []
        for _, t in draw.sample(license_scan.TEMPLATES, draw.randint(1, 4)):
            words += [w for w in t.split() if draw.random() > 0.04] + [draw.choice(["x", "license", "the"]) for _ in range(draw.choice([0, 1, 9, 70]))]
        texts.append(" ".join(words))
    got = {r.id: (set(r.near), r.share) for r in license_scan.notices(make_docs(texts)).collect()}
    want = {i: found for i, t in enumerate(texts) if (found := notices_by_hand(t))[0]}
    assert got == want and len(want) > 50


def test_time_follows_the_number_of_notices(spark, make_docs):
    of, times = dict(license_scan.TEMPLATES), []
    for n in (200, 200, 800):
        begun = time.monotonic()
        assert license_scan.scan(make_docs([f"{of['bsd']} and so on. " * n])).first().labels == ["bsd"]
        times.append(time.monotonic() - begun)
    assert times[2] < 8 * times[1]


def test_empty_table(make_docs):
    assert license_scan.scan(make_docs([])).count() == 0

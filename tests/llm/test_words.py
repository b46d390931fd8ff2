import re

import numpy as np
import pyarrow as pa

from sitestream.llm import words


def test_words_are_those_of_the_pattern(odd_texts):
    texts = pa.array([*odd_texts, "ends in a word", "begins with one"])
    for separators, pattern in ((words.WHITE_SPACE, r"[^\x20\x09-\x0D]+"), (words.NOT_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        for part in (texts, texts.slice(9, 20)):
            found = words.hash_words(part, separators)
            lowered = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in part.to_pylist()]
            want = [re.findall(pattern, t) for t in lowered]
            assert np.diff(found.first).tolist() == [len(w) for w in want]
            flat = [w for ws in want for w in ws]
            ids = {w: h for w, h in zip(flat, found.hashes.tolist())}
            assert [ids[w] for w in flat] == found.hashes.tolist() and len(set(ids.values())) == len(ids)


def test_slices_keep_every_row(odd_texts):
    batch = pa.RecordBatch.from_pydict({"text": pa.array(odd_texts)})
    parts = list(words.slices(batch, "text", 100))
    assert len(parts) > 5 and [t for p in parts for t in p.column(0).to_pylist()] == odd_texts

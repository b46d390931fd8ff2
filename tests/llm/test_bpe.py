import os
import random

import pytest
from tokenizers import Tokenizer

from sitestream.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def odd(seed=1):
    """Made-up texts of characters that pieces and merges trip over, special tokens among them."""
    draw = random.Random(seed)
    signs = [*"aabeethr   \n\t'stdmlv.,!?é漢字😀\x1c\x85​01½²\r", "<|endoftext|>"]
    return ["".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(2000)] + ["a" * 3000, "ab" * 2000, "=" * 777, "\n" * 99]


def test_ids_equal_the_tokenizers_library(spark, make_docs, odd_texts, vocabulary):
    texts = [*odd_texts, *odd()]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode(make_docs(texts), vocabulary)
    rows = {r.doc_id: r for r in bpe.decode(encoded, vocabulary).collect()}
    for i, want in enumerate(reference.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert rows[i].token_ids == want.ids
        assert rows[i].decoded == (texts[i] or "")


def test_unknown_ids_and_broken_characters(spark, vocabulary):
    lone = bpe.Encoder(bpe.Vocabulary(vocabulary)).vocabulary
    half = int.from_bytes(lone.packed[0xC3], "little")
    rows = spark.createDataFrame([([half, 99_999_999, -4],), (None,), ([],)], "token_ids array<int>")
    assert [r.decoded for r in bpe.decode(rows, vocabulary).collect()] == ["�", "", ""]


def test_empty_table(make_docs, vocabulary):
    assert bpe.decode(bpe.encode(make_docs([]), vocabulary), vocabulary).count() == 0

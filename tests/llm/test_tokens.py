"""Ids and decoded texts must equal the tokenizers library's on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from landfall.llm.tokens import decode, encode, read_tokenizer

ODD = [
    None, "", " ", "Hello, World's END  it's 'll 12345", "<|endoftext|> a<|startoftext|>b",
    "naïve É é İI ΟΔΟΣ Σ", "a b c　d\x1ce\x85f\x0bg\x0ch", "日本語 テキスト 🙂👍🏽",
    "a ́b", "x" * 5000, "\x00 \x01\x02", "''s 'S 'Re", "ﬁ ½ ² ٣ Ⅷ", "​‍ z", "﻿bom",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_matches_the_library(spark, definition):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition)
    rng = random.Random(3)
    pool = [w for t in ODD if t for w in t.split(" ")] + ["The", "the", "of,", "zebra!!"]
    texts = ODD + [rng.choice(" \n\t").join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(300)]
    rows = [(i * 50 - 40, t, "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in decode(encode(table, definition), definition).collect()}
    assert len(got) == len(rows)
    for key, text, _ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[key].ids, "<u4").tolist() == ids, text
        assert got[key].text == whole.decode(ids, skip_special_tokens=False), text


def test_texts_decoded_along_with_encoding(spark, definition):
    table = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    along = encode(table, definition, with_text=True)
    after = decode(encode(table, definition), definition)
    assert along.columns == after.columns
    assert sorted(along.collect()) == sorted(after.collect())


def test_no_documents(spark, definition):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0

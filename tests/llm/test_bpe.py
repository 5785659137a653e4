"""Byte-pair encoding equals the ``tokenizers`` library and decodes to the text."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tracecarbon.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up to hold odd spacing, several scripts, special tokens and a long run without a space.
TEXTS = ["", " ", "Hello  world", "it's  they'LL don't\n\n\tx ", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
         "été Übung ñandú 東京 🙂👩‍👩‍👧", "x" * 5000, "\x00\x1c\x85\xa0 z", "1234567890 12,5 %%%", "  lead", "trail  "]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(FILE)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_encoding_equals_the_library(text):
    test_encoding_equals_the_library.encoder = getattr(
        test_encoding_equals_the_library, "encoder", None) or bpe.Encoder(bpe.Vocabulary.load(FILE))
    from tokenizers import Tokenizer

    lib = getattr(test_encoding_equals_the_library, "library", None) or Tokenizer.from_file(FILE)
    test_encoding_equals_the_library.library = lib
    got = np.frombuffer(test_encoding_equals_the_library.encoder.encode(text), "<u4").tolist()
    assert got == lib.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark, vocabulary, library):
    rows = [(i, t, 0) for i, t in enumerate([*TEXTS, None, TEXTS[2]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    out = bpe.decode_ids(bpe.encode_text(docs, vocabulary), vocabulary).withColumn("digest", bpe.ids_digest("token_ids"))
    got = {r["doc_id"]: r for r in out.collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["token_ids"] == ids
        assert got[i]["decoded_text"] == (text or "") == library.decode(ids, skip_special_tokens=False)
        assert got[i]["digest"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_empty_table_and_missing_ids(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_ids(bpe.encode_text(empty, vocabulary), vocabulary).count() == 0
    missing = spark.createDataFrame([(1, None)], "doc_id long, token_ids array<int>")
    assert bpe.decode_ids(missing, vocabulary).first()["decoded_text"] == ""

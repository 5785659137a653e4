"""Token groups against a plain comparison of byte offsets, with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tracecarbon.llm import token_alignment as ta
from tracecarbon.llm.bpe import byte_symbols

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Made up to hold odd spacing, several scripts, strings of special tokens, characters that a model may change, and long runs.
TEXTS = ["the cat sat on the mat", "The cat sat, the cat slept.", "", None, " ", "  lead and trail  ", "été Übung 東京 🙂👩‍👩‍👧",
         "<|endoftext|> </s> <s>", "a▁b", "ﬁne Å", "\x00\x1c z\u0085", "x" * 3000, "no\n\n\tbreaks\r\n", "the cat sat on the mat",
         "1234567890", " " * 30000 + "x", "'s 'll <0x41>", "﻿ bom", "a　b", "word " * 2000]


def rising(values):
    return np.array(sorted(set(values)), np.int64)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 60)).map(rising), st.lists(st.integers(0, 60)).map(rising), st.integers(1, 9))
def test_pieces_find_all_common_ends(a, b, piece):
    i, j = ta.common_ends(a, b, piece)
    assert sorted(a[i].tolist()) == sorted(set(a.tolist()) & set(b.tolist())) and (a[i] == b[j]).all()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 30)).map(rising), st.lists(st.integers(0, 30)).map(rising))
def test_splits_follow_the_merge(a, b):
    merged = sorted([(x, 0) for x in a.tolist()] + [(x, 1) for x in b.tolist()])
    steps = np.arange(len(merged) + 1)
    assert ta.split_merge(a, b, steps).tolist() == [sum(side == 0 for _, side in merged[:n]) for n in steps]


def plain_alignment(texts):
    """Groups and links of every text, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a_side.encode_special_tokens = True
    letters = byte_symbols()
    out = []
    for text in texts:
        groups = []
        if text:
            want = (" " + text).encode()
            a = a_side.encode(" " + text, add_special_tokens=False).ids
            b = b_side.encode(text)
            a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                       for i in b for p in (b_side.id_to_piece(i),)]
            if b"".join(a_bytes) == want == b"".join(b_bytes):
                i = j = 0
                while i < len(a):
                    first, other = i, j
                    x, y = len(a_bytes[i]), len(b_bytes[j])
                    while x != y:
                        if x < y:
                            i += 1
                            x += len(a_bytes[i])
                        else:
                            j += 1
                            y += len(b_bytes[j])
                    i, j = i + 1, j + 1
                    groups.append((a[first:i], b[other:j]))
        out.append(groups)
    return out


def test_groups_links_and_counts(spark):
    expected = plain_alignment(TEXTS)
    assert sum(map(len, expected)) > 4000 and not expected[TEXTS.index("a▁b")]
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = {}
    for (a, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_links int").repartition(3)
    scored = ta.score_links(ta.align_tokens(df, ta.TokenizerPair.load(A_FILE, B_FILE)))
    rows = {r["doc_id"]: r for r in scored.collect()}
    assert len(rows) == len(TEXTS)
    for i, groups in enumerate(expected):
        r = rows[i]
        assert (r["a_sizes"], r["b_sizes"]) == ([len(a) for a, _ in groups], [len(b) for _, b in groups]), TEXTS[i]
        assert (r["a_ids"], r["b_ids"]) == ([x for a, _ in groups for x in a], [x for _, b in groups for x in b])
        own = [counts[a[-1], b[-1]] for a, b in groups]
        assert (r["n_links"], r["count_sum"]) == (len(own), sum(own))
        assert r["n_best"] == sum(n == highest[b[-1]] for n, (_, b) in zip(own, groups))
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert r["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert ta.score_links(ta.align_tokens(df, ta.TokenizerPair.load(A_FILE, B_FILE))).count() == 0

"""Word probabilities equal a sum over all segmentations; document scores equal plain counts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracecarbon.llm import subword_lm
from tracecarbon.llm.lattice import Pieces, log_likelihood


def all_cuts(word, table):
    if not word:
        yield 1.0, ()
    for n in range(1, len(word) + 1):
        if (head := word[:n]) in table:
            for p, rest in all_cuts(word[n:], table):
                yield table[head] * p, (head, *rest)


def test_lattice_equals_all_segmentations():
    table = {bytes([b]): 0.001 for b in range(256)} | {b" a": 0.1, b"ab": 0.2, b"aba": 0.05, b"b a": 0.02, b"bab": 0.1}
    pieces = Pieces.build(table, np.log([*table.values()]))
    words = [b" abab", b" a", b"", b"b", b" ababab", b"bab", b" abab"]
    weights = np.array([1.0, 2, 1, 3, 1, 1, 5])
    got, uses = log_likelihood(words, pieces, weights)
    want = Counter()
    for word, weight, log_prob in zip(words, weights, got):
        cuts = [*all_cuts(word, table)]
        total = sum(p for p, _ in cuts)
        assert log_prob == pytest.approx(math.log(total))
        for p, cut in cuts:
            for piece in cut:
                want[piece] += weight * p / total
    assert uses.sum() == pytest.approx(sum(want.values()))
    assert sorted(uses[uses > 0]) == pytest.approx(sorted(want.values()))


def test_scores_equal_plain_counts(spark):
    # Made-up texts with frequent, rare and unseen words.
    rng = random.Random(8)
    syllables = ["the", "an", "er", "ou", "É", "st", "X"]
    make = lambda: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 60)))
    texts = [make() for _ in range(120)] + [None, "", "  \n", "x" * 3000, "a\x85b a\x1cb"]
    docs = spark.createDataFrame([(i, t, -1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    pieces = subword_lm.rank_pieces({b" the": 0.0, b"the": -1.0, b"an": -2.0, b"er": -3.0, b"st": -4.0})
    rows = {}
    for most in (5, 200_000):
        out = subword_lm.score_documents(docs, pieces, F.col("doc_id") % 3 != 0, max_shared_words=most)
        assert out.columns == ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        rows[most] = {r["doc_id"]: r for r in out.collect()}
    tokens = lambda t: [w for w in re.split("[ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None]
    seen = Counter(w for i, t in enumerate(texts) if i % 3 for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    assert len(rows[5]) == len(texts)
    for i, t in enumerate(texts):
        own = tokens(t)
        for got in (rows[5][i], rows[200_000][i]):
            assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (len(own), sum(w in seen for w in own), n)
            assert got["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own))
            assert got["score"] == pytest.approx(rows[5][i]["score"]) and got["score"] < 0


def test_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "the er"), (2, None)], "doc_id long, text string")
    pieces = subword_lm.rank_pieces({b"the": 0.0})
    rows = {r["doc_id"]: r for r in subword_lm.score_documents(docs, pieces, F.lit(False)).collect()}
    assert rows[1]["n_known"] == rows[2]["n_known"] == rows[1]["base_score"] == 0 and rows[1]["score"] < rows[2]["score"] < 0
    assert subword_lm.score_documents(docs.limit(0), pieces, F.lit(True)).count() == 0


def test_training_raises_the_likelihood_of_other_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    pieces = subword_lm.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    mean = lambda train: subword_lm.score_documents(docs, pieces, train).filter(held_out).agg(
        F.sum("score") / F.sum("n_tokens")).first()[0]
    assert mean(~held_out) > mean(F.lit(False)) + 1

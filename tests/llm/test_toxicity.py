"""Segments against a plain recursive search, and scores on held-out made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tracecarbon.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity


def plain_segments(scores, at=0):
    """The best segment, then the same on its left and on its right."""
    best = max(((sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    _, i, j = best
    return plain_segments(scores[:i], at) + [(at + i, at + j)] + plain_segments(scores[j:], at + j)


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 25))
def test_segments_are_the_best_ones(seed, n):
    scores = np.random.default_rng(seed).normal(-0.2, 1, n)
    found = maximal_segments(scores)
    assert [(a, b) for a, b, _ in found] == plain_segments(scores.tolist())
    assert all(s == pytest.approx(scores[a:b].sum()) for a, b, s in found)


def test_held_out_texts(spark):
    # Made-up words: a few stand for insults, and toxic texts hold a run of them.
    rng = random.Random(3)
    plain, rude = [f"w{i}" for i in range(300)], [f"x{i}" for i in range(12)]
    docs, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(20, 200))
        if i % 4 == 0:
            at = rng.randrange(len(words))
            words[at:at] = rng.choices(rude, k=8)
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(i % 4 == 0)))
    docs += [(600, None, 0.0), (601, "", 0.0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, toxicity double")
    model = fit_toxicity(df, spark.createDataFrame(labels[:400] + [(None, 1), (1, None)], "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in score_toxicity(df, model).collect()}
    right = sum((got[i]["toxicity"] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 195 and got[600]["toxicity"] == got[601]["toxicity"] < 0.5 and not got[600]["toxic_passages"]
    assert score_toxicity(df.limit(0), model).count() == 0

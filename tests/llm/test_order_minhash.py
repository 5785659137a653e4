"""Alignment equals the full table of edit distances; groups equal all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tracecarbon.llm.alignment import edit_distance
from tracecarbon.llm.order_minhash import (
    filled_bins,
    near_duplicates,
    order_minhash,
    pairs_within_reach,
    remaining_pairs,
    repeated_words,
    within_reach,
)


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


short_words = st.lists(st.integers(1, 4), max_size=40)


@settings(max_examples=300, deadline=None)
@given(short_words, short_words, st.integers(0, 45))
def test_banded_distance(a, b, most):
    got = edit_distance(np.array(a, np.uint64), np.array(b, np.uint64), most)
    want = plain_distance(a, b)
    assert got == (want if want <= most else None)


def test_groups_equal_all_pairs(spark):
    # Made-up prose: originals, copies with scattered edits, copies of copies, and unrelated texts.
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    edit = lambda text, n: " ".join(w if rng.random() > n else rng.choice(["", word(), w + " " + word()]) for w in text.split())
    texts = [" ".join(word() for _ in range(rng.randint(30, 250))) for _ in range(40)]
    for t in texts[:20]:
        texts += [t, t.upper().replace("É", "é") + "!", edit(t, 0.03), edit(edit(t, 0.05), 0.05)]
    texts += [f"{texts[0]} {texts[21]}", None, "", "?", "one two", "One, two.", texts[3], " ".join(texts[:20] * 10)]
    ids = [(i * 37) % 997 for i in range(len(texts))]
    df = spark.createDataFrame([*zip(ids, texts, ids)] + [(None, texts[0], 0), (None, None, 0)], "doc_id long, text string, class_id long")
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(words):
        for j, b in enumerate(words[:i]):
            n = max(len(a), len(b))
            if a and b and abs(len(a) - len(b)) <= 0.2 * n and len({*a} & {*b}) > 0.3 * len({*a}) and 1 - plain_distance(a, b) / n >= 0.8:
                r, s = find(ids[i]), find(ids[j])
                root[max(r, s)] = min(r, s)
    out = near_duplicates(df).collect()
    assert len(out) == len(texts) + 2 and sum(r["doc_id"] is None and r["kept"] for r in out) == 2
    got = {r["doc_id"]: r["class_id"] for r in out if r["doc_id"] is not None}
    assert got == {i: find(i) for i in ids}
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in out if r["doc_id"] is not None)


def test_all_pairs_of_a_bucket_are_compared(spark):
    # Made-up texts on a common passage: the first of each three is unlike the two others, which are near copies.
    rng = random.Random(5)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    texts = []
    for _ in range(30):
        common, own = prose(70), prose(30)
        texts += [" ".join(common + tail) for tail in (prose(30), own, own[:-1] + prose(1))]
    keys = order_minhash(pa.array(texts), 5, 1, 1, 0)[3][:, 0]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(
        spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), picks=1, miss=0.9).collect()}
    together = [i for i in range(0, 90, 3) if keys[i] == keys[i + 1] == keys[i + 2]]
    assert len(together) > 10
    assert all((got[i], got[i + 1], got[i + 2]) == (i, i + 1, i + 1) for i in together)


@settings(max_examples=200, deadline=None)
@given(short_words, short_words)
def test_word_counts_rule_out_no_similar_pair(a, b):
    bits, n = filled_bins(pa.array([" ".join(map(str, t)) for t in (a, b)])), np.array([len(a), len(b)])
    if plain_distance(a, b) <= 0.2 * max(n) + 1e-9:
        filled = np.unpackbits(bits, axis=1).astype(np.float32)
        assert within_reach(filled[:1], filled[1:], n[:1], n[1:], 0.8)[0].tolist() == [0]


@settings(max_examples=200, deadline=None)
@given(short_words, short_words)
def test_repeated_words_rule_out_no_similar_pair(a, b):
    texts, n = pa.array([" ".join(map(str, t)) for t in (a, b)]), np.array([len(a), len(b)])
    profiles = np.hstack([filled_bins(texts), repeated_words(texts)])
    if plain_distance(a, b) <= 0.2 * max(n) + 1e-9:
        assert pairs_within_reach(profiles[:1], profiles[1:], n[:1], n[1:], 0.8)[0].tolist() == [0]


def test_texts_that_repeat_different_words_are_not_aligned(spark):
    # Made-up texts of the same ten words, each of which repeats another one of them.
    texts = pa.array([" ".join([*"abcdefghij", *[w] * 90]) for w in "abcdefghij"])
    profiles = [row.tobytes() for row in np.hstack([filled_bins(texts), repeated_words(texts)])]
    placed = spark.createDataFrame([(1, i, 100, i) for i in range(10)], "key long, id long, n_words int, component long")
    table = spark.createDataFrame([*enumerate(profiles)], "id long, filled binary")
    assert remaining_pairs(placed, table, 0.8).count() == 0


def test_pairs_of_a_large_block_need_little_memory():
    rng = np.random.default_rng(3)
    bits, n = rng.integers(0, 256, (2000, 256), dtype=np.uint8), np.full(2000, 1500)
    bits[700] = bits[1900]
    tracemalloc.start()
    x, y = pairs_within_reach(bits[:1000], bits[1000:], n[:1000], n[1000:], 0.8)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    filled = np.unpackbits(bits, axis=1).astype(np.float32)
    want = within_reach(filled[:1000], filled[1000:], n[:1000], n[1000:], 0.8)
    assert [x.tolist(), y.tolist()] == [w.tolist() for w in want] and (700, 900) in zip(x, y)
    assert most < 20e6


def test_profiles_are_looked_up_once_for_each_document(spark):
    # Made-up documents that share all of their 30 buckets.
    texts = spark.createDataFrame([(i, bytes(256), 50) for i in range(4)], "id long, filled binary, n_words int")
    placed = texts.crossJoin(spark.range(30).withColumnRenamed("id", "key")).selectExpr("key", "id", "n_words", "id AS component")
    pairs = remaining_pairs(placed, texts.select("id", "filled"), 0.8)
    assert sorted(map(tuple, pairs.collect())) == [(a, b) for a in range(4) for b in range(a + 1, 4)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    # The join with the profiles reads one row for each document.
    assert re.search(r"Join Inner, \(id#\d+L? = id#\d+L?\)\n[^\n]*(\n[^\n]*)?Aggregate \[id#", plan)


def test_no_duplicates_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (2, "g h i j k l")], "doc_id long, text string")
    assert {(r["doc_id"], r["class_id"]) for r in near_duplicates(df).collect()} == {(1, 1), (2, 2)}
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("n_words", [20, 50, 95, 200])
def test_recall_at_the_threshold(spark, n_words):
    # Made-up pairs in which one word in five differs, at random places.
    rng = random.Random(n_words)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    docs = []
    for _ in range(300):
        text = [word() for _ in range(n_words)]
        changed = set(rng.sample(range(n_words), n_words // 5))
        docs += [text, [word() if i in changed else w for i, w in enumerate(text)]]
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(df).collect()}
    assert all(c in (i, i - 1) and (c == i or i % 2) for i, c in got.items())
    assert sum(got[i + 1] == i for i in range(0, 600, 2)) / 300 >= 0.9

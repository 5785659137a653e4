"""Shards have exact sizes, hold every row once, and the order is uniform."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tracecarbon.llm import sharding


def test_matrix_adds_up():
    m = np.array(sharding.communication_matrix([0, 7, 100, 1, 33], [29, 28, 28, 28, 28], seed=4))
    assert m.sum(1).tolist() == [0, 7, 100, 1, 33] and m.sum(0).tolist() == [29, 28, 28, 28, 28] and m.min() >= 0


def test_large_populations_follow_the_same_law(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(sharding, "_LIBRARY_LIMIT", 0)
    for good, bad, sample in ((30, 50, 20), (5, 200, 100), (40, 3, 41)):
        own = np.array([sharding.draw_hypergeometric(rng, good, bad, sample) for _ in range(20000)])
        library = rng.hypergeometric(good, bad, sample, 20000)
        assert abs(own.mean() - library.mean()) < 0.1 and abs(own.std() - library.std()) < 0.1
        assert own.min() >= max(0, sample - bad) and own.max() <= min(good, sample)
    assert abs(sharding.draw_hypergeometric(rng, 10**10, 7 * 10**10, 8 * 10**6) - 10**6) < 10**4


def test_every_row_once_in_even_shards(spark):
    rows = [(i if i % 5 else None, "copy" if i % 3 else str(i), 9) for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(7)
    out = sharding.shuffle_into_shards(df, 8, seed=2, rows_per_cell=20).collect()
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter((a, b) for a, b, _ in rows)
    sizes = Counter(r["shard"] for r in out)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r["slot"] for r in out if r["shard"] == s) == list(range(n))


def test_input_may_use_the_inner_names(spark):
    rows = [(i, -i, str(i), i % 3) for i in range(50)]
    df = spark.createDataFrame(rows, "_row long, _block long, _line string, _cell int")
    out = sharding.shuffle_into_shards(df, 4)
    assert out.columns == [*df.columns, "shard", "slot"]
    assert sorted(tuple(r)[:4] for r in out.collect()) == rows


def test_places_are_uniform(spark):
    df = spark.range(4, numPartitions=2)
    seen = Counter()
    for seed in range(25):
        for r in sharding.shuffle_into_shards(df, 2, seed=seed).collect():
            seen[r["id"], r["shard"], r["slot"]] += 1
    assert len(seen) == 16 and max(seen.values()) <= 15


def test_few_or_no_rows(spark):
    assert sharding.shuffle_into_shards(spark.range(0), 8).count() == 0
    assert {r["slot"] for r in sharding.shuffle_into_shards(spark.range(3), 8).collect()} == {0}

"""Nearest vectors against all inner products."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracecarbon.llm.nearest_vectors import PStableTables, _searcher, best_of_query, nearest_vectors, normal_below

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_nearest(rows, query, k):
    """Ids and scores of the nearest rows, by sorting all of them."""
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    if query not in usable:
        return []
    scores = [(-float((usable[query] * v).sum()), i) for i, v in usable.items() if i != query and len(v) == len(usable[query])]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def searched(spark, rows, k, **options):
    out = nearest_vectors(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA), F.col("vec_id") % 5 == 0, k, **options).collect()
    found = {}
    for r in sorted(out, key=lambda r: (r["query_id"], r["rank"])):
        assert r["rank"] == len(found.setdefault(r["query_id"], [])) + 1
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    return found


def test_small_tables_are_searched_whole(spark):
    # Small integers make exact ties; odd rows take no part.
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(60)]
    rows += [(i, [1.0, 2.0, 0.0, -1.0]) for i in range(100, 140)]
    rows += [(200, None), (205, []), (210, [0.0] * 4), (215, [1.0, None, 2.0, 1.0]), (220, [1.0, math.nan, 0.0, 0.0]),
             (225, [math.inf, 0.0, 0.0, 0.0]), (230, [1.0, 2.0]), (235, [3.0, 1.0]), (240, [1.0, 1.0, 1.0]), (None, [1.0, 0.0, 0.0, 0.0])]
    found = searched(spark, rows, 7, recall=1.0)
    for i, _ in rows:
        if i is not None and i % 5 == 0:
            assert found.get(i, []) == plain_nearest(rows, i, 7), i


@pytest.mark.parametrize("spread", [0.2, 5.0])
def test_recall(spark, spread):
    # Vectors of unequal length around some centres, or without any structure.
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((40, 24))[rng.integers(0, 40, 6000)] + spread * rng.standard_normal((6000, 24))).astype(np.float32)
    x *= rng.uniform(0.5, 2, (6000, 1)).astype(np.float32)
    found = searched(spark, [(i, v.tolist()) for i, v in enumerate(x)], 20)
    wide = x.astype(float)
    hits = 0
    for i in range(0, 6000, 5):
        score = (wide[i] * wide).sum(1)
        score[i] = -np.inf
        best = np.lexsort((np.arange(6000), -score))[:20]
        assert len(found[i]) == 20 and all(s == pytest.approx(score[j], rel=1e-12) for j, s in found[i])
        hits += len({j for j, _ in found[i]} & {*best.tolist()})
    assert hits / (1200 * 20) >= 0.9


def test_probes_come_in_order_of_their_chance():
    tables = PStableTables(longest=1.0, projections=3, tables=2, seed=1, distance=0.8, probes=125)
    q = np.random.default_rng(2).standard_normal((5, 6))
    q /= np.sqrt((q * q).sum(1))[:, None]
    visits = tables.probe_sequences(q)
    assert visits.shape == (5, 2, 125) and (visits[:, :, 0] == tables.codes(q)).mean() > 0.2
    # Neighbours at the expected distance lie in earlier buckets more often than in later ones.
    near = q[:, None] * 0.68 + 0.5 * np.random.default_rng(3).standard_normal((5, 4000, 6)) * np.sqrt(1 / 6)
    near /= np.maximum(1, np.sqrt((near * near).sum(2)))[:, :, None]
    counts = np.zeros(125)
    for i in range(5):
        codes = tables.codes(near[i])
        for t in range(2):
            counts += (codes[:, t, None] == visits[i, t]).sum(0)
    assert counts[:5].sum() > counts[5:25].sum() / 2 > counts[25:].sum() / 4


def test_helpers():
    assert np.allclose(normal_below(np.array([-1.0, 0.0, 1.96])), [0.15866, 0.5, 0.975], atol=3e-4)
    q, s = np.array([1, 0, 1, 1, 0]), np.array([3.0, 1.0, 5.0, 4.0, 2.0])
    assert sorted(best_of_query(q, s, 2, 0).tolist()) == [1, 2, 3, 4]


def test_no_queries_and_empty_table(spark):
    df = spark.createDataFrame([(1, [1.0], "a")], SCHEMA)
    assert nearest_vectors(df, F.lit(False)).count() == nearest_vectors(df.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(df, F.lit(True)).count() == 0


def test_search_memory_does_not_grow_with_the_buckets_visited():
    # Made-up vectors in 400 buckets, all of which every query visits.
    rng = np.random.default_rng(2)
    x, q = rng.normal(size=(16_000, 4)), rng.normal(size=(1500, 4))
    index = pa.table({"id": np.arange(len(x)), "vector": pa.array(list(x)), "code": np.arange(len(x)) % 400})
    asks = pa.table({"query": np.arange(len(q)), "vector": pa.array(list(q)), "codes": pa.array([np.arange(400)] * len(q))})
    tracemalloc.start()
    found = _searcher(4, 20, pa.int64())(index, asks)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400e6
    got = set(zip(found["query"].to_pylist(), found["id"].to_pylist()))
    near = np.argsort(-(q @ x.T), axis=1)[:, :20]
    assert got == {(i, int(j)) for i, row in enumerate(near) for j in row}

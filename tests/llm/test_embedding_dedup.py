"""Links and components equal a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np

from tracecarbon.llm import embedding_dedup


def brute_force(ids, vectors):
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v)
              for v in vectors]
    root, links = {i: i for i in ids}, dict.fromkeys(ids, 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(ids)):
        for b in range(a):
            if usable[a] and usable[b] and len(vectors[a]) == len(vectors[b]):
                x, y = np.array(vectors[a], np.float32).astype(float), np.array(vectors[b], np.float32).astype(float)
                if x @ y / math.sqrt(x @ x * (y @ y)) >= 0.9:
                    links[ids[a]] += 1
                    links[ids[b]] += 1
                    r, s = find(ids[a]), find(ids[b])
                    root[max(r, s)] = min(r, s)
    return {i: (links[i], find(i), find(i) == i) for i in ids}


def made_up_vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    near = [c + s * rng.standard_normal(16) for c in centres for s in (0.05, 0.2, 0.3, 0.35, 0.4) for _ in range(4)]
    out = [v.tolist() for v in [*near, *rng.standard_normal((60, 16))]]
    out += [out[0]] * 30 + [[3 * x for x in out[1]]]
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] * 16, [1.0], [2.0], [-1.0]]
    return out + odd


def test_equals_all_pairs(spark, monkeypatch):
    vectors = made_up_vectors()
    ids = [(i * 7919) % 1009 for i in range(len(vectors))]
    df = spark.createDataFrame([*zip(ids, vectors, ids)], "vec_id long, embedding array<float>, kept long")
    want = brute_force(ids, vectors)
    for block in (2048, 16):  # the small one makes every bucket span several blocks
        monkeypatch.setattr(embedding_dedup, "BLOCK", block)
        got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.link_embeddings(df).collect()}
        assert got == want


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0]), (None, [1.0, 0.0]), (5, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = sorted(embedding_dedup.link_embeddings(df).collect(), key=str)
    assert [(r["n_links"], r["kept"]) for r in got] == [(0, True)] * 3
    assert embedding_dedup.link_embeddings(df.limit(0)).count() == 0


def test_input_may_use_the_inner_names(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], "a", 7, 8), (2, [1.0, 0.1], "b", 9, None)],
                               "vec_id long, embedding array<float>, _h1 string, id int, vector int")
    out = embedding_dedup.link_embeddings(df)
    assert out.columns == ["vec_id", "_h1", "id", "vector", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, out.collect())) == [(1, "a", 7, 8, 1, 1, True), (2, "b", 9, None, 1, 1, False)]


def test_layout_keeps_the_miss_rate():
    for n in (10, 10**5, 10**9):
        bits, tables = embedding_dedup.table_layout(n, 0.9, 1e-5)
        assert (1 - (1 - math.acos(0.9) / math.pi) ** bits) ** tables <= 1e-5

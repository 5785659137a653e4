"""Components equal a plain union of linked nodes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tracecarbon.operators.graph import connected_components


def plain(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(300)]  # a long chain
    links += [(1000, i) for i in range(1001, 1400)] + [(2000 + rng.randrange(200), 2000 + rng.randrange(200)) for _ in range(120)]
    links = [x for x in links if x[0] != x[1]]
    df = spark.createDataFrame([*links, links[0], (7, 7), (None, 3)], "src long, dst long")
    rows = connected_components(df).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == plain(links)


def test_struct_nodes_and_no_links(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 2, 3), ("b", 1, 2)], "who string, x int, y int")
    named = df.select(F.struct("who", "x").alias("src"), F.struct("who", F.col("y").alias("x")).alias("dst"))
    got = {tuple(r["node"]): tuple(r["component"]) for r in connected_components(named).collect()}
    assert got == {("a", 1): ("a", 1), ("a", 2): ("a", 1), ("a", 3): ("a", 1), ("b", 1): ("b", 1), ("b", 2): ("b", 1)}
    assert connected_components(named.limit(0)).count() == 0

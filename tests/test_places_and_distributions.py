"""Stay points, places, rank statistics and sketches against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracecarbon.operators import distribution
from tracecarbon.plans import queries


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin(math.radians((b[0] - a[0]) / 2)) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians((b[1] - a[1]) / 2)) ** 2
    h = min(h, 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def brute_stays(rows, max_km=0.2, min_s=1200):
    """The sequential rule over a whole person's ordered points."""
    out, i, n = [], 0, len(rows)
    while i < n:
        j = i + 1
        while j < n and haversine(rows[i][1:], rows[j][1:]) <= max_km:
            j += 1
        if (rows[j - 1][0] - rows[i][0]).total_seconds() >= min_s:
            out.append((rows[i][0], rows[j - 1][0], j - i))
            i = j
        else:
            i += 1
    return out


@pytest.fixture(scope="module")
def valid_points(spark, data_root):
    return queries.valid_gps_points(spark, str(data_root / "sf0.01"))


def broadcasts(df):
    df.count()
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def made_up_values(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "co2_kg_per_week double")


@pytest.mark.parametrize("values", [[0.0] * 7 + [1.0, 2.0, 2.0, 5.0, 9.0, 0.5], list(range(23)), [3.0], []])
def test_deciles_and_inequality_by_brute_force(spark, values):
    df = made_up_values(spark, values)
    xs = sorted(values)
    n = len(xs)
    q, r = divmod(n, 10)
    expected, pos = [], 0
    for d in range(1, 11):
        size = q + (1 if d <= r else 0)
        if size:
            part = xs[pos:pos + size]
            expected.append((d, size, min(part), max(part), sum(part)))
        pos += size
    got = sorted(tuple(r) for r in distribution.equal_count_groups(df, "co2_kg_per_week").collect())
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert all(math.isclose(g[4], e[4], abs_tol=1e-9) for g, e in zip(got, expected))

    row = distribution.inequality(df, "co2_kg_per_week").first()
    total = sum(xs)
    assert row["n_persons"] == n and row["n_top"] == math.ceil(n / 10)
    if total == 0:
        assert row["gini"] is None and row["top_share"] is None
    else:
        gini = sum(abs(a - b) for a in xs for b in xs) / (2 * n * total)
        assert row["gini"] == pytest.approx(gini, abs=1e-12)
        assert row["top_share"] == pytest.approx(sum(sorted(xs)[n - math.ceil(n / 10):]) / total, abs=1e-12)


def test_approx_quantiles_within_rank_tolerance(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = queries.approx_speed_quantiles_by_mode(spark, folder).collect()
    m = queries.gps_with_trip(spark, folder).filter(F.col("tripkey").isNotNull() & ~F.isnan("speed"))
    speeds = defaultdict(list)
    for r in m.select("Main_Mode_std", "speed").collect():
        speeds[r[0]].append(r[1])
    assert {r["Main_Mode_std"] for r in got} == set(speeds)
    for r in got:
        xs = sorted(speeds[r["Main_Mode_std"]])
        n = len(xs)
        assert r["n_points"] == n
        assert r["speed_p50"] <= r["speed_p90"] <= r["speed_p99"]
        for q, col in ((0.5, "speed_p50"), (0.9, "speed_p90"), (0.99, "speed_p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks), (col, r[col])


def test_mode_classifier_beats_the_majority_share(spark, data_root):
    folder = str(data_root / "sf0.1")
    got = queries.mode_from_gps_classifier(spark, folder).collect()
    assert got and all(r["ID"][-1] in "01" for r in got)
    cats = {"Car", "Coach", "Minibus", "Motorcycle", "Train", "Plane contrail", "Zero emission"}
    assert all(r["predicted"] in cats for r in got)
    labels = queries.trip_emissions(spark, folder).filter(F.col("Main_Mode_std").isNotNull())
    train = labels.filter(~F.col("ID").rlike("[01]$")).groupBy("Main_Mode_std").count().collect()
    majority = max(r["count"] for r in train) / sum(r["count"] for r in train)
    accuracy = sum(r["actual"] == r["predicted"] for r in got) / len(got)
    assert accuracy >= majority


def test_mode_confusion_adds_up(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = queries.trip_mode_confusion(spark, folder).collect()
    n_test = queries.mode_from_gps_classifier(spark, folder).count()
    assert sum(r["n_trips"] for r in rows) == n_test
    per_actual = defaultdict(float)
    for r in rows:
        per_actual[r["actual"]] += r["share_of_actual"]
    assert all(abs(v - 1.0) < 1e-9 for v in per_actual.values())

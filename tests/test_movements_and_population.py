"""Movements, purposes, presence maps and population estimates against plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from tracecarbon.operators import  points, population
from tracecarbon.plans import queries
from tracecarbon.plans.pipeline import Pipeline


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def km(a, b):
    la, lo, ma, mo = map(math.radians, (*a, *b))
    h = min(1.0, math.sin((ma - la) / 2) ** 2 + math.cos(la) * math.cos(ma) * math.sin((mo - lo) / 2) ** 2)
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def movements_trips(pl):
    from tracecarbon.operators.trips import trip_intervals

    return [tuple(r) for r in trip_intervals(pl.trips_complexity, extra_cols=("Purpose",)).filter("Purpose IS NOT NULL").collect()]


def test_copies_beside_a_common_fix(spark):
    # Made-up files: all hold one common fix; c1 to c3 are copies, h has half of c1, and q less than half.
    at = dt.datetime(2025, 9, 1)
    fix = lambda i: (at + dt.timedelta(seconds=i), 1.0, 2.0)
    files = {f"n{i}": [0, *range(100 * i, 100 * i + 9)] for i in range(1, 40)}
    files |= {"c1": [0, *range(9000, 9019)], "c2": [0, *range(9000, 9019)], "c3": [0, *range(9000, 9018), 1], "h": [*range(9000, 9004), 2, 3, 4, 5],
              "q": [*range(9000, 9003), 12, 13, 14, 15]}
    rows = [(f, *fix(i)) for f, own in files.items() for i in own]
    got = points.copied_trace_files(spark.createDataFrame(rows, "source_file string, local_ts timestamp_ntz, lat double, lon double")).collect()
    want = {}
    for a in files:
        for b in files:
            n = len({*files[a]} & {*files[b]})
            if a < b and 2 * n >= min(len(files[a]), len(files[b])):
                want[a, b] = len(files[a]), len(files[b]), n
    assert {(r["file_a"], r["file_b"]): (r["n_fixes_a"], r["n_fixes_b"], r["n_shared"]) for r in got} == want and len(want) == 6


def plain_weights(people):
    """Raking person by person; ``people`` has traits, weight and whether the person is tracked."""
    total = sum(w for _, w, _ in people)
    now = {i: w for i, (_, w, tracked) in enumerate(people) if tracked}
    for _ in range(100):
        for t in range(3):
            sums, target = defaultdict(float), defaultdict(float)
            for i, w in now.items():
                sums[people[i][0][t]] += w
            for traits, w, _ in people:
                if traits[t] in sums:
                    target[traits[t]] += w
            scale = total / sum(target.values())
            now = {i: w * target[people[i][0][t]] * scale / sums[people[i][0][t]] for i, w in now.items()}
    return now


def test_calibrated_weights(spark, folder):
    from tracecarbon.functions.parsing import is_true_flag
    from tracecarbon.operators.cleaning import normalize_individuals

    raw = spark.read.parquet(f"{folder}/survey_individuals.parquet").filter("ID IS NOT NULL").distinct()
    rows = normalize_individuals(raw).withColumn("tracked", is_true_flag("GPS_RECORD")).filter("WEIGHT_INDIV > 0").collect()
    people = [((r["SEX"], r["AGE"] // 10 if r["AGE"] is not None and r["AGE"] >= 0 else None, r["NB_CAR"]), r["WEIGHT_INDIV"], r["tracked"]) for r in rows]
    want = sorted((rows[i]["ID"], people[i][1], w) for i, w in plain_weights(people).items())
    got = sorted(tuple(r) for r in queries.calibrated_person_weights(spark, folder).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], rel=1e-6)
    assert sum(g[2] for g in got) == pytest.approx(sum(w for _, w, _ in people))


def test_estimates_for_untracked_persons(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = queries.emissions_for_untracked_persons(spark, folder).collect()
    assert len({r["ID"] for r in rows}) == len(rows)
    assert all(r["estimated_co2_kg_week"] >= 0 and math.isfinite(r["estimated_co2_kg_week"]) for r in rows)
    assert all(r["observed"] == (r["observed_co2_kg_week"] is not None) for r in rows)
    known = [r for r in rows if r["observed"]]
    held = [r for r in known if r["ID"][-1] in "01"]
    mean = statistics.mean(r["observed_co2_kg_week"] for r in known if r["ID"][-1] not in "01")
    error = lambda guess: statistics.median(abs(guess(r) - r["observed_co2_kg_week"]) for r in held)
    assert len(held) >= 5 and error(lambda r: r["estimated_co2_kg_week"]) <= error(lambda r: mean)


def test_nobody_to_learn_from(spark, sf0001):
    inputs = Pipeline.from_folder(spark, sf0001).inputs
    nobody = spark.createDataFrame([], "ID string, co2_kg_per_week double")
    rows = population.emissions_for_untracked_persons(inputs.people, inputs.trips, nobody).collect()
    assert rows and all(r["estimated_co2_kg_week"] is None and not r["observed"] for r in rows)

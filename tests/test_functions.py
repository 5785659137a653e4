"""Column functions on small rows built here, odd values included (all made up
for the test, including the malformed times and numbers)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tracecarbon.functions import (
    emission_factor,
    haversine_km,
    id_from_path,
    is_true_flag,
    mode_category,
    ntz_seconds,
    point_decimal,
    strict_int,
    strict_timestamp,
    truncated_int_or_zero,
)
from tracecarbon.functions.parsing import seconds_between


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_timestamp_accepts_only_the_exact_shape(spark):
    values = ["2025-09-13 06:47:30", "2025-09-13T06:47:30", "13/09/2025 06:47:30", "2025-09-13 06:47",
              "2025-09-13 6:47:30", "", None, "2025-11-31 10:00:00", "2025-09-13 24:00:00",
              " 2025-09-13 06:47:30", "2025-09-13 06:47:30\n", "2024-02-29 23:59:59"]
    got = one_col(spark, values, strict_timestamp)
    assert [g is not None for g in got] == [True] + [False] * 10 + [True]


def test_strict_int_and_decimals(spark):
    assert one_col(spark, ["5", " 7 ", "+3", "-1", "n/a", "", None, "1.5", "99999999999"], strict_int) == \
        [5, 7, 3, -1, None, None, None, None, None]
    assert one_col(spark, ["898.7686", "892,06", " 12 ", ".5", "abc", None], point_decimal) == \
        [898.7686, None, 12.0, 0.5, None, None]
    assert one_col(spark, ["12.7", "-3.9", "4", "x", None, "1,5"], truncated_int_or_zero) == [12, -3, 4, 0, 0, 0]


def test_true_flag_is_never_null(spark):
    got = one_col(spark, ["True", " true", "FALSE", "", None, "yes", "TRUE "], is_true_flag)
    assert got == [True, True, False, False, False, False, True]


def test_id_from_path(spark):
    got = one_col(spark, ["raw/gps/10_5 (1).csv", "a b.csv", "10_7.CSV", "dir/x.csv.csv", "plain"], id_from_path)
    assert got == ["10_5 (1)", "a b", "10_7.CSV", "x.csv", "plain"]


def test_mode_category_and_factor_are_exact(spark):
    got = one_col(spark, ["BUS", "bus", "BUS ", "OTHER", None, "PLANE"], mode_category)
    assert got == ["Coach", None, None, None, None, "Plane contrail"]
    assert one_col(spark, ["Car", "Coach", None, "Other"], emission_factor) == [194.0, 127.0, 0.0, 0.0]


@pytest.mark.parametrize(
    "a,b,km",
    [
        ((0.0, 0.0), (0.0, 0.01), 1.111949266),
        ((0.0, 179.995), (0.0, -179.995), 1.111949266),
        ((0.0, 0.0), (0.0, 180.0), 20015.086796),
        ((90.0, 0.0), (-90.0, 0.0), 20015.086796),
    ],
)
def test_haversine_known_distances(spark, a, b, km):
    df = spark.createDataFrame([(*a, *b)], "la1 double, lo1 double, la2 double, lo2 double")
    d1, d2 = df.select(haversine_km("la1", "lo1", "la2", "lo2"), haversine_km("la2", "lo2", "la1", "lo1")).first()
    assert math.isclose(d1, km, rel_tol=1e-6) and d1 == pytest.approx(d2, rel=1e-12)
    assert not math.isnan(d1)


def test_haversine_null_gives_null(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "la1 double, lo1 double, la2 double, lo2 double")
    assert df.select(haversine_km("la1", "lo1", "la2", "lo2")).first()[0] is None


def test_ntz_arithmetic_ignores_the_session_zone(spark):
    df = spark.createDataFrame([("2025-03-30 01:30:00", "2025-03-30 03:30:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")  # clocks jump at 02:00 that night
        secs, epoch = df.select(seconds_between("a", "b"), ntz_seconds("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert secs == 7200
    assert epoch == 1743298200


def test_preview_is_ordered_and_limited(spark):
    from tracecarbon.operators.reports import preview

    df = spark.createDataFrame([(i % 7, f"r{i}") for i in range(50)], "k int, v string")
    rows = preview(df, ["v", "k"], 5, [F.col("k").desc(), "v"]).collect()
    assert [tuple(r) for r in rows] == [("r13", 6), ("r20", 6), ("r27", 6), ("r34", 6), ("r41", 6)]


def test_haversine_properties_on_generated_points(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
    lon = st.floats(min_value=-180, max_value=180, allow_nan=False)
    pairs = st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=200)

    @settings(max_examples=5, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "a double, b double, c double, d double")
        got = df.select(haversine_km("a", "b", "c", "d").alias("ab"), haversine_km("c", "d", "a", "b").alias("ba"),
                        haversine_km("a", "b", "a", "b").alias("aa")).collect()
        for r in got:
            assert 0.0 <= r["ab"] <= 20015.0868 and not math.isnan(r["ab"])
            assert r["ab"] == pytest.approx(r["ba"], abs=1e-9)
            assert r["aa"] == 0.0

    check()

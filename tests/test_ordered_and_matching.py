"""Bucketed order operators and the bucketed interval join equal their plain forms."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tracecarbon.operators.matching import match_points_to_trips
from tracecarbon.operators.ordered import spread_rows, with_last_marker, with_predecessor
from tracecarbon.operators.quality import overlapping_trips, point_match_profile
from tracecarbon.plans.pipeline import Pipeline

BASE = dt.datetime(2025, 9, 1)


def random_points(spark, n=3000, seed=3, people=("a", "b", "hot")):
    # Made-up points; one person holds a large share, as in real traces.
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        who = "hot" if rnd.random() < 0.4 else rnd.choice(people)
        # Many rows share a second and some repeat exactly.
        ts = BASE + dt.timedelta(seconds=rnd.randrange(0, 4 * 86400, 7))
        lat = round(rnd.uniform(48.0, 48.1), 2)
        rows.append((who, ts, lat, lat + 1.0, rnd.random() < 0.2))
    rows += rows[:50]
    return spark.createDataFrame(rows, "ID string, ts timestamp_ntz, lat double, lon double, mark boolean")


@pytest.mark.parametrize("keys,bucket", [(["ID"], 3600), (["ID"], 60), ([], 600)])
def test_with_predecessor_equals_global_lag(spark, keys, bucket):
    df = random_points(spark)
    order = ["ts", "lat", "lon"] + ([] if keys else ["ID"])
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    carry = ["lat", "lon"] + ([] if keys else ["ID"])
    plain = df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])
    ours = with_predecessor(df, keys, "ts", order[1:], carry, bucket_seconds=bucket)
    assert sorted(map(tuple, ours.select(plain.columns).collect()), key=str) == \
        sorted(map(tuple, plain.collect()), key=str)


def test_with_last_marker_equals_running_max(spark):
    df = random_points(spark, seed=5)
    w = Window.partitionBy("ID").orderBy("ts", "lat", "lon").rowsBetween(Window.unboundedPreceding, 0)
    marked = F.when(F.col("mark"), F.struct("ts", "lat", "lon"))
    plain = df.withColumn("_m", F.max(marked).over(w)).select(
        "ID", "ts", "lat", "lon", F.col("_m.ts").alias("cur_ts"), F.col("_m.lat").alias("cur_lat"))
    ours = with_last_marker(df, ["ID"], "ts", ["lat", "lon"], "mark", ["ts", "lat"], bucket_seconds=3600).select(
        "ID", "ts", "lat", "lon", "cur_ts", "cur_lat")
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def t(h, m=0):
    return BASE + dt.timedelta(hours=h, minutes=m)


def trips_and_points(spark):
    trips = spark.createDataFrame(
        [
            ("a", "K1", "Car", "Single", t(8), t(8, 10)),
            ("a", "K2", "Coach", "Multi", t(8, 10), t(8, 20)),      # shares the 08:10 boundary
            ("a", "K3", "Train", "Single", t(7), t(31)),            # spans a day of buckets
            ("b", "K9", "Plane contrail", "Single", t(-48), t(2000)),  # malformed, months long
            ("a", "K4", None, "Single", t(12), t(11)),              # ends before it starts
            ("b", "K1", "Car", "Single", t(8), t(8, 10)),           # same key, other person
            ("b", "K1", "Car", "Single", t(8), t(8, 10)),           # exact repeat
        ],
        "ID string, KEY string, Main_Mode_std string, trip_complexity string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )
    pts = spark.createDataFrame(
        [("a", t(8, 10)), ("a", t(6, 59)), ("a", t(11, 30)), ("b", t(8, 5)), ("c", t(8, 5)), ("a", t(31))],
        "ID string, local_ts timestamp_ntz",
    )
    return trips, pts


@pytest.mark.parametrize("max_trip_buckets", [336, 6])
@pytest.mark.parametrize("broadcast_max_rows", [None, 10_000])
@pytest.mark.parametrize("bucket", [3600, 900])
def test_bucketed_interval_join_equals_plain_join(spark, broadcast_max_rows, bucket, max_trip_buckets):
    trips, pts = trips_and_points(spark)
    plain = pts.join(
        trips, (pts["ID"] == trips["ID"]) & (pts["local_ts"] >= trips["start_ts"]) & (pts["local_ts"] <= trips["end_ts"]),
        "left").select(pts["ID"], "local_ts", F.col("KEY").alias("tripkey"), "Main_Mode_std")
    ours = match_points_to_trips(pts, trips, bucket_seconds=bucket, broadcast_max_rows=broadcast_max_rows,
                                 max_trip_buckets=max_trip_buckets).select(
        "ID", "local_ts", "tripkey", "Main_Mode_std")
    got = sorted(map(tuple, ours.collect()), key=str)
    assert got == sorted(map(tuple, plain.collect()), key=str)
    # 08:10 for 'a' holds K1, K2 and K3; 'b' at 08:05 matches the repeated trip twice; 'c' has no trip.
    assert sum(1 for r in got if r[0] == "a" and r[2] in ("K1", "K2", "K3") and r[1].hour == 8) == 3
    assert sum(1 for r in got if r[0] == "b") == 3
    assert [r[2] for r in got if r[0] == "c"] == [None]


def test_trip_without_key_counts_as_a_match(spark):
    # Made-up: one short trip without a key inside a months-long one; three fixes, the last outside both.
    t = lambda day, hour: dt.datetime(2025, 9, 1) + dt.timedelta(days=day, hours=hour)
    trips = spark.createDataFrame(
        [("a", None, "Car", "Single", t(0, 8), t(0, 9)), ("a", "LONG", "Train", "Single", t(0, 0), t(60, 0))],
        "ID string, KEY string, Main_Mode_std string, trip_complexity string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    fixes = spark.createDataFrame([("a", t(0, 8)), ("a", t(1, 8)), ("a", t(90, 0))], "ID string, local_ts timestamp_ntz")
    both = match_points_to_trips(fixes, trips)
    assert sorted((r["local_ts"], str(r["Main_Mode_std"])) for r in both.collect()) == [
        (t(0, 8), "Car"), (t(0, 8), "Train"), (t(1, 8), "Train"), (t(90, 0), "None")]
    only_short = point_match_profile(fixes, trips.filter("KEY IS NULL")).first()
    assert (only_short["n_points"], only_short["n_unmatched"], only_short["n_single"], only_short["n_multi"]) == (3, 2, 1, 0)


def test_overlaps_of_a_trip_with_a_mistyped_end_year(spark):
    # Made-up trips: A and B touch at 09:00, C starts later; X and Y end in the year 9999.
    t = lambda hour: dt.datetime(2025, 9, 1, hour)
    never = dt.datetime(9999, 12, 31)
    rows = [("a", "A", t(8), t(9)), ("a", "B", t(9), t(10)), ("a", "C", t(12), t(13)),
            ("a", "X", t(9), never), ("a", "Y", t(11), never), ("b", "A", t(8), t(9))]
    trips = spark.createDataFrame(rows, "ID string, KEY string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    want = sorted((i, k, m) for i, k, s, e in rows for j, m, u, v in rows if i == j and k < m and s <= v and u <= e)
    assert sorted((r["ID"], r["KEY_a"], r["KEY_b"]) for r in overlapping_trips(trips).collect()) == want


def test_match_counts_do_not_depend_on_the_join(spark, sf001):
    pl = Pipeline.from_folder(spark, sf001)
    sent, dealt = (sorted(point_match_profile(pl.valid_points, pl.trip_intervals, broadcast_max_rows=n, max_trip_buckets=2).collect())
                   for n in (10**6, None))
    assert sent == dealt and len(sent) > 5


def test_repeated_fixes_are_dealt_out_by_number(spark):
    # Made-up fixes, each twice: tasks grow in number, not in size.
    df = spark.range(40_000).select((F.col("id") % 20_000).alias("id"))
    spread = spread_rows(df, "id", rows_per_task=1000)
    tasks = spread.groupBy(F.spark_partition_id().alias("t")).agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids")).collect()
    assert len(tasks) == 40 and max(r["n"] for r in tasks) < 1500
    assert sum(r["ids"] for r in tasks) == 20_000

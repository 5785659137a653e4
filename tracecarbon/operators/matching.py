"""Stage four: attach GPS points to the declared trips whose interval holds them.

A point matches every trip of its person with ``start_ts <= local_ts <=
end_ts``; unmatched points are kept once with NULL trip fields (a left
interval join).  Spark has no range-join strategy, so the join key is
refined with time buckets: each trip is exploded into the buckets its
interval covers, each point carries its own single bucket, and the equi-join
on ``(ID, bucket)`` keeps the range test as a residual.  This

* spreads one person's points over many join keys (one per bucket), so a
  person holding a large share of all fixes does not land in one task, and
* tests each point only against trips active in its bucket, instead of
  against all trips of its person.

Because a point has exactly one bucket, no match is produced twice and the
rows equal those of the plain interval join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.operators.ordered import spread_rows, time_bucket

MATCHED_COLUMNS: tuple[str, ...] = (
    "ID", "tripkey", "local_ts", "lat", "lon", "speed", "valid", "trip_complexity", "Main_Mode_std",
)

# Upper bound on exploded trip-bucket rows that may be broadcast to every
# executor (about 100 bytes each, so about 100 MB); larger trip tables are
# shuffle-joined on (ID, bucket).
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


# Trips covering more buckets than this (two weeks of hours) are matched by a
# separate range join on ID instead of being exploded into buckets.
DEFAULT_MAX_TRIP_BUCKETS = 14 * 24


def _span(bucket_seconds: int):
    return time_bucket("end_ts", bucket_seconds) - time_bucket("start_ts", bucket_seconds) + 1


def trip_buckets(intervals: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """One row per (trip, time bucket its interval touches).

    Trips ending before they start cannot hold any point and are dropped
    here, before ``sequence`` is evaluated.
    """
    start_b = time_bucket("start_ts", bucket_seconds)
    end_b = time_bucket("end_ts", bucket_seconds)
    return intervals.filter(F.col("start_ts") <= F.col("end_ts")).select(
        F.col("ID").alias("_t_id"),
        F.explode(F.sequence(start_b, end_b)).alias("_t_bucket"),
        F.col("KEY").alias("tripkey"),
        "start_ts",
        "end_ts",
        "Main_Mode_std",
        "trip_complexity",
    )


# A matched trip always has a start; its KEY may be NULL.
IS_MATCHED = "start_ts IS NOT NULL"


def match_points_to_trips(
    points: DataFrame,
    intervals: DataFrame,
    bucket_seconds: int = 3600,
    broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS,
    max_trip_buckets: int = DEFAULT_MAX_TRIP_BUCKETS,
) -> DataFrame:
    """Left interval join of valid points to trip intervals (see module doc).

    ``points`` needs ``ID, local_ts`` plus any columns to keep; ``intervals``
    needs ``ID, KEY, start_ts, end_ts, Main_Mode_std, trip_complexity``.  The
    result has the point's columns plus ``tripkey, start_ts, end_ts,
    Main_Mode_std, trip_complexity`` (NULL when unmatched).

    One small aggregate over the trips gives the size of the exploded bucket
    table and the number of very long trips.  When ``broadcast_max_rows`` is
    set and the bucket table holds at most that many rows it is broadcast, so
    the points are never shuffled; otherwise both sides are shuffled on
    ``(ID, bucket)`` and adaptive execution handles skew.  Trips spanning more
    than ``max_trip_buckets`` buckets (malformed or multi-day intervals) are
    not exploded: they are matched by a range join on ID and merged so that
    every point row still appears once per matching trip, or once unmatched.
    """
    ordered = intervals.filter(F.col("start_ts") <= F.col("end_ts"))
    span = _span(bucket_seconds)
    is_long = span > max_trip_buckets
    sizes = ordered.agg(
        F.coalesce(F.sum(F.when(~is_long, span)), F.lit(0)).alias("rows"),
        F.count_if(is_long).alias("long"),
    ).first()
    buckets = trip_buckets(ordered.filter(~is_long), bucket_seconds)
    fits = broadcast_max_rows is not None and sizes["rows"] <= broadcast_max_rows
    buckets = F.broadcast(buckets) if fits else buckets.hint("merge")
    p = points.withColumn("_p_bucket", time_bucket("local_ts", bucket_seconds))
    cond = (
        (p["ID"] == buckets["_t_id"])
        & (p["_p_bucket"] == buckets["_t_bucket"])
        & (p["local_ts"] >= buckets["start_ts"])
        & (p["local_ts"] <= buckets["end_ts"])
    )
    short = p.join(buckets, cond, "left").drop("_p_bucket", "_t_id", "_t_bucket")
    if sizes["long"] == 0:
        return short

    long_trips = ordered.filter(is_long).select(
        F.col("ID").alias("_l_id"), F.col("KEY").alias("_l_key"), F.col("start_ts").alias("_l_start"),
        F.col("end_ts").alias("_l_end"), F.col("Main_Mode_std").alias("_l_mode"),
        F.col("trip_complexity").alias("_l_cx"))
    fits = broadcast_max_rows is not None and sizes["long"] <= broadcast_max_rows
    long_trips = F.broadcast(long_trips) if fits else long_trips.hint("merge")

    def in_long(df: DataFrame):
        return ((df["ID"] == F.col("_l_id")) & (df["local_ts"] >= F.col("_l_start"))
                & (df["local_ts"] <= F.col("_l_end")))

    long_matches = points.join(long_trips, in_long(points), "inner").select(
        *points.columns, F.col("_l_key").alias("tripkey"), F.col("_l_start").alias("start_ts"),
        F.col("_l_end").alias("end_ts"), F.col("_l_mode").alias("Main_Mode_std"),
        F.col("_l_cx").alias("trip_complexity"))
    no_short = short.filter(f"NOT ({IS_MATCHED})")
    unmatched = no_short.join(long_trips, in_long(no_short), "left_anti")
    columns = short.columns
    return (short.filter(IS_MATCHED).unionByName(long_matches.select(*columns))
            .unionByName(unmatched.select(*columns)))


def project_matched_points(joined: DataFrame) -> DataFrame:
    """Narrow a match result to the nine columns of the matched-point dataset."""
    return joined.select(*MATCHED_COLUMNS)


def gps_with_trip(valid_points: DataFrame, intervals: DataFrame, **kwargs) -> DataFrame:
    """Valid points with each containing trip, or once unmatched (nine columns)."""
    return project_matched_points(match_points_to_trips(valid_points, intervals, **kwargs))


def count_matches(
    valid_points: DataFrame, intervals: DataFrame, bucket_seconds: int = 3600,
    broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS, max_trip_buckets: int = DEFAULT_MAX_TRIP_BUCKETS,
) -> DataFrame:
    """``ID`` of every valid point row and ``m``, the number of trips holding its time.

    Each point meets one row with all trips of its person and time bucket, and
    one with the person's very long trips, so that rows stay as they are and
    nothing has to be grouped back by point.
    """
    ordered = intervals.filter(F.col("start_ts") <= F.col("end_ts"))
    span = _span(bucket_seconds)
    is_long = span > max_trip_buckets
    size = ordered.agg(F.coalesce(F.sum(F.when(is_long, 1).otherwise(span)), F.lit(0))).first()[0]
    times = F.collect_list(F.struct("start_ts", "end_ts"))
    short = trip_buckets(ordered.filter(~is_long), bucket_seconds).groupBy(
        F.col("_t_id").alias("ID"), F.col("_t_bucket").alias("_p_bucket")).agg(times.alias("_short"))
    long = ordered.filter(is_long).groupBy("ID").agg(times.alias("_long"))
    points = valid_points.select("ID", "local_ts", time_bucket("local_ts", bucket_seconds).alias("_p_bucket"))
    if broadcast_max_rows is not None and size <= broadcast_max_rows:
        short, long = F.broadcast(short), F.broadcast(long)
    else:
        points = spread_rows(points, "ID", "_p_bucket")
        short, long = short.hint("merge"), long.hint("merge")

    def holding(trips: str):
        inside = F.filter(trips, lambda t: F.col("local_ts").between(t["start_ts"], t["end_ts"]))
        return F.when(F.col(trips).isNull(), 0).otherwise(F.size(inside))

    return points.join(short, ["ID", "_p_bucket"], "left").join(long, "ID", "left").select(
        "ID", (holding("_short") + holding("_long")).alias("m"))

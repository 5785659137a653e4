"""Trajectories: previous points, segment distances and the pooled chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.functions.geo import haversine_km
from tracecarbon.operators.ordered import with_predecessor

PREDECESSOR_COLUMNS: tuple[str, ...] = (
    "ID", "tripkey", "Main_Mode_std", "trip_complexity", "local_ts", "lat", "lon",
    "prev_lat", "prev_lon", "distance_km",
)
POOLED_COLUMNS: tuple[str, ...] = (
    "ID", "local_ts", "lat", "lon", "prev_ID", "prev_lat", "prev_lon", "distance_km",
)


def trip_predecessors(
    matched: DataFrame, bucket_seconds: int = 3600, extra_cols: tuple[str, ...] = ("Main_Mode_std", "trip_complexity")
) -> DataFrame:
    """Matched points with ``prev_lat``, ``prev_lon``, ``prev_local_ts`` of the
    preceding point of their trip and ``distance_km`` from it.

    Trips are ``(ID, tripkey)`` groups ordered by ``local_ts, lat, lon``;
    rows equal in that order share coordinates and time, so ties cannot
    change the result.  The first point of a trip has NULL ``prev_*`` and
    distance.  ``extra_cols`` of the matched rows are carried along; name only
    those that are needed later (see :func:`with_predecessor`).
    """
    trips = matched.filter(F.col("tripkey").isNotNull()).select(
        "ID", "tripkey", "local_ts", "lat", "lon", *extra_cols
    )
    with_prev = with_predecessor(
        trips, keys=["ID", "tripkey"], ts_col="local_ts", tie_cols=["lat", "lon"],
        carry_cols=["lat", "lon", "local_ts"], bucket_seconds=bucket_seconds,
    )
    return with_prev.withColumn("distance_km", haversine_km("prev_lat", "prev_lon", "lat", "lon"))


def point_predecessors(matched: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """For every matched point, the previous point of its trip and the
    great-circle distance from it (see :func:`trip_predecessors`)."""
    return trip_predecessors(matched, bucket_seconds).select(*PREDECESSOR_COLUMNS)


def filter_moving_segments(segments: DataFrame) -> DataFrame:
    """Keep segments longer than zero: first and stationary points drop out."""
    return segments.filter(F.col("distance_km") > 0)


def pooled_unmatched_segments(matched: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The legacy chain of unmatched points across persons.

    All rows without a trip, of all persons together, ordered by
    ``local_ts, lat, lon, ID``; each row is linked to the preceding row,
    whoever it belongs to, and rows with a positive distance are returned.
    The global order is evaluated bucket by bucket (see
    :mod:`tracecarbon.operators.ordered`), never in one task.
    """
    unmatched = matched.filter(F.col("tripkey").isNull()).select("ID", "local_ts", "lat", "lon")
    with_prev = with_predecessor(
        unmatched, keys=[], ts_col="local_ts", tie_cols=["lat", "lon", "ID"],
        carry_cols=["ID", "lat", "lon"], bucket_seconds=bucket_seconds,
    )
    return filter_moving_segments(
        with_prev.withColumn("distance_km", haversine_km("prev_lat", "prev_lon", "lat", "lon"))
    ).select(*POOLED_COLUMNS)

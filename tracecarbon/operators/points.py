"""GPS trace rows: typing, validation and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecarbon.functions.parsing import id_from_path, strict_timestamp
from tracecarbon.operators.ordered import spread_rows
from tracecarbon.sources.files import TRACE_COLUMNS, require_columns

POINT_COLUMNS: tuple[str, ...] = (
    "ID", "source_file", "local_ts", "lat", "lon", "speed", "valid", "received_at",
)
FIX_COLUMNS: tuple[str, ...] = TRACE_COLUMNS


def trace_points(raw: DataFrame) -> DataFrame:
    """Typed points from raw trace rows; one output row per input row.

    The person ID comes from the trace file name; ``local_ts`` is the strict
    parse of ``LOCAL_DATETIME`` (NULL when malformed); coordinates and speed
    are copied unchanged, NaN included.
    """
    require_columns(raw, ("source_file", *TRACE_COLUMNS, "received_at"), "trace rows")
    return raw.select(
        id_from_path("source_file").alias("ID"),
        "source_file",
        strict_timestamp("LOCAL_DATETIME").alias("local_ts"),
        F.col("LATITUDE").cast("double").alias("lat"),
        F.col("LONGITUDE").cast("double").alias("lon"),
        F.col("SPEED").cast("double").alias("speed"),
        F.col("VALID").cast("string").alias("valid"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def point_is_valid():
    """Column: ID and time present, coordinates in range, speed present and >= 0.

    Spark orders NaN above every number, so NaN coordinates fail the range
    tests while a NaN speed passes ``>= 0``; NULLs fail every test.
    """
    return (
        F.col("ID").isNotNull()
        & F.col("local_ts").isNotNull()
        & F.col("lat").between(-90.0, 90.0)
        & F.col("lon").between(-180.0, 180.0)
        & F.col("speed").isNotNull()
        & (F.col("speed") >= 0)
    )


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep valid points (see :func:`point_is_valid`); rows are unchanged."""
    return points.filter(point_is_valid())


def rejection_reason():
    """Column: the first validation rule a typed point breaks, or 'valid'."""
    lat, lon, speed = F.col("lat"), F.col("lon"), F.col("speed")
    return (
        F.when(F.col("ID").isNull(), "id")
        .when(F.col("local_ts").isNull(), "time")
        .when(~F.coalesce(lat.between(-90.0, 90.0), F.lit(False)), "latitude")
        .when(~F.coalesce(lon.between(-180.0, 180.0), F.lit(False)), "longitude")
        .when(speed.isNull() | (speed < 0), "speed")
        .otherwise("valid")
    )


def deduplicate_fixes(raw: DataFrame) -> DataFrame:
    """One row per distinct (file, fix) with its earliest receipt time.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, so
    malformed rows stay, once each.  Most fixes occur once, so the rows are
    dealt out first: grouping before the shuffle would hold nearly all of them.
    """
    keys = ["source_file", *TRACE_COLUMNS]
    return spread_rows(raw, *keys).groupBy(*keys).agg(F.min("received_at").alias("received_at")).select(*keys, "received_at")


def copied_trace_files(valid_points: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Pairs of trace files that share ``min_overlap`` or more of the fixes of the one with fewer.

    A fix is a distinct ``(local_ts, lat, lon)`` of a file.  Returns ``file_a``
    (first in binary order), ``file_b``, ``n_fixes_a``, ``n_fixes_b``,
    ``n_shared`` and ``overlap``.

    The smaller file of a pair misses fewer than half of its fixes in the other
    one, so that of any larger set of them at least one is shared.  Its rarest
    fixes serve as that set: only files that hold one of them are candidates,
    and a fix that many files hold brings none together.
    """
    fix = ["local_ts", "lat", "lon"]
    fixes = valid_points.select(F.col("source_file").alias("file"), *fix).distinct().checkpoint()
    sizes = fixes.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    shared = fixes.join(fixes.groupBy(*fix).agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1"), fix)
    # Fixes of no other file are the rarest; what they leave of the set comes from the shared ones.
    known = shared.groupBy("file").agg(F.count(F.lit(1)).alias("n_known")).join(sizes, "file").withColumn(
        "missing", F.col("n") - F.ceil(F.col("n") * min_overlap - 1e-9)).filter("n - n_known <= missing")
    known = known.select("file", "n", (F.col("missing") + 1 - (F.col("n") - F.col("n_known"))).alias("probes"))
    rarest = F.row_number().over(Window.partitionBy("file").orderBy("holders", *fix))
    probes = shared.join(known, "file").withColumn("rank", rarest).filter("rank <= probes").select("file", "n", *fix)
    holders = shared.join(sizes, "file").select(F.col("file").alias("other"), F.col("n").alias("n_other"), *fix)
    pairs = probes.join(holders, fix).filter("n < n_other OR (n = n_other AND file < other)").select("file", "n", "other", "n_other").distinct()
    found = (
        pairs.join(shared.select("file", *fix), "file").join(shared.select(F.col("file").alias("other"), *fix), ["other", *fix])
        .groupBy("file", "n", "other", "n_other").agg(F.count(F.lit(1)).alias("n_shared")).filter(F.col("n_shared") >= F.col("n") * min_overlap - 1e-9))
    first = F.col("file") < F.col("other")
    return found.select(
        F.least("file", "other").alias("file_a"), F.greatest("file", "other").alias("file_b"),
        F.when(first, F.col("n")).otherwise(F.col("n_other")).alias("n_fixes_a"), F.when(first, F.col("n_other")).otherwise(F.col("n")).alias("n_fixes_b"),
        "n_shared", (F.col("n_shared") / F.col("n")).alias("overlap"))

"""CO2 per event-time hour with a watermark.

The watermark follows the times of the matched fixes.  A stateful aggregation
collects the fixes of every trip and hour; once the watermark has passed the
end of the hour, that is, when fixes newer by the lateness allowance have
arrived, the hour is closed and appended to a table: the segments between its
own fixes, and its first and last fix.  Fixes that arrive after their hour has
closed are dropped (Spark compares them with the watermark of the previous
micro-batch, so the cut takes effect one batch after the watermark moves).

The segment from one hour of a trip to its next is added when the table is
read, from the last fix of the one to the first of the other, however long the
gap.  It belongs to the hour of its later fix, so every segment counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracecarbon.functions.geo import haversine_km
from tracecarbon.functions.modes import emission_factor
from tracecarbon.functions.parsing import ntz_seconds
from tracecarbon.streaming.ingest import matched_stream

_FIX = "struct<local_ts:timestamp_ntz,lat:double,lon:double>"
HOURLY_TRIP_SCHEMA = (
    "hour_start timestamp_ntz, ID string, tripkey string, Main_Mode_std string, trip_complexity string, "
    f"n_segments bigint, distance_km double, first_fix {_FIX}, last_fix {_FIX}"
)


def hourly_trip_segments(matched: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Streaming (or batch) distance within each hour of a trip, with the hour's first and last fix."""
    # Watermarks need zone-aware timestamps: the local wall-clock time is
    # mapped onto the instant with the same UTC wall clock, so hour windows
    # align with local hours whatever the session time zone.
    fixes = matched.filter(F.col("tripkey").isNotNull()).withColumn(
        "_event_ts", F.timestamp_seconds(ntz_seconds("local_ts")))
    hours = (
        fixes.withWatermark("_event_ts", lateness)
        .groupBy(F.window("_event_ts", "1 hour").alias("w"), "ID", "tripkey", "Main_Mode_std", "trip_complexity")
        .agg(F.array_sort(F.collect_set(F.struct("local_ts", "lat", "lon"))).alias("fixes"))
    )
    n_steps = F.size("fixes") - 1
    steps = F.zip_with(F.slice("fixes", F.lit(1), n_steps), F.slice("fixes", F.lit(2), n_steps),
                       lambda a, b: haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]))
    moving = F.filter(steps, lambda km: km > 0)
    hour_start = F.timestamp_add("SECOND", F.unix_seconds(F.col("w.start")),
                                 F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return hours.select(
        hour_start.alias("hour_start"), "ID", "tripkey", "Main_Mode_std", "trip_complexity",
        F.size(moving).cast("long").alias("n_segments"),
        F.aggregate(moving, F.lit(0.0), lambda total, km: total + km).alias("distance_km"),
        F.element_at("fixes", 1).alias("first_fix"), F.element_at("fixes", -1).alias("last_fix"),
    )


def start_hourly_co2(
    raw_stream: DataFrame,
    intervals: DataFrame,
    out_path: str,
    checkpoint_path: str,
    lateness: str = "2 hours",
    trigger_available_now: bool = True,
) -> StreamingQuery:
    """Append closed ``(hour, trip)`` rows to the Parquet table ``out_path``."""
    rows = hourly_trip_segments(matched_stream(raw_stream, intervals), lateness)
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", out_path).option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def trip_hours_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Segments, distance and CO2 per closed hour of each trip, the step from its hour before included."""
    # A trip has one row per hour here, so its window stays short.
    before = F.lag("last_fix").over(Window.partitionBy("ID", "tripkey").orderBy("first_fix"))
    step = F.coalesce(haversine_km("before.lat", "before.lon", "first_fix.lat", "first_fix.lon"), F.lit(0.0))
    return (
        spark.read.schema(HOURLY_TRIP_SCHEMA).parquet(out_path)
        .withColumn("before", before).withColumn("step", step)
        .select("hour_start", "ID", "tripkey", "Main_Mode_std", "trip_complexity",
                (F.col("n_segments") + (F.col("step") > 0).cast("long")).alias("n_segments"),
                (F.col("distance_km") + F.col("step")).alias("distance_km"))
        .withColumn("co2_g", F.col("distance_km") * emission_factor("Main_Mode_std"))
    )


def hourly_co2_table(spark: SparkSession, out_path: str) -> DataFrame:
    """CO2, distance, segments and trips per closed event-time hour."""
    return trip_hours_table(spark, out_path).groupBy("hour_start").agg(
        F.sum("co2_g").alias("co2_g"),
        F.sum("distance_km").alias("distance_km"),
        F.sum("n_segments").alias("n_segments"),
        F.count(F.lit(1)).alias("n_trip_hours"),
    )

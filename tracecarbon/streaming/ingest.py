"""Continuous matching of trace uploads to declared trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracecarbon.operators import matching, points

# Columns of a trace upload file (one row per fix, with the upload's path and
# receipt time), the same as the batch trace table.
RAW_TRACE_SCHEMA = (
    "source_file string, LOCAL_DATETIME string, LATITUDE double, LONGITUDE double, "
    "SPEED double, VALID string, received_at timestamp_ntz"
)


def trace_upload_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of raw trace rows from Parquet upload files landing in ``landing_dir``.

    Files are taken in arrival order, ``max_files_per_trigger`` per
    micro-batch; the schema is fixed, so no file is scanned to infer it.
    """
    return (
        spark.readStream.schema(RAW_TRACE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def matched_stream(raw_stream: DataFrame, intervals: DataFrame) -> DataFrame:
    """Parse, validate and match streaming trace rows (nine matched columns).

    The trip intervals are a static table; the stream-static left join keeps
    unmatched points once, exactly like the batch stage.
    """
    valid = points.filter_valid_points(points.trace_points(raw_stream))
    return matching.gps_with_trip(valid, intervals)


def start_trace_ingest(
    raw_stream: DataFrame,
    intervals: DataFrame,
    out_path: str,
    checkpoint_path: str,
    trigger_available_now: bool = True,
) -> StreamingQuery:
    """Append matched rows of every arriving upload to the Parquet table ``out_path``.

    Progress and the sink's commit log live in ``checkpoint_path``; a query
    restarted from it resumes after the last committed batch, so no row is
    lost or written twice.
    """
    writer = (
        matched_stream(raw_stream, intervals)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()

"""The streaming emissions state takes uploads without any usable fix."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracecarbon.plans.pipeline import Pipeline
from tracecarbon.streaming.emissions_state import EmissionsState, current_trip_emissions, process_batch


def test_first_upload_without_valid_fixes(spark, sf0001, scratch):
    intervals = Pipeline.from_folder(spark, sf0001).trip_intervals.checkpoint()
    traces = spark.read.parquet(f"{sf0001}/gps_points.parquet")
    state = EmissionsState(f"{scratch}/state-without-fixes")
    process_batch(traces.withColumn("LATITUDE", F.lit(None).cast("double")), 0, intervals, state)
    assert current_trip_emissions(spark, state).count() == 0
    process_batch(traces, 1, intervals, state)
    assert current_trip_emissions(spark, state).count() > 0

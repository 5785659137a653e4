"""Structured Streaming jobs over arriving GPS trace uploads.

* :func:`~tracecarbon.streaming.ingest.start_trace_ingest` parses, validates
  and matches each upload against the declared trips and appends the rows to
  a Parquet table (exactly once through the file sink's commit log).
* :class:`~tracecarbon.streaming.emissions_state.EmissionsState` keeps
  per-trip and per-person emissions current: each micro-batch recomputes only
  the trips (and persons) it touched and records them, keyed, in a versioned
  table; the current table is the latest version of every key.
* :func:`~tracecarbon.streaming.hourly.start_hourly_co2` aggregates CO2 per
  event-time hour with a watermark, closing each hour after a lateness
  allowance and dropping fixes that arrive later.
"""

from tracecarbon.streaming.emissions_state import (
    EmissionsState,
    current_person_emissions,
    current_trip_emissions,
    start_emissions_upsert,
)
from tracecarbon.streaming.hourly import hourly_co2_table, start_hourly_co2, trip_hours_table
from tracecarbon.streaming.ingest import RAW_TRACE_SCHEMA, start_trace_ingest, trace_upload_stream

__all__ = [
    "EmissionsState",
    "RAW_TRACE_SCHEMA",
    "current_person_emissions",
    "current_trip_emissions",
    "hourly_co2_table",
    "start_emissions_upsert",
    "start_hourly_co2",
    "start_trace_ingest",
    "trace_upload_stream",
    "trip_hours_table",
]

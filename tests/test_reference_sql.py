"""Every named query against its DuckDB reference SQL, on two data sizes."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, run_reference
from tracecarbon.plans import queries, reference_sql

# (query, reference SQL constant, columns whose order the result promises)
CASES = [
    ("clean_survey_individuals", "INDIVIDUALS_CLEAN", None),
    ("clean_survey_trips", "TRIPS_CLEAN", None),
    ("cohort_ids", "COHORT_IDS", None),
    ("standardize_trip_modes", "TRIPS_STD", None),
    ("classify_trip_complexity", "TRIPS_COMPLEXITY", None),
    ("trip_intervals", "TRIP_INTERVALS", None),
    ("read_trace_points", "TRACE_POINTS", None),
    ("valid_gps_points", "VALID_POINTS", None),
    ("gps_with_trip", "GPS_WITH_TRIP", None),
    ("point_predecessors", "POINT_PREDECESSORS", None),
    ("segment_emissions", "SEGMENT_EMISSIONS", None),
    ("pooled_unmatched_segments", "POOLED_UNMATCHED_SEGMENTS", None),
    ("trip_emissions", "TRIP_EMISSIONS", None),
    ("person_emissions", "PERSON_EMISSIONS", None),
    ("individuals_with_co2", "INDIVIDUALS_WITH_CO2", ["ID"]),
    ("individuals_with_co2_pooled", "INDIVIDUALS_WITH_CO2_POOLED", ["ID"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql_name,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference(spark, data_root, folder_name, name, sql_name, ordered):
    if not (data_root / folder_name).exists():
        pytest.skip(f"no {folder_name} tables")
    folder = str(data_root / folder_name)
    got = getattr(queries, name)(spark, folder)
    expected = run_reference(reference_sql.with_stages(getattr(reference_sql, sql_name)), folder)
    assert_same_rows(got, expected, ordered_by=ordered)

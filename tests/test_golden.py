"""A hand-worked example along the equator, where 0.01 degree of longitude is
1.111949266 km.  All rows are made up for the test."""

from __future__ import annotations

import pytest

from tracecarbon.plans.pipeline import Pipeline
from tracecarbon.sources.tables import SurveyInputs

PEOPLE = [
    # ID, GPS_RECORD, AGE, SEX, NB_CAR, NBPERS_HOUSE, WEIGHT_INDIV, DRIVING_LICENCE, NAVIGO_SUB
    ("10_1", "True", "30", "Female", "1", "2", "100.5", "Yes", None),
    ("10_2", " true", "41", "Male", None, "1", "99,5", None, "Yes"),
    ("10_3", "False", "n/a", "Male", "2", "3", "10", "No", "No"),
]
TRIP_COLS = ("ID KEY ID_Trip_Days Main_Mode Mode_1 Mode_2 Mode_3 Mode_4 Mode_5 Date_O Time_O Date_D Time_D "
             "Duration Weight_Day").split()
TRIPS = [
    ("10_1", "K1", "1", "PRIV_CAR_DRIVER", "PRIV_CAR_DRIVER", None, None, None, None,
     "2024-01-01", "08:00:00", "2024-01-01", "08:10:00", "10", "1.5"),
    ("10_1", "K2", "2", "TRAMWAY", "WALKING", "TRAMWAY", None, None, None,
     "2024-01-01", " 08:10:00 ", "2024-01-01", "08:20:00", "10.7", "2,5"),
    ("10_2", "K3", "NoTrip", None, None, None, None, None, None, None, None, None, None, None, None),
    ("10_3", "K4", "1", "BUS", "BUS", None, None, None, None,
     "2024-01-01", "08:00:00", "2024-01-01", "08:10:00", "10", "1"),
]
POINTS = [
    ("gps/10_1.csv", "2024-01-01 08:00:00", 0.0, 0.00),
    ("gps/10_1.csv", "2024-01-01 08:05:00", 0.0, 0.01),
    ("gps/10_1.csv", "2024-01-01 08:07:00", 0.0, 0.01),
    ("gps/10_1.csv", "2024-01-01 08:08:00", 91.0, 0.01),
    ("gps/10_1.csv", "2024-01-01 08:10:00", 0.0, 0.02),
    ("gps/10_1.csv", "2024-01-01 08:20:00", 0.0, 0.03),
    ("gps/10_1.csv", "2024-01-01 09:00:00", 0.0, 0.04),
    ("gps/10_2.csv", "2024-01-01 09:30:00", 0.0, 1.04),
]


@pytest.fixture(scope="module")
def pipeline(spark):
    people = spark.createDataFrame(PEOPLE, "ID string, GPS_RECORD string, AGE string, SEX string, NB_CAR string, "
                                           "NBPERS_HOUSE string, WEIGHT_INDIV string, DRIVING_LICENCE string, "
                                           "NAVIGO_SUB string")
    trips = spark.createDataFrame(TRIPS, ", ".join(f"{c} string" for c in TRIP_COLS))
    points = spark.createDataFrame(
        [(f, t, la, lo, 1.0, "SPS", None) for f, t, la, lo in POINTS],
        "source_file string, LOCAL_DATETIME string, LATITUDE double, LONGITUDE double, SPEED double, "
        "VALID string, received_at timestamp_ntz")
    return Pipeline(SurveyInputs(people, trips, points))


def test_matching_counts(pipeline):
    matched = pipeline.gps_with_trip.collect()
    assert len(matched) == 8
    assert sum(1 for r in matched if r["tripkey"] is not None) == 6


def test_trip_totals(pipeline):
    trips = {r["tripkey"]: r for r in pipeline.trip_emissions.collect()}
    assert trips["K1"]["trip_distance_km"] == pytest.approx(2.223899, abs=1e-6)
    assert trips["K1"]["trip_co2_g"] == pytest.approx(431.436315, abs=1e-6)
    assert trips["K2"]["trip_distance_km"] == pytest.approx(1.111949, abs=1e-6)
    assert trips["K2"]["trip_co2_g"] == pytest.approx(141.217557, abs=1e-6)
    assert trips["K2"]["trip_complexity"] == "Multi" and trips["K1"]["trip_complexity"] == "Single"


@pytest.mark.parametrize("pooled", [False, True])
def test_person_table(pipeline, pooled):
    table = pipeline.individuals_with_co2_pooled if pooled else pipeline.individuals_with_co2
    rows = {r["ID"]: r for r in table.collect()}
    assert list(rows) == ["10_1", "10_2"]
    p1 = rows["10_1"]
    assert p1["total_distance_km_week"] == pytest.approx(3.335848, abs=1e-6)
    assert p1["total_co2_g_week"] == pytest.approx(572.653872, abs=1e-6)
    assert p1["co2_kg_per_day"] == pytest.approx(0.081808, abs=1e-6)
    assert p1["total_trips_week"] == 2
    assert p1["avg_trip_distance_km"] == pytest.approx(1.667924, abs=1e-6)
    assert p1["co2_g_per_km"] == pytest.approx(171.666667, abs=1e-6)
    p2 = rows["10_2"]
    assert p2["total_co2_g_week"] == 0 and p2["total_trips_week"] == 0
    expected_km = 111.194927 if pooled else 0.0
    assert p2["total_distance_km_week"] == pytest.approx(expected_km, abs=1e-6)
    assert p2["avg_trip_distance_km"] == pytest.approx(expected_km, abs=1e-6)
    assert p2["NB_CAR"] == 0 and p2["DRIVING_LICENCE"] == "Unknown" and p2["WEIGHT_INDIV"] is None
    assert p1["NAVIGO_SUB"] == "No"


def test_cleaned_trip_types(pipeline):
    rows = {r["KEY"]: r for r in pipeline.trips_clean.collect()}
    assert set(rows) == {"K1", "K2"}
    assert rows["K2"]["Duration"] == 10 and rows["K2"]["Weight_Day"] is None and rows["K2"]["Time_O"] == "08:10:00"

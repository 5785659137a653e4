"""The three input tables of a survey, loaded from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracecarbon.sources.files import (
    TRACE_COLUMNS,
    read_parquet,
    read_survey_csv,
    read_traces_csv,
    require_columns,
)

PERSON_REQUIRED = ("ID", "GPS_RECORD", "AGE", "NB_CAR", "NBPERS_HOUSE", "WEIGHT_INDIV",
                   "DRIVING_LICENCE", "NAVIGO_SUB")
TRIP_REQUIRED = ("ID", "KEY", "ID_Trip_Days", "Main_Mode", "Mode_1", "Mode_2", "Mode_3",
                 "Mode_4", "Mode_5", "Date_O", "Time_O", "Date_D", "Time_D", "Duration",
                 "Weight_Day")
POINT_REQUIRED = ("source_file", *TRACE_COLUMNS, "received_at")


@dataclass(frozen=True)
class SurveyInputs:
    """Raw survey persons, survey trips and GPS trace rows.

    ``points`` holds one row per trace-file row with the file path in
    ``source_file`` (as produced by :func:`tracecarbon.sources.read_traces_csv`
    or stored as a Parquet table with the same columns).
    """

    people: DataFrame
    trips: DataFrame
    points: DataFrame

    @staticmethod
    def from_folder(spark: SparkSession, folder: str) -> "SurveyInputs":
        """Load ``survey_individuals``, ``survey_trips`` and ``gps_points`` Parquet tables."""
        folder = folder.rstrip("/")
        return SurveyInputs(
            people=people_table(spark, folder),
            trips=trips_table(spark, folder),
            points=points_table(spark, folder),
        )


def inputs_from_csv(
    spark: SparkSession, persons_csv: str, trips_csv: str, traces_glob: str
) -> SurveyInputs:
    """Raw inputs from the survey's CSV exports and one trace CSV per person.

    Survey columns are read as text by header name; every trace file must
    carry the expected header, and its path becomes ``source_file``.
    """
    return SurveyInputs(
        people=read_survey_csv(spark, persons_csv, PERSON_REQUIRED),
        trips=read_survey_csv(spark, trips_csv, TRIP_REQUIRED),
        points=read_traces_csv(spark, traces_glob),
    )


def people_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw survey persons of ``folder`` (Parquet table ``survey_individuals``)."""
    df = read_parquet(spark, f"{folder.rstrip('/')}/survey_individuals.parquet")
    return require_columns(df, PERSON_REQUIRED, "survey_individuals")


def trips_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw survey trips of ``folder`` (Parquet table ``survey_trips``)."""
    df = read_parquet(spark, f"{folder.rstrip('/')}/survey_trips.parquet")
    return require_columns(df, TRIP_REQUIRED, "survey_trips")


def points_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw GPS trace rows of ``folder`` (Parquet table ``gps_points``)."""
    df = read_parquet(spark, f"{folder.rstrip('/')}/gps_points.parquet")
    return require_columns(df, POINT_REQUIRED, "gps_points")

"""Stage one: clean survey persons and declared trips.

Filters are exact (a placeholder marker list, a
NULL check, a cohort restriction) and casts follow the strict rules of
:mod:`tracecarbon.functions.parsing`.  Every operator keeps all input columns
in input order, so unknown survey columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.functions.parsing import (
    is_true_flag,
    point_decimal,
    strict_int,
    trim_ws,
    truncated_int_or_zero,
)

PLACEHOLDER_MARKERS: tuple[str, ...] = ("NoTrip", "NoTraces")
REQUIRED_TRIP_FIELDS: tuple[str, ...] = ("Main_Mode", "Time_O", "Time_D")


def filter_tracked_individuals(
    people: DataFrame, flag_col: str = "GPS_RECORD", id_col: str = "ID"
) -> DataFrame:
    """Keep persons with a non-NULL ID whose GPS flag, trimmed, is 'true' in any case."""
    return people.filter(F.col(id_col).isNotNull() & is_true_flag(flag_col))


def normalize_individuals(people: DataFrame) -> DataFrame:
    """Type the numeric person fields and fill missing household answers.

    AGE, NB_CAR and NBPERS_HOUSE become int, WEIGHT_INDIV double; then a NULL
    NB_CAR becomes 0, DRIVING_LICENCE 'Unknown' and NAVIGO_SUB 'No'.
    """
    return people.withColumns(
        {
            "AGE": strict_int("AGE"),
            "NB_CAR": F.coalesce(strict_int("NB_CAR"), F.lit(0)),
            "NBPERS_HOUSE": strict_int("NBPERS_HOUSE"),
            "WEIGHT_INDIV": point_decimal("WEIGHT_INDIV"),
            "DRIVING_LICENCE": F.coalesce(F.col("DRIVING_LICENCE"), F.lit("Unknown")),
            "NAVIGO_SUB": F.coalesce(F.col("NAVIGO_SUB"), F.lit("No")),
        }
    )


def clean_individuals(people_raw: DataFrame) -> DataFrame:
    """Tracked persons with typed fields: :func:`filter_tracked_individuals` then
    :func:`normalize_individuals`."""
    return normalize_individuals(filter_tracked_individuals(people_raw))


def cohort_ids(people_clean: DataFrame, id_col: str = "ID") -> DataFrame:
    """Distinct IDs of the retained persons."""
    return people_clean.select(id_col).distinct()


def is_declared_trip(day_col: str = "ID_Trip_Days", markers: Sequence[str] = PLACEHOLDER_MARKERS):
    """Column: the day label is present and is not a placeholder marker."""
    return F.col(day_col).isNotNull() & ~F.col(day_col).isin(*markers)


def drop_placeholder_trips(
    trips: DataFrame, day_col: str = "ID_Trip_Days", markers: Sequence[str] = PLACEHOLDER_MARKERS
) -> DataFrame:
    """Drop rows whose day label is NULL or a placeholder marker (exact text)."""
    return trips.filter(is_declared_trip(day_col, markers))


def drop_incomplete_trips(
    trips: DataFrame, required: Sequence[str] = REQUIRED_TRIP_FIELDS
) -> DataFrame:
    """Drop rows with a NULL required field; blank text passes."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return trips.filter(cond)


def restrict_to_cohort(trips: DataFrame, people: DataFrame, id_col: str = "ID") -> DataFrame:
    """Keep trips whose ID equals, exactly, the ID of some retained person.

    A left semi join: repeated person rows never multiply trips, and the
    output has exactly the trip columns in their order.
    """
    ids = people.select(F.col(id_col).alias("_cohort_id"))
    return trips.join(ids, trips[id_col] == ids["_cohort_id"], "left_semi")


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Duration to int (truncated, unreadable gives 0), Weight_Day to double,
    clock times trimmed."""
    return trips.withColumns(
        {
            "Duration": truncated_int_or_zero("Duration"),
            "Weight_Day": point_decimal("Weight_Day"),
            "Time_O": trim_ws("Time_O"),
            "Time_D": trim_ws("Time_D"),
        }
    )


def clean_trips(trips_raw: DataFrame, people_clean: DataFrame) -> DataFrame:
    """Stage one for trips: placeholders, incomplete rows, cohort, then types."""
    kept = restrict_to_cohort(drop_incomplete_trips(drop_placeholder_trips(trips_raw)), people_clean)
    return normalize_trips(kept)

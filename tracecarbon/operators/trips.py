"""Stages two and three: mode categories, trip complexity, declared intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.functions.modes import DEFAULT_MODE_CATEGORIES, mode_category
from tracecarbon.functions.parsing import strict_timestamp

MODE_COLUMNS: tuple[str, ...] = ("Main_Mode", "Mode_1", "Mode_2", "Mode_3", "Mode_4", "Mode_5")
LEG_COLUMNS: tuple[str, ...] = ("Mode_1", "Mode_2", "Mode_3", "Mode_4", "Mode_5")


def standardize_modes(
    trips: DataFrame,
    columns: Sequence[str] = MODE_COLUMNS,
    categories: Mapping[str, str] = DEFAULT_MODE_CATEGORIES,
) -> DataFrame:
    """Append ``<col>_std``, the emission category of each mode column.

    One projection for all six columns; exact, case-sensitive lookup in a
    literal map, NULL for NULL or unknown codes.
    """
    return trips.withColumns({f"{c}_std": mode_category(c, categories) for c in columns})


def classify_trip_complexity(
    trips: DataFrame, leg_std_columns: Sequence[str] = tuple(f"{c}_std" for c in LEG_COLUMNS)
) -> DataFrame:
    """Append ``trip_complexity``: 'Multi' when the legs hold more than one
    distinct non-NULL category, else 'Single' (also when every leg is NULL)."""
    distinct_legs = F.size(F.array_distinct(F.array_compact(F.array(*leg_std_columns))))
    return trips.withColumn(
        "trip_complexity", F.when(distinct_legs > 1, F.lit("Multi")).otherwise(F.lit("Single"))
    )


def trip_intervals(trips: DataFrame, extra_cols: Sequence[str] = ("Main_Mode_std", "trip_complexity")) -> DataFrame:
    """Declared start and end of each labelled trip as TIMESTAMP_NTZ.

    ``start_ts`` is ``Date_O || ' ' || Time_O`` and ``end_ts`` the same from
    the destination fields, read with the exact pattern
    ``yyyy-MM-dd HH:mm:ss``.  Rows where either fails are dropped; an end
    before the start is kept (it later matches no point).
    """
    start = strict_timestamp(F.concat(F.col("Date_O"), F.lit(" "), F.col("Time_O")))
    end = strict_timestamp(F.concat(F.col("Date_D"), F.lit(" "), F.col("Time_D")))
    return trips.select(
        "ID", "KEY", *extra_cols,
        start.alias("start_ts"), end.alias("end_ts"),
    ).filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())

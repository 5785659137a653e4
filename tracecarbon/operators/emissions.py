"""Stage five: CO2 of segments, rolled up to trips and persons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecarbon.functions.modes import DEFAULT_EMISSION_FACTORS, emission_factor
from tracecarbon.operators.trajectory import filter_moving_segments, point_predecessors

TRIP_KEYS: tuple[str, ...] = ("ID", "tripkey", "Main_Mode_std", "trip_complexity")
PERSON_METRICS: tuple[str, ...] = (
    "total_distance_km_week",
    "total_co2_g_week",
    "co2_kg_per_week",
    "co2_kg_per_day",
    "total_trips_week",
    "avg_trip_distance_km",
    "co2_g_per_km",
)


def segment_emissions(
    predecessors: DataFrame, factors: Mapping[str, float] = DEFAULT_EMISSION_FACTORS
) -> DataFrame:
    """Moving segments priced by the trip's main-mode category (g CO2)."""
    return filter_moving_segments(predecessors).withColumn(
        "co2_g", F.col("distance_km") * emission_factor("Main_Mode_std", factors)
    )


def segments_from_matched(
    matched: DataFrame, factors: Mapping[str, float] = DEFAULT_EMISSION_FACTORS
) -> DataFrame:
    """Matched points to priced moving segments."""
    return segment_emissions(point_predecessors(matched), factors)


def trip_emissions(segments: DataFrame) -> DataFrame:
    """Distance and CO2 per ``(ID, tripkey, Main_Mode_std, trip_complexity)``.

    NULL category or complexity is a group of its own.  Partial aggregation
    collapses each task's segments before the shuffle.
    """
    return segments.groupBy(*TRIP_KEYS).agg(
        F.sum("distance_km").alias("trip_distance_km"),
        F.sum("co2_g").alias("trip_co2_g"),
    )


def person_rates(totals: DataFrame, days_per_week: int = 7) -> DataFrame:
    """Derive kg per week, kg per day and g per km from summed totals."""
    return totals.select(
        "ID",
        "total_distance_km_week",
        "total_co2_g_week",
        (F.col("total_co2_g_week") / 1000.0).alias("co2_kg_per_week"),
        (F.col("total_co2_g_week") / 1000.0 / float(days_per_week)).alias("co2_kg_per_day"),
        "total_trips_week",
        "avg_trip_distance_km",
        F.try_divide(F.col("total_co2_g_week"), F.col("total_distance_km_week")).alias("co2_g_per_km"),
    )


def person_emissions(trip_totals: DataFrame, days_per_week: int = 7) -> DataFrame:
    """Weekly totals and rates per person with at least one trip row.

    ``total_trips_week`` counts rows with a non-NULL ``tripkey``; the whole
    observed record counts as one week.
    """
    totals = trip_totals.groupBy("ID").agg(
        F.sum("trip_distance_km").alias("total_distance_km_week"),
        F.sum("trip_co2_g").alias("total_co2_g_week"),
        F.count("tripkey").alias("total_trips_week"),
        F.avg("trip_distance_km").alias("avg_trip_distance_km"),
    )
    return person_rates(totals, days_per_week)


def pooled_trip_rows(pooled_segments: DataFrame) -> DataFrame:
    """One extra trip row per person of the pooled chain: its summed distance,
    NULL trip fields and zero CO2."""
    return pooled_segments.groupBy("ID").agg(F.sum("distance_km").alias("trip_distance_km")).select(
        "ID",
        F.lit(None).cast("string").alias("tripkey"),
        F.lit(None).cast("string").alias("Main_Mode_std"),
        F.lit(None).cast("string").alias("trip_complexity"),
        "trip_distance_km",
        F.lit(0.0).alias("trip_co2_g"),
    )


def attach_person_metrics(people: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every person row with its metrics; persons without metrics get zeros.

    A left equi join on the exact ID keeps every person row (repeats
    included) and every original column in order.
    """
    m = metrics.withColumnRenamed("ID", "_m_id")
    joined = people.join(m, people["ID"] == m["_m_id"], "left")
    return joined.select(
        *[people[c] for c in people.columns],
        *[F.coalesce(F.col(c), F.lit(0).cast(metrics.schema[c].dataType)).alias(c) for c in PERSON_METRICS],
    )


def order_by_person(df: DataFrame) -> DataFrame:
    """Sort by ID in binary string order (so '10_10' precedes '10_2')."""
    return df.orderBy("ID")

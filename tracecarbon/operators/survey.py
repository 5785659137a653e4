"""Analyses of the declared trips themselves (no GPS)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecarbon.functions.parsing import seconds_between
from tracecarbon.operators.trips import LEG_COLUMNS


def intermodal_transitions(trips_clean: DataFrame, legs: Sequence[str] = LEG_COLUMNS) -> DataFrame:
    """How often one leg mode directly follows another.

    Each row yields the pairs ``(Mode_k, Mode_k+1)`` with both legs present;
    ``n_transitions`` counts pairs and ``n_trips`` counts rows holding the
    pair at least once (its first occurrence within the row).
    """
    pairs = F.array(*[F.struct(F.col(a).alias("from_mode"), F.col(b).alias("to_mode"))
                      for a, b in zip(legs[:-1], legs[1:])])
    present = F.filter(pairs, lambda p: p["from_mode"].isNotNull() & p["to_mode"].isNotNull())
    rows = trips_clean.select(present.alias("_pairs"))
    exploded = rows.select("_pairs", F.posexplode("_pairs").alias("_pos", "_p"))
    first = F.array_position(F.col("_pairs"), F.col("_p")) == F.col("_pos") + 1
    return exploded.groupBy(F.col("_p.from_mode").alias("from_mode"), F.col("_p.to_mode").alias("to_mode")).agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.count_if(first).alias("n_trips"),
    )


def weighted_trip_mode_share(trips_std: DataFrame) -> DataFrame:
    """Survey-weighted share of declared trips per main-mode category."""
    g = trips_std.filter(F.col("Weight_Day").isNotNull()).groupBy("Main_Mode_std").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("Weight_Day").alias("weighted_trips"),
    )
    return g.select("*", F.try_divide(F.col("weighted_trips"),
                                      F.sum("weighted_trips").over(Window.partitionBy())).alias("weighted_share"))


def trip_start_hour_by_mode(intervals: DataFrame) -> DataFrame:
    """Declared starts per hour of day and category, with mean declared length."""
    minutes = seconds_between(F.col("start_ts"), F.col("end_ts")) / 60.0
    return intervals.groupBy(F.hour("start_ts").alias("hour"), "Main_Mode_std").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.countDistinct("ID").alias("n_persons"),
        F.avg(minutes).alias("avg_declared_minutes"),
    )


def trips_per_person_day(intervals: DataFrame) -> DataFrame:
    """How many person-days have each number of declared timed trips."""
    per_day = intervals.groupBy("ID", F.to_date("start_ts").alias("_day")).agg(
        F.count(F.lit(1)).alias("trips_in_day"))
    return per_day.groupBy("trips_in_day").agg(F.count(F.lit(1)).alias("n_person_days"))


def od_zone_flows(trips_clean: DataFrame) -> DataFrame:
    """Origin-destination matrix of declared trips: trips, persons, weighted trips."""
    g = trips_clean.groupBy("Area_O", "Area_D").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.countDistinct("ID").alias("n_persons"),
        F.sum("Weight_Day").alias("weighted_trips"),
    )
    return g.select("*", F.coalesce(F.col("Area_O") == F.col("Area_D"), F.lit(False)).alias("same_zone"))


def daily_trip_sequence(intervals: DataFrame) -> DataFrame:
    """Each declared trip's position within its person-day and the gap since the previous one.

    The window holds one person-day of declared trips, a handful of rows.
    """
    day = F.to_date("start_ts")
    with_day = intervals.withColumn("day", day)
    w = Window.partitionBy("ID", "day").orderBy("start_ts", "end_ts", "KEY")
    whole = Window.partitionBy("ID", "day")
    gap = seconds_between(F.lag("end_ts").over(w), F.col("start_ts")) / 60.0
    return with_day.select(
        "ID", "day", "KEY", "start_ts", "end_ts",
        F.row_number().over(w).cast("int").alias("seq"),
        F.count(F.lit(1)).over(whole).alias("n_day_trips"),
        gap.alias("gap_minutes"),
    )

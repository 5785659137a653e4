"""The emissions pipeline as one lazy plan.

:class:`Pipeline` builds every intermediate table of the job from the three
raw inputs as DataFrames, without running anything; callers pick the table
they need and Catalyst prunes the rest.  Each property is built once per
instance, so related reports share the same plan objects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tracecarbon.operators import cleaning, emissions, matching, points, trajectory, trips
from tracecarbon.sources.tables import SurveyInputs


class Pipeline:
    """Lazy tables of the emissions job over one set of raw inputs.

    Points outside every trip are dropped by :attr:`individuals_with_co2`;
    :attr:`individuals_with_co2_pooled` chains them across persons (the
    legacy convention) and adds that distance to each person.
    """

    def __init__(
        self,
        inputs: SurveyInputs,
        bucket_seconds: int = 3600,
        broadcast_max_rows: int | None = matching.DEFAULT_BROADCAST_MAX_ROWS,
    ) -> None:
        self.inputs = inputs
        self.bucket_seconds = bucket_seconds
        self.broadcast_max_rows = broadcast_max_rows

    @staticmethod
    def from_folder(spark: SparkSession, folder: str, **kwargs) -> "Pipeline":
        """Pipeline over the Parquet tables of ``folder``."""
        return Pipeline(SurveyInputs.from_folder(spark, folder), **kwargs)

    # Stage one -------------------------------------------------------------
    @cached_property
    def individuals_clean(self) -> DataFrame:
        return cleaning.clean_individuals(self.inputs.people)

    @cached_property
    def cohort_ids(self) -> DataFrame:
        return cleaning.cohort_ids(self.individuals_clean)

    @cached_property
    def trips_clean(self) -> DataFrame:
        return cleaning.clean_trips(self.inputs.trips, self.individuals_clean)

    # Stages two and three --------------------------------------------------
    @cached_property
    def trips_std(self) -> DataFrame:
        return trips.standardize_modes(self.trips_clean)

    @cached_property
    def trips_complexity(self) -> DataFrame:
        return trips.classify_trip_complexity(self.trips_std)

    @cached_property
    def trip_intervals(self) -> DataFrame:
        return trips.trip_intervals(self.trips_complexity)

    # Stage four ------------------------------------------------------------
    @cached_property
    def trace_points(self) -> DataFrame:
        return points.trace_points(self.inputs.points)

    @cached_property
    def valid_points(self) -> DataFrame:
        return points.filter_valid_points(self.trace_points)

    @cached_property
    def gps_with_trip(self) -> DataFrame:
        return matching.gps_with_trip(
            self.valid_points, self.trip_intervals,
            bucket_seconds=self.bucket_seconds, broadcast_max_rows=self.broadcast_max_rows,
        )

    # Stage five ------------------------------------------------------------
    @cached_property
    def point_predecessors(self) -> DataFrame:
        return trajectory.point_predecessors(self.gps_with_trip, self.bucket_seconds)

    @cached_property
    def segments(self) -> DataFrame:
        return emissions.segment_emissions(self.point_predecessors)

    @cached_property
    def trip_emissions(self) -> DataFrame:
        return emissions.trip_emissions(self.segments)

    @cached_property
    def person_emissions(self) -> DataFrame:
        return emissions.person_emissions(self.trip_emissions)

    @cached_property
    def individuals_with_co2(self) -> DataFrame:
        return emissions.order_by_person(
            emissions.attach_person_metrics(self.individuals_clean, self.person_emissions)
        )

    @cached_property
    def pooled_segments(self) -> DataFrame:
        return trajectory.pooled_unmatched_segments(self.gps_with_trip)

    @cached_property
    def person_emissions_pooled(self) -> DataFrame:
        rows = self.trip_emissions.unionByName(emissions.pooled_trip_rows(self.pooled_segments))
        return emissions.person_emissions(rows)

    @cached_property
    def individuals_with_co2_pooled(self) -> DataFrame:
        return emissions.order_by_person(
            emissions.attach_person_metrics(self.individuals_clean, self.person_emissions_pooled)
        )


def emissions_from_matched(matched: DataFrame, people_clean: DataFrame, unmatched: str = "drop",
                           bucket_seconds: int = 3600) -> DataFrame:
    """Stage five alone: matched points and cleaned persons to the final table.

    Lets a run restart from a matched-point dataset written earlier.
    """
    segs = emissions.segment_emissions(trajectory.point_predecessors(matched, bucket_seconds))
    trip_totals = emissions.trip_emissions(segs)
    if unmatched == "pool":
        trip_totals = trip_totals.unionByName(
            emissions.pooled_trip_rows(trajectory.pooled_unmatched_segments(matched))
        )
    elif unmatched != "drop":
        raise ValueError("unmatched must be 'drop' or 'pool'")
    return emissions.order_by_person(
        emissions.attach_person_metrics(people_clean, emissions.person_emissions(trip_totals))
    )

"""The emissions job as stages that exchange datasets at fixed paths.

Each stage reads the datasets it needs, writes its result as a Parquet dataset
and can be started by itself (see ``python -m tracecarbon.plans --help``).  The
cleaning stages also read their output back and check its row count against
the count observed while writing.  Later work starts from compact columnar
files instead of re-running the plans before it.

A stage that runs again replaces its output for all readers, and a run that was
stopped midway can be repeated or continued from any stage (see
:mod:`tracecarbon.sources.files` for how versions below a path work).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracecarbon.operators import cleaning, matching, points, trips
from tracecarbon.plans.pipeline import emissions_from_matched
from tracecarbon.sources.files import (
    export_single_csv,
    export_single_parquet,
    next_version,
    read_current,
    read_parquet,
    write_and_verify,
    write_parquet,
)
from tracecarbon.sources.tables import SurveyInputs

#: Datasets of the job in the order in which they are written.
DATASETS = ("individuals_clean", "trips_clean", "trips_std", "trips_complexity", "gps_with_trip", "individuals_with_co2")


@dataclass(frozen=True)
class JobPaths:
    """Where the datasets of a job lie: ``<root>/<dataset>``."""

    root: str

    def dataset(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def export_csv(self) -> str:
        return self.dataset("individuals_with_co2_csv")


def _publish(spark: SparkSession, df: DataFrame, path: str, verify: bool = False) -> DataFrame:
    folder = next_version(spark, path)
    if verify:
        return write_and_verify(spark, df, folder)
    write_parquet(df, folder)
    return read_parquet(spark, folder)


def clean_people_stage(spark: SparkSession, people: DataFrame, out: str) -> DataFrame:
    """Stage one for persons: typed, tracked persons; written and verified."""
    return _publish(spark, cleaning.clean_individuals(people), out, verify=True)


def clean_trips_stage(spark: SparkSession, trips_raw: DataFrame, people_clean: DataFrame, out: str) -> DataFrame:
    """Stage one for trips: complete trips of the cleaned persons; written and verified."""
    return _publish(spark, cleaning.clean_trips(trips_raw, people_clean), out, verify=True)


def modes_stage(spark: SparkSession, trips_clean: DataFrame, out: str) -> DataFrame:
    """Stage two: standardized mode categories, written."""
    return _publish(spark, trips.standardize_modes(trips_clean), out)


def complexity_stage(spark: SparkSession, trips_std: DataFrame, out: str) -> DataFrame:
    """Stage three: single- or multi-mode label, written."""
    return _publish(spark, trips.classify_trip_complexity(trips_std), out)


def matching_stage(spark: SparkSession, raw_points: DataFrame, trips_complexity: DataFrame, out: str,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Stage four: valid points matched to trip intervals, nine columns, written."""
    valid = points.filter_valid_points(points.trace_points(raw_points))
    return _publish(spark, matching.gps_with_trip(valid, trips.trip_intervals(trips_complexity), bucket_seconds=bucket_seconds), out)


def emissions_stage(spark: SparkSession, matched: DataFrame, people_clean: DataFrame, out: str, out_csv: str,
                    unmatched: str = "drop") -> DataFrame:
    """Stage five: weekly distance and CO2 per person, sorted by ID, as one Parquet and one CSV file."""
    folder = next_version(spark, out)
    export_single_parquet(emissions_from_matched(matched, people_clean, unmatched), folder, ["ID"])
    exported = read_parquet(spark, folder)
    export_single_csv(exported, next_version(spark, out_csv), ["ID"])
    return exported


def run_emissions_job(
    spark: SparkSession,
    inputs: SurveyInputs,
    out_dir: str,
    unmatched: str = "drop",
    start: str = DATASETS[0],
    last: str = DATASETS[-1],
) -> dict[str, DataFrame]:
    """Raw survey and traces to weekly distance and CO2 per retained person.

    Runs the stages that write the datasets from ``start`` to ``last`` (see
    :data:`DATASETS`) below ``out_dir``; those before ``start`` are read as an
    earlier run left them.  Returns every dataset up to ``last``, read back.
    """
    paths = JobPaths(out_dir)
    build = {
        "individuals_clean": lambda done, out: clean_people_stage(spark, inputs.people, out),
        "trips_clean": lambda done, out: clean_trips_stage(spark, inputs.trips, done["individuals_clean"], out),
        "trips_std": lambda done, out: modes_stage(spark, done["trips_clean"], out),
        "trips_complexity": lambda done, out: complexity_stage(spark, done["trips_std"], out),
        "gps_with_trip": lambda done, out: matching_stage(spark, inputs.points, done["trips_complexity"], out),
        "individuals_with_co2": lambda done, out: emissions_stage(
            spark, done["gps_with_trip"], done["individuals_clean"], out, paths.export_csv, unmatched),
    }
    done: dict[str, DataFrame] = {}
    for place, name in enumerate(DATASETS[: DATASETS.index(last) + 1]):
        path = paths.dataset(name)
        done[name] = read_current(spark, path) if place < DATASETS.index(start) else build[name](done, path)
    return done

"""Start one stage of the emissions job: ``python -m tracecarbon.plans STAGE PATH...``.

Stages exchange datasets at the paths given to them.  The session comes from
the environment, such as ``spark-submit``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tracecarbon.plans import jobs
from tracecarbon.sources.files import read_current, read_survey_csv, read_traces_csv
from tracecarbon.sources.tables import PERSON_REQUIRED, TRIP_REQUIRED


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tracecarbon.plans", description="Run one stage of the emissions job.")
    stages = parser.add_subparsers(dest="stage", required=True)

    def stage(name: str, text: str, *paths: str) -> argparse.ArgumentParser:
        one = stages.add_parser(name, help=text, description=text)
        for path in paths:
            one.add_argument(path)
        return one

    stage("clean-people", "type and filter surveyed persons", "people_csv", "people_out")
    stage("clean-trips", "type and filter declared trips", "trips_csv", "people", "trips_out")
    stage("standardize-modes", "add emission categories to cleaned trips", "trips", "modes_out")
    stage("classify-trips", "label trips as single-mode or multi-mode", "modes", "labelled_out")
    stage("match-points", "attach GPS points to trips", "traces", "labelled", "matched_out")
    stage("emissions", "distance and CO2 per person, as one Parquet and one CSV file", "matched", "people", "parquet_out", "csv_out"
          ).add_argument("--unmatched", choices=("drop", "pool"), default="drop", help="what to do with points outside all trips")
    return parser


def run_stage(arguments: Sequence[str] | None = None) -> DataFrame:
    """Run the stage that the command line names and return what it wrote."""
    a = _parser().parse_args(arguments)
    spark = SparkSession.builder.appName(f"emissions: {a.stage}").getOrCreate()
    if a.stage == "clean-people":
        return jobs.clean_people_stage(spark, read_survey_csv(spark, a.people_csv, PERSON_REQUIRED), a.people_out)
    if a.stage == "clean-trips":
        return jobs.clean_trips_stage(spark, read_survey_csv(spark, a.trips_csv, TRIP_REQUIRED), read_current(spark, a.people), a.trips_out)
    if a.stage == "standardize-modes":
        return jobs.modes_stage(spark, read_current(spark, a.trips), a.modes_out)
    if a.stage == "classify-trips":
        return jobs.complexity_stage(spark, read_current(spark, a.modes), a.labelled_out)
    if a.stage == "match-points":
        return jobs.matching_stage(spark, read_traces_csv(spark, a.traces), read_current(spark, a.labelled), a.matched_out)
    return jobs.emissions_stage(spark, read_current(spark, a.matched), read_current(spark, a.people), a.parquet_out, a.csv_out, a.unmatched)


if __name__ == "__main__":
    run_stage()

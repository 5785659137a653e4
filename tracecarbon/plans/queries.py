"""Named queries: one function per report or dataset, taking ``(spark, folder)``.

``folder`` holds the raw Parquet tables ``survey_individuals``,
``survey_trips`` and ``gps_points``.  Queries that the job defines as writing
stages (cleaning, modes, complexity, matching, the final table) write their
datasets into a fresh folder under the session's shared checkpoint folder and
return the dataset read back; all other queries return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecarbon.functions.parsing import is_true_flag
from tracecarbon.operators import (
    distribution,
    emissions,
    mode_model,
    population,
    quality,
    reports,
    survey,
    trajectory,
)
from tracecarbon.operators import points as points_ops
from tracecarbon.operators import trips as trips_ops

from tracecarbon.plans.jobs import clean_people_stage, run_emissions_job
from tracecarbon.plans.pipeline import Pipeline
from tracecarbon.sources.files import new_run_dir
from tracecarbon.sources.tables import SurveyInputs, people_table


def _pipeline(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline.from_folder(spark, folder)


def _written(spark: SparkSession, folder: str, last: str, **options) -> DataFrame:
    """Run the job's stages up to the dataset ``last`` in a folder of their own."""
    return run_emissions_job(spark, SurveyInputs.from_folder(spark, folder), new_run_dir(spark, last), last=last, **options)[last]


# Stage one ---------------------------------------------------------------

def clean_survey_individuals(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked persons with typed numeric fields, written and verified."""
    return clean_people_stage(spark, people_table(spark, folder), new_run_dir(spark, "individuals_clean"))


def clean_survey_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Declared, complete trips of tracked persons, typed, written and verified."""
    return _written(spark, folder, "trips_clean")


def cohort_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct IDs of the persons retained for GPS analysis."""
    return _pipeline(spark, folder).cohort_ids


# Stages two and three ----------------------------------------------------

def standardize_trip_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips with the emission category of each mode, written."""
    return _written(spark, folder, "trips_std")


def classify_trip_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized trips labelled single- or multi-mode, written."""
    return _written(spark, folder, "trips_complexity")


def trip_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Declared start and end timestamps of each readable labelled trip."""
    return _pipeline(spark, folder).trip_intervals


# Stage four --------------------------------------------------------------

def read_trace_points(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trace points with the person ID taken from the file name."""
    return _pipeline(spark, folder).trace_points


def valid_gps_points(spark: SparkSession, folder: str) -> DataFrame:
    """Trace points with a person, a readable time, coordinates in range and a speed."""
    return _pipeline(spark, folder).valid_points


def gps_with_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Stages one to four with every dataset written; the matched points read back."""
    return _written(spark, folder, "gps_with_trip")


# Stage five --------------------------------------------------------------

def point_predecessors(spark: SparkSession, folder: str) -> DataFrame:
    """Every matched point with the previous point of its trip and the distance."""
    return _pipeline(spark, folder).point_predecessors


def segment_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Moving segments with distance and CO2 priced by the trip's main mode."""
    return _pipeline(spark, folder).segments


def pooled_unmatched_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched points chained across persons in time order, moving links only."""
    return _pipeline(spark, folder).pooled_segments


def trip_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and CO2 of each trip with a moving segment."""
    return _pipeline(spark, folder).trip_emissions


def person_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly totals and rates per person with a moving trip."""
    return _pipeline(spark, folder).person_emissions


def individuals_with_co2(spark: SparkSession, folder: str) -> DataFrame:
    """The full job: every stage written, the final table exported as one
    Parquet and one CSV file, returned sorted by ID."""
    return _written(spark, folder, "individuals_with_co2").orderBy("ID")


def individuals_with_co2_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """The full job with unmatched points chained across persons (legacy
    convention): stages written, result exported, returned sorted by ID."""
    return _written(spark, folder, "individuals_with_co2", unmatched="pool").orderBy("ID")


# Retention and data quality ------------------------------------------------

def individual_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyed persons kept and removed by the GPS filter."""
    pl = _pipeline(spark, folder)
    kept = F.col("ID").isNotNull() & is_true_flag("GPS_RECORD")
    return quality.individual_retention(pl.inputs.people, kept)


def trip_retention_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows left after each cleaning filter, in order."""
    pl = _pipeline(spark, folder)
    return quality.trip_retention_funnel(pl.inputs.trips, pl.individuals_clean)


def raw_mode_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips per raw main-mode code."""
    return quality.raw_mode_distribution(_pipeline(spark, folder).trips_clean)


def top_raw_modes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw main-mode codes among cleaned trips."""
    dist = quality.raw_mode_distribution(_pipeline(spark, folder).trips_clean)
    return reports.top_k(dist, [F.col("n_trips").desc(), F.col("Main_Mode").asc()],
                         ["Main_Mode", "n_trips"], 10)


def match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of matched-point rows that carry a trip."""
    return quality.match_coverage(_pipeline(spark, folder).gps_with_trip)


def inspect_gps_with_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Schema and size profile of the written matched-point dataset."""
    return quality.profile_table(gps_with_trip(spark, folder))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every intermediate and final dataset of the emissions job.

    The job runs once.  Counts of written datasets come from their files, and
    one pass over the moving segments counts segments, trips and persons.
    """
    inputs = SurveyInputs.from_folder(spark, folder)
    written = run_emissions_job(spark, inputs, new_run_dir(spark, "stage-counts"))
    segs = emissions.segment_emissions(trajectory.point_predecessors(written["gps_with_trip"]))
    return quality.stage_row_counts({
        "individuals_raw": inputs.people,
        "trips_raw": inputs.trips,
        "trip_intervals": trips_ops.trip_intervals(written["trips_complexity"]),
        "gps_raw": inputs.points,
        "gps_valid": points_ops.filter_valid_points(points_ops.trace_points(inputs.points)),
        **written,
    }).unionByName(quality.segment_row_counts(segs))


def survey_column_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, distinct values and cast failures of every survey column."""
    inputs = SurveyInputs.from_folder(spark, folder)
    return quality.survey_column_quality(inputs.people, inputs.trips)


def main_mode_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each cleaned trip's main mode appears among its legs."""
    return quality.main_mode_consistency(_pipeline(spark, folder).trips_clean)


def person_day_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per retained person, how survey days were reported."""
    pl = _pipeline(spark, folder)
    return quality.person_day_status(pl.inputs.trips, pl.cohort_ids)


def gps_rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Trace rows per first broken validation rule."""
    return quality.gps_rejection_reasons(_pipeline(spark, folder).trace_points)


def gps_valid_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and valid points per device fix-quality flag."""
    return quality.gps_valid_flag_summary(_pipeline(spark, folder).trace_points)


def trace_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Span and density of each person's valid trace."""
    return quality.trace_coverage(_pipeline(spark, folder).valid_points)


def late_gps_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes received more than six hours after they were recorded, per person."""
    return quality.late_gps_uploads(_pipeline(spark, folder).trace_points)


def duplicate_gps_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats and re-uploaded fixes per trace file."""
    return quality.duplicate_gps_fixes(SurveyInputs.from_folder(spark, folder).points)


def deduplicated_gps_points(spark: SparkSession, folder: str) -> DataFrame:
    """The trace table with every repeated fix kept once, at its first receipt."""
    return points_ops.deduplicate_fixes(SurveyInputs.from_folder(spark, folder).points)


def orphan_trace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trace IDs that are not retained survey persons."""
    pl = _pipeline(spark, folder)
    return quality.orphan_trace_files(pl.trace_points, pl.cohort_ids, pl.inputs.people)


def gps_persons_without_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Retained persons without any valid GPS point."""
    pl = _pipeline(spark, folder)
    return quality.gps_persons_without_traces(pl.cohort_ids, pl.valid_points, pl.trips_clean)


def gps_sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods over 30 minutes without a valid fix, per person."""
    return quality.gps_sampling_gaps(_pipeline(spark, folder).valid_points)


def point_match_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, valid points matching no, one or several trips."""
    pl = _pipeline(spark, folder)
    return quality.point_match_profile(pl.valid_points, pl.trip_intervals)


def overlapping_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of one person's declared trips whose intervals intersect."""
    return quality.overlapping_trips(_pipeline(spark, folder).trip_intervals)


def declared_vs_observed_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Declared trip times against first and last matched GPS point."""
    pl = _pipeline(spark, folder)
    return quality.declared_vs_observed_duration(pl.trip_intervals, pl.gps_with_trip)


def trip_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Points, elapsed time, distance and speeds per matched trip."""
    pl = _pipeline(spark, folder)
    return quality.trip_speed_profile(trajectory.trip_predecessors(pl.gps_with_trip, extra_cols=("speed",)))


def implausible_speed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Moving segments faster than 300 km/h or with no elapsed time."""
    pl = _pipeline(spark, folder)
    return quality.implausible_speed_segments(trajectory.trip_predecessors(pl.gps_with_trip, extra_cols=("Main_Mode_std",)))


def trips_without_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Timed trips that produce no moving segment."""
    pl = _pipeline(spark, folder)
    return quality.trips_without_movement(pl.trip_intervals, pl.gps_with_trip, pl.segments)


def trip_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """First and last GPS position of each matched trip."""
    return quality.trip_endpoints(_pipeline(spark, folder).gps_with_trip)


# Emission reports ----------------------------------------------------------

def population_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and total weekly CO2 over all retained persons."""
    return reports.population_summary(_pipeline(spark, folder).individuals_with_co2)


def emissions_by_car_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekly CO2 and persons per household car count."""
    return reports.emissions_by_car_ownership(_pipeline(spark, folder).individuals_with_co2)


def emissions_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekly CO2 and persons per SEX answer."""
    return reports.emissions_by_sex(_pipeline(spark, folder).individuals_with_co2)


def top_emitters(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest weekly emitters."""
    return reports.top_emitters(_pipeline(spark, folder).individuals_with_co2)


def emissions_by_mode_category(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, distance and CO2 per main-mode category with shares."""
    return reports.emissions_by_mode_category(_pipeline(spark, folder).trip_emissions)


def emissions_by_trip_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Single- versus multi-mode trips: counts, distance and CO2."""
    return reports.emissions_by_trip_complexity(_pipeline(spark, folder).trip_emissions)


def emissions_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekly CO2 and distance per ten-year age band."""
    return reports.emissions_by_age_band(_pipeline(spark, folder).individuals_with_co2)


def emissions_by_household_size(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekly CO2 and trips per household size."""
    return reports.emissions_by_household_size(_pipeline(spark, folder).individuals_with_co2)


def emissions_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekly CO2 and distance per occupation category."""
    return reports.emissions_by_occupation(_pipeline(spark, folder).individuals_with_co2)


def emissions_by_licence_and_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weekly CO2 per driving licence and transit pass."""
    return reports.emissions_by_licence_and_pass(_pipeline(spark, folder).individuals_with_co2)


def weighted_population_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Survey-weighted population estimate of weekly CO2."""
    return reports.weighted_population_emissions(_pipeline(spark, folder).individuals_with_co2)


def emission_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-count groups of persons by weekly CO2."""
    return distribution.equal_count_groups(_pipeline(spark, folder).individuals_with_co2, "co2_kg_per_week",
                                           label="co2_kg_week")


def emission_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Gini coefficient and top-tenth share of weekly CO2."""
    return distribution.inequality(_pipeline(spark, folder).individuals_with_co2, "co2_kg_per_week")


def car_dependency_by_car_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Share of declared trips by car per household car count."""
    pl = _pipeline(spark, folder)
    return reports.car_dependency_by_car_ownership(pl.trips_std, pl.individuals_clean)


def person_mode_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, the share of GPS distance per main-mode category."""
    return reports.person_mode_mix(_pipeline(spark, folder).trip_emissions)


def trip_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and CO2 per GPS trip-distance band."""
    return reports.trip_distance_histogram(_pipeline(spark, folder).trip_emissions)


def daily_person_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and CO2 per person and calendar day."""
    return reports.daily_person_emissions(_pipeline(spark, folder).segments)


def hourly_distance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and CO2 per hour of day and main-mode category."""
    return reports.hourly_distance_profile(_pipeline(spark, folder).segments)


def unmatched_policy_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, the distance added by chaining unmatched points across persons."""
    pl = _pipeline(spark, folder)
    return reports.unmatched_policy_difference(pl.individuals_with_co2, pl.individuals_with_co2_pooled)


def approx_speed_quantiles_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate device-speed percentiles of matched points per category."""
    m = _pipeline(spark, folder).gps_with_trip
    pts = m.filter(F.col("tripkey").isNotNull() & ~F.isnan("speed"))
    return distribution.approx_quantiles(pts, ["Main_Mode_std"], "speed", [0.5, 0.9, 0.99],
                                         ["speed_p50", "speed_p90", "speed_p99"], "n_points")


def approx_trip_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate trip-distance quartiles and 95th percentile per category."""
    return distribution.approx_quantiles(
        _pipeline(spark, folder).trip_emissions, ["Main_Mode_std"], "trip_distance_km",
        [0.25, 0.5, 0.75, 0.95], ["km_p25", "km_p50", "km_p75", "km_p95"], "n_trips")


# Declared trips ------------------------------------------------------------

def intermodal_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often one leg mode follows another."""
    return survey.intermodal_transitions(_pipeline(spark, folder).trips_clean)


def weighted_trip_mode_share(spark: SparkSession, folder: str) -> DataFrame:
    """Survey-weighted share of declared trips per category."""
    return survey.weighted_trip_mode_share(_pipeline(spark, folder).trips_std)


def trip_start_hour_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Declared trip starts per hour of day and category."""
    return survey.trip_start_hour_by_mode(_pipeline(spark, folder).trip_intervals)


def trips_per_person_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of declared trips per person-day."""
    return survey.trips_per_person_day(_pipeline(spark, folder).trip_intervals)


def od_zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination matrix of cleaned trips."""
    return survey.od_zone_flows(_pipeline(spark, folder).trips_clean)


def daily_trip_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Order of declared trips within each person-day and the gaps between them."""
    return survey.daily_trip_sequence(_pipeline(spark, folder).trip_intervals)


# Places --------------------------------------------------------------------


def mode_from_gps_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Main-mode category predicted from GPS features for held-out persons."""
    pl = _pipeline(spark, folder)
    return mode_model.mode_from_gps(pl.gps_with_trip, pl.trip_emissions)


def trip_mode_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Which main-mode categories the GPS classifier confuses, on held-out persons."""
    pl = _pipeline(spark, folder)
    return mode_model.confusion_matrix(mode_model.mode_from_gps(pl.gps_with_trip, pl.trip_emissions))


# Traces beside the diary ------------------------------------------------------


def copied_trace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trace files that hold at least half of another file's fixes."""
    return points_ops.copied_trace_files(_pipeline(spark, folder).valid_points)


# Everyone surveyed ------------------------------------------------------------

def calibrated_person_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of tracked persons, fitted to the traits of everyone surveyed."""
    return population.calibrated_person_weights(people_table(spark, folder))


def emissions_for_untracked_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly CO2 of every surveyed person, estimated from survey answers and declared trips."""
    pl = _pipeline(spark, folder)
    traced = pl.valid_points.select("ID").distinct()
    observed = _written(spark, folder, "individuals_with_co2").join(traced, "ID", "left_semi").select("ID", "co2_kg_per_week")
    return population.emissions_for_untracked_persons(pl.inputs.people, pl.inputs.trips, observed)

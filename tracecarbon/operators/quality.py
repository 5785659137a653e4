"""Data-quality, retention and coverage reports.

Each report is one aggregate over its input (several counts in one pass),
reshaped into rows where the report is a list of steps or columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecarbon.functions.geo import haversine_km
from tracecarbon.functions.parsing import (
    ntz_micros,
    point_decimal,
    seconds_between,
    strict_int,
    trim_ws,
)
from tracecarbon.operators.cleaning import PLACEHOLDER_MARKERS, is_declared_trip
from tracecarbon.operators.matching import DEFAULT_MAX_TRIP_BUCKETS, count_matches
from tracecarbon.operators.ordered import time_bucket
from tracecarbon.operators.points import FIX_COLUMNS, point_is_valid, rejection_reason


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part * 100.0, whole)


# Retention ---------------------------------------------------------------

def individual_retention(people_raw: DataFrame, kept_condition: Column) -> DataFrame:
    """Persons before and after the GPS filter, removed count and percent."""
    g = people_raw.agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count_if(kept_condition).alias("n_after"),
    )
    return g.select(
        "n_before", "n_after",
        (F.col("n_before") - F.col("n_after")).alias("n_removed"),
        _pct(F.col("n_before") - F.col("n_after"), F.col("n_before")).alias("pct_removed"),
    )


def trip_retention_funnel(trips_raw: DataFrame, people_clean: DataFrame) -> DataFrame:
    """Rows left after each cleaning filter, applied cumulatively, in one pass.

    The cohort test becomes a flag through a left join to the distinct
    retained IDs, so every step is a conditional count of the same scan.
    """
    ids = people_clean.select(F.col("ID").alias("_c_id")).distinct()
    flagged = trips_raw.join(ids, trips_raw["ID"] == ids["_c_id"], "left")
    s1 = is_declared_trip()
    s2 = s1 & F.col("Main_Mode").isNotNull()
    s3 = s2 & F.col("Time_O").isNotNull() & F.col("Time_D").isNotNull()
    s4 = s3 & F.col("_c_id").isNotNull()
    g = flagged.agg(
        F.count(F.lit(1)).alias("n0"), F.count_if(s1).alias("n1"), F.count_if(s2).alias("n2"),
        F.count_if(s3).alias("n3"), F.count_if(s4).alias("n4"),
    )
    steps = F.array(
        *[
            F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name"),
                     F.col(f"n{i}").alias("n_rows"),
                     (F.col(f"n{i - 1}") - F.col(f"n{i}") if i else F.lit(0).cast("long")).alias("n_removed"))
            for i, name in enumerate(["raw", "placeholders", "main_mode", "times", "cohort"])
        ]
    )
    rows = g.select(F.inline(steps), "n0")
    return rows.select("step", "step_name", "n_rows", "n_removed",
                       _pct(F.col("n_rows"), F.col("n0")).alias("pct_kept"))


def raw_mode_distribution(trips_clean: DataFrame) -> DataFrame:
    """Cleaned trips per exact raw main-mode text."""
    return trips_clean.groupBy("Main_Mode").agg(F.count(F.lit(1)).alias("n_trips"))


def match_coverage(matched: DataFrame) -> DataFrame:
    """Matched-point rows, rows carrying a trip and their percentage."""
    g = matched.agg(F.count(F.lit(1)).alias("n_rows"), F.count("tripkey").alias("n_with_trip"))
    return g.select("n_rows", "n_with_trip",
                    _pct(F.col("n_with_trip"), F.col("n_rows")).alias("pct_with_trip"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, short type name, plus the
    table's row and column counts."""
    fields = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(F.array(*fields)), "n_rows",
                          F.lit(len(df.columns)).alias("n_columns"))


def stage_row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named stage as ``(stage, n_rows)``."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_row_counts(segments: DataFrame) -> DataFrame:
    """Numbers of moving segments, of trips and of persons that have any, as ``(stage, n_rows)``."""
    per_trip = segments.groupBy("ID", "tripkey", "Main_Mode_std", "trip_complexity").agg(F.count(F.lit(1)).alias("n"))
    per_person = per_trip.groupBy("ID").agg(F.sum("n").alias("segments"), F.count(F.lit(1)).alias("trips"))
    totals = per_person.agg(F.coalesce(F.sum("segments"), F.lit(0)).alias("segments"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
                            F.count(F.lit(1)).alias("persons"))
    return totals.select(F.inline(F.array(*(
        F.struct(F.lit(stage).alias("stage"), F.col(c).alias("n_rows"))
        for stage, c in (("segments", "segments"), ("trip_emissions", "trips"), ("person_emissions", "persons"))))))


# Matching and trips ------------------------------------------------------

def point_match_profile(valid_points: DataFrame, intervals: DataFrame, **kwargs) -> DataFrame:
    """Per person, valid point rows matching no trip, exactly one, or several."""
    m = F.col("m")
    g = count_matches(valid_points, intervals, **kwargs).groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_if(m == 0).alias("n_unmatched"),
        F.count_if(m == 1).alias("n_single"), F.count_if(m >= 2).alias("n_multi"),
    )
    return g.select("*", _pct(F.col("n_unmatched"), F.col("n_points")).alias("pct_unmatched"))


def overlapping_trips(intervals: DataFrame, bucket_seconds: int = 3600,
                      max_trip_buckets: int = DEFAULT_MAX_TRIP_BUCKETS) -> DataFrame:
    """Pairs of one person's trips whose closed intervals intersect.

    Candidate pairs come from an equi-join on ``(ID, time bucket)`` of the
    trips exploded into the buckets they cover, so only trips active in the
    same hour meet; a pair is kept once, in the bucket holding the later of
    the two starts (an instant both intervals contain).  Trips over more than
    ``max_trip_buckets`` buckets, such as one with a mistyped end year, are
    not exploded but compared with all trips of their person.
    """
    columns = ("ID", "KEY", "start_ts", "end_ts")
    first, last = time_bucket("start_ts", bucket_seconds), time_bucket("end_ts", bucket_seconds)
    base = intervals.filter(F.col("start_ts") <= F.col("end_ts")).select(*columns).distinct()
    is_long = last - first >= max_trip_buckets
    long, short = base.filter(is_long), base.filter(~is_long)
    in_buckets = short.select("*", F.explode(F.sequence(first, last)).alias("_b"))

    def pairs(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = (df.select(*[F.col(c).alias(f"{c}_{side}") for c in df.columns]) for df, side in ((a, "a"), (b, "b")))
        meet = ((F.col("ID_a") == F.col("ID_b")) & (F.col("KEY_a") < F.col("KEY_b"))
                & (F.col("start_ts_a") <= F.col("end_ts_b")) & (F.col("start_ts_b") <= F.col("end_ts_a")))
        return a.join(b, meet & (F.col("_b_a") == F.col("_b_b")) if "_b_a" in a.columns else meet)

    later_start = F.greatest("start_ts_a", "start_ts_b")
    kept = (
        pairs(in_buckets, in_buckets).filter(F.col("_b_a") == time_bucket(later_start, bucket_seconds)).drop("_b_a", "_b_b")
        .unionByName(pairs(long, base)).unionByName(pairs(short, long))
    )
    return kept.select(
        F.col("ID_a").alias("ID"), "KEY_a", "KEY_b",
        F.col("start_ts_a").alias("start_a"), F.col("end_ts_a").alias("end_a"),
        F.col("start_ts_b").alias("start_b"), F.col("end_ts_b").alias("end_b"),
        seconds_between(later_start, F.least("end_ts_a", "end_ts_b")).alias("overlap_seconds"),
    )


def main_mode_consistency(trips_clean: DataFrame, legs: Sequence[str] = ("Mode_1", "Mode_2", "Mode_3", "Mode_4", "Mode_5")) -> DataFrame:
    """Per raw main mode: trips, trips without legs, trips whose main mode is one of its legs."""
    no_legs = F.lit(True)
    in_legs = F.lit(False)
    for c in legs:
        no_legs = no_legs & F.col(c).isNull()
        in_legs = in_legs | F.coalesce(F.col(c) == F.col("Main_Mode"), F.lit(False))
    g = trips_clean.groupBy("Main_Mode").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(no_legs).alias("n_no_legs"),
        F.count_if(in_legs).alias("n_main_in_legs"),
    )
    return g.select("*", (F.col("n_trips") - F.col("n_no_legs") - F.col("n_main_in_legs")).alias("n_main_missing"))


def person_day_status(trips_raw: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per retained person: declared trip rows and days, no-trip, no-trace and unlabelled rows."""
    day = F.col("ID_Trip_Days")
    declared = is_declared_trip()
    t = trips_raw.join(cohort.select(F.col("ID").alias("_c_id")),
                       trips_raw["ID"] == F.col("_c_id"), "left_semi")
    g = t.groupBy("ID").agg(
        F.count_if(declared).alias("n_trip_rows"),
        F.countDistinct(F.when(declared, day)).alias("n_trip_days"),
        F.count_if(day == PLACEHOLDER_MARKERS[0]).alias("n_notrip_rows"),
        F.count_if(day == PLACEHOLDER_MARKERS[1]).alias("n_notraces_rows"),
        F.count_if(day.isNull()).alias("n_unlabelled_rows"),
    ).withColumnRenamed("ID", "_g_id")
    joined = cohort.join(g, cohort["ID"] == g["_g_id"], "left")
    metrics = ["n_trip_rows", "n_trip_days", "n_notrip_rows", "n_notraces_rows", "n_unlabelled_rows"]
    return joined.select("ID", *[F.coalesce(F.col(m), F.lit(0).cast("long")).alias(m) for m in metrics])


# Traces ------------------------------------------------------------------

def gps_rejection_reasons(typed_points: DataFrame) -> DataFrame:
    """Rows per first broken validation rule ('valid' for kept rows) and their share."""
    g = typed_points.groupBy(rejection_reason().alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select("reason", "n_rows",
                    _pct(F.col("n_rows"), F.sum("n_rows").over(Window.partitionBy())).alias("pct_rows"))


def gps_valid_flag_summary(typed_points: DataFrame) -> DataFrame:
    """Raw and valid rows per device fix-quality flag, in one pass."""
    g = typed_points.groupBy("valid").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(point_is_valid()).alias("n_valid"),
    )
    return g.select("*", _pct(F.col("n_valid"), F.col("n_raw")).alias("pct_valid"))


def trace_coverage(valid_points: DataFrame) -> DataFrame:
    """Per person: points, first and last time, distinct days, span and density."""
    g = valid_points.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("local_ts").alias("first_ts"),
        F.max("local_ts").alias("last_ts"),
        F.countDistinct(F.to_date("local_ts")).alias("n_days"),
    )
    span = seconds_between(F.col("first_ts"), F.col("last_ts")) / 3600.0
    return g.select("*", span.alias("span_hours")).withColumn(
        "points_per_hour", F.try_divide(F.col("n_points"), F.col("span_hours")))


def late_gps_uploads(typed_points: DataFrame, threshold_hours: float = 6.0) -> DataFrame:
    """Per person: timed rows, rows received more than ``threshold_hours``
    after their fix time, their share and the worst delay."""
    delay = (ntz_micros("received_at") - ntz_micros("local_ts")) / 3.6e9
    timed = typed_points.filter(F.col("local_ts").isNotNull()).select("ID", delay.alias("delay_hours"))
    g = timed.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.col("delay_hours") > threshold_hours).alias("n_late"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
    return g.select("ID", "n_points", "n_late", _pct(F.col("n_late"), F.col("n_points")).alias("pct_late"),
                    "max_delay_hours")


def duplicate_gps_fixes(raw_points: DataFrame) -> DataFrame:
    """Per trace file: rows, exact repeats and repeated fixes (any receipt time).

    Grouping treats NULL = NULL and NaN = NaN.  Three levels of aggregation,
    each with map-side partial aggregation: whole rows, then fixes, then files.
    """
    fix = ["source_file", *FIX_COLUMNS]
    rows = raw_points.groupBy(*fix, "received_at").agg(F.count(F.lit(1)).alias("_c"))
    fixes = rows.groupBy(*fix).agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_distinct_rows"))
    files = fixes.groupBy("source_file").agg(
        F.sum("_c").alias("n_rows"),
        F.sum("_distinct_rows").alias("_distinct_rows"),
        F.count(F.lit(1)).alias("_distinct_fixes"),
    )
    return files.select(
        "source_file", "n_rows",
        (F.col("n_rows") - F.col("_distinct_rows")).alias("exact_repeats"),
        (F.col("n_rows") - F.col("_distinct_fixes")).alias("repeated_fixes"),
    )


def orphan_trace_files(typed_points: DataFrame, cohort: DataFrame, people_raw: DataFrame) -> DataFrame:
    """Trace IDs not among the retained persons, with raw rows and survey presence."""
    per_id = typed_points.groupBy("ID").agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = per_id.join(cohort.select(F.col("ID").alias("_c_id")), per_id["ID"] == F.col("_c_id"), "left_anti")
    surveyed = people_raw.select(F.col("ID").alias("_s_id")).filter(F.col("_s_id").isNotNull()).distinct()
    joined = orphans.join(surveyed, orphans["ID"] == surveyed["_s_id"], "left")
    return joined.select("ID", "n_rows", F.col("_s_id").isNotNull().alias("in_survey"))


def gps_persons_without_traces(cohort: DataFrame, valid_points: DataFrame, trips_clean: DataFrame) -> DataFrame:
    """Retained persons with no valid point, and their cleaned trip counts."""
    with_points = valid_points.select(F.col("ID").alias("_v_id")).distinct()
    missing = cohort.join(with_points, cohort["ID"] == with_points["_v_id"], "left_anti")
    trips_per = trips_clean.groupBy(F.col("ID").alias("_t_id")).agg(F.count(F.lit(1)).alias("n_trips"))
    joined = missing.join(trips_per, missing["ID"] == trips_per["_t_id"], "left")
    return joined.select("ID", F.coalesce(F.col("n_trips"), F.lit(0).cast("long")).alias("n_trips"))


def gps_sampling_gaps(valid_points: DataFrame, threshold_minutes: float = 30.0,
                      bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Per person, consecutive distinct fix times more than ``threshold_minutes`` apart.

    The previous time is found bucket by bucket (see
    :func:`tracecarbon.operators.ordered.with_predecessor`), so one person's
    long trace is never ordered in a single task.
    """
    from tracecarbon.operators.ordered import with_predecessor

    # The ordering operator reads its input in two branches; the compact
    # table of distinct times is checkpointed so the traces are parsed once.
    times = valid_points.select("ID", "local_ts").distinct().checkpoint()
    with_prev = with_predecessor(times, keys=["ID"], ts_col="local_ts", tie_cols=[],
                                 carry_cols=["local_ts"], bucket_seconds=bucket_seconds)
    gap = seconds_between(F.col("prev_local_ts"), F.col("local_ts")) / 60.0
    return with_prev.select(
        "ID", F.col("prev_local_ts").alias("gap_start"), F.col("local_ts").alias("gap_end"),
        gap.alias("gap_minutes"),
    ).filter(F.col("gap_minutes") > threshold_minutes)


# Survey columns ----------------------------------------------------------

# Cast rule of each typed survey column, as used by the cleaning stage.
INT_COLUMNS = ("AGE", "NB_CAR", "NBPERS_HOUSE")
POINT_DECIMAL_COLUMNS = ("WEIGHT_INDIV", "Weight_Day")
DECIMAL_NUMBER_COLUMNS = ("Duration",)


def _uncastable(c: str) -> Column | None:
    v = F.col(c).cast("string")
    if c in INT_COLUMNS:
        return F.count_if(v.isNotNull() & strict_int(v).isNull())
    if c in POINT_DECIMAL_COLUMNS or c in DECIMAL_NUMBER_COLUMNS:
        return F.count_if(v.isNotNull() & point_decimal(v).isNull())
    return None


def column_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls, blanks, distinct values and cast failures of every column of ``df``."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(df.columns):
        v = F.col(c).cast("string")
        aggs += [
            F.count_if(v.isNull()).alias(f"_null{i}"),
            F.count_if(v.isNotNull() & (trim_ws(v) == "")).alias(f"_blank{i}"),
            F.countDistinct(v).alias(f"_distinct{i}"),
        ]
        u = _uncastable(c)
        aggs.append((u if u is not None else F.lit(None).cast("long")).alias(f"_uncast{i}"))
    g = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("_n").alias("n_rows"), F.col(f"_null{i}").alias("n_null"),
                 F.col(f"_blank{i}").alias("n_blank"), F.col(f"_distinct{i}").alias("n_distinct"),
                 F.col(f"_uncast{i}").cast("long").alias("n_uncastable"))
        for i, c in enumerate(df.columns)
    ])
    return g.select(F.inline(rows))


def survey_column_quality(people_raw: DataFrame, trips_raw: DataFrame) -> DataFrame:
    """:func:`column_quality` of both survey tables."""
    return column_quality(people_raw, "survey_individuals").unionByName(
        column_quality(trips_raw, "survey_trips"))


# Trip-level GPS checks -----------------------------------------------------

def declared_vs_observed_duration(intervals: DataFrame, matched: DataFrame) -> DataFrame:
    """Declared interval against first and last matched point of each trip."""
    obs = matched.filter(F.col("tripkey").isNotNull()).groupBy("ID", "tripkey").agg(
        F.min("local_ts").alias("first_point_ts"), F.max("local_ts").alias("last_point_ts"),
        F.count(F.lit(1)).alias("n_points"))
    dec = intervals.groupBy(F.col("ID").alias("_d_id"), F.col("KEY").alias("_d_key")).agg(
        F.min("start_ts").alias("declared_start"), F.max("end_ts").alias("declared_end"))
    j = obs.join(dec, (obs["ID"] == dec["_d_id"]) & (obs["tripkey"] == dec["_d_key"]), "left")
    return j.select(
        "ID", "tripkey", "declared_start", "declared_end", "first_point_ts", "last_point_ts", "n_points",
        (seconds_between("declared_start", "declared_end") / 60.0).alias("declared_minutes"),
        (seconds_between("first_point_ts", "last_point_ts") / 60.0).alias("observed_minutes"),
    )


def trip_speed_profile(predecessors_with_speed: DataFrame) -> DataFrame:
    """Per matched trip: points, elapsed seconds, GPS distance, mean and top speed.

    Input is the predecessor table carrying each point's device ``speed``;
    one aggregate computes every column.
    """
    speed = F.col("speed")
    g = predecessors_with_speed.groupBy("ID", "tripkey").agg(
        F.count(F.lit(1)).alias("n_points"),
        seconds_between(F.min("local_ts"), F.max("local_ts")).alias("elapsed_s"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
        F.max(F.when(~F.isnan(speed), speed)).alias("max_device_speed"),
    )
    return g.select(
        "ID", "tripkey", "n_points", "elapsed_s", "distance_km",
        F.try_divide(F.col("distance_km"), F.col("elapsed_s") / 3600.0).alias("avg_speed_kmh"),
        "max_device_speed",
    )


def implausible_speed_segments(predecessors_with_time: DataFrame, limit_kmh: float = 300.0) -> DataFrame:
    """Moving segments faster than ``limit_kmh`` or with no elapsed time."""
    secs = seconds_between(F.col("prev_local_ts"), F.col("local_ts"))
    kmh = F.try_divide(F.col("distance_km"), secs / 3600.0)
    p = predecessors_with_time.filter(F.col("distance_km") > 0).select(
        "ID", "tripkey", "Main_Mode_std", F.col("prev_local_ts").alias("prev_ts"), "local_ts", "distance_km",
        kmh.alias("implied_kmh"), secs.alias("_secs"))
    return p.filter((F.col("_secs") == 0) | (F.col("implied_kmh") > limit_kmh)).drop("_secs")


def trips_without_movement(intervals: DataFrame, matched: DataFrame, segments: DataFrame) -> DataFrame:
    """Timed trips without any moving segment, with their matched point rows."""
    keys = intervals.select("ID", "KEY").distinct()
    moving = segments.select(F.col("ID").alias("_s_id"), F.col("tripkey").alias("_s_key")).distinct()
    still = keys.join(moving, (keys["ID"] == moving["_s_id"]) & (keys["KEY"] == moving["_s_key"]), "left_anti")
    counts = matched.filter(F.col("tripkey").isNotNull()).groupBy(
        F.col("ID").alias("_m_id"), F.col("tripkey").alias("_m_key")).agg(F.count(F.lit(1)).alias("n_points"))
    j = still.join(counts, (still["ID"] == counts["_m_id"]) & (still["KEY"] == counts["_m_key"]), "left")
    return j.select("ID", "KEY", F.coalesce(F.col("n_points"), F.lit(0).cast("long")).alias("n_points"))


def trip_endpoints(matched: DataFrame) -> DataFrame:
    """First and last position of each matched trip and the straight-line distance.

    First and last rows are struct minima and maxima over ``(local_ts, lat,
    lon)``, so this is a plain aggregate with partial aggregation, no window.
    """
    pt = F.struct("local_ts", "lat", "lon")
    g = matched.filter(F.col("tripkey").isNotNull()).groupBy("ID", "tripkey").agg(
        F.min(pt).alias("_s"), F.max(pt).alias("_e"))
    return g.select(
        "ID", "tripkey",
        F.col("_s.local_ts").alias("start_ts"), F.col("_s.lat").alias("start_lat"), F.col("_s.lon").alias("start_lon"),
        F.col("_e.local_ts").alias("end_ts"), F.col("_e.lat").alias("end_lat"), F.col("_e.lon").alias("end_lon"),
        haversine_km("_s.lat", "_s.lon", "_e.lat", "_e.lon").alias("crow_km"),
    )

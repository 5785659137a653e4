"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each constant is the final SELECT of one query over the stage expressions of
``sql/pipeline_stages.sql``; :func:`with_stages` prefixes those expressions.
The test suite runs them over the raw Parquet tables, registered as views
``survey_individuals``, ``survey_trips`` and ``gps_points``, and compares the
results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def stage_expressions() -> str:
    """The shared stage CTEs (without the leading WITH)."""
    return resources.files("tracecarbon.plans").joinpath("sql/pipeline_stages.sql").read_text()


def with_stages(final_select: str) -> str:
    """A complete statement: the stage CTEs followed by ``final_select``."""
    return f"WITH {stage_expressions()}\n{final_select}"


INDIVIDUALS_CLEAN = "SELECT * FROM individuals_clean"
TRIPS_CLEAN = "SELECT * FROM trips_clean"
COHORT_IDS = "SELECT ID FROM cohort"
TRIPS_STD = "SELECT * FROM trips_std"
TRIPS_COMPLEXITY = "SELECT * FROM trips_complexity"
TRIP_INTERVALS = "SELECT * FROM trip_intervals"
TRACE_POINTS = "SELECT * FROM trace_points"
VALID_POINTS = "SELECT * FROM valid_points"
GPS_WITH_TRIP = "SELECT * FROM gps_with_trip"
POINT_PREDECESSORS = """
SELECT ID, tripkey, Main_Mode_std, trip_complexity, local_ts, lat, lon, prev_lat, prev_lon, distance_km
FROM point_predecessors"""
SEGMENT_EMISSIONS = """
SELECT ID, tripkey, Main_Mode_std, trip_complexity, local_ts, lat, lon, prev_lat, prev_lon, distance_km, co2_g
FROM segments"""
POOLED_UNMATCHED_SEGMENTS = "SELECT * FROM pooled_segments"
TRIP_EMISSIONS = "SELECT * FROM trip_em"
PERSON_EMISSIONS = "SELECT * FROM person_em"
INDIVIDUALS_WITH_CO2 = "SELECT * FROM iwc ORDER BY ID"
INDIVIDUALS_WITH_CO2_POOLED = "SELECT * FROM iwc_pooled ORDER BY ID"

# Retention and quality ---------------------------------------------------

INDIVIDUAL_RETENTION = """
SELECT n_before, n_after, n_before - n_after AS n_removed,
       CASE WHEN n_before > 0 THEN 100.0 * (n_before - n_after) / n_before END AS pct_removed
FROM (SELECT count(*) AS n_before, (SELECT count(*) FROM individuals_clean) AS n_after FROM survey_individuals)"""

TRIP_RETENTION_FUNNEL = """
, flags AS (
    SELECT coalesce(ID_Trip_Days IS NOT NULL AND ID_Trip_Days NOT IN ('NoTrip', 'NoTraces'), false) AS p1,
           Main_Mode IS NOT NULL AS p2,
           Time_O IS NOT NULL AND Time_D IS NOT NULL AS p3,
           coalesce(ID IN (SELECT ID FROM cohort), false) AS p4
    FROM survey_trips
), counts AS (
    SELECT count(*) AS n0,
           count(*) FILTER (WHERE p1) AS n1,
           count(*) FILTER (WHERE p1 AND p2) AS n2,
           count(*) FILTER (WHERE p1 AND p2 AND p3) AS n3,
           count(*) FILTER (WHERE p1 AND p2 AND p3 AND p4) AS n4
    FROM flags
), steps AS (
    SELECT 0 AS step, 'raw' AS step_name, n0 AS n_rows, CAST(0 AS BIGINT) AS n_removed, n0 FROM counts
    UNION ALL SELECT 1, 'placeholders', n1, n0 - n1, n0 FROM counts
    UNION ALL SELECT 2, 'main_mode', n2, n1 - n2, n0 FROM counts
    UNION ALL SELECT 3, 'times', n3, n2 - n3, n0 FROM counts
    UNION ALL SELECT 4, 'cohort', n4, n3 - n4, n0 FROM counts
)
SELECT CAST(step AS INTEGER) AS step, step_name, n_rows, n_removed,
       CASE WHEN n0 > 0 THEN 100.0 * n_rows / n0 END AS pct_kept
FROM steps"""

RAW_MODE_DISTRIBUTION = "SELECT Main_Mode, count(*) AS n_trips FROM trips_clean GROUP BY Main_Mode"

TOP_RAW_MODES = """
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, Main_Mode) AS INTEGER) AS rank, Main_Mode, n_trips
FROM (SELECT Main_Mode, count(*) AS n_trips FROM trips_clean GROUP BY Main_Mode
      ORDER BY n_trips DESC, Main_Mode LIMIT 10)"""

MATCH_COVERAGE = """
SELECT count(*) AS n_rows, count(tripkey) AS n_with_trip,
       CASE WHEN count(*) > 0 THEN 100.0 * count(tripkey) / count(*) END AS pct_with_trip
FROM gps_with_trip"""

INSPECT_GPS_WITH_TRIP = """
SELECT CAST(position AS INTEGER) AS position, column_name, data_type,
       (SELECT count(*) FROM gps_with_trip) AS n_rows, 9 AS n_columns
FROM (VALUES (1, 'ID', 'string'), (2, 'tripkey', 'string'), (3, 'local_ts', 'timestamp_ntz'),
             (4, 'lat', 'double'), (5, 'lon', 'double'), (6, 'speed', 'double'), (7, 'valid', 'string'),
             (8, 'trip_complexity', 'string'), (9, 'Main_Mode_std', 'string'))
     AS c(position, column_name, data_type)"""

STAGE_ROW_COUNTS = """
SELECT 'individuals_raw' AS stage, (SELECT count(*) FROM survey_individuals) AS n_rows
UNION ALL SELECT 'individuals_clean', (SELECT count(*) FROM individuals_clean)
UNION ALL SELECT 'trips_raw', (SELECT count(*) FROM survey_trips)
UNION ALL SELECT 'trips_clean', (SELECT count(*) FROM trips_clean)
UNION ALL SELECT 'trips_std', (SELECT count(*) FROM trips_std)
UNION ALL SELECT 'trips_complexity', (SELECT count(*) FROM trips_complexity)
UNION ALL SELECT 'trip_intervals', (SELECT count(*) FROM trip_intervals)
UNION ALL SELECT 'gps_raw', (SELECT count(*) FROM gps_points)
UNION ALL SELECT 'gps_valid', (SELECT count(*) FROM valid_points)
UNION ALL SELECT 'gps_with_trip', (SELECT count(*) FROM gps_with_trip)
UNION ALL SELECT 'segments', (SELECT count(*) FROM segments)
UNION ALL SELECT 'trip_emissions', (SELECT count(*) FROM trip_em)
UNION ALL SELECT 'person_emissions', (SELECT count(*) FROM person_em)
UNION ALL SELECT 'individuals_with_co2', (SELECT count(*) FROM iwc)"""

MAIN_MODE_CONSISTENCY = """
SELECT Main_Mode, count(*) AS n_trips,
       count(*) FILTER (WHERE Mode_1 IS NULL AND Mode_2 IS NULL AND Mode_3 IS NULL AND Mode_4 IS NULL AND Mode_5 IS NULL) AS n_no_legs,
       count(*) FILTER (WHERE coalesce(Mode_1 = Main_Mode, false) OR coalesce(Mode_2 = Main_Mode, false)
                          OR coalesce(Mode_3 = Main_Mode, false) OR coalesce(Mode_4 = Main_Mode, false)
                          OR coalesce(Mode_5 = Main_Mode, false)) AS n_main_in_legs,
       count(*)
         - count(*) FILTER (WHERE Mode_1 IS NULL AND Mode_2 IS NULL AND Mode_3 IS NULL AND Mode_4 IS NULL AND Mode_5 IS NULL)
         - count(*) FILTER (WHERE coalesce(Mode_1 = Main_Mode, false) OR coalesce(Mode_2 = Main_Mode, false)
                          OR coalesce(Mode_3 = Main_Mode, false) OR coalesce(Mode_4 = Main_Mode, false)
                          OR coalesce(Mode_5 = Main_Mode, false)) AS n_main_missing
FROM trips_clean GROUP BY Main_Mode"""

PERSON_DAY_STATUS = """
, per AS (
    SELECT ID,
           count(*) FILTER (WHERE ID_Trip_Days IS NOT NULL AND ID_Trip_Days NOT IN ('NoTrip', 'NoTraces')) AS n_trip_rows,
           count(DISTINCT CASE WHEN ID_Trip_Days NOT IN ('NoTrip', 'NoTraces') THEN ID_Trip_Days END) AS n_trip_days,
           count(*) FILTER (WHERE ID_Trip_Days = 'NoTrip') AS n_notrip_rows,
           count(*) FILTER (WHERE ID_Trip_Days = 'NoTraces') AS n_notraces_rows,
           count(*) FILTER (WHERE ID_Trip_Days IS NULL) AS n_unlabelled_rows
    FROM survey_trips GROUP BY ID
)
SELECT c.ID, coalesce(n_trip_rows, 0) AS n_trip_rows, coalesce(n_trip_days, 0) AS n_trip_days,
       coalesce(n_notrip_rows, 0) AS n_notrip_rows, coalesce(n_notraces_rows, 0) AS n_notraces_rows,
       coalesce(n_unlabelled_rows, 0) AS n_unlabelled_rows
FROM cohort c LEFT JOIN per p ON c.ID = p.ID"""

GPS_REJECTION_REASONS = """
, r AS (
    SELECT CASE WHEN ID IS NULL THEN 'id'
                WHEN local_ts IS NULL THEN 'time'
                WHEN NOT coalesce(lat BETWEEN -90 AND 90, false) THEN 'latitude'
                WHEN NOT coalesce(lon BETWEEN -180 AND 180, false) THEN 'longitude'
                WHEN speed IS NULL OR speed < 0 THEN 'speed'
                ELSE 'valid' END AS reason
    FROM trace_points
)
SELECT reason, count(*) AS n_rows, 100.0 * count(*) / (SELECT count(*) FROM trace_points) AS pct_rows
FROM r GROUP BY reason"""

GPS_VALID_FLAG_SUMMARY = """
SELECT valid, count(*) AS n_raw,
       count(*) FILTER (WHERE ID IS NOT NULL AND local_ts IS NOT NULL AND lat BETWEEN -90 AND 90
                         AND lon BETWEEN -180 AND 180 AND speed IS NOT NULL AND speed >= 0) AS n_valid,
       100.0 * count(*) FILTER (WHERE ID IS NOT NULL AND local_ts IS NOT NULL AND lat BETWEEN -90 AND 90
                         AND lon BETWEEN -180 AND 180 AND speed IS NOT NULL AND speed >= 0) / count(*) AS pct_valid
FROM trace_points GROUP BY valid"""

TRACE_COVERAGE = """
SELECT ID, count(*) AS n_points, min(local_ts) AS first_ts, max(local_ts) AS last_ts,
       count(DISTINCT CAST(local_ts AS DATE)) AS n_days,
       date_diff('second', min(local_ts), max(local_ts)) / 3600.0 AS span_hours,
       CASE WHEN date_diff('second', min(local_ts), max(local_ts)) > 0
            THEN count(*) / (date_diff('second', min(local_ts), max(local_ts)) / 3600.0) END AS points_per_hour
FROM valid_points GROUP BY ID"""

LATE_GPS_UPLOADS = """
, d AS (SELECT ID, (epoch_us(received_at) - epoch_us(local_ts)) / 3.6e9 AS delay_hours
        FROM trace_points WHERE local_ts IS NOT NULL)
SELECT ID, count(*) AS n_points, count(*) FILTER (WHERE delay_hours > 6) AS n_late,
       100.0 * count(*) FILTER (WHERE delay_hours > 6) / count(*) AS pct_late,
       max(delay_hours) AS max_delay_hours
FROM d GROUP BY ID"""

DUPLICATE_GPS_FIXES = """
, whole AS (SELECT source_file, count(*) AS k FROM (SELECT DISTINCT * FROM gps_points) GROUP BY source_file),
  fixes AS (SELECT source_file, count(*) AS k FROM (SELECT DISTINCT source_file, LOCAL_DATETIME, LATITUDE,
            LONGITUDE, SPEED, VALID FROM gps_points) GROUP BY source_file),
  total AS (SELECT source_file, count(*) AS n_rows FROM gps_points GROUP BY source_file)
SELECT t.source_file, t.n_rows, t.n_rows - w.k AS exact_repeats, t.n_rows - f.k AS repeated_fixes
FROM total t JOIN whole w USING (source_file) JOIN fixes f USING (source_file)"""

DEDUPLICATED_GPS_POINTS = """
SELECT source_file, LOCAL_DATETIME, LATITUDE, LONGITUDE, SPEED, VALID, CAST(min(received_at) AS TIMESTAMP) AS received_at
FROM gps_points GROUP BY source_file, LOCAL_DATETIME, LATITUDE, LONGITUDE, SPEED, VALID"""

ORPHAN_TRACE_FILES = """
SELECT ID, count(*) AS n_rows,
       ID IN (SELECT ID FROM survey_individuals WHERE ID IS NOT NULL) AS in_survey
FROM trace_points
WHERE ID NOT IN (SELECT ID FROM cohort)
GROUP BY ID"""

GPS_PERSONS_WITHOUT_TRACES = """
SELECT c.ID, (SELECT count(*) FROM trips_clean t WHERE t.ID = c.ID) AS n_trips
FROM cohort c WHERE c.ID NOT IN (SELECT ID FROM valid_points)"""

GPS_SAMPLING_GAPS = """
, t AS (SELECT DISTINCT ID, local_ts FROM valid_points),
  l AS (SELECT ID, lag(local_ts) OVER (PARTITION BY ID ORDER BY local_ts) AS gap_start, local_ts AS gap_end FROM t)
SELECT ID, gap_start, gap_end, date_diff('second', gap_start, gap_end) / 60.0 AS gap_minutes
FROM l WHERE gap_start IS NOT NULL AND date_diff('second', gap_start, gap_end) / 60.0 > 30"""

POINT_MATCH_PROFILE = """
, p AS (SELECT row_number() OVER () AS rid, ID, local_ts FROM valid_points),
  m AS (SELECT p.rid, p.ID, count(t.start_ts) AS m FROM p LEFT JOIN trip_intervals t
          ON t.ID = p.ID AND p.local_ts >= t.start_ts AND p.local_ts <= t.end_ts
        GROUP BY p.rid, p.ID)
SELECT ID, count(*) AS n_points, count(*) FILTER (WHERE m = 0) AS n_unmatched,
       count(*) FILTER (WHERE m = 1) AS n_single, count(*) FILTER (WHERE m >= 2) AS n_multi,
       100.0 * count(*) FILTER (WHERE m = 0) / count(*) AS pct_unmatched
FROM m GROUP BY ID"""

OVERLAPPING_TRIPS = """
, d AS (SELECT DISTINCT ID, KEY, start_ts, end_ts FROM trip_intervals WHERE start_ts <= end_ts)
SELECT a.ID, a.KEY AS KEY_a, b.KEY AS KEY_b, a.start_ts AS start_a, a.end_ts AS end_a,
       b.start_ts AS start_b, b.end_ts AS end_b,
       date_diff('second', greatest(a.start_ts, b.start_ts), least(a.end_ts, b.end_ts)) AS overlap_seconds
FROM d a JOIN d b ON a.ID = b.ID AND a.KEY < b.KEY AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts"""

DECLARED_VS_OBSERVED_DURATION = """
, o AS (SELECT ID, tripkey, min(local_ts) AS first_point_ts, max(local_ts) AS last_point_ts, count(*) AS n_points
        FROM gps_with_trip WHERE tripkey IS NOT NULL GROUP BY ID, tripkey),
  d AS (SELECT ID, KEY, min(start_ts) AS declared_start, max(end_ts) AS declared_end FROM trip_intervals GROUP BY ID, KEY)
SELECT o.ID, o.tripkey, d.declared_start, d.declared_end, o.first_point_ts, o.last_point_ts, o.n_points,
       date_diff('second', d.declared_start, d.declared_end) / 60.0 AS declared_minutes,
       date_diff('second', o.first_point_ts, o.last_point_ts) / 60.0 AS observed_minutes
FROM o LEFT JOIN d ON o.ID = d.ID AND o.tripkey = d.KEY"""

TRIP_SPEED_PROFILE = """
, o AS (SELECT ID, tripkey, count(*) AS n_points,
               date_diff('second', min(local_ts), max(local_ts)) AS elapsed_s,
               max(CASE WHEN lower(CAST(speed AS VARCHAR)) <> 'nan' THEN speed END) AS max_device_speed
        FROM gps_with_trip WHERE tripkey IS NOT NULL GROUP BY ID, tripkey),
  d AS (SELECT ID, tripkey, sum(distance_km) AS distance_km FROM point_predecessors GROUP BY ID, tripkey)
SELECT o.ID, o.tripkey, o.n_points, o.elapsed_s, coalesce(d.distance_km, 0.0) AS distance_km,
       CASE WHEN o.elapsed_s > 0 THEN coalesce(d.distance_km, 0.0) / (o.elapsed_s / 3600.0) END AS avg_speed_kmh,
       o.max_device_speed
FROM o LEFT JOIN d ON o.ID = d.ID AND o.tripkey = d.tripkey"""

IMPLAUSIBLE_SPEED_SEGMENTS = """
, s AS (SELECT ID, tripkey, Main_Mode_std, prev_ts, local_ts, distance_km,
               date_diff('second', prev_ts, local_ts) AS secs
        FROM point_predecessors WHERE distance_km > 0)
SELECT ID, tripkey, Main_Mode_std, prev_ts, local_ts, distance_km,
       CASE WHEN secs <> 0 THEN distance_km / (secs / 3600.0) END AS implied_kmh
FROM s WHERE secs = 0 OR distance_km / (secs / 3600.0) > 300"""

TRIPS_WITHOUT_MOVEMENT = """
, k AS (SELECT DISTINCT ID, KEY FROM trip_intervals)
SELECT k.ID, k.KEY, (SELECT count(*) FROM gps_with_trip g WHERE g.ID = k.ID AND g.tripkey = k.KEY) AS n_points
FROM k WHERE NOT EXISTS (SELECT 1 FROM segments s WHERE s.ID = k.ID AND s.tripkey = k.KEY)"""

TRIP_ENDPOINTS = """
, r AS (SELECT *, row_number() OVER (PARTITION BY ID, tripkey ORDER BY local_ts, lat, lon) AS f,
               row_number() OVER (PARTITION BY ID, tripkey ORDER BY local_ts DESC, lat DESC, lon DESC) AS l
        FROM gps_with_trip WHERE tripkey IS NOT NULL),
  e AS (SELECT a.ID, a.tripkey, a.local_ts AS start_ts, a.lat AS start_lat, a.lon AS start_lon,
               b.local_ts AS end_ts, b.lat AS end_lat, b.lon AS end_lon
        FROM r a JOIN r b ON a.ID = b.ID AND a.tripkey = b.tripkey AND a.f = 1 AND b.l = 1),
  x AS (SELECT *, pow(sin(radians((end_lat - start_lat) / 2)), 2)
                 + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians((end_lon - start_lon) / 2)), 2) AS a_raw
        FROM e)
SELECT ID, tripkey, start_ts, start_lat, start_lon, end_ts, end_lat, end_lon,
       2 * 6371.0 * atan2(sqrt(least(a_raw, 1)), sqrt(1 - least(a_raw, 1))) AS crow_km
FROM x"""

# Emission reports --------------------------------------------------------

POPULATION_SUMMARY = """
SELECT count(*) AS n_persons, avg(co2_kg_per_week) AS avg_co2_kg_week,
       sum(co2_kg_per_week) AS total_co2_kg_population_week FROM iwc"""

EMISSIONS_BY_CAR_OWNERSHIP = """
SELECT NB_CAR, avg(co2_kg_per_week) AS avg_co2_kg_week, count(*) AS person_count
FROM iwc GROUP BY NB_CAR ORDER BY NB_CAR"""

EMISSIONS_BY_SEX = """
SELECT SEX, avg(co2_kg_per_week) AS avg_co2_kg_week, count(*) AS person_count FROM iwc GROUP BY SEX"""

TOP_EMITTERS = """
SELECT CAST(row_number() OVER (ORDER BY co2_kg_per_week DESC, ID, AGE NULLS FIRST, SEX NULLS FIRST,
                                 NB_CAR NULLS FIRST) AS INTEGER) AS rank,
       ID, AGE, SEX, NB_CAR, co2_kg_per_week
FROM (SELECT * FROM iwc ORDER BY co2_kg_per_week DESC, ID, AGE NULLS FIRST, SEX NULLS FIRST, NB_CAR NULLS FIRST
      LIMIT 10)"""

EMISSIONS_BY_MODE_CATEGORY = """
, g AS (SELECT Main_Mode_std, count(*) AS n_trips, sum(trip_distance_km) AS total_distance_km,
               sum(trip_co2_g) AS total_co2_g FROM trip_em GROUP BY Main_Mode_std)
SELECT *, CASE WHEN sum(total_distance_km) OVER () <> 0 THEN total_distance_km / sum(total_distance_km) OVER () END AS share_distance,
       CASE WHEN sum(total_co2_g) OVER () <> 0 THEN total_co2_g / sum(total_co2_g) OVER () END AS share_co2
FROM g"""

EMISSIONS_BY_TRIP_COMPLEXITY = """
SELECT trip_complexity, count(*) AS n_trips, sum(trip_distance_km) AS total_distance_km,
       sum(trip_co2_g) AS total_co2_g, sum(trip_distance_km) / count(*) AS avg_trip_distance_km,
       CASE WHEN sum(trip_distance_km) <> 0 THEN sum(trip_co2_g) / sum(trip_distance_km) END AS co2_g_per_km
FROM trip_em GROUP BY trip_complexity"""

EMISSIONS_BY_AGE_BAND = """
SELECT CAST(CASE WHEN AGE >= 0 THEN 10 * floor(AGE / 10) END AS INTEGER) AS age_band, count(*) AS person_count,
       avg(co2_kg_per_week) AS avg_co2_kg_week, avg(total_distance_km_week) AS avg_distance_km_week
FROM iwc GROUP BY 1"""

EMISSIONS_BY_HOUSEHOLD_SIZE = """
SELECT NBPERS_HOUSE, count(*) AS person_count, avg(co2_kg_per_week) AS avg_co2_kg_week,
       avg(total_trips_week) AS avg_trips_week
FROM iwc GROUP BY NBPERS_HOUSE"""

EMISSIONS_BY_OCCUPATION = """
SELECT OCCUPATION, count(*) AS person_count, avg(co2_kg_per_week) AS avg_co2_kg_week,
       avg(total_distance_km_week) AS avg_distance_km_week
FROM iwc GROUP BY OCCUPATION"""

EMISSIONS_BY_LICENCE_AND_PASS = """
SELECT DRIVING_LICENCE, NAVIGO_SUB, count(*) AS person_count, avg(co2_kg_per_week) AS avg_co2_kg_week,
       avg(co2_g_per_km) AS avg_co2_g_per_km
FROM iwc GROUP BY DRIVING_LICENCE, NAVIGO_SUB"""

WEIGHTED_POPULATION_EMISSIONS = """
SELECT count(*) AS n_persons, sum(WEIGHT_INDIV) AS sum_weight,
       sum(WEIGHT_INDIV * co2_kg_per_week) AS weighted_total_co2_kg_week,
       sum(WEIGHT_INDIV * co2_kg_per_week) / sum(WEIGHT_INDIV) AS weighted_avg_co2_kg_week,
       sum(WEIGHT_INDIV * total_distance_km_week) AS weighted_total_distance_km_week
FROM iwc WHERE WEIGHT_INDIV > 0"""

EMISSION_DECILES = """
, d AS (SELECT co2_kg_per_week, ntile(10) OVER (ORDER BY co2_kg_per_week) AS decile FROM iwc)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS n_persons, min(co2_kg_per_week) AS min_co2_kg_week,
       max(co2_kg_per_week) AS max_co2_kg_week, sum(co2_kg_per_week) AS sum_co2_kg_week
FROM d GROUP BY decile"""

EMISSION_INEQUALITY = """
, x AS (SELECT co2_kg_per_week AS v, row_number() OVER (ORDER BY co2_kg_per_week DESC) AS r FROM iwc),
  s AS (SELECT count(*) AS n, sum(v) AS t, CAST(ceil(count(*) / 10.0) AS BIGINT) AS n_top FROM x),
  pairs AS (SELECT sum(abs(a.v - b.v)) AS p FROM x a, x b)
SELECT n AS n_persons, CASE WHEN t <> 0 THEN p / (2 * n * t) END AS gini, n_top,
       CASE WHEN t <> 0 THEN (SELECT sum(v) FROM x WHERE r <= n_top) / t END AS top_share
FROM s, pairs"""

CAR_DEPENDENCY_BY_CAR_OWNERSHIP = """
, o AS (SELECT DISTINCT ID, NB_CAR FROM individuals_clean)
SELECT o.NB_CAR, count(*) AS n_trips, count(*) FILTER (WHERE t.Main_Mode_std = 'Car') AS n_car_trips,
       count(*) FILTER (WHERE t.Main_Mode_std = 'Car') / count(*) AS car_share
FROM trips_std t JOIN o ON t.ID = o.ID WHERE t.Main_Mode_std IS NOT NULL GROUP BY o.NB_CAR"""

PERSON_MODE_MIX = """
SELECT ID, sum(trip_distance_km) AS total_km,
       coalesce(sum(CASE WHEN Main_Mode_std = 'Car' THEN trip_distance_km ELSE 0 END) / sum(trip_distance_km), 0) AS share_car,
       coalesce(sum(CASE WHEN Main_Mode_std = 'Coach' THEN trip_distance_km ELSE 0 END) / sum(trip_distance_km), 0) AS share_coach,
       coalesce(sum(CASE WHEN Main_Mode_std = 'Minibus' THEN trip_distance_km ELSE 0 END) / sum(trip_distance_km), 0) AS share_minibus,
       coalesce(sum(CASE WHEN Main_Mode_std = 'Motorcycle' THEN trip_distance_km ELSE 0 END) / sum(trip_distance_km), 0) AS share_motorcycle,
       coalesce(sum(CASE WHEN Main_Mode_std = 'Train' THEN trip_distance_km ELSE 0 END) / sum(trip_distance_km), 0) AS share_train,
       coalesce(sum(CASE WHEN Main_Mode_std = 'Plane contrail' THEN trip_distance_km ELSE 0 END) / sum(trip_distance_km), 0) AS share_plane,
       coalesce(sum(CASE WHEN Main_Mode_std = 'Zero emission' THEN trip_distance_km ELSE 0 END) / sum(trip_distance_km), 0) AS share_zero,
       coalesce(sum(CASE WHEN Main_Mode_std IS NULL THEN trip_distance_km ELSE 0 END) / sum(trip_distance_km), 0) AS share_unknown
FROM trip_em GROUP BY ID"""

TRIP_DISTANCE_HISTOGRAM = """
SELECT CAST(CASE WHEN trip_distance_km >= 100 THEN 100 WHEN trip_distance_km >= 50 THEN 50
                 WHEN trip_distance_km >= 20 THEN 20 WHEN trip_distance_km >= 10 THEN 10
                 WHEN trip_distance_km >= 5 THEN 5 WHEN trip_distance_km >= 2 THEN 2
                 WHEN trip_distance_km >= 1 THEN 1 ELSE 0 END AS INTEGER) AS band_lower_km,
       count(*) AS n_trips, sum(trip_distance_km) AS total_distance_km, sum(trip_co2_g) AS total_co2_g
FROM trip_em GROUP BY 1"""

DAILY_PERSON_EMISSIONS = """
SELECT ID, CAST(local_ts AS DATE) AS day, count(*) AS n_segments, count(DISTINCT tripkey) AS n_trips,
       sum(distance_km) AS distance_km, sum(co2_g) AS co2_g
FROM segments GROUP BY 1, 2"""

HOURLY_DISTANCE_PROFILE = """
SELECT CAST(hour(local_ts) AS INTEGER) AS hour, Main_Mode_std, count(*) AS n_segments, count(DISTINCT ID) AS n_persons,
       sum(distance_km) AS distance_km, sum(co2_g) AS co2_g
FROM segments GROUP BY 1, 2"""

UNMATCHED_POLICY_DIFFERENCE = """
, d AS (SELECT ID, max(total_distance_km_week) AS km, max(avg_trip_distance_km) AS avg_km, max(total_co2_g_week) AS co2
        FROM iwc GROUP BY ID),
  p AS (SELECT ID, max(total_distance_km_week) AS km, max(avg_trip_distance_km) AS avg_km, max(total_co2_g_week) AS co2
        FROM iwc_pooled GROUP BY ID)
SELECT d.ID, d.km AS distance_km_drop, p.km AS distance_km_pooled, greatest(0.0, p.km - d.km) AS extra_km,
       d.avg_km AS avg_trip_km_drop, p.avg_km AS avg_trip_km_pooled,
       abs(d.co2 - p.co2) <= 1e-9 * greatest(abs(d.co2), abs(p.co2)) AS co2_equal
FROM d JOIN p ON d.ID = p.ID"""

# Declared trips ------------------------------------------------------------

INTERMODAL_TRANSITIONS = """
, r AS (SELECT row_number() OVER () AS rid, * FROM trips_clean),
  p AS (SELECT rid, Mode_1 AS from_mode, Mode_2 AS to_mode FROM r WHERE Mode_1 IS NOT NULL AND Mode_2 IS NOT NULL
        UNION ALL SELECT rid, Mode_2, Mode_3 FROM r WHERE Mode_2 IS NOT NULL AND Mode_3 IS NOT NULL
        UNION ALL SELECT rid, Mode_3, Mode_4 FROM r WHERE Mode_3 IS NOT NULL AND Mode_4 IS NOT NULL
        UNION ALL SELECT rid, Mode_4, Mode_5 FROM r WHERE Mode_4 IS NOT NULL AND Mode_5 IS NOT NULL)
SELECT from_mode, to_mode, count(*) AS n_transitions, count(DISTINCT rid) AS n_trips FROM p GROUP BY 1, 2"""

WEIGHTED_TRIP_MODE_SHARE = """
, g AS (SELECT Main_Mode_std, count(*) AS n_trips, sum(Weight_Day) AS weighted_trips
        FROM trips_std WHERE Weight_Day IS NOT NULL GROUP BY Main_Mode_std)
SELECT *, weighted_trips / sum(weighted_trips) OVER () AS weighted_share FROM g"""

TRIP_START_HOUR_BY_MODE = """
SELECT CAST(hour(start_ts) AS INTEGER) AS hour, Main_Mode_std, count(*) AS n_trips, count(DISTINCT ID) AS n_persons,
       avg(date_diff('second', start_ts, end_ts) / 60.0) AS avg_declared_minutes
FROM trip_intervals GROUP BY 1, 2"""

TRIPS_PER_PERSON_DAY = """
SELECT trips_in_day, count(*) AS n_person_days
FROM (SELECT ID, CAST(start_ts AS DATE), count(*) AS trips_in_day FROM trip_intervals GROUP BY 1, 2)
GROUP BY trips_in_day"""

OD_ZONE_FLOWS = """
SELECT Area_O, Area_D, count(*) AS n_trips, count(DISTINCT ID) AS n_persons, sum(Weight_Day) AS weighted_trips,
       coalesce(Area_O = Area_D, false) AS same_zone
FROM trips_clean GROUP BY Area_O, Area_D"""

DAILY_TRIP_SEQUENCE = """
SELECT ID, CAST(start_ts AS DATE) AS day, KEY, start_ts, end_ts,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       count(*) OVER (PARTITION BY ID, CAST(start_ts AS DATE)) AS n_day_trips,
       date_diff('second', lag(end_ts) OVER w, start_ts) / 60.0 AS gap_minutes
FROM trip_intervals
WINDOW w AS (PARTITION BY ID, CAST(start_ts AS DATE) ORDER BY start_ts, end_ts, KEY)"""

# Places --------------------------------------------------------------------

GPS_GRID_DENSITY = """
SELECT CAST(floor(lat / 0.01) AS INTEGER) AS cell_lat, CAST(floor(lon / 0.01) AS INTEGER) AS cell_lon,
       CAST(hour(local_ts) AS INTEGER) AS hour, count(*) AS n_points, count(DISTINCT ID) AS n_persons
FROM valid_points GROUP BY 1, 2, 3"""

HOME_LOCATION_ESTIMATE = """
, c AS (SELECT ID, CAST(floor(lat / 0.01) AS INTEGER) AS cell_lat, CAST(floor(lon / 0.01) AS INTEGER) AS cell_lon,
               count(*) AS n
        FROM valid_points WHERE hour(local_ts) BETWEEN 0 AND 4 GROUP BY 1, 2, 3),
  r AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY n DESC, cell_lat, cell_lon) AS k,
               sum(n) OVER (PARTITION BY ID) AS n_night_points FROM c)
SELECT ID, cell_lat, cell_lon, CAST(n_night_points AS BIGINT) AS n_night_points, n AS n_home_points,
       n / n_night_points AS home_share
FROM r WHERE k = 1"""

# Survey column quality -------------------------------------------------------

# Columns of the two raw survey tables, in table order.
PERSON_WEEK_WINDOWS = """
SELECT v.ID, v.week_start, v.n_observed_days, coalesce(s.n_segments, 0) AS n_segments, coalesce(s.n_trips, 0) AS n_trips,
       coalesce(s.distance_km, 0) AS distance_km, coalesce(s.co2_g, 0) AS co2_g,
       coalesce(s.co2_g, 0) / 1000 / v.n_observed_days AS co2_kg_per_observed_day
FROM (SELECT ID, CAST(date_trunc('week', local_ts) AS DATE) AS week_start, count(DISTINCT CAST(local_ts AS DATE)) AS n_observed_days
      FROM valid_points WHERE ID IN (SELECT ID FROM cohort) GROUP BY ALL) v
LEFT JOIN (SELECT ID, CAST(date_trunc('week', local_ts) AS DATE) AS week_start, count(*) AS n_segments,
                  count(DISTINCT tripkey) AS n_trips, sum(distance_km) AS distance_km, sum(co2_g) AS co2_g
           FROM segments GROUP BY ALL) s ON v.ID = s.ID AND v.week_start = s.week_start"""

COPIED_TRACE_FILES = """
SELECT a.source_file AS file_a, b.source_file AS file_b, any_value(na.n) AS n_fixes_a, any_value(nb.n) AS n_fixes_b,
       count(*) AS n_shared, count(*) / least(any_value(na.n), any_value(nb.n)) AS overlap
FROM (SELECT DISTINCT source_file, local_ts, lat, lon FROM valid_points) a
JOIN (SELECT DISTINCT source_file, local_ts, lat, lon FROM valid_points) b
  ON a.local_ts = b.local_ts AND a.lat = b.lat AND a.lon = b.lon AND a.source_file < b.source_file
JOIN (SELECT source_file, count(DISTINCT (local_ts, lat, lon)) AS n FROM valid_points GROUP BY ALL) na ON na.source_file = a.source_file
JOIN (SELECT source_file, count(DISTINCT (local_ts, lat, lon)) AS n FROM valid_points GROUP BY ALL) nb ON nb.source_file = b.source_file
GROUP BY a.source_file, b.source_file
HAVING count(*) >= 0.5 * least(any_value(na.n), any_value(nb.n))"""


def _km(a: str, b: str) -> str:
    """Great-circle distance between the points named ``a`` and ``b``."""
    h = (f"(pow(sin(radians(({b}.lat - {a}.lat) / 2)), 2)"
         f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians(({b}.lon - {a}.lon) / 2)), 2))")
    h = f"(CASE WHEN {h} > 1 THEN 1 ELSE {h} END)"  # least() would make 1 of NULL
    return f"2 * 6371.0 * atan2(sqrt({h}), sqrt(1 - {h}))"


def _kmh(a: str, b: str) -> str:
    return f"{_km(a, b)} * 3600 / greatest(1, date_diff('second', {a}.local_ts, {b}.local_ts))"


GPS_JUMP_REPAIR = f"""
SELECT r.ID, r.tripkey, r.Main_Mode_std, r.n_jumps, r.raw_km, k.repaired_km,
       r.raw_km * coalesce(f.factor, 0) AS raw_co2_g, k.repaired_km * coalesce(f.factor, 0) AS repaired_co2_g
FROM (SELECT ID, tripkey, Main_Mode_std, CAST(count(*) FILTER (WHERE jump) AS BIGINT) AS n_jumps, coalesce(sum({_km('p', 'c')}), 0) AS raw_km
      FROM (SELECT *, coalesce({_kmh('p', 'c')} > 300 AND {_kmh('c', 'n')} > 300 AND NOT {_kmh('p', 'n')} > 300, false) AS jump
            FROM (SELECT ID, tripkey, Main_Mode_std, c, lag(c) OVER w AS p, lead(c) OVER w AS n
                  FROM (SELECT DISTINCT ID, tripkey, Main_Mode_std, {{'local_ts': local_ts, 'lat': lat, 'lon': lon}} AS c
                        FROM gps_with_trip WHERE tripkey IS NOT NULL)
                  WINDOW w AS (PARTITION BY ID, tripkey, Main_Mode_std ORDER BY c))) GROUP BY ALL) r
JOIN (SELECT ID, tripkey, Main_Mode_std, coalesce(sum({_km('p', 'c')}), 0) AS repaired_km
      FROM (SELECT ID, tripkey, Main_Mode_std, c, lag(c) OVER (PARTITION BY ID, tripkey, Main_Mode_std ORDER BY c) AS p
            FROM (SELECT *, coalesce({_kmh('p', 'c')} > 300 AND {_kmh('c', 'n')} > 300 AND NOT {_kmh('p', 'n')} > 300, false) AS jump
                  FROM (SELECT ID, tripkey, Main_Mode_std, c, lag(c) OVER w AS p, lead(c) OVER w AS n
                        FROM (SELECT DISTINCT ID, tripkey, Main_Mode_std, {{'local_ts': local_ts, 'lat': lat, 'lon': lon}} AS c
                              FROM gps_with_trip WHERE tripkey IS NOT NULL)
                        WINDOW w AS (PARTITION BY ID, tripkey, Main_Mode_std ORDER BY c)))
            WHERE NOT jump) GROUP BY ALL) k
  ON r.ID = k.ID AND r.tripkey = k.tripkey AND r.Main_Mode_std IS NOT DISTINCT FROM k.Main_Mode_std
LEFT JOIN factor_map f ON f.category = r.Main_Mode_std"""

PERSON_COLUMNS = ("ID", "GPS_RECORD", "AGE", "SEX", "NB_CAR", "NBPERS_HOUSE", "WEIGHT_INDIV",
                  "DRIVING_LICENCE", "NAVIGO_SUB", "OCCUPATION", "HOME_AREA", "NOTES")
TRIP_COLUMNS = ("ID", "KEY", "ID_Trip_Days", "Main_Mode", "Mode_1", "Mode_2", "Mode_3", "Mode_4", "Mode_5",
                "Date_O", "Time_O", "Date_D", "Time_D", "Duration", "Weight_Day", "Area_O", "Area_D",
                "Purpose", "Comment")
_TRIMMED = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_INT_FAIL = f"NOT regexp_full_match({_TRIMMED}, '[+-]?[0-9]+') OR TRY_CAST({_TRIMMED} AS INTEGER) IS NULL"
_DEC_FAIL = f"NOT regexp_full_match({_TRIMMED}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"


def _column_quality_select(table: str, column: str) -> str:
    if column in ("AGE", "NB_CAR", "NBPERS_HOUSE"):
        uncast = f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({_INT_FAIL.format(c=column)}))"
    elif column in ("WEIGHT_INDIV", "Weight_Day", "Duration"):
        uncast = f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({_DEC_FAIL.format(c=column)}))"
    else:
        uncast = "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND {_TRIMMED.format(c=column)} = '') AS n_blank, "
        f"count(DISTINCT {column}) AS n_distinct, {uncast} AS n_uncastable FROM {table}"
    )


SURVEY_COLUMN_QUALITY = "\nUNION ALL ".join(
    [_column_quality_select("survey_individuals", c) for c in PERSON_COLUMNS]
    + [_column_quality_select("survey_trips", c) for c in TRIP_COLUMNS]
)

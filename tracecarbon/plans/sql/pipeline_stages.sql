-- Every stage of the emissions pipeline as DuckDB common table expressions
-- over the raw views survey_individuals, survey_trips and gps_points.
-- Each named reference query appends its own final SELECT to this list.
individuals_clean AS (
    SELECT ID, GPS_RECORD,
           CASE WHEN regexp_full_match(regexp_replace(AGE, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(AGE, '^\s+|\s+$', '', 'g') AS INTEGER) END AS AGE,
           SEX,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(NB_CAR, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(NB_CAR, '^\s+|\s+$', '', 'g') AS INTEGER) END, 0) AS NB_CAR,
           CASE WHEN regexp_full_match(regexp_replace(NBPERS_HOUSE, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(NBPERS_HOUSE, '^\s+|\s+$', '', 'g') AS INTEGER) END AS NBPERS_HOUSE,
           CASE WHEN regexp_full_match(regexp_replace(WEIGHT_INDIV, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(regexp_replace(WEIGHT_INDIV, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS WEIGHT_INDIV,
           coalesce(DRIVING_LICENCE, 'Unknown') AS DRIVING_LICENCE,
           coalesce(NAVIGO_SUB, 'No') AS NAVIGO_SUB,
           OCCUPATION, HOME_AREA, NOTES
    FROM survey_individuals
    WHERE ID IS NOT NULL AND lower(regexp_replace(GPS_RECORD, '^\s+|\s+$', '', 'g')) = 'true'
),
cohort AS (SELECT DISTINCT ID FROM individuals_clean),
trips_kept AS (
    SELECT * FROM survey_trips t
    WHERE ID_Trip_Days IS NOT NULL AND ID_Trip_Days NOT IN ('NoTrip', 'NoTraces')
      AND Main_Mode IS NOT NULL AND Time_O IS NOT NULL AND Time_D IS NOT NULL
      AND EXISTS (SELECT 1 FROM cohort c WHERE c.ID = t.ID)
),
trips_clean AS (
    SELECT ID, KEY, ID_Trip_Days, Main_Mode, Mode_1, Mode_2, Mode_3, Mode_4, Mode_5,
           Date_O, regexp_replace(Time_O, '^\s+|\s+$', '', 'g') AS Time_O,
           Date_D, regexp_replace(Time_D, '^\s+|\s+$', '', 'g') AS Time_D,
           coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(Duration, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(regexp_replace(Duration, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER), 0) AS Duration,
           CASE WHEN regexp_full_match(regexp_replace(Weight_Day, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(regexp_replace(Weight_Day, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Weight_Day,
           Area_O, Area_D, Purpose, Comment
    FROM trips_kept
),
mode_map(code, category) AS (
    VALUES ('PRIV_CAR_DRIVER', 'Car'), ('PRIV_CAR_PASSENGER', 'Car'), ('TAXI', 'Car'),
           ('LIGHT_COMM_VEHICLE', 'Car'), ('BUS', 'Coach'), ('TRAMWAY', 'Coach'),
           ('ON_DEMAND', 'Minibus'), ('TWO_WHEELER', 'Motorcycle'), ('TRAIN', 'Train'),
           ('TRAIN_EXPRESS', 'Train'), ('SUBWAY', 'Train'), ('PLANE', 'Plane contrail'),
           ('WALKING', 'Zero emission'), ('BIKE', 'Zero emission'), ('ELECT_BIKE', 'Zero emission'),
           ('ELECT_SCOOTER', 'Zero emission')
),
factor_map(category, factor) AS (
    VALUES ('Car', 194.0), ('Coach', 127.0), ('Minibus', 715.0), ('Motorcycle', 118.0),
           ('Train', 61.0), ('Plane contrail', 285.0), ('Zero emission', 0.0)
),
trips_std AS (
    SELECT t.*,
           (SELECT category FROM mode_map WHERE code = t.Main_Mode) AS Main_Mode_std,
           (SELECT category FROM mode_map WHERE code = t.Mode_1) AS Mode_1_std,
           (SELECT category FROM mode_map WHERE code = t.Mode_2) AS Mode_2_std,
           (SELECT category FROM mode_map WHERE code = t.Mode_3) AS Mode_3_std,
           (SELECT category FROM mode_map WHERE code = t.Mode_4) AS Mode_4_std,
           (SELECT category FROM mode_map WHERE code = t.Mode_5) AS Mode_5_std
    FROM trips_clean t
),
trips_complexity AS (
    SELECT *,
           CASE WHEN len(list_distinct(list_filter([Mode_1_std, Mode_2_std, Mode_3_std, Mode_4_std, Mode_5_std],
                                                 lambda x: x IS NOT NULL))) > 1
                THEN 'Multi' ELSE 'Single' END AS trip_complexity
    FROM trips_std
),
trip_intervals_raw AS (
    SELECT ID, KEY, Main_Mode_std, trip_complexity,
           CASE WHEN regexp_full_match(Date_O || ' ' || Time_O, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(Date_O || ' ' || Time_O, '%Y-%m-%d %H:%M:%S') END AS start_ts,
           CASE WHEN regexp_full_match(Date_D || ' ' || Time_D, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(Date_D || ' ' || Time_D, '%Y-%m-%d %H:%M:%S') END AS end_ts
    FROM trips_complexity
),
trip_intervals AS (
    SELECT * FROM trip_intervals_raw WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
),
trace_points AS (
    SELECT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.csv$', '') AS ID,
           source_file,
           CASE WHEN regexp_full_match(LOCAL_DATETIME, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(LOCAL_DATETIME, '%Y-%m-%d %H:%M:%S') END AS local_ts,
           LATITUDE AS lat, LONGITUDE AS lon, SPEED AS speed, VALID AS valid,
           CAST(received_at AS TIMESTAMP) AS received_at
    FROM gps_points
),
valid_points AS (
    SELECT * FROM trace_points
    WHERE ID IS NOT NULL AND local_ts IS NOT NULL
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
      AND speed IS NOT NULL AND speed >= 0
),
gps_with_trip AS (
    SELECT p.ID, t.KEY AS tripkey, p.local_ts, p.lat, p.lon, p.speed, p.valid,
           t.trip_complexity, t.Main_Mode_std
    FROM valid_points p
    LEFT JOIN trip_intervals t
      ON p.ID = t.ID AND p.local_ts >= t.start_ts AND p.local_ts <= t.end_ts
),
predecessors_raw AS (
    SELECT ID, tripkey, Main_Mode_std, trip_complexity, local_ts, lat, lon,
           lag(local_ts) OVER w AS prev_ts,
           lag(lat) OVER w AS prev_lat,
           lag(lon) OVER w AS prev_lon
    FROM gps_with_trip
    WHERE tripkey IS NOT NULL
    WINDOW w AS (PARTITION BY ID, tripkey ORDER BY local_ts, lat, lon)
),
predecessors_a AS (
    SELECT *,
           pow(sin(radians((lat - prev_lat) / 2)), 2)
             + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians((lon - prev_lon) / 2)), 2) AS a_raw
    FROM predecessors_raw
),
point_predecessors AS (
    SELECT ID, tripkey, Main_Mode_std, trip_complexity, local_ts, lat, lon, prev_ts, prev_lat, prev_lon,
           2 * 6371.0 * atan2(sqrt(CASE WHEN a_raw > 1 THEN 1 ELSE a_raw END),
                              sqrt(1 - CASE WHEN a_raw > 1 THEN 1 ELSE a_raw END)) AS distance_km
    FROM predecessors_a
),
segments AS (
    SELECT p.*, p.distance_km * coalesce((SELECT factor FROM factor_map f WHERE f.category = p.Main_Mode_std), 0.0) AS co2_g
    FROM point_predecessors p
    WHERE distance_km > 0
),
trip_em AS (
    SELECT ID, tripkey, Main_Mode_std, trip_complexity,
           sum(distance_km) AS trip_distance_km, sum(co2_g) AS trip_co2_g
    FROM segments
    GROUP BY ID, tripkey, Main_Mode_std, trip_complexity
),
person_em AS (
    SELECT ID,
           sum(trip_distance_km) AS total_distance_km_week,
           sum(trip_co2_g) AS total_co2_g_week,
           sum(trip_co2_g) / 1000.0 AS co2_kg_per_week,
           sum(trip_co2_g) / 1000.0 / 7.0 AS co2_kg_per_day,
           CAST(count(tripkey) AS BIGINT) AS total_trips_week,
           avg(trip_distance_km) AS avg_trip_distance_km,
           CASE WHEN sum(trip_distance_km) <> 0 THEN sum(trip_co2_g) / sum(trip_distance_km) END AS co2_g_per_km
    FROM trip_em
    GROUP BY ID
),
iwc AS (
    SELECT i.*,
           coalesce(m.total_distance_km_week, 0) AS total_distance_km_week,
           coalesce(m.total_co2_g_week, 0) AS total_co2_g_week,
           coalesce(m.co2_kg_per_week, 0) AS co2_kg_per_week,
           coalesce(m.co2_kg_per_day, 0) AS co2_kg_per_day,
           coalesce(m.total_trips_week, 0) AS total_trips_week,
           coalesce(m.avg_trip_distance_km, 0) AS avg_trip_distance_km,
           coalesce(m.co2_g_per_km, 0) AS co2_g_per_km
    FROM individuals_clean i LEFT JOIN person_em m ON i.ID = m.ID
),
unmatched_chain AS (
    SELECT ID, local_ts, lat, lon,
           lag(ID) OVER w AS prev_ID, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
    FROM gps_with_trip
    WHERE tripkey IS NULL
    WINDOW w AS (ORDER BY local_ts, lat, lon, ID)
),
unmatched_a AS (
    SELECT *,
           pow(sin(radians((lat - prev_lat) / 2)), 2)
             + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians((lon - prev_lon) / 2)), 2) AS a_raw
    FROM unmatched_chain
),
pooled AS (
    SELECT ID, local_ts, lat, lon, prev_ID, prev_lat, prev_lon,
           2 * 6371.0 * atan2(sqrt(CASE WHEN a_raw > 1 THEN 1 ELSE a_raw END),
                              sqrt(1 - CASE WHEN a_raw > 1 THEN 1 ELSE a_raw END)) AS distance_km
    FROM unmatched_a
),
pooled_segments AS (SELECT * FROM pooled WHERE distance_km > 0),
trip_em_pooled AS (
    SELECT ID, tripkey, Main_Mode_std, trip_complexity, trip_distance_km, trip_co2_g FROM trip_em
    UNION ALL
    SELECT ID, NULL, NULL, NULL, sum(distance_km), 0.0 FROM pooled_segments GROUP BY ID
),
person_em_pooled AS (
    SELECT ID,
           sum(trip_distance_km) AS total_distance_km_week,
           sum(trip_co2_g) AS total_co2_g_week,
           sum(trip_co2_g) / 1000.0 AS co2_kg_per_week,
           sum(trip_co2_g) / 1000.0 / 7.0 AS co2_kg_per_day,
           CAST(count(tripkey) AS BIGINT) AS total_trips_week,
           avg(trip_distance_km) AS avg_trip_distance_km,
           CASE WHEN sum(trip_distance_km) <> 0 THEN sum(trip_co2_g) / sum(trip_distance_km) END AS co2_g_per_km
    FROM trip_em_pooled
    GROUP BY ID
),
iwc_pooled AS (
    SELECT i.*,
           coalesce(m.total_distance_km_week, 0) AS total_distance_km_week,
           coalesce(m.total_co2_g_week, 0) AS total_co2_g_week,
           coalesce(m.co2_kg_per_week, 0) AS co2_kg_per_week,
           coalesce(m.co2_kg_per_day, 0) AS co2_kg_per_day,
           coalesce(m.total_trips_week, 0) AS total_trips_week,
           coalesce(m.avg_trip_distance_km, 0) AS avg_trip_distance_km,
           coalesce(m.co2_g_per_km, 0) AS co2_g_per_km
    FROM individuals_clean i LEFT JOIN person_em_pooled m ON i.ID = m.ID
)

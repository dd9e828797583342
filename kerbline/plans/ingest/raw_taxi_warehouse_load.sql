WITH raw_trip AS (
    SELECT line_id,
           string_split(regexp_replace(line, '\r$', ''), ',') AS f,
           coalesce(len(f) = 14
               AND f[1] SIMILAR TO '-?\d{1,18}'
               AND f[2] SIMILAR TO '-?\d{1,18}'
               AND f[6] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               AND try_strptime(f[6], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND f[7] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               AND try_strptime(f[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND f[8] SIMILAR TO '-?\d{1,4}'
               AND f[11] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[12] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[13] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?'
               AND f[14] SIMILAR TO '(-?\d{1,9}(\.\d+)?)?', false) AS ok
    FROM feed_lines
    WHERE feed = 'raw_trip'
), raw_fare AS (
    SELECT line_id,
           string_split(regexp_replace(line, '\r$', ''), ',') AS f,
           coalesce(len(f) = 11
               AND f[1] SIMILAR TO '-?\d{1,18}'
               AND f[2] SIMILAR TO '-?\d{1,18}'
               AND f[4] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
               AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               AND f[9] SIMILAR TO '(-?\d{1,9}(\.\d\d?)?)?'
               AND f[10] SIMILAR TO '(-?\d{1,9}(\.\d\d?)?)?'
               AND f[11] SIMILAR TO '(-?\d{1,9}(\.\d\d?)?)?', false) AS ok
    FROM feed_lines
    WHERE feed = 'raw_fare'
), keyed AS (
    SELECT *, f[1]::BIGINT AS taxi_id, f[2]::BIGINT AS driver_id,
           (if(is_trip, f[6], f[4]) || '+00')::TIMESTAMPTZ AS start_time,
           row_number() OVER (PARTITION BY is_trip, taxi_id, driver_id, start_time ORDER BY line_id) AS n,
           [if(field = '', '0', field) FOR field IN f] AS filled
    FROM (SELECT *, true AS is_trip FROM raw_trip WHERE ok UNION ALL SELECT *, false FROM raw_fare WHERE ok)
)
SELECT trip.line_id AS trip_line_id, fare.line_id AS fare_line_id,
       CASE WHEN fare.ok IS NULL THEN 'trip_only' WHEN trip.ok IS NULL THEN 'fare_only' ELSE 'matched' END
           AS status,
       taxi_id, driver_id, start_time, (trip.f[7] || '+00')::TIMESTAMPTZ AS end_time,
       trip.f[8]::SMALLINT AS passenger_cnt,
       trip.filled[11]::FLOAT AS start_lon, trip.filled[12]::FLOAT AS start_lat,
       trip.filled[13]::FLOAT AS end_lon, trip.filled[14]::FLOAT AS end_lat,
       fare.f[5] AS payment_type, fare.filled[9]::DECIMAL(12, 2) AS tip,
       fare.filled[10]::DECIMAL(12, 2) AS tolls, fare.filled[11]::DECIMAL(12, 2) AS total_fare
FROM (FROM keyed WHERE is_trip) AS trip
FULL JOIN (FROM keyed WHERE NOT is_trip) AS fare USING (taxi_id, driver_id, start_time, n)
